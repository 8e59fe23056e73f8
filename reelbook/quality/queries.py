"""Entry points that run the data quality checks on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.quality import constraints, profile
from reelbook.sources.dataset import read_catalogue, read_table


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, movie keys and labels in the stored tables, and duplicate movie keys in the arrivals."""
    arrivals = read_table(spark, data_dir, "movie_arrivals")
    return constraints.check_unique_keys(*read_catalogue(spark, data_dir), arrivals)


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null required column in each feed record."""
    return constraints.check_required_values(
        read_table(spark, data_dir, "attribute_feed")
    )


def check_attribute_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned stored attributes and feed records, whose ``movie_id`` matches no movie."""
    feed = read_table(spark, data_dir, "attribute_feed")
    return constraints.check_attribute_references(
        *read_catalogue(spark, data_dir), feed
    )


def column_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, blank and zero counts for each catalogue column, and the share of remaining rows."""
    return profile.column_fill_report(read_table(spark, data_dir, "movies"))


def implausible_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie and violated plausibility rule."""
    return profile.implausible_figures(read_table(spark, data_dir, "movies"))
