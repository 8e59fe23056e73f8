"""Attribute jobs and views over a dataset directory. Jobs run on a sandbox copy and do not modify the dataset."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.attributes import upkeep, views
from reelbook.functions.labels import RATING_KEY, RUNTIME_KEY
from reelbook.schemas import ATTRIBUTE
from reelbook.sources.dataset import read_catalogue, read_table
from reelbook.sources.warehouse import Warehouse


def append_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the attribute feed and return the inserted rows with their ``entry_id``."""
    feed = read_table(spark, data_dir, "attribute_feed")
    return upkeep.append_attributes(Warehouse.sandbox(spark, data_dir), feed).select(
        "entry_id", "id", *ATTRIBUTE
    )


def compact_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite and return the attribute table, dropping null movie ids and keeping the first of any duplicates."""
    return upkeep.compact_attributes(Warehouse.sandbox(spark, data_dir))


def attributes_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie with its latest value per key, sorted distinct tags and attribute row count."""
    return views.attributes_wide(*read_catalogue(spark, data_dir))


def filter_movies_by_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with a good or excellent rating, a standard or long runtime, and at least one viewer tag."""
    conditions = {
        RATING_KEY: ["good", "excellent"],
        RUNTIME_KEY: ["standard", "long"],
        views.TAG_KEY: None,
    }
    return views.movies_matching_attributes(
        *read_catalogue(spark, data_dir), conditions=conditions
    )


def typed_attribute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid values and summarize the valid ones, per key and declared type."""
    return views.typed_attribute_stats(read_table(spark, data_dir, "movie_keyvalue"))
