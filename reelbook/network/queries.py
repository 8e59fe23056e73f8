"""Queries that run the graph analyses on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.network import costars, duplicates, similar
from reelbook.sources.dataset import read_table
from reelbook.sources.warehouse import Warehouse


def duplicate_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows transitively linked to another by shared identifiers; ``group_id`` is the group's lowest id."""
    return duplicates.duplicate_movie_groups(read_table(spark, data_dir, "movies"))


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate movies in a sandbox copy of the warehouse and return all resulting movies."""
    movies = duplicates.merge_duplicate_movies(Warehouse.sandbox(spark, data_dir))
    value_columns = [
        *duplicates.IDENTIFIERS,
        "title",
        "release_year",
        "vote_average",
        "budget",
        "revenue",
    ]
    return movies.select(
        "id", *value_columns, "merged_rows", "attribute_rows", "moved_attributes"
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie with keywords, return up to five others that share at least half of their genres and keywords."""
    return similar.similar_movies(read_table(spark, data_dir, "movies"))


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's connected component (``circle``), labelled with the actor name that sorts first in it."""
    return costars.costar_components(read_table(spark, data_dir, "movies"))


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every actor with a co-star."""
    return costars.actor_influence(read_table(spark, data_dir, "movies"))
