"""Bootstrap a warehouse from existing tables."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.functions.sql import named_columns
from reelbook.sources.warehouse import Warehouse


def create_warehouse(
    spark: SparkSession,
    location: str,
    movies: DataFrame | None = None,
    attributes: DataFrame | None = None,
) -> Warehouse:
    """Create missing tables and seed any that have never been loaded, preserving ids. This is idempotent."""
    warehouse = Warehouse(spark, location).create()
    for table, seed_rows in (
        (warehouse.movies, movies),
        (warehouse.attributes, attributes),
    ):
        if seed_rows is not None and not table.storage.loads:
            table.replace(seed_rows)
    return warehouse


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return the row count, non-null ``movie_id`` count and id range per movie release year and per attribute key."""
    warehouse.expose()

    def summarize_table(table_name: str, group_col: str) -> DataFrame:
        return (
            warehouse.spark.table(table_name)
            .groupBy(
                *named_columns(
                    table_name=f"'{table_name}'", slice_value=f"string({group_col})"
                )
            )
            .agg(
                *named_columns(
                    row_count="count(*)",
                    keyed_rows="count(movie_id)",
                    min_id="min(id)",
                    max_id="max(id)",
                )
            )
        )

    return summarize_table("movies", "release_year").unionByName(
        summarize_table("movie_keyvalue", "key_name")
    )
