"""Streaming jobs for the attribute edit feed. Entries are deduplicated and may arrive in any order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelbook.functions.exact import rounded_ratio, sum_subtotals
from reelbook.functions.sql import named_columns
from reelbook.operators.joins import lookup_join, filter_by_batch_keys
from reelbook.operators.staging import materialize
from reelbook.reports.breakdowns import sums_per_movie
from reelbook.schemas import DEFAULT_KEY_TYPE
from reelbook.sources.table import Watermarks, Table
from reelbook.streaming.runner import read_inbox, start, deduplicate_stream
from reelbook.streaming.upserts import UpsertTable

_TREND_KEY_COLUMNS = ["release_year", "key_name", "key_value"]


def _read_valid_entries(spark: SparkSession, inbox: str) -> DataFrame:
    feed = read_inbox(spark, inbox, "attribute_feed")
    return deduplicate_stream(
        feed.filter("movie_id IS NOT NULL AND key_name IS NOT NULL"), "entry_id"
    )


def _open_latest_attributes_table(spark: SparkSession, location: str) -> UpsertTable:
    return UpsertTable(spark, location, ["movie_id", "key_name"], ["edit_count"])


def start_latest_attributes(
    spark: SparkSession, inbox: str, location: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the last edited value per movie and key at ``location``, breaking ties by highest ``entry_id``."""
    latest_df = (
        _read_valid_entries(spark, inbox)
        .groupBy("movie_id", "key_name")
        .agg(
            *named_columns(
                edit="max(struct(edited_at, entry_id, key_value, key_type))",
                edit_count="count(*)",
            )
        )
        .selectExpr(
            "movie_id",
            "key_name",
            "edit.key_value",
            f"coalesce(edit.key_type, '{DEFAULT_KEY_TYPE}') AS key_type",
            "edit.edited_at",
            "edit.entry_id",
            "edit_count",
        )
    )
    return start(
        latest_df,
        f"{location}/_progress",
        lambda batch_df, watermarks: _open_latest_attributes_table(
            spark, location
        ).upsert(batch_df, watermarks),
        every=every,
        output_mode="update",
    )


def read_latest_attributes(spark: SparkSession, location: str) -> DataFrame:
    """Return the current attribute values, each with its source entry and edit count."""
    return _open_latest_attributes_table(spark, location).read()


def start_attribute_trends(
    spark: SparkSession,
    inbox: str,
    location: str,
    read_movies: Callable[[], DataFrame],
    *,
    first_year: int = 2015,
    last_year: int = 2023,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain entry counts per release year, key and value at ``location``. Superseded edits are still counted.

    Each micro-batch is joined to the catalogue snapshot that ``read_movies`` returns at processing time.
    """

    def apply_batch(entries: DataFrame, watermarks: Watermarks) -> None:
        movies = read_movies().filter(
            f"release_year BETWEEN {first_year:d} AND {last_year:d}"
        )
        update_trends(Table(spark, location), entries, movies, watermarks)

    return start(
        _read_valid_entries(spark, inbox),
        f"{location}/_progress",
        apply_batch,
        every=every,
    )


def update_trends(
    trends: Table, entries: DataFrame, movies: DataFrame, watermarks: Watermarks
) -> None:
    """Append partial counts for one micro-batch of deduplicated entries. The counts are summed on read."""
    # Consume the batch even on a retry, since that is what records its ids in the state store.
    entries = materialize(
        entries.select("entry_id", "movie_id", "key_name", "key_value")
    )
    if trends.has_reached(watermarks):
        return
    edited_movies = filter_by_batch_keys(movies, entries, "movie_id", spread_by=["id"])
    movie_totals = sums_per_movie(edited_movies, ["vote_average"], by=["release_year"])
    joined_df = lookup_join(
        entries, movie_totals, ["movie_id"], spread_by=["entry_id"]
    ).drop("entry_id", "movie_id")
    trends.append(
        _sum_trend_counts(joined_df.withColumnRenamed("movies", "entry_count")),
        watermarks,
    )
    trends.fold(_sum_trend_counts)


def _sum_trend_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_TREND_KEY_COLUMNS).agg(
        *named_columns(
            **{
                name: f"sum({name})"
                for name in counts.columns
                if name not in _TREND_KEY_COLUMNS
            }
        )
    )


def read_attribute_trends(spark: SparkSession, location: str) -> DataFrame:
    """Return the current entry count and average movie rating per release year, key and value."""
    avg_rating = rounded_ratio(sum_subtotals("vote_average"), "sum(rated)")
    grouped = Table(spark, location).read().groupBy(*_TREND_KEY_COLUMNS)
    return grouped.agg(
        *named_columns(entry_count="sum(entry_count)", avg_rating=avg_rating)
    )
