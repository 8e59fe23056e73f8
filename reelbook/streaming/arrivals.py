"""Streaming jobs that process movie deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelbook.attributes.labels import label_new_movies
from reelbook.functions.exact import non_null_weight, rounded_ratio, total, integer_sum
from reelbook.functions.money import FINANCES_KNOWN, PROFIT
from reelbook.functions.sql import named_columns
from reelbook.ingest.deliveries import new_movies, stamped
from reelbook.operators.joins import filter_by_batch_keys
from reelbook.operators.staging import materialize
from reelbook.sources.table import Watermarks, Table
from reelbook.sources.warehouse import Warehouse
from reelbook.streaming.runner import read_inbox, start
from reelbook.streaming.upserts import UpsertTable

_RECENCY_COLUMNS = ["exported_at", "arrival_no"]
_VERSION_STRUCT = f"struct({', '.join(_RECENCY_COLUMNS)}, release_year, vote_average, budget, revenue)"


def start_movie_import(
    spark: SparkSession, inbox: str, location: str, *, every: str | None = None
) -> StreamingQuery:
    """Insert new movies and their labels into the warehouse at ``location``. Assumes deliveries arrive in order."""
    Warehouse(spark, location).create()
    return start(
        stamped(read_inbox(spark, inbox, "movie_arrivals", in_order=True)),
        f"{location}/_progress/movie_import",
        lambda batch_df, watermarks: import_arrivals(
            Warehouse(batch_df.sparkSession, location), batch_df, watermarks
        ),
        every=every,
    )


def import_arrivals(
    warehouse: Warehouse, arrivals: DataFrame, watermarks: Watermarks
) -> None:
    """Insert the new movies from one micro-batch, along with their labels.

    Labels are committed first. Until the movies are committed, a retried batch identifies the same rows as new, so a
    failure between the two commits is safe.
    """
    if warehouse.movies.storage.has_reached(watermarks):
        return
    existing_df = filter_by_batch_keys(
        warehouse.movies.read(), arrivals, "movie_id", spread_by=["id"]
    )
    new_df = materialize(new_movies(arrivals, existing_df, ["arrival_no"]))
    if not warehouse.attributes.storage.has_reached(watermarks):
        label_new_movies(
            warehouse.attributes,
            new_df.withColumnRenamed("arrival_no", "id"),
            watermarks,
        )
    warehouse.movies.append(new_df, watermarks)
    for table in warehouse.tables.values():
        table.fold()


def start_yearly_totals(
    spark: SparkSession, inbox: str, location: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain totals per release year at ``location``, using the most recently exported version of each movie."""
    return start(
        read_inbox(spark, inbox, "movie_arrivals").selectExpr(
            "movie_id", f"{_VERSION_STRUCT} AS version"
        ),
        f"{location}/_progress",
        lambda batch_df, watermarks: update_yearly_totals(
            location, batch_df, watermarks
        ),
        every=every,
    )


def update_yearly_totals(
    location: str, arrivals: DataFrame, watermarks: Watermarks
) -> None:
    """Apply a micro-batch of ``(movie_id, version)`` rows, adding the latest versions and retracting superseded ones.

    Totals are committed before versions, because the deltas are computed against the previously stored versions.
    """
    spark = arrivals.sparkSession
    totals = Table(spark, f"{location}/totals")
    versions = UpsertTable(spark, f"{location}/versions", ["movie_id"], ["version"])

    candidates = arrivals.filter("movie_id IS NOT NULL").selectExpr(
        "movie_id", "version", "false AS stored"
    )
    if versions.storage.exists:
        existing_df = filter_by_batch_keys(
            versions.storage.read(), candidates, "movie_id"
        )
        candidates = candidates.union(
            existing_df.selectExpr("movie_id", "version", "true")
        )
    version_aggs = named_columns(
        version="max(version)", ousted="max(IF(stored, version, NULL))"
    )
    latest_df = candidates.groupBy("movie_id").agg(*version_aggs)
    changed_df = materialize(latest_df.filter("version IS DISTINCT FROM ousted"))

    if not totals.has_reached(watermarks):
        deltas = changed_df.selectExpr(
            "stack(2, version, 1, ousted, -1) AS (version, sign)"
        ).union(arrivals.filter("movie_id IS NULL").selectExpr("version", "1"))
        totals.replace(
            _apply_deltas(totals, deltas.select("version.*", "sign")), watermarks
        )
    versions.upsert(changed_df.drop("ousted"))


def _apply_deltas(totals: Table, deltas: DataFrame) -> DataFrame:
    metrics = {
        "movies": "sum(sign)",
        "rated": non_null_weight("vote_average", "sign"),
        "ratings": total("vote_average", "sign"),
        "revenue": integer_sum("revenue", "sign"),
        "profit": integer_sum(PROFIT, "sign"),
    }
    yearly_deltas = (
        deltas.filter(FINANCES_KNOWN)
        .groupBy("release_year")
        .agg(*named_columns(**metrics))
    )
    if not totals.exists:
        return yearly_deltas
    sum_aggs = named_columns(**{name: f"sum({name})" for name in metrics})
    return (
        yearly_deltas.unionByName(totals.read()).groupBy("release_year").agg(*sum_aggs)
    )


def read_yearly_totals(
    spark: SparkSession, location: str, *, first_year: int = 2000, last_year: int = 2023
) -> DataFrame:
    """Return the current yearly totals for movies with known finances, omitting years with no such movies."""
    totals = Table(spark, f"{location}/totals").read()
    return totals.filter(
        f"movies > 0 AND release_year BETWEEN {first_year:d} AND {last_year:d}"
    ).selectExpr(
        "release_year",
        "movies AS total_movies",
        f"{rounded_ratio('ratings', 'rated')} AS avg_rating",
        "revenue AS total_revenue",
        "profit AS total_profit",
    )
