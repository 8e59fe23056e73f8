"""Streaming jobs for the live run log. Duplicate runs, which share a ``seq``, are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbook.functions.sql import named_columns
from reelbook.operators.ordinals import with_ordinal
from reelbook.sources.table import Watermarks, Table
from reelbook.streaming.runner import read_inbox, start, deduplicate_stream
from reelbook.streaming.upserts import UpsertTable

# Split each report's runs into blocks of this size so their rolling baselines can be computed in parallel.
RUNS_PER_BLOCK = 10_000

_RUN_COLUMNS = ["seq", "suite_id", "test_name", "execution_time"]


def _open_hourly_stats_table(spark: SparkSession, location: str) -> UpsertTable:
    return UpsertTable(spark, location, ["hour_start", "category"], ["run_count"])


def start_hourly_run_stats(
    spark: SparkSession, inbox: str, location: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain statistics per hourly window and category at ``location``. Late runs update windows of any age."""
    metrics = {
        "run_count": "count(*)",
        "empty_runs": "count_if(row_count = 0)",
        "mean_time": "avg(execution_time)",
        "max_time": "max(execution_time)",
    }
    hourly_stats = (
        deduplicate_stream(read_inbox(spark, inbox, "query_runs"), "seq")
        .groupBy(F.window("finished_at", "1 hour"), "category")
        .agg(*named_columns(**metrics))
        .selectExpr("window.start AS hour_start", "category", *metrics)
    )
    return start(
        hourly_stats,
        f"{location}/_progress",
        lambda batch_df, watermarks: _open_hourly_stats_table(spark, location).upsert(
            batch_df, watermarks
        ),
        every=every,
        output_mode="update",
    )


def read_hourly_run_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return the current statistics for each hour and category that has runs."""
    return _open_hourly_stats_table(spark, location).read()


def start_slow_run_alerts(
    spark: SparkSession,
    inbox: str,
    location: str,
    *,
    baseline_runs: int = 5,
    factor: float = 3.0,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert at ``location`` for each run slower than ``factor`` times the mean of its report's recent runs.

    Deliveries should arrive in ``seq`` order. A run whose ``seq`` does not exceed the maximum of earlier batches is a
    duplicate or arrived too late to evaluate, and is quarantined in the ``out_of_order`` table.
    """
    return start(
        read_inbox(spark, inbox, "query_runs", in_order=True),
        f"{location}/_progress",
        lambda batch_df, watermarks: raise_alerts(
            location, batch_df, watermarks, baseline_runs, factor
        ),
        every=every,
    )


def raise_alerts(
    location: str,
    runs: DataFrame,
    watermarks: Watermarks,
    baseline_runs: int,
    factor: float,
) -> None:
    """Append alerts for one micro-batch. The only state is each report's recent runs, committed after the alerts."""
    spark = runs.sparkSession
    runs = runs.select(*_RUN_COLUMNS)
    alerts = Table(spark, f"{location}/alerts")
    recent_runs = Table(spark, f"{location}/recent_runs")
    if recent_runs.has_reached(watermarks):
        return
    is_new = "true"
    if (
        recent_runs.exists
        and (last_seq := recent_runs.read().agg(F.max("seq")).first()[0]) is not None
    ):
        is_new = f"seq > {last_seq}"
        _quarantine_runs(
            Table(spark, f"{location}/out_of_order"),
            runs.filter(f"NOT {is_new}").distinct(),
            watermarks,
        )
        runs = runs.filter(is_new).unionByName(recent_runs.read())
    # Rank newest first, so a run's predecessors follow it and the most recent runs have the lowest ranks.
    ranked_df = with_ordinal(
        runs.distinct().withColumn("recency", F.expr("~seq")),
        ["test_name"],
        ["recency"],
        "age",
    )

    if not alerts.has_reached(watermarks):
        is_slow = f"{is_new} AND baseline_time > 0 AND execution_time > {float(factor)}D * baseline_time"
        alerts.append(
            _with_baseline(ranked_df, baseline_runs).filter(is_slow), watermarks
        )
        alerts.fold(_sort_by_seq)
    recent_runs.replace(
        ranked_df.filter(f"age < {baseline_runs:d}").select(*_RUN_COLUMNS), watermarks
    )


def _quarantine_runs(table: Table, runs: DataFrame, watermarks: Watermarks) -> None:
    if not table.has_reached(watermarks) and not runs.isEmpty():
        table.append(runs, watermarks)
        table.fold(_sort_by_seq)


def _sort_by_seq(runs: DataFrame) -> DataFrame:
    return runs.orderBy("seq")


def _with_baseline(ranked_df: DataFrame, baseline_runs: int) -> DataFrame:
    """Add ``baseline_time``, the mean execution time of the previous ``baseline_runs`` runs, or null if too few exist.

    Each block's first rows are replicated into the preceding block so that windows can span block boundaries.
    """
    block_size = max(RUNS_PER_BLOCK, baseline_runs)
    block_id = f"age DIV {block_size}"
    blocks = f"explode(IF(age % {block_size} < {baseline_runs:d}, array({block_id}, {block_id} - 1), array({block_id})))"
    window = f"""OVER (PARTITION BY test_name, block ORDER BY age
                       ROWS BETWEEN 1 FOLLOWING AND {baseline_runs:d} FOLLOWING)"""
    baseline = (
        f"IF(count(*) {window} = {baseline_runs:d}, avg(execution_time) {window}, NULL)"
    )
    baseline_df = ranked_df.withColumn("block", F.expr(blocks)).withColumn(
        "baseline_time", F.expr(baseline)
    )
    return baseline_df.filter(f"block = {block_id}").select(
        *_RUN_COLUMNS, "baseline_time"
    )


def read_slow_run_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return all slow-run alerts recorded so far."""
    return Table(spark, f"{location}/alerts").read()
