"""Replay the streaming jobs over a dataset, restarting between deliveries and writing to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from reelbook.functions.labels import LABEL_KEYS
from reelbook.sources.dataset import read_table, table_path
from reelbook.sources.scratch import allocate_scratch_folder
from reelbook.sources.warehouse import Warehouse
from reelbook.streaming import arrivals, edits, runs
from reelbook.streaming.replay import replay


def stream_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly totals incrementally as arrivals update movies."""
    location = allocate_scratch_folder(spark, "yearly-totals")
    history = read_table(spark, data_dir, "movie_arrivals")
    replay(
        history,
        "arrival_no",
        lambda inbox: arrivals.start_yearly_totals(spark, inbox, location),
    )
    return arrivals.read_yearly_totals(spark, location)


def stream_latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest value of each movie attribute from a feed with late and duplicate edits."""
    location = allocate_scratch_folder(spark, "latest-attributes")
    history = read_table(spark, data_dir, "attribute_feed")
    replay(
        history,
        "entry_id",
        lambda inbox: edits.start_latest_attributes(spark, inbox, location),
    )
    return edits.read_latest_attributes(spark, location)


def stream_attribute_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attribute values per release year incrementally as feed entries arrive."""
    location = allocate_scratch_folder(spark, "attribute-trends")
    history = read_table(spark, data_dir, "attribute_feed")
    movies = read_table(spark, data_dir, "movies")
    replay(
        history,
        "entry_id",
        lambda inbox: edits.start_attribute_trends(
            spark, inbox, location, lambda: movies
        ),
    )
    return edits.read_attribute_trends(spark, location)


def stream_hourly_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run statistics per hour and category, updating them as late runs arrive."""
    location = allocate_scratch_folder(spark, "hourly-run-stats")
    history = read_table(spark, data_dir, "query_runs")
    replay(
        history,
        "seq",
        lambda inbox: runs.start_hourly_run_stats(spark, inbox, location),
    )
    return runs.read_hourly_run_stats(spark, location)


def stream_slow_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that took over three times the mean of their report's previous five runs."""
    location = allocate_scratch_folder(spark, "slow-run-alerts")
    history = read_table(spark, data_dir, "query_runs")
    replay(
        history, "seq", lambda inbox: runs.start_slow_run_alerts(spark, inbox, location)
    )
    return runs.read_slow_run_alerts(spark, location)
