"""Report benchmark suites. They write the JSON logs that ``reelbook.runlog`` analyses.

Reports run sequentially so that they do not affect each other's timings. Every execution is appended to the
logs in the results folder under its own ``suite_id``.
"""

import time
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelbook.plans.report import Report
from reelbook.reports import (
    breakdowns,
    credits,
    genres,
    inline,
    listings,
    rankings,
    years,
)
from reelbook.runlog.pairs import compare_pairs
from reelbook.runlog.summary import write_suite_summaries
from reelbook.schemas import TABLES
from reelbook.sources.local import from_records
from reelbook.sources.table import Table
from reelbook.sources.warehouse import Warehouse

# Reports by category, in execution order.
Suite = Mapping[str | None, Sequence[Report]]

SHORT_SUITE: Suite = {
    None: (
        Report(rankings.top_rated, by_votes=False, limit=100),
        Report(listings.movie_categories),
        Report(years.yearly_report, first_year=2010),
        Report(breakdowns.rating_budget_matrix),
        Report(rankings.text_search, terms=["action"], above=None, limit=50),
        Report(genres.genre_rating_report),
    )
}

FULL_SUITE: Suite = {
    "Simple": (
        Report(rankings.top_rated),
        Report(rankings.movies_of_year),
        Report(rankings.high_budget),
        Report(rankings.long_movies),
        Report(rankings.recent_movies),
    ),
    "Complex": (
        Report(listings.movie_categories),
        Report(listings.runtime_profitability),
        Report(breakdowns.three_label_matrix),
        Report(rankings.text_search),
        Report(rankings.financial_ranking),
    ),
    "Very Complex": (
        Report(years.yearly_report),
        Report(credits.company_report),
        Report(genres.genre_report),
        Report(years.industry_trends),
        Report(credits.actor_report),
    ),
    "Key-Value": (
        Report(breakdowns.attribute_summary),
        Report(breakdowns.attribute_trends),
    ),
}

# The same query using stored labels and using inline labels. The results differ where labels are stale or missing.
STORAGE_PAIRS = {
    "one_label": (
        Report(listings.rating_labels_kv),
        Report(inline.rating_labels_inline),
    ),
    "two_labels": (Report(listings.two_labels_kv), Report(inline.coarse_labels_top)),
    "label_counts": (
        Report(breakdowns.rating_distribution_kv),
        Report(inline.rating_distribution_inline),
    ),
}

_RUN_SCHEMA = {"run_no": "int", **TABLES["query_runs"]}
_PAIR_SCHEMA = {
    "pair_no": "int",
    "kv_report": "string",
    "traditional_report": "string",
    **TABLES["paired_runs"],
}


def short_report_suite(warehouse: Warehouse, results_folder: str) -> DataFrame:
    """Benchmark the six-report suite and return the logged runs."""
    return run_suite(warehouse, results_folder, SHORT_SUITE, _next_id())


def full_report_suite(
    warehouse: Warehouse, results_folder: str, *, compare_storage: bool = False
) -> DataFrame:
    """Benchmark the seventeen-report suite, write its summary to ``summaries/<suite_id>`` and return the logged runs.

    With ``compare_storage``, also run the storage comparison and include it in the summary.
    """
    suite_id = _next_id()
    runs = run_suite(warehouse, results_folder, FULL_SUITE, suite_id)
    if compare_storage:
        pairs = storage_comparison_suite(warehouse, results_folder, suite_id=suite_id)
    else:
        pairs = from_records(warehouse.spark, [], _PAIR_SCHEMA)
    write_suite_summaries(runs, pairs, f"{results_folder}/summaries/{suite_id}")
    return runs


def run_suite(
    warehouse: Warehouse, results_folder: str, suite: Suite, suite_id: int
) -> DataFrame:
    """Benchmark each report in a suite, append the runs to ``run_log`` and return them as read back from the log."""
    tables = warehouse.read()
    runs = []
    for category, reports in suite.items():
        for report in reports:
            seconds, row_count = _time(report, *tables)
            runs.append(
                {
                    "run_no": len(runs) + 1,
                    "seq": _next_id(),
                    "suite_id": suite_id,
                    "category": category,
                    "test_name": report.name,
                    "execution_time": seconds,
                    "row_count": row_count,
                    "finished_at": datetime.now(UTC).replace(tzinfo=None),
                }
            )
    log_entries = from_records(warehouse.spark, runs, _RUN_SCHEMA).withColumnRenamed(
        "finished_at", "timestamp"
    )
    log = Table(warehouse.spark, f"{results_folder}/run_log")
    return log.append(log_entries, file_format="json").withColumnRenamed(
        "timestamp", "finished_at"
    )


def storage_comparison_suite(
    warehouse: Warehouse, results_folder: str, *, suite_id: int | None = None
) -> DataFrame:
    """Benchmark three queries with stored and inline labels, append the comparisons to ``pair_log`` and return them."""
    tables = warehouse.read()
    suite_id = suite_id or _next_id()
    pairs = []
    for test_name, reports in STORAGE_PAIRS.items():
        pair = {
            "pair_no": len(pairs) + 1,
            "pair_id": _next_id(),
            "suite_id": suite_id,
            "test_name": test_name,
        }
        for variant, report in zip(("kv", "traditional"), reports, strict=True):
            seconds, row_count = _time(report, *tables)
            pair |= {
                f"{variant}_report": report.name,
                f"{variant}_time": seconds,
                f"{variant}_rows": row_count,
            }
        pairs.append(pair)
    log = Table(warehouse.spark, f"{results_folder}/pair_log")
    return log.append(
        compare_pairs(from_records(warehouse.spark, pairs, _PAIR_SCHEMA)),
        file_format="json",
    )


def read_run_log(spark: SparkSession, results_folder: str) -> DataFrame:
    """Read all runs logged in a results folder, using the ``query_runs`` schema."""
    runs = Table(spark, f"{results_folder}/run_log").read()
    return runs.withColumnRenamed("timestamp", "finished_at").select(
        *TABLES["query_runs"]
    )


def read_pair_log(spark: SparkSession, results_folder: str) -> DataFrame:
    """Read all pairs logged in a results folder, using the ``paired_runs`` schema."""
    return (
        Table(spark, f"{results_folder}/pair_log").read().select(*TABLES["paired_runs"])
    )


def _time(
    report: Report, movies: DataFrame, attributes: DataFrame
) -> tuple[float, int]:
    """Return a report's elapsed seconds and row count. Unlike ``count``, the ``noop`` sink avoids column pruning."""
    start_time = time.perf_counter()
    observation = Observation()
    report.build(movies, attributes).observe(
        observation, F.expr("count(*) AS rows")
    ).write.save(format="noop", mode="append")
    return time.perf_counter() - start_time, observation.get["rows"]


def _next_id() -> int:
    """Return the epoch time in microseconds, which preserves log order across executions without a shared counter."""
    return time.time_ns() // 1_000
