"""Entry points for run log analyses on a dataset folder. Any output files are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.runlog import analysis, categories, json_logs, pairs, runs, summary
from reelbook.sources.dataset import read_table
from reelbook.sources.scratch import allocate_scratch_folder


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count and the total, mean and exact median execution time."""
    return runs.run_totals(read_table(spark, data_dir, "query_runs"))


def run_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records of the fastest and slowest runs."""
    return runs.run_extremes(read_table(spark, data_dir, "query_runs"))


def time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with the least-squares fit of execution time against row count."""
    return runs.time_trend(read_table(spark, data_dir, "query_runs"))


def daily_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each report's daily mean execution time with its mean over the preceding seven days."""
    return runs.daily_slowdowns(read_table(spark, data_dir, "query_runs"))


def approx_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 times per report from one mergeable sketch, with relative rank error <= 1/accuracy."""
    return runs.approx_time_quantiles(read_table(spark, data_dir, "query_runs"))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate execution times and row counts per category."""
    return categories.category_stats(read_table(spark, data_dir, "query_runs"))


def category_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest and slowest categories by rounded mean execution time."""
    return categories.category_extremes(read_table(spark, data_dir, "query_runs"))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's run count and total time, with their percentages of the totals across categories."""
    return categories.category_shares(read_table(spark, data_dir, "query_runs"))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per category: exact quartiles, whiskers and low and high outlier counts."""
    return categories.category_distribution(read_table(spark, data_dir, "query_runs"))


def run_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each run a zero-based ordinal within its category, in log order across all suites."""
    return categories.run_ordinals(read_table(spark, data_dir, "query_runs"))


def time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect execution times per suite and category in log order, zero-padded to the suite's longest array."""
    return categories.time_matrix(read_table(spark, data_dir, "query_runs"))


def compare_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each pair's ``winner`` and ``improvement`` (percentage of the slower time saved)."""
    return pairs.compare_pairs(read_table(spark, data_dir, "paired_runs"))


def win_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win counts, win percentages and the overall winner for stored versus inline labels."""
    return pairs.win_tally(read_table(spark, data_dir, "paired_runs"))


def suite_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary document for each suite and return its key metrics."""
    logs = read_table(spark, data_dir, "query_runs"), read_table(
        spark, data_dir, "paired_runs"
    )
    return summary.select_summary_metrics(
        summary.write_suite_summaries(*logs, allocate_scratch_folder(spark, "results"))
    )


def export_runs_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the run log as JSON Lines and read the exported runs back."""
    export_table = json_logs.export_runs_json(
        read_table(spark, data_dir, "query_runs"),
        allocate_scratch_folder(spark, "results"),
    )
    return json_logs.read_exported_runs(export_table)


def load_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived JSON logs into a single runs table, quarantining malformed files."""
    return json_logs.load_result_files(
        read_table(spark, data_dir, "result_files"),
        allocate_scratch_folder(spark, "results"),
    )


def analyse_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all timing analyses of the archived JSON logs and return the key metrics per category."""
    return analysis.analyse_result_files(
        read_table(spark, data_dir, "result_files"),
        allocate_scratch_folder(spark, "results"),
    )


def fair_win_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins per query, using only pairs where both runs have a positive time and a non-empty result."""
    return pairs.fair_win_tally(read_table(spark, data_dir, "paired_runs"))
