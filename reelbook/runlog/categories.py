"""Statistics per report category for bar charts, box plots, pie charts and heat maps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns
from reelbook.operators.joins import lookup_join
from reelbook.operators.ordinals import with_ordinal
from reelbook.operators.quantiles import exact_quantiles
from reelbook.operators.staging import prepare_aggregate_for_join

# Aggregate expressions over (category, mean_time) rows. Ties are broken by category name, ascending.
_MIN_CATEGORY_TEMPLATE = "min_by(struct(category, mean_time), struct({}, category)) FILTER (WHERE category IS NOT NULL)"
FASTEST_CATEGORY = _MIN_CATEGORY_TEMPLATE.format("mean_time")
SLOWEST_CATEGORY = _MIN_CATEGORY_TEMPLATE.format("-mean_time")

IQR_MULTIPLIER = 1.5


def round_to_four_decimals(expr: str) -> str:
    """Build SQL that rounds half to even at four decimal places, as used for category statistics."""
    return f"bround({expr}, 4)"


def _filter_categorised_runs(runs: DataFrame) -> DataFrame:
    return runs.filter("category IS NOT NULL")


def category_stats(runs: DataFrame) -> DataFrame:
    """Aggregate execution times and row counts per category. The sample standard deviation is null for a single run."""
    agg_exprs = named_columns(
        run_count="count(*)",
        mean_time=round_to_four_decimals("avg(execution_time)"),
        std_time=round_to_four_decimals("stddev_samp(execution_time)"),
        min_time=round_to_four_decimals("min(execution_time)"),
        max_time=round_to_four_decimals("max(execution_time)"),
        total_time=round_to_four_decimals("sum(execution_time)"),
        mean_rows=round_to_four_decimals("avg(row_count)"),
        total_rows="sum(row_count)",
    )
    return _filter_categorised_runs(runs).groupBy("category").agg(*agg_exprs)


def category_extremes(runs: DataFrame) -> DataFrame:
    """Return the fastest and slowest categories by rounded mean execution time."""
    extremes = category_stats(runs).agg(
        *named_columns(fastest=FASTEST_CATEGORY, slowest=SLOWEST_CATEGORY)
    )
    unpivoted = extremes.selectExpr(
        "stack(2, 'fastest', fastest, 'slowest', slowest) AS (extreme, found)"
    )
    return unpivoted.filter("found IS NOT NULL").select("extreme", "found.*")


def category_shares(runs: DataFrame) -> DataFrame:
    """Return each category's run count and total time, with their percentages of the totals across categories."""
    agg_exprs = named_columns(run_count="count(*)", total_time="sum(execution_time)")
    category_totals = _filter_categorised_runs(runs).groupBy("category").agg(*agg_exprs)
    grand_totals = category_totals.agg(
        F.expr("struct(sum(run_count) AS runs, sum(total_time) AS time)")
    ).scalar()
    percent_cols = named_columns(
        run_percent="run_count / overall.runs * 100",
        time_percent="try_divide(total_time, overall.time) * 100",
    )
    return category_totals.withColumn("overall", grand_totals).select(
        "category", "run_count", "total_time", *percent_cols
    )


def category_distribution(runs: DataFrame) -> DataFrame:
    """Compute box plot statistics per category: exact quartiles, whiskers and low and high outlier counts.

    The fences lie 1.5 * IQR below Q1 and above Q3. Each whisker ends at the most extreme time within its fence.
    """
    times = _filter_categorised_runs(runs).select(
        "category", "execution_time", F.spark_partition_id().alias("origin")
    )
    quartiles = {"q1": 0.25, "median_time": 0.5, "q3": 0.75}
    box_stats = prepare_aggregate_for_join(
        exact_quantiles(
            times, ["category"], "execution_time", quartiles, run_count="count(*)"
        )
    )
    low_fence = f"q1 - {IQR_MULTIPLIER}D * (q3 - q1)"
    high_fence = f"q3 + {IQR_MULTIPLIER}D * (q3 - q1)"
    agg_exprs = named_columns(
        low_whisker=f"least(q1, min(IF(execution_time >= {low_fence}, execution_time, NULL)))",
        high_whisker=f"greatest(q3, max(IF(execution_time <= {high_fence}, execution_time, NULL)))",
        low_outliers=f"count_if(execution_time < {low_fence})",
        high_outliers=f"count_if(execution_time > {high_fence})",
    )
    return (
        lookup_join(times, box_stats, ["category"], spread_by=times.columns)
        .groupBy(*box_stats.columns)
        .agg(*agg_exprs)
    )


def run_ordinals(runs: DataFrame) -> DataFrame:
    """Assign each run a zero-based ordinal within its category, in log order across all suites."""
    categorised_runs = _filter_categorised_runs(runs).select(
        "category", "seq", "test_name", "execution_time"
    )
    numbered_runs = with_ordinal(categorised_runs, ["category"], ["seq"])
    return numbered_runs.select(
        "category", "ordinal", "seq", "test_name", "execution_time"
    )


def time_matrix(runs: DataFrame) -> DataFrame:
    """Collect execution times per suite and category in log order, zero-padded to the suite's longest array.

    Each array holds runs from a single suite execution. For logs not split into suites, use ``run_ordinals``.
    """
    categorised_runs = _filter_categorised_runs(runs).selectExpr(
        "suite_id", "category", "struct(seq, execution_time) AS run"
    )
    # Derive the padded widths from counts and shuffle them with the runs to avoid shuffling the collected arrays.
    counts = categorised_runs.groupBy("suite_id", "category").count()
    widths = counts.selectExpr(
        "suite_id", "category", "max(count) OVER (PARTITION BY suite_id) AS width"
    )
    times_expr = "concat(sort_array(collect_list(run)).execution_time, array_repeat(0D, int(max(width) - count(run))))"
    grouped = categorised_runs.unionByName(widths, allowMissingColumns=True).groupBy(
        "suite_id", "category"
    )
    return grouped.agg(*named_columns(run_count="count(run)", times=times_expr))
