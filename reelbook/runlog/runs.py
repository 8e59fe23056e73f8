"""Overall and per-report statistics for the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns
from reelbook.operators.quantiles import exact_quantiles


def fastest(expr: str) -> str:
    """Build a SQL aggregate that returns ``expr`` for the fastest run, breaking ties by lowest ``seq``."""
    return f"min_by({expr}, struct(execution_time, seq))"


def slowest(expr: str) -> str:
    """Build a SQL aggregate that returns ``expr`` for the slowest run, breaking ties by lowest ``seq``."""
    return f"min_by({expr}, struct(-execution_time, seq))"


def run_totals(runs: DataFrame) -> DataFrame:
    """Return the run count and the total, mean and exact median execution time."""
    return exact_quantiles(
        runs.select("execution_time"),
        [],
        "execution_time",
        {"median_time": 0.5},
        total_tests="count(*)",
        total_time="sum(execution_time)",
        average_time="avg(execution_time)",
    )


def run_extremes(runs: DataFrame) -> DataFrame:
    """Return the full records of the fastest and slowest runs."""
    extremes = runs.agg(
        *named_columns(fastest=fastest("struct(*)"), slowest=slowest("struct(*)"))
    ).filter("fastest IS NOT NULL")
    unpivoted = extremes.selectExpr(
        "stack(2, 'fastest', fastest, 'slowest', slowest) AS (extreme, run)"
    )
    return unpivoted.select("extreme", "run.*")


def time_trend(runs: DataFrame) -> DataFrame:
    """Return each run with the least-squares fit of execution time against row count (null if all counts are equal)."""
    regression_expr = """IF(min(row_count) < max(row_count),
                 struct(regr_slope(execution_time, row_count) AS slope,
                        regr_intercept(execution_time, row_count) AS intercept),
                 NULL)"""
    fitted = runs.withColumn("line", runs.agg(F.expr(regression_expr)).scalar())
    return fitted.selectExpr(
        "seq",
        "row_count",
        "execution_time",
        "line.*",
        "line.intercept + line.slope * row_count AS fitted_time",
    )


def daily_slowdowns(
    runs: DataFrame, *, days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Compare each report's daily mean time with the mean of all its runs in the preceding ``days`` calendar days.

    Runs are pre-aggregated to one row per report and day, so the window stays small regardless of the run count.
    """
    daily_totals = runs.groupBy(
        "test_name", *named_columns(run_date="CAST(finished_at AS DATE)")
    ).agg(*named_columns(run_count="count(*)", total_time="sum(execution_time)"))
    trailing_window = f"""OVER (PARTITION BY test_name ORDER BY unix_date(run_date)
                       RANGE BETWEEN {days:d} PRECEDING AND 1 PRECEDING)"""
    mean_cols = named_columns(
        mean_time="total_time / run_count",
        baseline_time=f"sum(total_time) {trailing_window} / sum(run_count) {trailing_window}",
    )
    return (
        daily_totals.select("test_name", "run_date", "run_count", *mean_cols)
        .withColumn(
            "slowdown", F.expr("IF(baseline_time > 0, mean_time / baseline_time, NULL)")
        )
        .withColumn("is_slow", F.expr(f"coalesce(slowdown > {float(factor)}D, false)"))
    )


def approx_time_quantiles(runs: DataFrame, *, accuracy: int = 4_000) -> DataFrame:
    """Estimate p50, p95 and p99 times per report from one mergeable sketch, with relative rank error <= 1/accuracy."""
    quantiles = runs.groupBy("test_name").agg(
        *named_columns(
            run_count="count(*)",
            times=f"percentile_approx(execution_time, array(0.5, 0.95, 0.99), {accuracy:d})",
        )
    )
    return quantiles.selectExpr(
        "test_name",
        "run_count",
        "times[0] AS p50",
        "times[1] AS p95",
        "times[2] AS p99",
    )
