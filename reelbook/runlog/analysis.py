"""End-to-end timing analysis job that turns the suites' JSON logs into tables for the execution time charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns
from reelbook.operators.ordinals import with_ordinal
from reelbook.runlog import categories, runs
from reelbook.runlog.json_logs import MALFORMED_FILES, parse_result_files
from reelbook.schemas import TABLES
from reelbook.sources.table import publish

ANALYSES = (
    runs.run_totals,
    runs.run_extremes,
    categories.category_stats,
    categories.category_extremes,
    categories.category_distribution,
    categories.category_shares,
    runs.time_trend,
    categories.time_matrix,
)

_IS_COMPLETE_RUN = " AND ".join(
    f"{name} IS NOT NULL"
    for name in ("test_name", "execution_time", "row_count", "finished_at")
)


def analyse_result_files(files: DataFrame, results_folder: str) -> DataFrame:
    """Publish each analysis to ``<results_folder>/<name>`` and return the key metrics per category.

    Each input file becomes one suite in the published ``run_log``. Malformed files go to ``unsound_files``, and runs
    missing a name, execution time, row count or timestamp go to ``incomplete_runs``. A rerun overwrites all outputs.
    """
    parsed_runs, malformed_files = parse_result_files(files)
    publish(malformed_files, f"{results_folder}/{MALFORMED_FILES}")
    publish(
        parsed_runs.filter(f"NOT ({_IS_COMPLETE_RUN})"),
        f"{results_folder}/incomplete_runs",
    )
    numbered_runs = with_ordinal(
        parsed_runs.filter(_IS_COMPLETE_RUN), [], ["file_id", "record_no"]
    )
    run_log = numbered_runs.withColumns(
        {"seq": F.col("ordinal") + 1, "suite_id": F.col("file_id")}
    )
    run_log = publish(
        run_log.select(*TABLES["query_runs"]), f"{results_folder}/run_log"
    ).read()
    tables = {
        func.__name__: publish(
            func(run_log), f"{results_folder}/{func.__name__}"
        ).read()
        for func in ANALYSES
    }

    overview = (
        tables["category_shares"]
        .join(
            tables["time_matrix"]
            .groupBy("category")
            .agg(*named_columns(suite_count="count(*)")),
            "category",
        )
        .join(tables["category_stats"].select("category", "total_rows"), "category")
        .join(
            tables["category_distribution"].select(
                "category", "median_time", "high_outliers"
            ),
            "category",
        )
    )
    metric_cols = [
        "run_count",
        "suite_count",
        "total_time",
        "time_percent",
        "total_rows",
        "median_time",
        "high_outliers",
    ]
    return overview.select("category", *metric_cols)
