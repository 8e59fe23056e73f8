"""Write one nested JSON summary per suite execution.

The number of pairs and categories in a suite is unbounded, so they are never collected into a single row. Instead, each
document is written as sorted text fragments: one per collection element and one for the JSON between collections.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbook.functions.sql import literal, literals, named_columns
from reelbook.operators.joins import lookup_join
from reelbook.operators.staging import materialize
from reelbook.runlog.categories import (
    FASTEST_CATEGORY,
    SLOWEST_CATEGORY,
    round_to_four_decimals,
)
from reelbook.runlog.pairs import KV_WON, compare_pairs
from reelbook.runlog.runs import fastest, slowest
from reelbook.sources.table import FORMAT_OPTIONS, Table

_RUN_STRUCT = "struct(seq, category, test_name, execution_time, row_count, finished_at AS timestamp)"
_PAIR_STRUCT = "struct(pair_id, test_name, kv_time, traditional_time, kv_rows, traditional_rows, winner, improvement)"
_NULL_CATEGORY_STATS = (
    "CAST(NULL AS struct<mean map<string, double>, std map<string, double>>)"
)


def write_suite_summaries(runs: DataFrame, pairs: DataFrame, folder: str) -> DataFrame:
    """Publish one JSON line per logged suite to ``<folder>/documents`` and return only the document headers.

    A header has the ``summary`` totals with the fastest and slowest run, the ``verdict`` on categories and pairs, and a
    ``timestamp``. The full document adds ``category_analysis`` (mean and standard deviation per category) and all
    ``comparison_results``.
    """
    category_stats = materialize(_aggregate_by_category(runs))
    headers = materialize(_build_suite_headers(category_stats, pairs))
    comparisons = compare_pairs(
        lookup_join(
            pairs, headers.select("suite_id"), ["suite_id"], spread_by=["pair_id"]
        )
    )
    non_null_categories = category_stats.filter("category IS NOT NULL")

    def build_suite_fragments(text_expr: str) -> DataFrame:
        return headers.select("suite_id", *named_columns(text=text_expr))

    def build_category_fragments(metric: str) -> DataFrame:
        return non_null_categories.select(
            "suite_id",
            "category",
            *named_columns(text=_to_json_members(f"map(category, {metric})")),
        )

    sections = [
        build_suite_fragments(
            f"""'{{' || {_to_json_members("struct(*)")} || ',"category_analysis":{{"mean":{{'"""
        ),
        build_category_fragments("mean_time"),
        build_suite_fragments(literal('},"std":{')),
        build_category_fragments("std_time"),
        build_suite_fragments(literal('}},"comparison_results":[')),
        comparisons.select(
            "suite_id", "pair_id", *named_columns(text=_to_json(_PAIR_STRUCT))
        ),
        build_suite_fragments(literal("]}")),
    ]
    details = comparisons.select(
        *named_columns(
            category_analysis=_NULL_CATEGORY_STATS,
            comparison_results=f"array({_PAIR_STRUCT})",
        )
    )
    documents_table = Table(runs.sparkSession, f"{folder}/documents")
    segment = documents_table.stage(
        _order_json_fragments(sections), "text", lineSep=" "
    )
    documents_table.commit(
        [segment],
        f"{headers.schema.toDDL()},{details.schema.toDDL()}",
        file_format="json",
    )
    return headers


def select_summary_metrics(documents: DataFrame) -> DataFrame:
    """Flatten the key metrics of the summary documents into one row per suite."""
    return documents.selectExpr(
        "suite_id",
        "summary.total_tests",
        "summary.total_time",
        "summary.average_time",
        "summary.fastest_test.test_name AS fastest_test",
        "summary.slowest_test.test_name AS slowest_test",
        "verdict.*",
    )


def _aggregate_by_category(runs: DataFrame) -> DataFrame:
    return runs.groupBy("suite_id", "category").agg(
        *named_columns(
            tests="count(*)",
            time="sum(execution_time)",
            mean_time=round_to_four_decimals("avg(execution_time)"),
            std_time=round_to_four_decimals("stddev_samp(execution_time)"),
            fastest=fastest(_RUN_STRUCT),
            slowest=slowest(_RUN_STRUCT),
        )
    )


def _build_suite_headers(category_stats: DataFrame, pairs: DataFrame) -> DataFrame:
    summary = """struct(sum(tests) AS total_tests, sum(time) AS total_time, sum(time) / sum(tests) AS average_time,
                        min_by(fastest, struct(fastest.execution_time, fastest.seq)) AS fastest_test,
                        min_by(slowest, struct(-slowest.execution_time, slowest.seq)) AS slowest_test)"""
    extremes = {
        "fastest_category": f"({FASTEST_CATEGORY}).category",
        "slowest_category": f"({SLOWEST_CATEGORY}).category",
    }
    verdict = """struct(fastest_category, slowest_category, coalesce(comparisons, 0) AS comparisons,
                        coalesce(kv_wins, 0) AS kv_wins, coalesce(comparisons - kv_wins, 0) AS traditional_wins)"""
    suite_stats = category_stats.groupBy("suite_id").agg(
        *named_columns(summary=summary, **extremes)
    )
    win_counts = pairs.groupBy("suite_id").agg(
        *named_columns(comparisons="count(*)", kv_wins=f"count_if({KV_WON})")
    )
    trailing_cols = named_columns(verdict=verdict, timestamp="localtimestamp()")
    return suite_stats.join(win_counts, "suite_id", "left").select(
        "suite_id", "summary", *trailing_cols
    )


def _order_json_fragments(sections: list[DataFrame]) -> DataFrame:
    """Sort each suite's fragments into document order, adding commas within sections and newlines between documents."""
    indexed_sections = (
        section.withColumn("section", F.lit(index))
        for index, section in enumerate(sections)
    )
    fragments = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), indexed_sections
    )
    sort_keys = ["suite_id", "section", "category", "pair_id"]
    needs_comma = (
        F.row_number().over(Window.partitionBy(*sort_keys[:2]).orderBy(*sort_keys[2:]))
        > 1
    )
    ordered = (
        fragments.repartition("suite_id")
        .withColumn("follows_member", needs_comma)
        .sortWithinPartitions(*sort_keys)
    )
    # The lower 33 bits of this ID are the row index within the partition, and therefore within the output file.
    flagged = ordered.withColumn(
        "starts_file", F.monotonically_increasing_id() % (1 << 33) == 0
    )
    separator = r"CASE WHEN follows_member THEN ',' WHEN section = 0 AND NOT starts_file THEN '\n' ELSE '' END"
    return flagged.selectExpr(f"{separator} || text")


def _to_json(expr: str) -> str:
    options = FORMAT_OPTIONS["json"]
    return f"to_json({expr}, map({literals(text for option in options.items() for text in option)}))"


def _to_json_members(expr: str) -> str:
    """Build SQL that serializes a struct or map to JSON without the enclosing braces."""
    return f"substring({_to_json(expr)}, 2, length({_to_json(expr)}) - 2)"
