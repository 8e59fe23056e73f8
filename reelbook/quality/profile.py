"""Column completeness profiling and plausibility checks for the catalogue."""

from collections.abc import Mapping
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame

from reelbook.functions.sql import literal, named_columns
from reelbook.schemas import CATALOGUE, NUMERIC_COLUMNS

IMPLAUSIBLE_VALUE_RULES = {
    "negative_amount": "budget < 0 OR revenue < 0",
    "tiny_budget": "budget BETWEEN 1 AND 9999",
    "rating_out_of_range": "vote_average NOT BETWEEN 0 AND 10",
    "rating_without_votes": "vote_average > 0 AND vote_count = 0",
    "runtime_out_of_range": "runtime NOT BETWEEN 0 AND 600",
    "year_differs_from_date": "release_year != year(release_date)",
    "revenue_before_release": "revenue > 0 AND status != 'Released'",
}

# Profile in batches: the code Spark generates for all 44 columns at once is too large for the JVM to compile.
_COLUMNS_PER_SCAN = 15


def column_fill_report(movies: DataFrame) -> DataFrame:
    """Return the null, blank and zero counts for each catalogue column, and the share of remaining rows.

    Imports silently fill columns missing from the source export with nulls. Use this report to detect them.
    """
    batch_profiles = [
        movies.agg(
            *named_columns(
                profiles=f"array({', '.join(_profile_column(*column) for column in columns)})"
            )
        )
        for columns in batched(CATALOGUE.items(), _COLUMNS_PER_SCAN)
    ]
    counts = reduce(DataFrame.union, batch_profiles).selectExpr("inline(profiles)")
    filled_share = (
        "try_divide(total_rows - null_rows - blank_rows - zero_rows, total_rows)"
    )
    return counts.select("*", *named_columns(filled_share=filled_share))


def _profile_column(column: str, data_type: str) -> str:
    blank_count = f"count_if(trim({column}) = '')" if data_type == "string" else "0L"
    zero_count = f"count_if({column} = 0)" if column in NUMERIC_COLUMNS else "0L"
    return (
        f"struct('{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS null_rows, "
        f"{blank_count} AS blank_rows, {zero_count} AS zero_rows)"
    )


def implausible_figures(
    movies: DataFrame, *, rules: Mapping[str, str] = IMPLAUSIBLE_VALUE_RULES
) -> DataFrame:
    """Return one row per movie and violated rule. These values pass import type checks, so they reach the reports."""
    violation_exprs = ", ".join(
        f"IF({condition}, {literal(rule)}, NULL)" for rule, condition in rules.items()
    )
    return movies.selectExpr(
        "id", "movie_id", "title", f"explode(array({violation_exprs})) AS rule"
    ).filter("rule IS NOT NULL")
