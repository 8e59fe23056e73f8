"""Approximate aggregations over full cast lists. Both use fixed-size mergeable sketches to avoid shuffling names."""

import math

from pyspark.sql import DataFrame

from reelbook.functions.lists import explode_items
from reelbook.functions.sql import named_columns

# 2**14 registers give HyperLogLog a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14


def _explode_cast_credits(movies: DataFrame) -> DataFrame:
    return explode_items(movies, "cast_members", "person").filter("person != ''")


def approx_cast_per_year(movies: DataFrame) -> DataFrame:
    """Return exact credit counts and approximate distinct cast counts per year, including "unknown" and "all" rows."""
    yearly_sketches = (
        _explode_cast_credits(movies)
        .groupBy("release_year")
        .agg(
            *named_columns(
                credits="count(*)",
                people=f"hll_sketch_agg(person, {_HLL_PRECISION_BITS})",
            )
        )
        .selectExpr(
            "coalesce(string(release_year), 'unknown') AS year_label",
            "credits",
            "people",
        )
    )
    overall_sketch = yearly_sketches.agg(
        *named_columns(
            year_label="'all'",
            credits="coalesce(sum(credits), 0)",
            people="hll_union_agg(people)",
        )
    )
    return yearly_sketches.union(overall_sketch).selectExpr(
        "year_label", "credits", "hll_sketch_estimate(people) AS distinct_people"
    )


def frequent_cast_members(movies: DataFrame, *, share: float = 0.002) -> DataFrame:
    """Return every cast member with at least ``share`` of all credits, and none with less than ``share / 2``.

    The error in each estimated count is at most ``share / 8`` of all credits.
    """
    # The frequent-items sketch has an error bound of 3.5 / max_items_tracked of the total count.
    max_items_tracked = math.ceil(3.5 * 8 / share)
    top_k = _explode_cast_credits(movies).agg(
        *named_columns(
            total_credits="count(*)",
            people=f"approx_top_k(person, {math.ceil(2 / share)}, {max_items_tracked})",
        )
    )
    estimates = top_k.selectExpr(
        "inline(people) AS (person, estimated_credits)", "total_credits"
    )
    return estimates.filter(f"estimated_credits >= {0.75 * share}D * total_credits")
