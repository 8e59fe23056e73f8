"""Breakdowns of the catalogue by stored attribute values.

These reports join attributes to movies on ``movie_id``. Movies are pre-aggregated by join key to avoid a
many-to-many row explosion when a key is duplicated on both sides.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.exact import (
    MILLION,
    ratio,
    rounded_ratio,
    limb_sum_exprs,
    total,
    sum_subtotals,
)
from reelbook.functions.labels import BUDGET_KEY, RATING_KEY, RUNTIME_KEY
from reelbook.functions.money import FINANCES_KNOWN
from reelbook.functions.sql import aliased_exprs, literals, named_columns
from reelbook.operators.joins import Salting, lookup_join
from reelbook.operators.staging import materialize

_RATING_SUM = sum_subtotals("vote_average")


def sums_per_movie(
    movies: DataFrame, metric_columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``movies`` and ``rated`` counts and each metric's subtotals, grouped by ``movie_id`` and ``by``."""
    sum_exprs = {
        name: expr
        for column in metric_columns
        for name, expr in limb_sum_exprs(column).items()
    }
    return movies.groupBy("movie_id", *by).agg(
        *named_columns(movies="count(*)", rated="count(vote_average)", **sum_exprs)
    )


def _join_attribute_sums(attributes: DataFrame, movie_sums: DataFrame) -> DataFrame:
    attribute_rows = attributes.selectExpr("id", "movie_id", "key_name", "key_value")
    return lookup_join(attribute_rows, movie_sums, ["movie_id"], spread_by=["id"])


def attribute_summary(movies: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return the count and mean rating, budget and revenue per attribute value, for movies with known finances."""
    movie_sums = sums_per_movie(
        movies.filter(FINANCES_KNOWN), ["vote_average", "budget", "revenue"]
    )
    metrics = named_columns(
        count="sum(movies)",
        avg_rating=rounded_ratio(_RATING_SUM, "sum(rated)"),
        avg_budget_millions=rounded_ratio(
            sum_subtotals("budget"), "sum(movies)", MILLION
        ),
        avg_revenue_millions=rounded_ratio(
            sum_subtotals("revenue"), "sum(movies)", MILLION
        ),
    )
    summary = (
        _join_attribute_sums(attributes, movie_sums)
        .groupBy("key_name", "key_value")
        .agg(*metrics)
    )
    return summary.orderBy("key_name", F.desc("count"), F.asc_nulls_last("key_value"))


def attribute_trends(
    movies: DataFrame,
    attributes: DataFrame,
    *,
    first_year: int = 2015,
    last_year: int = 2023,
    min_count: int = 10,
) -> DataFrame:
    """Return the count and mean rating per release year and attribute value, for groups of at least ``min_count``."""
    movies_in_range = movies.filter(
        f"release_year BETWEEN {first_year:d} AND {last_year:d}"
    )
    return (
        _join_attribute_sums(
            attributes,
            sums_per_movie(movies_in_range, ["vote_average"], by=["release_year"]),
        )
        .groupBy("release_year", "key_name", "key_value")
        .agg(
            *named_columns(
                count="sum(movies)", avg_rating=rounded_ratio(_RATING_SUM, "sum(rated)")
            )
        )
        .filter(f"count >= {min_count:d}")
        .orderBy(
            "release_year", "key_name", F.desc("count"), F.asc_nulls_last("key_value")
        )
    )


def rating_distribution_kv(
    movies: DataFrame, attributes: DataFrame, *, first_year: int = 2015
) -> DataFrame:
    """Return the count and mean rating of recent movies per stored rating label."""
    movie_sums = sums_per_movie(
        movies.filter(f"release_year >= {first_year:d}"), ["vote_average"]
    )
    return (
        _join_attribute_sums(
            attributes.filter(f"key_name = '{RATING_KEY}'"), movie_sums
        )
        .groupBy(*named_columns(category="key_value"))
        .agg(
            *named_columns(
                count="sum(movies)", avg_rating=ratio(_RATING_SUM, "sum(rated)")
            )
        )
        .orderBy(F.desc("count"), F.asc_nulls_last("category"))
    )


def rating_budget_matrix(movies: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return the movie count and unrounded means for each combination of stored rating and budget labels."""
    keys = [RATING_KEY, BUDGET_KEY]
    mean_exprs = aliased_exprs(
        avg_rating=ratio("ratings", "rated"), avg_budget=ratio("budgets", "movie_count")
    )
    return _aggregate_by_labels(movies, attributes, keys, min_count=1).selectExpr(
        *keys, "movie_count", *mean_exprs
    )


def three_label_matrix(
    movies: DataFrame, attributes: DataFrame, *, min_count: int = 5
) -> DataFrame:
    """Return the count and rounded means per stored three-label combination with at least ``min_count`` movies."""
    keys = [RATING_KEY, BUDGET_KEY, RUNTIME_KEY]
    mean_exprs = aliased_exprs(
        avg_rating=rounded_ratio("ratings", "rated"),
        avg_budget=rounded_ratio("budgets", "movie_count"),
    )
    return _aggregate_by_labels(movies, attributes, keys, min_count).selectExpr(
        *keys, "movie_count", *mean_exprs
    )


def _aggregate_by_labels(
    movies: DataFrame, attributes: DataFrame, keys: Sequence[str], min_count: int
) -> DataFrame:
    """Aggregate movies with a positive budget and a row for every key by label combination, largest group first.

    Duplicate labels are counted before the join and applied as weights to avoid a row explosion. The counts for all
    keys share one scan and one repartition. Salting spreads a movie with very many distinct labels across tasks.
    """
    label_counts = attributes.filter(
        f"movie_id IS NOT NULL AND key_name IN ({literals(keys)})"
    )
    label_counts = label_counts.groupBy("movie_id", "key_name", "key_value").count()
    combinations = sums_per_movie(
        movies.filter("budget > 0"), ["vote_average", "budget"]
    )
    label_counts = materialize(label_counts)
    salting = Salting(label_counts, ["movie_id"])
    join_keys = salting.join_keys
    combinations = salting.replicate(combinations)
    label_counts = salting.spread_largest(
        label_counts, "key_name", ["key_value"]
    ).repartition(*join_keys)
    for key in keys:
        # Unlike a filter, a generator is not pushed below the shuffle, so all keys can reuse that shuffle.
        label_expr = f"explode(IF(key_name = '{key}', array(key_value), NULL)) AS {key}"
        combinations = combinations.join(
            label_counts.selectExpr(*join_keys, f"count AS {key}_rows", label_expr),
            join_keys,
        )
    sums_by_weight = combinations.groupBy(
        *keys, *named_columns(weight=" * ".join(f"{key}_rows" for key in keys))
    ).agg(
        *named_columns(
            movies="sum(movies)",
            rated="sum(rated)",
            ratings=_RATING_SUM,
            budgets=sum_subtotals("budget"),
        )
    )
    weighted_sums = named_columns(
        movie_count="sum(movies * weight)",
        rated="sum(rated * weight)",
        ratings=total("ratings", "weight"),
        budgets=total("budgets", "weight"),
    )
    label_totals = (
        sums_by_weight.groupBy(*keys)
        .agg(*weighted_sums)
        .filter(f"movie_count >= {min_count:d}")
    )
    return label_totals.orderBy(F.desc("movie_count"), *map(F.asc_nulls_last, keys))
