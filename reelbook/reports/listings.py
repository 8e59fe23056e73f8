"""Lists of movies with their stored labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbook.functions.labels import BUDGET_KEY, RATING_KEY, RUNTIME_KEY
from reelbook.functions.money import FINANCES_KNOWN, PROFIT, PROFITABILITY
from reelbook.functions.sql import aliased_exprs, literals, named_columns
from reelbook.operators.joins import lookup_join
from reelbook.operators.staging import is_broadcastable, materialize
from reelbook.reports.rankings import (
    build_desc_order,
    get_top_movies,
    build_rating_filter,
)


def movie_categories(
    movies: DataFrame,
    attributes: DataFrame,
    *,
    above: float | None = 7.0,
    limit: int = 100,
) -> DataFrame:
    """Return the top-rated movies with their stored rating and budget labels. Missing labels are null."""
    rated_movies = movies.filter(
        f"vote_average IS NOT NULL AND {build_rating_filter(above)}"
    )
    candidates = rated_movies.selectExpr(
        "id", "movie_id", "title", "vote_average", "budget"
    )
    return _get_top_movies_with_labels(
        candidates, attributes, [RATING_KEY, BUDGET_KEY], "vote_average", limit
    )


def runtime_profitability(
    movies: DataFrame,
    attributes: DataFrame,
    *,
    first_year: int | None = 2010,
    limit: int = 50,
) -> DataFrame:
    """Return the most profitable movies with their stored runtime label, if any, and a profitability category."""
    if first_year is not None:
        movies = movies.filter(f"release_year >= {first_year:d}")
    candidates = movies.filter(FINANCES_KNOWN).selectExpr(
        "id",
        "movie_id",
        "title",
        "runtime",
        "budget",
        "revenue",
        *aliased_exprs(profit=PROFIT),
    )
    top_movies = _get_top_movies_with_labels(
        candidates, attributes, [RUNTIME_KEY], "profit", limit
    )
    return top_movies.drop("profit").withColumn("profitability", F.expr(PROFITABILITY))


def rating_labels_kv(
    movies: DataFrame, attributes: DataFrame, *, year: int = 2020, limit: int = 100
) -> DataFrame:
    """Return one year's top-rated movies that have a stored rating label, unrated first."""
    movies_in_year = movies.filter(f"release_year = {year:d}")
    return _get_top_rated_with_all_labels(
        movies_in_year, attributes, [RATING_KEY], limit
    )


def two_labels_kv(
    movies: DataFrame,
    attributes: DataFrame,
    *,
    first_year: int = 2018,
    limit: int = 200,
) -> DataFrame:
    """Return the top-rated recent movies that have stored labels for both rating and budget, unrated first."""
    recent = movies.filter(f"release_year >= {first_year:d}")
    return _get_top_rated_with_all_labels(
        recent, attributes, [RATING_KEY, BUDGET_KEY], limit
    )


def attribute_listing(
    movies: DataFrame,
    attributes: DataFrame,
    *,
    year: int = 2020,
    keys: Sequence[str] = (RATING_KEY, BUDGET_KEY),
) -> DataFrame:
    """Return one row per stored attribute value for the given keys and release year.

    Both join inputs are read directly from their tables, so adaptive query execution can split a skewed ``movie_id``
    on either side.
    """
    selected_attributes = attributes.filter(
        F.col("key_name").isin(list(keys))
    ).selectExpr("movie_id", "key_name", "key_value")
    return (
        movies.filter(f"release_year = {year:d}")
        .join(selected_attributes, "movie_id")
        .select("title", "key_name", "key_value")
    )


def _get_top_rated_with_all_labels(
    movies: DataFrame, attributes: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    has_all_keys = " AND ".join(f"bool_or(key_name = '{key}')" for key in keys)
    labels = attributes.filter(f"key_name IN ({literals(keys)})")
    label_coverage = labels.groupBy("movie_id").agg(
        *named_columns(has_all=has_all_keys)
    )
    candidates = movies.selectExpr("movie_id", "id", "title", "vote_average")
    eligible_movies = lookup_join(
        candidates,
        label_coverage.filter("has_all"),
        ["movie_id"],
        "left_semi",
        spread_by=["id"],
    )
    return _get_top_movies_with_labels(
        eligible_movies, attributes, keys, "vote_average", limit
    ).selectExpr("id", "title", *keys)


def _get_top_movies_with_labels(
    movies: DataFrame,
    attributes: DataFrame,
    keys: Sequence[str],
    sort_column: str,
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of movies left-joined to their labels, with one column per key.

    A left join yields at least one row per input row, so applying ``limit`` before each join avoids joining all movies.
    """
    top_movies = get_top_movies(movies, [sort_column], limit)
    labels = attributes.filter(f"key_name IN ({literals(keys)})").selectExpr(
        "movie_id", "key_name", "key_value"
    )
    if not is_broadcastable(labels):
        top_movies = materialize(top_movies)
        labels = materialize(_get_candidate_labels(labels, top_movies, limit))
    sort_order = [*build_desc_order([sort_column]), "id"]
    for key in keys:
        label_values = labels.filter(f"key_name = '{key}'").selectExpr(
            "movie_id", f"key_value AS {key}"
        )
        sort_order.append(F.asc_nulls_last(key))
        top_movies = (
            top_movies.join(label_values, "movie_id", "left")
            .orderBy(*sort_order)
            .limit(limit)
        )
    return top_movies.selectExpr(*movies.columns, *keys)


def _get_candidate_labels(
    labels: DataFrame, top_movies: DataFrame, limit: int
) -> DataFrame:
    """Return the first ``limit`` labels per key for each top movie. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("movie_id", "key_name").orderBy(
            F.asc_nulls_last("key_value")
        )
    )
    matched_labels = labels.join(
        top_movies.selectExpr("movie_id"), "movie_id", "left_semi"
    )
    return (
        matched_labels.withColumn("place", row_number)
        .filter(f"place <= {limit:d}")
        .drop("place")
    )
