"""Top-N reports that use only the movie table. Each is a single scan in which every task keeps only its top rows."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.exact import rounded_mean, rounded_ratio
from reelbook.functions.money import PROFIT, SUCCESS_CATEGORY
from reelbook.functions.sql import aliased_exprs


def get_top_movies(
    movies: DataFrame, sort_columns: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` movies by ``sort_columns`` descending, nulls first, breaking ties by lowest id."""
    return movies.orderBy(*build_desc_order(sort_columns), "id").limit(limit)


def build_desc_order(columns: Sequence[str]) -> list[Column]:
    return [F.desc_nulls_first(column) for column in columns]


def build_rating_filter(threshold: float | None) -> str:
    """Build a rating predicate (always true for ``None``). Uses a decimal, as a double prevents Parquet pushdown."""
    return (
        "true" if threshold is None else f"vote_average > {Decimal(str(threshold)):f}"
    )


def top_rated(
    movies: DataFrame, *, above: float = 8.0, by_votes: bool = True, limit: int = 50
) -> DataFrame:
    """Return the top-rated movies, breaking ties by highest vote count if ``by_votes`` is set."""
    candidates = movies.filter(build_rating_filter(above)).selectExpr(
        "id", "movie_id", "title", "vote_average", "vote_count", "release_year"
    )
    return get_top_movies(
        candidates,
        ["vote_average", "vote_count"] if by_votes else ["vote_average"],
        limit,
    )


def movies_of_year(
    movies: DataFrame, *, year: int = 2020, limit: int = 30
) -> DataFrame:
    """Return one year's top-rated movies, unrated first."""
    candidates = movies.filter(f"release_year = {year:d}").selectExpr(
        "id", "movie_id", "title", "vote_average", "budget", "revenue"
    )
    return get_top_movies(candidates, ["vote_average"], limit)


def high_budget(
    movies: DataFrame, *, above: int = 100_000_000, limit: int = 25
) -> DataFrame:
    """Return the highest-budget movies with their profit or loss."""
    candidates = movies.filter(f"budget > {above:d}").selectExpr(
        "id", "movie_id", "title", "budget", "revenue", *aliased_exprs(profit=PROFIT)
    )
    return get_top_movies(candidates, ["budget"], limit)


def long_movies(movies: DataFrame, *, above: int = 180, limit: int = 20) -> DataFrame:
    """Return the movies with the longest runtimes. ``above`` is in minutes."""
    candidates = movies.filter(f"runtime > {above:d}").selectExpr(
        "id", "movie_id", "title", "runtime", "vote_average", "release_year"
    )
    return get_top_movies(candidates, ["runtime"], limit)


def recent_movies(
    movies: DataFrame, *, first_year: int = 2020, limit: int = 40
) -> DataFrame:
    """Return the latest releases, with null and future release dates first."""
    candidates = movies.filter(f"release_year >= {first_year:d}").selectExpr(
        "id", "movie_id", "title", "release_date", "vote_average", "popularity"
    )
    return get_top_movies(candidates, ["release_date"], limit)


def text_search(
    movies: DataFrame,
    *,
    terms: Sequence[str] = ("action", "adventure"),
    above: float | None = 6.0,
    limit: int = 75,
) -> DataFrame:
    """Return the top-rated movies whose title or overview contains any of the terms as a substring.

    Terms are matched literally, ignoring ASCII case only. With ``above=None``, unrated movies are kept and sort first.
    """
    if isinstance(terms, str) or not terms:
        raise ValueError("terms must be a list of at least one text")
    pattern = "(?i)" + "|".join(
        r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E" for term in terms
    )
    matches = movies.filter(build_rating_filter(above)).filter(
        F.col("title").rlike(pattern) | F.col("overview").rlike(pattern)
    )
    return get_top_movies(
        matches.selectExpr("id", "movie_id", "title", "vote_average", "overview"),
        ["vote_average"],
        limit,
    )


def financial_ranking(
    movies: DataFrame, *, budget_above: int = 1_000_000, limit: int = 60
) -> DataFrame:
    """Return the most profitable movies with a success category and ``roi``: revenue (not profit) over budget."""
    candidates = movies.filter(f"budget > {budget_above:d} AND revenue > 0").withColumn(
        "profit", F.expr(PROFIT)
    )
    return get_top_movies(candidates, ["profit"], limit).selectExpr(
        "id",
        "movie_id",
        "title",
        "budget",
        "revenue",
        "profit",
        f"{rounded_ratio('revenue', 'budget')} AS roi",
        "release_year",
        f"{SUCCESS_CATEGORY} AS success_category",
    )


def weighted_top_rated(
    movies: DataFrame, *, prior_votes: int = 100, limit: int = 50
) -> DataFrame:
    """Rank movies by Bayesian average rating, so single-vote perfect scores do not dominate as in ``top_rated``.

    ``weighted_rating`` averages a movie's own votes with ``prior_votes`` extra votes at the mean rating of all movies
    with votes. That mean and the result are each rounded to two decimals. Ties are broken by highest vote count.
    """
    rated_movies = movies.filter("vote_count > 0 AND vote_average IS NOT NULL")
    prior_mean = rated_movies.agg(
        F.expr(f"CAST({rounded_mean('vote_average')} AS DECIMAL(4,2))")
    ).scalar()
    weighted_rating = rounded_ratio(
        f"vote_average * vote_count + typical * {prior_votes:d}",
        f"vote_count + {prior_votes:d}L",
    )
    candidates = rated_movies.withColumn("typical", prior_mean).selectExpr(
        "id",
        "movie_id",
        "title",
        "vote_average",
        "vote_count",
        *aliased_exprs(weighted_rating=weighted_rating),
    )
    return get_top_movies(candidates, ["weighted_rating", "vote_count"], limit)
