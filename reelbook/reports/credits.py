"""Performance reports for companies, actors and crew, based on movies with known finances.

A movie's amounts are attributed in full to each credited company or person.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.exact import (
    MILLION,
    rounded_mean,
    rounded_total,
    total,
    integer_sum,
)
from reelbook.functions.lists import explode_items, item_set
from reelbook.functions.money import FINANCES_KNOWN, PROFIT
from reelbook.functions.sql import named_columns
from reelbook.schemas import STAR_COLUMNS

CREW_ROLES = ("writer", "producers", "music_composer", "director_of_photography")

COMPANY_METRICS = {
    "movie_count": "count(*)",
    "avg_rating": rounded_mean("vote_average"),
    "total_revenue_millions": rounded_total("revenue", unit=MILLION),
    "avg_budget_millions": rounded_mean("budget", unit=MILLION),
    "total_profit_millions": rounded_total(PROFIT, unit=MILLION),
    "avg_profit_per_movie_millions": rounded_mean(PROFIT, unit=MILLION),
    "avg_popularity": rounded_mean("popularity"),
}

COMPANY_BOOK_METRICS = {
    "movie_count": "count(*)",
    "avg_rating": rounded_mean("vote_average"),
    "total_revenue": integer_sum("revenue"),
    "avg_budget": rounded_mean("budget"),
    "total_profit": integer_sum(PROFIT),
    "avg_profit_per_movie": rounded_mean(PROFIT),
}

_CREW_METRICS = {
    "movie_count": "count(*)",
    "avg_rating": rounded_mean("vote_average"),
    "total_profit_millions": rounded_total("profit", unit=MILLION),
}


def _filter_known_finances_since(movies: DataFrame, first_year: int) -> DataFrame:
    return movies.filter(f"{FINANCES_KNOWN} AND release_year >= {first_year:d}")


def company_report(
    movies: DataFrame,
    *,
    first_year: int = 2010,
    min_movies: int = 10,
    limit: int = 20,
    figures: Mapping[str, str] = COMPANY_METRICS,
) -> DataFrame:
    """Rank production companies by total revenue. Empty and duplicate list items are counted too."""
    return (
        explode_items(
            _filter_known_finances_since(movies, first_year),
            "production_companies",
            "company",
        )
        .groupBy("company")
        .agg(*named_columns(**figures, _revenue=total("revenue")))
        .filter(f"movie_count >= {min_movies:d}")
        .orderBy(F.desc("_revenue"), "company")
        .limit(limit)
        .drop("_revenue")
    )


def actor_report(
    movies: DataFrame, *, first_year: int = 2010, min_movies: int = 5, limit: int = 30
) -> DataFrame:
    """Rank lead actors by total profit.

    The four star columns are concatenated into a comma-separated list, which is null if any of them is null. As a
    result, only movies with all four stars are included, and a name containing a comma is treated as two names.
    """
    stars_expr = " || ',' || ".join(STAR_COLUMNS)
    metrics = named_columns(
        movie_count="count(*)",
        avg_rating=rounded_mean("vote_average"),
        avg_budget_millions=rounded_mean("budget", unit=MILLION),
        avg_revenue_millions=rounded_mean("revenue", unit=MILLION),
        total_profit_millions=rounded_total(PROFIT, unit=MILLION),
    )
    return (
        explode_items(
            _filter_known_finances_since(movies, first_year), stars_expr, "actor"
        )
        .filter("actor != ''")
        .groupBy("actor")
        .agg(*metrics)
        .filter(f"movie_count >= {min_movies:d}")
        .orderBy(F.desc("total_profit_millions"), "actor")
        .limit(limit)
    )


def crew_report(
    movies: DataFrame,
    *,
    roles: Sequence[str] = CREW_ROLES,
    first_year: int = 2010,
    min_movies: int = 5,
) -> DataFrame:
    """Return metrics per role and crew member with at least ``min_movies`` movies. ``roles`` lists the crew columns."""
    stack_args = ", ".join(f"'{role}', {role}" for role in roles)
    return (
        _filter_known_finances_since(movies, first_year)
        .selectExpr(
            f"stack({len(roles)}, {stack_args}) AS (crew_role, people)",
            "vote_average",
            f"{PROFIT} AS profit",
        )
        .withColumn("person", F.expr(f"explode({item_set('people')})"))
        .groupBy("crew_role", "person")
        .agg(*named_columns(**_CREW_METRICS))
        .filter(f"movie_count >= {min_movies:d}")
    )
