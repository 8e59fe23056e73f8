"""Reports that derive labels from movie columns at query time, without reading the attribute table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.exact import mean, integer_sum
from reelbook.functions.labels import BUDGET, COARSE_BUDGET, COARSE_RATING, RATING
from reelbook.functions.money import FINANCES_KNOWN, PROFIT, SUCCESS_CATEGORY
from reelbook.functions.sql import aliased_exprs, named_columns
from reelbook.operators.quantiles import exact_quantiles
from reelbook.reports.rankings import get_top_movies

_COARSE_LABELS = {
    "rating_category": COARSE_RATING.label,
    "budget_category": COARSE_BUDGET.label,
}


def coarse_labels(movies: DataFrame, *, year: int = 2020) -> DataFrame:
    """Return one year's titles with three-tier rating and budget labels. Missing values get the lowest tier."""
    return movies.filter(f"release_year = {year:d}").select(
        "title", *named_columns(**_COARSE_LABELS)
    )


def coarse_labels_top(
    movies: DataFrame, *, first_year: int = 2018, limit: int = 200
) -> DataFrame:
    """Return the top-rated recent movies, unrated first, with the same labels as ``coarse_labels``."""
    top_movies = get_top_movies(
        movies.filter(f"release_year >= {first_year:d}"), ["vote_average"], limit
    )
    return top_movies.selectExpr("id", "title", *aliased_exprs(**_COARSE_LABELS))


def rating_labels_inline(
    movies: DataFrame, *, year: int = 2020, limit: int = 100
) -> DataFrame:
    """Return one year's top-rated movies with a five-tier rating label. Unrated movies sort first, labelled "poor"."""
    top_movies = get_top_movies(
        movies.filter(f"release_year = {year:d}"), ["vote_average"], limit
    )
    return top_movies.selectExpr(
        "id", "title", *aliased_exprs(rating_category=RATING.label)
    )


def rating_distribution_inline(
    movies: DataFrame, *, first_year: int = 2015
) -> DataFrame:
    """Return the count and mean rating of recent movies per five-tier rating label. Unrated movies count as "poor"."""
    return (
        movies.filter(f"release_year >= {first_year:d}")
        .groupBy(*named_columns(category=RATING.label))
        .agg(*named_columns(count="count(*)", avg_rating=mean("vote_average")))
        .orderBy(F.desc("count"), "category")
    )


def success_by_budget_tier(movies: DataFrame) -> DataFrame:
    """Return count, profit and exact median ROI by budget tier and success category. Subtotals are labelled "all"."""
    labelled_movies = movies.filter(FINANCES_KNOWN).select(
        *named_columns(
            tier=BUDGET.label,
            success=SUCCESS_CATEGORY,
            profit=PROFIT,
            roi="revenue / budget",
        )
    )
    cube_rows = labelled_movies.selectExpr(
        "stack(4, tier, success, tier, 'all', 'all', success, 'all', 'all') AS (budget_tier, success_category)",
        "profit",
        "roi",
    )
    return exact_quantiles(
        cube_rows,
        ["budget_tier", "success_category"],
        "roi",
        {"median_roi": 0.5},
        movie_count="count(*)",
        total_profit=integer_sum("profit"),
    )
