"""Reports by genre. A movie is attributed in full to each of its genres."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbook.functions.exact import MILLION, rounded_ratio
from reelbook.functions.labels import RATING_KEY
from reelbook.functions.lists import explode_items, item_set
from reelbook.functions.money import FINANCES_KNOWN, PROFIT
from reelbook.functions.sql import aliased_exprs, named_columns
from reelbook.reports.rankings import build_desc_order
from reelbook.reports.weights import (
    MONEY_FIGURES,
    label_count,
    weighted_count,
    weighted_figures,
    weighted_mean,
    weighted_total,
    with_label_weights,
)

_RATING_METRICS = {
    "total_movies": weighted_count(),
    "avg_rating": weighted_mean("vote_average"),
    "excellent_movies": label_count(RATING_KEY, "excellent"),
}

GENRE_METRICS = {
    **_RATING_METRICS,
    "good_movies": label_count(RATING_KEY, "good"),
    "average_movies": label_count(RATING_KEY, "average"),
    "avg_budget_millions": weighted_mean("budget", MILLION),
    "avg_revenue_millions": weighted_mean("revenue", MILLION),
    "avg_runtime": weighted_mean("runtime"),
    "avg_popularity": weighted_mean("popularity"),
    "total_profit_millions": rounded_ratio(weighted_total("profit"), "1", MILLION),
}

GENRE_BOOK_METRICS = {
    **_RATING_METRICS,
    "good_movies": label_count(RATING_KEY, "good"),
    "avg_budget": weighted_mean("budget"),
    "avg_revenue": weighted_mean("revenue"),
    "total_profit": f"CAST({weighted_total('profit')} AS DECIMAL(38,0))",
}


def genre_report(
    movies: DataFrame,
    attributes: DataFrame,
    *,
    first_year: int = 2000,
    min_movies: int = 20,
    limit: int = 25,
    figures: Mapping[str, str] = GENRE_METRICS,
) -> DataFrame:
    """Rank genres by rating for movies with known finances, with stored rating label counts and financial metrics."""
    eligible_movies = movies.filter(
        f"{FINANCES_KNOWN} AND release_year >= {first_year:d}"
    )
    measures = eligible_movies.selectExpr(
        "id", "movie_id", "genres", "revenue", *aliased_exprs(**MONEY_FIGURES)
    )
    genre_stats = _aggregate_by_genre(measures, attributes, figures, min_movies)
    return genre_stats.orderBy(
        *build_desc_order(["avg_rating", "total_movies"]), "genre"
    ).limit(limit)


def genre_rating_report(
    movies: DataFrame,
    attributes: DataFrame,
    *,
    first_year: int = 2010,
    min_movies: int = 10,
    limit: int = 15,
) -> DataFrame:
    """Rank genres by rating for all recent movies, including those with unknown finances."""
    recent = movies.filter(f"release_year >= {first_year:d}")
    measures = recent.selectExpr("id", "movie_id", "genres", "vote_average")
    genre_stats = _aggregate_by_genre(measures, attributes, _RATING_METRICS, min_movies)
    return genre_stats.orderBy(*build_desc_order(["avg_rating"]), "genre").limit(limit)


def _aggregate_by_genre(
    movies: DataFrame,
    attributes: DataFrame,
    figures: Mapping[str, str],
    min_movies: int,
) -> DataFrame:
    """Aggregate by genre, weighting movies by their stored rating labels. Empty and duplicate genres are counted."""
    labels_to_count = {RATING_KEY: ("excellent", "good", "average")}
    weighted_movies = with_label_weights(
        movies.filter("genres != ''"), attributes, labels_to_count
    )
    genre_stats = weighted_figures(
        explode_items(weighted_movies, "genres", "genre").drop("genres"),
        "genre",
        figures,
    )
    return genre_stats.filter(f"total_movies >= {min_movies:d}")


def top_movies_per_genre_year(movies: DataFrame, *, places: int = 3) -> DataFrame:
    """Return the most profitable movies for each genre and release year.

    Spark applies the row number limit in each task before the shuffle, so even a skewed (genre, year) key shuffles
    at most ``places`` rows per task.
    """
    genre_movies = movies.filter(
        f"{FINANCES_KNOWN} AND release_year IS NOT NULL"
    ).selectExpr(
        f"explode({item_set('genres')}) AS genre",
        "release_year",
        "id",
        "title",
        f"{PROFIT} AS profit",
    )
    row_number = F.row_number().over(
        Window.partitionBy("genre", "release_year").orderBy(F.desc("profit"), "id")
    )
    ranked_movies = genre_movies.select(
        "genre", "release_year", row_number.alias("place"), "id", "title", "profit"
    )
    return ranked_movies.filter(f"place <= {places:d}")


def genre_year_shares(
    movies: DataFrame, *, first_year: int = 2000, last_year: int = 2023
) -> DataFrame:
    """Return each genre's movie count, share of movies and year-over-year count change for every year in the range."""
    movies_in_range = movies.filter(
        f"release_year BETWEEN {first_year:d} AND {last_year:d}"
    )
    genre_years = movies_in_range.selectExpr(
        f"explode({item_set('genres')}) AS genre", "release_year"
    )
    genre_counts = (
        genre_years.groupBy("genre", "release_year")
        .count()
        .groupBy("genre")
        .agg(
            *named_columns(
                by_year="map_from_entries(collect_list(struct(release_year, count)))"
            )
        )
    )
    time_series = genre_counts.withColumn(
        "release_year", F.expr(f"explode(sequence({first_year:d}, {last_year:d}))")
    )
    yearly_totals = movies_in_range.groupBy("release_year").agg(
        *named_columns(year_movies="count(*)")
    )
    current_count, previous_count = (
        f"coalesce(by_year[release_year - {offset}], 0)" for offset in (0, 1)
    )
    return time_series.join(F.broadcast(yearly_totals), "release_year", "left").select(
        "genre",
        "release_year",
        *named_columns(
            movie_count=current_count,
            year_share=f"{current_count} / year_movies",
            count_change=f"IF(release_year > {first_year:d}, {current_count} - {previous_count}, NULL)",
        ),
    )
