"""Entry points that run each report on a dataset directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.reports import (
    breakdowns,
    cast,
    credits,
    genres,
    inline,
    listings,
    partnerships,
    rankings,
)
from reelbook.sources.dataset import read_catalogue, read_table


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movies, breaking ties by highest vote count."""
    return rankings.top_rated(read_table(spark, data_dir, "movies"))


def movies_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one year's top-rated movies, unrated first."""
    return rankings.movies_of_year(read_table(spark, data_dir, "movies"))


def high_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-budget movies with their profit or loss."""
    return rankings.high_budget(read_table(spark, data_dir, "movies"))


def long_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with the longest runtimes."""
    return rankings.long_movies(read_table(spark, data_dir, "movies"))


def recent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest releases, with null and future release dates first."""
    return rankings.recent_movies(read_table(spark, data_dir, "movies"))


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movies whose title or overview contains "action" or "adventure"."""
    return rankings.text_search(read_table(spark, data_dir, "movies"))


def financial_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most profitable movies with a success category and ``roi``: revenue (not profit) over budget."""
    return rankings.financial_ranking(read_table(spark, data_dir, "movies"))


def movie_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movies with their stored rating and budget labels. Missing labels are null."""
    return listings.movie_categories(*read_catalogue(spark, data_dir))


def runtime_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most profitable movies with their stored runtime label, if any, and a profitability category."""
    return listings.runtime_profitability(*read_catalogue(spark, data_dir))


def rating_labels_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one year's top-rated movies that have a stored rating label, unrated first."""
    return listings.rating_labels_kv(*read_catalogue(spark, data_dir))


def two_labels_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated recent movies that have stored labels for both rating and budget, unrated first."""
    return listings.two_labels_kv(*read_catalogue(spark, data_dir))


def attribute_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored rating or budget label for one year's movies."""
    return listings.attribute_listing(*read_catalogue(spark, data_dir))


def coarse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one year's titles with three-tier rating and budget labels."""
    return inline.coarse_labels(read_table(spark, data_dir, "movies"))


def coarse_labels_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated recent movies, unrated first, with the same labels as ``coarse_labels``."""
    return inline.coarse_labels_top(read_table(spark, data_dir, "movies"))


def rating_labels_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one year's top-rated movies with a five-tier rating label."""
    return inline.rating_labels_inline(read_table(spark, data_dir, "movies"))


def rating_distribution_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean rating of recent movies per five-tier rating label."""
    return inline.rating_distribution_inline(read_table(spark, data_dir, "movies"))


def success_by_budget_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, profit and exact median ROI by budget tier and success category."""
    return inline.success_by_budget_tier(read_table(spark, data_dir, "movies"))


def genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by rating for movies with known finances, with stored rating label counts and financial metrics."""
    return genres.genre_report(*read_catalogue(spark, data_dir))


def genre_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by rating for all recent movies, including those with unknown finances."""
    return genres.genre_rating_report(*read_catalogue(spark, data_dir))


def top_movies_per_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most profitable movies for each genre and release year."""
    return genres.top_movies_per_genre_year(read_table(spark, data_dir, "movies"))


def genre_year_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's movie count, share of movies and year-over-year count change for every year in the range."""
    return genres.genre_year_shares(read_table(spark, data_dir, "movies"))


def company_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank production companies by total revenue."""
    return credits.company_report(read_table(spark, data_dir, "movies"))


def actor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lead actors by total profit."""
    return credits.actor_report(read_table(spark, data_dir, "movies"))


def crew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics per role and crew member, for those who meet the minimum movie count in that role."""
    return credits.crew_report(read_table(spark, data_dir, "movies"))


def company_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for company pairs that share at least three movies."""
    return partnerships.company_partnerships(read_table(spark, data_dir, "movies"))


def rating_budget_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count and unrounded means for each combination of stored rating and budget labels."""
    return breakdowns.rating_budget_matrix(*read_catalogue(spark, data_dir))


def three_label_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rounded means per stored three-label combination that meets the minimum movie count."""
    return breakdowns.three_label_matrix(*read_catalogue(spark, data_dir))


def attribute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean rating, budget and revenue per attribute value, for movies with known finances."""
    return breakdowns.attribute_summary(*read_catalogue(spark, data_dir))


def attribute_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean rating of each frequent attribute value per release year."""
    return breakdowns.attribute_trends(*read_catalogue(spark, data_dir))


def rating_distribution_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean rating of recent movies per stored rating label."""
    return breakdowns.rating_distribution_kv(*read_catalogue(spark, data_dir))


def approx_cast_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact credit counts and approximate distinct cast counts per year, including "unknown" and "all" rows."""
    return cast.approx_cast_per_year(read_table(spark, data_dir, "movies"))


def frequent_cast_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which cast members have at least 0.2 percent of all cast credits."""
    return cast.frequent_cast_members(read_table(spark, data_dir, "movies"))


def weighted_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by Bayesian average rating, so single-vote perfect scores do not dominate as in ``top_rated``."""
    return rankings.weighted_top_rated(read_table(spark, data_dir, "movies"))
