"""Registries of the reports, analyses and queries that the CLI can run by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from reelbook.attributes import labels, views
from reelbook.models import finance, genre
from reelbook.network import costars, duplicates, similar
from reelbook.quality import profile
from reelbook.reports import (
    breakdowns,
    cast,
    credits,
    genres,
    inline,
    listings,
    partnerships,
    rankings,
    years,
)
from reelbook.runlog import categories, pairs, runs

FunctionRegistry = dict[str, Callable[..., DataFrame]]


def _index_by_name(*functions: Callable[..., DataFrame]) -> FunctionRegistry:
    return {function.__name__: function for function in functions}


# Reports that take the movie table, the attribute table or both.
REPORTS = _index_by_name(
    rankings.top_rated,
    rankings.weighted_top_rated,
    rankings.movies_of_year,
    rankings.high_budget,
    rankings.long_movies,
    rankings.recent_movies,
    rankings.text_search,
    rankings.financial_ranking,
    listings.movie_categories,
    listings.runtime_profitability,
    listings.rating_labels_kv,
    listings.two_labels_kv,
    listings.attribute_listing,
    inline.coarse_labels,
    inline.coarse_labels_top,
    inline.rating_labels_inline,
    inline.rating_distribution_inline,
    inline.success_by_budget_tier,
    years.yearly_report,
    years.industry_trends,
    genres.genre_report,
    genres.genre_rating_report,
    genres.top_movies_per_genre_year,
    genres.genre_year_shares,
    credits.company_report,
    credits.actor_report,
    credits.crew_report,
    partnerships.company_partnerships,
    breakdowns.rating_budget_matrix,
    breakdowns.three_label_matrix,
    breakdowns.attribute_summary,
    breakdowns.attribute_trends,
    breakdowns.rating_distribution_kv,
    cast.approx_cast_per_year,
    cast.frequent_cast_members,
    labels.label_agreement,
    views.attributes_wide,
    views.movies_matching_attributes,
    views.typed_attribute_stats,
    profile.column_fill_report,
    profile.implausible_figures,
    duplicates.duplicate_movie_groups,
    similar.similar_movies,
    costars.costar_components,
    costars.actor_influence,
    finance.revenue_forecast,
    finance.profitability_classifier,
    genre.genre_from_overview,
)

# Analyses that take the run log.
RUN_ANALYSES = _index_by_name(
    runs.run_totals,
    runs.run_extremes,
    runs.time_trend,
    runs.daily_slowdowns,
    runs.approx_time_quantiles,
    categories.category_stats,
    categories.category_extremes,
    categories.category_shares,
    categories.category_distribution,
    categories.run_ordinals,
    categories.time_matrix,
)

# Analyses that take the paired-run log.
PAIR_ANALYSES = _index_by_name(
    pairs.compare_pairs, pairs.win_tally, pairs.fair_win_tally
)


def get_dataset_queries() -> FunctionRegistry:
    """Discover the functions in each listed package's ``queries`` module. All take a session and dataset directory."""
    packages = (
        "ingest",
        "attributes",
        "quality",
        "reports",
        "plans",
        "runlog",
        "streaming",
        "network",
        "models",
    )
    modules = [import_module(f"reelbook.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__
    }
