"""The report book: the twelve standard reports, published by one job."""

from functools import reduce

from pyspark.sql import DataFrame

from reelbook.functions.sql import literal, named_columns
from reelbook.plans.report import Report
from reelbook.reports import (
    breakdowns,
    credits,
    genres,
    inline,
    listings,
    rankings,
    years,
)
from reelbook.sources.table import publish
from reelbook.sources.warehouse import Warehouse

REPORT_BOOK = (
    Report(rankings.top_rated, limit=20),
    Report(rankings.movies_of_year, limit=15),
    Report(rankings.high_budget, limit=10),
    Report(listings.movie_categories, above=None, limit=20),
    Report(listings.runtime_profitability, first_year=None, limit=25),
    Report(breakdowns.rating_budget_matrix),
    Report(years.yearly_report, first_year=2010, figures=years.YEARLY_BOOK_FIGURES),
    Report(
        credits.company_report,
        min_movies=5,
        limit=15,
        figures=credits.COMPANY_BOOK_METRICS,
    ),
    Report(
        genres.genre_report, min_movies=10, limit=20, figures=genres.GENRE_BOOK_METRICS
    ),
    Report(years.industry_trends, figures=years.TREND_BOOK_FIGURES),
    Report(listings.attribute_listing),
    Report(inline.coarse_labels),
)


def get_book_report(name: str) -> Report:
    """Return the named report with its report book parameters."""
    return {report.name: report for report in REPORT_BOOK}[name]


def report_book(warehouse: Warehouse, results_folder: str) -> DataFrame:
    """Publish each report to ``<results_folder>/<number>_<name>`` and return a table of contents with row counts.

    All reports read the same warehouse snapshot. A rerun overwrites the previous outputs.
    """
    tables = warehouse.read()
    contents = []
    for report_no, report in enumerate(REPORT_BOOK, start=1):
        output = publish(
            report.build(*tables), f"{results_folder}/{report_no:02d}_{report.name}"
        )
        entry = named_columns(
            report_no=str(report_no),
            report_name=literal(report.name),
            row_count="count(*)",
        )
        contents.append(output.read().agg(*entry))
    return reduce(DataFrame.union, contents).orderBy("report_no")
