"""Known-answer tests with expected results computed independently using PostgreSQL and pandas."""

from decimal import Decimal

import pytest

from reelbook.plans.suites import SHORT_SUITE
from reelbook.reports import listings, rankings
from reelbook.runlog import pairs
from tests.support import make_df, rows

PAIR_TIMES = [
    (0.9338836669921875, 0.006018638610839844),
    (0.8317468166351318, 0.003996133804321289),
    (0.27787327766418457, 0.30112314224243164),
]


def test_paired_run_winners_and_win_counts(spark):
    runs_df = make_df(
        spark,
        "paired_runs",
        *(
            {"kv_time": kv, "traditional_time": traditional}
            for kv, traditional in PAIR_TIMES
        ),
    )
    assert rows(
        pairs.compare_pairs(runs_df).selectExpr("winner", "round(improvement, 4)")
    ) == [
        ("Traditional", 99.3555),
        ("Traditional", 99.5195),
        ("Key-Value", 7.7210),
    ]
    assert rows(pairs.win_tally(runs_df), "kv_wins", "traditional_wins", "verdict") == [
        (1, 2, "Traditional")
    ]


def test_profit_roi_and_profitability_categories(spark):
    # (budget, revenue) pairs.
    financials = [
        (900_000_000, 16),
        (800_000_000, 3_000_000_000),
        (150_000_000, 2_930_000_000),
        (250_000_000, 3_000_000_000),
        (237_000_000, 2_923_706_026),
    ]
    records = (
        {"id": n, "budget": budget, "revenue": revenue}
        for n, (budget, revenue) in enumerate(financials)
    )
    movies_df = make_df(spark, "movies", *records)

    assert rows(rankings.high_budget(movies_df, limit=2), "profit") == [
        (-899_999_984,),
        (2_200_000_000,),
    ]
    assert rows(
        rankings.financial_ranking(movies_df, limit=3),
        "profit",
        "roi",
        "success_category",
    ) == [
        (2_780_000_000, 19.53, "blockbuster"),
        (2_750_000_000, 12.00, "blockbuster"),
        (2_686_706_026, 12.34, "blockbuster"),
    ]
    profitability_df = listings.runtime_profitability(
        movies_df, make_df(spark, "movie_keyvalue"), first_year=None
    )
    assert rows(profitability_df.where("id = 1"), "profitability") == [
        ("highly_profitable",)
    ]


def test_short_suite_text_search_sorts_null_ratings_first(spark):
    records = [
        ("Action", Decimal(5)),
        ("Reaction", Decimal(9)),
        ("Attractions", None),
        ("Adventure", None),
    ]
    movies_df = make_df(
        spark,
        "movies",
        *(
            {"id": n, "title": title, "vote_average": rating}
            for n, (title, rating) in enumerate(records)
        ),
    )
    [search_report] = (
        report for report in SHORT_SUITE[None] if report.name == "text_search"
    )
    assert rows(search_report.build(movies_df, None), "title") == [
        ("Attractions",),
        ("Reaction",),
        ("Action",),
    ]
