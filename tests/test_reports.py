"""Tests for report parameters and physical plans. Default results are covered in test_plain_sql."""

import re
from decimal import Decimal

import pytest

from reelbook import catalog
from reelbook.attributes.views import movies_matching_attributes
from reelbook.reports import listings, partnerships, queries, rankings
from tests.support import make_df, get_physical_plan, rows, settings

ITERATIVE_MODULES = ("reelbook.network", "reelbook.models")
SINGLE_PLAN_REPORTS = [
    name
    for name, report in catalog.REPORTS.items()
    if not report.__module__.startswith(ITERATIVE_MODULES)
]


def test_search_terms_are_literal_and_ignore_only_ascii_case(spark):
    titles = ["100% (a.c)", "1000 abc", "ÉTÉ", "éTé", "x\\Ey_", None]
    movies = make_df(
        spark, "movies", *({"id": n, "title": title} for n, title in enumerate(titles))
    )

    def search_titles(*terms):
        return [
            row.title
            for row in rankings.text_search(movies, terms=terms, above=None).collect()
        ]

    assert search_titles("0% (A.C") == ["100% (a.c)"]
    assert search_titles("été", "\\EY_") == ["éTé", "x\\Ey_"]
    with pytest.raises(ValueError):
        rankings.text_search(movies, terms="action")


def test_top_rated_can_ignore_votes(spark):
    records = (
        {"id": n, "vote_average": Decimal(9), "vote_count": votes}
        for n, votes in enumerate([1, 5, None])
    )
    movies = make_df(spark, "movies", *records)
    assert rows(rankings.top_rated(movies, limit=2), "id") == [(2,), (1,)]
    assert rows(rankings.top_rated(movies, limit=2, by_votes=False), "id") == [
        (0,),
        (1,),
    ]
    assert rankings.top_rated(movies, above=9).isEmpty()


def test_listing_filters_can_be_disabled(spark):
    movie = {
        "id": 1,
        "movie_id": 1,
        "vote_average": Decimal(0),
        "budget": 10,
        "revenue": 21,
    }
    movies = make_df(spark, "movies", movie, {"id": 2})
    attributes = make_df(
        spark,
        "movie_keyvalue",
        {"movie_id": 1, "key_name": "runtime_category", "key_value": "long"},
    )

    assert rows(
        listings.movie_categories(movies, attributes, above=None),
        "id",
        "rating_category",
    ) == [(1, None)]
    assert listings.runtime_profitability(movies, attributes).isEmpty()
    all_years_df = listings.runtime_profitability(movies, attributes, first_year=None)
    assert rows(all_years_df, "runtime_category", "profitability") == [
        ("long", "highly_profitable")
    ]


def test_attribute_conditions_support_quotes(spark):
    movies = make_df(spark, "movies", {"id": 1, "movie_id": 1})
    attributes = make_df(
        spark,
        "movie_keyvalue",
        {"movie_id": 1, "key_name": "critic's \\pick", "key_value": "it's on"},
    )
    assert (
        movies_matching_attributes(
            movies, attributes, conditions={"critic's \\pick": ["it's on"]}
        ).count()
        == 1
    )


def test_partnerships_avoid_pair_explosion_for_long_company_lists(spark):
    company_lists = [
        "A, B",
        "B,A",
        "B, " + ",".join(f"Once {n}" for n in range(50_000)) + ", A",
    ]
    records = (
        {"id": n, "budget": 1, "revenue": 1_000_001, "production_companies": text}
        for n, text in enumerate(company_lists)
    )
    assert rows(
        partnerships.company_partnerships(make_df(spark, "movies", *records))
    ) == [("A", "B", 3, None, 3.0)]


@pytest.mark.parametrize(
    "name",
    [
        "three_label_matrix",
        "genre_report",
        "actor_report",
        "attribute_summary",
        "two_labels_kv",
        "rating_distribution_inline",
    ],
)
def test_small_table_is_not_forced_into_single_partition(spark, sample_dir, name):
    plan = get_physical_plan(getattr(queries, name)(spark, sample_dir))
    assert not re.search("Coalesce 1|SinglePartition, REPARTITION", plan)


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(queries.top_movies_per_genre_year(spark, sample_dir)),
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize(
    "query", [queries.rating_budget_matrix, queries.three_label_matrix]
)
def test_label_matrix_scans_each_table_once(spark, sample_dir, query, broadcast_limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        matrix = query(spark, sample_dir)
        matrix.collect()
    assert (
        get_physical_plan(matrix).split("== Initial Plan ==")[0].count("FileScan") == 2
    )
