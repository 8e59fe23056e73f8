from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from reelbook.network.costars import costar_components
from reelbook.network.duplicates import merge_duplicate_movies
from reelbook.network.similar import similar_movies
from tests.support import measure_io_bytes, make_df, rows, settings


def find_connected_components(nodes, edges):
    """Map each node to its connected component using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = {}
    for start in nodes:
        component, frontier = set(), set() if start in components else {start}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        components |= dict.fromkeys(component, component)
    return components


def find_duplicate_groups(movies):
    ids_by_key = defaultdict(list)
    for movie in movies:
        for column in ("movie_id", "tmdb_id", "imdb_id"):
            if movie[column] not in (None, ""):
                ids_by_key[column, movie[column]].append(movie["id"])
    return find_connected_components(
        [m["id"] for m in movies],
        [pair for ids in ids_by_key.values() for pair in combinations(ids, 2)],
    )


def test_actor_without_costars_forms_singleton_component(spark):
    movies = make_df(
        spark,
        "movies",
        {"star1": "Solo", "star3": " Solo "},
        {"star2": "b", "star4": "B, Jr."},
    )
    assert sorted(rows(costar_components(movies))) == [
        ("B, Jr.", "B, Jr.", 2, 1),
        ("Solo", "Solo", 1, 0),
        ("b", "B, Jr.", 2, 1),
    ]


def assert_similar_movies_match_brute_force(
    spark, keywords, limit=5, min_similarity=0.5
):
    features_by_id = {
        movie_id: {*movie_keywords, f"genre {movie_id % 3}"}
        for movie_id, movie_keywords in enumerate(keywords)
    }
    expected = []
    for movie_id, features in features_by_id.items():
        ranked = sorted(
            (-len(features & other) / len(features | other), other_id)
            for other_id, other in features_by_id.items()
            if other_id != movie_id
        )
        top_matches = [
            (movie_id, other_id, rank, -neg_score)
            for rank, (neg_score, other_id) in enumerate(ranked[:limit], 1)
        ]
        expected += [match for match in top_matches if match[-1] >= min_similarity]

    records = [
        (movie_id, f"genre {movie_id % 3}", ",".join(map(str, movie_keywords)))
        for movie_id, movie_keywords in enumerate(keywords)
    ]
    movies = spark.createDataFrame(records, "id bigint, genres string, keywords string")
    actual = rows(similar_movies(movies, limit=limit, min_similarity=min_similarity))
    assert actual and sorted(actual) == sorted(expected)


def test_similar_movies_finds_all_matches_with_many_shared_features(spark):
    rng = Random(1)
    assert_similar_movies_match_brute_force(
        spark, [rng.sample(range(30), rng.randint(9, 13)) for _ in range(900)]
    )


def test_similar_movies_io_is_bounded_with_many_candidates(spark, tmp_path):
    rng = Random(4)
    keywords = [rng.randbytes(12).hex() for _ in range(25)]
    records = [
        (movie_id, "Drama", ",".join(rng.sample(keywords, 5)))
        for movie_id in range(2_000)
    ]
    movies = spark.createDataFrame(records, "id bigint, genres string, keywords string")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        io_bytes = measure_io_bytes(
            spark, tmp_path, lambda: similar_movies(movies).collect()
        )
    assert 0 < io_bytes < 3_500 * len(records)
