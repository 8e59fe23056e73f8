"""The co-star graph, in which two leading actors share an edge if they are credited in the same movie.

Actors are identified by the full trimmed value of ``star1`` to ``star4``, case-sensitive and not split on commas.
"""

from itertools import combinations

from pyspark.sql import DataFrame

from reelbook.functions.lists import name_set
from reelbook.functions.sql import named_columns
from reelbook.operators.graph import connected_components, page_rank
from reelbook.operators.joins import lookup_join
from reelbook.operators.staging import materialize, prepare_aggregate_for_join
from reelbook.schemas import STAR_COLUMNS

_STARS = name_set(f"array({', '.join(STAR_COLUMNS)})")


def costar_edges(movies: DataFrame) -> DataFrame:
    """Return one edge ``(a, b, weight)`` per co-star pair, weighted by shared movies. A movie yields at most six."""
    index_pairs = combinations(range(len(STAR_COLUMNS)), 2)
    pairs_sql = ", ".join(
        f"named_struct('a', get(stars, {first}), 'b', get(stars, {second}))"
        for first, second in index_pairs
    )
    actor_pairs = movies.selectExpr(f"sort_array({_STARS}) AS stars").selectExpr(
        f"inline(array({pairs_sql}))"
    )
    return (
        actor_pairs.filter("b IS NOT NULL")
        .groupBy("a", "b")
        .agg(*named_columns(weight="count(*)"))
    )


def costar_components(movies: DataFrame) -> DataFrame:
    """Return each actor's connected component (``circle``), labelled with the actor name that sorts first in it."""
    edges = materialize(costar_edges(movies).drop("weight"))
    actor_records = (
        movies.selectExpr(f"explode({_STARS}) AS actor")
        .unionByName(
            edges.selectExpr("explode(array(a, b)) AS actor", "true AS link"),
            allowMissingColumns=True,
        )
        .unionByName(
            connected_components(edges).withColumnRenamed("node", "actor"),
            allowMissingColumns=True,
        )
    )
    actors = materialize(
        actor_records.groupBy("actor").agg(
            *named_columns(
                component="coalesce(max(component), actor)", costars="count(link)"
            )
        )
    )
    components = actors.groupBy("component").agg(
        *named_columns(circle="min(actor)", circle_size="count(*)")
    )
    labelled = lookup_join(
        actors,
        prepare_aggregate_for_join(components),
        ["component"],
        spread_by=["actor"],
    )
    return labelled.select("actor", "circle", "circle_size", "costars")


def actor_influence(
    movies: DataFrame, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every actor with a co-star. ``total_weight`` counts their pairings across all movies."""
    ranks = page_rank(costar_edges(movies), iterations, damping)
    return ranks.selectExpr("node AS actor", "total_weight", "score AS influence")
