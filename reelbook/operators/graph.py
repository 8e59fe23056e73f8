"""Connected components and PageRank on undirected graphs, implemented with joins and aggregations."""

from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns
from reelbook.operators.joins import Salting, lookup_join
from reelbook.operators.staging import materialize, partitions_sized_for

# Number of Arrow batches a task combines at a time (a million edges at the default batch size).
COMBINED_BATCHES = 100

_ITERATIONS_PER_WRITE = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges ``(a, b)`` with a representative of its component, returning ``(node, component)``.

    The graph is contracted until no edges remain. Each step assigns new random ranks and merges every node into the
    minimum-rank node it is known to be connected to. This removes a constant fraction of the nodes, so the steps get
    cheaper and their number is logarithmic even for one long chain. See Bögeholz, Brand and Todor, "In-database
    connected component analysis" (2020).
    """
    merges = []
    for step in count():
        candidates = _propose_merge_targets(
            edges.selectExpr(
                "a",
                "b",
                f"xxhash64(a, {step}) AS rank_a",
                f"xxhash64(b, {step}) AS rank_b",
            )
        )
        merges.append(
            materialize(
                candidates.groupBy("node").agg(
                    *named_columns(target="min_by(target, rank)")
                )
            )
        )
        remapped = _apply_merges(
            _apply_merges(edges, "a", merges[-1]), "b", merges[-1], probe=edges
        ).filter("merged_a != merged_b")
        contracted = remapped.selectExpr(
            "least(merged_a, merged_b) AS a", "greatest(merged_a, merged_b) AS b"
        )
        edges = materialize(contracted.distinct())
        if edges.isEmpty():
            break
    labels = merges.pop()
    while merges:
        labels = materialize(
            _apply_merges(merges.pop(), "target", labels).selectExpr(
                "node", "merged_target AS target"
            )
        )
    return labels.selectExpr("node", "target AS component")


def _propose_merge_targets(ranked_edges: DataFrame) -> DataFrame:
    """Return the minimum-rank node reachable from each node within a chunk of edges, as ``(node, target, rank)``.

    This is the map-side combine of a contraction step: a task emits one row per node instead of two per edge, and
    paths that lie entirely within its chunk collapse at once.
    """

    def combine(batches):
        for chunk in batched(batches, COMBINED_BATCHES):
            edges = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                edges["a"].chunks + edges["b"].chunks
            ).dictionary_encode()
            a, b = np.split(endpoints.indices.to_numpy(), 2)
            rank = np.empty(len(endpoints.dictionary), np.int64)
            rank[a], rank[b] = edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()
            by_rank = np.argsort(rank)
            position = np.argsort(by_rank)

            # Union-find: link each edge's larger root to its smaller one and compress paths until no edge spans two trees.
            root = np.arange(len(rank))
            a = position[a]
            b = position[b]
            while (a != b).any():
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root[root] != root).any():
                    root = root[root]
                a, b = root[a], root[b]

            targets = by_rank[root[position]]
            yield pa.record_batch(
                {
                    "node": endpoints.dictionary,
                    "target": endpoints.dictionary.take(targets),
                    "rank": rank[targets],
                }
            )

    node_type = dict(ranked_edges.dtypes)["a"]
    return ranked_edges.mapInArrow(
        combine, f"node {node_type}, target {node_type}, rank bigint"
    )


def _apply_merges(
    df: DataFrame, column: str, merges: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Add ``merged_<column>``: the merge target of the node in ``column``, or the node itself if it has none."""
    merged_column = f"merged_{column}"
    targets = merges.selectExpr(f"node AS {column}", f"target AS {merged_column}")
    joined = lookup_join(
        df, targets, [column], "left", spread_by=df.columns, probe=probe
    )
    return joined.withColumn(merged_column, F.coalesce(merged_column, column))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over edges ``(a, b, weight)``, each given once, as ``(node, total_weight, score)``.

    All nodes start with equal scores and are updated synchronously, exactly ``iterations`` times. Scores sum to 1.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", "weight")
    totals = endpoints.groupBy("node").agg(*named_columns(total_weight="sum(weight)"))
    # Iterate on numeric ids, which are cheaper to shuffle and compare than names.
    nodes = materialize(totals.withColumn("number", F.monotonically_increasing_id()))
    links = materialize(_build_directed_links(edges, nodes))
    with partitions_sized_for(links):
        scores = _propagate_scores(nodes, links, iterations, damping)
    return nodes.join(scores, "number").drop("number")


def _propagate_scores(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run the PageRank iterations. Links are partitioned once, with hubs salted, so only the scores are reshuffled."""
    uniform_score = 1 / max(nodes.count(), 1)
    salting = Salting(links, ["number"])
    keys = salting.join_keys
    links = (
        salting.spread(links, ["target"])
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        links.count()
        scores = nodes.select("number", F.lit(uniform_score).alias("score"))
        for iteration in range(1, iterations + 1):
            contributions = links.join(
                salting.replicate(scores).hint("merge"), keys
            ).groupBy(*named_columns(number="target"))
            scores = contributions.agg(
                *named_columns(
                    score=f"{(1 - damping) * uniform_score}D + {damping}D * sum(score * share)"
                )
            )
            if iteration % _ITERATIONS_PER_WRITE == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        links.unpersist()
    return scores


def _build_directed_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return both directions of each edge by numeric node id, with the ``share`` of the source's score each carries."""
    indexed_edges = edges
    for endpoint in ("a", "b"):
        node_lookup = nodes.selectExpr(
            f"node AS {endpoint}",
            f"number AS {endpoint}_number",
            f"total_weight AS {endpoint}_total",
        )
        indexed_edges = lookup_join(
            indexed_edges, node_lookup, [endpoint], spread_by=["a", "b"], probe=edges
        )
    forward = "a_number, b_number, weight / a_total"
    reverse = "b_number, a_number, weight / b_total"
    return indexed_edges.selectExpr(
        f"stack(2, {forward}, {reverse}) AS (number, target, share)"
    )
