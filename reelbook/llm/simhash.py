"""SimHash near-duplicate detection: documents within a small Hamming distance are linked and grouped transitively.

Only distinct fingerprints are searched, so any number of duplicates costs one row. They are split into partitions of
bounded size such that every close pair shares at least one, and each partition is searched with a Gray-order index.
"""

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelbook.functions.sql import named_columns
from reelbook.llm.gray_index import GrayIndex
from reelbook.llm.selection import deduplicate_by_group, text_hash
from reelbook.llm.texts import Texts, map_texts, segment_ids, segment_sums
from reelbook.operators.graph import connected_components
from reelbook.operators.joins import lookup_join
from reelbook.operators.staging import materialize

# Target number of fingerprints per search partition (cell). Larger buckets are split further, never truncated.
CELL_SIZE = 50_000

_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words forms a single shingle.
    The fingerprint is zero if the text is null or has no words.
    """

    def compute_simhash(texts: Texts) -> pa.Array:
        hashes, bounds = _hash_shingles(texts, shingle_words)
        majority_bits = [
            2 * segment_sums(hashes >> bit & 1, bounds) > np.diff(bounds)
            for bit in range(64)
        ]
        return pa.array(
            np.packbits(np.column_stack(majority_bits), bitorder="little").view("<i8")
        )

    return map_texts(text, compute_simhash, "bigint")


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    ``component`` is a representative fingerprint of the group, and ``text_hash`` distinguishes rows with the same id.
    Texts without words and rows with null ids are linked like any others. ``component_id`` is null only if every id in
    the component is null.
    """
    fingerprinted = materialize(
        documents.select(
            "doc_id",
            text_hash(),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(*named_columns(first_id="min(doc_id)"))
    )
    clustered = materialize(cluster_fingerprints(distinct_fingerprints, max_distance))
    component_ids = materialize(
        clustered.groupBy("component").agg(*named_columns(component_id="min(first_id)"))
    )
    labels = lookup_join(
        clustered, component_ids, ["component"], spread_by=["fingerprint"]
    )
    labelled = lookup_join(
        fingerprinted, labels, ["fingerprint"], spread_by=["doc_id", "text_hash"]
    )
    return labelled.select(
        "doc_id", "fingerprint", "component_id", "component", "text_hash"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id."""
    duplicates = find_near_duplicates(documents, shingle_words, max_distance)
    return deduplicate_by_group(
        documents,
        duplicates.withColumn("kept", F.expr("doc_id <=> component_id")),
        "component",
    )


def cluster_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Cluster rows with distinct ``fingerprint`` values, adding a representative of each cluster as ``component``."""

    def find_spanning_edges(partition: pa.Table) -> pa.Table:
        index = GrayIndex(partition["fingerprint"].to_numpy())
        members = index.fingerprints.view(np.int64)
        representatives = members[index.groups(max_distance)]
        return pa.table({"a": members, "b": representatives}).filter(
            members != representatives
        )

    buckets = _assign_buckets(distinct_fingerprints.select("fingerprint"), max_distance)
    num_partitions = max(
        buckets.count() // CELL_SIZE + 1,
        distinct_fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = buckets.select(
        "fingerprint",
        F.pmod(F.xxhash64("fixed", "pattern"), num_partitions).alias("cell"),
    )
    edges = materialize(
        partitioned.groupBy("cell").applyInArrow(
            find_spanning_edges, "a bigint, b bigint"
        )
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _hash_shingles(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and each text's bounds within it."""
    words, bounds = texts.lowered().split()
    word_indices = np.arange(len(words))
    text_ids = segment_ids(bounds)
    starts = np.flatnonzero(
        (word_indices + shingle_words <= bounds[text_ids + 1])
        | (word_indices == bounds[text_ids])
    )
    ends = np.minimum(starts + shingle_words, bounds[text_ids[starts] + 1])
    padded_words = words.wrapped(b"", b" ")
    spans = map(
        slice,
        padded_words.bounds[starts].tolist(),
        (padded_words.bounds[ends] - 1).tolist(),
    )
    hashes = map(
        xxh64_intdigest,
        map(padded_words.data.tobytes().__getitem__, spans),
        repeat(_SEED),
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64), np.searchsorted(
        starts, bounds
    )


def _assign_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to several buckets, keyed by a ``fixed`` bit mask and the ``pattern`` under that mask.

    When split into ``max_distance + 1`` blocks, two close fingerprints must match on at least one block. The same holds
    for the unmasked bits of an oversized bucket, so it can be split again without missing a pair. This terminates
    within a few iterations, because ``n`` free bits allow only ``2 ** n`` distinct fingerprints.
    """
    final_buckets, masks = [], {0}
    pending = fingerprints.withColumn("fixed", F.lit(0).cast("bigint"))
    while True:
        child_masks = {mask: _extend_masks(mask, max_distance + 1) for mask in masks}
        map_entries = ", ".join(
            f"{mask}L, array({', '.join(f'{m}L' for m in children)})"
            for mask, children in child_masks.items()
        )
        bucketed = pending.selectExpr(
            "fingerprint", f"explode(map({map_entries})[fixed]) AS fixed"
        )
        bucketed = bucketed.withColumn("pattern", F.expr("fingerprint & fixed"))
        oversized = materialize(
            bucketed.groupBy("fixed", "pattern").count().filter(f"count > {CELL_SIZE}")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, final_buckets, bucketed)
        flagged = materialize(
            lookup_join(
                bucketed,
                oversized,
                ["fixed", "pattern"],
                "left",
                spread_by=["fingerprint"],
            )
        )
        final_buckets.append(flagged.filter("count IS NULL").drop("count"))
        pending, masks = flagged.filter("count IS NOT NULL"), set().union(
            *child_masks.values()
        )


def _extend_masks(fixed_mask: int, blocks: int) -> list[int]:
    """Split the free bits into near-equal blocks and return one signed mask per block, combined with ``fixed_mask``."""
    bits = 1 << np.arange(64, dtype=np.int64)
    free_bits = bits[bits & fixed_mask == 0]
    if len(free_bits) < blocks:
        raise ValueError("the distance is too large for fingerprints of 64 bits")
    return [
        fixed_mask | int(block.sum()) for block in np.array_split(free_bits, blocks)
    ]
