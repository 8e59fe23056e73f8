import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelbook.llm import simhash
from reelbook.llm.gray_index import GrayIndex, gray_rank
from tests.llm.corpus import ascii_lower, make_documents_df, split_words
from tests.support import rows
from tests.test_network import find_connected_components


def compute_reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs_brute_force(fingerprints, max_distance):
    fingerprints = np.array(sorted(set(fingerprints)), np.uint64)
    left_idx, right_idx = np.nonzero(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    )
    return list(zip(fingerprints[left_idx].tolist(), fingerprints[right_idx].tolist()))


def make_clustered_fingerprints(size, bits=64):
    """Generate clusters and chains of fingerprints by flipping up to four low-order bits of earlier ones."""
    rng = np.random.default_rng(size)
    fingerprints = [
        0,
        2**64 - 1,
        *rng.integers(2**64, size=20, dtype=np.uint64).tolist(),
    ][:size]
    while len(fingerprints) < size:
        bits_to_flip = rng.choice(bits, rng.integers(1, 5), replace=False).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in bits_to_flip)
        )
    return fingerprints


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1_000, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ ranks >> 1) == ranks).all()


@pytest.mark.parametrize("max_distance", [0, 2, 5])
@pytest.mark.parametrize("size", [0, 1, 2, 23, 3_001])
def test_index_finds_each_close_pair_once(size, max_distance):
    fingerprints = make_clustered_fingerprints(size)
    index = GrayIndex(np.array(fingerprints, np.uint64))
    actual = [
        pair
        for pair_indices in index.close_pairs(max_distance)
        for pair in index.fingerprints[list(pair_indices)].T.tolist()
    ]
    assert sorted(
        tuple(sorted(pair)) for pair in actual
    ) == find_close_pairs_brute_force(fingerprints, max_distance)


def test_splitting_oversized_buckets_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_SIZE", 30)
    fingerprints = np.unique(
        np.array(make_clustered_fingerprints(1_500, bits=24), np.uint64)
    )
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": fingerprints.view(np.int64)})
    )

    bucket_sizes_df = (
        simhash._assign_buckets(fingerprints_df, 2).groupBy("fixed", "pattern").count()
    )
    clusters_df = (
        simhash.cluster_fingerprints(fingerprints_df, 2)
        .groupBy("component")
        .agg(F.collect_list("fingerprint"))
    )

    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 30
    expected = find_connected_components(
        fingerprints.tolist(), find_close_pairs_brute_force(fingerprints.tolist(), 2)
    ).values()
    assert {
        frozenset(fingerprint % 2**64 for fingerprint in cluster)
        for _, cluster in rows(clusters_df)
    } == set(map(frozenset, expected))


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    documents_df = make_documents_df(
        spark, "one", "één twee", "a " + "long" * 20 + " word"
    )
    assert documents_df.filter(
        simhash.fingerprint("text") != F.xxhash64("text")
    ).isEmpty()
