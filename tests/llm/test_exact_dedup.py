import numpy as np
import pytest

from reelbook.llm import exact_dedup
from reelbook.llm.exact_dedup import (
    Snapshot,
    digest_documents,
    drop_exact_duplicates,
    find_duplicates,
)
from reelbook.llm.fuse_filter import FuseFilter
from tests.support import assert_same_rows, measure_io_bytes, rows, settings


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1_000, 100_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.arange(size) * -(2**40)
    fuse_filter = FuseFilter.build(np.concatenate([keys, keys]))

    assert fuse_filter.admits(keys).all()
    assert fuse_filter.admits(np.arange(1, 100_000)).mean() == pytest.approx(
        1 / 256, rel=0.2
    )
    assert size < 100_000 or 8 * len(fuse_filter.slots) < 10 * size


def test_candidate_selection_io_is_less_than_one_digest_per_row(spark, tmp_path):
    documents_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'text ' || id % 19990 AS text"
    )
    digests_df = digest_documents(documents_df)
    batch_snapshot = Snapshot.take(digests_df, f"{tmp_path}/batch")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_io_bytes(
                spark,
                tmp_path,
                lambda: find_duplicates(documents_df, digests_df, [batch_snapshot]),
            )
            < 32 * 20_000
        )


@pytest.mark.parametrize(("stored", "incoming"), [(3_000, 300), (300, 3_000)])
def test_new_batch_is_deduplicated_against_stored_snapshot(
    spark, tmp_path, monkeypatch, stored, incoming
):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_BUCKET", 250)
    stored_df = spark.range(stored).selectExpr("id AS doc_id", "'Text ' || id AS text")
    incoming_df = spark.range(incoming).selectExpr(
        "-1 - id AS doc_id", "'text ' || (9 - id) AS text"
    )
    Snapshot.take(digest_documents(stored_df), f"{tmp_path}/old")

    stored_snapshot = Snapshot(spark, f"{tmp_path}/old")
    digests_df = digest_documents(incoming_df)
    batch_snapshot = Snapshot.take(digests_df, f"{tmp_path}/new")
    actual = rows(
        find_duplicates(
            stored_df.union(incoming_df),
            digests_df,
            [batch_snapshot],
            [stored_snapshot],
        ),
        "doc_id",
        "keep_id",
        "group_size",
    )

    assert stored_snapshot.buckets != batch_snapshot.buckets
    assert 10 <= stored_snapshot.screen(batch_snapshot).count() < 15 + incoming / 128
    assert_same_rows(
        actual,
        [
            (-1 - n, 9 - n, 2) if n < 10 else (-1 - n, -1 - n, 1)
            for n in range(incoming)
        ],
    )


def test_keeps_one_row_per_duplicate_group_when_ids_repeat(spark):
    records = [
        (1, "a"),
        (2, "A"),
        (2, "a"),
        (2, "a"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    deduplicated_df = drop_exact_duplicates(
        spark.createDataFrame(records, "doc_id bigint, text string")
    )
    assert_same_rows(
        rows(deduplicated_df.selectExpr("doc_id", "lower(text)")),
        [(2, "a"), (1, "b"), (None, "c"), (4, "")],
    )
