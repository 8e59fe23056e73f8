"""Tests that streaming output is unaffected by batching, arrival order or a crash at any commit."""

import json
from itertools import count

import pyarrow.parquet as pq
import pytest
from reelbook.sources.table import Table
from reelbook.sources.warehouse import Warehouse
from reelbook.streaming import arrivals, edits, runs
from reelbook.streaming.upserts import UpsertTable
from tests.support import make_df, rows

ORDER_INDEPENDENT_QUERIES = [
    "stream_yearly_totals",
    "stream_latest_attributes",
    "stream_attribute_trends",
    "stream_hourly_run_stats",
]


def test_upserts_are_compacted_at_load_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reelbook.sources.table.LOADS_PER_FOLD", 3)
    table = UpsertTable(spark, tmp_path, ["id"], ["version"])
    for version, num_keys in [(2, 2), (1, 3), (3, 1), (0, 4)]:
        table.upsert(spark.range(num_keys).selectExpr("id", f"{version} AS version"))

    assert len(table.storage.loads) == 2
    assert sorted(rows(table.read())) == [(0, 3), (1, 2), (2, 1), (3, 0)]


def test_compaction_bounds_load_count_across_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reelbook.sources.table.LOADS_PER_FOLD", 3)
    table = Table(spark, tmp_path)
    for n in range(8):
        table.append(spark.range(n, n + 1))
        table.fold(lambda df: df)
        assert len(table.loads) < 3
    assert sorted(rows(table.read())) == [(n,) for n in range(8)]


def test_reads_legacy_commit_with_folds_field(spark, tmp_path):
    Table(spark, tmp_path).append(spark.range(2))
    commit = json.loads((tmp_path / "_commits/0000000001.json").read_text())
    commit["loads"][0]["folds"] = 1
    (tmp_path / "_commits/0000000002.json").write_text(json.dumps(commit))

    table = Table(spark, tmp_path)
    assert table.version == 2 and table.read().count() == 2


def test_small_imports_are_compacted_and_preserve_audit_columns(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("reelbook.sources.table.LOADS_PER_FOLD", 2)
    warehouse = Warehouse(spark, tmp_path).create()
    for n in range(4):
        batch = make_df(
            spark, "movie_arrivals", {"arrival_no": n, "movie_id": n % 3, "runtime": 90}
        )
        arrivals.import_arrivals(warehouse, batch, {"batch": n})

    assert [len(table.storage.loads) for table in warehouse.tables.values()] == [1, 1]
    assert sorted(rows(warehouse.movies.read(arrival_no="bigint"), "arrival_no")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert warehouse.attributes.read().count() == 3


def test_update_trends_writes_only_batch_deltas(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reelbook.sources.table.LOADS_PER_FOLD", 3)
    trends = Table(spark, tmp_path)
    movies = make_df(spark, "movies", {"id": 1, "movie_id": 1, "release_year": 2020})
    for n, value in enumerate("abaa"):
        entry = {"entry_id": n, "movie_id": 1, "key_name": "tag", "key_value": value}
        edits.update_trends(
            trends, make_df(spark, "attribute_feed", entry), movies, {"batch": n}
        )

    assert [trends.read([load]).count() for load in trends.loads] == [2, 1]
    counts = rows(
        edits.read_attribute_trends(spark, tmp_path), "key_value", "entry_count"
    )
    assert sorted(counts) == [("a", 3), ("b", 1)]


def test_out_of_order_run_is_quarantined(spark, tmp_path):
    for batch_id, seq in enumerate([5, 3]):
        runs.raise_alerts(
            tmp_path,
            make_df(spark, "query_runs", {"seq": seq, "test_name": "t"}),
            {"batch": batch_id},
            5,
            3,
        )
    assert rows(Table(spark, tmp_path / "out_of_order").read(), "seq") == [(3,)]
