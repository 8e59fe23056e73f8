"""Tests for warehouse tables and the jobs that write to them."""

import re

import pytest
from pyspark.sql import functions as F

from reelbook.attributes import upkeep
from reelbook.ingest import batches
from reelbook.ingest.bootstrap import create_warehouse
from reelbook.schemas import MOVIE_KEYVALUE, MOVIES
from reelbook.sources.dataset import read_catalogue, read_table
from reelbook.sources.table import ConcurrentWriteError, Table, publish
from reelbook.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_df, get_physical_plan, rows


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.location)


def values(records, columns):
    return [tuple(record.get(column) for column in columns) for record in records]


def assert_ids_above_stored_max(ids, stored_rows):
    assert len(set(ids)) == len(ids)
    assert (
        not ids or not stored_rows or min(ids) > max(row["id"] for row in stored_rows)
    )


def test_new_warehouse_has_empty_tables_with_declared_schemas(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, tmp_path).read()
    for df, schema in zip(
        create_warehouse(spark, tmp_path).read(), (MOVIES, MOVIE_KEYVALUE)
    ):
        assert df.dtypes == list(schema.items())
        assert df.isEmpty()


def test_partitioning_and_repeated_creation_preserve_all_rows(
    spark, awkward_dir, tmp_path
):
    movies, attributes = read_catalogue(spark, awkward_dir)
    create_warehouse(spark, tmp_path / "a b", movies, attributes)
    warehouse = create_warehouse(
        spark, tmp_path / "a b", movies.limit(1), attributes.limit(1)
    )

    assert_same_rows(rows(warehouse.movies.read()), rows(movies))
    assert_same_rows(rows(warehouse.attributes.read()), rows(attributes))


def test_year_and_key_filters_prune_partitions(spark, awkward_dir, tmp_path):
    source_dfs = read_catalogue(spark, awkward_dir)
    warehouse = create_warehouse(spark, tmp_path, *source_dfs)
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name in (
            "release_year_folder=2010",
            "key_name_folder=viewer_tag",
        ):
            file.write_bytes(b"made unreadable for this test")

    conditions = (
        "release_year >= 2020",
        "key_name IN ('rating_category', 'Rating_Category', '')",
    )
    for stored_df, source_df, condition in zip(
        warehouse.read(), source_dfs, conditions
    ):
        assert re.search(
            r"PartitionFilters: \[[^]]*_folder#\d+ (>=|IN)",
            get_physical_plan(stored_df.filter(condition)),
        )
        assert_same_rows(
            rows(stored_df.filter(condition)), rows(source_df.filter(condition))
        )


def test_second_concurrent_writer_fails(spark, tmp_path):
    first_writer = Table(spark, tmp_path)
    second_writer = Table(spark, tmp_path)
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5))
    assert rows(Table(spark, tmp_path).read()) == [(0,)]


def test_publish_replaces_result_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    old_snapshot = publish(spark.range(3), tmp_path)
    new_snapshot = publish(
        spark.range(1).withColumn("name", F.lit("x")), tmp_path, "json"
    )

    assert rows(Table(spark, tmp_path).read()) == [(0, "x")]
    assert old_snapshot.read().count() == 3
    assert new_snapshot.superseded_folders() == old_snapshot.folders()
    assert (tmp_path / "notes.txt").exists()


def test_deleted_row_ids_are_not_reused(spark, tmp_path):
    movies = create_warehouse(
        spark, tmp_path, make_df(spark, "movies", {"id": 1}, {"id": 90})
    ).movies
    movies.replace(movies.read().filter("id = 1"))
    assert movies.append(make_df(spark, "movies", {"title": "New"})).first().id > 90


def test_table_opens_at_latest_commit(spark, tmp_path):
    for version in range(19):
        table = Table(spark, tmp_path)
        assert table.version == version
        table.commit([], "id bigint")


def test_late_arriving_batch_is_loaded_exactly_once(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path).create()
    arrivals = make_df(
        spark, "movie_arrivals", *({"arrival_no": n, "batch_no": n} for n in (1, 2, 3))
    )

    assert batches.import_batches(warehouse, arrivals.filter("batch_no != 2")) == [1, 3]
    assert batches.import_batches(reopen_warehouse(warehouse), arrivals) == [2]
    assert (
        rows(
            batches.reconcile_batches(reopen_warehouse(warehouse), arrivals),
            "inserted_keyless",
            "skipped",
        )
        == [(1, 0)] * 3
    )


def test_append_attributes_is_idempotent_after_compaction(spark, awkward_dir):
    feed = read_table(spark, awkward_dir, "attribute_feed")
    warehouse = Warehouse.sandbox(spark, awkward_dir)
    upkeep.append_attributes(warehouse, feed)
    rejected_count = warehouse.side_table(upkeep.REJECTED_ENTRIES).read().count()
    upkeep.compact_attributes(warehouse)

    assert upkeep.append_attributes(reopen_warehouse(warehouse), feed).isEmpty()
    assert (
        warehouse.side_table(upkeep.REJECTED_ENTRIES).read().count() == rejected_count
    )
