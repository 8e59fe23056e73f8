"""Tests for how an upsert shuffles and partitions existing rows."""

import pytest

from reelbook.ingest import placement
from reelbook.ingest.placement import TASK_COLUMN, TaskPartitioner
from reelbook.schemas import TABLES, conform_to_schema
from reelbook.sources.warehouse import Warehouse
from tests.support import rows, settings


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(placement, "MIN_ROWS_PER_TASK", 20)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        yield


def make_warehouse(movies, base_dir):
    conform_to_schema(movies, TABLES["movies"]).write.parquet(f"{base_dir}/source")
    warehouse = Warehouse(movies.sparkSession, f"{base_dir}/warehouse")
    warehouse.movies.create_as_copy(f"{base_dir}/source")
    return warehouse


def make_arrivals_df(movies):
    return conform_to_schema(
        movies.selectExpr("*", "timestamp_ntz'2025-01-01' AS exported_at"),
        TABLES["movie_arrivals"],
    )


def test_skewed_movie_id_and_year_are_balanced_across_tasks(
    spark, tmp_path, small_tasks
):
    movies = spark.range(400).selectExpr(
        "id",
        "IF(id < 300, 0, id) AS movie_id",
        "IF(id < 300, 2020, 1600 + id) AS release_year",
    )
    stored_df = make_warehouse(movies, tmp_path).movies.read()
    rows_per_task = dict(
        rows(
            TaskPartitioner(stored_df, stored_df.limit(0))
            .assign(stored_df, "id")
            .groupBy(TASK_COLUMN)
            .count()
        )
    )
    assert sorted(rows_per_task) == list(range(20))
    assert max(rows_per_task.values()) < 40


@pytest.mark.parametrize(
    ("films", "tasks"), [(2_000, 100), (20_000, 200), (64_000, 400)]
)
def test_task_count_increases_once_task_size_limit_is_reached(
    spark, tmp_path, small_tasks, films, tasks
):
    arrivals = make_arrivals_df(spark.range(films).selectExpr("id AS arrival_no"))
    stored_df = Warehouse(spark, tmp_path).create().movies.read()
    assert (
        TaskPartitioner(stored_df, arrivals)
        .assign(arrivals, "arrival_no")
        .select(TASK_COLUMN)
        .distinct()
        .count()
        == tasks
    )
