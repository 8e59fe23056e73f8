from fractions import Fraction
from math import floor
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelbook.functions import exact
from reelbook.operators import quantiles
from reelbook.operators.joins import lookup_join, filter_by_batch_keys
from reelbook.operators.staging import materialize, partitions_sized_for
from reelbook.sources.scratch import allocate_scratch_folder, scratch_scope
from tests.support import get_physical_plan, rows, settings

NO_COALESCE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def get_max_partition_size(df):
    return max(
        row_count for _, row_count in rows(df.groupBy(F.spark_partition_id()).count())
    )


def test_salted_join_avoids_skew_from_hot_and_null_keys(spark):
    facts = spark.range(600_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END AS key", "id"
    )
    with settings(
        spark, {**NO_COALESCE_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = lookup_join(
            facts,
            facts.groupBy("key").agg(F.max("id").alias("last")),
            ["key"],
            "left",
            spread_by=["id"],
        )
        assert (
            get_max_partition_size(joined_df.where("last IS NULL OR last >= id"))
            < 1.5 * 600_000 / 16
        )


def test_lookup_join_prefilters_large_lookup_for_small_input(spark):
    facts = spark.range(-2, 3)
    lookup = spark.range(10**7).selectExpr("id", "id * 2 AS double")
    actual = rows(lookup_join(facts, lookup, ["id"], "left"))
    assert sorted(actual) == [(-2, None), (-1, None), (0, 0), (1, 2), (2, 4)]


@pytest.mark.parametrize("keys", [["shape"], []])
def test_narrowed_quantiles_are_exact(spark, monkeypatch, keys):
    monkeypatch.setattr(quantiles, "MAX_EXACT_VALUES", 10)
    distributions = "array(exp(hash(id) / 1e8), 30 + id / 1e12, id % 3, IF(id < 150000, -1e300, 1e300), IF(id % 2 = 0, 5, id))"
    df = spark.range(300_001).selectExpr(
        "IF(id = 0, -1, id % 5) AS shape", f"{distributions}[int(id % 5)] AS value"
    )
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p999": 0.999,
        "greatest": 1.0,
    }

    pandas_df = df.toPandas()
    for row in quantiles.exact_quantiles(df, keys, "value", probabilities).collect():
        group = pandas_df[pandas_df["shape"] == row.shape] if keys else pandas_df
        assert [row[name] for name in probabilities] == pytest.approx(
            np.quantile(group.value, list(probabilities.values())), rel=1e-13
        )


def test_one_pass_narrows_bracket_to_under_one_percent_of_values(spark):
    df = spark.range(500_000).selectExpr(
        "double(hash(id)) AS value", "-1e99 AS _low0", "1e99 AS _high0"
    )
    low, high = quantiles._narrow_brackets(df, [], "value", [0.5]).first()
    assert 0 < df.where(F.col("value").between(low, high)).count() < 5_000


def test_rounded_ratio_matches_exact_fractions(spark):
    rng = Random(2)
    cases = [(1, 200), (-1, 200), (5 * 10**15 - 1, 10**18), (2**63 - 1, 3), (0, 7)]
    cases += [
        (rng.randrange(-(10**15), 10**15), rng.randrange(1, 10 ** rng.randint(1, 17)))
        for _ in range(500)
    ]
    result_df = spark.createDataFrame(cases, "n long, d long").selectExpr(
        "n", "d", exact.rounded_ratio("n", "d")
    )

    for n, d, actual in result_df.collect():
        assert actual == float(
            Fraction(
                floor(abs(Fraction(100 * n, d)) + Fraction(1, 2)),
                100 if n >= 0 else -100,
            )
        )


def test_means_are_rounded_once_and_sums_exceed_64_bits(spark):
    ratings = spark.range(20_001).selectExpr(
        "IF(id < 1000, 7.1, 7.0) AS rating", f"{2**63 - 1} AS revenue"
    )
    aggregates = ratings.selectExpr(
        exact.rounded_mean("rating"),
        exact.integer_sum("revenue"),
        exact.rounded_mean("int(NULL)"),
    )
    assert rows(aggregates) == [(7.0, 20_001 * (2**63 - 1), None)]


def test_batch_keys_are_pushed_down_as_range_filters(spark):
    stored_df = materialize(
        spark.range(-5, 1_000).union(spark.range(1).selectExpr(f"{2**63 - 1}"))
    )
    batch = spark.createDataFrame(
        [(3,), (5,), (None,), (-(2**63),), (2**63 - 1,)], "id bigint"
    )
    filtered_df = filter_by_batch_keys(stored_df, batch, "id")

    assert "PushedFilters: [Or(" in get_physical_plan(filtered_df)
    assert sorted(rows(filtered_df)) == [(3,), (5,), (2**63 - 1,)]
    assert filter_by_batch_keys(stored_df, batch.limit(0), "id").isEmpty()


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.parent.exists()
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "stage")


def test_shuffle_partitions_are_temporarily_reduced_only_for_small_inputs(spark):
    config_key = "spark.sql.shuffle.partitions"
    with settings(spark, {config_key: "200"}):
        with partitions_sized_for(spark.range(10)):
            assert (
                int(spark.conf.get(config_key)) == spark.sparkContext.defaultParallelism
            )
        assert spark.conf.get(config_key) == "200"
        with partitions_sized_for(spark.range(10**12)):
            assert spark.conf.get(config_key) == "200"
