"""Size estimation and materialization of intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from reelbook.sources.scratch import allocate_scratch_folder

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_FILE_BYTES_PER_PARTITION = 16 << 20


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch space and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss and, unlike ``checkpoint``, gives the optimizer the actual
    size of the result instead of an estimate that compounds across iterations.
    """
    spark = rows.sparkSession
    folder = allocate_scratch_folder(spark, "stage")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from the input file sizes. Does not trigger a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame fits the session's broadcast threshold, so that Spark joins it without a shuffle."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def prepare_aggregate_for_join(aggregate: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to its input, materializing it unless it is already broadcastable.

    Spark estimates an aggregate to be as large as its input, and would shuffle the input for the join. Once
    materialized it has a known size, and is broadcast if small enough.
    """
    return aggregate if is_broadcastable(aggregate) else materialize(aggregate)


@contextmanager
def partitions_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap shuffle partitions at the default parallelism or what the data size needs, whichever is larger.

    Use this where adaptive query execution cannot coalesce partitions: streaming state and co-partitioned iterations.
    """
    spark = rows.sparkSession
    original_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(rows) // _FILE_BYTES_PER_PARTITION,
    )
    spark.conf.set(_SHUFFLE_PARTITIONS, min(original_partitions, max_partitions))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
