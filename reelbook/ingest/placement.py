"""Assign movies to the tasks of a table rewrite.

Assigning tasks before the write lets a merge co-partition its changes, so the wide stored rows are shuffled only once.
"""

from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.operators.staging import estimated_bytes
from reelbook.sources.warehouse import YEAR_LAYOUT

TASK_COLUMN = "_task"

# Lower bound on the target task size, to avoid tiny tasks and small files.
MIN_ROWS_PER_TASK = 1_000

# Upper bound on the target task size, as a multiple of the advisory partition size.
MAX_TASK_GROWTH = 8

# Output files allowed per task, in addition to one per table partition.
MAX_FILES_PER_TASK = 8

# Approximate ratio of in-memory row size to size in Parquet.
_EXPANSION_FACTOR = 4

# 0 identifies the shared partition. The layout bounds the partition count regardless of the data.
_PARTITION_EXPR = f"int(IF({YEAR_LAYOUT.own_folder}, {YEAR_LAYOUT.column}, 0))"


class TaskPartitioner:
    """Split the ordered year partitions of stored and incoming movies into equal-sized row ranges, one per task.

    A skewed year spans many tasks, small years share one, and the task count scales with the table.
    """

    def __init__(self, stored_df: DataFrame, incoming_df: DataFrame):
        partitions_df = stored_df.selectExpr(f"{_PARTITION_EXPR} AS folder").union(
            incoming_df.selectExpr(_PARTITION_EXPR)
        )
        self._sizes = dict(
            sorted(partitions_df.groupBy("folder").count().collect())
        ) or {0: 1}
        row_count = sum(self._sizes.values())
        self._rows_per_task = _rows_per_task(stored_df, row_count)
        self._tasks = ceil(row_count / self._rows_per_task)

    def assign(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Add ``TASK_COLUMN`` by hashing ``spread_by`` within each year. Deterministic, so safe to recompute."""
        offsets = dict(zip(self._sizes, accumulate(self._sizes.values(), initial=0)))
        position_expr = f"{_lookup_by_partition(offsets)} + pmod(xxhash64({spread_by}), {_lookup_by_partition(self._sizes)})"
        return rows.withColumn(
            TASK_COLUMN, F.expr(f"int(({position_expr}) DIV {self._rows_per_task})")
        )

    def send(self, assigned_df: DataFrame) -> DataFrame:
        """Repartition by task ID. Two results can be joined on ``TASK_COLUMN`` plus any key without another shuffle."""
        return assigned_df.repartitionById(self._tasks, TASK_COLUMN)

    def keeps_files_few(self, changes_df: DataFrame) -> bool:
        """Return whether the assigned changes stay within the file limit, at one file per task and target partition."""
        file_count = (
            changes_df.selectExpr(TASK_COLUMN, _PARTITION_EXPR).distinct().count()
        )
        return file_count <= len(self._sizes) + MAX_FILES_PER_TASK * self._tasks


def _lookup_by_partition(values: dict[int, int]) -> str:
    entries = ", ".join(f"{partition}, {value}L" for partition, value in values.items())
    return f"map({entries})[{_PARTITION_EXPR}]"


def _rows_per_task(stored_df: DataFrame, rows: int) -> int:
    """Return the advisory partition size in rows, scaled by up to ``MAX_TASK_GROWTH`` to limit the partition count.

    The target limit is the larger of the shuffle partition count and the bypass merge threshold. Above that
    threshold, Spark buffers and sorts the wide rows in every map task.
    """
    spark = stored_df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    row_bytes = max(
        stored_df._jdf.schema().defaultSize(),
        _EXPANSION_FACTOR * estimated_bytes(stored_df) // rows,
    )
    advisory_rows = max(advisory_bytes // row_bytes, MIN_ROWS_PER_TASK)
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    partition_limit = max(
        bypass_threshold, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(
        max(advisory_rows, ceil(rows / partition_limit)),
        MAX_TASK_GROWTH * advisory_rows,
    )
