"""Replay historical data through a streaming job, for example for a backfill or a test run."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbook.operators.staging import partitions_sized_for
from reelbook.sources.scratch import allocate_scratch_folder


def replay(
    df: DataFrame,
    order_col: str,
    start_job: Callable[[str], StreamingQuery],
    *,
    num_batches: int = 3,
) -> None:
    """Write all rows to a new inbox in batches covering consecutive ranges of ``order_col``.

    After each batch, ``start_job(inbox)`` resumes from its checkpoint, processes the available data and stops.
    """
    inbox = allocate_scratch_folder(df.sparkSession, "inbox")
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = (
        df.agg(F.percentile_approx(order_col, percentiles, 100)).first()[0] or []
    )[:-1]
    for low, high in pairwise([None, *sorted(set(boundaries)), None]):
        batch_df = df if low is None else df.filter(f"{order_col} > {low}")
        batch_df = (
            batch_df if high is None else batch_df.filter(f"{order_col} <= {high}")
        )
        batch_df.write.mode("append").parquet(inbox)
        with partitions_sized_for(df):
            query = start_job(inbox)
        query.awaitTermination()
