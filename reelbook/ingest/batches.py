"""Resumable import that commits one batch at a time and can be safely interrupted at any point."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns
from reelbook.ingest.deliveries import new_movies, stamped
from reelbook.operators.staging import materialize
from reelbook.sources.warehouse import Warehouse


def import_batches(
    warehouse: Warehouse,
    arrivals: DataFrame,
    *,
    feed_name: str = "arrivals",
    should_stop: Callable[[int], bool] = lambda batch_no: False,
) -> list[int]:
    """Insert the new movies from each uncommitted batch, in order, and return the batch numbers committed.

    Each batch of ``feed_name`` is committed atomically with its completion marker. Repeating the call therefore resumes
    an interrupted import, loads late-arriving batches and never inserts a row twice, even one with a null ``movie_id``.
    ``should_stop`` is called between staging and committing each batch; returning True stops without committing it.
    """
    markers = {
        batch_no: {f"batch:{feed_name}:{batch_no}": 1}
        for batch_no in get_batch_numbers(arrivals)
    }
    pending = [
        batch_no
        for batch_no, marker in markers.items()
        if not warehouse.movies.storage.has_reached(marker)
    ]
    pending_rows = stamped(arrivals, "batch_no").filter(F.col("batch_no").isin(pending))
    # Check all pending batches against the catalogue together to avoid scanning it once per batch.
    inserts = new_movies(
        pending_rows, warehouse.movies.read(), ["batch_no", "arrival_no"]
    )
    inserts = materialize(
        inserts.withColumn("feed_name", F.lit(feed_name)).sortWithinPartitions(
            "batch_no"
        )
    )

    committed = []
    for batch_no in pending:
        staged = warehouse.movies.stage(inserts.filter(f"batch_no = {batch_no}"))
        if should_stop(batch_no):
            break
        warehouse.movies.commit(staged, markers[batch_no])
        committed.append(batch_no)
    return committed


def get_batch_numbers(arrivals: DataFrame) -> list[int]:
    """Return the distinct batch numbers in ascending order. Each corresponds to one commit."""
    return sorted(
        row.batch_no for row in arrivals.select("batch_no").distinct().collect()
    )


def reconcile_batches(
    warehouse: Warehouse, arrivals: DataFrame, *, feed_name: str = "arrivals"
) -> DataFrame:
    """Reconcile a completed import: count rows read, inserted and skipped per batch, with the cumulative table size.

    This relies on audit columns, so run it before the next table rewrite. The running total's unpartitioned window
    processes only one row per batch.
    """
    movies = warehouse.movies.read(feed_name="string", batch_no="int")
    feed_batch_no = F.when(F.col("feed_name") == feed_name, F.col("batch_no")).alias(
        "batch_no"
    )
    insert_counts = movies.groupBy(feed_batch_no).agg(
        *named_columns(keyed="count(movie_id)", inserted="count(*)")
    )
    baseline_count = (
        insert_counts.filter("batch_no IS NULL")
        .selectExpr("coalesce(sum(inserted), 0)")
        .scalar()
    )
    batch_stats = (
        arrivals.groupBy("batch_no")
        .agg(*named_columns(rows_read="count(*)"))
        .join(insert_counts, "batch_no", "left")
        .fillna(0)
    )
    return batch_stats.withColumn("rows_before", baseline_count).selectExpr(
        "batch_no",
        "rows_read",
        "keyed AS inserted_keyed",
        "inserted - keyed AS inserted_keyless",
        "rows_read - inserted AS skipped",
        "rows_before + sum(inserted) OVER (ORDER BY batch_no) AS table_rows",
    )
