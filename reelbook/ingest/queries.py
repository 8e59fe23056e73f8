"""Import jobs for a dataset directory. They run on a sandbox copy and do not modify the dataset."""

from pyspark.sql import DataFrame, SparkSession
from reelbook.functions.labels import LABEL_KEYS
from reelbook.ingest import batches, bootstrap, normalize
from reelbook.ingest.history import MovieHistory
from reelbook.schemas import DELIVERED_COLUMNS
from reelbook.sources.dataset import read_catalogue, read_table
from reelbook.sources.scratch import allocate_scratch_folder
from reelbook.sources.table import Table
from reelbook.sources.warehouse import Warehouse


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the dataset's two tables, then read it back and summarize it."""
    warehouse = bootstrap.create_warehouse(
        spark,
        allocate_scratch_folder(spark, "warehouse"),
        *read_catalogue(spark, data_dir)
    )
    return bootstrap.describe_warehouse(warehouse)


def resume_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt the import in its middle batch, resume from stored state, and reconcile."""
    arrivals = read_table(spark, data_dir, "movie_arrivals")
    batch_nos = batches.get_batch_numbers(arrivals)
    warehouse = Warehouse.sandbox(spark, data_dir)
    batches.import_batches(
        warehouse,
        arrivals,
        should_stop=lambda batch_no: batch_no == batch_nos[len(batch_nos) // 2],
    )

    restarted = Warehouse(spark, warehouse.location)
    batches.import_batches(restarted, arrivals)
    return batches.reconcile_batches(restarted, arrivals)


def movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's versions across the catalogue and incoming batches, with their validity periods."""
    history = MovieHistory(spark, allocate_scratch_folder(spark, "history"))
    history.start(
        read_table(spark, data_dir, "movies"),
        read_table(spark, data_dir, "movie_arrivals"),
    )
    return history.read()


def normalize_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue's list columns as entity and link tables, and return the links joined to their entities."""
    return normalize.normalize_catalogue(
        read_table(spark, data_dir, "movies"),
        allocate_scratch_folder(spark, "entities"),
    )
