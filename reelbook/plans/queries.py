"""Entry points for the multi-step jobs over a dataset folder. They run on a sandbox copy and write to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from reelbook.plans import book, scripts, suites
from reelbook.sources.dataset import read_catalogue, read_table
from reelbook.sources.scratch import allocate_scratch_folder
from reelbook.sources.warehouse import Warehouse


def report_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the twelve standard reports and return their row counts."""
    return book.report_book(
        Warehouse.sandbox(spark, data_dir), allocate_scratch_folder(spark, "results")
    )


def short_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the six-report suite and return the logged runs."""
    runs = suites.short_report_suite(
        Warehouse.sandbox(spark, data_dir), allocate_scratch_folder(spark, "results")
    )
    return runs.select("run_no", "test_name", "row_count")


def full_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the seventeen-report suite, write its summary and return the logged runs."""
    runs = suites.full_report_suite(
        Warehouse.sandbox(spark, data_dir), allocate_scratch_folder(spark, "results")
    )
    return runs.select("run_no", "category", "test_name", "row_count")


def storage_comparison_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark three queries with stored and with inline labels, and return the logged pairs."""
    pairs = suites.storage_comparison_suite(
        Warehouse.sandbox(spark, data_dir), allocate_scratch_folder(spark, "results")
    )
    return pairs.select(
        "pair_no", "kv_report", "traditional_report", "kv_rows", "traditional_rows"
    )


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example script and return its statements with the row counts of their saved results."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    return scripts.run_script(
        warehouse, scripts.example_script(), allocate_scratch_folder(spark, "results")
    )


def yearly_report_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report book variant of the yearly report: from 2010, with unrounded means."""
    return book.get_book_report("yearly_report").build(*read_catalogue(spark, data_dir))


def company_report_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report book variant of the company report: includes smaller companies, with unscaled amounts."""
    return book.get_book_report("company_report").build(
        *read_catalogue(spark, data_dir)
    )


def genre_report_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report book variant of the genre report: includes smaller genres, with unscaled amounts."""
    return book.get_book_report("genre_report").build(*read_catalogue(spark, data_dir))


def industry_trends_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report book variant of the industry trends: only the top two labels per key, with unscaled budgets."""
    return book.get_book_report("industry_trends").build(
        *read_catalogue(spark, data_dir)
    )
