"""Dataset readers. A dataset is a folder that stores each table in ``schemas.TABLES`` as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.schemas import TABLES, to_ddl


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read Parquet files using the table's declared schema."""
    return spark.read.schema(to_ddl(TABLES[table_name])).parquet(location)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a dataset."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_catalogue(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the movies and their attributes."""
    return read_table(spark, data_dir, "movies"), read_table(
        spark, data_dir, "movie_keyvalue"
    )
