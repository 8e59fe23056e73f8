"""Build DataFrames from driver-side records, such as metadata about a job's steps."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.schemas import Schema, to_ddl


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: Schema
) -> DataFrame:
    """Create a small single-partition DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    records_json = F.lit(
        json.dumps(list(records), default=lambda timestamp: timestamp.isoformat())
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(records_json, f"array<struct<{to_ddl(schema)}>>"))
    )
