"""Test helpers for building small inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reelbook.schemas import TABLES
from reelbook.sources.dataset import table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,1)": pa.decimal128(3, 1),
    "decimal(10,3)": pa.decimal128(10, 3),
}


def make_arrow_table(table_name, records):
    return pa.Table.from_pylist(
        list(records),
        pa.schema(
            {
                column: ARROW_TYPES[data_type]
                for column, data_type in TABLES[table_name].items()
            }
        ),
    )


def make_df(spark, table_name, *records):
    """Create a DataFrame with the given table's schema. Columns missing from a record are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records),
        ", ".join(map(" ".join, TABLES[table_name].items())),
    )


def write_dataset(output_dir, tables):
    for table_name in TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(output_dir, table_name),
        )
    return str(output_dir)


def read_json_lines(table):
    """Read the records from a JSON table's current files without using Spark."""
    files = [
        file
        for directory in table.folders()
        for file in sorted(Path(directory.removeprefix("file:")).glob("part-*"))
    ]
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def rows(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual, expected, *, ordered=False):
    """Assert that rows match within floating-point tolerance, ignoring row order unless ``ordered`` is set."""
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_io_bytes(spark, log_dir, job):
    """Run ``job`` and return its total shuffle write, disk spill and output bytes, using an event log in ``log_dir``."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return sum(
        task_metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + task_metrics["Disk Bytes Spilled"]
        + task_metrics["Output Metrics"]["Bytes Written"]
        for event in events
        if (task_metrics := event.get("Task Metrics"))
    )


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
