"""Export the run log as JSON Lines and load result files that each contain a JSON array of runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.sql import full_match, named_columns
from reelbook.operators.staging import materialize
from reelbook.schemas import TABLES, to_ddl
from reelbook.sources.table import Table, publish

_EXPORTED_RUN_SCHEMA = {
    ("timestamp" if name == "finished_at" else name): dtype
    for name, dtype in TABLES["query_runs"].items()
}

MALFORMED_FILES = "unsound_files"

# Read fields with permissive types and cast them later, so one invalid field does not reject the whole file.
_LOGGED_RUN_SCHEMA = "category variant, test_name variant, execution_time string, row_count string, timestamp string"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_PATTERN = r"-?[0-9]+"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_LOCAL_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9:.]+)?"


def export_runs_json(runs: DataFrame, folder: str) -> Table:
    """Publish the runs as JSON Lines, with explicit nulls and ``finished_at`` as an ISO ``timestamp``.

    Call ``folders()`` on the returned table to get the export's single output folder for external readers.
    """
    return publish(
        runs.withColumnRenamed("finished_at", "timestamp").select(
            *_EXPORTED_RUN_SCHEMA
        ),
        folder,
        "json",
    )


def read_exported_runs(export_table: Table) -> DataFrame:
    """Read exported runs, keeping each raw JSON line in ``json_text``."""
    lines = export_table.spark.read.text(export_table.folders())
    parsed = lines.select(
        F.from_json("value", to_ddl(_EXPORTED_RUN_SCHEMA)).alias("run"),
        F.col("value").alias("json_text"),
    )
    return parsed.select("run.*", "json_text").withColumnRenamed(
        "timestamp", "finished_at"
    )


def read_result_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into the schema ``load_result_files`` expects. ``file_id`` is a hash of the path."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    path_col = "_metadata.file_path"
    return files.select(
        *named_columns(
            file_id=f"xxhash64({path_col})", file_name=path_col, file_text="value"
        )
    )


def load_result_files(files: DataFrame, folder: str) -> DataFrame:
    """Load log files ``(file_id, file_name, file_text)`` into the table ``<folder>/runs`` and return the new rows.

    Files whose runs are already loaded are skipped. Malformed files are quarantined once in ``<folder>/unsound_files``.
    """
    spark = files.sparkSession
    runs_table = Table(spark, f"{folder}/runs")
    runs, malformed_files = parse_result_files(runs_table.absent(files, ["file_id"]))
    Table(spark, f"{folder}/{MALFORMED_FILES}").append_absent(
        malformed_files, ["file_id"]
    )
    return runs_table.append(runs)


def parse_result_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse result files and return the typed runs and the malformed files with their original text.

    A valid file is exactly one JSON array of objects. Fields that are missing or cannot be cast become null.
    """
    # from_json accepts a single object as an array and ignores trailing content. Wrap the text in an outer array with
    # its own hash as a trailing sentinel, which it cannot contain, so it validates only if it is exactly one array.
    sentinel = "sha2(file_text, 256)"
    wrapped_json = F.expr(
        f"""'[' || file_text || ', [{{"timestamp": "' || {sentinel} || '"}}]]'"""
    )
    parsed = files.withColumn(
        "parts",
        F.from_json(
            wrapped_json,
            f"array<array<struct<{_LOGGED_RUN_SCHEMA}>>>",
            _STRICT_JSON_OPTIONS,
        ),
    )
    is_valid = f"""size(parts) = 2 AND get(get(parts, 1), 0).timestamp = {sentinel}
                AND forall(get(parts, 0), run -> run IS NOT NULL)"""
    typed_run = f"""named_struct(
        'record_no', position + 1,
        'category', {_cast_scalar_to_string("run.category")},
        'test_name', {_cast_scalar_to_string("run.test_name")},
        'execution_time', {_nullify_non_finite(_cast_if_matches("run.execution_time", _NUMBER_PATTERN, "DOUBLE"))},
        'row_count', {_cast_if_matches("run.row_count", _INTEGER_PATTERN, "BIGINT")},
        'finished_at', {_cast_if_matches("run.timestamp", _LOCAL_TIMESTAMP_PATTERN, "TIMESTAMP_NTZ")})"""
    # The explode generator stops the optimizer from re-parsing the JSON for every reference to the result.
    run_cols = named_columns(
        runs=f"explode(array(IF({is_valid}, transform(parts[0], (run, position) -> {typed_run}), NULL)))"
    )
    malformed_text = F.expr("IF(runs IS NULL, file_text, NULL)")
    validated = materialize(
        parsed.select(*files.columns, *run_cols).withColumn("file_text", malformed_text)
    )
    return validated.selectExpr("file_id", "inline(runs)"), validated.filter(
        "runs IS NULL"
    ).drop("runs")


def _cast_scalar_to_string(field: str) -> str:
    return f"IF(schema_of_variant({field}) RLIKE '^(OBJECT|ARRAY)', NULL, CAST({field} AS STRING))"


def _cast_if_matches(field: str, pattern: str, dtype: str) -> str:
    """Build SQL that casts only values matching ``pattern``, since a plain cast also accepts 1.5d and NaN."""
    return f"try_cast(IF({full_match(field, pattern)}, {field}, NULL) AS {dtype})"


def _nullify_non_finite(expr: str) -> str:
    return f"IF(abs({expr}) < double('inf'), {expr}, NULL)"
