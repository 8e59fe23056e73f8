"""Run ad hoc Spark SQL scripts against the warehouse."""

import re
from collections import Counter
from functools import reduce
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.sources.table import publish
from reelbook.sources.warehouse import Warehouse

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""\b[rR]'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(f"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)


def example_script() -> str:
    """Return a starter script that demonstrates common idioms for querying the catalogue."""
    return files(__package__).joinpath("example_script.sql").read_text(encoding="utf-8")


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, dropping comment-only fragments."""
    fragments = (fragment.strip() for fragment in _STATEMENT.findall(script))
    return [
        fragment
        for fragment in fragments
        if re.sub(_COMMENT, "", fragment, flags=re.DOTALL).strip()
    ]


def run_script(
    warehouse: Warehouse,
    script: str,
    results_folder: str,
    *,
    file_format: str = "parquet",
) -> DataFrame:
    """Run the statements in order against ``movies`` and ``movie_keyvalue``, and return one summary row for each.

    Each result set is published to ``<results_folder>/<output>``. A statement without one, such as ``CREATE TEMP VIEW``,
    has null for ``output`` and ``row_count``. Execution stops at the first failing statement.
    """
    statements = split_statements(script)
    if not statements:
        raise ValueError("the script has no statement")
    warehouse.expose()
    summaries = []
    for statement_no, statement in enumerate(statements, start=1):
        result = warehouse.spark.sql(statement)
        if result.columns:
            output = f"statement_{statement_no:03d}"
            output_table = publish(
                result.toDF(*_deduplicate_column_names(result.columns)),
                f"{results_folder}/{output}",
                file_format,
            )
            summary = output_table.read().selectExpr(
                f"'{output}' AS output", "count(*) AS row_count"
            )
        else:
            summary = warehouse.spark.sql(
                "SELECT string(NULL) AS output, bigint(NULL) AS row_count"
            )
        summaries.append(
            summary.select(
                F.lit(statement_no).alias("statement_no"),
                F.lit(statement).alias("statement"),
                "*",
            )
        )
    return reduce(DataFrame.union, summaries).orderBy("statement_no")


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Add numeric suffixes to duplicate column names (e.g. from ``SELECT *`` over a join), which files cannot store."""
    seen = Counter()
    unique_names = []
    for name in names:
        seen[name.lower()] += 1
        unique_names.append(
            name if seen[name.lower()] == 1 else f"{name}_{seen[name.lower()]}"
        )
    return unique_names
