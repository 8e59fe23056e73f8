"""Reference implementations of the queries in plain DuckDB SQL, not designed to scale.

The statements live in each package's ``sql`` folder and read the dataset's tables by name. The tests validate the Spark
code against them, and they are the quickest way to look up a query's exact logic.
"""

from pathlib import Path


def get_sql_statements() -> dict[str, str]:
    """Return the reference SQL statements, keyed by query name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
