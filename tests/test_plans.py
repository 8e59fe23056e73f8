"""Tests for the report book, benchmark suites and SQL scripts."""

import re

import pytest
from reelbook.plans import book, queries, scripts, suites
from reelbook.sources.table import Table
from tests.support import rows


def limit(max_rows):
    return r"LIMIT \d+", f"LIMIT {max_rows}"


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        "SELECT 'a;\\'', \"b;\", `c;` -- it's; fine\nFROM t",
        "/* ; */ SELECT r'\\'",
        "SELECT 'it''s;'",
    ]
    assert (
        scripts.split_statements(";\n;".join(statements) + "; -- the end") == statements
    )


def test_example_script_runs(spark, sample_dir):
    assert [
        bool(row_count)
        for (row_count,) in rows(queries.adhoc_sql(spark, sample_dir), "row_count")
    ] == [False, True, True, True]
