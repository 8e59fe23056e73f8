"""End-to-end tests for common CLI workflows. The export and log files are synthetic."""

import shutil

import pytest

from reelbook.cli import main
from reelbook.sources.dataset import table_path


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_csv_import_and_report_workflow(run, tmp_path):
    warehouse = tmp_path / "warehouse"
    export_path = tmp_path / "films.csv"
    script_path = tmp_path / "script.sql"
    export_path.write_text(
        ",title,vote_average,budget,revenue,Release Year,Shelf\n1,Dawn,8.5,10,35,2020,\n2,Dusk,x,1,1,2020,\n"
    )
    script_path.write_text("SELECT key_value FROM movie_keyvalue")

    assert "no table at" in run("report", "top_rated", warehouse, status=1)
    assert "[Shelf]" in run("drift", export_path)
    assert "not_a_number" in run("import", warehouse, export_path, "--strict", status=1)
    assert "3.5" in run(
        "import-and-report", warehouse, export_path, tmp_path / "results"
    )
    assert "Dusk" in run("show", warehouse / "refused_records")
    assert run("check", warehouse) == ""
    assert "Dawn" not in run("report", "top_rated", warehouse, "--set", "above=8.5")
    assert "Dawn" in run(
        "report",
        "top_rated",
        warehouse,
        "--output",
        tmp_path / "top",
        "--format",
        "json",
    )
    assert "Dawn" in run("show", tmp_path / "top")
    assert "statement_001" in run("sql", warehouse, script_path, tmp_path / "results")
    assert "text_search" in run("suite", "short", warehouse, tmp_path / "results")
    assert "slowest" in run("timings", "run_extremes", tmp_path / "results")


def test_warehouse_maintenance_commands(run, sample_dir, tmp_path):
    warehouse = tmp_path / "warehouse"
    arrivals_path = table_path(sample_dir, "movie_arrivals")
    run("create", warehouse, "--from", sample_dir)
    run("deliver", warehouse, arrivals_path, "--mode", "upsert")
    run("edit", warehouse, table_path(sample_dir, "attribute_feed"))
    assert "movie_keyvalue.label" in run("check", warehouse, status=1)

    run("label", warehouse, "--refresh")
    run("compact", warehouse)
    assert "entity_name" in run("normalize", warehouse, tmp_path / "entities")
    assert "version_no" in run(
        "history", tmp_path / "history", "--add", arrivals_path, "--as-of", "2025-03-01"
    )
    assert run("check", warehouse) == ""
    assert "merged_rows" in run("merge", warehouse)


def test_log_and_streaming_commands(run, sample_dir, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "whole.json").write_text('[\n  {"test_name": "top_rated"}\n]')
    (tmp_path / "logs" / "cut.json").write_text('[\n  {"test_name": "cut_off"')
    load_output = run("load-logs", tmp_path / "logs", tmp_path / "loaded")
    assert "top_rated" in load_output and "cut_off" not in load_output
    assert "cut_off" in run("show", tmp_path / "loaded" / "unsound_files")
    assert "median_time" in run(
        "analyse-logs", tmp_path / "logs", tmp_path / "analysed"
    )

    (tmp_path / "inbox").mkdir()
    shutil.copy(table_path(sample_dir, "query_runs"), tmp_path / "inbox")
    assert "2025-" in run(
        "stream", "hourly_run_stats", tmp_path / "inbox", tmp_path / "hours"
    )
    assert "verdict" in run("query", "win_tally", sample_dir)


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "  long_movies\n      The longest movies.\n" in capsys.readouterr().out
