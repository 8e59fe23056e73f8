"""Tests for the JSON output of the run-log jobs."""

import json
from datetime import datetime

from reelbook.runlog import analysis, json_logs, queries, summary
from reelbook.schemas import TABLES, conform_to_schema
from reelbook.sources.dataset import read_table
from reelbook.sources.table import Table
from tests.support import make_df, read_json_lines, get_physical_plan, rows

PAIRS_SCHEMA = TABLES["paired_runs"]
NOON = datetime(2025, 3, 1, 12)


def write_summaries(spark, output_dir):
    timings = [
        (1, "A", 1.0),
        (1, "A", 3.0),
        (1, "B", 0.5),
        (1, None, 3.0),
        (2, None, 2.0),
    ]
    runs = [
        {
            "seq": n,
            "suite_id": suite_id,
            "category": category,
            "test_name": f"t{n}",
            "execution_time": duration,
        }
        for n, (suite_id, category, duration) in enumerate(timings)
    ]
    pairs = [
        {"pair_id": n, "suite_id": 1, "kv_time": 1.0, "traditional_time": duration}
        for n, duration in enumerate([4.0, 0.0])
    ]
    runs_df = make_df(
        spark,
        "query_runs",
        *(run | {"row_count": 7, "finished_at": NOON} for run in runs),
    )
    summary.write_suite_summaries(
        runs_df, make_df(spark, "paired_runs", *pairs), str(output_dir)
    )
    return {
        document["suite_id"]: document
        for document in read_json_lines(Table(spark, output_dir / "documents"))
    }


def test_summary_documents_are_nested_and_preserve_nulls(spark, tmp_path):
    documents = write_summaries(spark, tmp_path)

    common_fields = {"row_count": 7, "timestamp": "2025-03-01T12:00:00.000000"}
    assert documents[1]["summary"] == {
        "total_tests": 4,
        "total_time": 7.5,
        "average_time": 1.875,
        "fastest_test": {
            "seq": 2,
            "category": "B",
            "test_name": "t2",
            "execution_time": 0.5,
            **common_fields,
        },
        "slowest_test": {
            "seq": 1,
            "category": "A",
            "test_name": "t1",
            "execution_time": 3.0,
            **common_fields,
        },
    }
    assert documents[1]["category_analysis"] == {
        "mean": {"A": 2.0, "B": 0.5},
        "std": {"A": 1.4142, "B": None},
    }
    comparisons = [
        (pair["winner"], pair["improvement"])
        for pair in documents[1]["comparison_results"]
    ]
    assert comparisons == [("Key-Value", 75.0), (None, None)]
    assert datetime.fromisoformat(documents[1]["timestamp"]) > NOON
    assert documents[2]["category_analysis"] == {"mean": {}, "std": {}}
    assert documents[2]["comparison_results"] == []


def test_large_suite_lists_all_pairs_in_one_document(spark, tmp_path):
    runs = make_df(
        spark,
        "query_runs",
        *({"seq": n, "suite_id": n, "execution_time": 1.0} for n in range(9)),
    )
    pairs = conform_to_schema(
        spark.range(260_009).selectExpr(
            "-id AS pair_id", "IF(id < 9, id + 1, 0) AS suite_id"
        ),
        PAIRS_SCHEMA,
    )
    summary.write_suite_summaries(runs, pairs, str(tmp_path))

    table = Table(spark, tmp_path / "documents")
    pair_ids_by_suite = {
        document["suite_id"]: [
            pair["pair_id"] for pair in document["comparison_results"]
        ]
        for document in read_json_lines(table)
    }
    assert pair_ids_by_suite == {0: list(range(-260_008, -8))} | {
        suite_id: [1 - suite_id] for suite_id in range(1, 9)
    }
    assert rows(table.read().filter("suite_id = 2"), "comparison_results.pair_id") == [
        ([-1],)
    ]


def test_direct_json_read_does_not_mix_exports(spark, tmp_path):
    runs = make_df(spark, "query_runs", {"seq": 1}, {"seq": 2})
    json_logs.export_runs_json(runs, str(tmp_path))
    [latest_export_dir] = json_logs.export_runs_json(
        runs.filter("seq = 2"), str(tmp_path)
    ).folders()

    assert spark.read.schema("seq bigint").json(str(tmp_path)).isEmpty()
    assert rows(spark.read.json(latest_export_dir), "seq") == [(2,)]


def test_malformed_fields_are_null_and_load_is_idempotent(spark, tmp_path):
    # These logs are synthetic, including the corrupt one.
    file_contents = [
        '[{"execution_time": "1.5d", "category": {"a": 1}, "test_name": "{b}", "row_count": 2.5}]',
        '[{"execution_time": "NaN", "category": [], "row_count": 7}, {"execution_time": 1e999}, {"execution_time": 2}]',
        '[{"test_name":"x"}], [{"category":"end of file"}]] junk',
    ]
    files = make_df(
        spark,
        "result_files",
        *({"file_id": n, "file_text": text} for n, text in enumerate(file_contents)),
    )

    assert sorted(
        rows(json_logs.load_result_files(files, str(tmp_path)).drop("finished_at"))
    ) == [
        (0, 1, None, "{b}", None, None),
        (1, 1, None, None, None, 7),
        (1, 2, None, None, None, None),
        (1, 3, None, None, 2.0, None),
    ]
    assert json_logs.load_result_files(files, str(tmp_path)).isEmpty()
    assert rows(Table(spark, tmp_path / "unsound_files").read(), "file_text") == [
        (file_contents[2],)
    ]


def test_rerunning_analysis_overwrites_all_output_tables(spark, awkward_dir, tmp_path):
    def get_row_counts():
        return {
            table_dir.name: Table(spark, table_dir).read().count()
            for table_dir in tmp_path.iterdir()
        }

    files = read_table(spark, awkward_dir, "result_files")
    analysis.analyse_result_files(files, str(tmp_path))
    assert (
        get_row_counts().items()
        >= {
            "run_log": 7,
            "time_trend": 7,
            "incomplete_runs": 6,
            "unsound_files": 13,
        }.items()
    )
    assert sorted(
        rows(Table(spark, tmp_path / "run_log").read(), "seq", "suite_id")
    ) == [(seq, (seq - 1) // 2) for seq in range(1, 8)]

    analysis.analyse_result_files(files.limit(0), str(tmp_path))
    assert len(get_row_counts()) == 11 and {
        name for name, row_count in get_row_counts().items() if row_count
    } == {"run_totals"}


def test_time_matrix_does_not_shuffle_after_final_aggregation(spark, sample_dir):
    assert (
        get_physical_plan(queries.time_matrix(spark, sample_dir))
        .splitlines()[1]
        .startswith("+- ObjectHashAggregate")
    )
