"""Import, label, validate and report on a movie catalogue. Locations may be paths or any URI that Spark can access."""

import argparse
import ast
import sys
from argparse import Namespace
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelbook import catalog
from reelbook.attributes import labels, upkeep
from reelbook.ingest import batches, bootstrap, deliveries, headers, importer, normalize
from reelbook.ingest.cleaning import RefusedInputError
from reelbook.ingest.history import MovieHistory
from reelbook.network import duplicates
from reelbook.plans import book, chain, scripts, suites
from reelbook.plans.report import Report
from reelbook.quality import constraints
from reelbook.runlog import analysis, json_logs
from reelbook.session import build_session
from reelbook.sources.csv_exports import read_exports
from reelbook.sources.dataset import read_with_schema, read_catalogue
from reelbook.sources.files import Folder
from reelbook.sources.scratch import scratch_scope
from reelbook.sources.table import FORMAT_OPTIONS, ConcurrentWriteError, Table, publish
from reelbook.sources.warehouse import DELIVERY_METADATA_SCHEMA, Warehouse
from reelbook.streaming import arrivals, edits, runs

STREAMS = {
    "movie_import": arrivals.start_movie_import,
    "yearly_totals": arrivals.start_yearly_totals,
    "latest_attributes": edits.start_latest_attributes,
    "attribute_trends": edits.start_attribute_trends,
    "hourly_run_stats": runs.start_hourly_run_stats,
    "slow_run_alerts": runs.start_slow_run_alerts,
}
STREAM_RESULTS = {
    "yearly_totals": arrivals.read_yearly_totals,
    "latest_attributes": edits.read_latest_attributes,
    "attribute_trends": edits.read_attribute_trends,
    "hourly_run_stats": runs.read_hourly_run_stats,
    "slow_run_alerts": runs.read_slow_run_alerts,
}


class CommandError(Exception):
    """Raised when a command cannot run as requested or a validation check fails."""


def create(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create the movie and attribute tables if they do not exist, optionally seeded from a dataset directory."""
    tables = read_catalogue(spark, options.dataset) if options.dataset else ()
    return bootstrap.describe_warehouse(
        bootstrap.create_warehouse(spark, options.warehouse, *tables)
    )


def drift(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report schema drift per CSV export: missing columns, unknown columns and the number of ragged records."""
    return headers.header_drift_report(
        *headers.require_sound(read_exports(spark, options.exports))
    )


def import_exports(spark: SparkSession, options: Namespace) -> DataFrame:
    """Import a directory of CSV exports and label the new movies."""
    import_options = {"strict": options.strict, "date_format": options.date_format}
    return importer.import_catalogue(
        Warehouse(spark, options.warehouse), options.exports, **import_options
    ).report


def import_and_report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create the warehouse, import and label movies, and publish the yearly industry report."""
    return chain.import_and_report(
        Warehouse(spark, options.warehouse), options.exports, options.results
    )


def deliver(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a Parquet delivery of cleaned rows: append new rows, in one commit or resumable batches, or upsert."""
    warehouse = Warehouse(spark, options.warehouse)
    delivery = read_with_schema(spark, options.arrivals, "movie_arrivals")
    if options.mode == "batches":
        feed_name = Folder(spark, options.arrivals).location
        batches.import_batches(warehouse, delivery, feed_name=feed_name)
        return batches.reconcile_batches(warehouse, delivery, feed_name=feed_name)
    merge_fn = (
        deliveries.upsert_latest_movies
        if options.mode == "upsert"
        else deliveries.append_new_movies
    )
    return (
        merge_fn(warehouse, delivery)
        .filter("arrival_no IS NOT NULL")
        .select("arrival_no", "id", "movie_id", "title")
    )


def edit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append a Parquet feed of attribute edits."""
    return upkeep.append_attributes(
        Warehouse(spark, options.warehouse),
        read_with_schema(spark, options.feed, "attribute_feed"),
    )


def label(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add missing labels. With --refresh, also update or delete stale ones."""
    job = labels.refresh_labels if options.refresh else labels.populate_attributes
    return job(Warehouse(spark, options.warehouse))


def compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rewrite both tables in their full layout, dropping attribute rows that are duplicates or have no movie_id."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.movies.replace(warehouse.movies.read(**DELIVERY_METADATA_SCHEMA))
    upkeep.compact_attributes(warehouse)
    return bootstrap.describe_warehouse(warehouse)


def merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge duplicate movies and reassign their attributes to the surviving record."""
    merged_movies = duplicates.merge_duplicate_movies(
        Warehouse(spark, options.warehouse)
    ).filter("merged_rows > 1")
    return merged_movies.select(
        "id", "movie_id", "title", "merged_rows", "moved_attributes"
    )


def normalize_lists(spark: SparkSession, options: Namespace) -> DataFrame:
    """Normalize the list columns (genres, companies, people, etc.) and publish an entity table and a link table."""
    return normalize.normalize_catalogue(
        Warehouse(spark, options.warehouse).movies.read(), options.results
    )


def history(spark: SparkSession, options: Namespace) -> DataFrame:
    """Track movie version history: initialize --from a warehouse, --add a Parquet delivery, or query --as-of a time."""
    movie_history = MovieHistory(spark, options.location)
    if options.warehouse:
        movie_history.start(Warehouse(spark, options.warehouse).movies.read())
    if options.add:
        movie_history.add_delivery(
            read_with_schema(spark, options.add, "movie_arrivals")
        )
    return movie_history.as_of(options.as_of) if options.as_of else movie_history.read()


def check(spark: SparkSession, options: Namespace) -> None:
    """Validate the warehouse's unique and foreign key constraints, and exit with status 1 on any violation."""
    tables = Warehouse(spark, options.warehouse).read()
    check_results = [
        constraints.check_unique_keys(*tables),
        constraints.check_attribute_references(*tables),
    ]
    if failed_checks := [
        violations for violations in check_results if not violations.isEmpty()
    ]:
        for violations in failed_checks:
            violations.show(options.rows, truncate=False)
        raise CommandError("the warehouse violates its constraints")


def report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one report, analysis or model on the warehouse."""
    return Report(catalog.REPORTS[options.name], **dict(options.set)).build(
        *Warehouse(spark, options.warehouse).read()
    )


def report_book(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the twelve standard reports."""
    return book.report_book(Warehouse(spark, options.warehouse), options.results)


def suite(spark: SparkSession, options: Namespace) -> DataFrame:
    """Benchmark a report suite and log the timings as JSON. "all" runs the full suite and the storage comparison."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.name == "short":
        return suites.short_report_suite(warehouse, options.results)
    if options.name == "storage":
        return suites.storage_comparison_suite(warehouse, options.results)
    return suites.full_report_suite(
        warehouse, options.results, compare_storage=options.name == "all"
    )


def timings(spark: SparkSession, options: Namespace) -> DataFrame:
    """Analyse the timing logs that the report suites wrote to a results directory."""
    if options.name in catalog.PAIR_ANALYSES:
        return catalog.PAIR_ANALYSES[options.name](
            suites.read_pair_log(spark, options.results)
        )
    return catalog.RUN_ANALYSES[options.name](
        suites.read_run_log(spark, options.results), **dict(options.set)
    )


def load_logs(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a directory of JSON files, each an array of runs, into a table, quarantining corrupt files."""
    return json_logs.load_result_files(
        json_logs.read_result_folder(spark, options.logs), options.results
    )


def analyse_logs(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish all timing analyses for a directory of JSON files, each an array of runs."""
    return analysis.analyse_result_files(
        json_logs.read_result_folder(spark, options.logs), options.results
    )


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL script against movies and movie_keyvalue, saving each result."""
    script = Path(options.script).read_text(encoding="utf-8")
    return scripts.run_script(
        Warehouse(spark, options.warehouse),
        script,
        options.results,
        file_format=options.format,
    )


def stream(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a streaming job on the available Parquet files in an inbox directory, or indefinitely with --every."""
    parameters = dict(options.set)
    if options.name == "attribute_trends":
        if not options.warehouse:
            raise CommandError("attribute_trends needs --warehouse")
        parameters["read_movies"] = lambda: Warehouse(
            spark, options.warehouse
        ).movies.read()
    STREAMS[options.name](
        spark, options.inbox, options.location, every=options.every, **parameters
    ).awaitTermination()
    return (
        STREAM_RESULTS[options.name](spark, options.location)
        if options.name in STREAM_RESULTS
        else None
    )


def show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a published result or a side table, such as the rejected records."""
    return Table(spark, options.location).read()


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run any job or report on a dataset directory without modifying the dataset."""
    return catalog.get_dataset_queries()[options.name](spark, options.dataset)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        raise argparse.ArgumentTypeError(
            f"expected NAME=LITERAL, such as limit=10, not {text!r}"
        ) from None


def _format_function_help(functions: Mapping[str, Callable]) -> str:
    entries = (
        f"  {name}\n      {function.__doc__.splitlines()[0]}"
        for name, function in functions.items()
    )
    return "\n".join(["names:", *entries])


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--cores", type=int, help="run on this many cores of this machine"
    )
    common.add_argument(
        "--rows", type=int, default=30, help="rows of the result to print"
    )
    common.add_argument(
        "--output", help="also publish the whole result at this location"
    )
    common.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="file format of what is published",
    )
    parser = argparse.ArgumentParser(prog="reelbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        *path_args: str,
        names: Iterable[str] = (),
        tunable: bool = False,
    ):
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_function_help(names) if isinstance(names, Mapping) else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            parents=[common],
        )
        subparser.set_defaults(run=handler)
        if names:
            subparser.add_argument(
                "name",
                choices=list(names),
                metavar="name" if subparser.epilog else None,
            )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if tunable:
            subparser.add_argument(
                "--set",
                type=_parse_parameter,
                action="append",
                default=[],
                metavar="NAME=LITERAL",
            )
        return subparser

    add_command("create", create, "warehouse").add_argument("--from", dest="dataset")
    add_command("drift", drift, "exports")
    import_parser = add_command("import", import_exports, "warehouse", "exports")
    import_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail instead of quarantining files and records",
    )
    import_parser.add_argument(
        "--date-format",
        help='also read dates in this pattern, such as dd.MM.yyyy, or "detect"',
    )
    add_command(
        "import-and-report", import_and_report, "warehouse", "exports", "results"
    )
    add_command("deliver", deliver, "warehouse", "arrivals").add_argument(
        "--mode", choices=("append", "batches", "upsert"), default="append"
    )
    add_command("edit", edit, "warehouse", "feed")
    add_command("label", label, "warehouse").add_argument(
        "--refresh", action="store_true"
    )
    add_command("compact", compact, "warehouse")
    add_command("merge", merge, "warehouse")
    add_command("normalize", normalize_lists, "warehouse", "results")
    history_parser = add_command("history", history, "location")
    history_parser.add_argument("--from", dest="warehouse")
    history_parser.add_argument("--add", metavar="ARRIVALS")
    history_parser.add_argument("--as-of", type=datetime.fromisoformat, metavar="TIME")
    add_command("check", check, "warehouse")
    add_command("report", report, "warehouse", names=catalog.REPORTS, tunable=True)
    add_command("book", report_book, "warehouse", "results")
    add_command(
        "suite",
        suite,
        "warehouse",
        "results",
        names=("short", "full", "storage", "all"),
    )
    add_command(
        "timings",
        timings,
        "results",
        names=catalog.RUN_ANALYSES | catalog.PAIR_ANALYSES,
        tunable=True,
    )
    add_command("load-logs", load_logs, "logs", "results")
    add_command("analyse-logs", analyse_logs, "logs", "results")
    add_command("sql", sql, "warehouse", "script", "results")
    stream_parser = add_command(
        "stream", stream, "inbox", "location", names=STREAMS, tunable=True
    )
    stream_parser.add_argument("--every", help='trigger interval, such as "1 minute"')
    stream_parser.add_argument(
        "--warehouse", help="where attribute_trends finds the movies"
    )
    add_command("show", show, "location")
    add_command("query", query, "dataset", names=catalog.get_dataset_queries())
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    try:
        with scratch_scope():
            result = options.run(spark or build_session(options.cores), options)
            if result is not None:
                if options.output:
                    output_table = publish(result, options.output, options.format)
                    print("Written to", *output_table.folders())
                    result = output_table.read()
                result.show(options.rows, truncate=40)
    except (
        CommandError,
        ConcurrentWriteError,
        FileNotFoundError,
        RefusedInputError,
    ) as error:
        print(f"reelbook: {error}", file=sys.stderr)
        return 1
    return 0
