"""Command-line interface with one subcommand for each scheduled or manually run job."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from airtime.operators.changes import read_table
from airtime.plans import (
    archive,
    archive_crawl,
    crawl,
    lake_load,
    replay,
    revenue_merge,
    revenue_workflow,
    uploads,
    viewership_workflow,
)
from airtime.queries import Query, all_queries
from airtime.schemas import MESSAGE_SCHEMA, RAW_TABLES, VIEW_SCHEMA
from airtime.session import get_session
from airtime.sources import filesystem
from airtime.sources.catalog import query_views
from airtime.sources.dataset import read_raw_table
from airtime.sources.deliveries import DeliveryFolder
from airtime.sources.endpoints import Endpoint
from airtime.sources.records import STARTING_POSITIONS
from airtime.sources.sinks import DatabaseSink, FolderSink, Sink, TableSink
from airtime.sources.uploads import read_upload_lines
from airtime.sources.versioned import VersionedTable
from airtime.streaming import ingest, restock, revenue
from airtime.streaming.runner import DEFAULT_INTERVAL, StreamSettings

_ENDPOINT_HELP = (
    'a Parquet path, or a .json file holding {"format": ..., "options": {...}}'
)


def _parse_endpoint(text: str) -> Endpoint:
    """Parse a Parquet path or a JSON config file, which keeps passwords out of the process list."""
    if text.endswith(".json"):
        return Endpoint(**json.loads(Path(text).read_text(encoding="utf-8")))
    return Endpoint.parquet(text, recursiveFileLookup="true")


def _parse_optional_endpoint(text: str) -> Endpoint | None:
    return None if text == "none" else _parse_endpoint(text)


def _get_query(name: str) -> Query:
    if name not in all_queries():
        raise ArgumentTypeError(f"there is no query {name}; try the list command")
    return all_queries()[name]


def _build_stream_settings(options: Namespace) -> StreamSettings:
    return StreamSettings(
        options.checkpoint, None if options.once else options.interval
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=40)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on the raw tables of a data folder."""
    _write_or_show(options.query(spark, options.data_dir), options)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL on a data folder's raw tables and on stored tables, each referenced as {name}."""
    referenced_tables = [name for name in RAW_TABLES if f"{{{name}}}" in options.sql]
    tables = {
        name: read_raw_table(spark, options.data_dir, name)
        for name in referenced_tables
    }
    tables |= {name: read_table(spark, path) for name, path in options.stored}
    _write_or_show(query_views(spark, options.sql, **tables), options)


def _crawl(spark: SparkSession, options: Namespace) -> None:
    """Register a raw table for each folder of uploaded CSV files."""
    lines = read_upload_lines(spark, options.uploads, parsed=False)
    _write_or_show(
        crawl.crawl_raw_catalog(lines, options.database, options.location), options
    )


def _load_lake(spark: SparkSession, options: Namespace) -> None:
    """Append the raw revenue, channel and profile tables to typed lake tables."""
    lake_load.load_lake_tables(
        spark,
        options.job_name,
        options.raw_database,
        options.location,
        options.database,
        options.using,
    )


def _merge_revenue(spark: SparkSession, options: Namespace) -> None:
    """Merge a folder of revenue files into the revenue table."""
    source = DeliveryFolder(options.source)
    if options.using:
        revenue_merge.store_rejects(source.read(spark), options.rejects)
        revenue_merge.merge_into_catalog_table(
            source.read(spark), options.target, options.using
        )
    else:
        revenue_merge.merge_daily_revenue(
            spark, source, options.target, options.rejects, options.table
        )


def _watch_revenue(spark: SparkSession, options: Namespace) -> None:
    """Merge each revenue file into the revenue table when it lands."""
    source = DeliveryFolder(options.source)
    revenue.start_revenue_merge(
        spark,
        source,
        options.target,
        options.rejects,
        _build_stream_settings(options),
        options.table,
    ).awaitTermination()


def _run_revenue_workflow(spark: SparkSession, options: Namespace) -> None:
    """Load, merge and report revenue in order, resuming a run that failed."""
    table_names = ("daily_revenue", "revenue_deliveries", "channel_metadata")
    tables = (read_raw_table(spark, options.data_dir, name) for name in table_names)
    revenue_workflow.revenue_workflow(*tables, options.folder, options.run_number)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Load the uploaded viewing logs into a typed table."""
    lines = read_upload_lines(spark, options.uploads, "viewership_logs")
    uploads.load_viewership_files(lines, options.target, options.quarantine)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Send the uploaded viewing logs to the record stream."""
    lines = read_upload_lines(spark, options.uploads, "viewership_logs")
    uploads.publish_viewership_records(lines, options.stream, options.rejects)


def _create_warehouse_sink(spark: SparkSession, options: Namespace) -> Sink | None:
    if options.warehouse is None:
        return None
    if not options.warehouse.is_files:
        return DatabaseSink(options.warehouse, "sequence_number")
    location = options.warehouse.options["path"]
    if options.by_date:
        return archive.dated_views_sink(archive.open_dated_views_table(spark, location))
    return TableSink.create(spark, options.table, ingest.WAREHOUSE_SCHEMA, location)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Stream viewing records into the warehouse table and the CSV archive."""
    warehouse_sink = _create_warehouse_sink(spark, options)
    ingest.start_ingest(
        spark,
        options.stream,
        warehouse_sink,
        options.archive,
        options.quarantine,
        _build_stream_settings(options),
        options.start,
        options.optional,
    ).awaitTermination()


def _run_viewership_workflow(spark: SparkSession, options: Namespace) -> None:
    """Publish, archive and report on a folder of viewing logs, resuming a run that failed."""
    warehouse_sink = _create_warehouse_sink(spark, options)
    report = viewership_workflow.viewership_workflow(
        spark,
        options.logs,
        options.folder,
        options.name,
        warehouse_sink,
        options.optional_warehouse,
    )
    _write_or_show(report.read(), options)


def _crawl_archive(spark: SparkSession, options: Namespace) -> None:
    """Register a tree of headerless CSV files as one partitioned table, and profile it."""
    profile_df = archive_crawl.crawl_stream_archive(
        spark, options.archive, options.table, options.statistics
    )
    _write_or_show(profile_df, options)


def _query_archive(spark: SparkSession, options: Namespace) -> None:
    """Run SQL on the CSV archive, registered under --table."""
    _write_or_show(
        archive.query_stream_archive(
            spark, options.archive, options.table, options.sql
        ),
        options,
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the CSV archive as Parquet partitioned by date."""
    archive.compact_stream_archive(
        spark, options.archive, options.target, options.rows_per_file
    )


def _compare(spark: SparkSession, options: Namespace) -> None:
    """Count the archived rows that are missing or duplicated in a warehouse table, by date."""
    archive_df = FolderSink.csv(options.archive).read(spark, VIEW_SCHEMA)
    _write_or_show(
        archive.compare_sinks(archive_df, options.warehouse.read(spark)), options
    )


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Restore a Parquet warehouse from the archive. Stop the stream first."""
    if filesystem.exists(spark, f"{options.target}/versions"):
        archive_df = FolderSink.csv(options.archive).read(spark, VIEW_SCHEMA)
        _write_or_show(
            archive.repair_warehouse(VersionedTable(spark, options.target), archive_df),
            options,
        )
    else:
        _write_or_show(
            archive.repair_batches(spark, options.target, options.archive), options
        )


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Repair quarantined records and send those not yet in the ledger to the record stream."""
    quarantine_df = FolderSink(options.quarantine).read(spark, ingest.QUARANTINE_SCHEMA)
    replay.replay_quarantine(quarantine_df, options.stream, options.ledger)


def _run_alerts(spark: SparkSession, options: Namespace) -> None:
    """Turn stock messages into restock alerts in <folder>/outbox."""
    messages = options.messages.read_stream(spark, MESSAGE_SCHEMA)
    restock.start_restock_alerts(
        messages, options.stores, options.folder, _build_stream_settings(options)
    ).awaitTermination()


def _result_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--output", help="write all rows to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    return parser


def _stream_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    parser.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="time between batches"
    )
    parser.add_argument(
        "--once", action="store_true", help="work off what is there, then stop"
    )
    return parser


def _warehouse_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add_arg = parser.add_argument
    add_arg(
        "--table", default="streamed_views", help="catalog name of a Parquet warehouse"
    )
    add_arg(
        "--by-date",
        action="store_true",
        help="keep a Parquet warehouse versioned, by date",
    )
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="airtime", description="Viewership and ad revenue jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, job: Callable, positionals: str, *parents: ArgumentParser
    ) -> Callable:
        """Register a subcommand and return its ``add_argument`` method."""
        help_text = job.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--job-name", default=f"airtime {name}", help="name in Spark and logs"
        )
        for arg_name in positionals.split():
            if arg_name == "[warehouse]":
                arg_help = f"{_ENDPOINT_HELP}, or none"
                subparser.add_argument(
                    "warehouse", type=_parse_optional_endpoint, help=arg_help
                )
            elif arg_name in ("stream", "warehouse", "messages", "stores"):
                subparser.add_argument(
                    arg_name, type=_parse_endpoint, help=_ENDPOINT_HELP
                )
            else:
                subparser.add_argument(arg_name)
        return subparser.add_argument

    result_opts = _result_options()
    stream_opts = _stream_options()
    warehouse_opts = _warehouse_options()
    add_arg = add_command("query", _run_query, "data_dir", result_opts)
    add_arg("query", type=_get_query, help="see the list command")
    add_arg = add_command("sql", _run_sql, "data_dir sql", result_opts)
    add_arg("--stored", nargs=2, action="append", default=[], metavar=("NAME", "PATH"))
    add_command("crawl", _crawl, "uploads database location", result_opts)
    add_arg = add_command("load-lake", _load_lake, "raw_database location")
    add_arg("--database", default=lake_load.DEFAULT_DATABASE)
    add_arg("--using", default="parquet", help="table format")
    add_arg = add_command("merge-revenue", _merge_revenue, "source target rejects")
    add_arg("--using", help="a format with MERGE INTO; the target is then a table name")
    add_arg("--table", help="catalog name for the merged table")
    add_arg = add_command(
        "watch-revenue", _watch_revenue, "source target rejects", stream_opts
    )
    add_arg("--table", help="catalog name for the merged table")
    add_arg = add_command("workflow", _run_revenue_workflow, "data_dir folder")
    add_arg("run_number", type=int, help="higher for each new run, such as 20250417")
    add_command("backfill", _backfill, "uploads target quarantine")
    add_command("publish", _publish, "uploads stream rejects")
    add_arg = add_command(
        "ingest",
        _ingest,
        "stream [warehouse] archive quarantine",
        stream_opts,
        warehouse_opts,
    )
    sinks = ("warehouse", "archive", "quarantine")
    add_arg(
        "--optional",
        nargs="+",
        choices=sinks,
        default=(),
        help="sinks that may miss a batch",
    )
    add_arg("--start", choices=STARTING_POSITIONS, default="earliest")
    add_arg = add_command(
        "viewership-workflow",
        _run_viewership_workflow,
        "logs folder",
        result_opts,
        warehouse_opts,
    )
    add_arg("--name", default="archived_views", help="catalog name of the archive")
    add_arg("--warehouse", type=_parse_endpoint, help=_ENDPOINT_HELP)
    add_arg(
        "--optional-warehouse", action="store_true", help="go on if the warehouse fails"
    )
    add_arg = add_command(
        "crawl-archive", _crawl_archive, "archive statistics", result_opts
    )
    add_arg("--table", default="archived_lines")
    add_arg = add_command("query-archive", _query_archive, "archive sql", result_opts)
    add_arg("--table", default="archived_views")
    add_arg = add_command("compact", _compact, "archive target")
    add_arg("--rows-per-file", type=int, default=archive.ROWS_PER_FILE)
    add_command("compare", _compare, "archive warehouse", result_opts)
    add_command("repair", _repair, "archive target", result_opts)
    add_command("replay", _replay, "quarantine stream ledger")
    add_command("alerts", _run_alerts, "messages stores folder", stream_opts)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a failure exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airtime").setLevel(logging.INFO)
    options.job(get_session(options.job_name), options)
