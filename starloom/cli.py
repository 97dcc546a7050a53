"""Command-line interface. Run with ``python -m starloom COMMAND`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import jobs
from starloom.ingest.publisher import NewFilePublisher, publish_folder
from starloom.loading.backfill import backfill
from starloom.loading.corrections import repair, withdraw
from starloom.loading.exports import export_tables
from starloom.operators.messages import as_feed
from starloom.operators.typed import type_messages, type_partitioned
from starloom.reports.star import SAMPLE_ROWS, register_views, sales_detail_sample
from starloom.runtime import get_spark_session
from starloom.sources.csv_folder import FILE_PATTERN
from starloom.sources.datasets import read_star, read_table
from starloom.sources.topics import (
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
    stream_partitioned_folder,
)
from starloom.storage.database import Database, DatabaseWarehouse, ExistingTables
from starloom.storage.folder import Folder
from starloom.storage.versions import export, get_latest_export_path
from starloom.storage.warehouse import FLUSH_ROWS, ParquetWarehouse, Warehouse
from starloom.streaming.chain import publish_and_load
from starloom.streaming.job import FLUSH_SECONDS, StreamJob
from starloom.streaming.relays import PriceChanges, TypedRecordLog
from starloom.streaming.sessions import CustomerSessions
from starloom.streaming.star_load import StarLoad, StrictStarLoad
from starloom.streaming.views import SalesDetailView, StoreDailyRevenue, TopicHealth

# Read from the environment because command-line arguments are visible to other users on the host.
PASSWORD_ENV_VAR = "STARLOOM_DB_PASSWORD"

_FEED_RESULTS = {"sales-detail": SalesDetailView, "sessions": CustomerSessions}
_LIVE_RESULTS = {
    "typed-records": TypedRecordLog,
    "price-changes": PriceChanges,
    "topic-health": TopicHealth,
    "daily-revenue": StoreDailyRevenue,
    **_FEED_RESULTS,
}


def _topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.servers:
        ledger = Folder(spark, args.ledger) if args.ledger else None
        return KafkaTopic(
            spark, args.servers, args.topic, by_offset=args.by_offset, ledger=ledger
        )
    return FolderTopic(Folder(spark, args.topic_dir) / args.topic)


def _read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.servers:
        return KafkaTopic(spark, args.servers, args.topic).stream_partitions()
    return stream_partitioned_folder(Folder(spark, args.topic_dir) / args.topic)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if not args.warehouse.startswith("jdbc:"):
        return ParquetWarehouse(Folder(spark, args.warehouse))
    password = os.environ.get(PASSWORD_ENV_VAR)
    database = Database(args.warehouse, args.user, password, args.flush_rows)
    if args.existing_tables:
        return ExistingTables(
            spark, database, Folder(spark, args.positions) if args.positions else None
        )
    return DatabaseWarehouse(spark, database)


def _open_parquet_warehouse(spark: SparkSession, args: Namespace) -> ParquetWarehouse:
    warehouse = _open_warehouse(spark, args)
    if not isinstance(warehouse, ParquetWarehouse):
        raise SystemExit(f"{args.command} needs a warehouse folder, not a database")
    return warehouse


def _show_or_export(result: DataFrame, args: Namespace) -> None:
    if args.output is None:
        result.show(args.rows, truncate=60)
    else:
        target = Folder(result.sparkSession, args.output)
        export(result, target)
        print(get_latest_export_path(target))


def _cmd_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every record of a CSV folder as a numbered JSON message."""
    result = publish_folder(
        Folder(spark, args.csv_dir), _topic(spark, args), args.pattern
    )
    print(f"published {result.messages} messages from {result.files} files")


def _cmd_publish_new(spark: SparkSession, args: Namespace) -> None:
    """Publish only the files that are new since the last run, continuing the numbering."""
    publisher = NewFilePublisher(Folder(spark, args.state), _topic(spark, args))
    publisher.publish(Folder(spark, args.csv_dir), args.pattern)


def _run_streaming_job(job: StreamJob, source: DataFrame, args: Namespace) -> None:
    if args.until_caught_up:
        job.catch_up(source)
    else:
        job.start(source, args.flush_seconds).awaitTermination()


def _cmd_load(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into the star schema until stopped."""
    job_cls = StrictStarLoad if args.strict else StarLoad
    to_typed = (
        partial(type_partitioned, order=args.order) if args.order else type_messages
    )
    job = job_cls(
        _open_warehouse(spark, args),
        Folder(spark, args.state),
        to_typed,
        args.flush_rows,
    )
    if args.order and job.needs_order:
        raise SystemExit(
            "starloom: a topic of several partitions cannot deliver its batches in order"
        )
    _run_streaming_job(
        job,
        (
            _read_topic_stream(spark, args)
            if args.order
            else _topic(spark, args).stream(not job.needs_order)
        ),
        args,
    )


def _cmd_follow(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a live result from a topic until stopped."""
    job = _LIVE_RESULTS[args.name](Folder(spark, args.state) / args.name)
    messages = _topic(spark, args).stream(any_order=not job.needs_order)
    _run_streaming_job(
        job, as_feed(messages) if args.name in _FEED_RESULTS else messages, args
    )


def _cmd_show(spark: SparkSession, args: Namespace) -> None:
    """Show the current snapshot of a live result."""
    _show_or_export(
        _LIVE_RESULTS[args.name](Folder(spark, args.state) / args.name).read(), args
    )


def _cmd_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Show the invalid values and length violations quarantined by a load."""
    _show_or_export(
        StarLoad(
            _open_warehouse(spark, args), Folder(spark, args.state)
        ).quarantine.read(),
        args,
    )


def _cmd_repair(spark: SparkSession, args: Namespace) -> None:
    """Repair and reload a stopped load's quarantined records, and show the changes."""
    warehouse = _open_parquet_warehouse(spark, args)
    quarantine = StarLoad(warehouse, Folder(spark, args.state)).quarantine
    _show_or_export(repair(_topic(spark, args).read(), warehouse, quarantine), args)


def _cmd_withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back loaded records that were sent in the given time ranges, and show the changes."""
    feed = read_table(spark, args.data_dir, "raw_records")
    original_star = read_star(spark, args.data_dir)
    _show_or_export(
        withdraw(feed, original_star, _open_parquet_warehouse(spark, args), args.span),
        args,
    )


def _cmd_backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge all retained messages into the star schema in one batch, and report on each table."""
    warehouse = _open_parquet_warehouse(spark, args)
    warehouse.create()
    quarantine = StarLoad(warehouse, Folder(spark, args.state) / "backfill").quarantine
    backfill(type_messages(_topic(spark, args).read()), warehouse, quarantine).show()


def _cmd_check(spark: SparkSession, args: Namespace) -> None:
    """Show the six row counts and a sample of joined sales."""
    warehouse = _open_warehouse(spark, args)
    for name, count in warehouse.count_rows().items():
        print(f"{name:<14}{count:>16,}")
    sales_detail_sample(*warehouse.read_first_sales(SAMPLE_ROWS)).show(truncate=40)


def _cmd_chain(spark: SparkSession, args: Namespace) -> None:
    """Create the star schema, publish a CSV folder, load it and check the result."""
    folder = Folder(spark, args.csv_dir)
    state = Folder(spark, args.state)
    publish_and_load(
        folder, _topic(spark, args), _open_warehouse(spark, args), state, args.pattern
    )
    _cmd_check(spark, args)


def _cmd_reset(spark: SparkSession, args: Namespace) -> None:
    """Drop the six tables if present and recreate them empty. For a Parquet warehouse, list unused folders."""
    warehouse = _open_warehouse(spark, args)
    warehouse.reset(args.cascade)
    if isinstance(warehouse, ParquetWarehouse):
        _print_unused_folders(warehouse)


def _print_unused_folders(warehouse: ParquetWarehouse) -> None:
    for folder in warehouse.unused_folders():
        print(folder.path)


def _cmd_create_staging(spark: SparkSession, args: Namespace) -> None:
    """Create the staging tables required to load into existing database tables."""
    warehouse = _open_warehouse(spark, args)
    if not isinstance(warehouse, DatabaseWarehouse):
        raise SystemExit(f"{args.command} needs a database, not a warehouse folder")
    warehouse.create_staging()


def _cmd_rebase(spark: SparkSession, args: Namespace) -> None:
    """Clear the stored source positions, keeping all rows, before loading from another topic."""
    _open_warehouse(spark, args).forget_positions()


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table into a single version, and list unused folders."""
    warehouse = _open_parquet_warehouse(spark, args)
    for table in warehouse.tables.values():
        table.compact()
    _print_unused_folders(warehouse)


def _cmd_export(spark: SparkSession, args: Namespace) -> None:
    """Export the six tables as plain Parquet, and print the output paths."""
    target = Folder(spark, args.target)
    for name in export_tables(_open_warehouse(spark, args), target):
        print(get_latest_export_path(target / name))


def _cmd_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the six tables."""
    register_views(_open_warehouse(spark, args).read_star())
    _show_or_export(spark.sql(args.statement), args)


def _cmd_job(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a data directory."""
    _show_or_export(jobs()[args.name](spark, args.data_dir), args)


def _build_option_groups() -> Namespace:
    names = ("files", "topic", "warehouse", "state", "stream", "result")
    groups = Namespace(
        **{name: argparse.ArgumentParser(add_help=False) for name in names}
    )

    groups.files.add_argument("--csv-dir", required=True, help="folder of CSV files")
    groups.files.add_argument(
        "--pattern", default=FILE_PATTERN, help="file names (default: %(default)s)"
    )

    transport = groups.topic.add_mutually_exclusive_group(required=True)
    transport.add_argument("--servers", help="Kafka bootstrap servers")
    transport.add_argument("--topic-dir", help="folder that stands in for Kafka")
    groups.topic.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="topic name (default: %(default)s)"
    )
    groups.topic.add_argument(
        "--ledger",
        help="shared folder in which publishers to Kafka book their positions",
    )
    groups.topic.add_argument(
        "--by-offset",
        action="store_true",
        help="order one Kafka partition by its own offsets",
    )

    groups.warehouse.add_argument(
        "--warehouse", required=True, help="folder or JDBC address of the star"
    )
    groups.warehouse.add_argument(
        "--user", help=f"database user; the password is ${PASSWORD_ENV_VAR}"
    )
    groups.warehouse.add_argument(
        "--flush-rows", type=int, default=FLUSH_ROWS, help="rows worth writing at once"
    )
    groups.warehouse.add_argument(
        "--existing-tables",
        action="store_true",
        help="take database tables as they are",
    )
    groups.warehouse.add_argument(
        "--positions", help="shared folder that lets existing tables load in any order"
    )

    groups.state.add_argument(
        "--state", required=True, help="shared folder for progress and quarantine"
    )

    groups.stream.add_argument(
        "--until-caught-up", action="store_true", help="end once all messages are read"
    )
    groups.stream.add_argument(
        "--flush-seconds",
        type=float,
        default=FLUSH_SECONDS,
        help="longest wait for more",
    )

    groups.result.add_argument("--output", help="folder to export the whole result to")
    groups.result.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    return groups


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    opts = _build_option_groups()

    def add_command(
        name: str, handler, *groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, parents=groups, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("publish", _cmd_publish, opts.files, opts.topic)
    add_command("publish-new", _cmd_publish_new, opts.files, opts.topic, opts.state)
    load_parser = add_command(
        "load", _cmd_load, opts.topic, opts.warehouse, opts.state, opts.stream
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at the first value that cannot be stored",
    )
    load_parser.add_argument(
        "--order",
        nargs="+",
        metavar="SQL",
        help="what orders several partitions, such as stamped_at",
    )
    add_command(
        "follow", _cmd_follow, opts.topic, opts.state, opts.stream
    ).add_argument("name", choices=_LIVE_RESULTS)
    add_command("show", _cmd_show, opts.state, opts.result).add_argument(
        "name", choices=_LIVE_RESULTS
    )
    add_command("quarantine", _cmd_quarantine, opts.warehouse, opts.state, opts.result)
    add_command(
        "repair", _cmd_repair, opts.topic, opts.warehouse, opts.state, opts.result
    )
    withdraw_parser = add_command(
        "withdraw", _cmd_withdraw, opts.warehouse, opts.result
    )
    withdraw_parser.add_argument(
        "data_dir", help="folder with the feed, and the star as it was before the load"
    )
    withdraw_parser.add_argument(
        "--span",
        nargs=2,
        metavar=("FROM", "UNTIL"),
        type=datetime.fromisoformat,
        action="append",
        required=True,
    )
    add_command("backfill", _cmd_backfill, opts.topic, opts.warehouse, opts.state)
    add_command("chain", _cmd_chain, opts.files, opts.topic, opts.warehouse, opts.state)
    add_command("check", _cmd_check, opts.warehouse)
    reset_parser = add_command("reset", _cmd_reset, opts.warehouse)
    reset_parser.add_argument(
        "--cascade",
        action="store_true",
        help="also drop the views that depend on the tables",
    )
    add_command("create-staging", _cmd_create_staging, opts.warehouse)
    add_command("rebase", _cmd_rebase, opts.warehouse)
    add_command("compact", _cmd_compact, opts.warehouse)
    add_command("export", _cmd_export, opts.warehouse).add_argument(
        "target", help="folder to export to"
    )
    add_command("sql", _cmd_sql, opts.warehouse, opts.result).add_argument("statement")
    job_parser = add_command("job", _cmd_job, opts.result)
    job_parser.add_argument(
        "name", choices=jobs(), metavar="NAME", help="one of: %(choices)s"
    )
    job_parser.add_argument("data_dir", help="folder of input tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession()
            or get_spark_session(f"starloom {args.command}"),
            args,
        )
    except FileNotFoundError as exc:
        raise SystemExit(f"starloom: {exc}") from exc
