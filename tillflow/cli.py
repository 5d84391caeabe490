"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillflow import schemas
from tillflow.functions.events import SHIFT_YEARS
from tillflow.jobs import (
    compact,
    end_to_end,
    export,
    load,
    merge,
    publish,
    quarantine,
    refresh,
    reload,
    repair,
    restate,
)
from tillflow.operators.intervals import Interval, parse_time
from tillflow.plans.events import DEFAULT_RUN_ID
from tillflow.plans.filters import filter_ingested_since
from tillflow.plans.orders import get_invoice_lines
from tillflow.queries import catalogue
from tillflow.queries.workspace import create_empty_topic
from tillflow.session import build_session, create_scratch_folder
from tillflow.sources import csv_files
from tillflow.sources.database import Database
from tillflow.sources.database_tables import DatabaseTable
from tillflow.sources.dataset import read_table
from tillflow.sources.invoice_buckets import InvoiceBuckets
from tillflow.sources.tables import GRAIN_FORMATS
from tillflow.sources.topics import BATCH_MESSAGES, open_topic
from tillflow.sources.warehouse import Warehouse
from tillflow.sources.zone_map import InvoiceFiles
from tillflow.streaming import (
    csv_folder,
    customers,
    ingest,
    into_database,
    monitors,
    sales,
)
from tillflow.streaming.archive import TopicArchive

MAX_DISPLAY_ROWS = 50

TOPIC_STREAMS = {
    "tag-counts": monitors.count_tags,
    "dead-letters": monitors.route_dead_letters,
    "unfinished-invoices": monitors.track_unfinished_invoices,
    "daily-mart": sales.maintain_daily_mart,
    "enriched-lines": sales.enrich_lines,
}

RAW_STREAMS = {
    "hourly-sales": sales.maintain_hourly_sales,
    "peak-windows": sales.maintain_peak_windows,
    "sessions": customers.maintain_sessions,
    "quick-cancellations": customers.alert_on_quick_cancellations,
    "repeat-buyers": customers.maintain_repeat_buyers,
}

# Tables that can be rebuilt individually.
TABLE_BUILDERS = {
    "dim_customer": refresh.build_customers,
    "dim_product": refresh.build_products,
    "mart_daily_orders": refresh.build_daily_orders,
    "mart_product_sales": refresh.build_product_sales,
    "mart_customer_repeat": refresh.build_customer_repeat,
    "mart_customer_product": refresh.build_customer_products,
}

OPTIONS = {
    "source": {
        "help": "invoice CSV file or folder, or a .parquet table of invoice lines"
    },
    "multiline": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "topic": {"help": "kafka://host:port/name, or a message folder"},
    "batch-messages": {
        "type": int,
        "default": BATCH_MESSAGES,
        "help": "most messages in a batch",
    },
    "zones": {
        "help": "folder for the source's zone map; default inside the warehouse, if any"
    },
    "warehouse": {"help": "root folder of the stored tables"},
    "grain": {
        "choices": sorted(GRAIN_FORMATS),
        "help": "partition size of a new warehouse; default day",
    },
    "raw": {
        "help": "read raw events from this Parquet path or jdbc: URL, not the warehouse"
    },
    "raw-table": {"default": "raw_events", "help": "the table's name in that database"},
    "start": {"help": "first moment, such as '2025-12-01 00:00:00'; a zone is dropped"},
    "end": {"help": "the moment after the last"},
    "first-hour": {"type": parse_time},
    "last-hour": {"type": parse_time},
    "since": {
        "type": parse_time,
        "help": "take the raw rows stored from this moment on",
    },
    "day": {"type": date.fromisoformat},
    "requests": {"help": "Parquet table of reload requests"},
    "shift-years": {
        "type": int,
        "default": SHIFT_YEARS,
        "help": "added to the file's times",
    },
    "run-id": {"help": "stored as load_run_id"},
    "progress": {
        "help": "where the stream saves its progress; default inside the warehouse"
    },
    "every": {"help": "keep running with a batch this often, such as '30 seconds'"},
    "keep-headers": {
        "action": "store_true",
        "help": "never update an invoice's stored header",
    },
    "archive": {"help": "folder in which the topic's messages are kept by day"},
    "rename": {
        "nargs": "+",
        "default": [],
        "help": "database table names, as raw_events=events",
    },
    "landing": {"help": "folder in which CSV files arrive"},
    "topic-job": {"choices": sorted(TOPIC_STREAMS)},
    "raw-job": {"choices": sorted(RAW_STREAMS)},
    "table": {"choices": list(TABLE_BUILDERS)},
    "by-max": {
        "action": "store_true",
        "help": "take greatest values instead of first ones",
    },
    "tables": {"nargs": "+", "help": "names of warehouse tables"},
    "url": {"help": "JDBC URL; credentials are spark.tillflow.jdbc.user and .password"},
    "invoice": {"help": "invoice number"},
    "lookup": {"help": "folder of the raw rows that are stored by invoice"},
    "buckets": {"type": int, "help": "number of buckets of a new such folder"},
    "file-mib": {
        "type": float,
        "default": compact.TARGET_BYTES / 2**20,
        "help": "target size",
    },
    "rejects": {
        "help": "folder for the lines that the raw table refuses; default in --progress"
    },
    "data": {"help": "folder of input tables, each at <name>.parquet"},
    "name": {"help": "a name from list-queries"},
    "output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}

# Options added automatically to any subcommand that accepts the parent option.
_RELATED_OPTIONS = {
    "source": ["multiline"],
    "raw": ["raw-table"],
    "topic": ["batch-messages"],
}


class CommandContext:
    """A command's parsed arguments, with helpers to open the resources they refer to."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    def warehouse(self) -> Warehouse:
        if self.args.warehouse is None:
            raise SystemExit("name the stored tables with --warehouse")
        return Warehouse(
            self.spark, self.args.warehouse, getattr(self.args, "grain", None)
        )

    def topic(self):
        return open_topic(self.spark, self.args.topic, self.args.batch_messages)

    def database(self) -> Database:
        return Database.from_settings(self.spark, self.args.url)

    def table_names(self) -> dict[str, str]:
        return dict(pair.split("=", 1) for pair in self.args.rename)

    def interval(self) -> Interval:
        return Interval.parse(self.args.start, self.args.end)

    def optional_interval(self) -> Interval | None:
        return self.interval() if self.args.start and self.args.end else None

    def lines(self) -> DataFrame:
        return InvoiceFiles(
            self.spark, self.args.source, multiline=self.args.multiline
        ).lines()

    def mapped_files(self) -> InvoiceFiles:
        args = self.args
        zone_map_path = args.zones or (
            self.warehouse().zones_folder() if "warehouse" in args else None
        )
        return InvoiceFiles(self.spark, args.source, zone_map_path, args.multiline)

    def lines_near(self, interval: Interval | None) -> DataFrame:
        return self.mapped_files().lines(interval, self.args.shift_years)

    def requested_lines(self, requests: DataFrame) -> DataFrame:
        return self.mapped_files().requested_lines(requests, self.args.shift_years)

    def raw_in_database(self) -> DatabaseTable:
        database = Database.from_settings(self.spark, self.args.raw)
        return DatabaseTable.existing(
            self.spark, database, self.args.raw_table, schemas.RAW_EVENTS
        )

    def raw(self) -> DataFrame:
        location = self.args.raw
        if location is None:
            return self.warehouse().raw_events.read()
        if location.startswith("jdbc:"):
            return self.raw_in_database().read()
        return self.parquet(location, schemas.RAW_EVENTS)

    def parquet(self, path: str, schema: schemas.Schema) -> DataFrame:
        return (
            self.spark.read.schema(schemas.to_ddl(schema)).parquet(path).select(*schema)
        )

    def loading(self, default_run_id: str) -> dict:
        return {
            "run_id": self.args.run_id or default_run_id,
            "shift_years": self.args.shift_years,
        }


Command = Callable[[CommandContext], DataFrame | int | None]

_COMMANDS: dict[str, tuple[Command, list[str], list[str]]] = {}


def command(
    name: str, required: str = "", optional: str = ""
) -> Callable[[Command], Command]:
    """Register a subcommand. Options are given as space-separated keys of :data:`OPTIONS`."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, required.split(), optional.split())
        return handler

    return register


@command("run-all", "source topic warehouse", "grain shift-years")
def _run_all(call: CommandContext):
    """Publish a file, stream it into the warehouse, and build dimensions and marts."""
    return end_to_end.run_all(
        call.lines(), call.topic(), call.warehouse(), call.args.shift_years
    )


@command("publish", "source topic", "start end shift-years zones")
def _publish(call: CommandContext):
    """Publish invoice lines and completion markers; the whole file unless both bounds are given."""
    args = call.args
    lines = call.lines_near(call.optional_interval())
    return publish.publish(
        lines, call.topic(), args.start, args.end, args.shift_years
    ).count()


@command("ingest", "topic warehouse", "grain progress every run-id keep-headers")
def _ingest(call: CommandContext):
    """Stream the topic into the raw and order tables."""
    write_orders = (
        ingest.add_missing_orders if call.args.keep_headers else ingest.assemble_orders
    )
    ingest.ingest(
        call.topic().stream(),
        call.warehouse(),
        progress=call.args.progress,
        every=call.args.every,
        run_id=call.args.run_id or DEFAULT_RUN_ID,
        steps=(ingest.store_lines, write_orders),
    ).awaitTermination()


@command(
    "ingest-database", "topic url progress", "every run-id rename keep-headers rejects"
)
def _ingest_database(call: CommandContext):
    """Stream the topic into new or existing raw and order tables in a database."""
    table_names = [call.table_names().get(name, name) for name in into_database.TABLES]
    append_only = call.args.keep_headers
    write_orders = (
        into_database.add_missing_orders
        if append_only
        else into_database.assemble_orders
    )
    into_database.ingest_into_database(
        call.topic().stream(),
        into_database.OrderTables.open(call.spark, call.database(), table_names),
        progress=call.args.progress,
        every=call.args.every,
        run_id=call.args.run_id or DEFAULT_RUN_ID,
        steps=(into_database.store_lines, write_orders),
        quarantine=call.args.rejects,
    ).awaitTermination()


@command("archive", "topic archive progress", "every")
def _archive(call: CommandContext):
    """Archive every topic message unmodified, partitioned by day."""
    archive = TopicArchive(call.spark, call.args.archive)
    archive.follow(
        call.topic().stream(), call.args.progress, call.args.every
    ).awaitTermination()


@command("replay", "archive warehouse", "grain")
def _replay(call: CommandContext):
    """Replay an archive into the raw and order tables in arrival order."""
    archived_messages = TopicArchive(call.spark, call.args.archive).read()
    checkpoint_path = create_scratch_folder(call.spark, "progress")
    for messages in create_empty_topic(call.spark).replay(archived_messages):
        ingest.ingest(messages, call.warehouse(), checkpoint_path).awaitTermination()


@command("load", "source warehouse", "grain run-id shift-years")
def _load(call: CommandContext):
    """Overwrite the raw and order tables with a full load of an invoice file."""
    return load.load_file(
        call.lines(), call.warehouse(), **call.loading(DEFAULT_RUN_ID)
    )


@command("import", "data warehouse", "grain")
def _import(call: CommandContext):
    """Overwrite the raw and order tables with copies of Parquet tables."""
    table_names = ("raw_events", "order_info", "order_detail")
    tables = (read_table(call.spark, call.args.data, name) for name in table_names)
    call.warehouse().import_tables(*tables)


@command("refresh", "warehouse", "grain raw output")
def _refresh(call: CommandContext):
    """Run the nightly rebuild of both dimensions and the three marts, and show control totals."""
    refresh.refresh_warehouse(call.raw(), call.warehouse())
    return refresh.control_totals(call.warehouse())


@command("refresh-database", "url", "rename")
def _refresh_database(call: CommandContext):
    """Run the nightly rebuild against a relational database, reading from its raw table."""
    export.refresh_database(call.spark, call.database(), call.table_names())


@command("build", "table warehouse", "grain raw by-max")
def _build(call: CommandContext):
    """Rebuild one dimension or mart. Marts read the existing dimension tables."""
    options = {"by_max": call.args.by_max} if call.args.table.startswith("dim_") else {}
    TABLE_BUILDERS[call.args.table](call.raw(), call.warehouse(), **options)


@command("replace-day", "warehouse day", "raw")
def _replace_day(call: CommandContext):
    """Rebuild one day of the three marts, leaving other days unchanged."""
    refresh.replace_day(call.raw(), call.warehouse(), call.args.day)


@command("stale-days", "warehouse", "raw output")
def _stale_days(call: CommandContext):
    """List the days for which the marts are out of sync with the raw table."""
    return refresh.stale_days(call.raw(), call.warehouse())


@command("merge-dimensions", "warehouse", "since raw")
def _merge_dimensions(call: CommandContext):
    """Merge rows ingested since the last run into the dimensions; without --since, rebuild them."""
    raw = call.raw()
    warehouse = call.warehouse()
    since = call.args.since
    for factory in (
        merge.IncrementalDimension.of_customers,
        merge.IncrementalDimension.of_products,
    ):
        if since is None:
            factory(warehouse).rebuild(raw)
        else:
            factory(warehouse).merge(filter_ingested_since(raw, since))


@command("merge-late-rows", "warehouse since", "raw output")
def _merge_late_rows(call: CommandContext):
    """Recompute the daily mart for the days affected by late-arriving rows."""
    return merge.merge_late_rows(call.raw(), call.warehouse(), call.args.since)


@command("reload", "source warehouse start end", "run-id shift-years zones")
def _reload(call: CommandContext):
    """Delete an interval, reload it from the source file, and count its raw rows."""
    lines = call.lines_near(call.interval())
    options = call.loading(reload.RELOAD_RUN_ID)
    return reload.reload_interval(lines, call.warehouse(), call.interval(), **options)


@command("delete", "warehouse start end")
def _delete(call: CommandContext):
    """Delete an interval from the raw and order tables."""
    reload.delete_interval(call.warehouse(), call.interval())


@command("count", "warehouse start end")
def _count(call: CommandContext):
    """Count the raw rows in an interval."""
    return reload.count_rows_in_interval(call.warehouse(), call.interval())


@command(
    "backfill-hours",
    "source topic warehouse first-hour last-hour",
    "grain run-id shift-years zones output",
)
def _backfill_hours(call: CommandContext):
    """Publish and load each hour in an inclusive range, and report the results per hour."""
    hour_range = (call.args.first_hour, call.args.last_hour)
    options = call.loading(reload.RELOAD_RUN_ID)
    lines = call.lines_near(Interval(hour_range[0], hour_range[1] + timedelta(hours=1)))
    return reload.backfill_hours(
        lines, call.warehouse(), call.topic(), *hour_range, **options
    )


@command(
    "backfill-requests", "source warehouse requests", "run-id shift-years zones output"
)
def _backfill_requests(call: CommandContext):
    """Reload the intervals in a table of reload requests, and report the results per request."""
    requests = call.parquet(call.args.requests, schemas.RELOAD_REQUESTS)
    lines = call.requested_lines(requests)
    options = call.loading(reload.RELOAD_RUN_ID)
    return reload.backfill_requests(lines, call.warehouse(), requests, **options)


@command("restate", "source warehouse requests", "run-id shift-years zones output")
def _restate(call: CommandContext):
    """Apply reload requests, restate the dimensions and marts, and list the changed rows."""
    requests = call.parquet(call.args.requests, schemas.RELOAD_REQUESTS)
    warehouse = call.warehouse()
    options = call.loading(reload.RELOAD_RUN_ID)
    reload.reload_requested_intervals(
        call.requested_lines(requests), warehouse, requests, **options
    )
    return restate.restate(warehouse.raw_events.read(), warehouse)


@command("repair-orders", "warehouse", "raw output")
def _repair_orders(call: CommandContext):
    """Rebuild the order tables from the raw table, and quarantine orphaned order rows."""
    return repair.repair_orders(call.raw(), call.warehouse())


@command("dedup", "warehouse", "grain raw")
def _dedup(call: CommandContext):
    """Deduplicate the raw table by event id."""
    load.deduplicate(call.raw(), call.warehouse())


@command("compact", "", "warehouse lookup file-mib start end")
def _compact(call: CommandContext):
    """Compact small files in the raw and order tables or a lookup folder; count the partitions."""
    target_bytes = round(call.args.file_mib * 2**20)
    if call.args.lookup:
        return len(
            compact.compact(
                InvoiceBuckets.open(call.spark, call.args.lookup), target_bytes
            )
        )
    return compact.compact_warehouse(
        call.warehouse(), target_bytes, call.optional_interval()
    )


@command("quarantine", "source warehouse", "grain")
def _quarantine(call: CommandContext):
    """Write a file's invalid lines and their failure reasons to the quarantine table."""
    return quarantine.quarantine_lines(call.lines(), call.warehouse()).count()


@command("follow-topic", "topic-job topic warehouse", "grain every")
def _follow_topic(call: CommandContext):
    """Run a streaming job that consumes the topic."""
    job = TOPIC_STREAMS[call.args.topic_job]
    job(call.topic().stream(), call.warehouse(), call.args.every).awaitTermination()


@command("follow-raw", "raw-job warehouse", "every")
def _follow_raw(call: CommandContext):
    """Run a streaming job that consumes rows appended to the raw table."""
    job = RAW_STREAMS[call.args.raw_job]
    warehouse = call.warehouse()
    job(warehouse.raw_events.stream(), warehouse, call.args.every).awaitTermination()


@command("follow-files", "landing warehouse", "grain every output")
def _follow_files(call: CommandContext):
    """Ingest each CSV file in a landing folder once, and show a summary of the ingested files."""
    lines = csv_files.stream_text_lines(call.spark, call.args.landing)
    csv_folder.ingest_files(lines, call.warehouse(), call.args.every).awaitTermination()
    return csv_folder.summarize_ingested_files(call.warehouse())


@command("export", "warehouse url tables")
def _export(call: CommandContext):
    """Export warehouse tables to a relational database, overwriting the target tables."""
    export.export_tables(call.warehouse(), call.database(), call.args.tables)


@command("store-by-invoice", "lookup", "warehouse raw since buckets")
def _store_by_invoice(call: CommandContext):
    """Write raw rows bucketed by invoice; with --since, append rows ingested from that time on."""
    table = InvoiceBuckets.open(call.spark, call.args.lookup, call.args.buckets)
    if call.args.since is None:
        table.replace(call.raw())
    else:
        table.append(filter_ingested_since(call.raw(), call.args.since))


@command("show-invoice", "invoice", "warehouse lookup raw output")
def _show_invoice(call: CommandContext):
    """Show the raw rows of one invoice without a full table scan."""
    args = call.args
    if args.lookup:
        return InvoiceBuckets.open(call.spark, args.lookup).lines_of(args.invoice)
    if args.raw is None:
        return call.warehouse().lines_of(args.invoice)
    if args.raw.startswith("jdbc:"):
        return call.raw_in_database().having("invoice_no", args.invoice)
    return get_invoice_lines(call.raw(), args.invoice)


@command("query", "name data", "output")
def _query(call: CommandContext):
    """Run a query against a folder of input tables without modifying them."""
    queries = catalogue()
    if call.args.name not in queries:
        raise SystemExit(f"there is no query {call.args.name!r}; see list-queries")
    return queries[call.args.name](call.spark, call.args.data)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        related_options = (
            related
            for option in (*required, *optional)
            for related in _RELATED_OPTIONS.get(option, ())
        )
        for option in (*required, *optional, *related_options):
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
    subparsers.add_parser(
        "list-queries", help="List the queries and what each returns."
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list-queries":
        for name, query in catalogue().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    handler, _, _ = _COMMANDS[args.command]
    result = handler(CommandContext(build_session(f"tillflow {args.command}"), args))
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    elif result is not None:
        print(result)
