"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shopmart.catalog import LIVE_TABLES, MODELS, QUERIES
from shopmart.functions.dates import utc_now
from shopmart.functions.frames import null_safe_isin
from shopmart.operators import reports
from shopmart.plans import (
    backfill,
    dashboard,
    erasure,
    incremental,
    ingest,
    preview,
    repair,
    runs,
    transform,
)
from shopmart.profiles import CLEAN, PROFILES
from shopmart.quality.checks import QualityError
from shopmart.schemas import ENTITIES, ORDERS, Entity
from shopmart.session import run_concurrently, start_session
from shopmart.snapshot import Snapshot
from shopmart.sources import landing, synthetic
from shopmart.sources.files import Location
from shopmart.sources.relational import RelationalWarehouse
from shopmart.sources.scratch import materialize
from shopmart.sources.warehouse import MissingTableError, OutOfSyncError, Warehouse
from shopmart.streaming.base import raw_stream
from shopmart.streaming.ingest import watch_landing

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 200

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_DEFAULT_SAMPLE = synthetic.SampleConfig()
_SAMPLE_OPTIONS = ("--customers", "--products", "--orders", "--seed")
_OPTIONS = {
    "--landing": {"required": True, "help": "folder of delivered CSV files"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--data": {"required": True, "help": "folder of raw tables, such as WAREHOUSE/raw"},
    "--output": {"required": True, "help": "folder for the result"},
    "--save-to": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
    "--url": {"required": True, "help": "JDBC address of the database"},
    "--properties": {
        "type": Path,
        "help": "file of JDBC properties, one NAME=VALUE per line",
    },
    "--connections": {"type": int, "default": 8, "help": "most connections per table"},
    "--ids": {"required": True, "help": "Parquet table with a customer_id column"},
    "--days": {
        "type": int,
        "default": reports.RECENT_DAYS,
        "help": "rows of daily revenue",
    },
    "--top-products": {"type": int, "default": reports.TOP_N},
    "--top-customers": {"type": int, "default": reports.TOP_N},
    "--windows": {
        "nargs": "+",
        "default": [],
        "help": "look-backs, such as habit_days=60",
    },
    "--date": _DATE_ARG_KWARGS
    | {"default": utc_now().date(), "help": "execution date (default: today)"},
    "--run-date": _DATE_ARG_KWARGS
    | {"help": "date of the run (default: that of the latest orders)"},
    "--dates": _DATE_ARG_KWARGS
    | {"nargs": "+", "help": "execution dates to take (default: all)"},
    "--first": _DATE_ARG_KWARGS
    | {"default": date.min, "help": "first execution date (default: any)"},
    "--last": _DATE_ARG_KWARGS
    | {"default": date.max, "help": "last execution date (default: any)"},
    "--after": _DATE_ARG_KWARGS
    | {"help": "refuse to run unless all loads up to this date are included"},
    "--profile": {"choices": PROFILES, "default": CLEAN.name},
    "--strict": {"action": "store_true", "help": "stop if a quality check fails"},
    "--generate": {
        "action": "store_true",
        "help": "make up files if the date has none",
    },
    "--interval": {
        "help": "time between batches, such as '1 minute' (default: catch up and end)"
    },
    "--customers": {"type": int, "default": _DEFAULT_SAMPLE.customers},
    "--products": {"type": int, "default": _DEFAULT_SAMPLE.products},
    "--orders": {"type": int, "default": _DEFAULT_SAMPLE.orders},
    "--seed": {"type": int, "default": _DEFAULT_SAMPLE.seed},
    "--rows-from": {
        "help": "folder of raw tables to take the rows from (default: make them up)"
    },
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
    "model": {"choices": MODELS},
    "table": {"choices": LIVE_TABLES},
    "statement": {"help": "Spark SQL over the warehouse's tables"},
}

# If a handler returns a DataFrame, it is displayed, or written to the --save-to path.
Handler = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 1 if tables are missing or out of sync, or strict checks fail."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shopmart").setLevel(logging.INFO)
    spark = start_session(f"shopmart {args.command}")
    path_types = {
        "landing": Location,
        "output": Location,
        "warehouse": Warehouse,
        "data": Snapshot,
    }
    for name in path_types.keys() & vars(args):
        setattr(args, name, path_types[name](spark, getattr(args, name)))
    try:
        if (result_df := args.handler(spark, args)) is not None:
            _save_or_show(result_df, args)
    except (MissingTableError, OutOfSyncError, QualityError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shopmart", description="Run the shop's warehouse jobs."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    """Write the full result as Parquet if --save-to is set, otherwise show its first rows."""
    if args.save_to:
        df.write.parquet(args.save_to)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _parse_key_values(lines: Sequence[str]) -> dict[str, str]:
    pairs = (
        line.split("=", 1)
        for line in lines
        if line.strip() and not line.startswith("#")
    )
    return {name.strip(): value.strip() for name, value in pairs}


def _sample_from_args(args: Namespace) -> synthetic.SampleConfig:
    return synthetic.SampleConfig(args.customers, args.products, args.orders, args.seed)


def _read_raw_rows(args: Namespace, entity: Entity) -> DataFrame:
    raw_df = args.warehouse.read(entity.raw)
    return (
        raw_df.filter(null_safe_isin("_execution_date", args.dates))
        if args.dates
        else raw_df
    )


@_command("generate", "--landing", "--date", *_SAMPLE_OPTIONS)
def _generate(spark: SparkSession, args: Namespace) -> None:
    """Generate one day of synthetic landing files."""
    synthetic.write_landing_files(
        _sample_from_args(args).tables(spark, args.date), args.date, args.landing
    )


@_command("files", "--landing", "--warehouse", "--save-to")
def _files(_: SparkSession, args: Namespace) -> DataFrame:
    """List the landing folder, marking files as new, resent or ignored."""
    return landing.classify_files(
        args.landing, args.warehouse.read_raw_layer()
    ).orderBy("file_name")


@_command("validate", "--landing", "--save-to")
def _validate(_: SparkSession, args: Namespace) -> DataFrame:
    """Validate every landing file against its schema without loading it."""
    return landing.validate_folder(args.landing).orderBy("is_valid", "file_name")


@_command("bad-values", "--landing", "--save-to")
def _list_invalid_values(_: SparkSession, args: Namespace) -> DataFrame:
    """List every value in the landing files that fails validation."""
    return landing.list_bad_values(args.landing).orderBy("file_name", "row_seq")


@_command("refused", "--warehouse", "--save-to")
def _list_rejected_records(_: SparkSession, args: Namespace) -> DataFrame:
    """List the records rejected during ingestion, with the rejection reason."""
    return ingest.refused_records(args.warehouse).orderBy("file_name", "row_seq")


@_command("preview", "--landing", "--warehouse", "--save-to")
def _preview(_: SparkSession, args: Namespace) -> DataFrame:
    """Dry-run a load of the landing files and list the staged rows it would change."""
    return preview.preview_load(args.landing, args.warehouse)


@_command("import", "--data", "--warehouse")
def _import(_: SparkSession, args: Namespace) -> None:
    """Copy existing raw tables into the warehouse."""
    args.warehouse.create_tables()
    ingest.import_raw_layer(args.data.raw_layer(), args.warehouse)


@_command(
    "ingest",
    "--date",
    "--landing",
    "--warehouse",
    "--strict",
    "--generate",
    "--save-to",
)
def _ingest(_: SparkSession, args: Namespace) -> DataFrame:
    """Validate and load one date's files, then run quality checks on the raw layer."""
    fallback = _DEFAULT_SAMPLE if args.generate else None
    return ingest.ingest_day(
        args.date, args.landing, args.warehouse, args.strict, fallback
    )


@_command("transform", "--warehouse", "--run-date", "--profile", "--strict")
def _transform(_: SparkSession, args: Namespace) -> None:
    """Rebuild staging and the marts, then run quality checks on the marts."""
    transform.transform(
        args.warehouse, args.run_date, PROFILES[args.profile], args.strict
    )


@_command("daily", "--date", "--landing", "--warehouse", "--strict", "--generate")
def _daily(_: SparkSession, args: Namespace) -> None:
    """Ingest one date, then transform."""
    fallback = _DEFAULT_SAMPLE if args.generate else None
    runs.run_daily(args.date, args.landing, args.warehouse, args.strict, fallback)


@_command("run", "--landing", "--warehouse", "--strict")
def _run(_: SparkSession, args: Namespace) -> None:
    """Load every landing file, rebuild and check all tables, and print the digest."""
    runs.run_clean(args.landing, args.warehouse, args.strict)


@_command(
    "run-minimal", "--landing", "--warehouse", "--rows-from", "--date", *_SAMPLE_OPTIONS
)
def _run_minimal(spark: SparkSession, args: Namespace) -> None:
    """Save rows as CSV, load them and rebuild, without cleaning or quality checks."""
    if args.rows_from:
        source_tables = Snapshot(spark, args.rows_from).raw_layer()
    else:
        source_tables = _sample_from_args(args).batches(spark, args.date)
    runs.run_minimal(source_tables, args.landing, args.warehouse)


@_command("backfill", "--first", "--last", "--landing", "--warehouse")
def _backfill(_: SparkSession, args: Namespace) -> None:
    """Backfill a date range and rebuild, resuming an interrupted run."""
    backfill.backfill(args.first, args.last, args.landing, args.warehouse)


@_command("increment", "--after", "--warehouse", "--run-date")
def _increment(_: SparkSession, args: Namespace) -> None:
    """Incrementally update staging and the marts with the latest loads."""
    incremental.apply_increment(args.warehouse, args.after, args.run_date)


@_command("repair", "--landing", "--warehouse", "--save-to")
def _repair(_: SparkSession, args: Namespace) -> DataFrame:
    """Reload past dates, repair staging and the marts, and list the metrics that changed."""
    before_df = materialize(reports.union_marts(*args.warehouse.read_marts()))
    repair.load_redeliveries(args.landing, args.warehouse)
    after_df = reports.union_marts(*args.warehouse.read_marts())
    return repair.diff_marts(before_df, after_df).filter("change != 'unchanged'")


@_command("erase", "--ids", "--warehouse")
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Permanently erase the given customers' personal data from every layer."""
    erasure.erase_customers(spark.read.parquet(args.ids), args.warehouse)


@_command("upsert", "--warehouse", "--dates", "--output")
def _upsert(_: SparkSession, args: Namespace) -> None:
    """Upsert raw orders into a table of each order's latest version."""
    table = incremental.latest_orders_table(args.output)
    incremental.upsert_latest_orders(_read_raw_rows(args, ORDERS), table)


@_command("counts", "--warehouse", "--save-to")
def _show_counts(_: SparkSession, args: Namespace) -> DataFrame:
    """Show the row count and the control total of every table."""
    return transform.control_totals(args.warehouse)


@_command(
    "export", "--warehouse", "--output", "--days", "--top-products", "--top-customers"
)
def _export(_: SparkSession, args: Namespace) -> None:
    """Write the dashboard's reports as JSON."""
    limits = (args.days, args.top_products, args.top_customers)
    dashboard.export_dashboard(args.warehouse, args.output, *limits)


@_command(
    "copy-to-database",
    "--warehouse",
    "--url",
    "--properties",
    "--connections",
    "--dates",
)
def _copy_to_database(spark: SparkSession, args: Namespace) -> None:
    """Load the raw layer into a relational database, overwriting by execution date."""
    properties = _parse_key_values(
        args.properties.read_text().splitlines() if args.properties else []
    )
    database = RelationalWarehouse(spark, args.url, properties, args.connections)
    database.create_tables()
    run_concurrently(
        spark,
        lambda entity: database.load(entity, _read_raw_rows(args, entity)),
        ENTITIES,
    )


@_command("watch", "--landing", "--warehouse", "--interval")
def _watch(_: SparkSession, args: Namespace) -> None:
    """Append each new landing file to the raw layer, exactly once."""
    watch_landing(args.landing, args.warehouse, args.interval).awaitTermination()


@_command("stream", "table", "--data", "--output", "--interval", "--save-to")
def _stream(_: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table up to date by streaming from append-only raw tables."""
    table = LIVE_TABLES[args.table](args.output, args.data)
    streams = {
        entity: raw_stream(entity, args.data.folder(entity)) for entity in ENTITIES
    }
    table.start(streams, args.interval).awaitTermination()
    return table.read()


@_command("query", "query", "--data", "--save-to")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report, an audit, an analysis or a model on raw tables."""
    return QUERIES[args.query](spark, args.data.data_dir)


@_command("train", "model", "--data", "--output", "--windows", "--save-to")
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and backtest a model, and save it to a new folder."""
    windows = {
        name: int(value) for name, value in _parse_key_values(args.windows).items()
    }
    return MODELS[args.model](spark, args.data.data_dir, str(args.output), **windows)


@_command("sql", "statement", "--warehouse", "--save-to")
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an ad hoc SQL query against the warehouse."""
    args.warehouse.create_views()
    return spark.sql(args.statement)
