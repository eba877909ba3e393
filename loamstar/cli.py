"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from loamstar.analytics.dashboard import dashboard_extracts
from loamstar.incremental.catalogue_fact import CatalogueFact
from loamstar.incremental.rollups import DailyWaterings
from loamstar.incremental.upsert import CurrentTable
from loamstar.jobs.extract import extract, snapshot
from loamstar.jobs.load import load_folder, publish_tables
from loamstar.jobs.refresh import RETRY_DELAY, Layers, append_refresh, refresh
from loamstar.jobs.transform import transform
from loamstar.operators.versions import build_change_feed
from loamstar.plans.inputs import ModelInputs
from loamstar.quality.keys import check_fact_keys
from loamstar.quality.reconcile import reconcile
from loamstar.session import build_session, configure_shuffle_partitions
from loamstar.sources import files
from loamstar.sources.contents import read_all
from loamstar.sources.folders import (
    CsvFolder,
    GzipCsvFolder,
    MixedFolder,
    ParquetFolder,
    Source,
    publish,
    read_source,
)
from loamstar.sources.jdbc import Database
from loamstar.sources.stored import StoredTable
from loamstar.sources.warehouse import ConnectorWarehouse, FolderWarehouse, Warehouse
from loamstar.streaming import feeds, runner

Arguments = argparse.Namespace

QUERY_PACKAGES = (
    "jobs",
    "plans",
    "quality",
    "analytics",
    "learning",
    "incremental",
    "streaming",
    "operators",
    "functions",
    "sources",
)
FORMATS = {"csv": CsvFolder, "csv.gz": GzipCsvFolder, "parquet": ParquetFolder}

# Input tables for each streaming feed, in the order the feed expects them.
FEED_TABLES = {
    "watering-dimension": ["watering_histories"],
    "watering-windows": ["watering_histories"],
    "watering-rounds": ["watering_histories"],
    "early-waterings": ["user_plants", "watering_histories"],
    "current-plants": ["user_plants"],
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"loamstar.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_credentials(role: str) -> dict[str, str]:
    """Read credentials from environment variables to keep them out of process listings."""
    env_vars = {
        option: f"LOAMSTAR_{role}_{option.upper()}" for option in ("user", "password")
    }
    return {
        option: os.environ[name]
        for option, name in env_vars.items()
        if name in os.environ
    }


def _build_source(spark: SparkSession, args: Arguments) -> Source:
    if args.source.startswith("jdbc:"):
        return Database(
            spark, args.source, _get_credentials("SOURCE"), args.connections
        )
    return MixedFolder(spark, args.source)


def _build_layers(spark: SparkSession, args: Arguments) -> Layers:
    return Layers.under(spark, args.layers, FORMATS[args.format])


def _build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    if args.warehouse.startswith("connector:"):
        options = _get_credentials("WAREHOUSE") | dict(
            option.split("=", 1) for option in args.option
        )
        return ConnectorWarehouse(
            spark, args.warehouse.removeprefix("connector:"), options
        )
    return FolderWarehouse(spark, args.warehouse)


def _estimate_input_bytes(spark: SparkSession, args: Arguments) -> int:
    """Estimate the input size in bytes, using the previous run's staged layer as a proxy for a JDBC source."""
    path = getattr(args, "input", None) or getattr(args, "source", None)
    if path and path.startswith("jdbc:"):
        path = _build_layers(spark, args).staged.path if "layers" in args else None
    return files.size_in_bytes(spark, path) if path and files.exists(spark, path) else 0


def _snapshot(spark: SparkSession, args: Arguments) -> Sequence:
    """Copy the source tables to a folder unchanged."""
    return snapshot(
        _build_source(spark, args),
        FORMATS[args.format](spark, args.output),
        args.tables,
    )


def _extract(spark: SparkSession, args: Arguments) -> Sequence:
    """Extract the source tables into the raw and staged layers, cleansing values and casting types."""
    layers = _build_layers(spark, args)
    return extract(
        _build_source(spark, args),
        layers.raw,
        layers.staged,
        args.run_time,
        args.tables,
    )


def _transform(spark: SparkSession, args: Arguments) -> Sequence:
    """Build the dimensions and facts from a staged layer."""
    output = FORMATS[args.format](spark, args.output)
    return transform(
        MixedFolder(spark, args.input),
        output,
        args.run_time,
        credentials=args.credentials,
    )


def _load(spark: SparkSession, args: Arguments) -> Sequence:
    """Load a folder's tables into the warehouse."""
    append_at = args.run_time if args.append else None
    return load_folder(
        MixedFolder(spark, args.input),
        _build_warehouse(spark, args),
        args.tables,
        append_at,
    )


def _publish(spark: SparkSession, args: Arguments) -> Sequence:
    """Overwrite warehouse tables with the source tables, without cleansing."""
    return publish_tables(
        _build_source(spark, args), _build_warehouse(spark, args), args.tables
    )


def _refresh(spark: SparkSession, args: Arguments) -> Sequence:
    """Run a full refresh: extract, transform, and overwrite every warehouse table."""
    return refresh(
        _build_source(spark, args),
        _build_layers(spark, args),
        _build_warehouse(spark, args),
        args.run_time,
        names=args.tables,
        credentials=args.credentials,
        journal_dir=args.journal,
        retry_delay=args.retry_delay,
    )


def _append_refresh(spark: SparkSession, args: Arguments) -> Sequence:
    """Export, profile, build the models with full plant names, and append them to the warehouse."""
    stores = (
        _build_source(spark, args),
        _build_layers(spark, args),
        _build_warehouse(spark, args),
    )
    return append_refresh(*stores, args.run_time, args.tables).loaded


def _check(spark: SparkSession, args: Arguments) -> Sequence:
    """Check referential integrity between warehouse facts and dimensions, failing on orphaned keys."""
    return check_fact_keys(_build_warehouse(spark, args).read)


def _reconcile(spark: SparkSession, args: Arguments) -> Sequence:
    """Reconcile each warehouse table against the current source and report missing or stale rows."""
    stores = (
        _build_source(spark, args),
        _build_warehouse(spark, args),
        FORMATS[args.format](spark, args.output),
    )
    return reconcile(*stores, args.refreshed_at, args.credentials)


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Publish the metrics for every dashboard chart from the warehouse."""
    publish(
        dashboard_extracts(_build_warehouse(spark, args).read, args.refreshed_at),
        "dashboard_extracts",
        args.output,
    )


def _superseded(spark: SparkSession, args: Arguments) -> Sequence:
    """List unreferenced data folders in a folder warehouse or a feed's state, for cleanup."""
    warehouse = FolderWarehouse(spark, args.warehouse)
    root_table = StoredTable(spark, args.warehouse)
    tables = (
        [root_table] if root_table.exists() else map(warehouse.table, warehouse.names())
    )
    return [folder for table in tables for folder in table.superseded_folders()]


def _merge_plants(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch of user_plants into the current-state table."""
    CurrentTable(spark, args.state).apply(
        MixedFolder(spark, args.input).read("user_plants")
    )


def _backfill_waterings(spark: SparkSession, args: Arguments) -> None:
    """Update the daily watering counts from a batch of watering_histories."""
    DailyWaterings(spark, args.state).apply(
        MixedFolder(spark, args.input).read("watering_histories"), args.number
    )


def _grow_catalogue(spark: SparkSession, args: Arguments) -> None:
    """Append a batch of plants and their child records to the catalogue fact table."""
    CatalogueFact(spark, args.state).apply(
        read_all(MixedFolder(spark, args.input)), args.number
    )


def _changes(spark: SparkSession, args: Arguments) -> None:
    """Publish the inserts, updates and deletes in user_plants since an earlier snapshot."""
    old_df, new_df = (
        MixedFolder(spark, path).read("user_plants")
        for path in (args.earlier, args.input)
    )
    publish(build_change_feed(old_df, new_df), "user_plants_changes", args.output)


def _feed(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming feed that updates a table from new Parquet files in a dump's table folders."""
    feed = {
        "watering-dimension": lambda: feeds.WateringDimension(
            spark, args.state, ModelInputs.from_dump(spark, args.input, args.run_time)
        ),
        "watering-windows": lambda: feeds.WateringWindows(
            spark, args.state, read_source(spark, args.input, "plants")
        ),
        "watering-rounds": lambda: feeds.WateringRounds(spark, args.state),
        "early-waterings": lambda: feeds.EarlyWaterings(spark, args.state),
        "current-plants": lambda: CurrentTable(spark, args.state),
    }[args.feed]()
    input_paths = {
        table: ParquetFolder(spark, args.input).location(table)
        for table in FEED_TABLES[args.feed]
    }
    runner.start(
        spark, feed, input_paths, f"{args.state}/progress", args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a Parquet dump and publish the result."""
    query = discover_queries()[args.query]
    query_kwargs = (
        {"run_time": args.run_time}
        if "run_time" in inspect.signature(query).parameters
        else {}
    )
    publish(query(spark, args.input, **query_kwargs), args.query, args.output)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_option_specs() -> dict[str, dict]:
    return {
        "query": {
            "choices": discover_queries(),
            "metavar": "QUERY",
            "help": "a name from the list command",
        },
        "feed": {"choices": FEED_TABLES},
        "--source": {
            "required": True,
            "help": "a JDBC URL, or a folder of CSV or Parquet tables",
        },
        "--connections": {
            "type": int,
            "default": 8,
            "help": "database connections per table (default: 8)",
        },
        "--tables": {
            "nargs": "+",
            "help": "only these tables (default: all that are found)",
        },
        "--input": {"required": True, "help": "the folder of tables to read"},
        "--earlier": {"required": True, "help": "the folder of the earlier snapshot"},
        "--output": {
            "required": True,
            "help": "the folder whose tables of the same names are overwritten",
        },
        "--layers": {
            "required": True,
            "help": "the folder that holds raw/, staged/ and output/",
        },
        "--format": {
            "choices": FORMATS,
            "default": "csv",
            "help": "the format to publish in (default: %(default)s)",
        },
        "--warehouse": {
            "required": True,
            "help": "a folder, or connector:NAME for a Spark data source",
        },
        "--option": {
            "action": "append",
            "default": [],
            "metavar": "KEY=VALUE",
            "help": "a connector's option",
        },
        "--append": {
            "action": "store_true",
            "help": "cleanse again and append, rather than replace",
        },
        "--no-credentials": {
            "action": "store_false",
            "dest": "credentials",
            "help": "keep password hashes, one-time codes and push tokens out of the models",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": datetime.now(timezone.utc).replace(tzinfo=None),
            "help": "the moment that counts as now and fills missing times (default: the UTC clock)",
        },
        "--refreshed-at": {
            "type": datetime.fromisoformat,
            "required": True,
            "help": "the --run-time of the refresh that loaded the warehouse, which stands there for missing times",
        },
        "--journal": {
            "help": "a folder for this refresh's progress; give the same one again to resume"
        },
        "--retry-delay": {
            "type": _seconds,
            "default": RETRY_DELAY,
            "help": "seconds before a retry (default: 60)",
        },
        "--state": {
            "required": True,
            "help": "the folder of the tables that are kept up to date",
        },
        "--number": {
            "type": int,
            "required": True,
            "help": "the delivery's number; numbers must rise",
        },
        "--every": {
            "type": _seconds,
            "help": "seconds between looks for new files (default: catch up and stop)",
        },
    }


_SOURCE_OPTIONS = "--source --connections --tables"
_WAREHOUSE_OPTIONS = "--warehouse --option"
_REFRESH_OPTIONS = (
    f"{_SOURCE_OPTIONS} --layers --format {_WAREHOUSE_OPTIONS} --run-time"
)
_LAYER_WRITING_COMMANDS = ("refresh", "append-refresh", "extract", "transform")
COMMANDS = {
    "refresh": (
        _refresh,
        f"{_REFRESH_OPTIONS} --no-credentials --journal --retry-delay",
    ),
    "append-refresh": (_append_refresh, _REFRESH_OPTIONS),
    "snapshot": (_snapshot, f"{_SOURCE_OPTIONS} --output --format"),
    "extract": (_extract, f"{_SOURCE_OPTIONS} --layers --format --run-time"),
    "transform": (_transform, "--input --output --format --run-time --no-credentials"),
    "load": (_load, f"--input --tables {_WAREHOUSE_OPTIONS} --append --run-time"),
    "publish": (_publish, f"{_SOURCE_OPTIONS} {_WAREHOUSE_OPTIONS}"),
    "check": (_check, _WAREHOUSE_OPTIONS),
    "reconcile": (
        _reconcile,
        f"--source --connections {_WAREHOUSE_OPTIONS} --output --format --refreshed-at --no-credentials",
    ),
    "dashboard": (_dashboard, f"{_WAREHOUSE_OPTIONS} --output --refreshed-at"),
    "superseded": (_superseded, "--warehouse"),
    "merge-plants": (_merge_plants, "--input --state"),
    "backfill-waterings": (_backfill_waterings, "--input --state --number"),
    "grow-catalogue": (_grow_catalogue, "--input --state --number"),
    "changes": (_changes, "--earlier --input --output"),
    "feed": (_feed, "feed --input --state --every --run-time"),
    "query": (_query, "query --input --output --run-time"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loamstar", description="A star-schema warehouse for a plant-care app."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    option_specs = _build_option_specs()
    for name, (handler, option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names.split():
            subparser.add_argument(option, **option_specs[option])
        if name in _LAYER_WRITING_COMMANDS:
            subparser.set_defaults(format="csv.gz")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loamstar").setLevel(logging.INFO)
    spark = build_session(f"loamstar {args.command}")
    configure_shuffle_partitions(spark, _estimate_input_bytes(spark, args))
    for line in args.run(spark, args) or ():
        print(line)
