"""Run warehouse jobs and named queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from spokehouse.catalog import discover_queries
from spokehouse.feeds import FEEDS, Feed, Layer, read_raw_streams, read_raw_tables
from spokehouse.functions.times import utc_now
from spokehouse.governance.policies import GRANT_TABLE
from spokehouse.ingest import monitoring
from spokehouse.ingest.loaders import CSV_LOADERS, JSON_LOADERS, load_incremental
from spokehouse.kpis.headline import unpivot_kpis
from spokehouse.plans.full import run_full_refresh
from spokehouse.plans.incremental import run_incremental_refresh
from spokehouse.plans.reports import publish_reports
from spokehouse.plans.retention import find_superseded_folders
from spokehouse.plans.retraction import retract
from spokehouse.plans.scoring import score_trips, train_anomaly_model
from spokehouse.plans.views import register_views, serve_roles
from spokehouse.session import build_session, run_concurrently
from spokehouse.settings import DEFAULT_THRESHOLDS, Run, Thresholds
from spokehouse.sources.landing import LandingFolder
from spokehouse.sources.tables import Warehouse
from spokehouse.streaming import (
    admission,
    bursts,
    fact,
    fleet,
    refresh,
    totals,
    user_history,
)
from spokehouse.streaming.auto_ingest import auto_ingest_job
from spokehouse.streaming.job import DEFAULT_INTERVAL, StreamJob
from spokehouse.validation.layer import read_validated_parents

LOADERS = CSV_LOADERS + JSON_LOADERS

STREAMS: dict[str, Callable[[Warehouse, Layer, Thresholds], StreamJob]] = {
    "refresh": lambda warehouse, raw, limits: refresh.refresh_job(
        warehouse, raw, utc_now(), limits
    ),
    "fact": lambda warehouse, raw, limits: fact.fact_job(
        warehouse, raw.rentals, lambda: read_validated_parents(warehouse), limits
    ),
    "admissions": lambda warehouse, raw, limits: admission.admission_job(
        warehouse, raw, utc_now(), limits
    ),
    "user-history": lambda warehouse, raw, _: user_history.user_history_job(
        warehouse, raw.users
    ),
    "fleet": lambda warehouse, raw, _: fleet.fleet_job(warehouse, raw.bikes),
    "revenue": lambda warehouse, raw, _: totals.channel_revenue_job(
        warehouse, raw.rentals
    ),
    "hourly-flow": lambda warehouse, raw, _: totals.hourly_flow_job(
        warehouse, raw.rentals
    ),
    "bursts": lambda warehouse, raw, limits: bursts.bursts_job(
        warehouse, raw.rentals, limits
    ),
}


def list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__}")


def run_query(args: argparse.Namespace) -> None:
    """Run a named query against a data directory."""
    _write_or_show(discover_queries()[args.name](build_session(), args.data), args)


def run_sql(args: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse tables and KPIs with a role's access policies applied."""
    warehouse = _warehouse(args)
    register_views(
        warehouse, args.role, args.as_of or utc_now(), _load_thresholds(args)
    )
    _write_or_show(warehouse.spark.sql(args.statement), args)


def load(args: argparse.Namespace) -> None:
    """Load new CSV and JSON files from the landing folder into the raw tables."""
    warehouse = _warehouse(args)
    landing = _get_landing_folder(args)
    now = utc_now()

    def load_feed(feed: Feed) -> None:
        # Tables do not support concurrent writers, so each feed's loaders run sequentially.
        for loader in LOADERS:
            if loader.feed == feed:
                load_incremental(warehouse, landing, loader, now)

    run_concurrently(warehouse.spark, load_feed, FEEDS)


def watch(args: argparse.Namespace) -> None:
    """Load CSV and JSON files as they land."""
    warehouse = _warehouse(args)
    landing = _get_landing_folder(args)
    _run_streams(
        [auto_ingest_job(warehouse, landing, loader) for loader in LOADERS], args
    )


def status(args: argparse.Namespace) -> None:
    """Show which files are loaded and which are still pending."""
    warehouse = _warehouse(args)
    lines = monitoring.read_landed_lines(
        _get_landing_folder(args), LOADERS, unless_in=warehouse
    )
    status_df = monitoring.get_load_status(lines, read_raw_tables(warehouse), LOADERS)
    _write_or_show(status_df.orderBy(status_df.status.desc(), "file_path"), args)


def refused(args: argparse.Namespace) -> None:
    """Show the CSV records and JSON lines in the landing folder that the loaders reject."""
    landing = _get_landing_folder(args)
    lines = monitoring.read_landed_lines(landing, LOADERS)
    _write_or_show(
        monitoring.refused_records(lines).union(
            monitoring.validate_json_files(lines, landing)[1]
        ),
        args,
    )


def retract_loads(args: argparse.Namespace) -> None:
    """Roll back the loads in a time range from the raw, validated and fact tables."""
    _write_or_show(
        retract(
            _warehouse(args),
            args.since,
            args.until,
            args.as_of or utc_now(),
            _load_thresholds(args),
        ),
        args,
    )


def grant(args: argparse.Namespace) -> None:
    """Overwrite the region and city zone grants that control each role's row-level access to rentals."""
    warehouse = _warehouse(args)
    warehouse.store(GRANT_TABLE, warehouse.spark.read.parquet(args.grants))


def serve(args: argparse.Namespace) -> None:
    """Export a role's rentals and show its KPIs."""
    warehouse = _warehouse(args)
    kpis = serve_roles(
        warehouse,
        read_raw_tables(warehouse),
        [args.role],
        args.as_of or utc_now(),
        _load_thresholds(args),
    )
    _write_or_show(unpivot_kpis(kpis[args.role]), args)


def full_refresh(args: argparse.Namespace) -> None:
    """Load new CSV files, rebuild all layers and publish the KPIs."""
    kpis = run_full_refresh(
        _warehouse(args),
        _get_landing_folder(args),
        args.as_of or utc_now(),
        _load_thresholds(args),
    )
    _write_or_show(kpis.orderBy("channel", "kpi", "metric"), args)


def incremental_refresh(args: argparse.Namespace) -> None:
    """Revalidate raw rows loaded before the as-of time and merge the changes into the fact and dimension tables."""
    warehouse = _warehouse(args)
    as_of = args.as_of or utc_now()
    raw = read_raw_tables(warehouse)
    run = Run(at=as_of, as_of=as_of, loaded_before=as_of)
    run_incremental_refresh(
        warehouse,
        raw,
        run,
        _load_thresholds(args),
        with_dimensions=True,
        with_audit=args.audit,
    )


def reports(args: argparse.Namespace) -> None:
    """Publish the risk findings, dashboard tables, quality exceptions and exports."""
    publish_reports(_warehouse(args), args.roles, _load_thresholds(args))


def train(args: argparse.Namespace) -> None:
    """Train and save the anomaly model, using the source system's suspicious-trip flags as labels."""
    train_anomaly_model(_warehouse(args), args.model)


def score(args: argparse.Namespace) -> None:
    """Score trips with a saved model and store each trip's anomaly probability."""
    score_trips(_warehouse(args), args.model, args.loaded_since)


def stream(args: argparse.Namespace) -> None:
    """Run streaming jobs that update the live tables from the raw tables."""
    warehouse = _warehouse(args)
    raw = read_raw_streams(warehouse)
    _run_streams(
        [STREAMS[name](warehouse, raw, _load_thresholds(args)) for name in args.jobs],
        args,
    )


def superseded(args: argparse.Namespace) -> None:
    """List the folders of superseded table versions for a retention job to delete."""
    for folder in find_superseded_folders(_warehouse(args), args.keep):
        print(folder)


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _get_landing_folder(args: argparse.Namespace) -> LandingFolder:
    return LandingFolder(build_session(), args.landing)


def _load_thresholds(args: argparse.Namespace) -> Thresholds:
    return (
        Thresholds.from_file(args.thresholds) if args.thresholds else DEFAULT_THRESHOLDS
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(50, truncate=60)


def _run_streams(jobs: Sequence[StreamJob], args: argparse.Namespace) -> None:
    spark = jobs[0].warehouse.spark
    if args.once:
        run_concurrently(spark, StreamJob.drain, jobs)
        return
    for job in jobs:
        job.start(args.interval)
    spark.streams.awaitAnyTermination()


ARGUMENTS = {
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of the names that `list` prints",
    },
    "statement": {"help": "for example: SELECT * FROM kpi_fleet_health"},
    "jobs": {"choices": STREAMS, "nargs": "+"},
    "--data": {
        "required": True,
        "help": "folder of Parquet tables, such as a warehouse's raw folder",
    },
    "--output": {
        "help": "new folder for the result; without it, the first rows are printed"
    },
    "--warehouse": {
        "required": True,
        "help": "folder that holds the tables and stream checkpoints",
    },
    "--landing": {
        "required": True,
        "help": "folder with Stations, Bikes, Users and Rentals in it",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "ISO time, in UTC unless it has an offset; default: now",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "ISO time of the first bad load",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "ISO time from which loads were good again",
    },
    "--grants": {
        "required": True,
        "help": "Parquet table of role_name, grant_kind and grant_value",
    },
    "--loaded-since": {
        "type": datetime.fromisoformat,
        "help": "ISO time; default: all trips",
    },
    "--thresholds": {
        "metavar": "FILE",
        "help": "TOML file that overrides business thresholds by name",
    },
    "--audit": {
        "action": "store_true",
        "help": "log each table's row counts, failures and run time",
    },
    "--role": {"required": True, "help": "the role whose masks and row filters apply"},
    "--roles": {
        "nargs": "*",
        "default": (),
        "metavar": "ROLE",
        "help": "roles that get an export of their trips",
    },
    "--model": {"required": True, "help": "folder of the saved model"},
    "--interval": {
        "default": DEFAULT_INTERVAL,
        "help": "time between batches; default: %(default)s",
    },
    "--once": {"action": "store_true", "help": "process what has arrived, then stop"},
    "--keep": {
        "type": int,
        "default": 3,
        "help": "versions to keep of each table; default: %(default)s",
    },
}

# Maps each subcommand to its handler, followed by its argument names.
COMMANDS = {
    "list": (list_queries,),
    "query": (run_query, "name", "--data", "--output"),
    "sql": (
        run_sql,
        "statement",
        "--warehouse",
        "--role",
        "--as-of",
        "--thresholds",
        "--output",
    ),
    "load": (load, "--warehouse", "--landing"),
    "watch": (watch, "--warehouse", "--landing", "--interval", "--once"),
    "status": (status, "--warehouse", "--landing", "--output"),
    "refused": (refused, "--landing", "--output"),
    "full-refresh": (
        full_refresh,
        "--warehouse",
        "--landing",
        "--as-of",
        "--thresholds",
        "--output",
    ),
    "incremental-refresh": (
        incremental_refresh,
        "--warehouse",
        "--as-of",
        "--thresholds",
        "--audit",
    ),
    "reports": (reports, "--warehouse", "--roles", "--thresholds"),
    "grant": (grant, "--warehouse", "--grants"),
    "serve": (serve, "--warehouse", "--role", "--as-of", "--thresholds", "--output"),
    "retract": (
        retract_loads,
        "--warehouse",
        "--since",
        "--until",
        "--as-of",
        "--thresholds",
        "--output",
    ),
    "train": (train, "--warehouse", "--model"),
    "score": (score, "--warehouse", "--model", "--loaded-since"),
    "stream": (stream, "jobs", "--warehouse", "--thresholds", "--interval", "--once"),
    "superseded": (superseded, "--warehouse", "--keep"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spokehouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    args.handler(args)
