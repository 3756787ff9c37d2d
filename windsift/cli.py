"""The `windsift` command-line interface."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from windsift.catalog import QUERIES, run_query
from windsift.config import Config
from windsift.jobs import extract, ingest, rebuild, recover, repair
from windsift.jobs.audits import row_loss_audit
from windsift.jobs.export import export_histories
from windsift.jobs.refresh import (
    BID_TABLES,
    FEED_TABLES,
    WEATHER_TABLES,
    HistoryRefresher,
)
from windsift.models import day_ahead
from windsift.plans.fleet import Fleet
from windsift.session import build_session
from windsift.settings import Settings
from windsift.sources.tables import Tables
from windsift.storage.export import recover_export
from windsift.storage.series import SeriesStore, open_history_store
from windsift.storage.snapshots import Snapshots, label_of
from windsift.storage.table import AuditFn, read_table
from windsift.streaming import constraints, meters, weather
from windsift.streaming.live import LiveTable, read_feed

STREAMS = (
    "history",
    "status",
    "windows",
    "pairs",
    "observations",
    "forecasts",
    "constraints",
)

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _load_inputs(spark: SparkSession, args: Namespace) -> tuple[Tables, Settings]:
    config = (
        Config.from_file(args.config) if args.config else Config.for_folder(args.source)
    )
    settings = replace(
        config.settings,
        run_time=args.run_time or config.settings.run_time,
        gate_constraints=config.settings.gate_constraints and not args.ungated,
    )
    return Tables.from_systems(spark, config.forecasting, config.settlement), settings


def _build_audit(previous_df: DataFrame, args: Namespace) -> AuditFn | None:
    return None if args.max_loss is None else row_loss_audit(previous_df, args.max_loss)


def _read_histories(spark: SparkSession, path: str) -> DataFrame:
    snapshots = Snapshots(spark, path)
    return read_table(
        spark, snapshots.path_of(current) if (current := snapshots.current()) else path
    )


def _generators_without_history(store: SeriesStore) -> DataFrame:
    return (
        rebuild.stored_report(store)
        .read()
        .filter("n_rows = 0")
        .orderBy("status", "gen_id")
    )


def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild all clean histories and show the generators with no history."""
    tables, settings = _load_inputs(spark, args)
    audit = _build_audit(open_history_store(spark, args.output).read(), args)
    store = rebuild.rebuild(
        tables,
        args.output,
        settings,
        audit,
        with_report=True,
        refreshable=args.refreshable,
    )
    return _generators_without_history(store)


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the histories of the selected generators only, and reconcile row counts."""
    tables, settings = _load_inputs(spark, args)
    return rebuild.rebuild_and_reconcile(tables, args.output, settings, args.generators)


def _correct(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild with corrected meter clocks, capacities and unit names, and show the changed rows."""
    return repair.repair_histories(Fleet(*_load_inputs(spark, args)), args.output)


def _recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build histories for farms without usable weather data, using the station that best matches their output."""
    return recover.recover_unmatched_farms(
        Fleet(*_load_inputs(spark, args)), args.output
    )


def _backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backtest the day-ahead output forecasts and show the errors for each generator."""
    return day_ahead.backtest(
        Fleet(*_load_inputs(spark, args)), args.output
    ).errors.read()


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild into a snapshot labelled with the run date and show the generators with no history."""
    tables, settings = _load_inputs(spark, args)
    audit = _build_audit(Snapshots(spark, args.output).read_current(), args)
    snapshots = rebuild.publish(tables, args.output, settings, audit, with_report=True)
    return _generators_without_history(
        snapshots.open(label_of(settings.run_time.date()))
    )


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export stored histories, or the current snapshot, to plain Parquet partitioned by generator."""
    return export_histories(
        _read_histories(spark, args.store), args.destination, args.replace
    )


def _finish_export(spark: SparkSession, args: Namespace) -> None:
    """Complete an export that was interrupted while being committed."""
    print(
        "Finished the stopped export."
        if recover_export(spark, args.destination)
        else "No export was under way."
    )


def _reregister(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply generator, weather mapping and unit changes to refreshable histories, and show the affected farms."""
    tables, settings = _load_inputs(spark, args)
    return (
        HistoryRefresher(tables, args.output, settings)
        .apply_registry(tables)
        .orderBy("gen_id", "reason")
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update refreshable histories to the run time, merging any new readings, weather and bids."""
    tables, settings = _load_inputs(spark, args)
    batches = {
        feed: spark.read.parquet(path)
        for feed in FEED_TABLES
        if (path := getattr(args, feed))
    }
    HistoryRefresher(tables, args.output, settings).merge(**batches)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of meter readings into a table of current values."""
    settings = Config.from_file(args.config).settings if args.config else Settings()
    ingest.CurrentReadings(spark, args.output, settings).merge(
        spark.read.parquet(args.load)
    )


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the source tables to a staging directory and show their row and null counts."""
    return extract.null_profile(
        extract.extract(_load_inputs(spark, args)[0], args.output)
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a raw feed into accepted and quarantined rows."""
    tables, settings = _load_inputs(spark, args)
    if args.table == "observations":
        return (
            ingest.ingest_observations(tables["observations"], args.output)
            .quarantined()
            .groupBy("reason")
            .count()
        )
    result = ingest.ingest_meter_readings(
        tables["meter_readings"], tables["generators"], args.output, settings
    )
    return ingest.meter_ingest_summary(result)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a table from the Parquet files arriving in FEEDS/<table>."""
    tables, settings = _load_inputs(spark, args)
    options = {"folder": args.output, "settings": settings, "every": args.every}

    def read_stream(table: str) -> DataFrame:
        return read_feed(spark, f"{args.feeds}/{table}", table)

    stream_factories: dict[str, Callable[[], LiveTable]] = {
        "history": lambda: meters.maintain_history(
            read_stream("meter_readings"), tables, **options
        ),
        "status": lambda: meters.maintain_status(
            read_stream("meter_readings"), tables["generators"], **options
        ),
        "windows": lambda: meters.maintain_windows(
            read_stream("meter_readings"), **options
        ),
        "pairs": lambda: meters.pair_feeds(
            read_stream("meter_readings"),
            read_stream("observations"),
            tables,
            **options,
        ),
        "observations": lambda: weather.append_observations(
            read_stream("observations"), **options
        ),
        "forecasts": lambda: weather.maintain_best_forecasts(
            read_stream("forecasts"), **options
        ),
        "constraints": lambda: constraints.maintain_constraint_sessions(
            read_stream("constraint_bids"), tables, **options
        ),
    }
    stream_factories[args.name]().query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the named queries shown by `list`."""
    published_df = _read_histories(spark, args.histories) if args.histories else None
    return run_query(args.name, Fleet(*_load_inputs(spark, args), published_df))


def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a table written by one of the jobs."""
    return read_table(spark, args.table)


def _snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the completed snapshots by generator, or compare two of them."""
    snapshots = Snapshots(spark, args.root)
    return snapshots.diff(*args.diff) if args.diff else snapshots.inventory()


def _build_parser() -> ArgumentParser:
    input_args = ArgumentParser(add_help=False)
    source_group = input_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="a folder with a Parquet extract of every table"
    )
    source_group.add_argument(
        "--config", help="a TOML file with the sources and settings"
    )
    input_args.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time in GMT; now if not given",
    )
    input_args.add_argument(
        "--ungated",
        action="store_true",
        help="remove constraints of never curtailed units too",
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", required=True, help="the folder that the job maintains"
    )
    audit_args = ArgumentParser(add_help=False)
    audit_args.add_argument(
        "--max-loss",
        type=float,
        metavar="SHARE",
        help="fail if more of the stored rows would be lost",
    )
    report_args = ArgumentParser(add_help=False)
    report_args.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder, not its start to the screen",
    )

    parser = ArgumentParser(
        prog="windsift", description="Clean wind and output histories for wind farms."
    )
    subparsers = parser.add_subparsers(required=True, dest="command")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    rebuild_parser = add_command(
        "rebuild", _rebuild, input_args, output_args, audit_args, report_args
    )
    rebuild_parser.add_argument(
        "--refreshable", action="store_true", help="also store what `refresh` needs"
    )
    add_command("correct", _correct, input_args, output_args, report_args)
    add_command("recover", _recover, input_args, output_args, report_args)
    add_command("reregister", _reregister, input_args, output_args, report_args)
    add_command("backtest", _backtest, input_args, output_args, report_args)
    add_command("repair", _repair, input_args, output_args, report_args).add_argument(
        "generators", type=int, nargs="+", metavar="GEN_ID"
    )
    add_command("publish", _publish, input_args, output_args, audit_args, report_args)
    add_command("extract", _extract, input_args, output_args, report_args)
    add_command("ingest", _ingest, input_args, output_args, report_args).add_argument(
        "table", choices=["meter_readings", "observations"]
    )

    refresh_parser = add_command("refresh", _refresh, input_args, output_args)
    refresh_parser.add_argument(
        "--load",
        dest="meter_readings",
        help="Parquet with the new rows of meter_readings",
    )
    for feed in (*WEATHER_TABLES, *BID_TABLES):
        refresh_parser.add_argument(
            f"--{feed.replace('_', '-')}", help=f"Parquet with the new rows of {feed}"
        )

    upsert_parser = add_command("upsert", _upsert, output_args)
    upsert_parser.add_argument(
        "--load", required=True, help="Parquet with the new rows of meter_readings"
    )
    upsert_parser.add_argument("--config", help="a TOML file with the settings")

    query_parser = add_command("query", _query, input_args, report_args)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--histories",
        help="analyse the output folder of rebuild or publish instead of cleaning again",
    )

    stream_parser = add_command("stream", _stream, input_args, output_args)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("--feeds", required=True)
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    export_parser = add_command("export", _export, report_args)
    export_parser.add_argument("store", help="the output folder of rebuild or publish")
    export_parser.add_argument("destination", help="the folder to hold the datasets")
    export_parser.add_argument(
        "--replace",
        action="store_true",
        help="archive an earlier export there and take its place",
    )
    add_command("finish-export", _finish_export).add_argument(
        "destination", help="the folder that holds the datasets"
    )

    add_command("show", _show, report_args).add_argument(
        "table", help="a folder that has a `commits` subfolder"
    )

    snapshots_parser = add_command("snapshots", _snapshots, report_args)
    snapshots_parser.add_argument("root")
    snapshots_parser.add_argument("--diff", nargs=2, metavar=("OLD", "NEW"))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("windsift").setLevel(logging.INFO)
    result_df = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result_df is not None and args.save:
        result_df.write.parquet(args.save)
    elif result_df is not None:
        result_df.show(50, truncate=40)
