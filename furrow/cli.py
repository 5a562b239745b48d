"""Run the refreshes, exports, streams and reports from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from furrow.forecasting.queries import FORECAST_YEARS, REPORT_CUTOFF
from furrow.forecasting.scenarios import MODELS
from furrow.jobs import dashboard, exports, feeds, layers, outlook, refresh, revisions
from furrow.jobs.settings import DEFAULTS, Settings
from furrow.plans.reports.analyst_sql import run_sql
from furrow.plans.silver.sales import BANDS
from furrow.quality.checks import QualityGateError
from furrow.registry import all_queries
from furrow.session import build_session
from furrow.sources.inventory import latest_loads, table_inventory
from furrow.sources.lineage import LAYERS, current_run_time
from furrow.sources.manifest import read_manifest
from furrow.sources.tables import SCHEMAS
from furrow.sources.warehouse import MissingTableError, Warehouse
from furrow.streaming import responses, totals
from furrow.streaming.landing import await_all, read_landing_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Per stream: the raw table it reads, and the function that starts its queries.
STREAMS = {
    "trade-responses": ("landed_files", responses.load_trade_responses),
    "trade-totals": ("trade_flows", totals.keep_trade_totals),
    "segment-totals": ("monthly_sales", totals.keep_segment_totals),
}


def _create_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.catalog_prefix)


def _build_settings(args: Arguments) -> Settings:
    return Settings(**{name: getattr(args, name) for name in asdict(DEFAULTS)})


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Build bronze, silver and gold from raw CSV, with both quality gates."""
    warehouse = _create_warehouse(spark, args)
    refresh.run_refresh(
        warehouse,
        args.input,
        args.run_time or current_run_time(),
        args.first_stage,
        args.last_stage,
        enforce_gates=not args.report_only,
        table_dir=args.tables,
        sources=read_manifest(args.manifest) if args.manifest else (),
        settings=_build_settings(args),
    )
    refresh.get_refresh_status(warehouse).show(100, truncate=False)


def _feeds(spark: SparkSession, args: Arguments) -> None:
    """Build the BI tables from the fiscal-year, dealer, trade and price feeds."""
    tables = feeds.run_feed_refresh(
        _create_warehouse(spark, args),
        args.input,
        args.first_stage,
        args.last_stage,
        table_dir=args.tables,
        settings=_build_settings(args),
    )
    tables.show(100, truncate=False)


def _forecast(spark: SparkSession, args: Arguments) -> None:
    """Forecast every market and export the reports as CSV."""
    exports.export_forecasts(
        spark, args.data, args.output, args.train_through, args.years, args.single_file
    )


def _outlook(spark: SparkSession, args: Arguments) -> None:
    """Forecast every country and the world from a CSV export of the market summary."""
    if args.warehouse:
        summary = Warehouse(spark, args.warehouse).read("gold", outlook.SUMMARY)
        outlook.export_summary(summary, args.output, args.single_file)
    outlook.forecast_from_export(spark, args.output, args.single_file)


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Store the dashboard's views for a choice of years, bands, states, model and horizon."""
    chosen = {name: getattr(args, name) for name in asdict(dashboard.Controls())}
    dashboard.refresh_views(
        _create_warehouse(spark, args), args.data, dashboard.Controls(**chosen)
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the stored gold tables as JSON."""
    gold = Warehouse(spark, args.warehouse).read_all("gold", layers.TABLES["gold"])
    exports.export_json(spark, gold, args.output, args.single_file, args.plain)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a delivery of revised annual figures into the stored table."""
    reports = spark.read.schema(SCHEMAS["annual_sales"]).parquet(args.input)
    revisions.upsert_revisions(_create_warehouse(spark, args), reports, args.delivery)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Load what has landed since the last run, or keep running with --every."""
    table, consume = STREAMS[args.name]
    rows = read_landing_stream(spark, args.input, table, args.files_per_batch)
    await_all(consume(rows, _create_warehouse(spark, args), args.every))


def _status(spark: SparkSession, args: Arguments) -> None:
    """Show the size and the latest load of stored tables."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = args.table or layers.TABLES[args.layer]
    for report in (table_inventory, latest_loads):
        report(warehouse, args.layer, tables).orderBy("table_name").show(
            100, truncate=False
        )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the library's queries on a folder of raw tables."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a file of Spark SQL over named Parquet tables."""
    tables = {name: spark.read.parquet(path) for name, path in args.table}
    _write_or_show(
        run_sql(spark, Path(args.file).read_text(encoding="utf-8"), **tables), args
    )


def _build_parser() -> argparse.ArgumentParser:
    read = argparse.ArgumentParser(add_help=False)
    read.add_argument(
        "--warehouse", required=True, help="root folder of the stored layers"
    )

    stored = argparse.ArgumentParser(add_help=False, parents=[read])
    stored.add_argument(
        "--catalog-prefix", help="also register tables as PREFIX_layer.table"
    )

    staged = argparse.ArgumentParser(add_help=False)
    staged.add_argument("--input", required=True, help="folder of the CSV sources")
    staged.add_argument("--tables", help="folder of the Parquet inputs, if not --input")
    staged.add_argument("--first-stage", choices=LAYERS, default=LAYERS[0])
    staged.add_argument("--last-stage", choices=LAYERS, default=LAYERS[-1])
    for name, default in asdict(DEFAULTS).items():
        flag = f"--{name.replace('_', '-')}"
        staged.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )

    exported = argparse.ArgumentParser(add_help=False)
    exported.add_argument(
        "--output", required=True, help="folder that gets one folder per table"
    )
    exported.add_argument(
        "--single-file", action="store_true", help="one file per table"
    )

    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument("--output", help="new folder for the whole result as Parquet")
    shown.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser(prog="furrow", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        added.set_defaults(run=run)
        return added

    options = command(_refresh, stored, staged)
    options.add_argument(
        "--run-time", help="time to stamp on the rows; the default is now"
    )
    options.add_argument(
        "--report-only", action="store_true", help="go on after a failed gate"
    )
    options.add_argument(
        "--manifest", help="JSON file of CSV sources with their own layout"
    )

    command(_feeds, stored, staged)

    options = command(_export, read, exported)
    options.add_argument(
        "--plain", action="store_true", help="store the parts without gzip"
    )

    options = command(_forecast, exported)
    options.add_argument("--data", required=True, help="folder of the raw tables")
    options.add_argument("--train-through", type=int, default=REPORT_CUTOFF)
    options.add_argument("--years", type=int, nargs="+", default=FORECAST_YEARS)

    options = command(_outlook, exported)
    options.add_argument(
        "--warehouse", help="export its summary first; else use the last export"
    )

    options = command(_dashboard, stored)
    options.add_argument("--data", required=True, help="folder of the raw tables")
    options.add_argument("--first-year", type=int, help="default: %(default)s")
    options.add_argument("--last-year", type=int, help="default: %(default)s")
    options.add_argument("--bands", nargs="+", choices=BANDS, help="the default is all")
    options.add_argument("--states", nargs="+", help="the default is all")
    options.add_argument("--model", choices=MODELS, help="default: %(default)s")
    options.add_argument(
        "--horizon", type=int, choices=dashboard.HORIZONS, help="years ahead"
    )
    options.set_defaults(**asdict(dashboard.Controls()))

    options = command(_merge, stored)
    options.add_argument("--input", required=True, help="the delivery, as Parquet")
    options.add_argument("--delivery", type=int, required=True, help="its number")

    options = command(_stream, stored)
    options.add_argument("name", choices=STREAMS)
    options.add_argument(
        "--input", required=True, help="folder in which Parquet files land"
    )
    options.add_argument("--every", help="time between batches, such as '5 minutes'")
    options.add_argument("--files-per-batch", type=int, default=1000)

    options = command(_status, read)
    options.add_argument("layer", choices=LAYERS)
    options.add_argument(
        "table", nargs="*", help="the default is the tables of the main refresh"
    )

    options = command(_query, shown)
    options.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    options.add_argument("--data", required=True, help="folder of the raw tables")

    options = command(_sql, shown)
    options.add_argument("file")
    options.add_argument(
        "--table", nargs=2, action="append", default=[], metavar=("NAME", "PATH")
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The result is 1 after a failed gate or with an unusable input or target."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("furrow").setLevel(logging.INFO)
    is_own_session = SparkSession.getActiveSession() is None
    spark = build_session(args.master) if is_own_session else SparkSession.active()
    try:
        args.run(spark, args)
    except (
        QualityGateError,
        MissingTableError,
        FileExistsError,
        AnalysisException,
    ) as error:
        log.error("%s", error)
        return 1
    finally:
        if is_own_session:
            spark.stop()
    return 0
