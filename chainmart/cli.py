"""Build, check and query a supply-chain warehouse on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chainmart.analytics import (
    customers,
    inventory,
    logistics,
    marketing,
    products,
    sales,
)
from chainmart.incremental.order_lines import OrderLines
from chainmart.incremental.product_history import ProductHistory
from chainmart.incremental.sales_fact import MonthlySales
from chainmart.learning import attribution, delivery_risk, demand
from chainmart.models import views
from chainmart.models.catalog import TAXONOMY, Models
from chainmart.plans.build import build
from chainmart.plans.jobs import run_all_checks, run_declared_checks
from chainmart.plans.load import load_raw_sources
from chainmart.plans.refresh import refresh_inventory_positions
from chainmart.plans.restate import restate
from chainmart.quality import audits, checks, feeds, impact, partner_names, profile
from chainmart.quality.certified import publish_certified_facts
from chainmart.quality.declared import load_declared_checks
from chainmart.session import create_session
from chainmart.settings import Settings
from chainmart.sources.extracts import Extracts, MissingSourceError, stream_extract
from chainmart.sources.tables import Table
from chainmart.sources.warehouse import FAILED, Warehouse
from chainmart.streaming.retail import RetailFeed
from chainmart.streaming.shipments import (
    DailyScanCounts,
    OverdueShipments,
    ShipmentMilestones,
)
from chainmart.streaming.stock import CurrentStock

_QUERY_MODULES = (
    views,
    checks,
    audits,
    feeds,
    impact,
    partner_names,
    profile,
    customers,
    inventory,
    logistics,
    marketing,
    products,
    sales,
    attribution,
    delivery_risk,
    demand,
)

# Each incremental table, and the extract that its batches come as.
_INCREMENTAL_TABLES = {
    "order-lines": (OrderLines, "sales_orders_raw"),
    "monthly-sales": (MonthlySales, "retail_pos_raw"),
    "product-history": (ProductHistory, "products_raw"),
}
_STREAMS = (
    "shipment-milestones",
    "scan-counts",
    "overdue-shipments",
    "retail-feed",
    "current-stock",
)

# Enough to print any job's report in full.
_REPORT_ROWS = 200


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every entry point of the form ``query(spark, location, ...)``, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "location"]
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Returns 0, or 1 if the run is recorded as failed, or 2 if the arguments or sources are wrong."""
    args = _build_parser().parse_args(argv)
    if args.command is _list:
        return _list()
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("chainmart").setLevel(logging.INFO)
    try:
        spark = spark or create_session(
            args.master, dict(setting.split("=", 1) for setting in args.conf)
        )
        return args.command(spark, args) or 0
    except (MissingSourceError, FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def _list() -> int:
    """List the queries."""
    for name, query in available_queries().items():
        print(
            f"{name:34}{inspect.getdoc(query).splitlines()[0].partition('; see')[0].rstrip('.')}"
        )
    return 0


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the extracts unchanged into a warehouse's raw layer."""
    load_raw_sources(spark, args.source, args.output).show(_REPORT_ROWS, truncate=False)


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Store the models in a warehouse and run their checks."""
    options = {"select": args.select, "fail_on": args.fail_on, "resume": args.resume}
    options |= {
        "declared": load_declared_checks(spark, args.checks) if args.checks else ()
    }
    result = build(
        spark,
        args.source,
        args.output,
        _load_settings(spark, args),
        allow_missing=args.allow_missing,
        **options,
    )
    result.summary().show(_REPORT_ROWS, truncate=False)
    return 1 if result.status == FAILED else 0


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the standard checks as warnings, or declared ones, and store their report."""
    target = (spark, args.source, args.output, _load_settings(spark, args))
    report = (
        run_declared_checks(*target, args.checks)
        if args.checks
        else run_all_checks(*target)
    )
    report.show(_REPORT_ROWS, truncate=False)
    return 0 if report.filter("status = 'fail'").isEmpty() else 1


def _certify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the facts into certified and quarantined rows."""
    summary = publish_certified_facts(
        spark, args.source, args.output, _load_settings(spark, args)
    )
    summary.orderBy("model", "broken_rules").show(_REPORT_ROWS, truncate=False)


def _restate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Apply changed mapping rules to a warehouse and report the rows that change."""
    restate(spark, args.output, args.source).show(_REPORT_ROWS, truncate=False)
    return _get_exit_code(spark, args.output)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Bring a warehouse's weeks of supply up to today without reading the extracts."""
    refresh_inventory_positions(spark, args.output, args.as_of)
    return _get_exit_code(spark, args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query, and print its first rows or write all of them as Parquet."""
    query = available_queries()[args.name]
    accepted = inspect.signature(query).parameters
    if args.cutoff and "cutoff" not in accepted:
        raise ValueError(f"{args.name} takes no cutoff.")
    offered = {"settings": _load_settings(spark, args), "cutoff": args.cutoff}
    rows = query(
        spark,
        args.source,
        **{
            name: value for name, value in offered.items() if value and name in accepted
        },
    )
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of raw rows into an incremental table. The monthly sales start out as those of --source."""
    kind, extract = _INCREMENTAL_TABLES[args.table]
    target = kind(spark, args.output)
    models = Models(spark, args.source)
    if isinstance(target, MonthlySales) and not target.table.latest():
        target.rebuild(models["stg_sales_orders"], models[extract], models[TAXONOMY])
    target.apply(Extracts(spark, args.batch).read(extract), models[TAXONOMY])


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that land in LANDING/<extract name>/."""

    def landed(extract: str) -> DataFrame:
        return stream_extract(
            spark, extract, f"{args.landing}/{extract}", args.files_per_batch
        )

    def taxonomy() -> DataFrame:
        if not args.source:
            raise ValueError(f"{args.job} needs --source for the taxonomy.")
        return Models(spark, args.source)[TAXONOMY]

    match args.job:
        case "shipment-milestones":
            job = ShipmentMilestones(spark, args.output)
            stream = landed("shipment_events_raw")
        case "scan-counts":
            job = DailyScanCounts(spark, args.output)
            stream = landed("shipment_events_raw")
        case "retail-feed":
            job = RetailFeed(spark, args.output, taxonomy())
            stream = landed("retail_pos_raw")
        case "current-stock":
            job = CurrentStock(spark, args.output, taxonomy())
            stream = landed("inventory_snapshots_raw")
        case _:
            job = OverdueShipments(spark, args.output, args.as_of)
            stream = job.sightings(
                landed("shipments_raw"), landed("shipment_events_raw")
            )
    job.start(
        stream, **({"processingTime": args.every} if args.every else {})
    ).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a stored table into fewer files. Nothing else may be writing it."""
    Table(spark, args.path).compact()


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the superseded and unfinished folders of a warehouse or a single table."""
    for table in Warehouse(spark, args.path).tables().values() or [
        Table(spark, args.path)
    ]:
        for path in table.unused_paths():
            print(path)


def _get_exit_code(spark: SparkSession, warehouse_dir: str) -> int:
    return 1 if Warehouse(spark, warehouse_dir).last_run()["status"] == FAILED else 0


def _load_settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    """The settings in the given file, or else those that the source was built with, or else the defaults."""
    given = (
        Settings.from_dict(json.loads(args.settings.read_text()))
        if args.settings
        else None
    )
    settings = Models(spark, args.source, given).settings
    return replace(settings, as_of=args.as_of) if args.as_of else settings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chainmart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default whatever spark-submit was given"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable,
        *,
        source: bool | None = None,
        output: bool | None = None,
        settings: bool = False,
    ):
        """Add a command. `source` and `output` say whether those options are required; None leaves them out."""
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        if source is not None:
            sub.add_argument(
                "--source",
                required=source,
                help="folder of raw extracts, or a warehouse",
            )
        if output is not None:
            sub.add_argument(
                "--output", required=output, help="where to store the result"
            )
        if settings:
            sub.add_argument(
                "--as-of", type=date.fromisoformat, help="the day that stands for today"
            )
            sub.add_argument(
                "--settings",
                type=Path,
                help="JSON file with fields of chainmart.settings.Settings",
            )
        return sub

    add(_list)
    add(_load, source=True, output=True)

    sub = add(_build, source=True, output=True, settings=True)
    sub.add_argument(
        "--select",
        nargs="+",
        metavar="LABEL",
        help="only these models, tags or layers and their parents",
    )
    sub.add_argument(
        "--fail-on",
        nargs="+",
        default=[],
        metavar="PATTERN",
        help="checks that fail rather than warn",
    )
    sub.add_argument(
        "--resume",
        action="store_true",
        help="keep the models that the latest build completed",
    )
    sub.add_argument("--checks", type=Path, help="TOML file of further checks to run")
    sub.add_argument(
        "--allow-missing",
        action="store_true",
        help="finish the models whose sources lack no column",
    )

    sub = add(_check, source=True, output=False, settings=True)
    sub.add_argument(
        "--checks",
        type=Path,
        help="TOML file of checks to run instead of the standard ones",
    )

    add(_certify, source=True, output=False, settings=True)
    add(_restate, source=False, output=True)
    sub = add(_refresh, output=True)
    sub.add_argument(
        "--as-of", type=date.fromisoformat, help="the day that stands for today"
    )

    sub = add(_query, source=True, output=False, settings=True)
    sub.add_argument(
        "name", choices=available_queries(), metavar="NAME", help="see the list command"
    )
    sub.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="for learned models: the first day not to learn from",
    )

    sub = add(_merge, source=True, output=True)
    sub.add_argument("table", choices=_INCREMENTAL_TABLES)
    sub.add_argument(
        "--batch", required=True, help="folder with the batch, named like its extract"
    )

    sub = add(_stream, source=False, output=True)
    sub.add_argument("job", choices=_STREAMS)
    sub.add_argument("--landing", required=True)
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; by default stop once caught up",
    )
    sub.add_argument(
        "--as-of", type=date.fromisoformat, help="the day that stands for today"
    )

    for command in (_compact, _unused):
        add(command).add_argument("path")
    return parser
