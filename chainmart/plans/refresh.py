"""Refresh an existing warehouse for a new as-of date, using only its materialized models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from chainmart.models.catalog import MODELS, Models, get_upstream_settings
from chainmart.operators.stacking import union_by_name
from chainmart.plans.build import build
from chainmart.quality.report import run_checks
from chainmart.quality.rules import CHECKS, FAIL, resolve_checks
from chainmart.session import new_scratch_path
from chainmart.settings import Settings, utc_today
from chainmart.sources.warehouse import FAILED, PASSED

# The only model whose metrics depend on the as-of date.
INVENTORY_POSITION_MODEL = MODELS["fact_inventory_position"]


def refresh_inventory_positions(
    spark: SparkSession, warehouse_dir: str, as_of: date | None = None
) -> DataFrame:
    """Recompute, validate and publish inventory positions with weeks of supply for `as_of` (default: today in UTC).

    No extracts are read and no other model changes. If the new rows fail a check that was blocking in the last build,
    the run is recorded as failed and the previous version stays published. Returns the published rows.
    """
    models = Models(spark, warehouse_dir)
    warehouse = models.warehouse
    settings = replace(models.settings, as_of=as_of or utc_today())
    table = warehouse and INVENTORY_POSITION_MODEL.table(warehouse)
    if not table or not (previous_version := table.latest()):
        raise FileNotFoundError(
            f"{INVENTORY_POSITION_MODEL.name} has never been published in {warehouse_dir}."
        )

    checks = [
        check
        for check in resolve_checks(warehouse.last_run().get("fail_on", ()))
        if check.model == INVENTORY_POSITION_MODEL.name
    ]
    parent_tables = {
        name: MODELS[name].table(warehouse) for name in INVENTORY_POSITION_MODEL.parents
    }
    cache_key = previous_version.notes["basis"] | {
        "parents": {
            name: parent.latest().number for name, parent in parent_tables.items()
        },
        "settings": get_upstream_settings(INVENTORY_POSITION_MODEL.name, settings),
        "failing_checks": {
            check.name: check.definition for check in checks if check.severity == FAIL
        },
    }
    if cache_key != previous_version.notes["basis"]:
        run_id = warehouse.continue_runs()
        draft = table.draft(
            Models(spark, warehouse_dir, settings).computed(
                INVENTORY_POSITION_MODEL.name
            ),
            after=previous_version,
        )
        results = run_checks(
            {INVENTORY_POSITION_MODEL.name: table.read(draft)}, checks, warehouse
        )
        if any(result.status == FAIL for result in results):
            warehouse.finish_run(run_id, FAILED)
        else:
            table.publish(draft, run=run_id, basis=cache_key)
            warehouse.finish_run(run_id, PASSED, settings=settings.to_dict())
    table.read().createOrReplaceTempView(INVENTORY_POSITION_MODEL.name)
    return table.read()


def summarize_supply_by_sku(positions_df: DataFrame) -> DataFrame:
    """Return the position count, average daily sales, weeks-of-supply range and outlier count for each SKU."""
    return positions_df.groupBy("product_sku").agg(
        count("*").alias("positions"),
        F.max("avg_daily_sales").alias("avg_daily_sales"),
        F.min("weeks_of_supply").alias("min_weeks_of_supply"),
        F.max("weeks_of_supply").alias("max_weeks_of_supply"),
        count_if(
            expr(CHECKS[f"{INVENTORY_POSITION_MODEL.name}.supply_outlier"].broken_when)
        ).alias("supply_outliers"),
    )


def refresh_for_new_day(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    build_date: date = date(2025, 11, 30),
    refresh_dates: Sequence[date] = (
        date(2025, 12, 31),
        date(2026, 1, 20),
        date(2026, 3, 1),
    ),
) -> DataFrame:
    """Build inventory positions as of `build_date`, then refresh them for each of `refresh_dates`.

    Returns the `summarize_supply_by_sku` output for every date, including `build_date`.
    """
    output_dir = output_dir or new_scratch_path(spark, "warehouse")
    build(
        spark,
        source_dir,
        output_dir,
        Settings(as_of=build_date),
        select=[INVENTORY_POSITION_MODEL.name],
        report=False,
    )
    return union_by_name(
        summarize_supply_by_sku(
            refresh_inventory_positions(spark, output_dir, as_of)
        ).select(lit(as_of).alias("as_of"), "*")
        for as_of in (build_date, *refresh_dates)
    )
