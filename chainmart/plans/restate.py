"""Restate all historical data under updated mapping rules and record the row-level changes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from chainmart.functions.measures import total
from chainmart.models.catalog import MODELS, TAXONOMY, Model, Models
from chainmart.operators.sieve import BloomFilter, fingerprint, should_use_bloom_filter
from chainmart.operators.stacking import union_by_name
from chainmart.plans.build import build
from chainmart.session import run_concurrently, new_scratch_path, create_summary_df
from chainmart.settings import Settings
from chainmart.sources.warehouse import QUALITY

_SUMMARY_SCHEMA = "model string, rows_before long, rows_after long, rows_removed long, rows_added long"


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return a full-row diff, with the type ('removed' or 'added') in ``change`` and the row count in ``copies``."""
    signed_df = union_by_name(
        [before_df.withColumn("copies", lit(-1)), after_df.withColumn("copies", lit(1))]
    )
    if should_use_bloom_filter(signed_df):
        signed_df = _filter_change_candidates(signed_df, after_df.columns)
    net_counts_df = (
        signed_df.groupBy(*after_df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies != 0")
    )
    return net_counts_df.selectExpr(
        *after_df.columns,
        "if(copies < 0, 'removed', 'added') AS change",
        "abs(copies) AS copies",
    )


def _filter_change_candidates(signed_df: DataFrame, columns: list[str]) -> DataFrame:
    """Use 64-bit hashes to prune most unchanged rows (``copies`` sums to zero), first by SKU and then by row."""
    row_hash = fingerprint(columns)
    if "product_sku" in columns:
        sku_hash = xxhash64("product_sku")
        # try_sum returns null on overflow, which is treated as a difference.
        checksums_df = (
            signed_df.select(sku_hash.alias("sku"), row_hash.alias("row"), "copies")
            .groupBy("sku")
            .agg(
                expr("sum(copies) AS copies"),
                expr("try_sum(copies * shiftright(row, 32)) AS high"),
                expr("try_sum(copies * shiftright(shiftleft(row, 32), 32)) AS low"),
            )
        )
        signed_df = BloomFilter(
            checksums_df.filter("NOT (copies = 0 AND high <=> 0 AND low <=> 0)").select(
                "sku"
            )
        ).caught(signed_df, sku_hash)
    net_counts_df = signed_df.groupBy(row_hash.alias("row")).agg(
        F.sum("copies").alias("copies")
    )
    return BloomFilter(net_counts_df.filter("copies != 0").select("row")).caught(
        signed_df, row_hash
    )


def restate(
    spark: SparkSession, warehouse_dir: str, source_dir: str | None = None
) -> DataFrame:
    """Rebuild the materialized models that depend on mapping rules, using all rules currently in the extracts.

    `source_dir` defaults to that of the last build, whose other settings and blocking checks still apply. Changes to
    other extracts are also picked up. Each model's `diff_rows` output is stored as ``changes_<model>`` and counted in
    the result. The diff baseline is the model's last version under the previous rules, so the job is idempotent:
    rerunning it, even after an interruption, produces the same models and the same report.
    """
    resolver = Models(spark, warehouse_dir)
    if not (warehouse := resolver.warehouse):
        raise FileNotFoundError(f"Nothing has been built in {warehouse_dir}.")
    last_run = warehouse.last_run()
    settings = replace(Settings.from_dict(last_run["settings"]), rules_before=None)
    models = [model for model in MODELS.values() if model.table(warehouse).latest()]
    options = {
        "select": [model.name for model in models],
        "fail_on": last_run.get("fail_on", ()),
    }
    build(
        spark,
        source_dir or last_run["source_dir"],
        warehouse_dir,
        settings,
        resume=True,
        **options,
    )
    taxonomy_run_id = MODELS[TAXONOMY].table(warehouse).notes().get("run", 0)

    def diff_model_versions(model: Model) -> tuple:
        table = model.table(warehouse)
        baseline = latest = table.latest()
        while baseline.number > 1 and baseline.notes["run"] >= taxonomy_run_id > 0:
            baseline = table.version(baseline.number - 1)
        rows_removed = rows_added = 0
        if baseline != latest:
            changes_table = warehouse.table(QUALITY, f"changes_{model.name}")
            changes_df = changes_table.read(
                changes_table.overwrite(
                    diff_rows(table.read(baseline), table.read(latest))
                )
            )
            count_exprs = (
                total(when(col("change") == change_type, col("copies")))
                for change_type in ("removed", "added")
            )
            rows_removed, rows_added = changes_df.agg(*count_exprs).first()
        return (
            model.name,
            table.read(baseline).count(),
            table.read(latest).count(),
            rows_removed,
            rows_added,
        )

    return create_summary_df(
        spark, run_concurrently(spark, diff_model_versions, models), _SUMMARY_SCHEMA
    )


def restate_after_taxonomy_change(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Report how rules effective on or after `cutoff` affect historical data: build without them, then `restate`."""
    output_dir = output_dir or new_scratch_path(spark, "warehouse")
    build(
        spark,
        source_dir,
        output_dir,
        replace(settings or Settings(), rules_before=cutoff),
        report=False,
    )
    return restate(spark, output_dir)
