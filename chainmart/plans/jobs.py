"""Entry points for common build and data quality jobs. Each returns a small summary DataFrame.

If `output_dir` is omitted, the warehouse is created in a new folder under the cluster's shared checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chainmart.models.catalog import Models
from chainmart.plans.build import build
from chainmart.quality.declared import PROJECT_CHECKS, load_declared_checks
from chainmart.quality.report import CheckResult, create_report_df, run_checks
from chainmart.quality.rules import CHECKS, FAIL, Check
from chainmart.session import scratch_folder, new_scratch_path, create_summary_df
from chainmart.settings import Settings
from chainmart.sources.warehouse import FAILED, PASSED, Warehouse


def build_all_models(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Build all 27 models and run all 73 checks as warnings. Returns row, check and warning counts per model."""
    result = build(
        spark, source_dir, output_dir or new_scratch_path(spark, "warehouse"), settings
    )
    return result.summary().select(
        "model", "layer", "row_count", "checks_run", "checks_warned"
    )


def build_selected_models(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
    select: Iterable[str] = ("marketing",),
) -> DataFrame:
    """Build and validate only the models with the given names or tags, plus their upstream dependencies."""
    result = build(
        spark,
        source_dir,
        output_dir or new_scratch_path(spark, "warehouse"),
        settings,
        select=select,
    )
    return result.summary().select("model", "reason", "row_count", "checks_warned")


def build_with_failing_checks(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
    fail_on: Iterable[str] = ("unique:*",),
) -> DataFrame:
    """Run a production build, skipping everything downstream of a model that fails a check in `fail_on`.

    ``repeated_keys`` counts the violations of those checks, which default to the unique key checks.
    """
    result = build(
        spark,
        source_dir,
        output_dir or new_scratch_path(spark, "warehouse"),
        settings,
        fail_on=fail_on,
    )
    return result.summary().select(
        "model", "status", "row_count", col("failing_violations").alias("repeated_keys")
    )


def build_available_models(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Build from extracts that may lack columns. Reports each model as 'built', 'error' or 'skipped', with the cause."""
    result = build(
        spark,
        source_dir,
        output_dir or new_scratch_path(spark, "warehouse"),
        settings,
        allow_missing=True,
    )
    return (
        result.summary()
        .replace(PASSED, "built", "status")
        .select("model", "status", "missing_columns", "row_count")
    )


def resume_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    settings: Settings | None = None,
) -> DataFrame:
    """Resume the interrupted build in `output_dir`. Reports which run wrote each model."""
    result = build(spark, source_dir, output_dir, settings, resume=True)
    return result.summary().select("model", "built_in_run", "row_count")


def run_all_checks(
    spark: SparkSession,
    location: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run all 73 checks as warnings, store the report and the violations for review, and return the report.

    If `location` is the output of a build, its materialized models are checked and the report is written there by
    default. If it holds raw extracts, the models are first materialized in a scratch directory to avoid recomputing
    them for every check. These temporary models are deleted once the report is stored.
    """
    return create_report_df(
        spark,
        _execute_checks(
            Models(spark, location, settings), list(CHECKS.values()), output_dir
        ),
    )


def run_declared_checks(
    spark: SparkSession,
    location: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
    checks_path: str | Path = PROJECT_CHECKS,
) -> DataFrame:
    """Like `run_all_checks`, but run the checks declared in `checks_path`; see `chainmart.quality.declared`.

    Every violation is stored. All checks run to completion, and the run is recorded as failed if any check with
    severity 'fail' has violations.
    """
    checks = load_declared_checks(spark, checks_path)
    results = _execute_checks(Models(spark, location, settings), checks, output_dir)
    rows = [
        (
            check.name,
            check.severity,
            result.violations,
            result.status,
            result.shown_rows,
        )
        for check, result in zip(checks, results)
    ]
    schema = "check_name string, severity string, violations bigint, status string, stored_rows bigint"
    return create_summary_df(spark, rows, schema)


def _execute_checks(
    models: Models, checks: Sequence[Check], output_dir: str | None
) -> list[CheckResult]:
    spark = models.spark
    output_dir = output_dir or (
        models.location if models.warehouse else new_scratch_path(spark, "checks")
    )
    output_warehouse = Warehouse(spark, output_dir)
    run_id = output_warehouse.continue_runs(
        source_dir=models.extracts.path, settings=models.settings.to_dict()
    )
    with scratch_folder(spark, "warehouse") as scratch_dir:
        if not models.warehouse:
            required_models = {name for check in checks for name in check.reads}
            build(
                spark,
                models.location,
                scratch_dir,
                models.settings,
                select=required_models,
                report=False,
                register_views=False,
            )
            models = Models(spark, scratch_dir, models.settings)
        results = run_checks(models, checks, output_warehouse)
    output_warehouse.finish_run(
        run_id, FAILED if any(result.status == FAIL for result in results) else PASSED
    )
    return results
