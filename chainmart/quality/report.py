"""Run a batch of checks and store the report along with the violations to review."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from chainmart.models.catalog import Models
from chainmart.operators.stacking import union_by_name
from chainmart.quality.rules import Check, RowRule, find_rule_violations
from chainmart.session import (
    run_concurrently,
    read_materialized,
    create_summary_df,
    temporary_copy,
)
from chainmart.sources.tables import Table
from chainmart.sources.warehouse import QUALITY, SKIPPED, Warehouse

log = logging.getLogger(__name__)

REPORT_TABLE = "check_report"
VIOLATIONS_TABLE = "check_violations"
REPORT_SCHEMA = "model string, check_name string, violations bigint, status string, shown_rows bigint"

_CHECK_ID = "concat(model, '.', check_name)"

# The lower 33 bits of this id are the zero-based row index within the partition.
_ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


@dataclass(frozen=True)
class CheckResult:
    """A row of the report. `status` is 'pass', the check's severity, or 'skipped' if a source was incomplete."""

    model: str
    check_name: str
    violations: int | None
    status: str
    shown_rows: int


def find_violations(
    models: Mapping[str, DataFrame] | Models, checks: Sequence[Check]
) -> DataFrame:
    """Return one row per violation: ``model``, ``check_name`` and the offending row or key as JSON in ``record``.

    If a check has a sample limit, ``record`` is populated for at most that many rows per partition and null otherwise.
    """
    row_rules = defaultdict(list)
    violation_dfs = []
    for check in checks:
        if isinstance(check, RowRule) and check.shown is None:
            row_rules[check.model].append(check)
        else:
            labeled_violations = check.violations(models).withColumn(
                "check_name", lit(check.name)
            )
            violation_dfs.append(
                _serialize_violations(check.model, labeled_violations, check.shown)
            )
    violation_dfs += [
        _serialize_violations(model, find_rule_violations(models[model], rules))
        for model, rules in row_rules.items()
    ]
    return union_by_name(violation_dfs)


def run_checks(
    models: Mapping[str, DataFrame] | Models,
    checks: Sequence[Check],
    warehouse: Warehouse,
) -> list[CheckResult]:
    """Run the checks, one job per model, then call `store_report`. Violations never raise errors or modify models."""
    model_dfs = {name: models[name] for check in checks for name in check.reads}
    checks_per_model = [
        [check for check in checks if check.model == name] for name in model_dfs
    ]
    with ExitStack() as stack:

        def materialize_violations(model_checks: Sequence[Check]) -> DataFrame:
            return stack.enter_context(
                temporary_copy(find_violations(model_dfs, model_checks))
            )

        return store_report(
            warehouse,
            checks,
            run_concurrently(
                warehouse.spark, materialize_violations, filter(None, checks_per_model)
            ),
        )


def store_report(
    warehouse: Warehouse,
    checks: Sequence[Check],
    violation_dfs: Sequence[DataFrame],
    skipped_checks: Sequence[Check] = (),
) -> list[CheckResult]:
    """Count violations per check and write `REPORT_TABLE` and `VIOLATIONS_TABLE` to the quality layer.

    `violation_dfs` are materialized outputs of `find_violations`. `skipped_checks` could not run and are reported as
    skipped. Rows that earlier runs stored for other checks are preserved.
    """
    violations = read_materialized(violation_dfs)
    reported_checks = [*checks, *skipped_checks]
    # Collects at most one row per check.
    counts = dict(violations.groupBy(expr(_CHECK_ID)).count().collect())
    results = [_build_check_result(check, counts.get(check.id, 0)) for check in checks]
    results += [
        CheckResult(check.model, check.name, None, SKIPPED, 0)
        for check in skipped_checks
    ]
    _upsert_check_rows(
        warehouse.table(QUALITY, VIOLATIONS_TABLE),
        _limit_violations(violations, checks),
        reported_checks,
    )
    _upsert_check_rows(
        warehouse.table(QUALITY, REPORT_TABLE),
        create_report_df(warehouse.spark, results),
        reported_checks,
    )
    for result in results:
        if result.violations:
            level = logging.ERROR if result.status == "fail" else logging.WARNING
            log.log(
                level,
                "%s: %s has %d violations",
                result.model,
                result.check_name,
                result.violations,
            )
    return results


def create_report_df(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    return create_summary_df(
        spark, [astuple(result) for result in results], REPORT_SCHEMA
    )


def _serialize_violations(
    model: str, violations: DataFrame, limit_per_partition: int | None = None
) -> DataFrame:
    fields = ", ".join(
        f"`{column}`" for column in violations.columns if column != "check_name"
    )
    record_expr = f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"
    if limit_per_partition is not None:
        record_expr = f"CASE WHEN {_ROW_INDEX_IN_PARTITION} < {limit_per_partition} THEN {record_expr} END"
    return violations.selectExpr(
        f"'{model}' AS model", "check_name", f"{record_expr} AS record"
    )


def _build_check_result(check: Check, violation_count: int) -> CheckResult:
    status = check.severity if violation_count else "pass"
    shown_rows = (
        violation_count if check.shown is None else min(violation_count, check.shown)
    )
    return CheckResult(check.model, check.name, violation_count, status, shown_rows)


def _limit_violations(violations: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Cap violations at each check's sample limit. The limit is also applied per partition before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("model", "check_name").orderBy("record")
    )
    records = violations.dropna(subset="record")
    sample_dfs = []
    for limit in {check.shown for check in checks}:
        sample_df = records.filter(
            expr(_CHECK_ID).isin([check.id for check in checks if check.shown == limit])
        )
        if limit is not None:
            sample_df = (
                sample_df.withColumn("position", row_number)
                .filter(col("position") <= limit)
                .drop("position")
            )
        sample_dfs.append(sample_df)
    return union_by_name(sample_dfs)


def _upsert_check_rows(table: Table, df: DataFrame, checks: Sequence[Check]) -> None:
    if table.latest():
        df = df.unionByName(
            table.read().filter(~expr(_CHECK_ID).isin([check.id for check in checks]))
        )
    table.overwrite(df)
