"""Materialize models to a warehouse in dependency order and run their data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from chainmart.models.catalog import (
    MODELS,
    Model,
    select_models,
    get_upstream_settings,
    get_upstream_sources,
    with_upstream,
)
from chainmart.quality.report import CheckResult, find_violations, store_report
from chainmart.quality.rules import FAIL, Check, resolve_checks
from chainmart.session import submit, create_summary_df, temporary_copy
from chainmart.settings import Settings
from chainmart.sources.extracts import Extracts
from chainmart.sources.tables import Version
from chainmart.sources.warehouse import ERROR, FAILED, PASSED, SKIPPED, Warehouse

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = (
    "model string, layer string, reason string, status string, built_in_run int, row_count bigint,"
    " checks_run bigint, checks_warned bigint, failing_violations bigint, missing_columns string"
)


@dataclass(frozen=True)
class ModelOutcome:
    """Build outcome of one model. Failed models have unpublished rows; skipped and errored models have no rows."""

    status: str
    rows: DataFrame | None = None
    version: Version | None = None
    built_in_run: int | None = None
    row_count: int | None = None
    checks: Sequence[Check] = ()
    unrunnable: Sequence[Check] = ()
    violations: Sequence[DataFrame] = ()
    missing_columns: Sequence[str] = ()


@dataclass(frozen=True)
class BuildResult:
    """Model outcomes and check results for a single run."""

    warehouse: Warehouse
    run: int
    selected: set[str]
    outcomes: Mapping[str, ModelOutcome]
    checks: Sequence[CheckResult]

    @property
    def status(self) -> str:
        models_passed = all(
            outcome.status == PASSED for outcome in self.outcomes.values()
        )
        return (
            PASSED
            if models_passed and all(check.status != FAIL for check in self.checks)
            else FAILED
        )

    def summary(self) -> DataFrame:
        """Return one row per model, with schema `SUMMARY_SCHEMA`."""
        rows = []
        for name, outcome in self.outcomes.items():
            checks = [
                check
                for check in self.checks
                if check.model == name and check.status != SKIPPED
            ]
            failing_violations = sum(
                check.violations for check in checks if check.status == FAIL
            )
            rows.append(
                (
                    name,
                    MODELS[name].layer,
                    "selected" if name in self.selected else "upstream",
                    outcome.status,
                    outcome.built_in_run,
                    outcome.row_count,
                    len(checks),
                    sum(check.status == "warn" for check in checks),
                    None if outcome.rows is None else failing_violations,
                    ",".join(outcome.missing_columns) or None,
                )
            )
        return create_summary_df(self.warehouse.spark, rows, SUMMARY_SCHEMA)


def build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    settings: Settings | None = None,
    *,
    select: Iterable[str] | None = None,
    fail_on: Iterable[str] = (),
    declared: Sequence[Check] = (),
    resume: bool = False,
    report: bool = True,
    allow_missing: bool = False,
    register_views: bool = True,
) -> BuildResult:
    """Build models from the extracts in `source_dir` into the warehouse at `output_dir`, and run their checks.

    Each model is computed once from its materialized parents and atomically replaces its previous version.
    Independent models are built concurrently. A model that is only referenced by a check is computed from the
    extracts without being materialized, so check results don't depend on the selection.

    Args:
        settings: Business parameters. Defaults to `Settings()`, which uses the current UTC date as today.
        select: Names, tags or layers of the models to build, along with their upstream dependencies. Defaults to all.
        fail_on: Patterns matching the blocking checks, which fail rather than warn. A model that violates one is not
            published and its downstream models are skipped; the other models still complete. All violations of
            blocking checks are stored.
        declared: Checks to run in addition to the standard ones; see `chainmart.quality.declared`.
        resume: Resume the latest build, reusing each completed model unless its extracts, parents, settings or
            blocking checks have changed.
        report: Run all checks on the built models and store the report. If false, only blocking checks are run.
        allow_missing: If a source is missing columns, build the models that don't depend on it and record the run as
            failed. By default `MissingSourceError` is raised before anything is written.
        register_views: Register each published model as a temp view.
    """
    settings, fail_on = settings or Settings(), list(fail_on)
    selected = set(MODELS) if select is None else select_models(select)
    models = with_upstream(selected)
    model_names = [model.name for model in models]
    checks = [
        check
        for check in resolve_checks(fail_on, declared)
        if check.model in model_names
    ]
    checks = [check for check in checks if report or check.severity == FAIL]
    extracts = Extracts(spark, source_dir)
    if not allow_missing:
        extracts.verify(
            get_upstream_sources(
                [*model_names, *(name for check in checks for name in check.reads)]
            )
        )

    warehouse = Warehouse(spark, output_dir)
    last_run = warehouse.last_run()
    run_id = last_run["run"] + 1 if last_run else 1
    first_run_id = last_run["first_run"] if last_run and resume else run_id
    run_params = {
        "source_dir": extracts.path,
        "settings": settings.to_dict(),
        "fail_on": fail_on,
    }
    warehouse.start_run(run_id, first_run=first_run_id, **run_params)
    log.info("Run %d builds %d models into %s", run_id, len(models), warehouse.path)

    with ExitStack() as exit_stack:
        outcomes = _BuildRun(
            warehouse, extracts, settings, checks, run_id, first_run_id, exit_stack
        ).execute(models)
        executed_checks = [
            check for outcome in outcomes.values() for check in outcome.checks
        ]
        skipped_checks = [
            check for outcome in outcomes.values() for check in outcome.unrunnable
        ]
        violation_dfs = [
            df for outcome in outcomes.values() for df in outcome.violations
        ]
        check_results = (
            store_report(warehouse, executed_checks, violation_dfs, skipped_checks)
            if executed_checks
            else []
        )
    for name, outcome in outcomes.items():
        if register_views and outcome.status == PASSED:
            outcome.rows.createOrReplaceTempView(name)
    result = BuildResult(warehouse, run_id, selected, outcomes, check_results)
    warehouse.finish_run(
        run_id,
        result.status,
        models={name: outcome.status for name, outcome in outcomes.items()},
    )
    return result


@dataclass(frozen=True)
class _BuildRun:
    """Run `number` of the build that started at `first_run`. Resources in `scratch` are cleaned up when the run ends."""

    warehouse: Warehouse
    extracts: Extracts
    settings: Settings
    checks: Sequence[Check]
    number: int
    first_run: int
    scratch: ExitStack

    def execute(self, models: Sequence[Model]) -> dict[str, ModelOutcome]:
        """Materialize and validate the models. Each task runs in its own thread and waits for its dependencies."""
        spark = self.warehouse.spark
        build_futures: dict[str, Future[ModelOutcome]] = {}
        with ThreadPoolExecutor(max_workers=2 * len(MODELS)) as pool:
            for model in models:
                build_futures[model.name] = submit(
                    spark, pool, self._store_when_ready, model, dict(build_futures)
                )
            check_futures = {
                name: submit(spark, pool, self._inspect_when_ready, name, build_futures)
                for name in build_futures
            }
        return {name: future.result() for name, future in check_futures.items()}

    def _store_when_ready(
        self, model: Model, prior_futures: Mapping[str, Future[ModelOutcome]]
    ) -> ModelOutcome:
        if missing := [
            column
            for source in model.sources
            for column in self.extracts.missing_columns(source)
        ]:
            return ModelOutcome(ERROR, missing_columns=missing)
        parents = {name: prior_futures[name].result() for name in model.parents}
        if any(parent.status != PASSED for parent in parents.values()):
            return ModelOutcome(SKIPPED)
        table = model.table(self.warehouse)
        blocking_checks = [
            check
            for check in self.checks
            if check.model == model.name and check.severity == FAIL
        ]
        cache_key = self._basis(model, parents, blocking_checks)
        if (
            (latest := table.latest())
            and latest.notes["run"] >= self.first_run
            and latest.notes["basis"] == cache_key
        ):
            return ModelOutcome(PASSED, table.read(latest), latest, latest.notes["run"])

        input_dfs = {source: self.extracts.read(source) for source in model.sources} | {
            name: MODELS[name]
            .table(self.warehouse)
            .read(parent.version, since=model.reads_since(name, self.settings))
            for name, parent in parents.items()
            if name in model.reads_recent
        }
        model_df = model.rows(
            {name: parent.rows for name, parent in parents.items()} | input_dfs,
            self.settings,
        )
        draft = table.draft(model_df, after=latest)
        draft_outcome = ModelOutcome(FAILED, table.read(draft), draft, self.number)
        if blocking_checks:
            # A blocking check that can't be run also prevents publishing.
            check_inputs = self._rows_read_by(
                blocking_checks, prior_futures, {model.name: draft_outcome.rows}
            )
            if any(df is None for df in check_inputs.values()):
                return draft_outcome
            violations_df = self._find(check_inputs, blocking_checks)
            draft_outcome = replace(
                draft_outcome, checks=blocking_checks, violations=[violations_df]
            )
            if not violations_df.isEmpty():
                return draft_outcome
        return replace(
            draft_outcome,
            status=PASSED,
            version=table.publish(draft, run=self.number, basis=cache_key),
        )

    def _basis(
        self,
        model: Model,
        parents: Mapping[str, ModelOutcome],
        blocking_checks: Sequence[Check],
    ) -> dict:
        """Return the model's cache key: the inputs that determine its stored rows and whether they passed."""
        return {
            "sources": {
                source: self.extracts.fingerprint(source) for source in model.sources
            },
            "parents": {
                name: parent.version.number for name, parent in parents.items()
            },
            "settings": get_upstream_settings(model.name, self.settings),
            "failing_checks": {
                check.name: check.definition for check in blocking_checks
            },
        }

    def _inspect_when_ready(
        self, name: str, build_futures: Mapping[str, Future[ModelOutcome]]
    ) -> ModelOutcome:
        """Count a model's rows and run its remaining checks, concurrently with downstream builds."""
        outcome = build_futures[name].result()
        log.info("%s: %s", name, outcome.status)
        if outcome.rows is None:
            return outcome
        model_checks = [check for check in self.checks if check.model == name]
        check_inputs = self._rows_read_by(model_checks, build_futures, {})
        runnable = [
            check
            for check in model_checks
            if all(check_inputs[dep] is not None for dep in check.reads)
        ]
        remaining = [check for check in runnable if check not in outcome.checks]
        return replace(
            outcome,
            row_count=outcome.rows.count(),
            checks=runnable,
            unrunnable=[check for check in model_checks if check not in runnable],
            violations=(
                [*outcome.violations, self._find(check_inputs, remaining)]
                if remaining
                else outcome.violations
            ),
        )

    def _find(
        self, check_inputs: Mapping[str, DataFrame], checks: Sequence[Check]
    ) -> DataFrame:
        """Run the checks once and materialize their violations for the duration of the run."""
        return self.scratch.enter_context(
            temporary_copy(find_violations(check_inputs, checks))
        )

    def _rows_read_by(
        self,
        checks: Sequence[Check],
        build_futures: Mapping[str, Future[ModelOutcome]],
        overrides: Mapping[str, DataFrame],
    ) -> dict[str, DataFrame | None]:
        """Resolve the checks' inputs, using this run's output where available and computing the rest lazily.

        An input resolves to None if one of its sources is missing columns.
        """
        resolved_dfs = dict(overrides)

        def resolve_input(name: str) -> DataFrame | None:
            if name not in MODELS:
                return (
                    None
                    if self.extracts.missing_columns(name)
                    else self.extracts.read(name)
                )
            if name not in resolved_dfs:
                resolved_dfs[name] = (
                    build_futures[name].result().rows if name in build_futures else None
                )
            if resolved_dfs[name] is None:
                input_dfs = {dep: resolve_input(dep) for dep in MODELS[name].reads}
                if all(df is not None for df in input_dfs.values()):
                    resolved_dfs[name] = MODELS[name].rows(input_dfs, self.settings)
            return resolved_dfs[name]

        return {name: resolve_input(name) for check in checks for name in check.reads}
