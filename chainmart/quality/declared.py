"""Custom checks that a team declares in its own TOML file, without modifying the library.

Each TOML table defines one check, named by the table header::

    [late_shipment]
    model = "stg_sales_orders"
    severity = "warn"
    kind = "rule"
    broken_when = "datediff(ship_date, requested_ship_date) >= {days}"
    limits = { days = 14 }

``severity`` is 'warn' or 'fail'. The kinds ``not_null`` and ``unique`` take a ``column``, and ``unique_combination``
takes ``columns``. A ``rule`` reports the model's rows for which the Spark SQL condition ``broken_when`` is true. A
``query`` reports the rows returned by ``sql``, which references models through ``{name}`` placeholders. Both reference
their ``limits`` the same way, so literal braces must be escaped by doubling them.
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from string import Formatter
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chainmart.models.catalog import MODELS, Models, with_upstream
from chainmart.quality.rules import FAIL, WARN, Check, RowRule, UniqueKey
from chainmart.session import create_summary_df
from chainmart.settings import Settings
from chainmart.sources.schemas import SOURCES, build_string_schema

# Check declarations for the project that contains this package.
PROJECT_CHECKS = Path(__file__).parents[2] / "checks.toml"

# The required field for each kind of check.
_FIELD_BY_CHECK_KIND = {
    "not_null": "column",
    "unique": "column",
    "unique_combination": "columns",
    "rule": "broken_when",
    "query": "sql",
}


@dataclass(frozen=True)
class SqlCheck(Check):
    """Reports the rows returned by `sql`, which references models through ``{name}`` placeholders."""

    sql: str
    limits: Mapping[str, Any]

    @property
    def reads(self) -> tuple[str, ...]:
        model_names = (
            name
            for _, name, _, _ in Formatter().parse(self.sql)
            if name is not None and name not in self.limits
        )
        return tuple(dict.fromkeys((self.model, *model_names)))

    @property
    def definition(self) -> str:
        return f"{self.sql} {sorted(self.limits.items())}"

    def violations(self, models: Mapping[str, DataFrame] | Models) -> DataFrame:
        model_dfs = {name: models[name] for name in self.reads}
        return model_dfs[self.model].sparkSession.sql(
            self.sql, **model_dfs, **self.limits
        )


def load_declared_checks(spark: SparkSession, path: str | Path) -> list[Check]:
    """Load checks from a TOML file; see `parse_declared_checks`."""
    return parse_declared_checks(
        spark, tomllib.loads(Path(path).read_text(encoding="utf-8"))
    )


def parse_declared_checks(
    spark: SparkSession, declarations: Mapping[str, Mapping[str, Any]]
) -> list[Check]:
    """Parse declarations, keyed by check name, into checks that retain all their violations.

    Each check is validated against empty models, so an unknown model, column, kind, severity or field raises
    `ValueError` before any data is read.
    """
    checks, empty_models = [], {}
    for name, declaration in declarations.items():
        try:
            checks.append(_parse_check(name, declaration))
            checks[-1].violations(
                _with_empty_models(spark, checks[-1].reads, empty_models)
            )
        except (AnalysisException, LookupError, ValueError) as error:
            raise ValueError(f"Check {name} is not valid: {error}") from None
    return checks


def _parse_check(name: str, declaration: Mapping[str, Any]) -> Check:
    for field, allowed_values in (
        ("model", MODELS),
        ("kind", _FIELD_BY_CHECK_KIND),
        ("severity", (WARN, FAIL)),
    ):
        if declaration.get(field) not in allowed_values:
            raise ValueError(f"unknown {field} {declaration.get(field)!r}.")
    model = declaration["model"]
    kind = declaration["kind"]
    severity = declaration["severity"]
    if declaration.keys() - {"model", "kind", "severity", "limits"} != {
        _FIELD_BY_CHECK_KIND[kind]
    }:
        raise ValueError(
            f"a check of kind {kind} takes {_FIELD_BY_CHECK_KIND[kind]} and no other field."
        )
    definition = declaration[_FIELD_BY_CHECK_KIND[kind]]
    limits = declaration.get("limits", {})
    match kind:
        case "not_null":
            return RowRule(model, name, f"`{definition}` IS NULL", severity=severity)
        case "unique":
            return UniqueKey(model, name, (definition,), severity=severity)
        case "unique_combination":
            return UniqueKey(
                model, name, tuple(definition), nulls_count=True, severity=severity
            )
        case "rule":
            return RowRule(model, name, definition.format(**limits), severity=severity)
    return SqlCheck(model, name, definition, limits, severity=severity)


def _with_empty_models(
    spark: SparkSession, model_names: Sequence[str], empty_models: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    if unknown_names := [name for name in model_names if name not in MODELS]:
        raise ValueError(f"unknown model or limit {unknown_names[0]!r}.")
    for model in with_upstream(model_names):
        if model.name not in empty_models:
            sources = {
                source: create_summary_df(
                    spark, [], build_string_schema(SOURCES[source])
                )
                for source in model.sources
            }
            empty_models[model.name] = model.rows(empty_models | sources, Settings())
    return empty_models
