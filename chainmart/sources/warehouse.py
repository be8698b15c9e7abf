"""Storage for build output: tables grouped by layer, plus the run history."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from chainmart.sources.files import Folder
from chainmart.sources.tables import Table

RAW = "raw"
STAGING = "staging"
DIMENSION = "dimension"
OPERATIONAL = "operational"
CERTIFIED = "certified"
QUALITY = "quality"
LAYERS = (RAW, STAGING, DIMENSION, OPERATIONAL, CERTIFIED, QUALITY)

# Final status of a model or run. A model gets ERROR when its source is missing columns, and SKIPPED when an upstream
# model hasn't passed.
PASSED = "passed"
FAILED = "failed"
ERROR = "error"
SKIPPED = "skipped"


class Warehouse:
    """Tables stored at ``<path>/<layer>/<name>``. Any session can open a warehouse given only its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._runs = Folder(spark, f"{self.path}/_runs")

    def table(self, layer: str, name: str, dated_by: str | None = None) -> Table:
        return Table(self.spark, f"{self.path}/{layer}/{name}", dated_by=dated_by)

    def tables(self) -> dict[str, Table]:
        """Return all tables by name, including uncommitted ones, for which `Table.latest` returns None."""
        return {
            name: self.table(layer, name)
            for layer in LAYERS
            for name in Folder(self.spark, f"{self.path}/{layer}").names()
        }

    def read(self, name: str) -> DataFrame:
        """Read the current version of the named table, searching all layers."""
        for layer in LAYERS:
            table = self.table(layer, name)
            if table.latest():
                return table.read()
        raise FileNotFoundError(f"No table {name} has been published in {self.path}.")

    def register_views(self) -> None:
        """Register each committed table as a temp view of the same name for use in ``spark.sql``."""
        for name, table in self.tables().items():
            if table.latest():
                table.read().createOrReplaceTempView(name)

    def last_run(self) -> dict[str, Any] | None:
        """Return the latest run's metadata. Its ``status`` is 'unfinished' if it was interrupted or is in progress."""
        start_files = [
            name for name in self._runs.names() if name.endswith(".started.json")
        ]
        if not start_files:
            return None
        record = json.loads(self._runs.read_text(start_files[-1]))
        finish_file = _run_event_filename(record["run"], "finished")
        return record | (
            json.loads(self._runs.read_text(finish_file))
            if self._runs.contains(finish_file)
            else {}
        )

    def start_run(self, run: int, **details: Any) -> None:
        record = {"run": run, "status": "unfinished", **details}
        self._runs.create_text(_run_event_filename(run, "started"), json.dumps(record))

    def continue_runs(self, **defaults: Any) -> int:
        """Start a run that inherits the last run's metadata and builds nothing from extracts. Return its number."""
        previous_run = self.last_run() or {"run": 0, "first_run": 1}
        inherited = {
            name: value
            for name, value in previous_run.items()
            if name not in ("run", "status")
        }
        self.start_run(previous_run["run"] + 1, **defaults | inherited)
        return previous_run["run"] + 1

    def finish_run(self, run: int, status: str, **details: Any) -> None:
        self._runs.create_text(
            _run_event_filename(run, "finished"),
            json.dumps({"status": status, **details}),
        )


def _run_event_filename(run: int, event: str) -> str:
    return f"{run:010d}.{event}.json"
