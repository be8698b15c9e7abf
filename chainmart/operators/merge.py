"""Merge-on-read upserts whose cost scales with the batch size rather than the table size.

A merge scans only the folders whose key range overlaps the batch, reading just the keys of large folders first. It drops
changes that equal or are superseded by an existing row and appends the rest as delta entries that shadow the rows they
replace. No existing file is rewritten, however scattered the changes are. Small writes are compacted periodically, so
write amplification is logarithmic in the table size.

A large batch is first compared with the table by hash, so that full rows are joined only for updated keys.

Keys should lead with a column that batches cluster on, such as a date or an increasing ID. Key comparison is null-safe.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from chainmart.operators.lookup import lookup_join
from chainmart.operators.sieve import BloomFilter, fingerprint, should_use_bloom_filter
from chainmart.operators.stacking import union_by_name
from chainmart.session import temporary_copy
from chainmart.sources.tables import (
    GONE,
    HIDES,
    FolderStats,
    Table,
    Version,
    key_to_string,
    resolve_current_rows,
)

# Folders with at most this many entries per batch row are read in full. Larger ones get a key-only scan first.
MAX_ENTRIES_PER_ROW = 16

# Up to roughly this many distinct leading key values are pushed down as an IN list. Above that, a range filter is used.
MAX_PUSHED_VALUES = 256

# Batches up to this row count do not benefit from range partitioning, so rows are only sorted within each file.
MAX_UNPARTITIONED_ROWS = 5_000_000

# Minimum number of recent writes to compact, once the oldest of them is no larger than the rest combined.
WRITES_PER_FOLD = 8


def merge(
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    *,
    resent_if_equal: Sequence[str] = (),
    **notes: Any,
) -> Version:
    """Upsert `changes_df` into `table` as a single new version.

    Args:
        changes_df: Rows to upsert. Evaluated more than once, so it must be deterministic.
        keys: Merge keys that match incoming rows to existing rows. They must determine the table's partition columns.
        combine: Reduces the existing and incoming rows for each key to the row to store. It must leave an existing row
            with no incoming match unchanged, and may add derived columns.
        resent_if_equal: Columns used for change detection. An incoming row that equals the existing row on all of them
            is a no-op. Large batches drop these rows early by comparing a 64-bit hash within each key.
    """
    base = table.latest()
    if (
        base
        and base.keys
        and should_use_bloom_filter(changes_df)
        and _key_types_match(table.entries(base.only([])), changes_df, keys)
    ):
        scope = KeyScope(changes_df.select(*keys))
        with scope.sorted_out(table, base, changes_df, resent_if_equal) as (
            inserts_df,
            updates_df,
            before,
        ):
            delta_df = combine(inserts_df)
            if before is not None:
                delta_df = union_by_name(
                    [
                        delta_df,
                        _compute_delta(
                            before, combine(union_by_name([updates_df, before])), keys
                        ),
                    ]
                )
            _append_entries(table, base, delta_df, scope, keys, notes)
        return compact_small_writes(table)

    def build_delta(before: DataFrame | None) -> DataFrame:
        return (
            combine(changes_df)
            if before is None
            else _compute_delta(
                before, combine(union_by_name([changes_df, before])), keys
            )
        )

    return _change(table, changes_df.select(*keys), build_delta, keys, notes)


def replace_key_groups(
    table: Table, groups_df: DataFrame, df: DataFrame, keys: Sequence[str], **notes: Any
) -> Version:
    """Replace all rows matching `groups_df`, whose columns are the leading keys, with `df`, which is unique on `keys`."""

    def build_delta(before: DataFrame | None) -> DataFrame:
        return df if before is None else _compute_delta(before, df, keys, "full")

    return _change(table, groups_df, build_delta, keys, notes)


def compact_small_writes(table: Table) -> Version:
    """Compact recent writes to limit the folder count and the share of superseded rows; see `WRITES_PER_FOLD`."""
    version = table.latest()
    writes = list(version.writes().values())
    entry_counts = [_count_entries(version, paths) for paths in writes]
    for start in range(len(writes) - WRITES_PER_FOLD + 1):
        if entry_counts[start] <= sum(entry_counts[start + 1 :]):
            return table.compact(
                keep=[path for paths in writes[:start] for path in paths]
            )
    return version


class KeyScope:
    """Prunes table scans using the first column of `keys_df`, whose columns are the table's leading keys."""

    def __init__(self, keys_df: DataFrame):
        key, key_type = keys_df.dtypes[0]
        key_str = key_to_string(key)
        stats_df = keys_df.agg(
            count("*"),
            approx_count_distinct(key_str, 0.2),
            F.min(key_str),
            F.max(key_str),
        )
        self.rows, distinct_count, min_key, max_key = stats_df.first()
        if distinct_count > MAX_PUSHED_VALUES:
            self._lows = [min_key]
            self._highs = [max_key]
            predicate = col(key).cast("string").between(min_key, max_key)
        else:
            self._lows = self._highs = sorted(
                value for (value,) in keys_df.select(key_str).distinct().collect()
            )
            literals = (
                f"try_cast(string(X'{value.encode().hex()}') AS {key_type})"
                for value in self._lows
            )
            predicate = expr(f"{key} IN ({', '.join(literals) or 'NULL'})")
        self._wanted = keys_df
        self._condition = predicate | isnull(key)

    @contextmanager
    def stored_rows(
        self, table: Table, version: Version | None
    ) -> Iterator[DataFrame | None]:
        """Yield the in-scope rows of `version`, valid only within the context, or None if all folders are pruned."""
        pruned_version = version and self._folders(version)
        if not pruned_version or not pruned_version.paths:
            yield None
        elif (
            _count_entries(pruned_version, pruned_version.paths)
            <= MAX_ENTRIES_PER_ROW * self.rows
        ):
            yield resolve_current_rows(
                self._matching(table, pruned_version, self._wanted.distinct()),
                pruned_version,
            )
        else:
            # Most keys in a batch are new, so narrow the scan to the few that already exist before reading full rows.
            with temporary_copy(self._wanted.distinct()) as keys_df:
                matched_scope = KeyScope(
                    self._matching(table, pruned_version, keys_df).select(
                        *keys_df.columns
                    )
                )
                pruned_version = matched_scope._folders(pruned_version)
                with temporary_copy(
                    matched_scope._matching(table, pruned_version, keys_df)
                ) as entries_df:
                    yield resolve_current_rows(entries_df, pruned_version)

    @contextmanager
    def sorted_out(
        self,
        table: Table,
        version: Version,
        changes_df: DataFrame,
        resent_if_equal: Sequence[str],
    ) -> Iterator[tuple[DataFrame, DataFrame | None, DataFrame | None]]:
        """Split `changes_df`, yielding definite inserts, candidate updates, and the existing rows for those candidates.

        The last two are None if all folders are pruned. Keys that were resent unchanged may be omitted from all three.
        """
        pruned_version = self._folders(version)
        keys = self._wanted.columns
        if not pruned_version.paths:
            yield changes_df, None, None
            return
        existing_df = table.entries(pruned_version).filter(self._condition)
        key_hash = xxhash64(*keys)
        with temporary_copy(
            _classify_changed_keys(changes_df, existing_df, keys, resent_if_equal)
        ) as status_df:
            if not status_df.filter("resent").isEmpty():
                changed_filter = BloomFilter(
                    status_df.filter("NOT resent").select("key")
                )
                changes_df, status_df = changed_filter.caught(
                    changes_df, key_hash
                ), changed_filter.caught(status_df, col("key"))
            existing_filter = BloomFilter(status_df.filter("stored").select("key"))
            with (
                temporary_copy(
                    existing_filter.caught(changes_df, key_hash)
                ) as updates_df,
                temporary_copy(
                    existing_filter.caught(existing_df, key_hash)
                ) as candidates_df,
            ):
                entries_df = lookup_join(
                    candidates_df,
                    updates_df.select(*keys).distinct(),
                    keys,
                    "left_semi",
                    match_nulls=True,
                )
                yield existing_filter.missed(
                    changes_df, key_hash
                ), updates_df, resolve_current_rows(entries_df, pruned_version)

    def _folders(self, version: Version) -> Version:
        def overlaps(stats: FolderStats | None) -> bool:
            index = bisect_left(self._highs, stats.low) if stats else 0
            return index < len(self._lows) and (
                not stats or self._lows[index] <= stats.high
            )

        return version.only(
            [path for path in version.paths if overlaps(version.extents.get(path))]
        )

    def _matching(self, table: Table, version: Version, keys: DataFrame) -> DataFrame:
        return lookup_join(
            table.entries(version).filter(self._condition),
            keys,
            keys.columns,
            "left_semi",
            match_nulls=True,
        )


def _change(
    table: Table,
    keys_df: DataFrame,
    build_delta: Callable,
    keys: Sequence[str],
    notes: dict,
) -> Version:
    """Append the entries that `build_delta` computes from the existing rows matching `keys_df`."""
    if (base := table.latest()) is None:
        return table.publish(
            table.draft(build_delta(None), after=None, keys=keys), **notes
        )
    scope = KeyScope(keys_df)
    with scope.stored_rows(table, base) as before:
        _append_entries(table, base, build_delta(before), scope, keys, notes)
    return compact_small_writes(table)


def _append_entries(
    table: Table,
    base: Version,
    delta_df: DataFrame,
    scope: KeyScope,
    keys: Sequence[str],
    notes: dict,
) -> None:
    partition_by_range = scope.rows > MAX_UNPARTITIONED_ROWS
    table.publish(
        table.draft(
            delta_df,
            after=base,
            keep=base.paths,
            keys=keys,
            in_ranges=partition_by_range,
        ),
        **notes,
    )


def _key_types_match(
    existing_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> bool:
    return existing_df.select(*keys).dtypes == changes_df.select(*keys).dtypes


def _classify_changed_keys(
    changes_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return each incoming ``key`` hash, flagged as ``stored`` if it exists and ``resent`` if it is also unchanged."""

    def hash_rows(df: DataFrame, is_stored: bool) -> DataFrame:
        is_deleted = expr(f"{GONE} IS TRUE") if is_stored else lit(False)
        row_hash = (
            fingerprint([*keys, *compare_cols, is_deleted]) if compare_cols else lit(0)
        )
        return df.select(
            xxhash64(*keys).alias("key"),
            row_hash.alias("content"),
            lit(is_stored).alias("is_stored"),
        )

    status_df = (
        union_by_name([hash_rows(changes_df, False), hash_rows(existing_df, True)])
        .groupBy("key")
        .agg(
            expr("bool_or(is_stored) AS stored"),
            expr("bool_or(NOT is_stored) AS changed"),
            expr(
                "min(content) = max(content) AS alike"
                if compare_cols
                else "false AS alike"
            ),
        )
    )
    return status_df.filter("changed").selectExpr(
        "key", "stored", "stored AND alike AS resent"
    )


def _count_entries(version: Version, paths: Sequence[str]) -> float:
    """Count the entries in the given folders. A folder written without keys has no stats and counts as infinite."""
    return sum(
        version.extents[path].entries if path in version.extents else math.inf
        for path in paths
    )


def _compute_delta(
    before: DataFrame, after: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Return the delta entries that transform `before` into `after`. Deletes are detected only with a full join."""
    old_df = before.select(struct(*after.columns).alias("old"))
    new_df = after.select(struct(*after.columns).alias("new"))
    join_condition = " AND ".join(f"new.{key} <=> old.{key}" for key in keys)
    return (
        new_df.join(old_df, expr(join_condition), how)
        .filter("NOT (new <=> old)")
        .selectExpr(
            "inline(array(coalesce(new, old)))",
            f"old IS NOT NULL AS {HIDES}",
            f"new IS NULL AS {GONE}",
        )
    )
