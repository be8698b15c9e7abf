"""Tests that compare the operators with brute-force implementations on small random inputs with key skew."""

import itertools
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chainmart.operators.dedupe import keep_latest_version
from chainmart.operators.graphs import connected_components, find_roots
from chainmart.operators.lookup import lookup_join
from chainmart.operators.ranking import with_ranks
from chainmart.operators.sequences import with_adjacent_rows
from chainmart.operators.similarity import find_single_edit_pairs
from chainmart.operators.timeline import (
    as_of_join,
    explode_date_range,
    periods_to_changes,
)
from chainmart.session import create_summary_df
from tests.comparing import assert_same_rows


def day(offset: int | None) -> date | None:
    return None if offset is None else date(2025, 1, 1) + timedelta(days=offset)


def test_keep_latest_version_orders_by_string_or_date_and_breaks_ties_on_all_columns(
    spark,
):
    rows = [
        ("a", "2024-12-31", "old"),
        ("a", "01/15/2025", "new"),
        ("a", None, "undated"),
        (None, "2025-01-01", None),
        (None, "2025-01-01", ""),
        (None, "2025-01-01", ""),
    ]
    raw_df = create_summary_df(spark, rows, "id string, dated string, note string")
    assert_same_rows(
        keep_latest_version(raw_df, ["id"], "dated").collect(), [rows[0], rows[4]]
    )
    assert_same_rows(
        keep_latest_version(raw_df, ["id"], "dated", as_date=True).collect(),
        [rows[1], rows[4]],
    )


@pytest.mark.parametrize(
    ("how", "match_nulls", "expected"),
    [
        ("left", False, [("a", 1), ("", 2), ("b", None), (None, None)]),
        ("left", True, [("a", 1), ("", 2), ("b", None), (None, 3)]),
        ("inner", False, [("a", 1), ("", 2)]),
        ("left_anti", False, [("b",), (None,)]),
        ("left_anti", True, [("b",)]),
    ],
)
def test_lookup_join_distinguishes_null_from_empty_string(
    spark, how, match_nulls, expected
):
    df = create_summary_df(spark, [["a"], [""], ["b"], [None]], "key string")
    lookup_df = create_summary_df(
        spark, [("a", 1), ("", 2), (None, 3)], "key string, value int"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how, match_nulls=match_nulls).collect(),
        expected,
    )


def test_ranks_are_global_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, Decimal(0), Decimal(rng.randint(-40, 40))]),
            rng.choice([None, Decimal(rng.randint(0, 90)).scaleb(-6)]),
        )
        for _ in range(300)
    ]

    def compute_rank(row, index):
        if row[index] is not None:
            return 1 + sum(
                other[index] > row[index] for other in rows if other[index] is not None
            )

    df = create_summary_df(spark, rows, "coarse decimal(38,4), fine decimal(38,6)")
    ranked_df = with_ranks(df, {"by_coarse": "coarse", "by_fine": "fine"})
    assert_same_rows(
        ranked_df.collect(),
        [(*row, compute_rank(row, 0), compute_rank(row, 1)) for row in rows],
    )


def test_adjacent_rows_span_bucket_boundaries(spark):
    rng = random.Random(0)
    row_counts = {"hot": 120, None: 25, "a": 2, "b": 1}
    times_by_key = {
        key: sorted(rng.sample(range(200), count)) for key, count in row_counts.items()
    }
    df = create_summary_df(
        spark,
        [(key, time) for key in times_by_key for time in times_by_key[key]],
        "key string, time int",
    )
    result_df = with_adjacent_rows(df, ["key"], ["time"], expr("time div 7"), ["time"])
    expected = [
        (key, time, position, previous_time, next_time)
        for key, times in times_by_key.items()
        for position, (previous_time, time, next_time) in enumerate(
            zip([None, *times], times, [*times[1:], None]), start=1
        )
    ]
    assert_same_rows(
        result_df.select(
            "key", "time", "position", "previous.time", "next.time"
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("chain", [1, 16, 17, 70])
def test_find_roots_returns_roots_depths_and_subtree_sums(spark, chain):
    rng = random.Random(chain)
    parents = {node: node - 1 if node else None for node in range(chain)}
    parents |= {100: 100, 101: 102, 102: 103, 103: 101, 104: 101, 105: 999}
    for node in range(200, 260):
        parents[node] = rng.choice([0, None, 104, node - 1 if node > 200 else 0])

    def get_root_path(node):
        path = [node]
        while parents.get(path[-1]) is not None:
            if parents[path[-1]] in path:
                return []
            path.append(parents[path[-1]])
        return path

    expected = [
        (
            (
                node,
                get_root_path(node)[-1],
                len(get_root_path(node)) - 1,
                sum(other for other in parents if node in get_root_path(other)),
            )
            if get_root_path(node)
            else (node, None, None, None)
        )
        for node in parents
    ]
    hierarchy_df = create_summary_df(
        spark,
        [(*edge, edge[0]) for edge in parents.items()],
        "node int, parent int, size bigint",
    )
    assert_same_rows(find_roots(hierarchy_df, subtree_sum="size").collect(), expected)


def test_connected_components_on_shuffled_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, node) for node in range(100, 150)],
        (300, 300),
        (None, 301),
    ]
    edges += [(rng.randint(400, 460), rng.randint(400, 460)) for _ in range(40)]

    component_ids = {node: node for edge in edges if None not in edge for node in edge}
    for _ in component_ids:
        for a, b in filter(lambda edge: None not in edge, edges):
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )

    components_df = connected_components(
        create_summary_df(spark, edges * 2, "a int, b int")
    )
    assert_same_rows(
        components_df.collect(),
        [pair for pair in component_ids.items() if pair[0] != pair[1]],
    )


def test_finds_pairs_with_edit_distance_one(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product("ab😀", repeat=length)
    ]
    words += ["x" * 400 + suffix for suffix in ("", "a", "ab", "ba")]
    rows = [("one", word) for word in words] + [
        ("two", word) for word in ("ab", "abb", "ba")
    ]

    def is_single_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted([a, b], key=len)
        return any(
            longer[:index] + longer[index + 1 :] == shorter
            for index in range(len(longer))
        )

    pairs = find_single_edit_pairs(
        create_summary_df(spark, rows, "kind string, word string"), "kind", "word"
    ).collect()
    expected = [
        (group_a, *sorted([a, b]))
        for (group_a, a), (group_b, b) in itertools.combinations(rows, 2)
        if group_a == group_b and is_single_edit(a, b)
    ]
    assert_same_rows([(group, *sorted(pair)) for group, *pair in pairs], expected)


def test_explode_date_range_handles_maximum_single_day_and_null_ranges(spark):
    ranges_df = create_summary_df(
        spark,
        [(date.min, date.max), (day(0), day(0)), (None, None)],
        "first date, last date",
    )
    stats_df = (
        explode_date_range(ranges_df, "first", "last", "day")
        .groupBy("first")
        .agg(F.count("*"), F.min("day"), F.max("day"))
    )
    max_range_stats = (date.min, date.max.toordinal(), date.min, date.max)
    assert_same_rows(
        stats_df.collect(),
        [max_range_stats, (day(0), 1, day(0), day(0)), (None, 1, None, None)],
    )


def test_overlapping_periods_resolve_to_latest_start(spark):
    rng = random.Random(0)
    keys = ["hot", "hot", "hot", "a", "b", "c", None]
    periods = [
        ("a", None, day(50), "x"),
        ("b", day(45), None, "x"),
        ("c", day(50), date.max, "x"),
    ]
    for _ in range(50):
        start = rng.randint(0, 50)
        end = start + rng.randint(-2, 12)
        periods.append(
            (rng.choice(keys), day(start), day(end), rng.choice([None, *"xyz"]))
        )
    query_rows = [
        (key, day(offset))
        for key in {*keys, "unknown"}
        for offset in [None, *range(-1, 66)]
    ]

    def get_value_as_of(key, as_of_date):
        active_periods = [
            (start, value or "")
            for period_key, start, end, value in periods
            if key
            and as_of_date
            and start
            and period_key == key
            and start <= as_of_date <= (end or date.max)
        ]
        return max(active_periods)[1] or None if active_periods else None

    periods_df = create_summary_df(
        spark, periods, "key string, start date, end date, value string"
    )
    changes_df = periods_to_changes(
        periods_df, "key", "start", "end", "value", day="day"
    )
    result_df = as_of_join(
        create_summary_df(spark, query_rows, "key string, day date"),
        changes_df,
        ["key"],
        "day",
    )
    assert_same_rows(
        result_df.collect(), [(*row, get_value_as_of(*row)) for row in query_rows]
    )
