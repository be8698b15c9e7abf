"""Table commits are atomic, and the cost of a merge scales with its batch size."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from chainmart.operators import merge as merging
from chainmart.operators.merge import merge, replace_key_groups
from chainmart.session import materialize, create_summary_df
from chainmart.sources import tables
from chainmart.sources.tables import Table
from tests.comparing import assert_same_rows
from tests.shuffles import measure_shuffle_bytes

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
KEYS = ["month", "key"]


@pytest.fixture
def rows(spark):
    return lambda *values: create_summary_df(
        spark, values, "month date, key string, amount bigint"
    ).coalesce(1)


def add_up(parts):
    return parts.groupBy(*KEYS).agg(F.sum("amount").alias("amount"))


def test_readers_see_only_published_versions(spark, rows, tmp_path):
    writer = Table(spark, tmp_path)
    reader = Table(spark, tmp_path)
    draft = writer.draft(rows((JANUARY, "a", 1)), after=None)
    with pytest.raises(FileNotFoundError):
        reader.read()

    writer.publish(draft, author="test")
    snapshot_df = reader.read()
    writer.draft(rows((JANUARY, "abandoned", 2)), after=draft)
    assert (reader.read().collect(), reader.notes()) == (
        [(JANUARY, "a", 1)],
        {"author": "test"},
    )

    writer.overwrite(rows((JANUARY, "b", 3)))
    assert reader.read().collect() == [(JANUARY, "b", 3)]
    assert snapshot_df.collect() == [(JANUARY, "a", 1)]
    assert len(reader.unused_paths()) == 2


def test_second_concurrent_commit_fails(spark, rows, tmp_path):
    first_writer = Table(spark, tmp_path)
    second_writer = Table(spark, tmp_path)
    stale_draft = second_writer.draft(rows((JANUARY, "late", 1)), after=None)
    first_writer.overwrite(rows((JANUARY, "early", 1)))
    with pytest.raises(FileExistsError):
        second_writer.publish(stale_draft)
    assert second_writer.read().collect() == [(JANUARY, "early", 1)]


def test_merge_does_not_overwrite_concurrent_write(spark, rows, tmp_path):
    table = Table(spark, tmp_path)
    table.overwrite(rows((JANUARY, "a", 1)))

    def combine_with_concurrent_write(parts):
        Table(spark, tmp_path).overwrite(rows((JANUARY, "a", 100)))
        return add_up(parts)

    with pytest.raises(FileExistsError):
        merge(table, rows((JANUARY, "a", 1)), KEYS, combine_with_concurrent_write)
    assert table.read().collect() == [(JANUARY, "a", 100)]


@pytest.mark.parametrize("partition_by", [[], ["month"]])
def test_merge_writes_only_changed_rows(spark, rows, tmp_path, partition_by):
    table = Table(spark, tmp_path / "write=odd name", partition_by)
    table.overwrite(rows((JANUARY, "a", 1), (FEBRUARY, "a", 2)))
    before = merge(table, rows((FEBRUARY, "b", 3), (None, None, 4)), KEYS, add_up)

    after = merge(
        table,
        rows((FEBRUARY, "a", 10), (FEBRUARY, "b", 0), (None, None, 20), (None, "", 30)),
        KEYS,
        add_up,
    )
    changed_rows = [(FEBRUARY, "a", 12), (None, None, 24), (None, "", 30)]
    expected = [(JANUARY, "a", 1), (FEBRUARY, "b", 3), *changed_rows]
    assert_same_rows(Table(spark, table.path).read().collect(), expected)
    assert after.paths[: len(before.paths)] == before.paths
    assert_same_rows(
        table.read(after.only(after.paths[len(before.paths) :])).collect(), changed_rows
    )

    assert merge(table, rows(), KEYS, add_up, batch_id=7).paths == after.paths
    assert table.unused_paths() == []
    compacted = Table(spark, table.path).compact()
    assert_same_rows(table.read().collect(), expected)
    assert (len(compacted.writes()), compacted.partition_by, table.notes()) == (
        1,
        partition_by,
        {"batch_id": 7},
    )
    assert table.entries(compacted).count() == len(expected)


def test_empty_appends_add_no_path(spark, rows, tmp_path):
    table = Table(spark, tmp_path)
    assert (table.append(rows(), batch_id=0).paths, table.read().collect()) == ([], [])
    non_empty_version = table.append(rows((JANUARY, "a", 1)), batch_id=1)
    assert (table.append(rows(), batch_id=2).paths, table.notes()) == (
        non_empty_version.paths,
        {"batch_id": 2},
    )


def test_replace_key_groups_deletes_rows_without_replacement(spark, rows, tmp_path):
    table = Table(spark, tmp_path)
    keys = ["key", "month"]
    base_version = table.overwrite(
        rows(
            (JANUARY, "a", 1), (FEBRUARY, "a", 2), (JANUARY, "b", 3), (JANUARY, "c", 4)
        ),
        keys,
    )
    replace_key_groups(
        table,
        create_summary_df(spark, [["a"], ["b"]], "key string"),
        rows((JANUARY, "a", 9)),
        keys,
    )
    assert_same_rows(table.read().collect(), [(JANUARY, "a", 9), (JANUARY, "c", 4)])
    assert_same_rows(
        table.read(table.compact(keep=base_version.paths)).collect(),
        [(JANUARY, "a", 9), (JANUARY, "c", 4)],
    )


def test_small_writes_are_compacted_and_writer_deletes_only_its_own_files(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "RETENTION_SECONDS", 0)
    monkeypatch.setattr(merging, "WRITES_PER_FOLD", 3)
    monkeypatch.setattr(merging, "MAX_PUSHED_VALUES", 2)
    monkeypatch.setattr(merging, "MAX_ENTRIES_PER_ROW", 3)
    rng = random.Random(1)
    key_values = [None, "", "it's", "é", "😀", "￮", *"abcdefgh"]
    expected = Counter(key_values)
    base_version = Table(spark, tmp_path).overwrite(
        rows(*[(None, key, 1) for key in key_values]), KEYS[::-1]
    )

    table = Table(spark, tmp_path)
    base_path_retained = []
    for batch_size in (2, 3, 2, 5, 9, 9):
        batch = rng.sample(key_values, batch_size)
        expected.update(batch)
        version = merge(
            table, rows(*[(None, key, 1) for key in batch]), KEYS[::-1], add_up
        )
        base_path_retained.append(base_version.paths[0] in version.paths)
        assert len(version.writes()) <= 3
    assert_same_rows(table.read().drop("month").collect(), expected.items())
    assert all(base_path_retained[:3]) and not base_path_retained[-1]
    assert table.unused_paths() == [
        f"{tmp_path}/{write}" for write in base_version.writes()
    ]


def test_merge_handles_boundary_date_partitions(spark, rows, tmp_path):
    table = Table(spark, tmp_path, ["month"])
    months = [date.min, date(1582, 10, 1), date(9999, 12, 1)]
    for _ in range(2):
        merge(table, rows(*[(month, "a", 1) for month in months]), KEYS, add_up)
    assert_same_rows(table.read().collect(), [(month, "a", 2) for month in months])


def test_dated_table_uses_hidden_month_partitioning(spark, rows, tmp_path):
    input_rows = [
        (day, "a", 1) for day in (None, date.min, date(2025, 1, 31), date(2025, 2, 14))
    ]
    Table(spark, tmp_path, dated_by="month").overwrite(rows(*input_rows))
    reader = Table(spark, tmp_path)
    reader.compact()
    assert_same_rows(reader.read().collect(), input_rows)
    assert reader.read(since=date(2025, 2, 20)).collect() == input_rows[-1:]


def test_large_dated_table_is_partitioned_by_month_without_shuffle(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_GATHERED_BYTES", 0)
    input_rows = [
        (day, "a", 1) for day in (date(2025, 2, 14), None, date.min, date(2025, 1, 31))
    ]
    table = Table(spark, tmp_path, dated_by="month")
    source_df = materialize(rows(*input_rows))
    assert measure_shuffle_bytes(spark, lambda: table.overwrite(source_df)) == 0
    assert_same_rows(table.read().collect(), input_rows)
    assert table.read(since=date(2025, 2, 20)).collect() == input_rows[:1]
