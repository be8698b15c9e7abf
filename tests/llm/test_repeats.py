"""Tests for BWT merging against sorted suffixes, and for repeated passage removal against brute-force window counts."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import pytest

from chainmart.llm import bwt
from chainmart.llm.corpus import read_table
from chainmart.llm.queries import repeated_passages
from chainmart.llm.repeats import remove_repeats
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    create_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows, min_length: int) -> list[tuple]:
    """Return the ID, size in bytes, number of removed spans and remaining bytes for each row."""
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        hash(text[start : start + min_length])
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if window_counts[hash(text[start : start + min_length])] > 1:
                removal_mask[start : start + min_length] = b"\1" * min_length
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                row[0],
                len(text),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                remaining,
            )
        )
    return results


def assert_matches_brute_force(spark, rows, min_length: int, **options) -> None:
    result = remove_repeats(
        with_conflicting_columns(table(spark, rows)), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.remaining))
        for row in result
    ]
    assert_same_rows(actual, brute_force_remove_repeats(rows, min_length))


@pytest.mark.parametrize("depth", [1, 2, 7, 12])
def test_bwt_merge_returns_suffix_order_and_common_prefix_lengths(depth):
    rng = random.Random(depth)
    for _ in range(50):
        shards = [
            [bytes(rng.choices(b"\0aaa\xff", k=rng.randrange(30))) for _ in range(3)]
            for _ in range(3)
        ]
        transforms = [bwt.transform(shard) for shard in shards]
        suffixes = []
        for shard, transform in zip(shards, transforms):
            shard_suffixes = [
                string[pos:] for string in shard for pos in range(len(string) + 1)
            ]
            assert [shard_suffixes[pos] for pos in transform.positions] == sorted(
                shard_suffixes
            )
            suffixes += sorted(shard_suffixes)

        interleave, lcp = bwt.merge_transforms(
            [transform.preceding for transform in transforms], depth
        )
        merged = [suffixes[row][:depth] for row in interleave]
        assert merged == sorted(merged)
        for prev_suffix, suffix, reported_lcp in zip(merged, merged[1:], lcp[1:]):
            exact_lcp = len(commonprefix([prev_suffix, suffix]))
            assert (
                reported_lcp == exact_lcp
                if exact_lcp in (0, depth)
                else exact_lcp <= 2 * reported_lcp <= 2 * exact_lcp
            )


def test_handles_length_threshold_overlaps_boundaries_and_edge_case_rows(spark):
    rng = random.Random(1)
    at_threshold, too_short, split_text = (
        "".join(rng.choices("abcdef", k=size)) for size in (400, 399, 500)
    )
    repeated_text = generate_prose(rng, 100)
    long_text = generate_prose(rng, 40_000)
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        split_text[:250],
        split_text[250:],
        split_text,
        f"é{too_short[::-1]}",
        f"©{too_short[::-1]}",
        "z" * 400,
        "y" * 401,
        "ab" * 100_000,
        f"{repeated_text}|{repeated_text}",
        "\0" * 500,
        long_text,
        long_text[65_000:66_000],
        long_text[-400:],
        None,
        "",
    ]
    rows = [(doc_id, text, "x") for doc_id, text in enumerate(texts)]
    rows += [(50, generate_prose(rng, 90), None)] * 2 + [
        (50, generate_prose(rng, 90), "x"),
        (None, at_threshold + at_threshold, "x"),
    ]
    assert_matches_brute_force(spark, rows, 400)


def test_splitting_skewed_anchors_does_not_change_result(spark):
    rng = random.Random(2)
    passage = generate_prose(rng, 12)
    padding = ["".join(rng.choices(alphabet, k=30)) for alphabet in ("ab", "abc") * 200]
    rows = [(i, padding[2 * i] + passage + padding[2 * i + 1], "x") for i in range(200)]
    assert_matches_brute_force(spark, rows, 48, pieces_per_anchor=4)


def test_empty_table(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_sample_documents(spark, tiny_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            n_spans,
            sha256(remaining).hexdigest(),
            n_spans > 0,
            remaining.decode(errors="replace"),
        )
        for doc_id, size, n_spans, remaining in brute_force_remove_repeats(
            read_table(spark, tiny_dir, "documents").collect(), 400
        )
    ]
    assert_same_rows(repeated_passages(spark, tiny_dir).collect(), expected)
