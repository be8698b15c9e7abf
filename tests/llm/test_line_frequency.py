"""Tests for boilerplate line removal and the base text metrics."""

import random

from chainmart.llm.line_frequency import LineThresholds, measure, strip_frequent_lines
from chainmart.llm.queries import line_rule_verdicts
from chainmart.llm.statements import BASE_METRICS_SQL
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    assert_leading_columns_match_sql,
    create_documents_df,
    table,
    with_conflicting_columns,
    words,
)


def test_metrics_match_hand_computed_values():
    assert measure(b"")[:5] == (0, 0, 0, 0, 0)
    assert measure("é 😀 #|\x0b<b>".encode())[:5] == (3, 8, 4, 0, 0)
    assert measure(b"a b c\n\n \na b c\n \na b c \nA b c")[:5] == (12, 12, 0, 1, 9)
    assert measure(b"x x x x y")[:5] == (5, 5, 0, 0, 4)


def test_strips_frequent_lines_per_host_and_rejects_depleted_documents(spark):
    rng = random.Random(1)
    bodies = [
        " ".join(words(rng, count))
        for count in (60, 60, 60, 60, 40, 39, 200_000, 60, 60)
    ]
    notice = " ".join(words(rng, 40))
    rows = [
        (0, f"Page 1 of 9\n{bodies[0]}\n\npage 2  OF 7", "shop"),
        (1, f"{bodies[1]}\nPage 3 of 4", "shop"),
        (2, f"Page 5 of 5\n{bodies[2]}", "shop"),
        (3, f"Page 1 of 9\n{bodies[3]}", "blog"),
        (4, f"{bodies[4]}\n{notice}", None),
        (5, f"{bodies[5]}\n{notice}", None),
        (6, f"{bodies[6]}\n{notice}", None),
        *[(7, bodies[7], "blog")] * 3,
        (None, f"{bodies[8]}\nPage 1 of 1", "shop"),
        (8, None, None),
        (9, "Page 8 of 8", "shop"),
    ]
    result_df = strip_frequent_lines(
        with_conflicting_columns(table(spark, rows)),
        limits=LineThresholds(min_documents=2),
    )
    actual_df = result_df.select(
        "doc_id", "kept", "depleted", "n_removed_lines", "n_removed_words", "text"
    )
    assert_same_rows(
        actual_df.collect(),
        [
            (0, True, False, 2, 8, f"{bodies[0]}\n"),
            (1, True, False, 1, 4, bodies[1]),
            (2, True, False, 1, 4, bodies[2]),
            (3, True, False, 0, 0, rows[3][1]),
            (4, True, False, 1, 40, bodies[4]),
            (5, False, True, 1, 40, bodies[5]),
            (6, True, False, 1, 40, bodies[6]),
            *[(7, True, False, 0, 0, bodies[7])] * 3,
            (None, True, False, 1, 4, bodies[8]),
            (8, False, False, 0, 0, ""),
            (9, False, True, 1, 4, ""),
        ],
    )


def test_frequency_threshold_scales_with_host_size_up_to_cap(spark):
    hosts = {"small": (4, 3), "middle": (8, 4), "large": (20, 6)}
    rows = [
        (host, "menu" if i < n_with_menu else "")
        for host, (size, n_with_menu) in hosts.items()
        for i in range(size)
    ]
    docs = create_documents_df(
        spark, [text for _, text in rows], [host for host, _ in rows]
    )
    result_df = strip_frequent_lines(
        docs,
        limits=LineThresholds(max_documents=5, min_documents=2, max_host_percent=50),
    )
    assert {
        rows[row.doc_id][0] for row in result_df.collect() if row.n_removed_lines
    } == {"small", "large"}


def test_empty_table(spark):
    assert strip_frequent_lines(create_documents_df(spark, [])).collect() == []


def test_sample_documents(spark, sample_dir):
    assert_leading_columns_match_sql(
        line_rule_verdicts(spark, sample_dir), BASE_METRICS_SQL, sample_dir
    )
