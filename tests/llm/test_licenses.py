"""Tests for license detection on synthetic documents, with banded alignment checked against full Smith-Waterman."""

import random
import textwrap

import numpy as np
import pytest

from chainmart.llm.corpus import read_table
from chainmart.llm.license_templates import TEMPLATES
from chainmart.llm.licenses import LicenseIndex, align, find_licenses, winnow
from chainmart.llm.queries import license_matches
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    collect_by_id,
    create_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)

INDEX = LicenseIndex()


def test_distinguishes_each_template_from_similar_licenses_in_code_comment():
    prefix = "Größe 😀\n/* "
    for name, text in TEMPLATES:
        comment = "\n * ".join(
            textwrap.wrap(" ".join(text.split()).upper(), 60)
        ).rstrip("./")
        matches = INDEX.scan(f"{prefix}{comment} */ int x;".encode())
        assert matches == [(name, 1.0, len(prefix), len(prefix) + len(comment))]


def test_coverage_is_fraction_of_template_words_matched():
    original = [f"w{i}" for i in range(200)]
    index = LicenseIndex([("Made-Up", " ".join(original))])
    edited = (
        original[20:80]
        + ["inserted"] * 30
        + original[80:120]
        + ["changed"] * 5
        + original[125:]
    )
    assert index.scan(" ".join(edited).encode()) == [
        ("Made-Up", 175 / 200, 0, len(" ".join(edited)))
    ]
    assert index.scan(" ".join(original[:90]).encode()) == []


@pytest.mark.parametrize(
    "name", ["MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Unlicense"]
)
def test_license_without_liability_clause_has_partial_coverage(name):
    full_text = max((text for spdx, text in TEMPLATES if spdx == name), key=len)
    [(detected_name, coverage, _, _)] = INDEX.scan(
        full_text.partition("IN NO EVENT")[0].encode()
    )
    assert detected_name == name and 0.4 < coverage < 0.8


def test_detects_excerpt_of_long_license():
    section = (
        "This License does not grant permission to use the trade names, trademarks, service marks, or product names of "
        "the Licensor, except as required for reasonable and customary use in describing the origin of the Work"
    )
    [(name, coverage, start, end)] = INDEX.scan(section.encode())
    assert (name, start, end) == ("Apache-2.0", 0, len(section)) and coverage < 0.05


def test_each_occurrence_is_reported():
    matches = INDEX.scan(b"All rights reserved. " * 30 + b"Licensed under CC BY-XX 4.0")
    assert [match[2] for match in matches] == list(range(0, 21 * 30, 21))


def test_every_window_has_a_fingerprint():
    hashes = np.random.default_rng(1).integers(0, 9, 500).astype(np.uint64)
    expected = {
        max(range(start, start + 4), key=lambda pos: (-int(hashes[pos]), pos))
        for start in range(497)
    }
    assert set(winnow(hashes, 4)) == expected


def test_wide_band_alignment_matches_unbanded_score():
    rng = random.Random(2)
    for _ in range(200):
        template, words = (
            rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 15)) for _ in range(2)
        )
        scores = np.zeros((len(template) + 1, len(words) + 1), int)
        for i, j in np.ndindex(len(template), len(words)):
            diagonal_score = scores[i, j] + (2 if template[i] == words[j] else -2)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
        assert align(template, words, -15, 15).score == scores.max()


def test_rejects_templates_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="3 words"):
        LicenseIndex([("MIT", "MIT License")])


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License"
    long_text = generate_prose(random.Random(3), 200_000)
    rows = [
        (1, notice, None),
        (1, notice, None),
        (None, "", "x"),
        (2, None, "x"),
        (3, f"{long_text} {notice}", "x"),
    ]
    matches_df = find_licenses(with_conflicting_columns(table(spark, rows))).selectExpr(
        "doc_id", "inline_outer(matches)"
    )
    assert_same_rows(
        matches_df.collect(),
        [
            *[(1, "MIT", 1.0, 0, 30)] * 2,
            (None,) * 5,
            (2, *[None] * 4),
            (3, "MIT", 1.0, len(long_text) + 1, len(long_text) + 31),
        ],
    )
    assert find_licenses(create_documents_df(spark, [])).collect() == []


def test_sample_documents(spark, sample_dir):
    license_by_keyword = {
        "Apache": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU": "GPL-3.0-only",
        "rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    results_by_id = collect_by_id(license_matches(spark, sample_dir))
    for doc in read_table(spark, sample_dir, "documents").collect():
        assert results_by_id[doc.doc_id].licenses == [
            name for keyword, name in license_by_keyword.items() if keyword in doc.text
        ]
