"""Tests for the learned blocklist, using held-out documents and text containing a made-up slur."""

import os
import random

import numpy as np

from chainmart.llm.blocklist import Blocklist
from chainmart.llm.corpus import read_table
from chainmart.llm.quality_classifier import drop_low_quality
from chainmart.session import create_summary_df
from tests.llm.samples import generate_prose, table, with_conflicting_columns, words

LABELS_SCHEMA = "doc_id long, toxic int"


def test_flags_toxic_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    blocklist = Blocklist.learn(docs, labels.filter("pmod(hash(doc_id), 4) > 0"))
    held_out_df = docs.join(labels.filter("pmod(hash(doc_id), 4) = 0"), "doc_id")
    rows = held_out_df.select("toxic", blocklist.objection().alias("found")).collect()
    assert np.mean([row.found for row in rows if row.toxic]) > 0.9
    assert np.mean([row.found for row in rows if not row.toxic]) < 0.005


def test_does_not_flag_incidental_mentions():
    blocklist = Blocklist(frozenset([b"xqzz"]))
    texts = [
        b"XQZZ, you xqzz!",
        b"Never say xqzz.",
        b"xqzz xqzz" + b" word" * 1000,
        b"xqzzy xqzzy",
        b"",
    ]
    assert list(map(blocklist.objects_to, texts)) == [True, False, False, False, False]


def test_handles_nulls_duplicates_and_inconsistent_labels(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_prose(rng, 100) + " You xqzz." * 2 * (doc_id < 8), "x")
        for doc_id in range(80)
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, *[rows[0]] * 5, (None, rows[1][1], None), (80, None, "x")])
    )
    label_rows = [(doc_id, int(doc_id < 8)) for doc_id in range(81) if doc_id != 7]
    labels = create_summary_df(
        spark, [*label_rows, (0, 0), (7, None), (None, 1), (999, 1)], LABELS_SCHEMA
    )
    blocklist = Blocklist.learn(docs, labels)
    assert blocklist.words == {b"you", b"xqzz"}
    assert sorted(
        row.doc_id for row in drop_low_quality(docs, blocklist=blocklist).collect()
    ) == list(range(8, 80))
    assert (
        Blocklist.learn(docs, labels.filter("toxic = 1"))
        == Blocklist.learn(docs.limit(0), labels)
        == Blocklist()
    )


def test_small_training_set_covers_every_language(spark, sample_dir):
    blocklist = Blocklist.learn(
        read_table(spark, sample_dir, "documents"),
        read_table(spark, sample_dir, "labels"),
    )
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    unseen_df = read_table(spark, data_dir, "documents").join(
        read_table(spark, sample_dir, "documents"), "text", "anti"
    )
    high_quality_df = unseen_df.join(
        read_table(spark, data_dir, "labels").filter("quality = 1"), "doc_id"
    )
    rows = high_quality_df.select(
        "lang", "toxic", blocklist.objection().alias("found")
    ).collect()
    for lang in ("en", "de", "fr", "es"):
        assert (
            np.mean([row.found for row in rows if row.toxic and row.lang == lang])
            > 0.85
        )
    assert (
        np.mean([row.found for row in rows if not row.toxic and row.lang != "en"])
        < 0.005
    )


def test_flags_unseen_word_forms_and_toxic_passages_in_long_texts(spark):
    rng = random.Random(2)

    def generate_toxic_text() -> str:
        return " ".join(f"xqézz{suffix}" for suffix in words(rng, 4))

    rows = [
        (
            doc_id,
            f"{generate_prose(rng, 100)} {generate_toxic_text() * (doc_id < 12)}",
            "x",
        )
        for doc_id in range(120)
    ]
    labels = create_summary_df(
        spark, [(doc_id, int(doc_id < 12)) for doc_id in range(120)], LABELS_SCHEMA
    )
    blocklist = Blocklist.learn(table(spark, rows), labels)
    long_text = generate_prose(rng, 20_000)
    for offset in (0, 790, 50_000, len(long_text)):
        assert blocklist.objects_to(
            f"{long_text[:offset]} {generate_toxic_text().upper()} {long_text[offset:]}".encode()
        )
    assert not any(
        map(
            blocklist.objects_to,
            [long_text.encode(), "Never say xqézzba.".encode(), b"", b"\xff\xc3"],
        )
    )
