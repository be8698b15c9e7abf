"""Tests for the label model against known labeller accuracies, and for the classifier against held-out labels."""

import random
import tracemalloc

import numpy as np
import pytest

from chainmart.llm.corpus import take_bounded_sample, read_table
from chainmart.llm.labellers import ABSTAIN, GOOD, JUNK, LabelModel
from chainmart.llm.quality_classifier import (
    QualityClassifier,
    drop_low_quality,
    extract_features,
    score_quality,
)
from chainmart.llm.queries import quality_scores
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    create_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    coverage = np.array([0.5, 0.9, 0.7, 1.0, 0.8])
    is_good = rng.random((50_000, 1)) < 0.7
    predicted_good = is_good == (rng.random((len(is_good), 5)) < accuracies)
    votes = np.where(
        rng.random(predicted_good.shape) < coverage,
        np.where(predicted_good, GOOD, JUNK),
        ABSTAIN,
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.prior[1] == pytest.approx(0.7, abs=0.02)
    majority_vote_accuracy = ((votes.mean(axis=1) >= ABSTAIN) == is_good[:, 0]).mean()
    assert (
        (model.posterior(votes) > 0.5) == is_good[:, 0]
    ).mean() > majority_vote_accuracy + 0.03


def test_scores_agree_with_held_out_labels(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels").withColumnRenamed(
        "toxic", "marked"
    )
    rows = quality_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert np.mean([row.score >= 0.5 for row in rows if row.quality == 1]) > 0.98
    assert np.mean([row.score >= 0.5 for row in rows if row.quality == 0]) < 0.05
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.marked])
        > 0.98
    )
    assert all(row.kept == (row.score >= 0.5 and not row.toxic) for row in rows)
    assert any(row.toxic for row in rows)


def test_retains_all_documents_in_clean_corpus(spark):
    rng = random.Random(2)
    docs = create_documents_df(
        spark, [generate_prose(rng, rng.randint(30, 600)) for _ in range(300)]
    )
    assert drop_low_quality(docs).count() == 300


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    good_text = generate_prose(rng, 200)
    long_text = generate_prose(rng, 150_000)
    good_rows = [
        (1, good_text, None),
        (1, good_text, None),
        (None, good_text, "x"),
        (2, long_text, "x"),
    ]
    junk_rows = [
        (3, None, "x"),
        (4, "", "x"),
        (5, " \n", "x"),
        (6, "BUY!!! NOW!!! " * 80, "x"),
        (7, "$$$ ### " * 50, "x"),
    ]
    docs = with_conflicting_columns(table(spark, good_rows + junk_rows))
    classifier = QualityClassifier.train(docs)
    filtered_df = drop_low_quality(docs, classifier)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "source").collect(), good_rows
    )
    assert {
        row.doc_id
        for row in score_quality(docs, classifier).collect()
        if row.score == 0
    } == {3, 4, 5}


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = create_documents_df(spark, map(str, range(100)))
    assert_same_rows(
        take_bounded_sample(docs, 10).collect(),
        take_bounded_sample(docs.repartition(5), 10).collect(),
    )
    assert take_bounded_sample(docs, 10).count() == 10
    assert (
        take_bounded_sample(
            table(spark, [(None, str(i), "x") for i in range(100)]), 10
        ).count()
        == 10
    )


def test_training_peak_memory_is_under_twice_the_sample_size(spark):
    # The synthetic texts are sequences of distinct numbers, which populate many feature hash buckets.
    text_expr = (
        "array_join(transform(sequence(1, 1500), nth -> hash(id, nth)), ' ') AS text"
    )
    docs = spark.range(1500).selectExpr("id AS doc_id", text_expr)
    sample_bytes = docs.count() * sum(
        array.nbytes for array in extract_features(docs.first().text.encode())
    )
    tracemalloc.start()
    try:
        QualityClassifier.train(docs)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2 * sample_bytes
