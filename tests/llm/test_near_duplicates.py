"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from chainmart.llm import near_duplicates
from chainmart.llm.components import find_connected_components
from chainmart.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from chainmart.llm.queries import near_duplicate_groups
from chainmart.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from chainmart.session import create_summary_df
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    assert_leading_columns_match_sql,
    create_documents_df,
    table,
    with_conflicting_columns,
    words,
)


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_duplicate_groups(texts) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
        for tokens in tokenized
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in reference_connected_components(
            range(len(shingles)), edges
        ).items()
    ]


def test_handles_transitive_matches_threshold_ties_and_edge_case_texts(spark):
    rng = random.Random(1)
    chain_words = words(rng, 400)
    tie_words = words(rng, 45)
    long_doc_words = words(rng, 60_000)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(tie_words[:44]),
        " ".join(tie_words[:34]),
        " ".join(tie_words[12:]),
        " ".join(long_doc_words),
        "\n".join(long_doc_words[3000:]),
    ]
    texts += [
        None,
        None,
        "",
        " \t",
        "One two",
        "one\tTWO ",
        "one two three",
        "Ä",
        "ä",
        "a b",
        "a b",
    ]
    texts += ["x " * 50, "x " * 5]
    rng.shuffle(texts)
    assert_same_rows(
        find_near_duplicates(
            with_conflicting_columns(create_documents_df(spark, texts))
        ).collect(),
        brute_force_duplicate_groups(texts),
    )


def test_finds_pairs_in_skewed_buckets_when_pivot_is_not_a_near_duplicate(spark):
    rng = random.Random(2)
    passage = words(rng, 104)
    # The passage-only document is the pivot of nearly every bucket, so pairs that share little else need a pairwise search.
    texts = [" ".join(passage[:74])] + [
        " ".join(passage + words(rng, rng.randint(12, 60))) for _ in range(150)
    ]
    texts += [
        " ".join(word if rng.random() > 0.02 else "edit" for word in passage[::-1])
        for _ in range(150)
    ]
    groups_df = find_near_duplicates(
        create_documents_df(spark, texts), MinHash(tile_shingles=3000)
    )
    assert_same_rows(groups_df.collect(), brute_force_duplicate_groups(texts))


def test_templated_pages_skip_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(5)
    assign_tiles = near_duplicates._deal_to_tiles
    tiled_rows = []
    template = words(rng, 124)
    texts = [
        " ".join(template + [f"{page}.{i}" for i in range(40 - page // 12)])
        for page in range(312)
    ]
    monkeypatch.setattr(
        near_duplicates,
        "_deal_to_tiles",
        lambda *args: tiled_rows.extend(args[0].collect()) or assign_tiles(*args),
    )
    assert_same_rows(
        find_near_duplicates(create_documents_df(spark, texts)).collect(),
        brute_force_duplicate_groups(texts),
    )
    assert tiled_rows == []


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "A B", None),
        (2, "c d", "x"),
        (3, "c d", "x"),
    ]
    rows += [(None, "a b", "x"), (4, None, None)]
    docs = with_conflicting_columns(table(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [(1, "a b"), (None, "a b"), (4, None)],
    )


def test_exact_duplicates_are_collapsed_before_comparison(spark, monkeypatch):
    text = " ".join(words(random.Random(6), 60))
    link_to_pivots = near_duplicates._links_to_pivots
    input_counts = []

    def record_input_count(candidates, shingle_sets, minhash):
        input_counts.append(shingle_sets.count())
        return link_to_pivots(candidates, shingle_sets, minhash)

    monkeypatch.setattr(near_duplicates, "_links_to_pivots", record_input_count)
    groups_df = find_near_duplicates(
        table(spark, [(1, text, "x"), (2, f"{text} more", "x")] * 3000)
    )
    assert_same_rows(
        groups_df.groupBy("doc_id", "component_id").count().collect(),
        [(1, 1, 3000), (2, 1, 3000)],
    )
    assert input_counts == [2]


def test_pairs_at_similarity_threshold_share_an_lsh_key():
    minhash = MinHash()
    rng = random.Random(3)
    agreement = []
    for _ in range(2000):
        tokens = words(rng, 44)
        full_hashes, prefix_hashes = (
            minhash.sketch(" ".join(variant).encode())[2]
            for variant in (tokens, tokens[:34])
        )
        agreement.append((full_hashes == prefix_hashes).reshape(2, minhash.halves))
    assert np.mean(agreement) == pytest.approx(0.75**2, abs=0.01)
    assert np.any(agreement, axis=2).all(axis=1).mean() >= 0.999


def test_finds_connected_components_across_multiple_tasks(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(200)]
    expected = [
        pair
        for pair in reference_connected_components(range(-150, 150), edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(
        find_connected_components(
            create_summary_df(spark, edges, "a long, b long"), links_per_task=70
        ).collect(),
        expected,
    )


def test_sample_documents(spark, sample_dir):
    assert_leading_columns_match_sql(
        near_duplicate_groups(spark, sample_dir), NEAR_DUPLICATE_GROUPS_SQL, sample_dir
    )
