"""Tests for decontamination on synthetic benchmark items, checked against a reference edit distance implementation."""

import pickle
import random

import numpy as np
import pytest

from chainmart.llm.cgk import (
    _TABLES_PER_EMBEDDING,
    ItemIndex,
    MatchTolerance,
    CgkEmbedding,
    _find_best_match_end,
    _ItemChunks,
    _LshTables,
    find_closest_substring,
)
from chainmart.llm.corpus import read_table
from chainmart.llm.decontamination import drop_contaminated, find_contamination
from chainmart.llm.edits import EDIT_STRATEGIES
from chainmart.llm.queries import benchmark_matches
from chainmart.session import create_summary_df
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    collect_by_id,
    generate_prose,
    table,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def compute_edit_distances(item: bytes, text: bytes, *, anywhere: bool) -> list[int]:
    """Return the edit distance from `item` to each prefix of `text`, or to the closest substring ending there if `anywhere`."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, item_byte in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_byte in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_byte != text_byte),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def test_closest_substring_has_minimum_edit_distance():
    rng = random.Random(1)
    for _ in range(1000):
        item, text = (
            bytes(rng.choices(b"abc", k=rng.randint(low, high)))
            for low, high in ((5, 14), (0, 40))
        )
        min_distance = min(compute_edit_distances(item, text, anywhere=True))
        match = find_closest_substring(item, text, 3)
        if min_distance > 3:
            assert match is None
        else:
            assert (
                match[2]
                == min_distance
                == compute_edit_distances(
                    item, text[match[0] : match[1]], anywhere=False
                )[-1]
            )


def test_meets_recall_target_at_max_allowed_edits():
    rng = random.Random(2)
    tolerance = MatchTolerance()
    items = [generate_prose(rng, count).encode() for count in (*range(3, 70), 300)]
    injected_items = rng.choices(items, k=1000)
    texts = []
    for item in injected_items:
        edited = bytearray(item)
        for _ in range(tolerance.edits(item)):
            pos, (n_deleted, inserted) = rng.randrange(len(edited)), rng.choice(
                [(0, b"q"), (1, b""), (1, b"x")]
            )
            edited[pos : pos + n_deleted] = inserted
        texts.append(
            generate_prose(rng, rng.randrange(40)).encode()
            + edited
            + generate_prose(rng, rng.randrange(3)).encode()
        )
    index = ItemIndex(items, tolerance)
    detected = [
        item in [match[0] for match in matches]
        for item, matches in zip(injected_items, index.search(texts))
    ]
    assert sum(detected) >= tolerance.recall * len(injected_items)

    verbatim_cases = [(item, offset) for item in items[::8] for offset in range(260)]
    matches = index.search([b"-" * offset + item for item, offset in verbatim_cases])
    assert matches == [
        [(item, offset, offset + len(item), 0)] for item, offset in verbatim_cases
    ]


def test_periodic_item_yields_at_most_one_candidate_per_window_and_matches_in_full():
    item = b"fill in the blank: the longest river of the island is " + b"_" * 150
    index = ItemIndex([item], MatchTolerance())
    [size_class], periodic_text = index.classes, b"_" * 20_000
    assert (
        len(size_class.candidates([periodic_text]))
        <= len(periodic_text) // size_class.width
    )
    offsets = range(300, 400)
    matches = index.search([b"_" * offset + item * 2 for offset in offsets])
    assert matches == [
        [(item, start, start + len(item), 0) for start in (offset, offset + len(item))]
        for offset in offsets
    ]


def test_handles_edge_case_rows_and_multiple_item_blocks(spark, caplog):
    rng = random.Random(3)
    question = "Which river runs through the old town of Zürich and where does it end"
    other_item = generate_prose(rng, 40)
    long_text = generate_prose(rng, 200_000)
    item_rows = [
        (1, question),
        (1, question),
        (2, question),
        (None, other_item),
        (3, None),
        (4, " "),
        (5, "the"),
    ]
    items = create_summary_df(spark, item_rows, BENCHMARK_SCHEMA)
    edited_question = question.replace("river ", "RIVER \n\t").replace("old", "odd")
    clean_rows = [
        (2, None, None),
        (3, "", "x"),
        (4, question[:50], "x"),
        (1, long_text, "x"),
    ]
    rows = (
        [(1, f"😀  {edited_question}?", "x")] * 2
        + [(None, f"{long_text} {other_item}", "x")]
        + clean_rows
    )
    docs = with_conflicting_columns(table(spark, rows))

    contaminated_df = find_contamination(docs, items, block_bytes=200).filter(
        "contaminated"
    )
    matches_df = contaminated_df.selectExpr("doc_id", "inline(matches)")
    fuzzy_matches = [(1, 3, 3 + len(edited_question), item_id, 1) for item_id in (1, 2)]
    assert_same_rows(
        matches_df.collect(),
        [
            *fuzzy_matches,
            *fuzzy_matches,
            (None, len(long_text) + 1, len(long_text) + 1 + len(other_item), None, 0),
        ],
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text", "source").collect(), clean_rows)
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert "fewer than 12 bytes: 1." in caplog.text


def test_sample_documents(spark, sample_dir):
    results_by_id = collect_by_id(benchmark_matches(spark, sample_dir))
    items = read_table(spark, sample_dir, "benchmark").collect()
    for doc in read_table(spark, sample_dir, "documents").collect():
        matched_texts = {
            match.item_id: doc.text[match.start : match.end]
            for match in results_by_id[doc.doc_id].matches
        }
        assert matched_texts == {
            item.item_id: item.text for item in items if item.text in doc.text
        }
    assert any(row.contaminated for row in results_by_id.values())


@pytest.mark.parametrize("percent", [8, 20])
def test_meets_recall_target_for_each_length_and_edit_type(percent):
    rng = random.Random(4)
    tolerance = MatchTolerance(percent)
    items_by_length = [
        [generate_prose(rng, 90).encode()[:length] for _ in range(8)]
        for length in (80, 150, 165, 300, 335)
    ]
    index = ItemIndex([item for items in items_by_length for item in items], tolerance)

    def delete_evenly_spaced_bytes(item: bytes) -> bytes:
        deleted_positions = {
            i * len(item) // tolerance.edits(item) for i in range(tolerance.edits(item))
        }
        return bytes(
            byte for pos, byte in enumerate(item) if pos not in deleted_positions
        )

    def delete_random_words(item: bytes) -> bytes:
        words = item.split(b" ")
        while len(candidate := b" ".join(words)) >= len(item) - tolerance.edits(item):
            edited = candidate
            del words[rng.randrange(len(words))]
        return edited

    for items in items_by_length:
        for edit in (delete_evenly_spaced_bytes, delete_random_words):
            injected_items = rng.choices(items, k=200)
            matches = index.search(
                [b"-" * rng.randrange(200) + edit(item) for item in injected_items]
            )
            assert sum(map(bool, matches)) >= tolerance.recall * len(injected_items)


def test_matches_uppercased_reworded_and_truncated_quotes(spark):
    # The items and their edited quotes are synthetic test data.
    english = "Which river runs through the old town of the island and where does it finally reach the open sea"
    german = "Größere Straßen führen über öde Hügel"
    greek = "Ποιος ποταμός περνά από την παλιά πόλη"
    reworded = (
        english.replace("river", "stream")
        .replace("finally", "at last")
        .replace("old town", "town old")
    )
    quotes = [
        (1, german.upper()),
        (2, greek.upper()),
        (0, reworded),
        (0, english[:-13]),
    ]
    prefix = "İß ẞ 😀  "
    docs = table(
        spark,
        [(doc_id, f"{prefix}{quote}", "x") for doc_id, (_, quote) in enumerate(quotes)],
    )
    results_by_id = collect_by_id(
        find_contamination(
            docs,
            create_summary_df(
                spark, list(enumerate([english, german, greek])), BENCHMARK_SCHEMA
            ),
        )
    )
    for doc_id, (item_id, quote) in enumerate(quotes):
        assert [match[:3] for match in results_by_id[doc_id].matches] == [
            (len(prefix), len(prefix + quote), item_id)
        ]
    assert [results_by_id[doc_id].matches[0].edits for doc_id in (0, 1, 3)] == [
        0,
        0,
        13,
    ]


def test_items_are_indexed_on_executors(spark, monkeypatch):
    rng = random.Random(5)
    items = [generate_prose(rng, 30) for _ in range(4)]
    # Python workers re-import the class, so this only breaks it on the driver.
    monkeypatch.delattr(ItemIndex, "__init__")
    docs = table(spark, [(doc_id, item, "x") for doc_id, item in enumerate(items)])
    result_df = find_contamination(
        docs,
        create_summary_df(spark, list(enumerate(items)), BENCHMARK_SCHEMA),
        block_bytes=400,
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "explode(matches.item_id)").collect(),
        [(i, i) for i in range(4)],
    )


def test_chunk_prefilter_agrees_with_exact_edit_distance():
    rng, span = random.Random(9), 90
    items = [bytes(rng.choices(b"abc", k=size)) for size in (1, 12, 33, 63, 64)]
    data = b"".join(item + bytes(rng.choices(b"abcd", k=100)) for item in items)
    pairs = [
        (item_idx, start)
        for item_idx in range(len(items))
        for start in range(0, len(data) - span, 3)
    ]
    distances = np.array(
        [
            _find_best_match_end(items[item_idx], data[start : start + span])[0]
            for item_idx, start in pairs
        ]
    )
    (item_indices, starts), chunks, symbols = (
        np.array(pairs).T,
        _ItemChunks(items),
        np.frombuffer(data, np.uint8),
    )
    assert chunks.within(item_indices, distances, symbols, starts, span).all()
    assert not chunks.within(item_indices, distances - 1, symbols, starts, span).any()


@pytest.mark.parametrize("edit", EDIT_STRATEGIES)
def test_prefilter_retains_edited_chunks_through_end_of_data(edit):
    rng, span = random.Random(10), 150
    for size in (1, 2, 13, 40, 61, 62, 63, 64):
        item = generate_prose(rng, 30).encode()[:size]
        for n_edits in (0, size // 5, 2 * size // 5):
            data = b"-" * span + edit(item, n_edits, rng)
            starts, symbols = np.arange(0, len(data), 3), np.frombuffer(data, np.uint8)
            distances = np.array(
                [
                    _find_best_match_end(
                        item, data[start : start + span].ljust(span, data[-1:])
                    )[0]
                    for start in starts
                ]
            )
            assert (
                _ItemChunks([item])
                .within(np.zeros_like(starts), distances, symbols, starts, span)
                .all()
            )
            assert (
                not _ItemChunks([item])
                .within(np.zeros_like(starts), distances - 1, symbols, starts, span)
                .any()
            )


def test_most_false_positive_collisions_skip_edit_distance(monkeypatch):
    rng = random.Random(11)
    batch_sizes = []
    original_method = _ItemChunks._side_by_side
    [size_class] = ItemIndex(
        [generate_prose(rng, 40).encode() for _ in range(10)], MatchTolerance()
    ).classes
    data = np.frombuffer(generate_prose(rng, 10_000).encode(), np.uint8)
    windows = np.arange(0, len(data) - size_class.width, size_class.stride)

    def record_batch_size(self, chunks, *args):
        batch_sizes.append(len(chunks))
        return original_method(self, chunks, *args)

    monkeypatch.setattr(_ItemChunks, "_side_by_side", record_batch_size)
    assert not size_class.resembles(
        np.arange(len(windows)) % len(size_class.pieces.items), data, windows
    ).any()
    assert sum(batch_sizes) < len(windows) / 10


def test_lookup_finds_all_present_keys_and_skips_binary_search_for_most_absent_keys():
    rng, search_counts = np.random.default_rng(12), []

    class SearchCountingArray(np.ndarray):
        def searchsorted(self, keys, *args):
            search_counts.append(len(keys))
            return np.asarray(self).searchsorted(keys, *args)

    indexed, unindexed = np.pad(
        rng.integers(1, 256, (2, 30_000, 20), np.uint8), [(0, 0), (0, 0), (0, 1)]
    )
    tables = _LshTables(CgkEmbedding(20, rng), indexed, np.arange(len(indexed)))
    window_ids, chunk_ids = tables.collisions(indexed)
    assert np.count_nonzero(window_ids == chunk_ids) == _TABLES_PER_EMBEDDING * len(
        indexed
    )
    tables._keys = tables._keys.view(SearchCountingArray)
    tables.collisions(unindexed)
    assert 0 < sum(search_counts) < _TABLES_PER_EMBEDDING * len(unindexed) / 20


def test_pickled_index_omits_lsh_tables_and_returns_same_matches():
    rng = random.Random(6)
    items = [generate_prose(rng, count).encode() for count in (4, 9, *range(20, 80))]
    texts = [
        generate_prose(rng, 50).encode() + item.replace(b"e", b"x", len(item) // 10)
        for item in items
    ]
    index = ItemIndex(items, MatchTolerance())
    pickled = pickle.dumps(index)
    assert len(pickled) < 10 * sum(map(len, items))
    restored = pickle.loads(pickled)
    assert [size_class.candidates(texts) for size_class in restored.classes] == [
        size_class.candidates(texts) for size_class in index.classes
    ]
    assert restored.search(texts) == index.search(texts)
    assert all(restored.search(texts))
