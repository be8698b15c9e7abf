"""Remove long repeated substrings from a corpus by merging Burrows-Wheeler transforms (BWTs).

The suffixes of a corpus don't fit in a single task, so they are partitioned by content. A window's anchor (minimizer)
is the minimum hash of its k-mers. Identical windows share an anchor, and adjacent windows usually do, so each text
splits into overlapping chunks with one anchor each. Spark partitions the chunks by anchor. Each task shards its chunks,
merges the shards' BWTs, and finds repeated windows as intervals of rows with a large longest common prefix (LCP).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from chainmart.llm import bwt
from chainmart.llm.corpus import (
    deduplicate_with_counts,
    expand_counts,
    batch_by_bytes,
    row_key,
    text_bytes,
)
from chainmart.operators.lookup import lookup_join
from chainmart.session import materialize

_BATCH_BYTES = 1 << 15
_MERGE_BYTES = 1 << 15
_NUM_SHARDS = 2
_BYTE_HASHES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)
_MULTIPLIERS = np.random.default_rng(2).integers(0, 2**64, 64, np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class _ChunkingConfig:
    """Chunking parameters: the window `length` in bytes and the number of candidate k-mers per window (`choices`)."""

    length: int
    choices: int

    def finer(self) -> _ChunkingConfig:
        return _ChunkingConfig(self.length, max(self.choices // 16, 1))


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, pieces_per_anchor: int = 1000
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that occurs more than once, within or across documents.

    All occurrences are removed, including the first. Matches are computed on the input, may overlap and never cross
    documents. Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as ``start`` and exclusive
    ``end`` in UTF-8 bytes) and the ``remaining`` bytes; a span boundary may split a multi-byte character. Null text is
    treated as empty. Duplicate rows count as repeats of each other, and ids, null or not, don't affect matching.

    An anchor with more than `pieces_per_anchor` distinct chunks, e.g. at the edge of a very common passage, is split
    using longer k-mers. This bounds the merge size under skew and doesn't change the result.
    """
    if min_bytes < 1 or pieces_per_anchor < 1:
        raise ValueError("min_bytes and pieces_per_anchor must be positive.")
    texts = docs.select(row_key().alias("id"), text_bytes().alias("data"))
    distinct_texts = deduplicate_with_counts(texts, texts.select("id"))
    spans = _find_repeated_spans(
        distinct_texts,
        _ChunkingConfig(min_bytes, max(min_bytes * 3 // 4, 1)),
        pieces_per_anchor,
    )
    with_spans = lookup_join(texts, _merge_spans(spans), ["id"]).withColumn(
        "spans", coalesce("spans", array())
    )
    starts = "array(0) || spans.end"
    ends = "spans.start || array(length(d))"
    gaps = _bind_data_column(
        f"zip_with({starts}, {ends}, (a, b) -> substr(d, a + 1, b - a))"
    )
    return with_spans.selectExpr(
        "id.doc_id",
        "bigint(length(data)) AS n_bytes",
        "spans",
        f"binary(array_join(CAST({gaps} AS array<string>), '')) AS remaining",
    )


def _find_repeated_spans(
    texts: DataFrame, cut: _ChunkingConfig, pieces_per_anchor: int
) -> DataFrame:
    """Return the ``id``, ``start`` and ``end`` of repeated spans, counting each text ``copies`` times."""
    schema = f"id {dict(texts.dtypes)['id']}, copies long, offset int, size int, anchor long, piece binary"
    locations = materialize(texts.mapInArrow(partial(_chunk_texts, cut), schema))
    repeated = (
        locations.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
        .select("anchor")
    )
    locations = materialize(lookup_join(locations, repeated, ["anchor"], "inner"))

    chunks = materialize(_deduplicate_chunks(locations, texts))
    is_skewed = (col("variants") > pieces_per_anchor) & lit(cut.choices > 1)
    by_anchor = (
        chunks.filter(~is_skewed)
        .drop("variants")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    spans = by_anchor.mapInArrow(
        partial(_find_repeats_by_anchor, cut.length), "piece binary, start int, end int"
    )
    skewed_chunks = chunks.filter(is_skewed).selectExpr("piece AS id", "data", "copies")
    if not skewed_chunks.isEmpty():
        spans = spans.union(
            _find_repeated_spans(skewed_chunks, cut.finer(), pieces_per_anchor)
        )
    with_offsets = lookup_join(locations, spans, ["piece"], "inner")
    return with_offsets.selectExpr(
        "id", "offset + start AS start", "offset + end AS end"
    )


def _deduplicate_chunks(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct chunk with its bytes, total ``copies`` and its anchor's chunk count (``variants``)."""
    chunks = locations.groupBy("anchor", "piece").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("id", "offset", "size")).alias("place"),
    )
    chunks = materialize(chunks.select("anchor", "piece", "copies", "place.*"))
    chunks = lookup_join(
        chunks,
        chunks.groupBy("anchor").agg(count("*").alias("variants")),
        ["anchor"],
        "inner",
    )
    by_text = chunks.groupBy("id").agg(
        collect_list(struct(*chunks.drop("id").columns)).alias("wanted")
    )
    slice_expr = "transform(wanted, p -> (p.anchor, p.piece, p.copies, substr(d, p.offset + 1, p.size), p.variants))"
    with_data = texts.join(by_text, "id").selectExpr(
        f"inline({_bind_data_column(slice_expr)})"
    )
    return with_data.toDF("anchor", "piece", "copies", "data", "variants")


def _bind_data_column(expression: str) -> str:
    """Bind the ``data`` column to ``d`` in `expression`, so that Spark doesn't copy the whole value for every slice."""
    return f"transform(array(data), d -> {expression})[0]"


def _merge_spans(raw_spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into one sorted ``spans`` array per ``id``."""
    window_spec = Window.partitionBy("id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = raw_spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    runs = flagged.withColumn(
        "run", F.max(when(col("opens"), col("start"))).over(window_spec)
    )
    spans = runs.groupBy("id", col("run").alias("start")).agg(F.max("end").alias("end"))
    return spans.groupBy("id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _chunk_texts(
    cut: _ChunkingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts so that each window belongs to exactly one chunk, keyed by that window's anchor."""
    for batch in batches:
        parts, digests, row_offset = [], [], 0
        for sub_batch in batch_by_bytes(
            (text.as_py() for text in batch["data"]), _BATCH_BYTES
        ):
            rows, offsets, sizes, anchors = _chunk_batch(sub_batch, cut)
            locations = zip(rows.tolist(), offsets.tolist(), (offsets + sizes).tolist())
            digests += [
                xxh3_128_digest(sub_batch[row][start:end])
                for row, start, end in locations
            ]
            parts.append(
                (
                    rows + row_offset,
                    offsets.astype(np.int32),
                    sizes.astype(np.int32),
                    anchors,
                )
            )
            row_offset += len(sub_batch)
        if digests:
            rows, *metadata = map(np.concatenate, zip(*parts))
            columns = [
                batch["id"].take(rows),
                batch["copies"].take(rows),
                *metadata,
                pa.array(digests, pa.binary()),
            ]
            yield pa.record_batch(
                columns, names=["id", "copies", "offset", "size", "anchor", "piece"]
            )


def _chunk_batch(
    texts: list[bytes], cut: _ChunkingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, offset, size and anchor of each chunk."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for offset in range(0, len(data) - cut.length + 1, 2 * _BATCH_BYTES):
        min_hashes, starts_with_anchor = _compute_anchors(
            data[offset : offset + 2 * _BATCH_BYTES + cut.length - 1], cut
        )
        is_start = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1]])
        is_start[
            bounds[(bounds >= offset) & (bounds < offset + len(min_hashes))] - offset
        ] = True
        # If a run continues past its anchor k-mer, that k-mer occurs again and the run may contain a repeat. Split it
        # once, so that its anchor isn't filtered out as unique.
        splits = np.flatnonzero(starts_with_anchor[:-1] & ~is_start[1:]) + 1
        is_start[
            splits[
                np.diff(np.flatnonzero(is_start).searchsorted(splits), prepend=0) > 0
            ]
        ] = True
        starts.append(offset + np.flatnonzero(is_start))
        anchors.append(min_hashes[is_start])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    rows = bounds.searchsorted(starts, "right") - 1
    n_windows = (
        np.minimum(np.append(starts[1:], len(data)), bounds[rows + 1] - cut.length + 1)
        - starts
    ).clip(min=0)
    # In periodic text a single anchor's run is unbounded, so runs are also split by length.
    runs, parts = expand_counts(-(-n_windows // cut.choices))
    run_offsets = parts * cut.choices
    sizes = np.minimum(n_windows[runs] - run_offsets, cut.choices) + cut.length - 1
    return (
        rows[runs],
        starts[runs] + run_offsets - bounds[rows[runs]],
        sizes,
        anchors[runs],
    )


def _compute_anchors(
    data: np.ndarray, cut: _ChunkingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of each full window of `data` and whether the window starts with its anchor k-mer."""
    hashes = _BYTE_HASHES.take(data)
    for step, multiplier in zip(
        _doubling_steps(cut.length - cut.choices + 1), _MULTIPLIERS
    ):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    min_hashes = hashes.view(np.int64)
    for step in _doubling_steps(cut.choices):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    return min_hashes, min_hashes == hashes.view(np.int64)[: len(min_hashes)]


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from 1 to `width` by repeatedly combining an array with itself."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2


def _find_repeats_by_anchor(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find repeated windows in chunks sorted by anchor, buffering a few complete anchor groups at a time."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    buffer, buffer_bytes = [], 0
    for _, chunks in groupby(rows, itemgetter(0)):
        for _, digest, copies, data in chunks:
            buffer.append((digest, copies, data))
            buffer_bytes += len(data)
        if buffer_bytes >= _MERGE_BYTES:
            yield _find_repeats_in_chunks(buffer, length)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _find_repeats_in_chunks(buffer, length)


def _find_repeats_in_chunks(
    chunks: list[tuple[bytes, int, bytes]], length: int
) -> pa.RecordBatch:
    shards = [chunks[i::_NUM_SHARDS] for i in range(min(_NUM_SHARDS, len(chunks)))]
    transforms = [bwt.transform([data for _, _, data in shard]) for shard in shards]
    interleave, lcp = bwt.merge_transforms([t.preceding for t in transforms], length)

    digests, copies, texts = zip(*(chunk for shard in shards for chunk in shard))
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    offsets = np.cumsum([0, *(len(t.positions) for t in transforms)])
    positions = np.concatenate(
        [t.positions + offset for t, offset in zip(transforms, offsets)]
    )[interleave]
    chunk_ids, chunk_offsets = expand_counts(np.diff(bounds))
    starts_window = chunk_offsets + length < np.diff(bounds)[chunk_ids]
    interval_ids = np.cumsum(lcp < length)
    occurrences = np.bincount(
        interval_ids, (np.array(copies)[chunk_ids] * starts_window)[positions]
    )

    is_repeated = np.zeros(len(positions), bool)
    is_repeated[positions] = occurrences[interval_ids] > 1
    starts, ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    return pa.record_batch(
        {
            "piece": pa.array(digests, pa.binary()).take(chunk_ids[starts]),
            "start": chunk_offsets[starts].astype(np.int32),
            "end": (chunk_offsets[ends - 1] + length).astype(np.int32),
        }
    )
