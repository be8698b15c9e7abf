"""Find documents that quote benchmark items, verbatim or with small edits, so that they can be kept out of training."""

from __future__ import annotations

import logging
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from chainmart.llm.cgk import ItemIndex, MatchTolerance
from chainmart.llm.corpus import (
    fold_case,
    batch_by_bytes,
    apply_batch_udf,
    apply_text_udf,
    row_key,
)
from chainmart.operators.lookup import lookup_join
from chainmart.session import materialize, read_materialized

BLOCK_BYTES = 100_000

_BATCH_BYTES = 1 << 20
_MATCHES_SCHEMA = "array<struct<start: long, end: long, item_id: long, edits: int>>"

log = logging.getLogger(__name__)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its ``matches`` against the items of `benchmark`.

    `benchmark` has ``item_id`` and ``text`` columns. A match has ``start`` and exclusive ``end`` in code points,
    ``item_id`` and ``edits``, the exact edit distance in bytes after case folding and collapsing runs of whitespace and
    control characters to one space. There are no false positives and verbatim copies are always found; `tolerance`
    controls the recall for edited copies. Null and blank texts and items match nothing, and items with identical text
    each produce a match. The number of items too short for `tolerance` is logged as a warning.

    The benchmark is split into blocks of about `block_bytes`, with one pass over the documents per block. Each block's
    index is calibrated in a task and broadcast without its hash tables, which each worker builds locally; at the
    default tolerance they take about 500 times the block's size.
    """
    matches_df = _find_matches_by_row(docs, benchmark, tolerance, block_bytes)
    return lookup_join(
        docs.select(row_key().alias("key")), matches_df, ["key"]
    ).selectExpr(
        "key.doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` finds no matches."""
    contaminated_keys = _find_matches_by_row(
        docs, benchmark, tolerance, block_bytes
    ).select("key")
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return lookup_join(keyed_docs, contaminated_keys, ["key"], "anti").select("row.*")


def _find_matches_by_row(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance, block_bytes: int
) -> DataFrame:
    indexes = materialize(_build_block_indexes(benchmark, tolerance, block_bytes))
    match_dfs = []
    for [block] in indexes.select("block").distinct().collect():
        [index_row] = indexes.filter(col("block") == block).collect()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _PickledPayload(bytes(index_row.data))
        )
        match_dfs.append(
            materialize(
                docs.select(
                    row_key().alias("key"),
                    explode(_match_items(broadcast_index)).alias("match"),
                )
            )
        )
        broadcast_index.destroy()
    if not match_dfs:
        return docs.limit(0).select(
            row_key().alias("key"), lit(None).cast(_MATCHES_SCHEMA).alias("matches")
        )
    return (
        read_materialized(match_dfs)
        .groupBy("key")
        .agg(sort_array(collect_set("match")).alias("matches"))
    )


@dataclass(frozen=True)
class _PickledPayload:
    """Pickled bytes that the driver forwards without deserialising. Tasks receive the unpickled object."""

    data: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.data,)


def _build_block_indexes(
    benchmark: DataFrame, tolerance: MatchTolerance, block_bytes: int
) -> DataFrame:
    """Build each block's index in a task and return it pickled together with its item ids."""

    def build_index(table: pa.Table) -> pa.Table:
        ids_by_item = dict(zip(table["item"].to_pylist(), table["ids"].to_pylist()))
        ids_by_item = {
            item: [entry["item_id"] for entry in entries]
            for item, entries in ids_by_item.items()
        }
        data = pickle.dumps((ItemIndex(list(ids_by_item), tolerance), ids_by_item))
        return pa.table({"block": table["block"][:1], "data": [data]})

    items = _assign_blocks(benchmark, tolerance.min_bytes, block_bytes)
    # The items are small but expensive to index, so fix the partition count to stop AQE from coalescing by size.
    items = items.repartition(
        benchmark.sparkSession.sparkContext.defaultParallelism, "block"
    )
    return items.groupBy("block").applyInArrow(build_index, "block long, data binary")


def _assign_blocks(benchmark: DataFrame, min_bytes: int, block_bytes: int) -> DataFrame:
    """Return each normalised ``item``, its ``ids`` and its ``block``.

    Blocks are assigned by item length, so each has few size classes.
    """
    normalized = apply_text_udf(
        lambda text: _normalize_text(text).strip(), "binary"
    ).alias("item")
    items = materialize(
        benchmark.select(col("item_id").cast("long"), normalized).distinct()
    )
    size = length("item")
    if n_too_short := items.filter(size.between(1, min_bytes - 1)).count():
        log.warning(
            "Benchmark items not searched for, as they have fewer than %d bytes: %d.",
            min_bytes,
            n_too_short,
        )
    items = (
        items.filter(size >= min_bytes)
        .groupBy("item")
        .agg(collect_list(struct("item_id")).alias("ids"))
    )
    items = items.withColumn("size", size)
    # The running total needs only one row per length. Hashing spreads each length's items over its byte range.
    lengths = items.groupBy("size").agg(F.sum("size").alias("bytes"))
    lengths = lengths.withColumn(
        "before", expr("sum(bytes) OVER (ORDER BY size) - bytes")
    )
    block = floor((col("before") + pmod(xxhash64("item"), "bytes")) / block_bytes)
    return items.join(broadcast(lengths), "size").select(
        "item", "ids", block.alias("block")
    )


def _match_items(broadcast_index) -> Column:
    def search(texts: Iterator[bytes]) -> Iterator[list[tuple]]:
        index, ids_by_item = broadcast_index.value
        for batch in batch_by_bytes(texts, _BATCH_BYTES):
            for text, matches in zip(
                batch, index.search([_normalize_text(text) for text in batch])
            ):
                char_offsets = _map_bytes_to_char_offsets(text) if matches else None
                yield [
                    (
                        int(char_offsets[start]),
                        int(char_offsets[end - 1]) + 1,
                        item_id,
                        edits,
                    )
                    for item, start, end, edits in matches
                    for item_id in ids_by_item[item]
                ]

    return apply_batch_udf(search, _MATCHES_SCHEMA)


_CONTROL_TO_SPACE_TABLE = bytes(max(byte, 0x20) for byte in range(256))


def _normalize_text(text: bytes) -> bytes:
    text = fold_case(text).translate(_CONTROL_TO_SPACE_TABLE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _map_bytes_to_char_offsets(text: bytes) -> np.ndarray:
    """Map each byte of the normalised text to its character offset in the original."""
    code_points = np.frombuffer(
        text.decode(errors="surrogateescape").encode("utf-32-le", "surrogatepass"),
        "<u4",
    )
    byte_lengths = np.ones(len(code_points), np.uint8)
    is_non_ascii = code_points > 0x7F
    unique_points, inverse = np.unique(code_points[is_non_ascii], return_inverse=True)
    folded_lengths = [
        len(fold_case(chr(point).encode(errors="surrogateescape")))
        for point in unique_points.tolist()
    ]
    byte_lengths[is_non_ascii] = np.array(folded_lengths, np.uint8)[inverse]
    is_blank = np.frombuffer(fold_case(text), np.uint8) <= 0x20
    return np.repeat(np.arange(len(code_points)), byte_lengths)[
        ~(is_blank & np.append(False, is_blank[:-1]))
    ]
