"""Cluster near-duplicate documents by word shingle similarity, using MinHash LSH with tensored banding.

Standard banding computes independent minhashes for each hash table. Here each document gets two small collections of
half keys, and every (left, right) pair forms the key for one table, so the number of minhashes grows only with the
square root of the number of tables (Andoni and Indyk 2006; Christiani 2019).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    collect_list,
    count,
    first,
    least,
    posexplode,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from chainmart.llm.components import find_connected_components
from chainmart.llm.corpus import (
    broadcast_if_small,
    deduplicate_with_counts,
    hash_words,
    hash_ngrams,
    apply_text_udf,
)
from chainmart.operators.dedupe import deduplicate_by_order
from chainmart.operators.lookup import lookup_join
from chainmart.session import materialize

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.
    `miss_rate` bounds the false negative rate for pairs exactly at the threshold; more similar pairs are missed far
    less often. The defaults give 144 tables from 48 minhashes. Each task handles at most about `tile_shingles` shingles
    on each side of a comparison.
    """

    shingle_words: int = 5
    percent: int = 75
    hashes_per_half: int = 2
    miss_rate: float = 1e-4
    tile_shingles: int = 200_000
    seed: int = 1

    @property
    def halves(self) -> int:
        """The number of half keys per side. A pair is missed if it has no collision on one of the two sides."""
        mismatch_prob = 1 - (self.percent / 100) ** self.hashes_per_half
        return (
            math.ceil(math.log(self.miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        shape = (2 * self.halves * self.hashes_per_half, 1)
        return np.random.default_rng(self.seed).integers(
            0, 2**64, shape, np.uint64
        ) | np.uint64(1)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of `text` as sorted 64-bit hashes."""
        words = hash_words(text.lower().split())
        ngrams = np.sort(
            hash_ngrams(words, min(self.shingle_words, max(len(words), 1))).view(
                np.int64
            )
        )
        return np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray]:
        """Return the shingle count, a digest of the shingle set, and the half keys (left, then right)."""
        shingles = self.shingles(text).view(np.uint64)
        signature = np.full(len(self._multipliers), 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = self._multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
            signature = np.minimum(signature, permuted.min(axis=1))
        half_keys = hash_ngrams(signature, self.hashes_per_half)[
            :: self.hashes_per_half
        ]
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            half_keys.astype(np.int64),
        )

    def similar(self, overlap, size, other_size):
        """Check whether two sets sharing `overlap` shingles meet the Jaccard threshold. Accepts columns or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near duplicates, returning each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest ID in the connected component and identifies the document to keep. Every edge is
    verified against the full shingle sets. Matching is ASCII case-insensitive. Text shorter than one shingle is treated
    as a single shingle; null or blank text has no shingles and never matches. Rows that share an ID form one document,
    which can match on any of its texts. Rows with a null ID never match, have no component and are kept.

    Identical shingle sets are deduplicated first. Each remaining set is compared only with the pivot (smallest ID) of
    each of its buckets, so the cost is linear in cluster size. If a bucket still spans multiple components, members
    that provably cannot match are pruned, the others are compared with a better pivot, and any remaining pairs are
    compared exactly in tiles of bounded size.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    sketch = apply_text_udf(
        minhash.sketch, "n_shingles long, digest binary, halves array<long>"
    )
    sketches = materialize(
        texts.select("node", sketch.alias("sketch")).select("node", "sketch.*")
    )
    eligible = sketches.filter("n_shingles > 0 AND node IS NOT NULL")
    canonical = eligible.groupBy("digest").agg(
        F.min("node").alias("original"), first("halves").alias("halves")
    )
    canonical_map = lookup_join(
        eligible.select("node", "digest"), canonical.drop("halves"), ["digest"]
    )

    stars = materialize(
        _build_candidate_stars(
            _compute_lsh_buckets(
                canonical.withColumnRenamed("original", "node"), minhash.halves
            )
        )
    )
    distinct_texts = deduplicate_with_counts(texts, eligible.select("node"))
    candidates = lookup_join(
        distinct_texts, broadcast_if_small(stars.select("node")), ["node"], "semi"
    )
    sets = materialize(
        candidates.select(
            "node", apply_text_udf(minhash.shingles, "array<long>").alias("shingles")
        )
    )

    exact_edges = canonical_map.filter("node != original").selectExpr(
        "node AS a", "original AS b"
    )
    components = find_connected_components(
        _links_to_pivots(stars, sets, minhash).unionByName(exact_edges)
    )
    unresolved = materialize(_find_unresolved_members(stars, sets, components, minhash))
    if not unresolved.isEmpty():
        components = find_connected_components(
            components.toDF("a", "b").union(_links_to_pivots(unresolved, sets, minhash))
        )
        components = find_connected_components(
            components.toDF("a", "b").union(
                _find_edges_in_tiles(unresolved, sets, components, minhash)
            )
        )
    return _with_component(
        sketches.select("node", "n_shingles"), components
    ).selectExpr(
        "node AS doc_id",
        "n_shingles",
        "component AS component_id",
        "node <=> component AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps. For duplicate IDs, keep one row, whose text sorts first."""
    id_counts = (
        find_near_duplicates(docs, minhash)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    # Only these IDs have rows to drop, so all other rows can skip the deduplication shuffle.
    affected_ids = materialize(id_counts.filter("NOT kept OR count > 1"))
    rows = docs.select(F.col("doc_id").cast("long"), struct("*").alias("row"))
    unaffected = lookup_join(
        rows, broadcast_if_small(affected_ids.select("doc_id")), ["doc_id"], "anti"
    )
    duplicates = lookup_join(
        rows,
        broadcast_if_small(affected_ids.filter("kept").select("doc_id")),
        ["doc_id"],
        "semi",
    )
    return unaffected.union(
        deduplicate_by_order(duplicates, ["doc_id"], ["row.text NULLS LAST"])
    ).select("row.*")


def _compute_lsh_buckets(sketches: DataFrame, keys_per_side: int) -> DataFrame:
    """Compute each ``node``'s ``bucket`` in every hash table. Unique half keys cannot collide and are dropped first."""
    half_keys = sketches.select(
        "node",
        F.hash("digest").alias("variant"),
        posexplode("halves").alias("place", "half"),
    )
    colliding_keys = (
        half_keys.groupBy("half").count().filter("count > 1").select("half")
    )
    is_left = F.col("place") < keys_per_side
    sides = (
        lookup_join(half_keys, colliding_keys, ["half"], "inner")
        .groupBy("node", "variant")
        .agg(
            collect_list(when(is_left, F.col("half"))).alias("lefts"),
            collect_list(when(~is_left, F.col("half"))).alias("rights"),
        )
    )
    keys = "flatten(transform(lefts, l -> transform(rights, r -> xxhash64(l, r))))"
    return sides.selectExpr("node", f"explode({keys}) AS bucket")


def _build_candidate_stars(keys: DataFrame) -> DataFrame:
    """Pair each ``node`` in a shared bucket with the bucket's ``pivot``, forming one star graph per pivot."""
    buckets = keys.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("members")
    )
    shared_buckets = buckets.filter("members > 1").drop("members")
    return (
        lookup_join(keys, shared_buckets, ["bucket"], "inner")
        .select("pivot", "node")
        .distinct()
    )


def _links_to_pivots(stars: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    pairs = lookup_join(
        sets, broadcast_if_small(stars.filter("node != pivot")), ["node"], "inner"
    )
    pairs = lookup_join(pairs, sets.toDF("pivot", "others"), ["pivot"], "inner")
    sizes = (
        F.size(col).cast("long")
        for col in (array_intersect("shingles", "others"), "shingles", "others")
    )
    return pairs.filter(minhash.similar(*sizes)).selectExpr("node AS a", "pivot AS b")


def _find_unresolved_members(
    stars: DataFrame, sets: DataFrame, components: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return members that could still match another component in their star, with their ``size`` and a new pivot.

    Documents that share only a template or passage create large stars, so they are pruned with a similarity upper bound
    instead of pairwise comparison. A document's overlap with another component is limited to shingles that occur
    outside its own, and any match adds at least as many component-exclusive shingles to the union as the star member
    with the fewest. That member becomes the new pivot.
    """
    members = _find_uncompared_members(stars, components)
    member_sets = lookup_join(
        sets,
        broadcast_if_small(members.select("node", "component").distinct()),
        ["node"],
        "inner",
    )
    shingles = member_sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    overlaps = (
        lookup_join(
            shingles,
            _find_multi_component_keys(shingles, "shingle"),
            ["shingle"],
            "inner",
        )
        .groupBy("node", "size")
        .count()
    )

    size = F.col("size").cast("long")
    max_overlap = least("count", "size")
    members = materialize(
        lookup_join(
            members,
            overlaps.filter(minhash.similar(max_overlap, size, max_overlap)),
            ["node"],
            "inner",
        )
    )
    new_pivots = members.groupBy("pivot").agg(
        F.min(struct((size - max_overlap).alias("private"), "node")).alias("central")
    )
    can_match = minhash.similar(
        max_overlap, size, max_overlap + F.col("central.private")
    )
    remaining = _filter_multi_component_stars(
        lookup_join(members, new_pivots, ["pivot"], "inner").filter(can_match)
    )
    return remaining.selectExpr("central.node AS pivot", "node", "size").distinct()


def _find_edges_in_tiles(
    stars: DataFrame, sets: DataFrame, components: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find enough edges to merge all components that have matching members in the same star."""
    members = _find_uncompared_members(stars, components)

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, minhash)

    tiles = lookup_join(
        _deal_to_tiles(members, minhash.tile_shingles), sets, ["node"], "inner"
    )
    return tiles.groupBy("pivot", "tile").applyInArrow(compare, "a long, b long")


def _find_uncompared_members(stars: DataFrame, components: DataFrame) -> DataFrame:
    """Return each star's non-pivot members if they span multiple components. The pivot has already been compared."""
    return materialize(
        _filter_multi_component_stars(
            _with_component(stars.filter("node != pivot"), components)
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(df, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _find_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur in more than one ``component``."""
    spans_components = (F.min("component") != F.max("component")).alias("spread")
    return df.groupBy(key).agg(spans_components).filter("spread").select(key)


def _filter_multi_component_stars(members: DataFrame) -> DataFrame:
    return lookup_join(
        members, _find_multi_component_keys(members, "pivot"), ["pivot"], "inner"
    )


def _deal_to_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Partition each star's pairwise comparisons into tiles of bounded size.

    Members outside the star's largest component form the probe side and are compared with all members. Pairs within
    the largest component are skipped.
    """
    component_sizes = members.groupBy("pivot", "component").agg(
        F.sum("size").alias("size")
    )
    grids = component_sizes.groupBy("pivot").agg(
        F.max(struct("size", "component"))["component"].alias("largest"),
        ceil((F.sum("size") - F.max("size")) / tile_shingles).alias("height"),
        ceil(F.sum("size") / tile_shingles).alias("width"),
    )
    probe_tiles = "transform(sequence(0, width - 1), x -> (pmod(hash(node), height) * width + x AS tile, true AS probe))"
    member_tiles = "transform(sequence(0, height - 1), y -> (y * width + pmod(hash(node), width) AS tile, false AS probe))"
    tiles = f"if(component = largest, {member_tiles}, concat({member_tiles}, {probe_tiles}))"
    return lookup_join(members, grids, ["pivot"], "inner").selectExpr(
        "pivot", "node", "component", f"inline({tiles})"
    )


def _compare_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Compare a tile's probes with its members by exact Jaccard similarity. Return at most one edge per component."""
    probes = tile.filter(tile["probe"])
    members = tile.filter(pc.invert(tile["probe"]))
    components = np.unique(tile["component"].to_numpy())
    roots = components.copy()
    if len(members):
        sizes = pc.list_value_length(members["shingles"]).to_numpy().astype(np.int64)
        vocab, shingle_ids = np.unique(
            pc.list_flatten(members["shingles"]).to_numpy(), return_inverse=True
        )
        member_components = components.searchsorted(members["component"].to_numpy())
        for component, probe in zip(
            components.searchsorted(probes["component"].to_numpy()), probes["shingles"]
        ):
            shingles = probe.values.to_numpy()
            indices = vocab.searchsorted(shingles).clip(max=len(vocab) - 1)
            in_probe = np.zeros(len(vocab), np.int32)
            in_probe[indices[vocab[indices] == shingles]] = 1
            overlap = np.add.reduceat(
                in_probe.take(shingle_ids), np.cumsum(sizes) - sizes, dtype=np.int32
            ).astype(np.int64)
            matched = roots[
                np.append(
                    member_components[minhash.similar(overlap, len(shingles), sizes)],
                    component,
                )
            ]
            roots[np.isin(roots, matched)] = matched.min()
    return pa.table(
        {"a": components[roots != components], "b": roots[roots != components]}
    )
