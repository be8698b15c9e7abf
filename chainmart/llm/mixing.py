"""Resample sources to target weights, using sampling that is balanced on both word count and document count."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chainmart.llm import cube
from chainmart.llm.corpus import (
    WORD_PATTERN,
    broadcast_if_small,
    row_key,
    text_or_empty,
)
from chainmart.operators.dedupe import deduplicate_by_order
from chainmart.operators.lookup import lookup_join
from chainmart.operators.ranking import with_ranks
from chainmart.session import materialize, read_materialized

# Sentinel block ID for units reserved for their source's landing phase.
_PENDING = -1

# Batch size for indexing the duplicates of a row.
_RUN = 100_000


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `total` times the corpus word count, with at most `max_repeats` copies per document.

    Documents are sampled in blocks of about `block_size`, which bounds the work per task. A block should contain enough
    documents to compensate for including or excluding the longest one.
    """

    total: float = 1.5
    max_repeats: int = 2
    block_size: int = 500
    seed: int = 1

    def __post_init__(self) -> None:
        if self.total < 0 or self.max_repeats < 1 or self.block_size < 8:
            raise ValueError(
                "A recipe needs a total of 0 or more, 1 repeat or more and blocks of 8 or more."
            )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    `weights` is either a DataFrame of ``source`` and ``weight``, where missing sources default to 0, or a sequence
    assigned round-robin to the sources in code point order, nulls last. The word budget is allocated by weight. Each
    target is capped at `max_repeats` times the source's size, and the excess is redistributed to the other sources.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the words ``taken``, ``source`` and
    ``copies``. Documents within a source have equal inclusion probability, and each source deviates from its target by
    at most half a document, usually a short one. Null text has size 0, null is treated as its own source, and every row
    counts as a document regardless of its ID. The result is independent of input partitioning.
    """
    return _build_plan(docs, weights, config).selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Resample `docs` according to `plan_mix`. Rows with the same ID, source and text share one representative row."""
    sampled = _build_plan(docs, weights, config).filter("copies > 0")
    unique, duplicates = (
        sampled.filter(condition).select("key", "copies")
        for condition in ("alike = 1", "alike > 1")
    )
    rows = docs.select(row_key("source").alias("key"), struct("*").alias("row"))
    duplicate_rows = lookup_join(
        rows, broadcast_if_small(duplicates.select("key").distinct()), ["key"], "semi"
    )
    mixed = lookup_join(rows, broadcast_if_small(unique), ["key"], "inner").unionByName(
        lookup_join(
            duplicates,
            deduplicate_by_order(duplicate_rows, ["key"], ["key"]),
            ["key"],
            "inner",
        )
    )
    return mixed.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _units(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``source``, ``size``, duplicate count (``alike``) and duplicate index (``nth``).

    The index lets duplicate rows be sampled separately. It is generated in batches, so no single task has to process
    every duplicate of a hot key.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    rows = docs.select(row_key("source").alias("key"), "source", size.alias("size"))
    counts = rows.groupBy(*rows.columns).agg(count("*").alias("alike"))
    batches = counts.selectExpr(
        "*", f"explode(sequence(1, alike, {_RUN})) AS first"
    ).repartition("key", "first")
    return batches.selectExpr(
        *counts.columns,
        f"explode(sequence(first, least(first + {_RUN - 1}, alike))) AS nth",
    )


def _build_plan(
    docs: DataFrame, weights: DataFrame | Sequence[float], config: MixConfig
) -> DataFrame:
    units = materialize(_units(docs))
    sources = materialize(
        units.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = materialize(_with_targets(_with_weights(sources, weights), config))

    rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(config.max_repeats)
    )
    units = lookup_join(units, targets, ["source"], match_nulls=True)
    return _sample_copies(
        units.withColumns({"copies": floor(rate), "chance": rate - floor(rate)}), config
    )


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        totals = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return materialize(
            lookup_join(sources, totals, ["source"], match_nulls=True).fillna(
                0.0, "weight"
            )
        )
    source_index = sources.filter("source IS NOT NULL").count() - coalesce(
        "from_last", lit(0)
    )
    weight = lit([float(w) for w in weights])[source_index % len(weights)]
    ranked = with_ranks(sources, {"from_last": "source"})
    return materialize(ranked.select("source", "source_size", weight.alias("weight")))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute word targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = greatest("weight", lit(0.0))
    cap = config.max_repeats * col("source_size")
    scale = 0.0
    while True:
        is_capped = scale * weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (config.total * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.select(
                "source", "source_size", least(scale * weight, cap).alias("target")
            )
        scale = next_scale


def _sample_copies(units: DataFrame, config: MixConfig) -> DataFrame:
    """Increment each unit's ``copies`` with probability ``chance``, using the cube method.

    Each block runs the flight phase independently and leaves at most two units undecided. These are reassigned to new
    blocks until a source's remaining units fit in one block, which runs the landing phase. Long documents are the most
    likely to remain undecided, so one block per source is reserved for the landing phase, where its typical-length
    documents can balance them.
    """
    units = units.withColumn("reserved", lit(False))
    rounds = []
    num_blocks = greatest(ceil(count_if(~col("reserved")) / config.block_size), lit(1))
    while not rounds or not units.isEmpty():
        block_counts = units.groupBy("source").agg(num_blocks.alias("blocks"))
        hashed = units.withColumn(
            "draw", xxhash64("key", "nth", lit(config.seed), lit(len(rounds)))
        )
        assigned = lookup_join(hashed, block_counts, ["source"], match_nulls=True)
        if not rounds:
            assigned = assigned.withColumn("reserved", pmod("draw", "blocks") == 0)
        assigned = assigned.withColumn(
            "block",
            expr(f"if(reserved AND blocks > 1, {_PENDING}, pmod(draw, blocks))"),
        )
        sampled = assigned.groupBy("source", "block").applyInArrow(
            _sample_block, assigned.schema
        )
        rounds.append(materialize(sampled.select(*units.columns)))
        units = rounds[-1].filter("chance > 0 AND chance < 1")
    decided = read_materialized(rounds).filter("chance IN (0, 1)")
    return decided.withColumn("copies", col("copies") + col("chance").cast("long"))


def _sample_block(block: pa.Table) -> pa.Table:
    if block["block"][0].as_py() == _PENDING:
        return block
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes = block["size"].to_numpy()
    rng = np.random.default_rng(block["draw"][0].as_py() % 2**64)
    run_phase = cube.land if block["blocks"][0].as_py() == 1 else cube.fly
    probabilities = run_phase(
        block["chance"].to_numpy(), np.stack([sizes, np.ones(len(sizes))]), rng
    )
    column_index = block.schema.get_field_index("chance")
    return block.set_column(
        column_index, block.field(column_index), pa.array(np.abs(probabilities))
    )
