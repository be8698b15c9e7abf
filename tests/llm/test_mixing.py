"""Tests that cube sampling is balanced and unbiased, and that source mixes meet hand-computed targets."""

import random
from collections import Counter

import numpy as np
import pytest

from chainmart.llm import cube, mixing
from chainmart.llm.mixing import MixConfig, mix_sources, plan_mix
from chainmart.llm.queries import source_mix
from chainmart.llm.statements import SOURCE_TARGETS_SQL
from chainmart.session import create_summary_df
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    assert_leading_columns_match_sql,
    create_documents_df,
    table,
    with_conflicting_columns,
)


def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities():
    rng = np.random.default_rng(1)
    probabilities = rng.uniform(0.1, 0.9, 12)
    balancing_vars = np.stack(
        [[5000, 300, 90, 90, 90, 40, 7, 7, 7, 7, 0, 0], np.ones(12)]
    )
    results = np.array(
        [cube.fly(probabilities, balancing_vars, rng) for _ in range(1500)]
    )
    assert np.allclose(results @ balancing_vars.T, balancing_vars @ probabilities)
    assert ((results > 0) & (results < 1)).sum(axis=1).max() <= 2
    assert results.mean(axis=0) == pytest.approx(probabilities, abs=0.045)


def test_landing_phase_compensates_for_outlier_unit():
    rng = np.random.default_rng(3)
    balancing_vars = np.stack(
        [[3000, *sorted(rng.lognormal(5, 1, 39), reverse=True)], np.ones(40)]
    )
    probabilities = np.full(40, 0.37)
    errors = np.array(
        [
            balancing_vars
            @ (cube.land(probabilities, balancing_vars, rng) - probabilities)
            for _ in range(100)
        ]
    )
    assert (np.abs(errors).max(axis=0) <= [balancing_vars[0].mean() / 2, 2]).all()


@pytest.mark.parametrize(("longest", "block_size"), [(20_000, 500), (1000, 20)])
def test_balances_word_and_document_counts_across_blocks_regardless_of_partitioning(
    spark, longest, block_size
):
    rng = random.Random(2)
    sizes = [longest] + [int(rng.lognormvariate(5, 1)) for _ in range(1499)]
    docs = create_documents_df(spark, ["w " * size for size in sizes])
    config = MixConfig(total=0.37, block_size=block_size)
    plan = plan_mix(docs, [1], config).collect()
    assert sum(row.copies for row in plan) == pytest.approx(0.37 * len(sizes), abs=2)
    assert sum(row.taken for row in plan) == pytest.approx(0.37 * sum(sizes), rel=0.005)
    assert_same_rows(plan_mix(docs.repartition(5), [1], config).collect(), plan)


def test_redistributes_targets_until_none_exceeds_its_cap(spark):
    sizes = {"Z": 10, "a": 100, "b": 35, "é": 0, None: 55}
    rows = [(None, "w", source) for source, size in sizes.items() for _ in range(size)]
    rows += [(1, None, "é"), (2, " ", "a")]
    plan = plan_mix(with_conflicting_columns(table(spark, rows)), [3, 1, 2]).collect()
    targets = {"Z": 20, "a": 105, "b": 70, "é": 0, None: 105}
    assert len(plan) == len(rows)
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == targets
    assert {
        source: sum(row.taken for row in plan if row.source == source)
        for source in sizes
    } == targets


def test_weights_table_upsamples_listed_sources_and_drops_unlisted(spark):
    rows = [
        (1, "a b", "kept"),
        (1, "a b", "kept"),
        (2, "w " * 100_000, None),
        (3, "w " * 200_000, "unlisted"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    mixed_df = mix_sources(
        docs,
        create_summary_df(
            spark, [("kept", 1.0), (None, 1.0)], "source string, weight double"
        ),
    )
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, 2: 2}


def test_heavily_duplicated_row_is_spread_across_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(mixing, "_RUN", 30)
    docs = table(
        spark,
        [(None, "a b", "web")] * 400
        + [(doc_id, "c d", "books") for doc_id in range(800)],
    )
    units = (
        mixing._units(docs)
        .filter("alike = 400")
        .selectExpr("nth", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(unit.nth for unit in units) == list(range(1, 401))
    assert len({unit.task for unit in units}) == 3
    assert Counter(row.source for row in mix_sources(docs, [2, 1]).collect()) == {
        "books": 1200,
        "web": 600,
    }


def test_sample_documents(spark, sample_dir):
    plan_df = source_mix(spark, sample_dir)
    assert_leading_columns_match_sql(plan_df, SOURCE_TARGETS_SQL, sample_dir)
    assert plan_df.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
    for _, target, sampled_size in (
        plan_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.02)
