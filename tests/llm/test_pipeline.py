"""End-to-end pipeline tests on synthetic documents, where each kind of document targets one stage."""

import random
import re
from pathlib import Path

import pytest

import corpus_pipeline
from chainmart.session import checkpoint_dir, create_summary_df
from chainmart.sources.files import Folder
from tests.llm.samples import generate_prose, table, with_conflicting_columns


def run_pipeline_on_rows(spark, data_dir, rows, items):
    docs = with_conflicting_columns(table(spark, rows))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_summary_df(
        spark, list(enumerate(items)), "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    checkpoints = Folder(spark, checkpoint_dir(spark))
    n_checkpoints_before = len(checkpoints.names())
    mixed_df = corpus_pipeline.run(spark, str(data_dir))
    assert len(checkpoints.names()) == n_checkpoints_before + 1
    assert mixed_df.dtypes == docs.dtypes
    return mixed_df.collect()


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_prose(rng, 200) for _ in range(60)]
    item = generate_prose(rng, 30)
    text_before_secret = generate_prose(rng, 200)
    rows = [(doc_id, text, None) for doc_id, text in enumerate(clean_texts)]
    rows += [
        rows[0],
        (100, "WIN!!! CASH!!! " * 60, None),
        (101, None, None),
        (102, "", None),
        (103, clean_texts[1] + " One more sentence.", None),
        (104, f"{generate_prose(rng, 200)} {item}", None),
        (105, f"{text_before_secret} password=made-up-secret", None),
    ]
    output_rows = run_pipeline_on_rows(spark, tmp_path, rows, [item])
    assert {row.doc_id: row.text for row in output_rows} == dict(
        enumerate(clean_texts)
    ) | {105: f"{text_before_secret} password=[SECRET]"}
    assert all(row.n_chars == len(row.text) for row in output_rows)
    assert len(output_rows) == pytest.approx(1.5 * 61, abs=1)


def test_empty_tables(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, [], []) == []


def test_stage_releases_freed_native_memory_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    status_path = f"/proc/{spark._jvm.ProcessHandle.current()}/status"

    def get_rss_bytes() -> int:
        return 1024 * int(
            re.search(r"RssAnon:\s+(\d+)", Path(status_path).read_text())[1]
        )

    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory
    block_size = 100_000
    blocks = [allocate(block_size) for _ in range(2000)]
    for block in blocks:
        fill(block, 1, block_size)
    # Live blocks fragment the heap, which stops libc from returning the freed blocks to the OS on its own.
    live_blocks = set(blocks[::20])
    for block in set(blocks) - live_blocks:
        free(block)
    rss_before = get_rss_bytes()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline, "mix_sources", lambda docs, weights: get_rss_bytes()
        )
        rss_at_stage_start = corpus_pipeline.mix(spark, None, "")
    for block in live_blocks:
        free(block)
    assert rss_before - rss_at_stage_start > block_size * len(blocks) / 2
