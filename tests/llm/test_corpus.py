"""Tests for the corpus helpers shared by the operators."""

from chainmart.llm.corpus import deduplicate_with_counts, row_key
from tests.comparing import assert_same_rows
from tests.llm.samples import table


def test_row_key_is_unique_for_distinct_texts_with_null_ids(spark):
    docs = spark.range(500_000).selectExpr(
        "bigint(NULL) AS doc_id", "concat('text number ', id) AS text"
    )
    assert docs.select(row_key()).distinct().count() == 500_000


def test_row_key_distinguishes_which_column_is_null(spark):
    docs = table(
        spark,
        [(1, "a", None), (1, None, "a"), (1, None, None), (1, "", None), (1, "", None)],
    )
    assert docs.select(row_key("source")).distinct().count() == 4


def test_deduplicate_counts_duplicates_and_keeps_distinct_rows_with_same_key(spark):
    docs = table(
        spark, [(1, "a", None)] * 3 + [(1, None, None), (2, "a", None)]
    ).select("doc_id", "text")
    assert_same_rows(
        deduplicate_with_counts(docs, docs.select("doc_id")).collect(),
        [(1, "a", 3), (1, None, 1), (2, "a", 1)],
    )
