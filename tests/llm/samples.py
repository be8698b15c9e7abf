"""Helpers for building small test DataFrames. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from chainmart.session import create_summary_df
from tests.comparing import assert_same_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for internal columns and lambda variables.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "node",
    "size",
    "copies",
    "score",
    "kept",
    "secrets",
    "matches",
    "spans",
    "place",
    "id",
    "data",
    "host",
    "lines",
    "hex",
    "carried",
    "votes",
    "component_id",
    "target",
    "weight",
    "a",
    "n",
)

_SYLLABLES = [
    start + vowel + end
    for start in "bdfgklmnprstvz"
    for vowel in "aeiouä"
    for end in ("", "n", "r", "s")
]


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with English function words."""
    function_words = "the of and to a in is that it for was on with as".split()
    tokens = [
        rng.choice(function_words) if rng.random() < 0.35 else word
        for word in words(rng, num_words)
    ]
    sentences = [
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], sources: Iterable[str | None] = ()
) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    sources = iter(sources)
    return table(
        spark,
        [(doc_id, text, next(sources, "web")) for doc_id, text in enumerate(texts)],
    )


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (doc_id, text, None, source, None if text is None else len(text))
        for doc_id, text, source in rows
    ]
    return create_summary_df(spark, full_rows, SCHEMA).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def collect_by_id(result_df: DataFrame, key: str = "doc_id") -> dict:
    rows = result_df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def assert_leading_columns_match_sql(
    result_df: DataFrame, sql: str, data_dir: str
) -> None:
    """Assert that the DataFrame's leading columns have the same names and rows as the DuckDB query."""
    with duckdb.connect() as conn:
        for name in ("documents", "conversations"):
            conn.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(sql)
        assert result_df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(
            result_df.select(expected.columns).collect(), expected.fetchall()
        )
