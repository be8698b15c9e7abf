"""Find string pairs with an edit distance of 1 without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, length, lit, sequence

from chainmart.operators.lookup import lookup_join


def find_single_edit_pairs(df: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Return the string pairs in each group that differ by inserting, deleting or substituting exactly one code point.

    `df` must be unique on `group_col` and `text_col`. The result has one row per pair, with `group_col`, ``text_a`` and
    ``text_b``.

    Each string is split into a prefix and suffix around every character. Two strings differ by a substitution if they
    share both at the same position, and by an insertion if one's prefix and suffix concatenate to the other. Rows are
    joined only on those conditions, so cost scales with string length and the number of true pairs, however many strings
    share a prefix or suffix. Candidate generation shuffles only 64-bit hashes; a Levenshtein check removes collisions.
    """
    texts_df = df.selectExpr(
        group_col, f"{text_col} AS text", f"xxhash64({group_col}, {text_col}) AS id"
    )
    prefix = "substring(text, 1, cut - 1)"
    suffix = "substring(text, cut + 1)"
    splits_df = texts_df.filter("text != ''").withColumn(
        "cut", explode(sequence(lit(1), length("text")))
    )

    # Force a sort-merge join: Spark estimates the exploded rows at the size of their input and might broadcast them.
    signatures_df = splits_df.selectExpr(
        f"xxhash64({group_col}, cut, {prefix}, {suffix}) AS hole", "id"
    ).hint("merge")
    substitutions_df = (
        signatures_df.toDF("hole", "id_a")
        .join(signatures_df.toDF("hole", "id_b"), "hole")
        .filter("id_a < id_b")
    )
    deletions_df = splits_df.selectExpr(
        f"xxhash64({group_col}, concat({prefix}, {suffix})) AS id_a", "id AS id_b"
    )

    candidates_df = substitutions_df.drop("hole").unionByName(deletions_df)
    candidates_df = lookup_join(
        candidates_df, texts_df.toDF(group_col, "text_a", "id_a"), ["id_a"], "inner"
    )
    candidates_df = lookup_join(
        candidates_df,
        texts_df.toDF(group_col, "text_b", "id_b"),
        [group_col, "id_b"],
        "inner",
    )
    return (
        candidates_df.select(group_col, "text_a", "text_b")
        .filter("levenshtein(text_a, text_b, 1) = 1")
        .distinct()
    )
