"""Find all string pairs at edit distance 1 without a cross join.

Each string is expanded into patterns by replacing one character with a wildcard or inserting a wildcard.
Two distinct strings share a pattern if and only if they differ by one insertion, deletion or substitution.
A self-join on patterns therefore yields only matches, and the cost is the total string length plus the
output size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    substr,
    xxhash64,
)

from forecourt.operators.joins import lookup_all
from forecourt.runtime.scratch import materialise

CHUNK_SIZE = 64


def find_one_edit_pairs(
    df: DataFrame, column: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the row pairs at edit distance 1 on ``column``, which must be unique and non-null.

    Every column appears twice, suffixed ``_a`` for the string that sorts first and ``_b`` for the other.
    """
    # Repartition across all cores before exploding each string into its patterns.
    repartitioned = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, xxhash64(column)
    )
    indexed_df = materialise(
        repartitioned.withColumn("text_no", monotonically_increasing_id())
    )
    patterns = _hash_wildcard_patterns(indexed_df, col(column), chunk_size)
    matches = (
        patterns.toDF("text_no_a", "pattern")
        .join(patterns.toDF("text_no_b", "pattern").hint("merge"), "pattern")
        .filter(col("text_no_a") != col("text_no_b"))
        .drop("pattern")
        .distinct()
    )
    lookups = {
        f"text_no_{side}": indexed_df.toDF(
            *[f"{name}_{side}" for name in indexed_df.columns]
        )
        for side in "ab"
    }
    a, b = col(f"{column}_a"), col(f"{column}_b")
    # Patterns are joined by hash; the Levenshtein check filters out rare collisions.
    return (
        lookup_all(materialise(matches), lookups)
        .filter((a < b) & (levenshtein(a, b, 1) == 1))
        .drop(*lookups)
    )


def _hash_wildcard_patterns(
    indexed_df: DataFrame, text: Column, chunk_size: int
) -> DataFrame:
    """Return ``text_no`` and a hash for each wildcard pattern of the string.

    The prefix and suffix around the wildcard's chunk are hashed once per chunk, which avoids rehashing
    a long string for every character.
    """
    # ``taken`` is the number of characters the wildcard replaces: 1 for a substitution, 0 for an insertion.
    wildcard_width = col("taken")
    start = col("start")
    offset = col("offset")
    body = col("body")
    last_position = length(text) - wildcard_width
    body_length = wildcard_width + (chunk_size - 1)
    chunks = (
        indexed_df.withColumn("taken", explode(lit([0, 1])))
        .filter(last_position >= 0)
        .withColumn("start", explode(sequence(lit(0), last_position, lit(chunk_size))))
        .select(
            "text_no",
            "taken",
            xxhash64(left(text, start), substr(text, start + body_length + 1)).alias(
                "surroundings"
            ),
            substr(text, start + 1, body_length).alias("body"),
            least(last_position - start, lit(chunk_size - 1)).alias("last_offset"),
        )
    )
    return chunks.withColumn("offset", explode(sequence(lit(0), "last_offset"))).select(
        "text_no",
        xxhash64(
            "surroundings",
            left(body, offset),
            substr(body, offset + wildcard_width + 1),
        ),
    )
