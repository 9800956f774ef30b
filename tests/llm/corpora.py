"""Small synthetic corpora with the edge-case rows and columns that every operator must handle."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

BLANK_TEXTS = [None, "", " \n\t "]

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = """
    key doc content size shard slot score spans words bucket block start end ids host path rule verdict features
    label blob stretches signature n_turns rendered
""".split()


def words(seed: int, count: int) -> list[str]:
    """Generate seeded random words that are almost certain to be unique."""
    rng = Random(seed)
    return ["".join(rng.choices("ghijklmnopqrstuvwxyzé", k=7)) for _ in range(count)]


def generate_text(seed: int, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at the given positions replaced."""
    return " ".join(
        f"{word}x" if position in positions else word
        for position, word in enumerate(text.split())
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("theirs")
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (id, text) pairs, with extra columns to test for name collisions."""
    return with_clashing_columns(create_df(spark, rows, "doc_id long, text string"))


def read_sample_rows(folder: Path | str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()
