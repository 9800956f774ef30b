"""Ordered pipeline stages that convert raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the other corpus tables.
All stages except the last preserve the input columns. Every stage accepts nulls in any column, duplicate rows
and empty input; see each stage's docstring for how they are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from forecourt.llm.decontamination import decontaminate
from forecourt.llm.frames import release_unused_broadcasts, checkpoint_and_clean_shuffle
from forecourt.llm.language import filter_by_language, train_language_model
from forecourt.llm.near_duplicates import JaccardJoin
from forecourt.llm.queries import read_table
from forecourt.llm.secret_scan import SecretLedger
from forecourt.llm.tokenizer import PieceTokenizer
from forecourt.runtime.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_cleanup(stage: Stage) -> Stage:
    """Release unused broadcasts before a stage runs, so memory usage does not accumulate across stages."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_unused_broadcasts(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_memory_cleanup
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop those that clearly match no known language.

    Texts that are null or contain no letters are dropped. Documents without a ``lang`` are classified by their
    text like any other, but if none is labelled, no language can be identified and all documents are dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


@_with_memory_cleanup
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are all kept."""
    return JaccardJoin(docs).representatives()


@_with_memory_cleanup
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark table in ``sf_dir``. Texts without words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


@_with_memory_cleanup
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in all texts and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return (
        SecretLedger(spark)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


@_with_memory_cleanup
def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``. Null or empty text encodes to just the EOS id."""
    return PieceTokenizer(spark).tokenize(docs).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
