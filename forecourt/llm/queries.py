"""Queries that apply each corpus operator to a full table. Most take a Spark session and the corpus directory.

Where an operator returns full texts, the query returns their digests, which are easy to compare between runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from forecourt.llm import chat
from forecourt.llm.decontamination import flag_contamination
from forecourt.llm.language import identify_languages, train_language_model
from forecourt.llm.near_duplicates import JaccardJoin
from forecourt.llm.neighbours import NeighbourSearch
from forecourt.llm.secret_scan import BASE_RULES, SecretLedger
from forecourt.llm.sharding import assign_shards
from forecourt.llm.substrings import remove_repeated_substrings
from forecourt.llm.tokenizer import PieceTokenizer
from forecourt.llm.urls import UrlRule, filter_urls, train_url_classifier


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, excluding a 20% ``held_out`` split from model training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, sf_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[UrlRule]
) -> DataFrame:
    """Allow or block each page's URL using ``rules``, falling back to a classifier trained on ``labelled``."""
    classified = filter_urls(pages, train_url_classifier(labelled), rules)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, then digest the turns and trainable text parsed back from them.

    ``formatted_chars`` is the length of the full conversation in the chat template, and ``example_chars`` is
    the total length of its examples.
    """
    full_text = when(col("is_whole"), col("text"))
    examples = chat.expand_conversations(turns, keep_unanswered=True).withColumn(
        "turns", chat.parse_turns(full_text)
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    example_stats = examples.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        struct("n_turns", chat.trainable_text().alias("text")).alias("reply"),
        length("text").cast("long").alias("chars"),
    )
    replies = array_join(sort_array(collect_list("reply"))["text"], "")
    return example_stats.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        length(replies).cast("long").alias("loss_chars"),
        _sha256(replies).alias("loss_sha256"),
        F.max("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
        F.sum("chars").alias("example_chars"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return JaccardJoin(read_table(spark, sf_dir, "documents")).classes()


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and highest similarity."""
    flagged = flag_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    similarity = coalesce(array_max("matches.similarity"), lit(0.0))
    return flagged.select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        similarity.alias("similarity"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base kinds, and spans for all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned = SecretLedger(spark).scan(read_table(spark, sf_dir, "documents"))
    return scanned.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        _sha256(format_spans(filter_spans(*base_kinds))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    tokenizer = PieceTokenizer(spark)
    return tokenizer.tokenize(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(tokenizer.decode(col("ids"))).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of the remaining words."""
    remaining_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_substrings(
        read_table(spark, sf_dir, "documents"), window_words=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(remaining_text).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, grouped by language, source and length."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    )
    balance_strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assigned = assign_shards(docs, ["lang", "source", "n_chars"], shards=16)
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def nearest_embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the 20 approximate nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return NeighbourSearch(
        vectors, vectors.filter(col("vec_id") % 20 == 0), count=20
    ).approximate()


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
