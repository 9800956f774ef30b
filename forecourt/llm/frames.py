"""DataFrame helpers shared by the corpus operators: row keys, repartitioning and checkpointing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import IntegralType

from forecourt.operators.joins import estimated_bytes
from forecourt.runtime.scratch import materialise
from forecourt.runtime.session import session_settings

_MIN_SPLIT_BYTES = 4 << 20


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint directory and delete its upstream shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so disk usage would grow with each step of a job.
    """
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialise(df)


def release_unused_broadcasts(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection to free broadcasts from earlier jobs and let the heap shrink.

    Spark only detects unused broadcasts through garbage collection, which it requests every 30 minutes.
    """
    spark.sparkContext._jvm.System.gc()


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if its input files are too small to yield one split per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimated_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``doc`` struct and add a unique ``key`` that preserves ``doc_id`` order.

    Unique integer IDs are used as keys directly. Otherwise rows get a surrogate key and are checkpointed once, with
    null IDs last and ties broken by text. The struct prevents name collisions between input and internal columns.
    """
    doc = struct("*").alias("doc")
    if isinstance(docs.select("doc_id").schema[0].dataType, IntegralType):
        row_count, distinct_id_count = docs.agg(
            count("*"), count_distinct("doc_id")
        ).first()
        if row_count == distinct_id_count:
            return spread(docs).select(col("doc_id").cast("long").alias("key"), doc)
    sorted_docs = docs.orderBy(asc_nulls_last("doc_id"), "text")
    return spread(
        checkpoint_and_clean_shuffle(
            sorted_docs.select(monotonically_increasing_id().alias("key"), doc)
        )
    )


def join_annotations(
    keyed_docs: DataFrame, doc_annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join the output of :func:`pack_with_key` to annotations that cover a large share of its rows.

    The annotations grow with the corpus, so they are never broadcast. This gives trial and full runs the same plan.
    """
    return keyed_docs.join(doc_annotations.hint("merge"), "key", how)


def unpack_doc(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct. ``extra_columns`` replace fields of the same name or are appended."""
    names = [
        name.lower() if name.lower() in extra_columns else name
        for name in df.schema["doc"].dataType.names
    ]
    columns = {name: col("doc")[name] for name in names} | extra_columns
    return df.select(*[column.alias(name) for name, column in columns.items()])
