"""Keep task sizes bounded as data grows, for jobs that sort or group nearly every row.

Spark sizes partitions by compressed bytes, but a sales record is about twenty times larger in a sort or
hash table. With the default settings, a single such task needs gigabytes of memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime.session import session_settings, get_shuffle_partitions

SCAN_BYTES_PER_TASK = 8 << 20
SHUFFLE_BYTES_PER_TASK = 16 << 20

_UNKNOWN_SIZE = 2**63 - 1


@contextmanager
def small_tasks(
    *inputs: DataFrame, shuffle_bytes: int = SHUFFLE_BYTES_PER_TASK
) -> Iterator[None]:
    """Temporarily configure Spark so that task count, rather than task size, scales with ``inputs``.

    Settings that already give smaller tasks are preserved. Spark reads them at execution time, so results must
    be written inside the block. Until it exits they apply to each input's entire session; a micro-batch has
    its own session.
    """
    num_tasks = math.ceil(
        sum(map(_estimate_source_bytes, inputs)) / SCAN_BYTES_PER_TASK
    )
    with ExitStack() as stack:
        for spark in {df.sparkSession for df in inputs}:
            stack.enter_context(
                session_settings(
                    spark, _get_parallelism_settings(spark, num_tasks, shuffle_bytes)
                )
            )
        yield


def _get_parallelism_settings(
    spark: SparkSession, num_tasks: int, shuffle_bytes: int
) -> dict[str, str]:
    limits = {
        "spark.sql.files.maxPartitionBytes": SCAN_BYTES_PER_TASK,
        # Downstream scans cannot split a Parquet row group.
        "parquet.block.size": SCAN_BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffle_bytes,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = (
        {"spark.sql.shuffle.partitions": str(num_tasks)}
        if num_tasks > get_shuffle_partitions(spark)
        else {}
    )
    for key, limit in limits.items():
        settings[key] = str(
            min(parse_bytes(spark.conf.get(key, None) or str(limit)), limit)
        )
    return settings


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the source tables of ``rows``. Spark's estimate for a join would be their product."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)
