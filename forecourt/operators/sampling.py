"""Deterministic sampling that depends only on the data and seed, not on row order, partitioning or retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    isnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from forecourt.functions.sales import row_count
from forecourt.operators.ranking import top_per_group

_UNIFORM_BITS = 52


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum without replacement, adding ``draw_no`` and ``stratum_rows``.

    Each row gets an exponentially distributed arrival time derived from a hash of its values, and the earliest
    arrivals are selected. Duplicate rows need independent times, but only the first ``sample_size`` can be
    selected. They are therefore counted rather than enumerated: with n copies remaining, the arrival rate is n.
    """
    # xxhash64 skips nulls, so also hash each column's null indicator.
    row_hash = xxhash64(lit(seed), *df.columns, *map(isnull, df.columns))
    distinct_df = (
        df.groupBy(df.columns)
        .agg(row_count("_copies"))
        .withColumn("_identity", row_hash)
    )
    arrival_order = ["_arrival", "_identity"]
    # A row can be sampled only if its first copy is among the earliest first arrivals.
    candidates = top_per_group(
        distinct_df.withColumn("_arrival", _interarrival_time(lit(1))),
        strata,
        arrival_order,
        sample_size,
        "draw_no",
    )

    arrival_time = aggregate(
        sequence(lit(1), "_copy_no"),
        lit(0.0),
        lambda acc, copy_no: acc + _interarrival_time(copy_no),
    )
    exploded_df = candidates.withColumn(
        "_copy_no", explode(sequence(lit(1), least("_copies", lit(sample_size))))
    )
    sampled_df = top_per_group(
        exploded_df.withColumn("_arrival", arrival_time),
        strata,
        arrival_order,
        sample_size,
        "draw_no",
    )

    stratum_counts = df.groupBy(*strata).agg(row_count("stratum_rows"))
    # Join on a struct because its fields are compared null-safely.
    stratum_key = struct(*strata).alias("_stratum")
    result = sampled_df.select("*", stratum_key).join(
        stratum_counts.select(stratum_key, "stratum_rows"), "_stratum"
    )
    return result.select(*df.columns, "draw_no", "stratum_rows")


def _interarrival_time(copy_no: Column) -> Column:
    """Return the time between copy ``copy_no`` of a row and the previous copy, or time zero for the first."""
    bits = shiftrightunsigned(
        xxhash64("_identity", copy_no.cast("long")), 64 - _UNIFORM_BITS
    )
    return -log((bits + 0.5) / 2.0**_UNIFORM_BITS) / (col("_copies") - copy_no + 1)
