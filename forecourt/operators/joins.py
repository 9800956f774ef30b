"""Scalable, skew-tolerant many-to-one joins.

A lookup table is broadcast only when its size is within ``spark.sql.autoBroadcastJoinThreshold``.
Otherwise both sides are shuffled, and hot keys are salted across multiple tasks. Adaptive query
execution can also split skewed partitions, but not when the lookup table is an aggregate or the join
feeds one, which is the usual case here.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from forecourt.operators.frequent import find_frequent_values
from forecourt.runtime.scratch import materialise
from forecourt.runtime.session import get_shuffle_partitions

_PROFILE_FRACTION = 0.01
# Each salt bucket of a hot key holds at most a quarter of an average shuffle partition.
_SALTS_PER_PARTITION = 4


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for ``table``, which is based on its source files."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within the broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


def materialize_for_size_estimate(table: DataFrame) -> DataFrame:
    """Materialize a small aggregate of large data to get its true size, unless it can already be broadcast."""
    return table if fits_broadcast(table) else materialise(table)


def find_hot_keys(df: DataFrame, *keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each skewed join key to the number of salt buckets it needs.

    Each entry in ``keys`` lists the columns of one join, and a single scan profiles them all. At most four
    hashes per join and shuffle partition are collected, regardless of the size of ``df``. They come from a
    sample, which affects only partitioning: every row is still joined.
    """
    if not keys:
        return {}
    total_salts = (
        get_shuffle_partitions(df.sparkSession) * _SALTS_PER_PARTITION * len(keys)
    )
    sample = df.select(*dict.fromkeys(chain(*keys))).sample(
        fraction=_PROFILE_FRACTION, seed=0
    )
    frequent_keys = find_frequent_values(
        sample, explode(array(*map(_key_hash, keys))), 1 / total_salts
    )
    hot_keys = frequent_keys.filter(col("row_count") > 1).collect()
    return {
        key.value: math.ceil(key.row_count * total_salts / key.total)
        for key in hot_keys
    }


def _key_hash(columns: Sequence[str]) -> Column:
    return xxhash64(lit(",".join(columns)), *columns)


def _requires_shuffle(df: DataFrame, table: DataFrame) -> bool:
    return not (fits_broadcast(table) or fits_broadcast(df))


class KeyJoin:
    """A reusable strategy for joining to a lookup table that is unique on the join keys.

    The strategy is chosen once from ``df`` and ``table``, and can then be applied to any DataFrames with the
    same keys, such as later joins in a chain or later iterations. Pass ``hot`` to reuse a precomputed
    result of :func:`find_hot_keys`.
    """

    def __init__(
        self,
        df: DataFrame,
        table: DataFrame,
        on: str | Sequence[str],
        null_safe: bool = False,
        hot: Mapping[int, int] | None = None,
    ):
        self._keys = [on] if isinstance(on, str) else list(on)
        self._null_safe = null_safe
        self._broadcasts = fits_broadcast(table)
        if hot is None and _requires_shuffle(df, table):
            hot = find_hot_keys(df, self._keys)
        self._hot_keys = None
        if hot:
            salt_counts = pa.table({"_hash": list(hot), "_pieces": list(hot.values())})
            self._hot_keys = df.sparkSession.createDataFrame(salt_counts)

    def __call__(self, df: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to ``table``. ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        if self._broadcasts:
            return self._join(df, broadcast(table), self._keys, how)
        if self._hot_keys is None:
            return self._join(df, table, self._keys, how)
        num_salts = coalesce("_pieces", lit(1))
        # The input partition id distinguishes duplicate rows. Unlike a random salt, it is stable across retries.
        salted_df = self._salted(
            df, pmod(xxhash64(spark_partition_id(), *df.columns), num_salts)
        )
        replicated_table = self._salted(table, explode(sequence(lit(0), num_salts - 1)))
        # Put the salt first: the join sorts much faster on a number than on ids with a common prefix.
        return self._join(
            salted_df, replicated_table, ["_salt", *self._keys], how
        ).drop("_salt")

    def _salted(self, df: DataFrame, salt_bucket: Column) -> DataFrame:
        """Add ``_salt``, a hash of the row's join key and its ``salt_bucket``."""
        return (
            df.join(
                broadcast(self._hot_keys), _key_hash(self._keys) == col("_hash"), "left"
            )
            .withColumn("_piece", salt_bucket)
            .withColumn("_salt", xxhash64(*self._keys, "_piece"))
            .drop("_hash", "_pieces", "_piece")
        )

    def _join(
        self, df: DataFrame, table: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        right_keys = {key: f"_their_{key}" for key in keys}
        conditions = [
            (
                col(key).eqNullSafe(col(right_key))
                if self._null_safe
                else col(key) == col(right_key)
            )
            for key, right_key in right_keys.items()
        ]
        return df.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
            *right_keys.values()
        )


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table that is unique on ``on``. With ``null_safe``, null keys match each other."""
    return KeyJoin(df, table, on, null_safe)(df, table, how)


def lookup_all(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join several lookup tables, each unique on the column it is keyed by. The row count is preserved."""
    hot_keys = find_hot_keys(
        df, *[[key] for key, table in tables.items() if _requires_shuffle(df, table)]
    )
    result = df
    for key, table in tables.items():
        result = KeyJoin(df, table, key, hot=hot_keys)(result, table)
    return result
