"""Column expressions for computing SimHash fingerprints of word windows and searching them by multi-index hashing.

See Charikar (2002) for SimHash, and Norouzi, Punjani and Fleet (2012) for the index: fingerprints within a
Hamming radius r differ in at most r // 4 bits of one of their four blocks. Indexing each stored block with all
its variants within that distance lets four equality lookups find every fingerprint within the radius.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_count, expr, shiftrightunsigned

from forecourt.runtime.session import session_settings

MAX_WIDTH = 127
"""Votes are counted in the bytes of a long, which a wider window would overflow."""

BLOCKS = 4
_BLOCK_BITS = 16
_BYTE_LSB_MASK = 0x0101010101010101
_NIBBLE_LSB_MASK = 0x1111111111111111
# A nibble can count to 15, but the top nibble must not set the sign bit or the sum would overflow.
_VOTES_PER_NIBBLE = 7


def simhash(
    hashes_col: str,
    start_col: str,
    width_col: str,
    max_width: int,
    ordered: bool = False,
) -> Column:
    """Compute the SimHash of the slice of ``hashes_col`` with offset ``start_col`` and length ``width_col``.

    Each of the 64 bits is set by a majority vote of the elements. Votes for sixteen bits at a time are summed in
    the nibbles of one long, then widened to bytes. The loop over at most ``max_width`` elements is unrolled,
    because Spark generates code for plain arithmetic but interprets higher-order array functions.

    With ``ordered``, each element is bit-rotated by its index in the window. Otherwise a common word that occurs a
    few times dominates the vote in a narrow window, and unrelated windows get similar fingerprints.
    """
    if not 0 < max_width <= MAX_WIDTH:
        raise ValueError(f"A window has 1 to {MAX_WIDTH} elements.")
    elements = [
        f"if({i} < {width_col}, coalesce({hashes_col}[{start_col} + {i}], 0L), 0L)"
        for i in range(max_width)
    ]
    if ordered:
        elements = [
            f"({element} << {i % 64} | {element} >>> {-i % 64})"
            for i, element in enumerate(elements)
        ]
    groups = [
        elements[offset : offset + _VOTES_PER_NIBBLE]
        for offset in range(0, max_width, _VOTES_PER_NIBBLE)
    ]

    def build_majority_sql(bit: int) -> str:
        """Build the SQL expression for fingerprint bits ``bit``, ``bit + 8`` and so on."""
        nibble_sums = [
            " + ".join(
                f"({element} >>> {bit % 4} & {_NIBBLE_LSB_MASK}L)" for element in group
            )
            for group in groups
        ]
        votes = " + ".join(
            f"(({total}) >>> {bit // 4 * 4} & {_BYTE_LSB_MASK * 0xF}L)"
            for total in nibble_sums
        )
        # Bias each byte counter so that it reaches 64 if and only if it has a strict majority.
        return f"((({votes} + (63 - ({width_col} >> 1)) * {_BYTE_LSB_MASK}L) >>> 6 & {_BYTE_LSB_MASK}L) << {bit})"

    return expr(" | ".join(map(build_majority_sql, range(8))))


def with_fingerprint(
    windows: DataFrame,
    hashes_col: str,
    start_col: str,
    width_col: str,
    max_width: int,
    ordered: bool = False,
) -> DataFrame:
    """Add the :func:`simhash` of each window as ``fingerprint``, with ANSI overflow checks disabled.

    The expression has hundreds of additions, none of which can overflow. Checking them nearly doubles scan time,
    and compiling the checks uses over 100 MB of off-heap memory per executor. An addition retains the ANSI mode it
    was created under, so the rest of the plan still follows the session setting.
    """
    with session_settings(windows.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        return windows.withColumn(
            "fingerprint", simhash(hashes_col, start_col, width_col, max_width, ordered)
        )


def block_keys(fingerprint: Column) -> Column:
    """Return a fingerprint's lookup keys: each block's bits, prefixed with the block index."""
    blocks = [
        shiftrightunsigned(fingerprint, block * _BLOCK_BITS) for block in range(BLOCKS)
    ]
    return array(
        *[
            bits.bitwiseAND(2**_BLOCK_BITS - 1) + (i << _BLOCK_BITS)
            for i, bits in enumerate(blocks)
        ]
    )


def block_probe_masks(radius: int) -> list[int]:
    """Return the XOR masks that expand stored :func:`block_keys` into all variants needed to cover ``radius``."""
    bit_flips = (
        bits
        for count in range(radius // BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_flips]


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))
