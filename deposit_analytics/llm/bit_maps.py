"""Membership tests against a bit map of fixed size, as column expressions.

A test against a set of any size then needs no join. Values outside the set pass
if they share a bit with one inside, so an exact test follows where it matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _slot(value: Column, slots: int) -> Column:
    return F.shiftrightunsigned(value, 6).bitwiseAND(slots - 1).cast("int")


def bit_map(values: DataFrame, column: str, slots: int) -> Column:
    """The hashes in ``column`` as a constant array of ``slots`` (a power of two)
    64-bit numbers; at most one row per slot reaches the driver."""
    bit = F.expr(f"shiftleft(1L, CAST(`{column}` & 63 AS INT))")
    rows = (values.groupBy(_slot(F.col(column), slots).alias("slot"))
            .agg(F.bit_or(bit).alias("bits")).collect())
    bits = dict(map(tuple, rows))
    return F.split(F.lit(",".join(str(bits.get(i, 0)) for i in range(slots))), ",").cast("array<bigint>")


def may_hold(bits: Column, value: Column, slots: int) -> Column:
    """Whether the bit of ``value``, a hash, is set."""
    return F.getbit(F.get(bits, _slot(value, slots)), value.bitwiseAND(63).cast("int")) == 1
