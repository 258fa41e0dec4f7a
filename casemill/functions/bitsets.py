"""Phenotype sets encoded as BIGINT bitsets.

Each definition has a 0-based `slot`. Slots are grouped into blocks of 64, and within a `block` a
set of phenotypes is one integer. One (person, block) row therefore replaces 64 (person, phenotype)
rows, which avoids shuffling the full person-by-phenotype matrix.

Set operations use SQL: `a & b` is the intersection, `a | b` the union, `a & ~b` the difference.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_SIZE = 64

SLOT_BLOCK_SQL = f"int(slot DIV {BLOCK_SIZE})"
SLOT_BITMASK_SQL = f"shiftleft(1L, slot % {BLOCK_SIZE})"


def contains(bitset: str) -> Column:
    """Check whether the row's `slot` is in `bitset`, which must belong to the slot's block."""
    return F.expr(f"getbit({bitset}, slot & {BLOCK_SIZE - 1}) = 1")


def union_where(bitset: str, condition: str) -> str:
    """Return aggregate SQL that unions the bitsets of matching rows; empty if no row matches."""
    return f"bit_or(if({condition}, {bitset}, 0L))"


def sum_per_bit(template: str) -> str:
    """Return aggregate SQL for an array with the sum of `template` at each bit position.

    The position replaces `{bit}`. This sums values per phenotype without exploding the rows first.
    """
    return f"array({', '.join(f'sum({template.format(bit=bit)})' for bit in range(BLOCK_SIZE))})"


def count_per_bit(bitset: str) -> str:
    """Return aggregate SQL for an array with the number of rows that have each bit set."""
    return sum_per_bit(f"getbit({bitset}, {{bit}})")


def explode_slot_arrays(df: DataFrame, *array_cols: str) -> DataFrame:
    """Explode to one row per `slot` in the block, replacing each array with that slot's element."""
    return df.selectExpr(
        "*", f"explode(sequence(0, {BLOCK_SIZE - 1})) AS bit"
    ).selectExpr(
        f"* EXCEPT (bit, {', '.join(array_cols)})",
        f"block * {BLOCK_SIZE} + bit AS slot",
        *(f"{name}[bit] AS {name}" for name in array_cols),
    )


def explode_bitset(df: DataFrame, bitset: str) -> DataFrame:
    """Explode to one row per set bit, identified by a new `slot` column. Does not shuffle."""
    return (
        df.where(f"({bitset}) != 0")
        .selectExpr("*", f"explode(sequence(0, {BLOCK_SIZE - 1})) AS bit")
        .where(f"getbit({bitset}, bit) = 1")
        .selectExpr("* EXCEPT (bit)", f"block * {BLOCK_SIZE} + bit AS slot")
    )
