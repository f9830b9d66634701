"""Sets of small numbers, such as the snapshots that hold a row, as bits of a few long columns.

Unlike a collected list, such a set has a fixed size. Spark can then aggregate in place in a hash table and needn't
sort rows by their grouping columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 62


class Bitset:
    """Sets of numbers from 1 to ``last``, in columns named ``<name>0``, ``<name>1`` and so on."""

    def __init__(self, last: int, name: str = "_held"):
        self.columns = [f"{name}{i}" for i in range((last - 1) // _BITS + 1)]

    def gathered(self, number: str) -> list[Column]:
        """Aggregates that put the column ``number`` of all rows in a set."""
        place = F.col(number) - 1
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % _BITS).cast("int"))
        return [F.bit_or(F.when(F.floor(place / _BITS) == i, bit).otherwise(F.lit(0).cast("long"))).alias(c) for i, c in enumerate(self.columns)]

    def united(self) -> list[Column]:
        """Aggregates that unite the sets of all rows."""
        return [F.bit_or(c).alias(c) for c in self.columns]

    def size(self) -> Column:
        return sum((F.bit_count(c) for c in self.columns[1:]), F.bit_count(self.columns[0]))

    def numbers(self) -> Column:
        """The set as a sorted array."""
        bits = F.sequence(F.lit(0), F.lit(_BITS - 1))
        held = lambda word: F.filter(bits, lambda b: F.call_function("shiftright", F.col(word), b).bitwiseAND(1) == 1)
        shifted = lambda word, by: F.transform(held(word), lambda b: b + by)
        return F.concat(*(shifted(word, _BITS * i + 1) for i, word in enumerate(self.columns)))


def last_number(df: DataFrame, column: str) -> int:
    """The largest number in a column of a small stored table; 1 if there is none."""
    return df.agg(F.max(column)).first()[0] or 1
