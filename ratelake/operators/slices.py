"""Cutting an ordered axis into slices of about equally many rows.

A window over `key` puts a hot key into one task. A window over `(key, slice)` does not: a slice
holds only its share of the whole table, however the keys are distributed. Operators then pass a
row or two per slice through a second, small window to stitch the slices together. The cuts
affect balance only; every choice of cuts gives the same result.
"""

import json
import math
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    from_json,
    get,
    lit,
    struct,
    unix_micros,
    when,
)

from ratelake.functions.hashing import hash_bucket
from ratelake.operators.balance import shuffle_partitions

SLICES_PER_TASK = 2
MAX_SLICES = 10_000
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class Slices:
    """Ascending cut points along `axis`, an expression of the SQL type `kind`.

    A value so common that it is cut at several times lies in one slice, unless `ties` divides its
    rows further along a second axis.
    """

    axis: Column
    cuts: tuple[float | dict, ...]
    ties: "Slices | None" = None
    kind: str = "double"

    @classmethod
    def of_values(cls, rows: DataFrame, *axes: Column) -> "Slices":
        """Cut at quantiles of the first axis, breaking ties by the others.

        This scans the axes right away, so pass the raw table rather than a costly result.
        """
        tasks = shuffle_partitions(rows.sparkSession)
        count = min(SLICES_PER_TASK * tasks, MAX_SLICES)
        values = rows.select(
            *(a.cast("double").alias(f"axis_{n}") for n, a in enumerate(axes))
        )
        # One summary per task rather than per file split keeps their merge small.
        quantiles = values.coalesce(tasks).approxQuantile(
            values.columns,
            [step / count for step in range(1, count)],
            relativeError=0.25 / count,
        )
        slices = None
        for axis, cuts in zip(reversed(axes), reversed(quantiles)):
            slices = cls(axis, tuple(sorted(filter(math.isfinite, cuts))), ties=slices)
        return slices

    @classmethod
    def of_times(cls, rows: DataFrame, time: str) -> "Slices":
        """Cut at quantiles of a timestamp column."""
        return cls.of_values(rows, unix_micros(time))

    @classmethod
    def of_order(cls, rows: DataFrame, *order: Column) -> "Slices":
        """Cut along a unique ordering by whole numbers and texts, at a sample of its values."""
        count = min(SLICES_PER_TASK * shuffle_partitions(rows.sparkSession), MAX_SLICES)
        axis = struct(*(column.alias(f"key_{n}") for n, column in enumerate(order)))
        keys = rows.select(axis.alias("key"))
        wanted = SAMPLES_PER_SLICE * count
        drawn = keys.filter(hash_bucket(keys.count() // wanted + 1, "key") == 0).take(
            2 * wanted
        )
        cuts = sorted(key for (key,) in drawn)[:: len(drawn) // count + 1][1:]
        return cls(axis, tuple(cut.asDict() for cut in cuts), kind=keys.dtypes[0][1])

    @property
    def count(self) -> int:
        """The number of slices."""
        return len(self.cuts) + 1

    @property
    def index(self) -> Column:
        """The slice of each row, counted from 0."""
        index = self._count_cuts(operator.le)
        if self.ties:
            lowest = self.first_index
            index = lowest + (
                (index - lowest + 1) * self.ties.index / self.ties.count
            ).cast("int")
        # Were the result nullable, a join on it would add a null check that searches again.
        return coalesce(index, lit(0))

    @property
    def first_index(self) -> Column:
        """The first slice that can hold each row's value, however its ties are broken."""
        return self._count_cuts(operator.lt)

    def _count_cuts(self, precedes: Callable[[Column, Column], Column]) -> Column:
        """Count the cuts that precede each row's value, by binary search."""
        if not self.cuts:
            return lit(0)
        cuts = from_json(lit(json.dumps(self.cuts)), f"array<{self.kind}>")
        steps = [2**power for power in reversed(range(len(self.cuts).bit_length()))]

        def advance(passed: Column, step: Column) -> Column:
            reached = precedes(get(cuts, passed + step - 1), self.axis)
            return when(reached, passed + step).otherwise(passed)

        return aggregate(lit(steps), lit(0), advance)
