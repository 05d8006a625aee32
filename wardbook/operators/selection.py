"""Equal-count groups by exact selection: find the few rows where groups begin instead of sorting all rows.

Each round counts the rows of a value range in a fixed number of equal steps and goes on in the step that
holds the wanted row.  A round is one pass with a partial aggregate; only the counts of the steps are gathered,
and the number of rounds depends on the width of the values, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.session import checkpoint_root

#: Steps that a range is counted in.
STEPS = 4096


def rows_at(df: DataFrame, columns: Sequence[str], positions: Sequence[int]) -> list[tuple[int, ...]]:
    """The values of whole-number ``columns`` in the rows at ``positions`` (from 0) if sorted by these columns.

    ``df`` is read several times, so it should be stored.  No column may hold nulls, or values as far apart as a
    64-bit number can't tell.
    """
    ends = df.agg(*[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("low", F.min), ("high", F.max))]).first()
    found: list[list[int]] = [[] for _ in positions]
    left = list(positions)  # place of each wanted row within its range
    for c in columns:
        ranges = [(ends[f"low_{c}"], ends[f"high_{c}"]) for _ in positions]
        while any(low < high for low, high in ranges):
            steps = []
            for i, (low, high) in enumerate(ranges):
                inside = F.col(c).between(low, high)
                for known, value in zip(columns, found[i]):
                    inside = inside & (F.col(known) == value)
                step = F.expr(f"(`{c}` - {low}) div {(high - low) // STEPS + 1}")
                steps.append(F.when(inside, F.struct(F.lit(i).alias("wanted"), step.alias("step"))))
            counted = df.select(F.explode(F.array_compact(F.array(*steps))).alias("at")).groupBy("at.wanted", "at.step").count()
            counts = sorted(map(tuple, counted.collect()))
            for i, (low, high) in enumerate(ranges):
                width = (high - low) // STEPS + 1
                for _, step, count in (x for x in counts if x[0] == i):
                    if left[i] < count:
                        ranges[i] = (low + step * width, min(high, low + (step + 1) * width - 1))
                        break
                    left[i] -= count
        for known, (low, _) in zip(found, ranges):
            known.append(low)
    return [tuple(x) for x in found]


def equal_count_groups(df: DataFrame, order: Sequence[str], groups: int, name: str = "bucket") -> DataFrame:
    """``df`` with its exact ``NTILE(groups)`` by the whole-number columns ``order`` in the column ``name``.

    The columns must make the order total and hold no nulls.  With ``N`` rows, the first ``N % groups`` groups hold
    one row more than the others.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    size, more = divmod(df.count(), groups)
    starts = [i * size + min(i, more) for i in range(1, groups) if size or i < more]
    place = F.lit(1)
    for first in rows_at(df, order, starts) if starts else []:
        reached = F.struct(*order) >= F.struct(*[F.lit(x).cast("long").alias(c) for c, x in zip(order, first)])
        place = place + reached.cast("int")
    return df.withColumn(name, place)
