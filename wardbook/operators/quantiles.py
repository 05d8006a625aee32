"""Exact percentiles per group from a value histogram.

Lengths of stay take few distinct values, so each group is first reduced to
``(value, count)`` pairs with a partial aggregation (hot groups are combined
map-side).  A window over one group's histogram then yields cumulative counts,
from which the values at any sorted index can be read.  No group's raw rows
are ever collected in one place.

For ``m`` values sorted ascending and a probability ``p``:

* the interpolated percentile is at position ``p * (m - 1)``, linearly
  between its two neighbours (``percentile_cont``); computed in exact decimal
  arithmetic, then returned as a double;
* the lower-index percentile is the value at index ``floor(p * (m - 1))``.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EXACT = T.DecimalType(38, 10)


def value_histogram(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``groups + [value, 'count']``, with null values in a bucket of their own."""
    return df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("count"))


def exact_percentiles(
    histogram: DataFrame,
    groups: Sequence[str],
    value: str,
    interpolated: dict[str, float] | None = None,
    lower: dict[str, float] | None = None,
    total: str | None = None,
) -> DataFrame:
    """Percentiles from a histogram with columns ``groups + [value, 'count']``.

    ``interpolated`` and ``lower`` map output names to probabilities.  A null
    ``value`` bucket is allowed: it is left out of the percentiles (a group with
    only nulls gets nulls) but counted in ``total``, when that output name is
    given.  Output: one row per group with the requested columns.
    """
    interpolated = interpolated or {}
    lower = lower or {}
    w = Window.partitionBy(*groups).orderBy(value)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    known = F.when(F.col(value).isNotNull(), F.col("count")).otherwise(F.lit(0))
    h = (
        histogram.withColumn("_known", known)
        .withColumn("_cum", F.sum("_known").over(upto))
        .withColumn("_m", F.sum("_known").over(whole))
        .withColumn("_prev", F.col("_cum") - F.col("_known"))
    )

    def at_index(idx) -> F.Column:
        # The known value whose run of sorted positions [_prev, _cum) contains idx.
        hit = F.col(value).isNotNull() & (F.col("_prev") <= idx) & (idx < F.col("_cum"))
        return F.min(F.when(hit, F.col(value)))

    aggs = [F.sum("count").alias(total)] if total else []
    for name, p in {**interpolated, **lower}.items():
        pos = (F.col("_m") - F.lit(1)).cast(_EXACT) * F.lit(Decimal(str(p)))
        h = h.withColumn(f"_pos_{name}", pos).withColumn(f"_lo_{name}", F.floor(pos)).withColumn(
            f"_hi_{name}", F.ceil(pos)
        )
        aggs += [
            F.first(f"_pos_{name}").alias(f"_pos_{name}"),
            at_index(F.col(f"_lo_{name}")).alias(f"_vlo_{name}"),
            at_index(F.col(f"_hi_{name}")).alias(f"_vhi_{name}"),
        ]
    res = h.groupBy(*groups).agg(*aggs)
    out = [total] if total else []
    for name in interpolated:
        vlo = F.col(f"_vlo_{name}").cast(_EXACT)
        vhi = F.col(f"_vhi_{name}").cast(_EXACT)
        frac = F.col(f"_pos_{name}") - F.floor(F.col(f"_pos_{name}"))
        out.append((vlo + frac * (vhi - vlo)).cast("double").alias(name))
    for name in lower:
        out.append(F.col(f"_vlo_{name}").cast("double").alias(name))
    return res.select(*groups, *out)
