"""Exact positions, running totals and equal-count buckets in a total order.

Spark evaluates a window without ``PARTITION BY`` in a single task.  That is
fine for a few dozen months, but not for one row per patient or per distinct
diagnosis text.  Here the rows are range-partitioned on the order keys (Spark
samples the keys to pick balanced boundaries), each range is numbered and
summed on its own, and the per-range totals -- one row per range, a bound we
choose -- are turned into offsets and broadcast back.  Every step runs in
parallel and the result is exact.

The order keys must make the order total (include a unique tie-breaker), so
that positions do not depend on how rows arrive.  The range-numbered rows are
checkpointed: the sampled boundaries of two separate shuffles would differ.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.session import checkpoint_root, shuffle_partitions


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    running: Mapping[str, Column] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``position`` (0-based), ``row_count`` (all rows) and, for each
    ``name -> expr`` in ``running``, ``name`` (running sum of ``expr`` up to and
    including the row) and ``name + '_total'`` (sum over all rows)."""
    running = dict(running or {})
    n_ranges = ranges or shuffle_partitions(df.sparkSession)
    checkpoint_root(df.sparkSession)
    # Range boundaries come from a sample taken when the shuffle runs; every use
    # of the numbered ranges must see the same boundaries, so they are written
    # once to the checkpoint folder and read from there.
    ranged = (
        df.repartitionByRange(n_ranges, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    )
    for name, expr in running.items():
        ranged = ranged.withColumn(f"_v_{name}", expr)

    per_range = ranged.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{name}").alias(f"_s_{name}") for name in running]
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    # One row per range (n_ranges rows at most), so the offsets table has a fixed size bound.
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(everything).alias("row_count"),
        *[F.sum(f"_s_{name}").over(before).alias(f"_o_{name}") for name in running],
        *[F.sum(f"_s_{name}").over(everything).alias(f"{name}_total") for name in running],
    )

    within = Window.partitionBy("_range").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_pos", F.row_number().over(within) - 1)
    for name in running:
        local = local.withColumn(f"_r_{name}", F.sum(f"_v_{name}").over(upto))

    out = local.join(F.broadcast(offsets), "_range").withColumn("position", F.col("_off") + F.col("_pos"))
    for name in running:
        # A null running sum before this range means nothing was summed yet.
        prior = F.col(f"_o_{name}")
        mine = F.col(f"_r_{name}")
        out = out.withColumn(name, F.when(prior.isNull(), mine).when(mine.isNull(), prior).otherwise(prior + mine))
    drop = ["_range", "_off", "_pos"] + [f"_{p}_{name}" for name in running for p in ("v", "o", "r")]
    return out.drop(*drop)


def equal_count_buckets(df: DataFrame, order: Sequence[Column], buckets: int, name: str = "bucket") -> DataFrame:
    """Exact ``NTILE(buckets)`` over a total order, as an ``int`` column ``name``.

    With ``N`` rows, ``q, r = divmod(N, buckets)``: the first ``r`` buckets hold
    ``q + 1`` rows and the rest ``q``, numbered from 1 in order.
    """
    pos = global_positions(df, order)
    n = F.col("row_count")
    q = F.floor(n / F.lit(buckets)).cast("long")
    r = n - q * F.lit(buckets)
    cut = r * (q + F.lit(1))
    i = F.col("position")
    first = F.floor(i / (q + F.lit(1))) + F.lit(1)
    rest = r + F.floor((i - cut) / F.when(q > 0, q).otherwise(F.lit(1))) + F.lit(1)
    bucket = F.when(i < cut, first).otherwise(rest).cast("int")
    return pos.withColumn(name, bucket).drop("position", "row_count")
