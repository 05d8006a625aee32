"""Mix the sources of a corpus to target weights.

Every source gets a share of the words by its weight, but no more than it can
give when each of its documents is taken a bounded number of times.  What a
source cannot give goes to the others by weight.  The rate of a source is its
target over its size: each document is taken ``floor(rate)`` times, and once
more with the remaining fraction as its probability, drawn from a hash of its
id so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.common import broadcast_if_small, read, stored

#: A document is taken so many times at most.
MOST_REPEATS = 3
#: Weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: A table of sources is broadcast up to so many rows.
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a table with one row per source: ``source``, ``source_size``, ``weight``.

    The targets add up to all sizes.  Sources fill up in order of ``source_size / weight``: those that reach
    ``most_repeats`` times their size first stop there, and the rest share what is left by weight.  Sources
    without words get 0.  The work is on one row per source.
    """
    limit = F.col("source_size") * F.lit(most_repeats).cast("double")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    # Words for each unit of weight, if the sources before this one are full and this one and later ones are not.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(fuller), F.lit(0.0))
    rated = sources.select(
        "*",
        (left / F.sum("weight").over(rest)).alias("_level"),
        limit.alias("_limit"),
        F.row_number().over(order).alias("_place"),
    )
    # The first source that stays under its limit sets the level for itself and all later ones.
    fits = F.col("_level") * F.col("weight") <= F.col("_limit")
    level = F.min(F.when(fits, F.struct("_place", "_level"))).over(everything)["_level"]
    target = F.least(F.coalesce(level * F.col("weight"), F.col("_limit")), F.col("_limit"))
    return rated.withColumn("target", target).drop("_level", "_limit", "_place")


def repeats(target: Column, source_size: Column, key: Column, seed: int = 42) -> Column:
    """How often a document is taken: the whole part of its source's rate, and one more by a hash of ``key``."""
    rate = F.when(source_size > 0, target / source_size).otherwise(0.0)
    drawn = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long")).cast("long")


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``repeats`` to documents (``doc_id``, ``text``, ``source``).

    Sources in order of their names (null last) have the given weights in turn.  Null texts have size 0.
    Repeated rows count and are drawn alike.  Columns of ``documents`` with one of the new names are replaced.
    """
    new = ("size", "source_size", "target", "repeats")
    rows = documents.drop(*new).withColumn("size", word_count(F.col("text")))
    own = "_source"
    while own in rows.columns:
        own = f"_{own}"
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double"))
    targets = stored(source_targets(weighted, most_repeats), "source-targets").select(
        F.col("source").alias(own), "source_size", "target"
    )
    mixed = rows.join(broadcast_if_small(targets, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col(own)))
    taken = repeats(F.col("target"), F.col("source_size"), F.col("doc_id"))
    return mixed.withColumn("repeats", taken).select(*rows.columns, "source_size", "target", "repeats")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every row of ``documents``."""
    return mix(read(spark, tables_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source"
    )
