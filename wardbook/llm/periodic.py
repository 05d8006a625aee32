"""Periodic runs: stretches of a text that repeat the same words over and over.

A run ends with a square (a stretch of words twice in a row) that the next word breaks.
Such a square of period ``p`` starts two suffixes, ``p`` words apart, that share exactly
``p`` words.  In the suffix array these lie in one interval of common prefix length ``p``,
on both sides of one of its borders.  For each border, the suffixes on the smaller side
look up whether the suffix ``p`` words before or after them lies on the other side.
Moving a square back for as long as the words agree gives its run, and squares of
multiples of a period merge into one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.common import pair_ranks, slices, split_words

#: Words of the shortest run.
LEAST_WORDS = 12
#: Text bytes that one step of a Python task searches at a time, and suffixes that it looks up at a time.
STEP_BYTES = 4 << 20
STEP_SUFFIXES = 1 << 20


def _shifted(ranks: np.ndarray, by: int) -> np.ndarray:
    """``ranks`` from ``by`` places later, filled up with the last entry."""
    return np.concatenate([ranks[by:], np.full(min(by, len(ranks)), ranks[-1])])


class Suffixes:
    """The sorted suffixes of a sequence, and how far two of its places agree.

    ``levels[k]`` ranks the stretches of ``2 ** k`` items from each place on, up to the first level without ties.
    A last entry, above all ranks, stands for the end.
    """

    def __init__(self, items: np.ndarray):
        self.size = len(items)
        end = np.iinfo(np.uint32).max
        ranks = np.unique(items, return_inverse=True)[1]
        self.levels = [np.append(ranks, end).astype(np.uint32)]
        while self.size and ranks.max() + 1 < self.size:
            ranks = pair_ranks(self.levels[-1], _shifted(self.levels[-1], 1 << (len(self.levels) - 1)))[:-1]
            self.levels.append(np.append(ranks, end).astype(np.uint32))
        self.rank = ranks
        self.order = np.argsort(ranks)

    def agree_after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Items that are equal from the different places ``i`` and ``j`` on."""
        n = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            n += (level[np.minimum(i + n, self.size)] == level[np.minimum(j + n, self.size)]).astype(np.int64) << k
        return n

    def agree_before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Items that are equal before the places ``i < j``."""
        n = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.levels))):
            a, b, level = i - n - (1 << k), j - n - (1 << k), self.levels[k]
            n += ((a >= 0) & (level[np.maximum(a, 0)] == level[np.maximum(b, 0)])).astype(np.int64) << k
        return n


def _sides(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between sorted suffixes: the last border before it that shares less, and the next one
    that shares no more."""
    depths = shared.tolist()
    before, after, open_borders = [-1] * len(depths), [len(depths)] * len(depths), []
    for k, depth in enumerate(depths):
        while open_borders and depths[open_borders[-1]] >= depth:
            after[open_borders.pop()] = k
        if open_borders:
            before[k] = open_borders[-1]
        open_borders.append(k)
    return np.array(before, np.int64), np.array(after, np.int64)


def find_runs(items: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of a sequence of numbers with ``least`` items or more, as rows ``start, end, period``.

    A run has its smallest period at least twice, and neither neighbour continues it.  Rows are sorted.
    """
    suffixes = Suffixes(items)
    order, rank = suffixes.order, suffixes.rank
    shared = suffixes.agree_after(order[:-1], order[1:])
    before, after = _sides(shared)
    border = np.flatnonzero(shared)
    left, right = (border - before[border]), (after[border] - border)  # suffixes on each side
    smaller = np.minimum(left, right)
    total = np.cumsum(smaller)
    found = [np.empty((0, 3), np.int64)]
    steps = np.unique(np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, STEP_SUFFIXES), "right"))
    for first, last in zip(steps, np.append(steps[1:], len(border))):
        part = np.repeat(np.arange(first, last), smaller[first:last])
        nth = np.arange(len(part)) - np.repeat(total[first:last] - smaller[first:last], smaller[first:last])
        nth += total[first - 1] if first else 0
        on_left = (left <= right)[part]
        at = border[part]
        place = order[np.where(on_left, at - nth, at + 1 + nth)]
        low = np.where(on_left, at + 1, before[at] + 1)
        high = np.where(on_left, after[at], at)
        period = shared[at]
        for other in (place + period, place - period):
            inside = (other >= 0) & (other < len(items))
            other_rank = rank[np.clip(other, 0, len(items) - 1)]
            hit = inside & (low <= other_rank) & (other_rank <= high)
            start, p = np.minimum(place, other)[hit], period[hit]
            runs = np.column_stack([start - suffixes.agree_before(start, start + p), start + 2 * p, p])
            found.append(runs[runs[:, 1] - runs[:, 0] >= least])
    runs = np.unique(np.concatenate(found), axis=0)
    # Of equal stretches only the smallest period is one of its own.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]


def _may_repeat(items: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Texts that hold some six words twice.  In a run of 12 words or more, six words return a period later."""
    grams = np.append(items, items.max() + 1)
    grams = pair_ranks(grams, _shifted(grams, 1))
    three = pair_ranks(grams, _shifted(grams, 1))
    six = pair_ranks(three, _shifted(three, 3))[:-1]
    found = np.zeros(texts, bool)
    found[text[np.bincount(six)[six] > 1]] = True
    return found


def _collapsed(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    words, text = split_words(texts)
    size = np.bincount(text, minlength=len(texts))
    first = np.cumsum(size) - size
    runs, keep = np.empty((0, 3), np.int64), np.ones(len(words), bool)
    if len(words):
        # Words of different texts are different items, so nothing is shared across texts.
        items = pair_ranks(text, words.dictionary_encode().indices.to_numpy())
        chosen = np.flatnonzero(_may_repeat(items, text, len(texts))[text])
        if len(chosen):
            runs = find_runs(items[chosen])
            runs[:, 1] = chosen[runs[:, 1] - 1] + 1
            runs[:, 0] = chosen[runs[:, 0]]
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            keep = np.cumsum(change[:-1]) == 0
    of = text[runs[:, 0]] if len(runs) else np.empty(0, np.int64)
    columns = [runs[:, 0] - first[of], runs[:, 1] - runs[:, 0], runs[:, 2]]
    order = np.lexsort((columns[2], columns[0], of))
    rows = pa.StructArray.from_arrays([pa.array(c[order]) for c in columns], ["start", "length", "period"])

    def lists(values: pa.Array, of: np.ndarray) -> pa.Array:
        ends = np.cumsum(np.bincount(of, minlength=len(texts)))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)

    kept = lists(words.filter(pa.array(keep)), text[keep])
    return pa.RecordBatch.from_arrays([ids, lists(rows, of), pc.binary_join(kept, " ")], ["id", "runs", "collapsed"])


def periodic_runs(df: DataFrame, id_column: str, text_column: str = "text") -> DataFrame:
    """Per row: ``id_column``, ``runs`` and ``collapsed``.

    ``runs`` holds the first word (from 0), the length and the smallest period, in words, of every run of 12 words
    and more that has its period twice, sorted by start and period.  ``collapsed`` is the text with each run cut
    to its first period and one space between words.  Null and empty texts have no runs and collapse to an empty
    text.  Rows are treated one by one, so repeated ones give equal results.  Other columns of ``df`` are not read.
    """
    rows = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", STEP_BYTES):
            yield _collapsed(batch["id"], batch["text"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(search, schema).withColumnRenamed("id", id_column)


def run_digests(df: DataFrame, id_column: str, text_column: str = "text") -> DataFrame:
    """Per row: the number of runs, the longest one (the first of the shortest period if several), and digests of
    all runs and of the collapsed text."""
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p")))
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(df, id_column, text_column).withColumn("longest", longest).select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.expr("longest.length * 1000 div -longest.p").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
