"""Quality rules: keep or drop texts by gradient-boosted trees over statistics of their words and lines.

The trees learn from labelled texts.  Statistics that can only speak against a text, such as
its share of symbols, are held to that: no tree may rate a text higher for having more.
All trees lie flat in arrays, so that a batch of texts goes down every tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.common import pair_ranks, read, slices, split_words

#: Labelled rows of each class that are learned from, at most (on average).
SAMPLE_ROWS = 10_000
#: Words of a repeated window; shortest text, and largest share of repeated words in percent, that pass the base rules.
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the trees see, and the direction in which each may move a text's score (0: any).
FEATURES = {
    "log_words": 0,
    "mean_word_chars": 0,
    "symbols_per_word": -1,
    "duplicate_lines_per_line": -1,
    "repeated_words_share": -1,
    "distinct_words_share": 0,
    "capitals_share": 0,
    "digits_share": 0,
    "punctuation_share": 0,
    "words_per_line": 0,
    "short_words_share": 0,
}

TREES = 60
DEPTH = 4
BINS = 64
RATE = 0.2
RIDGE = 1.0
LEAST_WEIGHT = 1.0


def _repeated_words(words: pa.Array, text: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of ``WINDOW`` words that its text holds twice or more."""
    count = len(words) - WINDOW + 1
    if count <= 0:
        return np.zeros(len(words), bool)
    ranks, width = words.dictionary_encode().indices.to_numpy(), 1
    while width < WINDOW:
        ranks = pair_ranks(ranks[: len(ranks) - width], ranks[width:])
        width *= 2
    whole = text[:count] == text[WINDOW - 1 :]
    start = np.flatnonzero(whole)
    ranks = pair_ranks(text[start], ranks[start])
    start = start[np.bincount(ranks)[ranks] > 1] if len(start) else start
    change = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + WINDOW, minlength=len(words) + 1)
    return np.cumsum(change[:-1]) > 0


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers ``COUNTS`` and model inputs ``FEATURES`` of each text, one row per text.  No text may be null."""
    n = len(texts)
    words, text = split_words(texts)

    def per_text(of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(of, weights, minlength=n)

    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]

    def characters(chosen: bytes) -> np.ndarray:
        kind = np.zeros(256, bool)
        kind[list(chosen)] = True
        before = np.append(0, np.cumsum(kind[data], dtype=np.int64))
        return np.diff(before[offsets - offsets[0]])

    size = pc.utf8_length(words).to_numpy()
    lines = pc.split_pattern(texts, "\n")
    line_of, lines = pc.list_parent_indices(lines).to_numpy(), lines.flatten()
    worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0).to_numpy(zero_copy_only=False)
    line_of, lines = line_of[worded], lines.filter(pa.array(worded))
    distinct_lines = np.unique((line_of.astype(np.int64) << 32) | lines.dictionary_encode().indices.to_numpy())
    n_lines = per_text(line_of)
    n_words = per_text(text)
    repeated = per_text(text[_repeated_words(words, text)])
    counts = np.column_stack(
        [
            n_words,
            per_text(text, size).astype(np.int64),
            characters(SYMBOLS),
            n_lines - per_text(distinct_lines >> 32),
            repeated,
        ]
    ).astype(np.int64)
    distinct_words = np.unique((text << 32) | words.dictionary_encode().indices.to_numpy())
    any_words, any_chars, any_lines = np.maximum(n_words, 1), np.maximum(counts[:, 1], 1), np.maximum(n_lines, 1)
    features = np.column_stack(
        [
            np.log1p(n_words),
            counts[:, 1] / any_words,
            counts[:, 2] / any_words,
            counts[:, 3] / any_lines,
            repeated / any_words,
            per_text(distinct_words >> 32) / any_words,
            characters(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / any_chars,
            characters(b"0123456789") / any_chars,
            characters(b".,;:!?") / any_words,
            n_words / any_lines,
            per_text(text[size <= 4]) / any_words,
        ]
    )
    return counts, features


@dataclass
class Trees:
    """Boosted trees of equal depth.  Node ``i`` of a tree has the children ``2 * i + 1`` and ``2 * i + 2``.

    A row goes right where its feature exceeds the threshold; that of a leaf above the last level is infinite.
    """

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves
    prior: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        count, inner = self.feature.shape
        tree = np.arange(count)
        node = np.zeros((len(rows), count), np.int64)
        for _ in range(DEPTH if count else 0):
            seen = np.take_along_axis(rows, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (seen > self.threshold[tree, node])
        return 1 / (1 + np.exp(-(self.prior + self.value[tree, node - inner].sum(axis=1))))


def _grow(binned: np.ndarray, edges: list[np.ndarray], gradient: np.ndarray, weight: np.ndarray, directions: list[int]):
    """One tree, level by level: each node takes the split that lowers the loss most and keeps all directions."""
    features, thresholds = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, np.inf)
    node = np.zeros(len(binned), np.int64)
    low, high = np.array([-np.inf]), np.array([np.inf])
    for depth in range(DEPTH):
        count = 2**depth
        best = np.full(count, 1e-9)
        split, bounds = np.full((count, 2), -1), np.zeros((count, 2))
        for f, direction in enumerate(directions):
            cell = node * BINS + binned[:, f]
            g = np.bincount(cell, gradient, minlength=count * BINS).reshape(count, BINS).cumsum(axis=1)
            h = np.bincount(cell, weight, minlength=count * BINS).reshape(count, BINS).cumsum(axis=1)

            def fitted(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                value = np.clip(-g / (h + RIDGE), low[:, None], high[:, None])
                return value, -(g * value + (h + RIDGE) * value**2 / 2)

            left, gain_left = fitted(g, h)
            right, gain_right = fitted(g[:, -1:] - g, h[:, -1:] - h)
            _, gain_whole = fitted(g[:, -1:], h[:, -1:])
            gain = gain_left + gain_right - gain_whole
            gain[(h < LEAST_WEIGHT) | (h[:, -1:] - h < LEAST_WEIGHT) | (direction * (right - left) < 0)] = 0
            at = gain.argmax(axis=1)
            top = gain[np.arange(count), at]
            better = top > best
            best[better] = top[better]
            split[better] = np.column_stack([np.full(count, f), at])[better]
            middle = (left + right)[np.arange(count), at] / 2
            bounds[better] = np.column_stack([middle, np.full(count, direction)])[better]
        taken = split[:, 0] >= 0
        own = count - 1 + np.flatnonzero(taken)
        features[own] = split[taken, 0]
        thresholds[own] = [edges[f][b] for f, b in split[taken]]
        goes_right = taken[node] & (binned[np.arange(len(node)), split[node, 0]] > split[node, 1])
        node = 2 * node + goes_right
        # Below a split on a feature with a direction, the sides may not cross the middle between their values.
        middle, direction = bounds.T
        left_low, left_high = np.where(direction < 0, middle, low), np.where(direction > 0, middle, high)
        right_low, right_high = np.where(direction > 0, middle, low), np.where(direction < 0, middle, high)
        low, high = np.column_stack([left_low, right_low]).ravel(), np.column_stack([left_high, right_high]).ravel()
    g, h = (np.bincount(node, x, minlength=2**DEPTH) for x in (gradient, weight))
    return features, thresholds, np.clip(-g / (h + RIDGE), low, high) * RATE, node


def boost(rows: np.ndarray, labels: np.ndarray, directions: list[int]) -> Trees:
    """Fit trees to labels 0 and 1.  A positive direction lets the score only rise with a feature, a negative only fall.

    Without rows of both labels there are no trees, and every row is rated 1.
    """
    inner = 2**DEPTH - 1
    if len(np.unique(labels)) < 2:
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), 40.0)
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS)[1:-1])) for x in rows.T]
    binned = np.column_stack([np.searchsorted(e, x) for e, x in zip(edges, rows.T)])
    edges = [np.append(e, np.inf) for e in edges]
    share = labels.mean()
    prior = float(np.log(share / (1 - share)))
    score, grown = np.full(len(rows), prior), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-score))
        *tree, leaf = _grow(binned, edges, p - labels, p * (1 - p), directions)
        score += tree[2][leaf]
        grown.append(tree)
    return Trees(*(np.stack(x) for x in zip(*grown)), prior)


def measure(df: DataFrame, other_column: str, text_column: str = "text", trees: Trees | None = None) -> DataFrame:
    """Per row: ``other_column``, the ``COUNTS`` of its text, its ``features``, and its ``quality`` if trees are given.

    Words are separated by ASCII white space.  ``n_symbols`` counts symbols that prose rarely needs,
    ``n_dup_lines`` lines that equal an earlier one, ``n_repeat_words`` the words in windows of eight that occur
    more than once.  A null text counts as empty.  Rows are treated one by one; other columns of ``df`` are not read.
    """
    rows = df.select(F.col(other_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, features = statistics(batch["text"])
            columns = [batch["id"], *(pa.array(c) for c in counts.T), pa.array(list(features), pa.list_(pa.float64()))]
            if trees is not None:
                columns.append(pa.array(trees.probability(features)))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", *COUNTS, "features"] + (["quality"] if trees is not None else [])
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, features array<double>"
    out = rows.mapInArrow(count, schema + (", quality double" if trees is not None else ""))
    return out.withColumnRenamed("id", other_column)


def learn(labelled: DataFrame, text_column: str = "text", label_column: str = "quality") -> Trees:
    """Fit the trees to labelled texts (1 good, 0 poor; rows with a null in either are left out).

    The rows' statistics are gathered at the driver, so pass a sample of bounded size.
    """
    known = labelled.where(F.col(text_column).isNotNull() & F.col(label_column).isin(0, 1))
    rows = measure(known, label_column, text_column).select(label_column, "features").collect()
    # In an order of their own, so that equal samples give equal trees.
    rows = np.array(sorted([r[0], *r[1]] for r in rows), float).reshape(-1, 1 + len(FEATURES))
    return boost(rows[:, 1:], rows[:, 0], list(FEATURES.values()))


def labelled_sample(documents: DataFrame, labels: DataFrame, rows_per_class: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``quality`` of about ``rows_per_class`` labelled documents of each class, or all if fewer."""
    known = labels.select("doc_id", "quality").where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    # Chosen by hash, so that reruns learn from the same rows.
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("quality") == 1, rows_per_class / sizes.get(1, 1)).otherwise(rows_per_class / sizes.get(0, 1))
    chosen = known.where(drawn < share)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")


def base_failed() -> Column:
    """Whether a text is too short or repeats itself too much to be rated at all."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every whole text of ``documents`` and decide whether to keep it, as learned from ``labels``."""
    documents = read(spark, tables_dir, "documents")
    trees = learn(labelled_sample(documents, read(spark, tables_dir, "labels")))
    return measure(documents, "doc_id", trees=trees).select(
        "doc_id",
        *COUNTS,
        base_failed().alias("base_failed"),
        (~base_failed() & (F.col("quality") >= 0.5)).alias("kept"),
        F.col("quality").alias("score"),
    )
