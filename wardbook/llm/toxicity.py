"""Toxic passages as maximum-scoring segments of a text.

Every word has a score: how much likelier it is in toxic than in clean texts
(log-odds with a Dirichlet prior from the words of both), less a fixed cost that
makes ordinary text lose.  A linear scan then finds all maximal scoring
segments of a text.  How high a segment scores by chance in a clean text of the same
length follows an extreme-value distribution, which is fitted on labelled clean
texts and makes texts of all lengths comparable.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.common import read

WORD = re.compile(r"\w+")

#: Labelled rows of each class that are learned from, at most (on average).
SAMPLE_ROWS = 8_000
#: Beginnings of words that count as features beside whole words, in characters; they stand for a word's
#: inflected and compound forms.
STEMS = (6, 5, 4)
#: Features kept, the surest first; and the least log-likelihood ratio (G) between a feature's counts in the two
#: classes and equal shares, which chance hardly reaches in a million features.
LEXICON_SIZE = 20_000
LEAST_G = 24.0
#: Weight of the prior, in texts.
PRIOR = 10.0
#: Cost of each word, so that the expected score of clean text is below zero.
COST = 1.5


@dataclass
class Model:
    """Scores of features, and the calibration of segment scores."""

    lexicon: dict[str, float] = field(default_factory=dict)
    scale: float = 1.0
    shift: float = 0.0
    slope: float = 1.0
    intercept: float = -4.0

    def evidence(self, score: float, words: int) -> float:
        """How far a segment score lies above what a clean text of so many words reaches by chance, at least 0.

        In a clean text the best score exceeds ``s`` in about ``words * exp(shift - scale * s)`` cases.
        """
        return max(0.0, self.scale * score - self.shift - math.log(words + 1)) if score > 0 else 0.0

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-40.0, min(40.0, self.intercept + self.slope * evidence))))


class Scores(dict):
    """Score of each word: that of the word itself if it is known, else of its longest known beginning."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        known = self.lexicon.get(word)
        for n in STEMS:
            if known is None and len(word) >= n:
                known = self.lexicon.get(word[:n] + "*")
        score = self[word] = (known or 0.0) - COST
        return score


def maximal_segments(scores: list[float]) -> list[tuple[float, int, int]]:
    """All maximal scoring segments, ``(score, start, end)``, in one pass.

    Each is the best contiguous stretch that does not touch a better one.  Candidates are kept with the running
    sums at their ends; a new one joins back to the last candidate that starts lower and ends lower.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, end, low, high = i, i + 1, before, total
        j = len(found) - 1
        while j >= 0:
            if found[j][2] >= low:
                j -= 1
            elif found[j][3] >= high:
                break
            else:
                start, low = found[j][0], found[j][2]
                del found[j:]
                j -= 1
        found.append((start, end, low, high))
    return [(high - low, start, end) for start, end, low, high in found]


def scan(text: str | None, scores: Scores, model: Model) -> tuple[float, int, float, list[tuple[int, int, float]]]:
    """Best segment score, number of words, evidence, and the significant passages of a text.

    A passage is ``(first character, end, evidence)``; it is significant if a text with that evidence is
    likelier toxic than not.  The evidence of a text is that of its best segment or the sum over its
    significant passages.  Null counts as empty.
    """
    text = text or ""
    lower = text.lower()
    if len(lower) != len(text):
        # A few letters grow in lower case, which would shift the passages behind them.
        lower = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    values = [scores[w] for w in WORD.findall(lower)]
    if not values or max(values) <= 0:
        return 0.0, len(values), 0.0, []
    segments = maximal_segments(values)
    best = max(score for score, _, _ in segments)
    strong = [(start, end, x) for s, start, end in segments if model.probability(x := model.evidence(s, len(values))) >= 0.5]
    places = [m.span() for m in WORD.finditer(lower)] if strong else []
    found = [(places[start][0], places[end - 1][1], x) for start, end, x in strong]
    return best, len(values), max(model.evidence(best, len(values)), sum(x for *_, x in found)), found


def _features(text) -> F.Column:
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\w+"), F.lit(0)))
    stems = [F.transform(F.filter(words, lambda w: F.length(w) >= n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEMS]
    return F.array_distinct(F.concat(words, *stems))


def learn(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic") -> Model:
    """Learn from labelled texts (label 1 toxic, 0 clean; rows with a null in either are left out).

    All rows give the lexicon.  The calibration comes from one half of them, scored by a lexicon of the other
    half.  Without rows of both classes the model calls every text clean.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("toxic")).where(
        F.col("text").isNotNull() & F.col("toxic").isin(0, 1)
    )
    first_half = F.crc32(F.col("text").cast("binary")) % 2 == 0
    half = Model(learn_lexicon(rows.where(first_half)))
    scored = score_texts(rows.where(~first_half), half, "toxic").select("toxic", "best", "words").collect()
    return calibrate(learn_lexicon(rows), [tuple(r) for r in scored])


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Log-odds of features whose share of toxic texts surely differs from their share of clean ones."""
    counted = (
        rows.select("toxic", F.explode(_features(F.col("text"))).alias("feature"))
        .groupBy("feature")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return {}
    n, share = F.col("bad") + F.col("good"), sizes[1] / (sizes[0] + sizes[1])

    def surprise(seen, expected):
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    prior = n * PRIOR / (sizes[0] + sizes[1])
    bad, good = F.col("bad") + prior, F.col("good") + prior
    odds = F.log(bad / (sizes[1] + PRIOR + 1 - bad)) - F.log(good / (sizes[0] + PRIOR + 1 - good))
    kept = (
        counted.withColumn("g", surprise(F.col("bad"), n * share) + surprise(F.col("good"), n * (1 - share)))
        .where(F.col("g") >= LEAST_G)
        .select("feature", odds.alias("odds"), "g")
        .orderBy(F.col("g").desc(), "feature")
        .limit(LEXICON_SIZE)
    )
    return {r["feature"]: r["odds"] for r in kept.collect()}


def calibrate(lexicon: dict[str, float], scored: list[tuple[int, float, int]]) -> Model:
    """Fit the extreme-value distribution to clean texts, then the odds of toxicity to the evidence."""
    label, best, words = (np.array(x, dtype=float) for x in zip(*scored)) if scored else (np.zeros(0),) * 3
    clean = label == 0
    if not clean.any() or clean.all():
        return Model(lexicon)
    # Moments of a Gumbel distribution, over the clean texts that have a scoring segment at all.
    chance = clean & (best > 0)
    scale, shift = 1.0, -float(np.mean(np.log(words[clean] + 1)))
    if chance.sum() >= 30:
        scale = math.pi / (max(float(np.std(best[chance])), 0.5) * math.sqrt(6))
        shift = float(np.mean(scale * best[chance] - np.log(words[chance] + 1))) - 0.5772
    model = Model(lexicon, scale, shift)
    x = np.array([model.evidence(s, int(n)) for s, n in zip(best, words)])
    # Logistic regression of the label on the evidence, by Newton's method.
    features = np.stack([np.ones_like(x), np.clip(x, -30, 30)], 1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (label - p) - 0.1 * beta
        hessian = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(2)
        beta += np.linalg.solve(hessian, gradient)
    model.intercept, model.slope = float(beta[0]), max(float(beta[1]), 1e-3)
    return model


def score_texts(df: DataFrame, model: Model, id_column: str, text_column: str = "text") -> DataFrame:
    """Per row: ``id_column``, ``best`` (segment score), ``words``, ``evidence``, ``probability`` and ``passages``.

    ``passages`` holds the start, end (characters) and evidence of every significant toxic passage.  Null and
    empty texts have no passage.  Other columns of ``df`` are not read.
    """
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = Scores(model.lexicon)
        for batch in batches:
            found = [scan(text.as_py(), scores, model) for text in batch["text"]]
            spans = [[dict(zip(("start", "end", "evidence"), x)) for x in f[3]] for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array([f[0] for f in found], pa.float64()),
                    pa.array([f[1] for f in found], pa.int64()),
                    pa.array([f[2] for f in found], pa.float64()),
                    pa.array([model.probability(f[2]) for f in found], pa.float64()),
                    pa.array(spans, pa.list_(passage)),
                ],
                ["id", "best", "words", "evidence", "probability", "passages"],
            )

    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, best double, words long, evidence double, "
        "probability double, passages array<struct<start: long, end: long, evidence: double>>"
    )
    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_column)


def labelled_sample(documents: DataFrame, labels: DataFrame, rows_per_class: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of about ``rows_per_class`` labelled documents of each class, or all if fewer.

    The sample of labels has a fixed size, so it is broadcast and the texts need no shuffle.
    """
    known = labels.select("doc_id", "toxic").where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    shares = {r["toxic"]: min(1.0, rows_per_class / r["count"]) for r in known.groupBy("toxic").count().collect()}
    chosen = known.sampleBy("toxic", shares, seed=11) if shares else known
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def held_out() -> F.Column:
    """The fifth of the documents that is not learned from, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every whole text of ``documents``, learned from four fifths of the rows of ``labels``."""
    documents, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = learn(labelled_sample(documents, labels.where(~held_out())))
    return score_texts(documents, model, "doc_id").select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("probability").alias("score"),
        (F.col("probability") >= 0.5).cast("int").alias("predicted"),
        "evidence",
        F.transform("passages", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))).alias("passages"),
    )
