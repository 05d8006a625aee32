"""Masked pseudo-likelihood of documents under a small bidirectional network.

The network predicts every unit of a text from the two units on either side of it.
Frequent words are units of their own.  Other words are spelled in pieces, down to single
bytes, so that every word has a probability of its own.  A document's score is the sum of the
log-probabilities of its units, each given its surroundings.  Text like the rest of the corpus
scores high, and noise scores low.

The vocabulary is counted over all documents.  Every task trains the network on all units
of its own documents, and the networks are then averaged.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.common import read, stored

TOKEN = re.compile(r"\w+|[^\w\s]")
#: Units are predicted in two steps, a class of ``WIDE`` and a member of ``WIDE`` in it.
WIDE = 64
SIZE = WIDE * WIDE
#: The most frequent words are units; the other ids are for pieces of words, the 256 bytes among them.
OWN_IDS = 3_072
#: Longest piece in bytes, and the number of next most frequent words that the pieces are chosen from.
PIECE = 6
SPELLED = 30_000
#: Distinct words that a task counts or remembers at a time, and the longest word (characters) it remembers.
REMEMBERED = 500_000
LONGEST = 64
EDGE = 0
HIDDEN = 16
OFFSETS = (-2, -1, 1, 2)
#: Units are trained on in batches, each with a step of this size.
BATCH = 512
STEP = 0.02
#: Networks averaged by one task at a time, and units scored at a time.
AVERAGED = 64
SCORED = 1 << 10
#: Logits stay under this, so that their exponentials add up in single precision.
HIGHEST = np.float32(60)
_ONES = np.ones((WIDE, 1), np.float32)
Id = TypeVar("Id", int, bytes)


def spell(word: str, known: dict[str | bytes, Id]) -> list[Id]:
    """Ids of the longest known pieces of a word, from its beginning.  A space before it tells where it begins."""
    left, found = b" " + word.encode(), []
    while left:
        piece = left[:PIECE]
        while piece not in known:
            piece = piece[:-1]
        found.append(known[piece])
        left = left[len(piece) :]
    return found


class Ids(dict):
    """Ids of each word's units as 16-bit numbers: one for a frequent word, or those of its pieces."""

    def __init__(self, known: dict[str | bytes, int]):
        super().__init__()
        self.known = {unit: n.to_bytes(2, sys.byteorder) for unit, n in known.items()}

    def __missing__(self, word: str) -> bytes:
        packed = self.known[word] if word in self.known else b"".join(spell(word, self.known))
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed

    def of(self, text: str | None) -> tuple[int, bytes]:
        """The number of words, and the ids of their units."""
        words = TOKEN.findall((text or "").lower())
        return len(words), b"".join(map(self.__getitem__, words))


class Network:
    """Embeddings by place beside the word, a hidden layer, and the two softmax steps."""

    def __init__(self, counts: np.ndarray):
        rng = np.random.default_rng(5)
        share = (counts + 1.0).reshape(WIDE, WIDE)

        def weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        self.parts = {
            "near": weights(len(OFFSETS), SIZE, HIDDEN),
            "classes": weights(HIDDEN, WIDE),
            "class_bias": np.log(share.sum(1) / share.sum()).astype(np.float32),
            "shift": weights(WIDE, HIDDEN),
            "members": weights(HIDDEN, WIDE),
            "member_bias": np.log(share / share.sum(1, keepdims=True)).astype(np.float32),
        }
        # Used again by every batch, as new memory for each takes longer than the sums.
        self.room = np.empty((3, BATCH, WIDE), np.float32)

    def pack(self) -> bytes:
        return b"".join(p.tobytes() for p in self.parts.values())

    def unpack(self, data: bytes) -> Network:
        values, at = np.frombuffer(data, np.float32), 0
        for name, part in self.parts.items():
            self.parts[name] = values[at : at + part.size].reshape(part.shape).copy()
            at += part.size
        return self

    def _logits(self, around: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        """The hidden layer for both softmax steps, and the logits of both, which hold until the next call."""
        p, kind = self.parts, word // WIDE
        if self.room.shape[1] < len(word):
            self.room = np.empty((3, len(word), WIDE), np.float32)
        classes, members, bias = self.room[:, : len(word)]
        hidden = p["near"][0].take(around[:, 0], 0)
        for k in range(1, len(OFFSETS)):
            hidden += p["near"][k].take(around[:, k], 0)
        np.tanh(hidden, out=hidden)
        shifted = hidden + p["shift"].take(kind, 0)
        np.matmul(hidden, p["classes"], out=classes)
        classes += p["class_bias"]
        np.matmul(shifted, p["members"], out=members)
        members += p["member_bias"].take(kind, 0, out=bias, mode="clip")
        np.minimum(self.room[:2, : len(word)], HIGHEST, out=self.room[:2, : len(word)])
        return hidden, shifted, classes, members

    def forward(self, around: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log-probability of each unit."""
        total, at = np.zeros(len(word), np.float32), np.arange(len(word))
        for logits, hit in zip(self._logits(around, word)[2:], np.divmod(word, WIDE)):
            own = logits[at, hit]
            np.exp(logits, out=logits)
            total += own - np.log((logits @ _ONES)[:, 0])
        return total

    def train(self, around: np.ndarray, word: np.ndarray) -> None:
        """One step up the gradient of the summed log-probabilities of a batch."""
        p, at, (kind, member) = self.parts, np.arange(len(word)), np.divmod(word, WIDE)
        hidden, shifted, to_class, to_member = self._logits(around, word)
        for logits, hit in (to_class, kind), (to_member, member):
            np.exp(logits, out=logits)
            logits /= -(logits @ _ONES)
            logits[at, hit] += 1
        back = to_member @ p["members"].T
        inner = (to_class @ p["classes"].T + back) * (1 - hidden**2)
        step = np.float32(STEP)
        p["classes"] += step / 8 * hidden.T @ to_class
        p["class_bias"] += step / 8 * to_class.sum(0)
        p["members"] += step / 8 * shifted.T @ to_member
        to_member *= step
        _add(p["member_bias"], kind, to_member)
        _add(p["shift"], kind, step / 8 * back)
        inner *= step
        for k in range(len(OFFSETS)):
            _add(p["near"][k], around[:, k], inner)


def _add(rows: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    """Add each value to its row; rows may come more than once."""
    # Single numbers are added much faster than rows, and a complex number is two at once.
    width = rows.shape[1] // 2
    cells = (at[:, None] * width + np.arange(width)).ravel()
    np.add.at(rows.reshape(-1).view(np.complex64), cells, values.reshape(-1).view(np.complex64))


def surroundings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For all units of several texts: the ids around each, and its own.  Beyond a text's ends stands ``EDGE``."""
    gap = np.full(max(OFFSETS), EDGE, np.uint16).tobytes()
    padded = np.frombuffer(gap + gap.join(texts) + gap, np.uint16).astype(np.int64)
    at = np.flatnonzero(padded != EDGE)
    return np.stack([padded[at + o] for o in OFFSETS], 1), padded[at]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, in parts."""
    counts: Counter[str] = Counter()

    def part() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            counts.update(TOKEN.findall((text.as_py() or "").lower()))
            if len(counts) >= REMEMBERED:
                yield part()
                counts.clear()
    yield part()


def vocabulary(texts: DataFrame) -> tuple[dict[str | bytes, int], np.ndarray]:
    """Ids of frequent words (strings) and of pieces of words (bytes), and about how often each id occurs.

    The pieces are all single bytes, and those that save the most units in the words next in frequency.
    """
    words = texts.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = words.orderBy(F.col("n").desc(), "word").limit(OWN_IDS + SPELLED).collect()
    saved: Counter[bytes] = Counter()
    for word, n in top[OWN_IDS:]:
        data = b" " + word[:LONGEST].encode()
        for size in range(2, PIECE + 1):
            for at in range(len(data) - size + 1):
                saved[data[at : at + size]] += n * (size - 1)
    best = sorted(saved, key=lambda piece: (-saved[piece], piece))[: SIZE - 1 - OWN_IDS - 256]
    known: dict[str | bytes, int] = {word: i + 1 for i, (word, _) in enumerate(top[:OWN_IDS])}
    known |= {piece: OWN_IDS + 1 + i for i, piece in enumerate([bytes([b]) for b in range(256)] + best)}
    counts = np.zeros(SIZE)
    for word, n in top:
        for unit in [known[word]] if word in known else spell(word, known):
            counts[unit] += n
    return known, counts


def _kind(df: DataFrame, id_column: str) -> str:
    return df.schema[id_column].dataType.simpleString()


def _encoded(ids: Ids, batch: pa.RecordBatch) -> pa.RecordBatch:
    """``id``, the number of words and the units of each text of a batch (``id``, ``text``)."""
    texts = [ids.of(text.as_py()) for text in batch["text"]]
    words, units = pa.array([n for n, _ in texts], pa.int64()), pa.array([u for _, u in texts], pa.binary())
    return pa.RecordBatch.from_arrays([batch["id"], words, units], ["id", "n_words", "units"])


def learn(df: DataFrame, id_column: str) -> tuple[dict[str | bytes, int], Network, DataFrame]:
    """Train on every unit of the column ``text``: one network per task, averaged.

    Also returns the stored units of every text (``id``, ``n_words``, ``units``), so that
    :func:`score_units` needs no second look at the texts.
    """
    known, counts = vocabulary(df)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, network, seen, turn = Ids(known), Network(counts), 0, 0
        for batch in batches:
            encoded = _encoded(ids, batch)
            for start in range(0, batch.num_rows, 64):
                around, word = surroundings(encoded["units"].slice(start, 64).to_pylist())
                # Units far apart, so that a batch holds many texts.
                order, turn = np.random.default_rng(turn).permutation(len(word)), turn + 1
                for at in range(0, len(order), BATCH):
                    network.train(around[order[at : at + BATCH]], word[order[at : at + BATCH]])
                seen += len(order)
            nothing = [pa.nulls(batch.num_rows, pa.float64()), pa.nulls(batch.num_rows, pa.binary())]
            yield pa.RecordBatch.from_arrays([*encoded.columns, *nothing], names)
        if seen:
            nothing = [pa.nulls(1, batch["id"].type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary())]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array([float(seen)]), pa.array([network.pack()])], names)

    def average(networks: pa.Table) -> pa.Table:
        seen = networks["seen"].to_numpy()
        total = sum(np.frombuffer(w.as_py(), np.float32) * (n / seen.sum()) for n, w in zip(seen, networks["weights"]))
        return pa.table({"seen": [float(seen.sum())], "weights": [total.astype(np.float32).tobytes()]})

    names = ["id", "n_words", "units", "seen", "weights"]
    rows = df.select(F.col(id_column).alias("id"), "text")
    trained = rows.mapInArrow(train, f"id {_kind(rows, 'id')}, n_words long, units binary, seen double, weights binary")
    both = stored(trained.withColumn("n", F.spark_partition_id()), "networks")
    units = both.where("seen IS NULL").select("id", "n_words", "units")
    trained = both.where("seen IS NOT NULL").select("seen", "weights", "n")
    left = trained.agg(F.max("n")).first()[0]
    while left:
        left //= AVERAGED
        merged = trained.groupBy(F.floor(F.col("n") / AVERAGED).cast("int").alias("merged")).applyInArrow(
            lambda key, networks: average(networks).append_column("n", pa.array([key[0].as_py()], pa.int32())),
            "seen double, weights binary, n int",
        )
        trained = stored(merged, "networks")
    found = trained.first()
    return known, Network(counts).unpack(found["weights"]) if found else Network(counts), units


def fit(texts: DataFrame) -> tuple[dict[str | bytes, int], Network]:
    """The vocabulary of ``texts`` (column ``text``) and the network trained on every unit of them."""
    return learn(texts.select("text", F.lit(None).cast("long").alias("id")), "id")[:2]


def score_units(units: DataFrame, network: Network, id_column: str) -> DataFrame:
    """The scores of :func:`score_texts` for texts given by their units (``id``, ``n_words``, ``units``)."""
    weights, counts = network.pack(), np.zeros(SIZE)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network(counts).unpack(weights)
        for batch in batches:
            sums = []
            for start in range(0, batch.num_rows, 64):
                texts = batch["units"].slice(start, 64).to_pylist()
                around, word = surroundings(texts)
                log = np.zeros(len(word) + 1)
                for at in range(0, len(word), SCORED):
                    log[at + 1 : at + SCORED + 1] = own.forward(around[at : at + SCORED], word[at : at + SCORED])
                log, ends = np.cumsum(log), np.cumsum([0, *(len(text) // 2 for text in texts)])
                sums += (log[ends[1:]] - log[ends[:-1]]).tolist()
            columns = [batch["id"], batch["n_words"], pa.array(sums, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "log_likelihood"])

    scored = units.mapInArrow(score, f"id {_kind(units, 'id')}, n_words long, log_likelihood double")
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return scored.withColumn("score", mean).withColumnRenamed("id", id_column)


def score_texts(df: DataFrame, known: dict[str | bytes, int], network: Network, id_column: str) -> DataFrame:
    """``id_column``, ``n_words``, ``log_likelihood`` (summed over all units) and ``score`` (its mean per word).

    A text without words, or a null one, has 0 words, log-likelihood 0 and a null score.  Other columns of ``df``
    but ``text`` are not read.
    """
    rows = df.select(F.col(id_column).alias("id"), "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = Ids(known)
        for batch in batches:
            yield _encoded(ids, batch)

    units = rows.mapInArrow(encode, f"id {_kind(rows, 'id')}, n_words long, units binary")
    return score_units(units, network, id_column)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every whole text of ``documents`` under a network trained on all of them."""
    _, network, units = learn(read(spark, tables_dir, "documents").select("doc_id", "text"), "doc_id")
    return score_units(units, network, "doc_id")
