"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a byte string there is exactly one token that can end its
BPE encoding.  Storing that token per prefix gives the encoding of any prefix
by walking back from its end, makes appending exact, and lets an edit re-encode
only the bytes around it (:class:`PrefixEncoding`).

A token may follow another one if no merge would have joined bytes across the
seam between them (:meth:`Vocabulary.may_follow`).
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.common import read

#: The split pattern published with byte-level rank files: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Distinct words whose ids a worker remembers, and the longest word (bytes) that it remembers.
REMEMBERED_WORDS = 700_000
REMEMBERED_BYTES = 64


class Vocabulary:
    """Tokens by rank, with the merges that the ranks imply."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self._parts: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self._follows: dict[tuple[bytes, bytes], bool] = {}
        #: Tokens that merging their own bytes ends in.
        self.reachable = {token for token in ranks if len(token) == 1 or self.parts(token)}
        self._by_rank = np.full(max(self.tokens, default=-1) + 1, b"", dtype=object)
        for rank, token in self.tokens.items():
            self._by_rank[rank] = token

    @classmethod
    def from_rank_file(cls, content: bytes) -> Vocabulary:
        """From lines of ``base64(token) rank``."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())})

    def parts(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two pieces whose merge makes ``token``; None for single bytes and for tokens no merge reaches."""
        if token not in self._parts:
            pieces = [token[i : i + 1] for i in range(len(token))]
            while len(pieces) > 2:
                joined = [self.ranks.get(a + b, self.ranks[token]) for a, b in zip(pieces, pieces[1:])]
                best = min(joined)
                if best >= self.ranks[token]:
                    break
                at = joined.index(best)
                pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
            self._parts[token] = (pieces[0], pieces[1]) if len(pieces) == 2 else None
        return self._parts[token]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """Pieces that stand at the left (0) or right (1) edge of ``token`` while it is merged, each with the
        rank of the merge that uses it up."""
        key = (token, side)
        if key not in self._edges:
            edge, piece, until = [], token, float("inf")
            while True:
                edge.append((piece, until))
                if len(piece) == 1:
                    break
                until, piece = self.ranks[piece], self.parts(piece)[side]
            self._edges[key] = edge
        return self._edges[key]

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether the encoding of ``left + right`` keeps both tokens.

        It does not if some merge across the seam comes before its two pieces are used up inside their own
        tokens.  Of equal merges the leftmost is done first, so one inside ``left`` wins and one inside
        ``right`` loses.
        """
        key = (left, right)
        known = self._follows.get(key)
        if known is None:
            if len(self._follows) > REMEMBERED_WORDS:
                self._follows.clear()
            known = self._follows[key] = not any(
                (rank := self.ranks.get(a + b)) is not None and rank < a_until and rank <= b_until
                for a, a_until in self._edge(left, 1)
                for b, b_until in self._edge(right, 0)
            )
        return known

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern.

        A short piece stores the last tokens only of the prefixes that the search comes by.
        """
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) > REMEMBERED_BYTES:
            return PrefixEncoding(self, piece).ids()
        last: dict[int, bytes] = {}
        reachable, may_follow = self.reachable, self.may_follow

        def last_token(end: int) -> bytes:
            for start in range(end):
                token = piece[start:end]
                if token in reachable and (not start or may_follow(last.get(start) or last_token(start), token)):
                    last[end] = token
                    return token
            raise ValueError("the vocabulary lacks single bytes")

        end, found = len(piece), []
        while end:
            token = last.get(end) or last_token(end)
            found.append(self.ranks[token])
            end -= len(token)
        return found[::-1]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(self._by_rank[ids])


class PrefixEncoding:
    """A byte string with the last token of the encoding of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, text: bytes = b""):
        self.vocabulary = vocabulary
        self.text = b""
        self.last: list[bytes] = [b""]  # by prefix length
        self.append(text)

    def _last_token(self, end: int) -> bytes:
        v, text = self.vocabulary, self.text
        for start in range(max(0, end - v.longest), end):
            token = text[start:end]
            if token in v.reachable and (not start or v.may_follow(self.last[start], token)):
                return token
        raise ValueError("the vocabulary lacks single bytes")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; stored prefixes stay as they are."""
        self.text += more
        while len(self.last) <= len(self.text):
            self.last.append(self._last_token(len(self.last)))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of ``text[start:stop]``; returns the number of prefixes worked out anew.

        A prefix's last token depends on as many bytes and earlier prefixes as the longest token has bytes.
        Once that many prefixes in a row come out as before the edit, all later ones do too.
        """
        before, shift = self.last, len(new) - (stop - start)
        self.text = self.text[:start] + new + self.text[stop:]
        self.last, same = before[: start + 1], 0
        for end in range(start + 1, len(self.text) + 1):
            self.last.append(self._last_token(end))
            same = same + 1 if end > start + len(new) and self.last[end] == before[end - shift] else 0
            if same > self.vocabulary.longest:
                self.last += before[end - shift + 1 :]
                return end - start
        return len(self.text) - start

    def ids(self, end: int | None = None) -> list[int]:
        """Token ids of the prefix of ``end`` bytes (all by default)."""
        end, found = len(self.text) if end is None else end, []
        while end:
            found.append(self.vocabulary.ranks[self.last[end]])
            end -= len(self.last[end])
        return found[::-1]


class _Packed(dict):
    """Ids of words as little-endian 32-bit integers, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        ids = self.vocabulary.encode(data)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(data) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed


_worker: dict[bytes, _Packed] = {}  # by digest of the rank file; a worker process keeps it from task to task


def _packed(content: bytes) -> _Packed:
    key = hashlib.sha256(content).digest()
    if key not in _worker:
        _worker.clear()
        _worker[key] = _Packed(Vocabulary.from_rank_file(content))
    return _worker[key]


def encode_texts(df: DataFrame, id_column: str, text_column: str, rank_file: str) -> DataFrame:
    """Encode every text and decode the ids again.

    Returns ``id_column``, ``ids`` (binary: little-endian unsigned 32-bit integers) and ``decoded`` (binary).
    Null texts count as empty and give no ids.  Repeated rows give repeated results.  Other columns of ``df``
    are not read.  ``rank_file`` is read by the driver and has a fixed size.
    """
    with open(rank_file, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, split = _packed(ranks.value), regex.compile(SPLIT_PATTERN)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [b"".join(map(packed.__getitem__, split.findall(t or ""))) for t in part["text"].to_pylist()]
                decoded = [packed.vocabulary.decode(np.frombuffer(x, "<u4")) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["id", "ids", "decoded"]
                )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, ids binary, decoded binary").withColumnRenamed("id", id_column)


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, and SHA-256 of its ids and of the bytes they decode to."""
    return encode_texts(documents, "doc_id", "text", rank_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every whole text of ``documents``."""
    return token_digests(read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
