"""Remove every byte of a corpus that lies in a string of 200 bytes which occurs more than once.

A suffix sort brings equal strings together.  Suffixes are compared by their
common extension: a binary search over prefix polynomial hashes finds its length,
and the byte after it decides.

A sort of all suffixes of a corpus does not fit one machine, so texts are first cut
where their content says: each string of 200 bytes belongs to its least hashed
16-byte piece, and neighbouring strings with the same piece form a segment.  Equal
strings have equal pieces wherever they stand.  Most segments can then be settled as a
whole: their piece occurs nowhere else, or the same segment does.  Only segments
whose piece also stands in other surroundings, at the edges of copied passages, are
sorted, one copy of each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.common import read, slices, stored

#: Bytes of a string that may not occur twice, and of the pieces that strings are dealt by.
LENGTH = 200
PIECE = 16
#: Text bytes hashed at a time, and segment bytes sorted at a time (whole groups of segments, so one at least).
SCAN_BYTES = 1 << 20
SORT_BYTES = 2 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i under ``n``."""
    out = np.ones(n, _U)
    if n > 1:
        out[1:] = _U(base & (2**64 - 1))
        np.multiply.accumulate(out, out=out)
    return out


class Hashes:
    """Polynomial hashes (modulo 2**64) of any part of a byte string, from the hashes of its prefixes."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.prefix = np.zeros(n + 1, _U)
        np.cumsum(_BYTES[data] * _powers(_BASE, n), out=self.prefix[1:])
        self.back = _powers(pow(_BASE, -1, 2**64), n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.prefix[end] - self.prefix[start]) * self.back[start]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def _sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over every ``width`` neighbours, by doubling."""
    have = 1
    while have * 2 <= width:
        x, have = pick(x[:-have], x[have:]), have * 2
    return pick(x[: len(x) - (width - have)], x[width - have :]) if have < width else x


def segments(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Segments of several texts that stand one after another in ``data`` and end at ``ends``.

    Returns arrays: ``text`` (number), ``start`` and ``stop`` (in ``data``), ``piece`` and ``content`` (hashes),
    and ``again``, true if the piece may occur twice within the segment.
    """
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return {"text": none, "start": none, "stop": none, "piece": none, "content": none, "again": none.astype(bool)}
    hashes, width = Hashes(data), LENGTH - PIECE + 1
    at = np.arange(len(data) - PIECE + 1)
    pieces = _mixed(hashes.of(at, at + PIECE))
    least = _sliding(np.minimum, pieces, width)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    whole = text[: len(least)] == text[LENGTH - 1 :]
    # Pieces that are the least of some string, and those among them that come again within one string's reach.
    padded = np.concatenate([np.zeros(width - 1, _U), np.where(whole, least, _U(0)), np.zeros(width - 1, _U)])
    chosen = np.flatnonzero(pieces == _sliding(np.maximum, padded, width))
    by_piece = chosen[np.argsort(pieces[chosen], kind="stable")]
    near = (pieces[by_piece[1:]] == pieces[by_piece[:-1]]) & (np.diff(by_piece) <= width)
    twice = np.unique(pieces[by_piece[1:][near]])
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1 : len(least)] != text[: len(least) - 1]) | (whole[1:] != whole[:-1])
    start = np.flatnonzero(new)
    stop = np.append(start[1:], len(least)) - 1 + LENGTH
    start, stop = start[whole[start]], stop[whole[start]]
    content = _mixed(hashes.of(start, stop) + (stop - start).astype(_U))
    piece = least[start]
    return {
        "text": text[start], "start": start, "stop": stop, "again": np.isin(piece, twice),
        "piece": piece.view(np.int64), "content": content.view(np.int64),
    }


class Suffixes:
    """Order and equality of strings of ``LENGTH`` bytes in ``data``, by hash comparison."""

    def __init__(self, data: np.ndarray):
        self.data, self.hashes = data, Hashes(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of the suffixes at ``a`` and ``b``, up to ``LENGTH``."""
        length = np.zeros(len(a), np.int64)
        step = 1 << (LENGTH.bit_length() - 1)
        while step:
            longer = length + step
            fits = np.flatnonzero(longer <= LENGTH)
            i, j, n = a[fits], b[fits], longer[fits]
            same = self.hashes.of(i, i + n) == self.hashes.of(j, j + n)
            length[fits[same]] = n[same]
            step >>= 1
        return length

    def below(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether the string at ``a`` comes before that at ``b`` (or is equal, where ``or_equal``)."""
        n = self.common(a, b)
        equal = n >= LENGTH
        n = np.minimum(n, LENGTH - 1)
        return np.where(equal, or_equal, self.data[a + n] < self.data[b + n])

    def sort(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """``at`` sorted by string within each run of equal ``group``: a merge sort of all groups side by side.

        Sorted runs of doubling width are merged by finding each string's place in the run beside its own.
        """
        first = np.flatnonzero(np.diff(group, prepend=group[:1] - 1)) if len(group) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(first, len(group)))
        lows, highs = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
        width = 1
        while width < sizes.max(initial=0):
            mine = np.flatnonzero(highs - lows > width)
            run = (mine - lows[mine]) // width
            low = lows[mine] + (run ^ 1) * width
            high = np.minimum(low + width, highs[mine])
            low = np.minimum(low, high)
            beside, right = low.copy(), run % 2 == 1
            while len(todo := np.flatnonzero(low < high)):
                middle = (low[todo] + high[todo]) // 2
                less = self.below(at[middle], at[mine[todo]], right[todo])
                low[todo[less]] = middle[less] + 1
                high[todo[~less]] = middle[~less]
            merged = at.copy()
            merged[mine - np.where(right, width, 0) + low - beside] = at[mine]
            at, width = merged, width * 2
        return at

    def repeated(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Those of ``at`` whose string stands at another place of the same group too, compared byte by byte."""
        # The eight bytes from each place on as one number.
        eight = np.ndarray(max(len(self.data) - 7, 0), ">u8", np.ascontiguousarray(self.data), strides=(1,))
        # Strings that differ in their first bytes need no further comparison.
        head = eight[at].astype(_U)
        order = np.lexsort((head, group))
        at, group, head = at[order], group[order], head[order]
        tied = np.cumsum(np.concatenate([[True], (group[1:] != group[:-1]) | (head[1:] != head[:-1])])[: len(at)])
        at = self.sort(at, tied)
        pairs = np.flatnonzero(tied[1:] == tied[:-1])
        pairs = pairs[self.common(at[pairs], at[pairs + 1]) >= LENGTH]
        sure = np.ones(len(pairs), bool)
        for i in range(0, LENGTH, 8):
            sure &= eight[at[pairs] + i] == eight[at[pairs + 1] + i]
        return np.unique(at[np.concatenate([pairs[sure], pairs[sure] + 1])])


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and where each value ends in them."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], (offsets[1:] - offsets[0]).astype(np.int64)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "bytes", SCAN_BYTES):
        data, ends = _flat(batch["bytes"])
        found = segments(data, ends)
        begin = np.concatenate([[0], ends])[found["text"]]
        columns = [batch["id"].take(pa.array(found["text"])), pa.array((found["start"] - begin).astype(np.int64))]
        columns += [pa.array((found["stop"] - begin).astype(np.int64)), pa.array(found["piece"])]
        columns += [pa.array(found["content"]), pa.array(found["again"])]
        yield pa.RecordBatch.from_arrays(columns, ["id", "start", "stop", "piece", "content", "again"])


def _sort_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by piece.  Yields the spans that equal strings cover in each segment."""
    names = ["id", "start", "stop"]

    def spans(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        data, ends = _flat(rows["segment"].combine_chunks() if rows["segment"].num_chunks != 1 else rows["segment"].chunk(0))
        begin = np.concatenate([[0], ends[:-1]])
        counts = ends - begin - LENGTH + 1
        row = np.repeat(np.arange(len(ends)), counts)
        at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + begin[row]
        hit = Suffixes(data).repeated(at, rows["piece"].to_numpy()[row])
        owner = np.searchsorted(ends, hit, side="right")
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) > 1) | (np.diff(owner) > 0)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(hit)) - 1
        owner = owner[first]
        shift = rows["start"].to_numpy()[owner] - begin[owner]
        columns = [rows["id"].combine_chunks().take(pa.array(owner)), pa.array(hit[first] + shift)]
        return pa.RecordBatch.from_arrays(
            [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
            + [pa.array((hit[last] if len(hit) else hit) + LENGTH + shift)],
            names,
        )

    held: list[pa.RecordBatch] = []
    for batch in slices(batches, "segment", SORT_BYTES):
        pieces = batch["piece"].to_numpy()
        cut = int(np.searchsorted(pieces, pieces[-1]))
        # The last piece may go on in the next batch.
        if cut or held and held[-1]["piece"][-1].as_py() != pieces[-1]:
            yield spans(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield spans(pa.Table.from_batches(held))


def repeated_spans(df: DataFrame, id_column: str = "id", bytes_column: str = "bytes") -> DataFrame:
    """``id``, ``start``, ``stop``: spans that repeated strings cover, which may overlap.

    ``id_column`` must be unique; rows with a null id or null bytes have no spans.
    """
    texts = df.select(F.col(id_column).alias("id"), F.col(bytes_column).alias("bytes")).where("id is not null")
    kind = texts.schema["id"].dataType.simpleString()
    long_enough = texts.where(F.octet_length("bytes") >= LENGTH)
    found = stored(
        long_enough.mapInArrow(
            _scan, f"id {kind}, start long, stop long, piece long, content long, again boolean"
        ).select("id", F.col("start").cast("int"), F.col("stop").cast("int"), "piece", "content", "again"),
        "segments",
    )
    pieces = found.groupBy("piece").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again")
    shared = stored(found.join(pieces.select("piece"), "piece", "left_semi"), "segments")
    # One copy of each segment, and how many surroundings its piece has.
    place = F.struct("id", "start", "stop")
    distinct = stored(
        shared.groupBy("piece", "content").agg(F.min(place).alias("place"), F.count("*").alias("n"), F.max("again").alias("again")),
        "segments",
    )
    copied = distinct.where("n > 1").select("piece", "content")
    settled = shared.join(copied, ["piece", "content"], "left_semi").select("id", "start", "stop")
    mixed = distinct.groupBy("piece").agg(F.count("*").alias("kinds"), F.max("again").alias("again"))
    unsettled = distinct.select("piece", "place.*").join(mixed.where("kinds > 1 or again").select("piece"), "piece", "left_semi")
    cut = F.expr("substring(bytes, start + 1, stop - start)")
    sorted_spans = (
        texts.join(unsettled, "id")
        .select("id", "start", "piece", cut.alias("segment"))
        .repartition("piece")
        .sortWithinPartitions("piece")
        .select("id", F.col("start").cast("long"), "piece", "segment")
        .mapInArrow(_sort_segments, f"id {kind}, start long, stop long")
    )
    return settled.select("id", F.col("start").cast("long"), F.col("stop").cast("long")).unionByName(sorted_spans)


def remove_repeats(df: DataFrame, id_column: str, text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary: the other bytes) for every row.

    Texts count as UTF-8, null as empty; strings do not cross texts and are judged on the input.  Ids must be
    unique; a text with a null id is returned whole.  Other columns of ``df`` are not read.
    """
    texts = df.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).cast("binary").alias("bytes"))
    kind = texts.schema["id"].dataType.simpleString()
    # The same rows here and for the segments, so that Spark shuffles the texts once.
    known = texts.where("id is not null")
    spans = repeated_spans(known).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes"):
            sizes, removed, counts, kept = [], [], [], []
            for data, spans in zip(batch["bytes"], batch["spans"]):
                data, parts, end, n = data.as_py(), [], 0, 0
                for span in sorted((s["start"], s["stop"]) for s in spans.as_py() or []):
                    if span[0] > end or not n:
                        parts.append(data[end : span[0]])
                        n += 1
                    end = max(end, span[1])
                parts.append(data[end:])
                kept.append(b"".join(parts))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                counts.append(n)
            numbers = [pa.array(x, pa.int64()) for x in (sizes, removed, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *numbers, pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    schema = f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    nameless = texts.where("id is null").withColumn("spans", F.lit(None).cast("array<struct<start: long, stop: long>>"))
    joined = known.join(spans, "id", "left").unionByName(nameless)
    return joined.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def valid_text(kept: Column) -> Column:
    """Kept bytes as text, without the pieces of characters that a cut went through."""
    # Bytes that are no valid character decode to the replacement character.
    text = kept.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text of ``documents`` without strings of 200 bytes that occur more than once."""
    return remove_repeats(read(spark, tables_dir, "documents"), "doc_id").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
