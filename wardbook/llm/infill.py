"""Fill-in-the-middle training texts: cut a text in three and move its middle to the end.

Cuts fall between units: runs of ASCII letters, or single other characters.  To find
the unit that ends at a given count, eight bytes of UTF-8 are read as one 64-bit word.
Arithmetic on the word marks the bytes that end a unit, a population count adds the
marks up, and a search in the running counts finds the word that holds the cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.common import read, slices

#: Markers before the prefix, the suffix and the middle.  Texts that hold one of them stay plain.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ANY_MARKER = "<[PSM]>"
#: Percent of the texts that are cut, and percent of these that begin with the suffix.
CUT_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

_U = np.uint64
_ONES = _U(0x0101010101010101)
_HIGH = _U(0x8080808080808080)


class Marks:
    """Marked bytes of a buffer, with the number of marks before a byte and the place of a given mark."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks  # the high bit of each marked byte
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def rank(self, byte: np.ndarray) -> np.ndarray:
        """Marks before each byte."""
        word = byte >> 3
        below = (_U(1) << ((byte & 7) * 8).astype(_U)) - _U(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def end_of(self, number: np.ndarray) -> np.ndarray:
        """The byte after each mark, counted from 1."""
        word = np.searchsorted(self.before, number) - 1
        inside = (number - self.before[word]).astype(_U)
        # Byte i of the product holds the marks up to byte i; the high bit tells where these are enough.
        reached = (((self.marks[word] >> _U(7)) * _ONES) | _HIGH) - inside * _ONES
        return word * 8 + 9 - np.bitwise_count(reached & _HIGH)


def mark_units(data: np.ndarray, last: np.ndarray) -> tuple[Marks, Marks]:
    """Marks on the last byte of every unit, and on the first byte of every character.

    ``data`` holds the UTF-8 of all texts, one after another; ``last`` the last byte of each text.
    """
    padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
    padded[: len(data)] = data
    words = padded.view("<u8")
    low = (words | (_ONES * _U(0x20))) & ~_HIGH  # lower case, without the high bits
    letters = (low + _ONES * _U(0x80 - ord("a"))) & ~(low + _ONES * _U(0x80 - ord("z") - 1)) & ~words & _HIGH
    continued = words & ~(words << _U(1)) & _HIGH

    def following(marks: np.ndarray) -> np.ndarray:
        return (marks >> _U(8)) | (np.append(marks[1:], _U(0)) << _U(56))

    ends = _HIGH & ~following(continued) & ~(letters & following(letters))
    ends.view(np.uint8)[last] = 0x80
    starts = _HIGH & ~continued
    for marks in (ends, starts):
        marks.view(np.uint8)[len(data) :] = 0
    return Marks(ends), Marks(starts)


def draws(ids: pa.Array, seed: int) -> np.ndarray:
    """Four random 32-bit numbers for each id, the same in every run."""
    digests = (hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids.to_pylist())
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def _infilled(ids: pa.Array, texts: pa.Array, seed: int) -> pa.RecordBatch:
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    start, end = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    units, characters = mark_units(data, end[end > start] - 1)
    n = units.rank(end) - units.rank(start)
    drawn = draws(ids, seed)
    cuts = np.sort(drawn[:, :2] % (n[:, None] + 1), axis=1)
    number = np.minimum(units.rank(start)[:, None] + np.maximum(cuts, 1), units.before[-1])
    cuts = np.where(cuts > 0, units.end_of(number), start[:, None])
    marked = pc.match_substring_regex(texts, ANY_MARKER).to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (drawn[:, 2] % 100 >= CUT_PERCENT)
    suffix_first = drawn[:, 3] % 100 < SUFFIX_FIRST_PERCENT
    whole, out = data.tobytes(), []
    for a, b, i, j, keep, swap in zip(start, end, *cuts.T, plain, suffix_first):
        if keep:
            out.append(whole[a:b])
        elif swap:
            out.append(b"".join([SUFFIX, whole[j:b], PREFIX, whole[a:i], MIDDLE, whole[i:j]]))
        else:
            out.append(b"".join([PREFIX, whole[a:i], SUFFIX, whole[j:b], MIDDLE, whole[i:j]]))
    at = characters.rank(np.column_stack([start, cuts]))
    return pa.RecordBatch.from_arrays(
        [
            ids,
            pa.array(n),
            pa.array(np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))),
            pa.array(at[:, 1] - at[:, 0], mask=plain),
            pa.array(at[:, 2] - at[:, 1], mask=plain),
            pa.array(out, pa.binary()).cast(pa.string()),
        ],
        ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def fill_in_middle(df: DataFrame, id_column: str, text_column: str = "text", seed: int = 1) -> DataFrame:
    """Per row: ``id_column``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and the new text ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain`` for texts left as
    they are: empty ones, those that hold a marker, and a share of the others.  Lengths are null for these.  The
    cuts depend on the seed, the id and the text alone, so rows that come twice give equal results.  A null text
    counts as empty.  Other columns of ``df`` are not read.
    """
    rows = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield _infilled(batch["id"], batch["text"], seed)

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def original_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, ANY_MARKER)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every whole text of ``documents`` for infilling, and digest the new text and the one rebuilt from it."""
    return fill_in_middle(read(spark, tables_dir, "documents"), "doc_id").select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
