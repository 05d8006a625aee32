"""Language identification by compression.

A text is encoded with one Zstandard dictionary of raw text per language; the
language whose dictionary gives the fewest bytes wins.  A narrow margin over
the second best means that the text fits several languages (or none), and the
answer can then be rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.common import read

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}+")


def words(text: str | None) -> str:
    """The text's words in lower case; signs, digits and layout say nothing about the language."""
    return " ".join(LETTERS.findall((text or "").lower()))


#: Training sample per language: so many rows on average, and so many characters of each, in pieces from all its parts.
SAMPLE_ROWS = 400
SAMPLE_CHARS = 500
SAMPLE_PIECES = 5
#: Texts are compressed in pieces of so many characters, so that a long text keeps leaning on the dictionary
#: and not on itself.
PIECE_CHARS = 4_096
#: A lead of so many bytes makes a language e times likelier.
BYTES_PER_NAT = 3.0


def learn_dictionaries(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> dict[str, bytes]:
    """Raw-content dictionaries, ``{language: text bytes}``, from a bounded sample of labelled rows.

    Rows without a text, a letter or a language are left out.  The sample has about ``SAMPLE_ROWS`` rows per
    language, however many rows there are.  The languages come in order of their number of rows.
    """
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, SAMPLE_ROWS / n) for lang, n in counts.items()}
    if not shares:
        return {}
    # Of a longer text, equal pieces with equal gaps between them.
    size = SAMPLE_CHARS // SAMPLE_PIECES
    gap = (F.length("text") - size) / float(SAMPLE_PIECES - 1)
    pieces = [F.substring("text", F.floor(gap * i).cast("int") + 1, F.lit(size)) for i in range(SAMPLE_PIECES)]
    piece = F.when(F.length("text") <= SAMPLE_CHARS, F.col("text")).otherwise(F.concat_ws(" ", *pieces))
    sample = rows.sampleBy("lang", shares, seed=7).select("lang", piece.alias("text"))
    texts: dict[str, set[str]] = {}
    for row in sample.collect():
        texts.setdefault(row["lang"], set()).add(words(row["text"]))
    ordered = sorted(texts.items(), key=lambda x: (-counts[x[0]], x[0]))
    return {lang: "\n".join(sorted(found)).encode() for lang, found in ordered}


class Classifier:
    """Compressors by language."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 3):
        params = zstandard.ZstdCompressionParameters.from_level(
            level, min_match=3, write_content_size=False, write_checksum=False, write_dict_id=False
        )
        self.compressors = {}
        for lang, content in dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=params)
            self.compressors[lang] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    def sizes(self, text: str) -> dict[str, int]:
        """Compressed bytes of all the given words per language."""
        pieces = [text[i : i + PIECE_CHARS].encode() for i in range(0, len(text), PIECE_CHARS)]
        return {lang: sum(len(c.compress(p)) for p in pieces) for lang, c in self.compressors.items()}

    def classify(self, text: str | None) -> tuple[str, int, float]:
        """The best language, its lead in bytes over the second best, and its probability among all."""
        text = words(text)
        if not text or not self.compressors:
            return UNDETERMINED, 0, 0.0
        # A stable sort: of equal sizes, the language learned from more rows comes first.
        ranked = sorted(((size, lang) for lang, size in self.sizes(text).items()), key=lambda x: x[0])
        best = ranked[0][0]
        lead = ranked[1][0] - best if len(ranked) > 1 else best
        return ranked[0][1], lead, 1 / sum(math.exp((best - size) / BYTES_PER_NAT) for size, _ in ranked)


def classify_languages(
    df: DataFrame, dictionaries: dict[str, bytes], id_column: str, text_column: str = "text", min_lead: int = 0
) -> DataFrame:
    """``id_column``, ``lang``, ``lead`` (bytes) and ``probability`` for every row.

    ``lang`` is ``und`` with probability 0 for a null text, one without a letter, or if nothing was learned, and
    ``und`` for a text whose lead is under ``min_lead`` bytes.  Ties go to the language that comes first in
    ``dictionaries``.  Other columns of ``df`` are not read.
    """
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries)
        for batch in batches:
            found = [classifier.classify(text.as_py()) for text in batch["text"]]
            langs = [lang if lead >= min_lead else UNDETERMINED for lang, lead, _ in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array(langs, pa.string()),
                    pa.array([lead for _, lead, _ in found], pa.int64()),
                    pa.array([p for _, _, p in found], pa.float64()),
                ],
                ["id", "lang", "lead", "probability"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(classify, f"id {id_type}, lang string, lead long, probability double").withColumnRenamed(
        "id", id_column
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every whole text of ``documents``, learned from three quarters of the labelled rows.

    ``held_out`` marks the quarter that was not learned from, by checksum of the id.
    """
    documents = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    dictionaries = learn_dictionaries(documents.where(~held_out))
    found = classify_languages(documents, dictionaries, "doc_id")
    return found.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("lang").alias("lang_pred"),
        F.col("probability").alias("score"),
        "lead",
    )
