"""I-Match fingerprints of documents from random subsets of an informative lexicon.

Terms that stand in too many or too few documents say little about a text, so
the lexicon holds only those in a band of inverse document frequency.  It has
fixed random subsets of several sizes.  For each subset, all terms that a text
has in it are sorted and hashed, and a fingerprint is the list of these hashes.
Equal texts have equal fingerprints.  A changed term changes only the hashes of
subsets that hold it, so texts that share most terms share hashes: long texts those
of small subsets, short texts those of large ones.

Everything is built from DataFrame functions.  Document frequencies are counted
term by term.  As a term of the lexicon stands in a fixed share of all documents at
least, the lexicon has a size bound that doesn't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.common import broadcast_if_small, read, stored
from wardbook.operators.ordering import global_positions

#: The band: terms in so many documents at least, and in these shares of all documents at least and at most.
#: The lexicon has no more terms than the mean number of distinct terms of a document divided by the least share.
LEAST_DOCUMENTS = 2
LEAST_SHARE = 0.001
MOST_SHARE = 0.05
#: The lexicon is dealt into so many parts.  Each part is the first subset of a series, in which every subset is a
#: random half of the one before.
PARTS = 16
HALVINGS = 8
#: The lexicon is looked up by slot; each slot holds a few terms.
SLOTS = 1 << 15
#: Documents are put in order in ranges of so many ids.
ID_RANGE = 512
#: The first ids of all ranges are broadcast up to so many ranges.
BROADCAST_RANGES = 1_000_000


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _slot(term: Column) -> Column:
    return F.pmod(term, F.lit(SLOTS)).cast("int")


def informative_terms(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``term``: the hash of each term whose document frequency over all ``documents`` lies in the band."""
    size = documents.count()
    found = documents.select(F.explode(terms(F.col(text_column))).alias("term")).groupBy("term").count()
    least = max(LEAST_DOCUMENTS, LEAST_SHARE * size)
    return found.where(F.col("count").between(least, max(MOST_SHARE * size, LEAST_DOCUMENTS))).select("term")


def lexicon(documents: DataFrame, text_column: str = "text") -> Column:
    """The informative terms of ``documents`` as one value for :func:`fingerprint`: an array of terms for each slot."""
    slots = informative_terms(documents, text_column).groupBy(_slot(F.col("term")).alias("id")).agg(
        F.collect_list("term").alias("terms")
    )
    every = documents.sparkSession.range(SLOTS).join(slots, "id", "left")
    listed = F.array_sort(F.collect_list(F.struct("id", F.coalesce("terms", F.array().cast("array<long>")).alias("terms"))))
    # Read back from one constant, which Spark parses once, before the query runs.
    text = every.agg(F.to_json(F.transform(listed, lambda slot: slot["terms"])).alias("slots")).first()["slots"]
    return F.from_json(F.lit(text), "array<array<long>>")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, known: Column) -> Column:
    """The fingerprint of a text as an array of one hash for each subset of the lexicon ``known``, null where the text
    has none of its terms.

    A text without any term of the lexicon (an empty or null one, for example) gets the hash of the whole text for
    every subset, so that only equal texts agree.
    """
    text = F.coalesce(text, F.lit(""))
    kept = _with(known, lambda slots: F.filter(terms(text), lambda t: F.array_contains(slots[_slot(t)], t)))

    def part_hashes(found: Column, part: Column) -> Column:
        mine = F.filter(found, lambda t: F.shiftrightunsigned(t, 20).bitwiseAND(F.lit(PARTS - 1)) == part)
        # A term is in the n-th subset of its part if n bits of its hash are zero.
        masks = F.array(*(F.lit(((1 << n) - 1) << 24) for n in range(HALVINGS)))
        return _with(
            mine,
            lambda own: F.transform(
                masks, lambda mask: _subset_hash(F.filter(own, lambda t: t.bitwiseAND(mask.cast("long")) == 0))
            ),
        )

    parts = F.sequence(F.lit(0), F.lit(PARTS - 1))
    return _with(
        F.sort_array(kept),
        lambda found: F.when(
            F.size(found) > 0, F.flatten(F.transform(parts, lambda part: part_hashes(found, part)))
        ).otherwise(F.array_repeat(_short_hash(text), PARTS * HALVINGS)),
    )


def _short_hash(value: Column) -> Column:
    return F.xxhash64(value).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")


def _subset_hash(found: Column) -> Column:
    """31 bits for a sorted array of terms, null if it is empty."""
    return _with(found, lambda own: F.when(F.size(own) > 0, _short_hash(own)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either of two fingerprints has terms in."""
    both = F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() | y.isNotNull(), F.coalesce(x == y, F.lit(False))))
    used = F.filter(both, lambda same: same.isNotNull())
    return F.size(F.filter(used, lambda same: same)) / F.size(used)


def as_text(hashes: Column) -> Column:
    """A fingerprint as one string, 8 characters for each subset."""
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(F.lpad(F.hex(h), 8, "0"), F.lit("-" * 8))), "")


def with_next(documents: DataFrame, columns: list[str], id_column: str = "doc_id") -> DataFrame:
    """``id_column``, ``columns``, and ``next``: a struct of ``columns`` of the next row in descending order of ids.

    The last row's next is the first.  Ids are unique integers, so a range of ids bounds the rows handled together.
    The first row of each range is also sent to the range before, where it comes last.  Rows with a null id
    are left out.
    """
    rows = documents.select(id_column, *columns).where(F.col(id_column).isNotNull())
    rows = rows.withColumn("_ids", F.floor(F.col(id_column) / ID_RANGE))
    firsts = rows.groupBy("_ids").agg(F.max(id_column).alias("_first"))
    placed = stored(global_positions(firsts, [F.col("_ids").desc()]), "id-ranges")
    following = placed.select(
        F.col("_ids").alias("_to"), F.pmod(F.col("position") + 1, F.col("row_count")).alias("position")
    )
    sent = stored(following.join(placed.select("position", "_first"), "position").select("_first", "_to"), "id-ranges")
    # One row per range of ids; where that is few, no text is shuffled for it.
    guests = rows.join(broadcast_if_small(sent, BROADCAST_RANGES), F.col(id_column) == F.col("_first")).drop("_ids", "_first")
    together = rows.withColumn("_guest", F.lit(False)).unionByName(
        guests.withColumnRenamed("_to", "_ids").withColumn("_guest", F.lit(True))
    )
    order = Window.partitionBy("_ids").orderBy("_guest", F.col(id_column).desc())
    return (
        together.withColumn("next", F.lead(F.struct(*columns)).over(order)).where(~F.col("_guest")).drop("_ids", "_guest")
    )


def edited(text: Column, other: Column) -> Column:
    """``text`` with its last third replaced by as many characters from the beginning of ``other``."""
    third = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(other, F.lit(1), third))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text of ``documents`` and of its edited form, and how alike they are.

    The edited form ends in the beginning of the next document, by descending id.
    """
    documents = read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = lexicon(documents)
    rows = with_next(documents.withColumn("print", fingerprint(F.col("text"), known)), ["text", "print"])
    changed = rows.select("doc_id", "text", "print", "next", edited(F.col("text"), F.col("next.text")).alias("edited"))
    printed = changed.withColumn("edited_print", fingerprint(F.col("edited"), known))
    return printed.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next.print")).alias("near_next"),
    )
