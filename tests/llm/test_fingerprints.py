"""Fingerprints against subsets worked out term by term.  All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from wardbook.llm import fingerprints


def texts():
    """Few common words, many rare ones, and texts that share most words with the one before."""
    rng = random.Random(3)
    found = [None, "", "?!", "once"]
    for i in range(56):
        words = [f"w{int(rng.paretovariate(0.4)) % 900}" for _ in range(rng.choice([3, 40, 400]))]
        found.append(" ".join(words))
        if i % 4 == 0:
            found.append(" ".join(words[:-1] + ["Changed"]))
    return [*found, found[10], found[10].upper()]


def subsets(text, frequencies, size):
    """The informative terms of a text in each subset of the lexicon, or the text itself if it has none."""
    words = set(re.findall("[a-z0-9]+", (text or "").lower()))
    most = max(fingerprints.MOST_SHARE * size, fingerprints.LEAST_DOCUMENTS)
    known = {xxhash.xxh64_intdigest(w, 42) for w in words if fingerprints.LEAST_DOCUMENTS <= frequencies[w] <= most}
    return [
        frozenset(h for h in known if (h >> 20) % fingerprints.PARTS == part and (h >> 24) % (1 << halved) == 0)
        if known
        else text or ""
        for part in range(fingerprints.PARTS)
        for halved in range(fingerprints.HALVINGS)
    ]


def test_fingerprints_agree_where_subsets_do(spark):
    rows = texts()
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    frequencies = Counter(w for t in rows for w in set(re.findall("[a-z0-9]+", (t or "").lower())))
    expected = [subsets(t, frequencies, len(rows)) for t in rows]
    known = fingerprints.lexicon(df)
    prints = df.select("doc_id", fingerprints.fingerprint(F.col("text"), known).alias("print"))
    found = {r["doc_id"]: r["print"] for r in prints.collect()}
    for i, a in enumerate(expected):
        assert [h is None for h in found[i]] == [s == frozenset() for s in a]
        for j, b in enumerate(expected):
            assert [x == y for x, y in zip(found[i], found[j])] == [x == y for x, y in zip(a, b)]


def test_query_returns_every_document_with_its_edited_text(spark, tmp_path):
    rows = [(7 * i, t, "text") for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, next string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    out = fingerprints.document_fingerprints(spark, str(tmp_path))
    columns = "doc_id n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next"
    assert out.columns == columns.split()
    found = {r["doc_id"]: r for r in out.collect()}
    assert len(found) == len(rows)
    same = {}
    for i, (doc_id, text, _) in enumerate(rows):
        text, following, row = text or "", rows[i - 1][1] or "", found[doc_id]
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert same.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
    long = [r for r in found.values() if r["n_chars"] > 1000]
    assert sum(r["near_edited"] for r in long) > 3 * sum(r["near_next"] for r in long if r["near_next"] < 0.5)
