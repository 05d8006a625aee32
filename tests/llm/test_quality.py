"""Text statistics against plain counts, and the trees on held-out rows.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from wardbook.llm import quality


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def texts():
    rng = random.Random(1)
    odd = [None, "", " \n \n", "one", "é 漢字 🙂", "same\nsame\nsame ", "# $ <tag>\n\n# $ <tag>", "a b c d e f g h " * 3, "very long " * 40_000]
    return odd + [" ".join(rng.choice(["a", "bb", "c\n", "d\x0be", "$"]) for _ in range(rng.randrange(90))) for _ in range(80)]


def test_counts_equal_plain_ones(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts())] + [(5, texts()[5], "y", 2), (None, "no id", "z", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality string, n_words int").repartition(2)
    by_id = {i: t for i, t, *_ in rows}
    found = quality.measure(df, "doc_id").select("doc_id", *quality.COUNTS).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r[1:]) == expected(by_id[r.doc_id])


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(2)
    rows = rng.random((6000, 3))
    labels = ((rows[:, 0] + np.sin(6 * rows[:, 1]) / 2 < 0.8) ^ (rng.random(6000) < 0.05)).astype(float)
    return rows, labels


def test_trees_tell_held_out_rows_and_keep_the_direction(sample):
    rows, labels = sample
    trees = quality.boost(rows[:4000], labels[:4000], [-1, 0, 0])
    assert ((trees.probability(rows[4000:]) >= 0.5) == labels[4000:]).mean() > 0.9
    for x in np.linspace(0, 1, 20):
        line = np.column_stack([np.linspace(-1, 2, 300), np.full(300, x), np.full(300, 1 - x)])
        assert (np.diff(trees.probability(line)) <= 1e-12).all()


def test_one_label_keeps_every_text(spark, sample):
    trees = quality.boost(sample[0][:50], np.ones(50), [0, 0, 0])
    assert (trees.probability(sample[0]) > 0.5).all()
    empty = spark.createDataFrame([], "doc_id long, text string, quality int")
    assert quality.measure(empty, "doc_id", trees=quality.learn(empty)).count() == 0


def test_held_out_documents_are_rated_as_labelled(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text")
    known = documents.join(spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", "quality"), "doc_id")
    trees = quality.learn(known.where("doc_id % 3 != 0"))
    rated = quality.measure(known.where("doc_id % 3 = 0"), "doc_id", trees=trees).join(known.select("doc_id", "quality").toDF("doc_id", "label"), "doc_id")
    right = [(r.quality >= 0.5) == (r.label == 1) for r in rated.collect()]
    assert np.mean(right) > 0.9


def test_whole_table_is_decided(spark, sf_small):
    found = quality.document_quality(spark, sf_small).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()}
    assert len(found) == len(texts)
    for r in found:
        counts = expected(texts[r.doc_id])
        assert tuple(r[1:6]) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r.base_failed and r.kept)
