"""Infilling texts against a plain rewrite with regular expressions.  All texts are made up for the tests."""

import hashlib
import re

from pyspark.sql import functions as F

from wardbook.llm import infill

TEXTS = [None, "", "a", "ab c", "é", "漢字 and 🙂🙂 more", "a <P> marker", "x" * 40, "1234567890" * 3, "ab\n\ncd  ef\t", "Zz[`@{az" * 9]
TEXTS += [f"word{i} é{'abc ' * i}!" for i in range(60)] + ["long words " * 30_000]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<P>|<S>|<M>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted([h[0] % (len(units) + 1), h[1] % (len(units) + 1)])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_equal_a_plain_rewrite_and_can_be_undone(spark):
    rows = [(i, t, "x", 3) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "y", 4), (None, "no id, and some words", "z", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string, n int").repartition(3)
    out = infill.fill_in_middle(df, "doc_id").withColumn("restored", infill.original_text(F.col("output"), F.col("form")))
    texts = {i: t for i, t, *_ in rows}
    found = out.collect()
    assert len(found) == len(rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")


def test_whole_table_is_cut_and_restored(spark, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()}
    found = infill.document_infills(spark, sf_small).collect()
    assert len(found) == len(texts)
    for r in found:
        *row, output = expected(r.doc_id, texts[r.doc_id])
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, texts[r.doc_id] or "")]
        assert list(r) == [r.doc_id, *row, *digests]


def test_no_rows_give_no_rows(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), "doc_id").count() == 0
