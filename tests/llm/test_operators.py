"""Corpus operators against brute force, round trips and held-out rows.  All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from wardbook.llm import bpe, fingerprints, langid, mixing, pseudolikelihood, readability, repeats, topk, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, words string, size int"
WORDS = {
    "en": "the house stands by a river and many people walk there when evening light falls over old stone".split(),
    "de": "das haus steht am fluss und viele menschen gehen dort wenn das abendlicht auf alte steine faellt".split(),
}


def prose(seed: int, n: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(60) if rng.random() < 0.5 else "") for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, very short and very long texts, equal texts, a null source, and columns named like internal ones."""
    long = prose(1, 6000)
    texts = [None, "", " \n", "a", "é ß 漢字 🙂", long, long, prose(2, 300), prose(2, 299) + " changed", prose(3, 80, "de")]
    rows = [(i, t, None if i % 4 == 0 else "en", None if i == 3 else f"s{i % 3}", None, "x", "y", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)


def rows_of(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_bpe_equals_tiktoken(odd, ranks):
    with open(ranks, "rb") as file:
        vocabulary = bpe.Vocabulary.from_rank_file(file.read())
    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for r in odd.join(bpe.encode_texts(odd, "doc_id", "text", ranks), "doc_id").collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_prefix_encoding_appends_and_edits_exactly(ranks):
    with open(ranks, "rb") as file:
        vocabulary = bpe.Vocabulary.from_rank_file(file.read())
    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(4)
    text = "".join(rng.choice("abcdeerstth") for _ in range(900)).encode()
    prefixes = bpe.PrefixEncoding(vocabulary, text[:500])
    prefixes.append(text[500:])
    assert prefixes.ids() == encoding._encode_single_piece(text)
    assert prefixes.ids(333) == encoding._encode_single_piece(text[:333])
    for start, stop, new in ((100, 103, b"xyz"), (0, 0, b"the"), (400, 450, b""), (850, 856, b"q")):
        worked = prefixes.replace(start, stop, new)
        text = text[:start] + new + text[stop:]
        assert prefixes.text == text and prefixes.ids() == encoding._encode_single_piece(text)
        assert worked <= len(new) + 2 * vocabulary.longest + 60


def test_repeated_strings_equal_brute_force(spark, odd):
    texts = {r.doc_id: (r.text or "").encode()[:4000] for r in odd.select("doc_id", "text").collect()}
    texts |= {20: b"ab" * 300, 21: b"x" * 199, 22: b"x" * 199, 23: b"q" * 200, 24: b"q" * 200, 25: bytes(range(32, 127)) * 3}
    seen = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    df = spark.createDataFrame([(k, v.decode(errors="ignore")) for k, v in texts.items()], "doc_id long, text string")
    texts = {r.doc_id: r.text.encode() for r in df.collect()}
    for key, (size, removed, kept) in rows_of(repeats.remove_repeats(df, "doc_id"), "n_bytes", "n_removed", "kept").items():
        gone = {j for i in range(len(texts[key]) - 199) if seen[texts[key][i : i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(kept) == bytes(b for i, b in enumerate(texts[key]) if i not in gone)
        assert (size, removed) == (len(texts[key]), len(gone))


def test_top_k_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (700, 5))
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, 2])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    got = topk.top_k(df, df.where("id % 100 = 0"), 10).collect()
    padded = {i: v + [0] * (5 - len(v)) for i, v in rows if v}
    for q in range(0, 700, 100):
        best = sorted((-int(np.dot(padded[q], v)), i) for i, v in padded.items() if i != q)[:10]
        assert sorted((r["rank"], r.id, r.score) for r in got if r.query_id == q) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]


def test_components_that_are_not_finite_take_no_part(spark):
    df = spark.createDataFrame([([0.5, -0.1],), ([float("nan")],), ([None, 1.0],), (None,)], "v array<float>")
    assert [r[0] for r in df.select(topk.whole_components(F.col("v"))).collect()] == [[512, -103], None, None, None]


def test_maximal_segments():
    scores = [4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]
    assert toxicity.maximal_segments(scores) == [(4, 0, 1), (3, 2, 3), (7, 4, 11)]


def test_toxicity_on_rows_not_learned_from(spark, odd):
    rows = [(prose(i, 60) + (" grumblefuss" * 2 if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    new = [(i, prose(1000 + i, 80) + (" you grumblefuss" if i % 2 else "")) for i in range(60)]
    scored = rows_of(toxicity.score_texts(spark.createDataFrame(new, "doc_id long, text string"), model, "doc_id"), "probability", "passages")
    assert all((p >= 0.5) == bool(i % 2) for i, (p, _) in scored.items())
    span = scored[1][1][0]
    assert new[1][1][span.start : span.end] == "grumblefuss"
    assert all(p < 0.5 for p, in rows_of(toxicity.score_texts(odd, model, "doc_id"), "probability").values())


def test_languages_of_rows_not_learned_from(spark, odd):
    rows = [(prose(i, 50, lang), lang) for i in range(60) for lang in WORDS] + [(None, "en"), ("12", "en"), ("x", None)]
    learned = langid.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    new = spark.createDataFrame([(i, prose(500 + i, 40, lang), lang) for i, lang in enumerate(["en", "de"] * 20)], "doc_id long, text string, lang string")
    found = rows_of(langid.classify_languages(new, learned, "doc_id"), "lang")
    assert all(found[i] == (("en", "de")[i % 2],) for i in range(40))
    odd_found = rows_of(langid.classify_languages(odd, learned, "doc_id"), "lang", "probability")
    assert [odd_found[i] for i in range(3)] == [("und", 0.0)] * 3
    assert set(rows_of(langid.classify_languages(new, learned, "doc_id", min_lead=10**6), "lang").values()) == {("und",)}


def test_page_text():
    page = """<html><head><title>No</title></head><body><nav><a href=/>Home</a></nav><div id="content"><h1>Fish &amp; chips</h1>
    <p>Take   fresh fish, potatoes, salt<br>and <b>vine</b>gar, then fry it all.<p>Serve hot, with peas, on paper.
    <div class="cookie-notice">We use cookies, many, many.</div><section id=comments><p>Nice, nice, nice!</p></section></div>
    <script>var x = "</p>, , ,";</script><footer>&copy; us</footer></body></html>"""
    assert readability.main_text(page) == (
        "Fish & chips Take fresh fish, potatoes, salt and vinegar, then fry it all. Serve hot, with peas, on paper."
    )
    assert [readability.main_text(p) for p in (None, "", "<p>", "<!-- open", "a &lt; b")] == ["", "", "", "", "a < b"]


def test_targets_stop_at_the_limit(spark):
    rows = [("a", 10, 5.0), ("b", 100, 2.0), ("c", 1000, 1.0), ("d", 0, 5.0), (None, 50, 2.0)]
    out = mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long, weight double"))
    targets = {r.source: r.target for r in out.collect()}
    # a, b and the null source fill up at 30, 300 and 150; c takes the rest.
    assert targets == pytest.approx({"a": 30, "b": 300, "c": 680, "d": 0, None: 150})


def test_mix_comes_near_its_targets(spark, odd):
    rows = [(i, "w " * (i % 7), f"s{i % 3}") for i in range(6000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sums = mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("repeats")).alias("n"))
    assert all(abs(r.n / r.t - 1) < 0.1 for r in sums.collect())
    assert mixed.agg(F.max("repeats")).first()[0] <= 3
    counted = rows_of(mixing.mix(odd), "size", "repeats")
    assert len(counted) == 10 and counted[0][0] == 0 and counted[4][0] == 3  # a no-break space is no word break
    assert counted == rows_of(mixing.mix(odd.repartition(3)), "size", "repeats")


def test_fingerprints(odd):
    known = fingerprints.lexicon(odd)
    out = fingerprints.with_next(odd.withColumn("text", F.coalesce("text", F.lit(""))), ["text"])
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    prints = out.select(
        "doc_id", fingerprints.edited(F.col("text"), F.col("next.text")).alias("edited"),
        fingerprints.as_text(fingerprints.fingerprint(F.col("text"), known)).alias("print"),
    )
    found = rows_of(prints, "edited", "print")
    for i, text in texts.items():
        third, following = len(text) // 3, texts[(i - 1) % 10]
        assert found[i][0] == text[: len(text) - third] + following[:third]
    assert found[5][1] == found[6][1] and found[0][1] == found[1][1] and len({p for _, p in found.values()}) >= 7


def test_pseudo_likelihood_prefers_the_order_of_the_corpus(spark, odd):
    order = "one two three four five six seven eight".split()
    rows = [(i, " ".join(order[(i + j) % 8] for j in range(200)) ) for i in range(200)]
    known, network = pseudolikelihood.fit(spark.createDataFrame(rows, "doc_id long, text string").repartition(1))
    shuffled = random.Random(1).sample(order * 25, 200)
    new = spark.createDataFrame([(1, " ".join(order * 25)), (2, " ".join(shuffled)), (3, "")], "doc_id long, text string")
    score = rows_of(pseudolikelihood.score_texts(new, known, network, "doc_id"), "n_words", "score")
    assert score[1][1] > score[2][1] + 0.5 and score[3] == (0, None)
    assert pseudolikelihood.score_texts(odd, known, network, "doc_id").count() == 10


def test_pseudo_likelihood_scores_the_units_kept_from_training(spark, odd):
    known, network, units = pseudolikelihood.learn(odd, "doc_id")
    assert units.count() == odd.count()
    columns = ["n_words", "log_likelihood", "score"]
    kept = rows_of(pseudolikelihood.score_units(units, network, "doc_id"), *columns)
    fresh = rows_of(pseudolikelihood.score_texts(odd, known, network, "doc_id"), *columns)
    assert kept.keys() == fresh.keys()
    for doc, row in fresh.items():
        assert kept[doc] == pytest.approx(row), doc


def test_pseudo_likelihood_learns_every_word(spark):
    # Each word keeps its place modulo eight, so a network that skips places never learns some of them.
    text = " ".join("one two three four five six seven eight".split() * 250)
    df = spark.createDataFrame([(i, text) for i in range(60)], "doc_id long, text string").repartition(1)
    known, network = pseudolikelihood.fit(df)
    assert pseudolikelihood.score_texts(df, known, network, "doc_id").agg(F.min("score")).first()[0] > -0.5


def test_pseudo_likelihood_tells_rare_words_from_nonsense(spark):
    # Made-up words, more than there are units; all end alike.
    parts = [a + b for a in "bdfglmnr" for b in "aeio"]
    words = [a + b + c + "ing" for a in parts for b in parts for c in parts[:8]]
    random.Random(6).shuffle(words)
    df = spark.createDataFrame([(i, " ".join(words[i::40])) for i in range(40)], "doc_id long, text string")
    known, network = pseudolikelihood.fit(df.repartition(1))
    rare = [w for w in words if w not in known][:30]
    new = spark.createDataFrame([(1, " ".join(rare)), (2, " ".join("xq" + w[2:4] + "zk" + "ing" for w in rare))], "doc_id long, text string")
    score = rows_of(pseudolikelihood.score_texts(new, known, network, "doc_id"), "n_words", "score")
    assert score[1][0] == score[2][0] == 30 and score[1][1] > score[2][1] + 3
