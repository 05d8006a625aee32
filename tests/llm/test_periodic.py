"""Periodic runs against a scan of every period.  All texts are made up for the tests."""

import random

import numpy as np

from wardbook.llm import periodic


def brute_force(words):
    """Runs by trying every period at every place, smallest periods first."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(periodic.LEAST_WORDS, 2 * q):
                found.setdefault((start, i + q), q)
    return sorted((start, end - start, q) for (start, end), q in found.items())


def collapse(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def looping(rng, n, kinds):
    words = [rng.choice("abcdefgh"[:kinds]) for _ in range(n)]
    for _ in range(rng.randrange(4)):
        a, p = rng.randrange(n), rng.randrange(1, 9)
        for i in range(a + p, min(n, a + rng.randrange(60))):
            words[i] = words[i - p]
    return words


def test_runs_of_random_sequences_equal_brute_force():
    rng = random.Random(3)
    for kinds in (1, 2, 3, 8):
        for n in (1, 2, 11, 12, 13, 40, 120):
            for _ in range(12):
                words = looping(rng, n, kinds)
                found = periodic.find_runs(np.array([ord(w) for w in words]))
                assert [(a, b - a, q) for a, b, q in found.tolist()] == brute_force(words)


def test_runs_do_not_depend_on_the_size_of_a_step(monkeypatch):
    items = np.array([ord(w) for w in looping(random.Random(5), 400, 2)])
    whole = periodic.find_runs(items)
    monkeypatch.setattr(periodic, "STEP_SUFFIXES", 7)
    assert np.array_equal(periodic.find_runs(items), whole)


def test_texts_are_searched_apart_and_collapsed(spark):
    rng = random.Random(7)
    loop = "one two three " * 5
    texts = [None, "", " \n\t", "word", loop, loop, loop + "é " * 13 + "end", "a b " * 12, "same " * 20_000, "one two three"]
    texts += [" ".join(looping(rng, rng.randrange(1, 200), 3)) for _ in range(60)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(4, loop, "y", 2), (None, loop, "z", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string, length int").repartition(2)
    found = periodic.periodic_runs(df, "doc_id").collect()
    assert len(found) == len(rows)
    texts = {i: t for i, t, *_ in rows}
    for r in found:
        words = [w for w in (texts[r.doc_id] or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = [(0, 20_000, 1)] if len(words) == 20_000 else brute_force(words)
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == collapse(words, runs)


def test_digests_name_the_longest_run(spark):
    text = "a b " * 7 + "x y z " * 6 + "q"
    df = spark.createDataFrame([(1, text), (2, "nothing repeats"), (3, None)], "doc_id long, text string")
    first, *others = periodic.run_digests(df, "doc_id").orderBy("doc_id").collect()
    assert first[1:6] == (2, 14, 18, 3, 6000)
    assert all(r[1:6] == (0, None, None, None, None) and None not in r[6:] for r in others)


def test_no_rows_give_no_rows(spark):
    assert periodic.run_digests(spark.createDataFrame([], "doc_id long, text string"), "doc_id").count() == 0
