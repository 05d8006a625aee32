"""Pages with unusual markup, language samples, and columns and letters that need care.  All texts are made up."""

import random
import time

import pytest

from wardbook.llm import langid, mixing, readability, toxicity

FILLER = "The long first paragraph says a lot, in many words, about fish, and chips, and how to fry them both. " * 3


@pytest.mark.parametrize(
    "part,text",
    [
        ('<section id="discussion"><p>We discuss it, at length.</p></section>', "We discuss it, at length."),
        ('<h2 id="search">How we searched</h2>', "How we searched"),
        ('<p title="the hidden valley">A valley, far away.</p>', "A valley, far away."),
        ('<div class="comments"><p>Nice, nice, nice!</p></div>', ""),
        ('<div class="newsletter">Sign up, now!</div>', ""),
        ("<div hidden>Not shown, at all.</div>", ""),
        ('<div class="related"><a href="/1">More fish</a> <a href="/2">More chips</a></div>', ""),
    ],
)
def test_parts_of_an_article(part, text):
    page = f"<body><nav>Menu</nav><article><p>{FILLER}</p>{part}</article></body>"
    assert readability.main_text(page) == f"{FILLER.strip()} {text}".strip()


def test_a_heading_beside_the_container_is_kept():
    page = f"<body><h1>Fish</h1><div><p>{FILLER}</p><p>{FILLER}</p></div><footer>Us</footer></body>"
    assert readability.main_text(page) == f"Fish {FILLER.strip()} {FILLER.strip()}"


def test_deep_and_broken_pages_take_little_time():
    started = time.process_time()
    assert readability.main_text("<div>" * 50_000 + "deep, text") == "deep, text"
    assert "some text" in readability.main_text("<p class=\"x>some text, here " * 10_000)
    assert readability.main_text("<b>" * 50_000 + "t" + "</i>" * 50_000) == "t"
    readability.main_text("<a " * 100_000)
    assert time.process_time() - started < 30


def test_samples_hold_all_parts_of_all_texts(spark):
    rng = random.Random(2)
    rows = [(" ".join(f"{start}{part}" + "".join(rng.choice("xyz") for _ in range(5)) for part in "abcde" for _ in range(60)), "en") for start in "amz" for _ in range(60)]
    learned = langid.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))["en"].decode().split()
    for start in "amz":
        for part in "abcde":
            assert sum(w.startswith(start + part) for w in learned) > 60


def test_columns_named_like_inner_ones_stay(spark):
    df = spark.createDataFrame([(1, "a b", "x", "kept"), (2, "c", None, "too")], "doc_id long, text string, source string, _source string")
    assert {r["_source"] for r in mixing.mix(df).collect()} == {"kept", "too"}


def test_passages_keep_their_place_behind_letters_that_grow():
    model = toxicity.Model({"bad": 9.0}, intercept=-1.0)
    text = "İİİ İ fine bad bad fine"
    *_, passages = toxicity.scan(text, toxicity.Scores(model.lexicon), model)
    assert [text[a:b] for a, b, _ in passages] == ["bad bad"]
