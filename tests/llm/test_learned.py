"""The recurrent networks' gradients and held-out accuracy, and page extraction.

All texts, labels and pages are made up for the tests.
"""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from carespark.llm import language, pages, recurrent, toxicity

WORDS = {"en": "the house of stone stands by a quiet road with three tall trees".split(),
         "de": "das haus aus stein steht ruhig an der straße mit drei hohen bäumen".split(),
         "fr": "la maison en pierre se dresse près d'une route calme avec trois arbres".split()}


def _text(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choices(WORDS[lang], k=n))


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    weights = recurrent.new_weights(rng, 10, 3, 4)
    vectors, wanted = (rng.normal(size=(5, n, 6)).astype(np.float32) for n in (3, 8))
    states, traces = recurrent.states_of(weights, vectors)
    found, of_vectors = recurrent.gradients(weights, vectors, traces, wanted)
    total = lambda: float((recurrent.states_of(weights, vectors)[0].astype(float) * wanted).sum())
    for name, array, grads in [*((k, weights[k], g) for k, g in found.items()), ("vectors", vectors, of_vectors)]:
        for at in zip(*(rng.integers(n, size=4) for n in array.shape)):
            step, kept = 1e-2, array[at]
            array[at] = kept + step
            up = total()
            array[at] = kept - step
            down = total()
            array[at] = kept
            assert grads[at] == pytest.approx((up - down) / 2 / step, rel=0.05, abs=0.02), name


def test_languages_of_unseen_texts(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, lang, rng.randint(20, 60)), lang) for i, lang in enumerate(["en", "de", "fr"] * 60)]
    rows += [(500, None, "en"), (501, "", None), (502, "12 + 3", "de"), (503, "x" * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id % 5 != 0"))
    found = docs.select("doc_id", "lang", language.language_of(model, F.col("text")).alias("f")).collect()
    unseen = [r for r in found if r.doc_id < 500 and r.doc_id % 5 == 0]
    assert sum(r.f.label == r.lang for r in unseen) >= 0.95 * len(unseen)
    assert all(0 <= r.f.score <= 1 for r in found)
    assert {r.doc_id: r.f.label for r in found if 500 <= r.doc_id < 503} == dict.fromkeys((500, 501, 502), "und")
    nothing = language.fit_language_model(docs.limit(0))
    assert {r[0].label for r in docs.select(language.language_of(nothing, F.col("text"))).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        words, bad = rng.choices(WORDS["en"], k=rng.randint(10, 150)), i % 4 == 0
        for _ in range(2 * bad):
            words.insert(rng.randrange(len(words)), rng.choice(["blockhead", "Nitwit,", "nitwits"]))
        rows.append((i, " ".join(words), int(bad)))
    rows += [(900, None, 0), (901, "", 1), (902, "fine words " * 20_000 + "nitwit", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    learned = docs.where("doc_id % 5 != 0")
    model = toxicity.fit_toxicity_model(learned, learned)
    got = {r.doc_id: (r.score, r.toxic) for r in
           docs.select("doc_id", "toxic", toxicity.toxicity_of(model, F.col("text")).alias("score")).collect()}
    assert all(0 <= s <= 1 for s, _ in got.values())
    unseen = [(s >= 0.5) == t for i, (s, t) in got.items() if i < 400 and i % 5 == 0]
    assert sum(unseen) >= 0.95 * len(unseen)
    assert got[902][0] > 0.5 > got[900][0] == got[901][0]


SHELL = ('<html><head><title>T</title><style>p {{}}</style></head><body class="has-sidebar">'
         '<header>Top <a href="/">Home</a></header><div id="menu"><a href="/a">All our stories</a></div>'
         '<div class="cookieNotice"><p>We use cookies for everything you do here.</p></div>{}'
         '<form><p>Sign up for our letter today</p><input></form>'
         '<div class="post-comments"><article class="comment"><p>What a story, I read it twice!</p></article></div>'
         '<script>if (a < b) "<p>no</p>"</script><footer>&copy; us</footer></body></html>')


@pytest.mark.parametrize("body", [
    "<article><h1>Tea &amp; salt</h1><p>Boil   the\n water.<p>Add <b>salt<br>slowly</b>.</p></article>",
    '<div class="wrap9"><div class="c17"><h1>Tea &amp; salt</h1><p>Boil the water.</p>'
    '<div class="ad-box">Buy it now</div><p>Add salt slowly .</p></div></div>',
    '<main><section><h1>Tea &amp; salt</h1></section><section><p>Boil the water.</p>Add salt slowly .</section></main>',
])
def test_articles_without_what_surrounds_them(body):
    assert pages.main_text(SHELL.format(body)).replace("slowly.", "slowly .") == \
        "Tea & salt\nBoil the water.\nAdd salt slowly ."


@pytest.mark.parametrize("page", [
    "<article><header class='entry-header'><h1>Tea</h1><p>A lead.</p></header>"
    "<div class='entry-content'>{}</div></article>",
    "<main><h1>Tea</h1><p>A lead.</p><article>{}</article></main>",
    "<div class='post'><div class='top'><h1>Tea</h1><p>A lead.</p></div><div class='entry-content'>{}</div></div>",
    "<main><article><h1>Tea</h1><p>A lead.</p>{}</article><ul><li><a>Salt</a><li><a>Milk</a></ul></main>",
])
def test_long_articles_keep_title_and_lead(page):
    body = "<p>Boil the water and wait.</p>" * 400
    html = f"<html><body>{page.format(body)}<div><p>Made with care.</p></div></body></html>"
    want = "\n".join(["Tea", "A lead.", *["Boil the water and wait."] * 400])
    page = pages.read_page(html)
    narrow = page.path(page.blocks[2].place)
    assert pages.main_text(html) == pages.main_text(html, narrow) == want


def test_second_part_of_an_article_stays():
    html = "<body><article><div class='part'><p>{}</p></div><div class='more'><p>{}</p></div></article></body>"
    one, two = "Boil the water. " * 80, "Add the salt. " * 50
    assert pages.main_text(html.format(one, two), "/body/article/div.part") == f"{one.strip()}\n{two.strip()}"


LONG, SHORT = "Boil the water and wait. " * 40, "Then add the salt."


@pytest.mark.parametrize("body, want", [
    (f"<div class='one'>{LONG}</div><div class='two'>{SHORT}</div>", [LONG, SHORT]),
    (f"<h1>Tea</h1><p>A lead.</p><div class='story'><p>{LONG}</p></div>", ["Tea", "A lead.", LONG]),
    (f"<article><h2 class='form-title'>Forms of tea</h2><p>{LONG}</p></article>", ["Forms of tea", LONG]),
    (f"<article><p>{LONG}</p><section class='content-search'><p>{SHORT}</p></section></article>", [LONG, SHORT]),
    (f"<article><p>{LONG}</p><section class='content-search'>Find more <input></section></article>", [LONG]),
    (f"<article><p>{LONG}</p><div class='share-row'><a>Send it</a> <a>Print it</a></div></article>", [LONG]),
    (f"<div><a>Home</a> <a>News</a></div><div>{LONG}</div><div>{SHORT}</div><div>&copy; us</div>", [LONG, SHORT]),
])
def test_no_part_of_an_article_is_lost(body, want):
    assert pages.main_text(f"<html><body>{body}</body></html>") == "\n".join(x.strip() for x in want)


@pytest.mark.parametrize("markup", ["<div>", "<div>a", "<div></section>", "<section><div></section>", "<main><div>b"])
def test_deep_markup_takes_linear_time(markup):
    start = time.process_time()
    assert len(pages.main_text("<p>Tea</p>" + markup * 100_000, "/div/div")) < 1_000_000
    assert time.process_time() - start < 5


def test_pages_of_a_host_follow_the_common_path(spark):
    article = '<div class="story"><p>{}</p></div><div class="teasers"><p>{}</p></div>'
    rows = [(i, f"https://News.example.org:80/{i}", article.format("A long story about a town. " * 9, "More soon"))
            for i in range(5)]
    rows += [(10, "https://news.example.org/x", article.format("Short story.", "Other stories")),
             (11, None, article.format("No host.", "-")), (12, "https://news.example.org/", None),
             (13, "no address", ""), (10, "https://news.example.org/x", article.format("Short story.", "Other stories"))]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("host", F.lit("clash"))
    got = pages.extract_pages(df)
    assert got.columns == ["page_id", "url", "html", "host", "text"] and got.count() == len(rows)
    text = {r.page_id: r.text for r in got.collect()}
    assert text[0] == ("A long story about a town. " * 9).strip() and text[10] == "Short story."
    assert text[12] == text[13] == "" and "No host." in text[11]
    assert pages.extract_pages(df.limit(0)).count() == 0
