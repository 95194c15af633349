"""Page text, vector search and credentials on small rows with known answers."""

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from mapsheets.llm import pages, queries, search, secrets
from mapsheets.llm.common import stored
from mapsheets.llm.page_examples import drawn_pages


def test_articles_lose_what_surrounds_them(spark):
    # made-up pages
    body = "Rain fell on the town for nine days, and the square was under water when the mayor came home."
    html = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><header><a href="/">Home</a></header>
<div class="pageMenu"><a href="/a">A</a></div><div class="site-notice">We use cookies to count our readers every day.</div>
<main><h1>Rain &amp; wind</h1><!-- <p>old</p> --><p>{body}<br>So\n\tbe <b>it</b>.</p><p>End.</p>
<div id="user-comments"><p>{body}</p></div></main><aside><p>{body}</p></aside><form><p>Search all of our pages here</p></form>
<script>document.write("<p>no</p>")</script><footer>All rights reserved.</footer></body></html>"""
    rows = [(1, html, "x"), (2, None, "x"), (3, "", "x"), (4, "<p>cut off <a href='", "x"), (5, "<div>" * 20_000 + "deep", "x")]
    out = {r.page_id: r.text_ for r in pages.extract_text(
        spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert out[1] == f"Rain & wind\n\n{body} So be it.\n\nEnd."
    assert out[2] == out[3] == "" and out[4] == "cut off"


def test_names_made_from_titles_do_not_hide_text():
    # a made-up page
    body = "Rain fell on the town for nine days, and the square was under water when the mayor came home."
    html = f"""<body><div class="nav-links"><a href="/">Home</a></div><article class="post category-social"><div class="entry-header"><h1>Rain</h1></div>
<section id="related-work"><h2 id="search">Search</h2><p>{body}</p></section><section id="social-history"><p>{body}</p></section>
<section id="notice"><p>{body}</p></section><div id="история-search"><p>{body}</p></div>
<div class="ad-300x250">{body}</div><div class="relatedPosts"><p>{body}</p></div></article><div id="site-footer">{body}</div></body>"""
    assert pages.main_text(html, pages.train()) == "\n\n".join(["Rain", "Search", *[body] * 4])


def test_drawings_and_formulas_leave_the_text_whole():
    # a made-up page
    html = """<article><p>Rain <svg class="icon" viewBox="0 0 1 1"/>fell on <math><semantics><mrow><mi>n</mi><mo>=</mo><mn>9</mn></mrow>
<annotation encoding="application/x-tex">n = 9</annotation></semantics></math> days.</p><p>Then <svg><text>no</text></svg>it ended.</p></article>"""
    assert pages.main_text(html, pages.train()) == "Rain fell on n=9 days.\n\nThen it ended."


def test_top_products_match_all_products(spark):
    draw = np.random.default_rng(7)
    values = draw.normal(0, 0.3, (700, 24))
    values[300:500] = values[300]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (950, [0.1, None]), (1000, [float("nan")] * 24)]
    vectors = stored(search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5),
                                            "vec_id", "embedding"))
    whole = np.floor(256 * values).astype(int)
    want = set()
    for q in range(0, 700, 50):
        scores = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in search.top_products(vectors, vectors.where("id % 50 = 0")).collect()} == want
    few = vectors.where("id < 3")
    assert search.top_products(few, few).count() == 6
    assert search.top_products(few.limit(0), few.limit(0)).count() == 0


def test_empty_and_huge_vectors(spark):
    def best(rows):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        vectors = stored(search.integer_vectors(table, "vec_id", "embedding", scale=1))
        return {tuple(r) for r in search.top_products(vectors, vectors.where("id = 0"), k=2).collect()}

    assert best([(0, []), (1, []), (2, [])]) == {(0, 1, 1, 0), (0, 2, 2, 0)}
    # the terms of these products do not fit in 64 bits, but their sums do
    huge = 2.0**40
    assert best([(0, [huge, huge]), (1, [huge, 1 - huge]), (2, [3.0])]) == {(0, 1, 2, 3 << 40), (0, 2, 1, 1 << 40)}
    with pytest.raises(Exception, match="too large to search for"):
        best([(0, [1e300])])


def test_credentials_and_their_owners(spark):
    # made-up credentials
    live, copied = "aB3dE5gH7jK9mN1pQ3sT5", "Zx9Yw8Vu7Ts6Rq5Po4Nm3"
    texts = [(1, f"é𝄞 password = 'abcdefgh12345' token:short AKIA{'Q7' * 8} end", "a"), (2, f"key {live} and {copied}", "a"),
             (3, f"key {copied}", "b"), (4, None, None), (5, "0123456789abcdef0" * 2, None), (6, "", "c"), (7, f"x {live}", "a")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    got = {(r.doc_id, r.kind, r.start, r.end) for r in secrets.find_credentials(docs).collect()}
    want = set()
    for doc, text, _ in texts:
        for kind, pattern, group, shortest in secrets.KINDS[:3]:
            want |= {(doc, kind, *m.span()) for m in re.finditer(pattern, text or "") if len(m[group]) >= shortest}
    assert {g for g in got if g[1] != "key"} == want and len(want) == 3
    assert {g for g in got if g[1] == "key"} == {(2, "key", 4, 25), (2, "key", 30, 51), (3, "key", 4, 25), (7, "key", 2, 23)}
    assert secrets.find_credentials(docs.limit(0)).count() == 0
    assert secrets.find_credentials(docs).where(F.col("kind") == "hex").first().owners == 1


def test_only_widespread_credentials_are_copied_examples(spark, tmp_path):
    # made-up credentials
    live, example, own = "aB3dE5gH7jK9mN1pQ3sT5", "Zx9Yw8Vu7Ts6Rq5Po4Nm3", "Qm7Wn8Eb9Rv1Tc2Yx3Uz4"
    copies = [(i, f"my  key {live}" if i % 2 else f"my key\n{live}", f"s{i % 3}") for i in range(30)]
    pasted = [(100 + i, f"page {i} shows {example}", f"s{i % 2}") for i in range(secrets.WIDESPREAD)]
    of_one = [(200 + i, f"file {i} has {own}", "a") for i in range(2 * secrets.WIDESPREAD)]
    spark.createDataFrame(copies + pasted + of_one, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.credential_findings(spark, str(tmp_path)).collect()}
    assert len(rows) == 30 + 3 * secrets.WIDESPREAD and all(r.spans.startswith("key:") for r in rows.values())
    of = {i: [(f.documents, f.texts, f.owners, f.live) for f in r.findings] for i, r in rows.items()}
    assert of[0] == of[29] == [(30, 1, 3, True)]
    assert of[100] == [(secrets.WIDESPREAD, secrets.WIDESPREAD, 2, False)]
    assert of[200] == [(2 * secrets.WIDESPREAD, 2 * secrets.WIDESPREAD, 1, True)]


def test_texts_with_very_many_credentials(spark):
    # made-up credentials; some words hold a certain one, or are part of it
    draw = np.random.default_rng(5)
    words = ["0123456789abcdef01", "aB3dE5gH7jK9mN1pQ3sT5", "token=aB3dE5gH7jK9mN1pQ3sT5", "Xy-0123456789abcdef-0123456789abcdefZ", "𝄞 plain"]
    texts = [" ".join(draw.choice(words, n)) for n in (3, 300, 20_000)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {(r.doc_id, r.kind, r.start, r.end) for r in secrets.find_credentials(docs).collect()}
    for i, text in enumerate(texts):
        spans = {kind: [m.span() for m in re.finditer(pattern, text) if len(m[group]) >= shortest]
                 for kind, pattern, group, shortest in secrets.KINDS}
        taken = np.zeros(len(text), bool)
        for kind in secrets.BASE:
            for a, b in spans[kind]:
                taken[a:b] = True
        spans["key"] = [(a, b) for a, b in spans["key"] if not taken[a:b].any()]
        assert {g[1:] for g in got if g[0] == i} == {(k, *s) for k in spans for s in spans[k]}


def test_words_and_links_find_articles_without_names():
    # a made-up page without telling elements or names
    body = "Rain fell on the town for nine days, and the square was under water when the mayor came home."
    html = f"""<body><div><a href="/">Home</a> | <a href="/about">About</a></div><div><h1>Rain in town</h1><p>{body}</p><h2>Later</h2><p>{body}</p></div>
<div><h3>Popular posts</h3><p><a href="/1">Snow in the hills</a></p><p><a href="/2">Wind at sea</a></p></div><div>Copyright 2021 Town Paper</div></body>"""
    tree = pages.train()
    assert pages.main_text(html, tree) == f"Rain in town\n\n{body}\n\nLater\n\n{body}"
    unseen = drawn_pages(200, seed=2)
    right = sum(pages.main_text(page, tree).split("\n\n") == [" ".join(line.split()) for line in main.split("\n")] for page, main in unseen)
    assert right >= 0.95 * len(unseen)


def test_unmatched_tags_take_linear_time():
    # a made-up page
    html = "<article><p>Rain fell.</p>" + "<i><div></section>" * 40_000 + "<select>" * 40_000 + "<p>It ended.</p>"
    begun = time.process_time()
    assert [b.text for b in pages.blocks(html)] == ["Rain fell.", "It ended."]
    assert time.process_time() - begun < 5
