"""Labelled web pages, made up for training the block classifier.

Each entry is a page and the text blocks of its article, one per line.
"""

from __future__ import annotations

import random

_LONG = ("The river rose again in spring and the lower fields stood under water for most of a month, so the farmers moved "
         "their animals to the hill and waited.")
_MORE = ("By the time the bridge was repaired, the market had found a new place beside the old mill, and few people wished "
         "to move it back.")

EXAMPLES = [
    (f"""<html><head><title>Floods</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>
<div class="ad">Buy two boats and get a third one free today.</div>
<article><h1>Floods</h1><p>{_LONG}</p><p>So it goes.</p><p>{_MORE}</p></article>
<footer>&copy; 2020 The Valley Paper. All rights reserved in all countries.</footer></body></html>""",
     f"Floods\n{_LONG}\nSo it goes.\n{_MORE}"),
    (f"""<body><header><h2>The Valley Paper</h2><p>News from the valley since the first of the great floods.</p></header>
<main><h1>A new market</h1><p>{_MORE}</p><p>See <a href="/m">the map</a>.</p><ul><li>Bread</li><li>Fish</li></ul>
<aside><p>{_LONG}</p></aside><section class="comments"><h3>Comments</h3><p>{_LONG}</p><p>I agree.</p></section></main>
<form><p>Write your address here to get our letter every week.</p></form></body>""",
     f"A new market\n{_MORE}\nSee the map.\nBread\nFish"),
    (f"""<body><div id="cookie-notice"><p>This site stores small files on your machine to count its visitors, as most sites do.</p></div>
<div><a href="/">Home</a> <a href="/a">Articles</a> <a href="/b">About us</a></div>
<div><h1>The mill and the bridge</h1><p>{_LONG}</p><p>{_MORE}</p><p>Nobody asked why.</p><p>{_LONG}</p></div>
<div><a href="/1">More about the mill</a></div><div><a href="/2">More about the river</a></div><div>Printed in the valley</div></body>""",
     f"The mill and the bridge\n{_LONG}\n{_MORE}\nNobody asked why."),
    (f"""<body><div><a href="/">Start</a></div><div><a href="/x">Archive</a></div><div><p>{_MORE}</p><p>{_LONG}</p></div>
<div><a href="/y">Next page</a></div><div>Contact</div></body>""",
     f"{_MORE}\n{_LONG}"),
    (f"""<article><h1><a href="/self">Low water</a></h1><p>{_MORE}</p><p><a href="/old">An older report</a></p><p>The end.</p></article>""",
     f"Low water\n{_MORE}\nAn older report\nThe end."),
    (f"""<div><h2>High water</h2><p>{_LONG}</p><p>{_MORE}</p></div>""", f"High water\n{_LONG}\n{_MORE}"),
    (f"""<body><nav id="menu"><a href="/">Home</a></nav><article class="post category-social tag-search" id="newsletter">
<header class="entry-header"><h1>Newsletters of the valley</h1></header><section id="related-work"><h2 id="search">Search</h2><p>{_LONG}</p></section>
<section id="social-history"><h2 id="comments">Comments</h2><p>{_MORE}</p><p>None is left.</p></section>
<div class="related-posts"><p>Read how the old mill was sold twice in one summer, and who paid for it in the end.</p></div></article>
<div class="site-footer"><p>The valley paper is printed on Mondays and brought to every house below the hill.</p></div></body>""",
     f"Newsletters of the valley\nSearch\n{_LONG}\nComments\n{_MORE}\nNone is left."),
    (f"""<div><h2 id="share">A share of the land</h2><div id="history-of-advertising"><p>{_LONG}</p><p>{_MORE}</p></div></div>""",
     f"A share of the land\n{_LONG}\n{_MORE}"),
    ("""<article><p>Nothing new.</p></article>""", "Nothing new."),
    ("""<p>The river fell by a foot.</p>""", "The river fell by a foot."),
]

_WORDS = "the river rose again in spring and lower fields stood under water so farmers moved their animals to high ground".split()


def drawn_pages(count: int, seed: int) -> list[tuple[str, str]]:
    """Pages of random layouts. Half of them have neither telling elements nor names, so that only
    the words and links of neighbouring blocks tell the article from what surrounds it."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join(draw.choices(_WORDS, k=draw.randint(least, most)))

    def link(least: int, most: int) -> str:
        return f'<a href="/{draw.randint(1, 99)}">{words(least, most)}</a>'

    def wrap(plain: bool, names: list[str], content: list[str]) -> str:
        tag = "div" if plain else draw.choice(names)
        return f"<{tag}>{''.join(content)}</{tag.split()[0]}>"

    def links() -> list[str]:
        if draw.random() < 0.4:  # a bar of links in one block
            return [f"<p>{' | '.join(link(1, 2) for _ in range(draw.randint(2, 7)))}</p>"]
        return [f"<li>{link(1, 8)}</li>" for _ in range(draw.randint(2, 7))]

    def page(plain: bool) -> tuple[str, str]:
        main = []

        def block(tag: str, text: str, linked: str = "") -> str:
            main.append(" ".join(filter(None, [text, linked and linked[linked.index(">") + 1:-4]])))
            return f"<{tag}>{text} {linked}</{tag}>"

        before = [wrap(plain, ["nav", "header", 'div class="menu"'], links())]
        if draw.random() < 0.4:
            before.append(wrap(plain, ["header", 'div id="banner"'], [f"<p>{words(1, 7)}</p>", *links()]))
        article = [block("h1", words(2, 9))]
        for n in range(draw.randint(2, 7)):
            if n and draw.random() < 0.25:
                article.append(block("h2", words(1, 6)))
            article.append(block("p", words(15, 90), link(1, 5) if draw.random() < 0.3 else ""))
            if draw.random() < 0.2:
                article += [block("p", words(2, 12)), block("p", words(15, 90))]
        if not plain:
            article += [block("p", "", link(1, 9)) for _ in range(draw.randint(0, 2))]
            article += [block("li", words(1, 12)) for _ in range(draw.randint(0, 3))]
            if draw.random() < 0.5:
                article.append(wrap(plain, ["aside", 'section class="comments"', 'div class="ad"', "form"],
                                    [f"<p>{words(1, 60)}</p>" for _ in range(draw.randint(1, 4))]))
        after = []
        if draw.random() < 0.6:
            after.append(wrap(plain, ["aside", 'div class="sidebar"'], [f"<h3>{words(1, 3)}</h3>", *links()]))
        if draw.random() < 0.8:
            after.append(wrap(plain, ["footer", 'div id="site-footer"'], [f"<p>{words(2, 14)}</p>"]))
        body = wrap(plain, ["article", "main", 'div class="post-content"'], article)
        return f"<body>{''.join(before)}{body}{''.join(after)}</body>", "\n".join(main)

    return [page(plain=n % 2 == 0) for n in range(count)]
