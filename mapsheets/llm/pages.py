"""Main text of web pages: flat text blocks, kept or dropped by a small decision tree."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapsheets.llm.common import unused
from mapsheets.llm.page_examples import EXAMPLES, drawn_pages
from mapsheets.session import ship_code

# A comment, a declaration, or a tag with its attributes; quoted values may hold ">", if they are closed.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)[^>]*(?:>|\Z)""", re.S)
# Elements whose content is no text of the page.
_HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "svg", "iframe", "object",
           "annotation", "annotation-xml"}
# Those of them that are empty if their tag ends in "/>"; on others HTML ignores the slash.
_FOREIGN = {"svg", "annotation", "annotation-xml"}
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
              "small span strike strong sub sup svg time tt u var wbr".split())
# Formulas run with the text. Their annotations repeat them in another notation.
_INLINE |= set("annotation annotation-xml maction math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
               "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none "
               "semantics".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_AROUND = set("nav header footer aside form menu dialog button fieldset".split())
# Words in the class, id or role of an element that name parts around an article, and the article.
_NAMED = {*"""ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus foot footer gdpr head header login masthead menu nav navbar navigation newsletter notice notices pager pagination popup
promo promotion related replies reply search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar
widget""".split()}
_CONTENT = {*"article content entry post story".split()}
# Words that only say where or in what form a part is shown. A name with any other word is about
# a subject, as "related-work" or "category-social", and names no part.
_PLAIN = {*"""area articles bar block bottom box button buttons column desktop form icon icons inner item items left link links list
main mobile page panel posts primary right secondary section site slot sticky stories title top unit user users widgets
wp""".split()}
_KNOWN = _NAMED | _CONTENT | _PLAIN
# Names with these words are of an outer frame, which holds the article as well.
_FRAME = {*"container has layout no with without wrap wrapper".split()}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^\x00-\x7F]+")


def named(element: str, attributes: str, within: bool) -> tuple[bool, bool]:
    """Whether an element's names say that it is around an article, and that it is one.

    ``within`` tells whether the element is inside an article. The ids of headings, of articles
    and of sections in them are made from their titles, and so say neither.
    """
    titled = element in _HEADINGS or element == "article" or element == "section" and within
    around = article = False
    for attribute, *values in _NAMES.findall(attributes):
        for name in "".join(values).split() if not (titled and attribute.lower() == "id") else ():
            words = {w.lower() for w in _WORDS.findall(name)}
            if not words & _FRAME:
                parts = words & _NAMED
                if within or words & _CONTENT:  # an article's own heading group
                    parts -= {"head", "header"}
                around |= bool(parts) and all(w in _KNOWN or len(w) == 1 for w in words)
                article |= bool(words & _CONTENT)
    return around, article and not around


class Block(NamedTuple):
    """A stretch of text between two block-level tags."""

    text: str
    words: int
    linked: int  # words inside links
    around: bool  # inside an element that names a part around the article
    article: bool  # inside <article> or <main>


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, with references decoded and white space made single.

    Unclosed and stray end tags are tolerated: an end tag closes the nearest open element of
    its name, if there is one.
    """
    out, text, linked_text = [], [], []
    open_tags: list[tuple[str, bool, bool]] = [("", False, False)]
    link, at = 0, 0
    n_open: Counter[str] = Counter()
    endless = set()  # hidden elements that no later end tag closes

    def close() -> None:
        whole = " ".join(unescape("".join(text)).split())
        if whole:
            links = len(unescape(" ".join(linked_text)).split())
            out.append(Block(whole, len(whole.split()), links, *open_tags[-1][1:]))
        text.clear()
        linked_text.clear()

    def add(piece: str) -> None:
        text.append(piece)
        if link:
            linked_text.append(piece)

    while tag := _MARKUP.search(html, at):
        add(html[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in _INLINE:
            close()
        elif name == "br":
            add(" ")
        if tag[1]:
            link -= name == "a" and link > 0
            while n_open[name]:
                closed = open_tags.pop()[0]
                n_open[closed] -= 1
                if closed == name:
                    break
        elif name in _FOREIGN and tag[0].endswith("/>"):
            continue
        elif name in _HIDDEN:
            end = None if name in endless else re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            if not end:
                endless.add(name)
            at = end.end() if end else len(html) if name in ("script", "style") else at
        elif name == "a":
            link += 1
        elif name not in _VOID and name not in _INLINE:
            _, around, article = open_tags[-1]
            beside, inside = named(name, tag[3], article) if tag[3] and name not in ("html", "body") else (False, False)
            if name == "p":  # paragraphs do not nest
                while open_tags[-1][0] == "p":
                    n_open[open_tags.pop()[0]] -= 1
            # a heading group inside an article is part of it
            part = beside or name in _AROUND and not (name == "header" and article)
            n_open[name] += 1
            open_tags.append((name, around or part, article or inside or name in ("article", "main")))
    add(html[at:])
    close()
    return out


def block_features(page: list[Block]) -> np.ndarray:
    """Per block: word count and link density of it, the one before and the one after, and its place."""
    own = np.array([(b.words, b.linked / b.words) for b in page], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    place = np.array([(b.around, b.article) for b in page], float).reshape(-1, 2)
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), place])


def grow(rows: np.ndarray, main: np.ndarray, leaf: int = 1) -> tuple | bool:
    """A decision tree: (feature, limit, tree up to the limit, tree above), or the leaf's answer.

    Splits where the Gini impurity falls most; ties go to the later feature, a block's place.
    """
    best, pure = None, main.all() or not main.any()
    for f in range(rows.shape[1]) if not pure else ():
        values = np.unique(rows[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] <= limit
            sides = main[low], main[~low]
            cost = sum(len(s) * s.mean() * (1 - s.mean()) for s in sides)
            if min(map(len, sides)) >= leaf and (best is None or cost <= best[0] + 1e-12):
                best = cost, f, float(limit), low
    if best is None:
        return bool(main.mean() > 0.5)
    _, f, limit, low = best
    return f, limit, grow(rows[low], main[low], leaf), grow(rows[~low], main[~low], leaf)


def is_main(tree: tuple | bool, row: list[float]) -> bool:
    while not isinstance(tree, bool):
        f, limit, low, high = tree
        tree = low if row[f] <= limit else high
    return tree


def train(examples: list[tuple[str, str]] | None = None) -> tuple | bool:
    """The tree for pages whose main blocks are known: (html, the main text's blocks by line)."""
    rows, main = [], []
    for html, wanted in examples or EXAMPLES + drawn_pages(200, seed=1):
        page, lines = blocks(html), set(wanted.strip().split("\n"))
        rows.append(block_features(page))
        main += [b.text in lines for b in page]
    return grow(np.vstack(rows), np.array(main))


def main_text(html: str | None, tree: tuple | bool) -> str:
    """The blocks that the tree takes for the article, joined by empty lines."""
    page = blocks(html or "")
    if not page:
        return ""
    return "\n\n".join(b.text for b, row in zip(page, block_features(page).tolist()) if is_main(tree, row))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` and ``text``: each page's article without what surrounds it.

    Menus, headers, footers, sidebars, notices, adverts, forms, reader comments, scripts and
    styles are left out. A null or empty page has an empty text. If there is a column ``text``,
    the new one's name is lengthened by ``_``. The tree is fitted on the labelled pages of
    :mod:`mapsheets.llm.page_examples` and shipped to the tasks.
    """
    ship_code(pages.sparkSession)
    tree = train()

    @F.udf("string", useArrow=True)
    def extract(html: str | None) -> str:
        return main_text(html, tree)

    return pages.withColumn(unused(pages, "text"), extract(html_col))
