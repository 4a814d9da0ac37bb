"""The main text of web pages.

A page is cut into flat text blocks.  A decision tree, trained on a small table
of labelled page fragments, keeps or drops each one by its own and its
neighbours' word count and link density and by the elements around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>"""
    # Quoted values have a limit, so that quotes left open cost no search to the end of the page.
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]{0,5000}+"|'[^']{0,5000}+')*+|[^>]*+)>""",
    re.S,
)
_HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\bhidden\b|display\s*:\s*none""", re.I)

#: Elements whose content is never text of the page.
SKIPPED = frozenset(
    "script style noscript template textarea select button svg iframe object canvas title datalist".split()
)
#: Elements that stay inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
BESIDE_THE_TEXT = frozenset("nav footer aside form menu dialog".split())
#: Words in a class, id or role that mark what stands beside the text.
HINTS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent"
    " contentinfo cookie cookies disqus footer form header login masthead menu modal nav navbar navigation newsletter"
    " notice pagination popup promo promoted related reply respond search share sharing sidebar signup social sponsor"
    " sponsored subscribe toolbar widget".split()
)
#: Words that begin the name of a class which is no such place itself: ``with-sidebar``, ``no-comments``.
NOT_ITSELF = frozenset("with without no not has have hide show".split())
#: Names of an article's own header begin so: ``entry-header``.
OWN_HEADER = frozenset("entry post article story content main".split())
#: Elements whose end tag may be left out.
LINES = frozenset("p li td th tr dt dd".split())


def hints(attributes: str) -> set[str]:
    """The words of an element's classes, id and role that tell its place."""
    found: set[str] = set()
    for value in _HINTS.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = re.split(r"[^a-z]+", name)
            if words[0] not in NOT_ITSELF:
                found.update(w for w in words if w != "header" or words[0] not in OWN_HEADER)
    return found


class Block(NamedTuple):
    """A run of text between block elements, and where it begins."""

    text: str
    at: int
    words: int
    linked: float
    beside: bool
    article: bool
    heading: bool


def blocks(html: str) -> list[Block]:
    """The flat text blocks of a page, in page order."""
    found: list[Block] = []
    parts: list[str] = []
    around: list[tuple[str, bool, bool]] = []  # open elements: name, beside the text, in an article
    opened: Counter[str] = Counter()
    beside = article = link = heading = False
    linked = begin = at = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = "".join(parts).split()
            if text:
                share = linked / max(1, sum(map(len, parts)))
                found.append(Block(" ".join(text), begin, len(text), share, beside, article, heading))
            parts.clear()
        linked = 0

    def take(end: int) -> None:
        nonlocal linked, begin
        if end > at:
            if not parts:
                begin = at
            parts.append(unescape(html[at:end]))
            if link:
                linked += len(parts[-1])

    def leave(name: str) -> None:
        """Close the innermost element of a name and all inside it."""
        nonlocal beside, article
        left = None
        while left != name:
            left = around.pop()[0]
            opened[left] -= 1
        beside, article = around[-1][1:] if around else (False, False)

    while tag := _TAG.search(html, at):
        take(tag.start())
        at = tag.end()
        if not tag[2]:
            continue
        name, ends = tag[2].lower(), bool(tag[1])
        if name in SKIPPED:
            if not ends and not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name in INLINE:
            if name == "a":
                link = not ends
            elif name == "br":
                parts.append(" ")
            continue
        close()
        if name[0] == "h" and name[1:].isdigit():
            heading = not ends
            continue
        heading = heading and name not in LINES
        if ends:
            if opened[name]:
                leave(name)
        elif around and around[-1][0] in ("p", name) and around[-1][0] in LINES:
            leave(around[-1][0])  # Its end tag was left out.
        if ends or name in ("hr", "html", "body", "head", "meta", "link", "base") or tag[3].endswith("/"):
            continue
        place = hints(tag[3])
        marked = not HINTS.isdisjoint(place)
        if name in LINES and not marked:
            continue
        article = article or name in ("article", "main") or "main" in place
        beside = beside or name in BESIDE_THE_TEXT or marked or bool(_HIDDEN.search(tag[3]))
        beside = beside or (name == "header" and not article)
        around.append((name, beside, article))
        opened[name] += 1
    take(len(html))
    close()
    return found


def features(page: list[Block]) -> np.ndarray:
    """A row per block: words and link density of the block before, itself and
    the one after, whether it stands beside the text, inside (1) or outside
    (-1) the page's article, and whether it is a heading."""
    if not page:
        return np.zeros((0, 9))
    own = np.array([(b.words, b.linked) for b in page])
    wide = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    has_article = any(b.article for b in page)
    place = [(b.beside, (1 if b.article else -1) if has_article else 0, b.heading) for b in page]
    return np.hstack([wide[:-2], own, wide[2:], np.array(place, float)])


#: Fragments of invented pages, each with 1 if it belongs to the main text.
LABELLED_PAGES = [
    [
        (0, "<nav><ul><li><a>Home</a></li><li><a>World news</a></li><li><a>Sport</a></li></ul></nav>"),
        (0, "<div class='ad'>Buy two pairs of shoes today and pay for only one of them, in every shop and on our page,"
            " until the last pair of this season is gone or the month is over.</div>"),
        (1, "<article><h1>River rises after a week of rain</h1><p>Soaked.</p>"),
        (1, "<p>The river rose by two metres this week, and the town closed both of its bridges on Monday.</p>"),
        (1, "<p>More <a>rain</a>.</p><p>Farmers moved their cattle to higher ground before the fields were under.</p>"),
        (0, "<section class='comments'><p>I live next to the bridge and it was loud all night long, but the people of the town"
            " helped each other and nobody was hurt, so thank you all.</p><p>Same here.</p></section>"),
        (1, "<p><a>The full report</a></p><p>It ends here.</p></article>"),
        (0, "<footer>All rights reserved. Written and printed in the old town since 1921 by a family that has"
            " lived here for five generations and still answers every letter.</footer>"),
    ],
    [
        (0, "<div class='cookie-notice'>We use cookies to keep you signed in and to count our visitors, and"
            " we share these numbers with the partners who pay for this page, unless you say no.</div>"),
        (0, "<div><a>Start</a> <a>Shop</a> <a>About us</a></div>"),
        (1, "<div><h2>How to mend a bicycle tyre</h2>"),
        (1, "<p>Take the wheel off the frame, let out the air and lift the tyre over the rim with two levers.</p>"),
        (1, "<p>Find the hole under water, dry the tube, roughen it and press the patch on for a minute.</p>"),
        (1, "<p>Then put the tube back, lift the tyre over the rim again and fill it with air slowly.</p></div>"),
        (0, "<div><a>Read more about brakes and chains in our long list of articles</a></div>"),
        (0, "<p>Contact</p><p>Imprint</p>"),
    ],
    [
        (0, "<header><h1>The Daily Letter</h1><p>Our readers have written to us for more than forty"
            " years, and we have printed one letter on every single day of them.</p></header>"),
        (0, "<aside><p>Most read this week: five towns, three lakes and one very old railway line that"
            " still runs on Sundays if enough people wait at the station.</p></aside>"),
        (0, "<div>The office is closed on Monday, and letters that reach us by then are answered on Tuesday.</div>"),
        (0, "<div>Readers abroad pay the postage of their own country and get the paper two days later.</div>"),
        (1, "<main><header><h1>A letter from the coast</h1></header><p>Dear all.</p>"),
        (1, "<p>We reached the coast on Friday and found the small hotel that you had told us about.</p>"),
        (1, "<ul><li>Bread</li><li>Cheese</li></ul><p>Bye.</p>"),
        (0, "<form><p>Write your own letter here and we may print it next week, but please keep it under"
            " two hundred words and add your name and your town.</p></form></main>"),
        (0, "<p>Printed on paper from forests that are planted again after each harvest of wood, by"
            " people who are paid fairly for their work in the woods and mills.</p>"),
        (0, "<p><a>Archive</a></p>"),
    ],
    [
        (0, "<p><a>Front page</a></p><p><a>All the stories of this month in one list</a></p>"),
        (1, "<h1>A night on the hill</h1><p>We walked up the hill after dinner and waited for the stars to come out.</p>"),
        (1, "<p>It was cold, so we made tea on a small stove and passed the cup around.</p>"),
        (1, "<p>At two in the morning the clouds left and we counted forty falling stars before dawn.</p>"),
        (0, "<p><a>Next story</a></p><p><a>Write to the editors of this page</a></p>"),
    ],
    [
        (1, "<p>The library opens at nine on weekdays and at ten on Saturdays, and it is closed on Sundays.</p>"),
        (1, "<p>Books may be kept for four weeks, and films for one week, by anyone who lives in the town.</p>"),
    ],
    [(1, "The museum is closed today.")],
    [(1, "<h1>Moved</h1><p>Our page has a new address.</p>")],
    [
        (0, "<table><tr><td><a>Soups</a></td><td><a>Breads</a></td><td><a>Cakes and other sweet things</a></td></tr></table>"),
        (1, "<div>Plain bread needs nothing but flour, water, salt and a night of patience in a cool room.</div>"),
        (1, "<div>Mix everything in the evening, cover the bowl, and bake the loaf in a hot pot next day.</div>"),
        (0, "<div>Site map</div><div>Terms</div><div><a>Privacy</a></div>"),
    ],
]


def _gini(labels: np.ndarray) -> float:
    share = labels.mean() if len(labels) else 0.0
    return len(labels) * 2 * share * (1 - share)


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 8) -> tuple | float:
    """A decision tree: the share of label 1 in a leaf, else (column, limit,
    tree up to the limit, tree above it)."""
    best = None
    if depth and 0 < labels.mean() < 1:
        for column in range(rows.shape[1]):
            values = np.unique(rows[:, column])
            for limit in (values[1:] + values[:-1]) / 2:
                low = rows[:, column] <= limit
                impurity = _gini(labels[low]) + _gini(labels[~low])
                if best is None or impurity < best[0] - 1e-9:
                    best = impurity, column, limit, low
    if best is None:
        return float(labels.mean())
    _, column, limit, low = best
    return column, limit, fit_tree(rows[low], labels[low], depth - 1), fit_tree(rows[~low], labels[~low], depth - 1)


def score(tree: tuple | float, row: np.ndarray) -> float:
    while isinstance(tree, tuple):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return tree


def trained_tree() -> tuple | float:
    """The tree for the labelled pages."""
    rows, labels = [], []
    for page in LABELLED_PAGES:
        starts = np.cumsum([0, *(len(html) for _, html in page)])
        found = blocks("".join(html for _, html in page))
        rows.append(features(found))
        labels += [page[np.searchsorted(starts, b.at, "right") - 1][0] for b in found]
    return fit_tree(np.vstack(rows), np.array(labels))


def main_text(html: str | None, tree: tuple | float) -> str:
    """The kept blocks of one page, joined by line ends."""
    page = blocks(html or "")
    return "\n".join(b.text for b, row in zip(page, features(page), strict=True) if score(tree, row) >= 0.5)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of each page: ``page_id``, ``url``, ``text``, ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  A null or empty page gives an empty text, repeated rows give
    repeated results and an empty table none.
    """
    tree = trained_tree()

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(html.as_py(), tree) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    columns = pages.select("page_id", "url", "html")
    kind = columns.schema["page_id"].dataType.simpleString()
    return columns.mapInArrow(texts, f"page_id {kind}, url string, text string, n_chars long")
