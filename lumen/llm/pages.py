"""Main text of a web page by the distribution of text over its lines.

Markup is stripped so that each block element becomes one line. The lengths of
the lines are summed over a sliding window: where the sum first surges the
article begins, and where it last dives it ends. Whatever lies between, such as
a list or a dialogue of short lines, belongs to it. Parts that by their element,
class or role are not article text (menus, footers, adverts, forms, comments)
hold no length. The short lines at the article's edges carry little length
themselves, so the region found is widened to the element that the page marks as
its article, when that element holds most of the region's text.
"""

from __future__ import annotations

import html as html_lib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Comments, elements whose content is not markup, and tags. Quoted attribute values may hold ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|noscript|template)\b.*?(?:</\1\s*>|\Z)"""
                    r"""|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"<]*"|'[^'<]*')*+>|[^>]*>)""", re.S | re.I)
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CLUTTER = set("head nav header footer aside form button select iframe object svg dialog menu".split())
ARTICLE = {"article", "main"}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
#: Names of parts that are not article text, alone or with words that only say where on the page or what kind of box it is.
PART = ("ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promos?|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|nav|navigation|navbar|menu"
        "|breadcrumbs?|sidebar|widget|footer|header|masthead|share|sharing|social|related|recommended|comments?|respond|replies|disqus|pagination|search|login"
        "|contentinfo|complementary")
PLACE = "site|page|main|top|bottom|left|right|global|primary|secondary|user|reader|sticky|mobile|desktop|google"
BOX = "list|area|section|box|wrap|wrapper|container|bar|buttons?|links?|posts?|articles?|stories|form|block|inner|items?|panel|unit|slot|thread|[0-9]+"
CLUTTER_NAME = re.compile(f"(?:(?:{PLACE}|{PART})[_-])*(?:{PART})(?:[_-](?:{BOX}|{PART}))*", re.I)
COMMENT_NAME = re.compile(f"(?:(?:{PLACE})[_-])*(?:comments?|replies|reply)(?:[_-](?:{BOX}))*", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
WINDOW = 3
#: Characters in a window of lines that are always dense enough for prose, however long other paragraphs are.
DENSE = 150


def is_clutter(name: str, attributes: str) -> bool:
    if name in CLUTTER:
        return True
    if name in HEADINGS or name in ("html", "body"):
        return False
    pattern = COMMENT_NAME if name in ARTICLE else CLUTTER_NAME
    return any(pattern.fullmatch(part) for match in NAMED.findall(attributes) for part in "".join(match).split())


def _closings(tags: list[re.Match]) -> dict[int, int]:
    """For each opening tag with a closing tag of its own, the number of that closing tag."""
    waiting: dict[str, list[int]] = {}
    closed = {}
    for i, tag in enumerate(tags):
        name = (tag[3] or "").lower()
        if not name or name in VOID:
            continue
        if not tag[2]:
            waiting.setdefault(name, []).append(i)
        elif waiting.get(name):
            closed[waiting[name].pop()] = i
    return closed


def _wrappers(html: str, tags: list[re.Match], closed: dict[int, int]) -> set[int]:
    """Opening tags that look like clutter by their names, or are forms, but hold the page's article.

    Each piece of text counts for the innermost such element around it. The
    article is where most text of an article element lies, unless more text stands
    around that place; without article elements, it is where most text lies.
    """
    parents, opened, text, marked = [0], [-1], [0], [0]
    around = [(len(tags), 0)]
    article_end, article_in, hidden_until, at = -1, 0, -1, 0
    for i, tag in enumerate(tags):
        inner = around[-1][1]
        if i > hidden_until:
            size = len(html[at:tag.start()].strip())
            text[inner] += size
            if i <= article_end and inner == article_in:
                marked[inner] += size
        at = tag.end()
        while i >= around[-1][0]:
            around.pop()
        name = (tag[3] or "").lower()
        if i <= hidden_until or not name or tag[2]:
            continue
        if is_clutter(name, tag[4]):
            if i not in closed or name in CLUTTER - {"form"}:
                hidden_until = closed.get(i, i + 1 if name not in VOID else i)
                continue
            parents.append(around[-1][1])
            opened.append(i)
            text.append(0)
            marked.append(0)
            around.append((min(closed[i], around[-1][0]), len(opened) - 1))
        elif name in ARTICLE and i > article_end:
            article_end, article_in = closed.get(i, len(tags)), around[-1][1]
    if hidden_until < len(tags):
        text[0] += len(html[at:].strip())
    most = max(marked)
    best = outer = marked.index(most) if most else text.index(max(text))
    while most and outer:
        outer = parents[outer]
        if text[outer] > most:
            best, most = outer, text[outer]
    found = set()
    while best:
        found.add(opened[best])
        best = parents[best]
    return found


def page_lines(html: str) -> list[tuple[str, int, bool]]:
    """The text of each block in page order, with the number of the article element around it (0: none), and whether it is a title.

    Clutter is left out, but never an element that holds the page's article. A clutter element that is never closed ends at the next
    tag, except that an unclosed ``header`` or the like cannot hide the rest of the page.
    """
    tags = list(MARKUP.finditer(html))
    closed = _closings(tags)
    wrappers = _wrappers(html, tags, closed)
    lines, pieces = [], []
    article, article_end, n_articles, hidden_until, at, title = 0, -1, 0, -1, 0, False

    def end_line() -> None:
        text = " ".join(html_lib.unescape("".join(pieces)).split())
        if text:
            lines.append((text, article, title))
        pieces.clear()

    for i, tag in enumerate(tags):
        if i > hidden_until:
            pieces.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if i <= hidden_until or not name:
            continue
        if name not in INLINE:
            end_line()
            title = name == "h1" and not tag[2]
        if i == article_end:
            article, article_end = 0, -1
        if not tag[2]:
            if i not in wrappers and is_clutter(name, tag[4]):
                end_line()
                hidden_until = closed.get(i, i + 1 if name not in VOID else i)
            elif name in ARTICLE and not article:
                n_articles += 1
                article, article_end = n_articles, closed.get(i, len(tags))
    if hidden_until < len(tags):
        pieces.append(html[at:])
    end_line()
    return lines


def text_region(lengths: np.ndarray) -> tuple[int, int]:
    """The lines from the first surge to the last dive, as a half-open range.

    A window is dense from the length of line that half of the page's text
    reaches, so that many short lines do not lower the limit.
    """
    if len(lengths) <= WINDOW:
        return 0, len(lengths)
    longest = np.sort(lengths)[::-1]
    typical = longest[np.searchsorted(np.cumsum(longest), lengths.sum() / 2)]
    dense = np.flatnonzero(np.convolve(lengths, np.ones(WINDOW), "valid") >= min(typical, DENSE))
    return int(dense[0]), int(dense[-1]) + WINDOW


def main_text(html: str | None) -> str:
    """The page's article, its blocks joined by one space; empty if the page has no text."""
    lines = page_lines(html or "")
    if not lines:
        return ""
    first, last = text_region(np.array([len(text) for text, _, _ in lines], float))
    # a title is too short to be dense itself
    first = max((i for i in range(first) if lines[i][2]), default=first)
    weight: dict[int, int] = {}
    for text, number, _ in lines[first:last]:
        weight[number] = weight.get(number, 0) + len(text)
    chosen = max(weight, key=weight.get)
    if chosen and 2 * weight[chosen] > sum(weight.values()):
        return " ".join(text for text, number, _ in lines if number == chosen)
    return " ".join(text for text, _, _ in lines[first:last])


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``out``, which replaces a column of that name.

    NULL and empty pages give an empty text.
    """
    return pages.withColumn(out, _main_text(F.coalesce(pages[html_col], F.lit(""))))

