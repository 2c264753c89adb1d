"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped into lines, one per block of the page (paragraph, heading, list item, cell).
Lines of known boilerplate (menus, headers, footers, side columns, notices, adverts, forms,
comments) are taken out.  Where the page marks an article, all that is left of it is the text.
Elsewhere the lengths of the lines are summed over a sliding window: the text begins where a
window's sum surges above a threshold, or at a heading shortly before, and lasts to the end.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 3
# Characters in a window that begin the main text on pages that mark no article.
SURGE = 80

# Comments, declarations and tags; a quoted attribute value may hold ">".
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>""", re.S)
_HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is not text at all: skipped up to their end tag.
UNREAD = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object"}
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "select", "button"}
ARTICLE = {"article", "main"}
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# Words in a class, id or role that mark boilerplate.
HINTS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
         "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation",
         "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "signup", "social",
         "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Elements and words of boilerplate that has articles of its own, such as comments and teasers.
WITH_ARTICLES = {"nav", "footer", "aside", "menu", "dialog", "comment", "comments", "disqus", "related"}
# Says what a layout has or lacks, as in "with-sidebar", not what the element is.
_LAYOUT = re.compile(r"(?<![a-z])(?:with|without|has|no)[-_]\S*")


def _boilerplate_words(name: str, attributes: str, inside: int) -> set[str]:
    """What marks an element as boilerplate: its name or words of its class, id and role."""
    if name in BOILERPLATE:
        words = {name}
    elif name in ARTICLE or name in ("html", "body") or not attributes:
        return set()
    else:
        values = " ".join("".join(v) for v in _HINTS.findall(attributes)).lower()
        words = HINTS.intersection(re.split(r"[^a-z]+", _LAYOUT.sub(" ", values)))
    return words - {"header"} if inside else words  # an article's own header is its heading


def page_lines(page: str, unwrap: bool = False) -> list[tuple[str, bool, bool, bool]]:
    """The page's blocks in order: text, whether it is boilerplate, in an article, a heading.

    What encloses a main element is not boilerplate.  With ``unwrap`` neither is what encloses
    an article, unless it is of a kind that has articles of its own.
    """
    lines, parts = [], []
    open_tags: list[tuple[str, bool, bool]] = []  # with whether boilerplate begins there, and has articles
    depth: Counter[str] = Counter()
    hidden = inside = at = 0

    def end_line() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                lines.append((text, hidden > 0, inside > 0, any(depth[h] for h in HEADINGS)))

    while match := _MARKUP.search(page, at):
        parts.append(page[at : match.start()])
        at = match.end()
        closing, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if not closing and name in UNREAD:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name not in INLINE:
            end_line()
        if name in VOID:
            continue
        if not closing:
            words = _boilerplate_words(name, attributes, inside)
            boilerplate = bool(words)
            if hidden and (name == "main" or unwrap and name == "article"):
                open_tags = [(tag, hides and name == "article" and owns, owns) for tag, hides, owns in open_tags]
                hidden = sum(hides for _, hides, _ in open_tags)
            if boilerplate and name in INLINE:
                end_line()
            if boilerplate or name in ARTICLE or name not in INLINE and name not in ("p", "li", "html", "body"):
                open_tags.append((name, boilerplate, not words.isdisjoint(WITH_ARTICLES)))
                depth[name] += 1
                hidden += boilerplate
                inside += name in ARTICLE
        elif depth[name]:
            end_line()
            tag = None
            while tag != name:
                tag, boilerplate, _ = open_tags.pop()
                depth[tag] -= 1
                hidden -= boilerplate
                inside -= tag in ARTICLE
    parts.append(page[at:])
    end_line()
    return lines


def main_text(page: str) -> str:
    """The main text: blocks in page order, joined by one space."""
    lines = page_lines(page)
    visible = [line for line in lines if not line[1]]
    article = [text for text, _, inside, _ in visible if inside]
    if not article and any(inside for _, _, inside, _ in lines):
        # Every article is in boilerplate: a wrapper of the whole page, if that holds most of the text.
        unwrapped = [text for text, hidden, inside, _ in page_lines(page, unwrap=True) if inside and not hidden]
        if sum(map(len, unwrapped)) > sum(len(line[0]) for line in visible):
            article = unwrapped
    if article or not visible:
        return " ".join(article)
    sums = np.convolve([len(line[0]) for line in visible], np.ones(WINDOW, np.int64))[WINDOW - 1 :]  # of each line and those after it
    surge = int(np.argmax(sums >= min(SURGE, sums.max())))
    begin = next((i for i in range(max(surge - WINDOW, 0), surge) if visible[i][3]), surge)
    return " ".join(line[0] for line in visible[begin:])


@F.arrow_udf(T.StringType())
def extracted(page: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py() or "") for p in page], pa.string())


def with_main_text(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` and ``text``, the main text of the column ``html``.

    White space in a block becomes one space, character references are decoded.  A null or
    empty page, and one without main text, gives an empty text.  An input column named text
    is replaced.
    """
    return pages.withColumn("text", extracted(F.col("html").cast("string")))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return with_main_text(spark.read.parquet(f"{root}/pages.parquet")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
