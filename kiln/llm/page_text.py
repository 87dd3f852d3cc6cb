"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block of a page is a line. Text lengths are summed
over a sliding window of lines: where the sum surges, the article begins, and where
it dives to nothing, it ends. Menus, notices and the like weigh nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_table

WINDOW = 3  # Lines summed up.
SURGE = 80  # Characters in a window that begin an article.

# Elements whose content isn't text of the page.
_HIDDEN = "script|style|title|noscript|template|textarea|select|button|iframe|svg|object"
# A comment, a hidden element, a tag or another declaration. Every branch runs to the end of the page if it isn't closed, so no part is read twice.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{_HIDDEN})(?=[\s/>])(?>\"[^\"]*\"|'[^']*'|[^>])*+(?:>|\Z).*?(?:</(?P=hidden)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?>\"[^\"]*\"|'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"(?<![^\s\"'])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

# Elements that hold other blocks, and those that hold a line of text.
HOLDERS = set("html body main article section div header footer nav aside form menu dialog ul ol dl table blockquote figure details fieldset address".split())
LINES = set("p h1 h2 h3 h4 h5 h6 li dt dd tr caption pre hr figcaption summary legend thead tbody tfoot".split())
# Elements that only separate words, like white space.
GAPS = {"br", "td", "th", "img"}
# Elements that hold no part of the article, and words in the names of others that don't.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
ASIDE_NAMES = re.compile(
    r"(?<!has-)(?<!no-)(?<!with-)(?<![a-z0-9])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo|cookies?|disqus|footer|menu|nav|navbar|"
    r"navigation|newsletter|notice|pagination|popup|promo|related|replies|search|share|sidebar|social|sponsored|subscribe|widget)(?![a-z0-9])", re.IGNORECASE)
HEADER_NAMES = re.compile(r"(?<![a-z0-9])(?:header|masthead)(?![a-z0-9])", re.IGNORECASE)
RIGHTS = re.compile(r"\s*(?:©|\(c\)|copyright\b)|.*\ball rights reserved\b", re.IGNORECASE)


class Line(NamedTuple):
    text: str
    linked: int  # Characters that are link text.
    aside: bool  # In a part of the page that isn't the article.
    article: bool  # In what the page itself marks as an article.


def page_lines(html: str) -> Iterator[Line]:
    """The blocks of a page that hold text, in order, with character references decoded and white space joined."""
    holders = [("", False, False)]  # name, aside, article
    opened: dict[str, int] = {}
    parts, linked, in_link, skip_line, at = [], 0, False, False, 0

    def line() -> Iterator[Line]:
        text = " ".join("".join(parts).split())
        if text:
            yield Line(text, linked, holders[-1][1] or skip_line, holders[-1][2])
        parts.clear()

    for token in [*TOKEN.finditer(html), None]:
        text = unescape(html[at : token.start() if token else len(html)])
        if text:
            parts.append(text)
            linked += len(text.strip()) if in_link else 0
        if not token:
            break
        at = token.end()
        tag, closing = (token["tag"] or "").lower(), token["end"] == "/"
        if tag == "a":
            in_link = not closing
        elif tag in GAPS:
            parts.append(" ")
        elif tag in HOLDERS or tag in LINES:
            yield from line()
            linked, in_link, skip_line = 0, False, False
            names = "" if closing or not token["rest"] else " ".join(NAMES.findall(token["rest"]))
            if tag in LINES:
                skip_line = bool(names and ASIDE_NAMES.search(names))
            elif not closing:
                _, aside, article = holders[-1]
                if tag in ("html", "body", "main"):
                    aside = False
                else:
                    aside = aside or tag in ASIDE or bool(names and ASIDE_NAMES.search(names)) or not article and (tag == "header" or bool(HEADER_NAMES.search(names)))
                holders.append((tag, aside, article or tag == "article" and not aside))
                opened[tag] = opened.get(tag, 0) + 1
            elif opened.get(tag):
                # What was opened within an element ends with it.
                while True:
                    name = holders.pop()[0]
                    opened[name] -= 1
                    if name == tag:
                        break
    yield from line()


def main_text(html: str) -> str:
    """The article of a page, one line per block; empty if there is none.

    Where the page marks its article, each line of it counts as a surge, and lines
    elsewhere weigh nothing. On other pages lines weigh what they hold beside link text,
    and nothing if that is the greater part.
    """
    lines = list(page_lines(html))
    marked = any(l.article and not l.aside for l in lines)
    out = [l.aside or marked and not l.article or not marked and bool(RIGHTS.match(l.text)) for l in lines]
    weights = [0 if o else max(len(l.text), SURGE) if marked else len(l.text) - l.linked if 2 * l.linked < len(l.text) else 0 for l, o in zip(lines, out)]
    sums = [sum(weights[i : i + WINDOW]) for i in range(len(lines))]
    surge = min(SURGE, max(sums, default=0))
    kept, start = [], None
    for i, total in enumerate([*sums, 0]):
        if start is None and total >= surge > 0:
            start = i
        elif start is not None and total == 0:
            # Lines without weight at either end led up to the surge or followed the dive.
            body = [j for j in range(start, i) if weights[j]]
            kept += [lines[j].text for j in range(body[0], body[-1] + 1) if not out[j]]
            start = None
    return "\n".join(kept)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Adds ``text``, the main text of each page, and ``n_chars``, its code points, in place of columns of these names.

    A null page is an empty one. Every row stays, repeated ones too.
    """
    names = [c for c in pages.columns if c not in ("text", "n_chars", html)]
    rows = pages.select(F.struct(*names).alias("page"), F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page", "text", "n_chars"])

    schema = rows.select("page").schema.add("text", "string").add("n_chars", "long")
    return rows.mapInArrow(run, schema).select("page.*", "text", "n_chars")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")
