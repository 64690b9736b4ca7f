"""Main text of web pages: markup roles first, then a suffix array per host for what they leave open.

A page becomes blocks of text.  Menus, headers, footers, sidebars, notices, adverts,
forms, scripts, styles and reader comments are known by their elements or by the
words of their class, id and role.  Inside a marked article only whole class names and
roles tell them, since ids and parts of names often speak of the article's subject.

What stands in plain containers outside a marked article is open: it may be text or
template.  For it, the token streams of a host's pages are laid end to end and their
suffixes sorted by the first ``LONG`` tokens: neighbours that agree come from a repeated
passage.  Open blocks covered by passages that occur on several pages are template text
and go; the unique runs stay.  Known menus and footers count as pages' text here; marked
articles do not, since what articles share is text, and they are kept whole.
Sorting by a hash of those tokens gives the same neighbours, spreads a host over all
tasks, and counts each passage before the shuffle, so one huge host is no hot spot.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.texts import map_rows
from loadscope.session import settle

LONG = 8      # tokens a repeated passage has at least; shorter blocks count as a whole
PAGES = 3     # distinct pages that make a passage template text
COVERED = 0.8  # share of a block's tokens inside such passages from which it goes

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
                     r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(>?)", re.S)
_NAMES = re.compile(r"(?<![^\s\"'/])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr",
          "html", "li", "main", "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
          "th", "thead", "tr", "ul"}
_OUTSIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "head", "menu"}
_OUTSIDE_NAMES = set("""
ad ads advert adverts advertisement advertising sponsor sponsored promo banner
nav navbar navigation menu breadcrumb breadcrumbs pagination pager
header masthead footer sidebar complementary contentinfo toolbar
cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login
comment comments respond disqus replies
share sharing social related recommended widget search
""".split())

# Whole class names and roles that tell other parts inside an article, where a notice or a menu can be its subject.
_INSIDE_CLASSES = _OUTSIDE_NAMES - {"header", "masthead", "notice", "notices", "alert", "menu", "search", "banner"} | set("""
ad-banner ad-container ad-slot author-social comment-list comments-area cookie-banner cookie-notice newsletter-signup
post-navigation read-more-links related-articles related-links related-posts share-bar share-buttons sharing-buttons
social-links social-share sponsored-content
""".split())
_INSIDE_ROLES = {"navigation", "complementary", "contentinfo", "search", "menu", "menubar", "toolbar", "dialog", "alertdialog"}


def _outside(tag: str, attributes: str, article: bool) -> bool:
    """Whether an element's name, class, id or role says that it is not part of the article.

    A header inside the article holds its title, not the site's.  Classes of the page
    itself, of its main part and of its article describe the layout or the subject.
    """
    if tag in _OUTSIDE:
        return not (article and tag == "header")
    if tag in {"html", "body", "main"} or tag == "article" and not article:
        return False
    names = [(name.lower(), (a or b or c).lower()) for name, a, b, c in _NAMES.findall(attributes)]
    if article:
        known = {"class": _INSIDE_CLASSES, "role": _INSIDE_ROLES, "id": set()}
        return any(not known[name].isdisjoint(value.split()) for name, value in names)
    return any(not _OUTSIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", value)) for _, value in names)


def blocks(page: str | None, others: list[str] | None = None) -> list[tuple[str, bool]]:
    """(text, inside the marked article) of each block, in page order, without known non-article parts.

    The text of those parts is added to ``others``, block by block.

    White space inside a block becomes one space and character references are
    decoded.  Unclosed elements end with the element around them, a tag with an unclosed
    quote ends at the next ">", and without one it is text.  The page is read forwards
    only, so time grows with its length.
    """
    found: list[tuple[str, bool]] = []
    held: list[str] = []
    left_out: list[str] = []
    stack: list[tuple[str, bool, bool]] = [("", False, False)]  # name, left out, in the article
    opened: Counter = Counter()  # names in the stack
    at = 0
    page = page or ""

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            found.append((text, stack[-1][2]))
        held.clear()
        other = " ".join(html.unescape("".join(left_out)).split())
        if other and others is not None:
            others.append(other)
        left_out.clear()

    while True:
        tag = _MARKUP.search(page, at)
        end = tag.end() if tag else 0
        if tag and tag[2] and not tag[4]:
            end = page.find(">", end) + 1
            tag = tag if end else None
        (left_out if stack[-1][1] else held).append(page[at:tag.start() if tag else len(page)])
        if tag is None:
            break
        at = end
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _BLOCK:
            close()
        elif name == "br":
            held.append(" ")
            left_out.append(" ")
        if tag[1]:
            while opened[name]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
        elif name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in _VOID and not tag[3].endswith("/"):
            if name in {"p", "li", "dt", "dd", "tr", "td", "th", "option"} and stack[-1][0] == name:
                stack.pop()
                opened[name] -= 1
            _, out, article = stack[-1]
            hidden = out or _outside(name, tag[3], article)
            stack.append((name, hidden, article or name in {"article", "main"}))
            opened[name] += 1
    close()
    return found


def host_of(url: str | None) -> str:
    """Host of a URL in lower case, without user and port; empty if there is none."""
    found = re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", url or "")
    return found[1].lower() if found else ""


def _pages(rows: Iterable[dict]) -> Iterator[dict]:
    for row in rows:
        others: list[str] = []
        found = blocks(row["html"], others)
        yield {"page": row["page"], "url": row["url"], "host": host_of(row["url"]), "blocks": [text for text, _ in found],
               "open": [i for i, (_, inside) in enumerate(found) if not inside], "others": others}


def _suffixes(rows: Iterable[dict]) -> Iterator[dict]:
    """Hash of the first tokens of each suffix of the open blocks, by host and page; a short block is one suffix."""
    from xxhash import xxh3_64_intdigest

    for row in rows:
        for number in row["open"]:
            tokens = row["blocks"][number].split()
            for i in range(max(1, len(tokens) - LONG + 1)):
                start = xxh3_64_intdigest("\0".join([row["host"], *tokens[i:i + LONG]])) - (1 << 63)
                yield {"start": start, "page": row["page"], "block": number, "at": i, "length": min(LONG, len(tokens))}


def _covered(pages: DataFrame, others: DataFrame, kind: str) -> DataFrame:
    """(page, gone): numbers of the open blocks that passages cover which repeat in ``pages`` and ``others``."""
    found = lambda texts: map_rows(texts.select("page", "host", "blocks", "open"), _suffixes,
                                   f"start long, page {kind}, block int, at int, length int", 20_000)
    suffixes = found(pages)
    once = (suffixes.select("start", "page").unionByName(found(others).select("start", "page")).distinct()
            .groupBy("start").agg(F.count("*").alias("n")))
    repeated = suffixes.join(once.where(F.col("n") >= PAGES).select("start"), "start")
    tokens = repeated.select("page", "block", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("i"))
    sizes = pages.select("page", F.posexplode("blocks").alias("block", "text")).select(
        "page", "block", F.size(F.split("text", " ")).alias("size"))
    hit = tokens.distinct().groupBy("page", "block").agg(F.count("*").alias("hit"))
    return (hit.join(sizes.distinct(), ["page", "block"]).where(F.col("hit") >= COVERED * F.col("size"))
            .groupBy("page").agg(F.collect_set("block").alias("gone")))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """One row per page: id, url and ``text``, its blocks joined by an empty line.

    Null and empty pages have an empty text.  Pages without a host count as one host.
    Rows that repeat an id are one page when passages are counted, and each row is
    returned.
    """
    kind = pages.schema[id_column].dataType.simpleString()
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    read = settle(map_rows(rows, _pages, f"page {kind}, url string, host string, blocks array<string>, open array<int>, "
                                      "others array<string>"), "blocks")
    columns = [F.col("page").alias(id_column), F.col("url").alias(url_column)]
    # Only pages with open blocks meet the repeated passages in a shuffle, and only their hosts count.
    is_open = F.size("open") > 0
    unsure = read.where(is_open)
    others = (read.select("page", "host", F.col("others").alias("blocks"),
                          F.expr("transform(others, (block, i) -> i)").alias("open"))
              .join(unsure.select("host").distinct(), "host", "left_semi"))
    kept = F.filter("blocks", lambda block, i: F.col("gone").isNull() | ~F.array_contains("gone", i))
    cleaned = unsure.join(_covered(unsure, others, kind), "page", "left").select(*columns, F.array_join(kept, "\n\n").alias("text"))
    return read.where(~is_open).select(*columns, F.array_join("blocks", "\n\n").alias("text")).unionByName(cleaned)
