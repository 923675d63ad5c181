"""Extract the main text of web pages as the best-scoring contiguous stretch of their markup.

A page is a row of words and tags.  Words score for the text and tags against it, menus,
adverts and the like count for nothing, and one linear scan finds the stretch with the
highest sum.  Pages that mark their article (``<article>`` or ``<main>``) are labelled
examples: they say where their own text lies, and the elements around and inside it
teach the weights for pages without such marks.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.batches import text_slices, texts_of

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile("[a-z]+")
#: Elements whose content is no markup, and what ends it.
RAW = {n: re.compile(f"</{n}", re.I) for n in ("script", "style", "title", "textarea", "noscript", "iframe", "template")}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACED = {"br", "td", "th", "caption", "option"}
MARKS = {"article", "main"}
#: Elements, and words in class, id or role, that never belong to the text.
BOILERPLATE = set(
    "head nav footer aside form button select option svg menu dialog object audio video canvas".split()
) | set(RAW)
BOILERPLATE_NAMES = set(
    "ad ads adverts advert advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar"
    " navigation breadcrumb breadcrumbs footer comment comments disqus replies cookie cookies consent notice popup modal"
    " newsletter subscribe subscription share sharing social related recommended widget pagination pager toolbar masthead"
    " contentinfo complementary search login signup copyright".split()
)
#: Outside an article, headers are those of the site.
SITE_HEADERS = {"header", "heading"}
#: An article keeps its zone inside these: broken or old pages wrap them around everything.  Articles inside other
#: boilerplate are comments or teasers.
WRAPPERS = {"nav", "header", "form"}
WRAPPER_NAMES = {"sidebar", "menu", "nav", "banner", "widget", "header", "promo", "ad", "ads"}


def boilerplate(name: str, named: set[str], in_article: bool) -> int:
    """0 for an element that may hold text, 1 for boilerplate that may wrap an article, 2 for any other."""
    words = named & BOILERPLATE_NAMES if in_article else named & (BOILERPLATE_NAMES | SITE_HEADERS)
    if name in BOILERPLATE - WRAPPERS or words - WRAPPER_NAMES - SITE_HEADERS:
        return 2
    return int(bool(words) or name in WRAPPERS and not (in_article and name == "header"))


def pieces(page: str) -> Iterator[tuple[str, str, str]]:
    """The page's ``text``, ``open`` (name, attributes) and ``close`` events, without comments and scripts."""
    at = 0
    while (tag := page.find("<", at)) >= 0:
        if tag > at:
            yield "text", page[at:tag], ""
        if page.startswith("<!--", tag):
            end = page.find("-->", tag + 4)
            at = len(page) if end < 0 else end + 3
        elif found := TAG.match(page, tag):
            at, name = found.end(), found[2].lower()
            yield "close" if found[1] else "open", name, found[3]
            if not found[1] and name in RAW:
                end = RAW[name].search(page, at)
                at = end.start() if end else len(page)
        elif page[tag + 1 : tag + 2].isalpha() or page[tag + 1 : tag + 2] in ("!", "?", "/"):
            end = page.find(">", tag)
            at = len(page) if end < 0 else end + 1
        else:
            yield "text", "<", ""
            at = tag + 1
    yield "text", page[at:], ""


def zoned(page: str) -> tuple[list[tuple[str, str, str]], bool]:
    """Texts and tags as ``(text, element, zone)``; a tag has the text ``\\0`` if it ends a block, else is empty.

    The zone is ``article`` inside a marked article, ``boilerplate`` in menus, adverts and the like, else ``page``.
    Also returns whether the page marks its article.
    """
    out: list[tuple[str, str, str]] = []
    stack: list[tuple[str, str, str, int]] = []
    open_names: Counter[str] = Counter()
    key, zone, level, marked = "", "page", 0, False
    for kind, name, rest in pieces(page):
        if kind == "text":
            out.append((name, key, zone))
            continue
        if kind == "open":
            quoted = (m[1] or m[2] or m[3] or "" for m in NAMES.finditer(rest)) if rest else ()
            named = {w for q in quoted for w in WORD.findall(q.lower())}
            own = 0 if name in ("html", "body") else boilerplate(name, named, zone == "article")
            inner, inner_level = ("boilerplate" if own else zone), max(own, level)
            if name in MARKS and inner_level < 2:
                inner, inner_level, marked = "article", 0, True
            if name not in VOID:
                key, zone, level = ".".join([name, *sorted(named)]), inner, inner_level
                stack.append((name, key, zone, level))
                open_names[name] += 1
        elif open_names[name]:
            while True:
                closed = stack.pop()[0]
                open_names[closed] -= 1
                if closed == name:
                    break
            _, key, zone, level = stack[-1] if stack else ("", "", "page", 0)
        out.append(("\0" if name in BLOCKS else " " if name in SPACED else "", key, zone))
    return out, marked


def element_counts(page: str) -> Counter[tuple[str, bool]]:
    """Words by element and whether they lie in the marked article; nothing for a page without one.

    Boilerplate known by name teaches nothing about the lists and links in it.
    """
    found, marked = zoned(page)
    counts: Counter[tuple[str, bool]] = Counter()
    for text, key, zone in found if marked else ():
        if zone != "boilerplate" and text != "\0":
            counts[key, zone == "article"] += len(text.split())
    return +counts


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text of the best-scoring stretch: blocks on lines of their own, without boilerplate."""
    found, marked = zoned(page)
    best = total = 0.0
    start, span = 0, (0, 0)
    for at, (text, key, zone) in enumerate(found):
        # Boilerplate between two parts of the text must not part them.
        if zone == "boilerplate":
            continue
        if text.strip(" \0"):
            if marked:
                weight = 1.0 if zone == "article" else -1.0
            else:
                weight = weights.get(key, weights.get(key.split(".")[0], 0.5))
            total += weight * len(text.split())
        else:
            total -= 1e-6 if zone == "article" else 0.05
        if total > best:
            best, span = total, (start, at + 1)
        elif total <= 0:
            total, start = 0.0, at + 1
    own = "article" if marked else "page"
    chosen = [text if zone == own or text == "\0" else "" for text, _, zone in found[slice(*span)]]
    blocks = (" ".join(html.unescape(block).split()) for block in "".join(chosen).split("\0"))
    return "\n".join(filter(None, blocks))


def element_weights(pages: DataFrame, text: str = "html", sample: int = 500) -> dict[str, float]:
    """Each element's weight per word, from -1 to 1, learnt from at most ``sample`` pages that mark their article."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, bool]] = Counter()
        for batch in text_slices(batches, 0):
            for page in texts_of(batch, 0):
                counts.update(element_counts(page))
        rows = [(key, n if inside else 0, 0 if inside else n) for (key, inside), n in counts.items()]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("key", "inside", "outside"), r)) for r in rows],
            pa.schema([("key", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())]),
        )

    marked = pages.select(pages[text].alias("html")).where(F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    # The same pages are drawn in every run.
    labelled = marked.orderBy(F.xxhash64("html")).limit(sample)
    counted = labelled.mapInArrow(count, "key string, inside long, outside long")
    summed = counted.groupBy("key").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    return {r.key: math.tanh(math.log((r.inside + 2) / (r.outside + 1)) / 2) for r in summed.collect()}


def extract_text(pages: DataFrame, text: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of every page and its main ``text``.

    Each input row gives one row, repeated rows too.  A null or empty page, and one without text of its own, has an
    empty text.  A kept column called ``text`` is left out.
    """
    kept = [c for c in keep if c != "text"]
    weights = element_weights(pages, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            found = pa.array([main_text(page, weights) for page in texts_of(batch, 0)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], [*kept, "text"])

    fields = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept]
    return pages.select(pages[text].alias("_html"), *kept).mapInArrow(run, ", ".join([*fields, "text string"]))
