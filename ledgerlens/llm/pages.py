"""Extract the main text of web pages by deducing the template of each host.

Pages of one host are filled from few templates. An element's place, its chain of enclosing
elements, is a token, and its occurrence vector says how often each page of the host has it.
Tokens with the same vector form an equivalence class: elements that a template always writes
together. Classes that enough pages share, with the same count on each, nest by their places into
the template, and what stands between them are its slots. The article is the slot that the markup
names so, or else the innermost one that holds most of the host's text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import store, text_or_empty
from ledgerlens.sources.tables import read_parquet_table

#: Share of a host's pages that a class must be on, and share of text that a main slot must hold.
COMMON, MOST = 0.05, 0.6
#: Share of text that is enough for an article, and too much for a side part that only a name gives away.
ENOUGH = 0.2

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = set(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end where a next one of the same group begins.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ASIDE = set("nav footer aside form button select dialog menu".split())
_SIDE = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|modal|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promo\w*|related|repl(?:y|ies)|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)"
)
_ASIDE_NAMES = re.compile(rf"(?:^|[\s_-]){_SIDE}(?:$|[\s_-])", re.I)
#: Ids are often made from titles, as in related-work, so all words of one must be about the layout.
_LAYOUT = r"(?:0|area|articles|bar|block|bottom|box|buttons|container|form|left|links|list|main|page|posts|primary|right|secondary|section|site|top|wrap|wrapper)"
_ASIDE_ID = re.compile(rf"(?:{_LAYOUT}[_-]?)*{_SIDE}(?:[_-]?(?:{_LAYOUT}|{_SIDE}))*", re.I)
_MAIN_NAMES = re.compile(r"(?:^|[#\s_-])(?:articlebody|article|main|post|entry|content|story)(?:$|[\s_-])", re.I)


def read_blocks(html: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The place and text of each block, and (place, "") for each element that begins.

    A place lists the enclosing elements with their class, role and, after a #, id. Comments, scripts, styles
    and titles of windows hold no blocks.
    """
    place: list[str] = []
    tags: list[str] = []
    text: list[str] = []
    at = 0

    def block() -> Iterator[tuple[tuple[str, ...], str]]:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            yield tuple(place), words

    for markup in _MARKUP.finditer(html):
        text.append(html[at : markup.start()])
        at = markup.end()
        tag = (markup[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        elif tag in _BLOCKS:
            yield from block()
        if tag in _EMPTY or tag not in _BLOCKS and tag not in _ASIDE and tag not in ("html", "head"):
            continue  # text-level markup doesn't make places
        if markup[2]:
            if tag in tags:
                keep = len(tags) - 1 - tags[::-1].index(tag)
                del tags[keep:], place[keep:]
            continue
        if tags and (tags[-1] == "p" and tag in _BLOCKS or tags[-1] in _SIBLINGS.get(tag, ())):
            tags.pop()
            place.pop()
        found = ((kind.lower(), "".join(value)) for kind, *value in _NAMES.findall(markup[4]))
        names = " ".join("#" + value.strip() if kind == "id" else value for kind, value in found if value)
        tags.append(tag)
        place.append(f"{tag} {re.sub(r'[0-9]+', '0', names)}".rstrip())
        yield tuple(place), ""
    text.append(html[at:])
    yield from block()


@lru_cache(100_000)
def is_aside(element: str) -> bool:
    """Whether an element's name says that it isn't part of an article; ``side_parts`` has the exceptions."""
    tag, *names = element.split()
    if tag in _ASIDE:
        return True
    if any(x[0] == "#" and _ASIDE_ID.fullmatch(x[1:]) for x in names) and not re.fullmatch("h[1-6]", tag):
        return True
    return any(x[0] != "#" and _ASIDE_NAMES.search(x) for x in names)


@lru_cache(100_000)
def is_main(element: str) -> bool:
    """Whether an element's name says that it holds the article."""
    tag, _, names = element.partition(" ")
    return tag in ("article", "main") or bool(_MAIN_NAMES.search(names)) and tag in _BLOCKS


@lru_cache(10_000)
def side_parts(template: tuple[tuple[str, int], ...]) -> dict[tuple[str, ...], bool]:
    """For each place of a template whose name is that of a side part, whether it is one.

    A name as in ``<body class="has-sidebar">`` is about something inside the element. So if too
    little text is left without the side parts, the largest of them is the article's surroundings.
    """
    sizes = {tuple(place.split("\n")): size for place, size in template}
    own = dict(sizes)
    for place, size in sizes.items():
        around = next((place[:k] for k in range(len(place) - 1, 0, -1) if place[:k] in sizes), None)
        if around:
            own[around] -= size
    parts = {place: True for place in sizes if is_aside(place[-1])}
    # Where the markup names the article, only text in elements of such names counts.
    named = {place for place in sizes if any(map(is_main, place))}
    while any(parts.values()):
        held, left = Counter(), 0
        for place, size in own.items():
            part = next((place[:k] for k in range(1, len(place) + 1) if parts.get(place[:k])), None)
            if part:
                held[part] += size
            elif place in named or not named:
                left += size
        if left >= ENOUGH * sum(own.values()) or not held:
            break
        parts[max(held, key=lambda x: (held[x], x))] = False
    return parts


@lru_cache(10_000)
def main_slots(template: tuple[tuple[str, int], ...]) -> tuple[tuple[str, ...], ...]:
    """Places of a template that can hold the article, the likeliest first.

    ``template`` has each place, joined by line breaks, with the length of the text inside it.
    """
    slots = {tuple(place.split("\n")): size for place, size in template}
    parts = side_parts(template)
    slots = {place: size for place, size in slots.items() if not any(parts.get(place[:k], is_aside(place[k - 1])) for k in range(1, len(place) + 1))}
    most = max(slots.values(), default=0)
    named = [x for x in slots if is_main(x[-1]) and slots[x] >= most * (1 - MOST)]
    articles = [x for x in named if x[-1].startswith("article")]
    inner = [x for x in slots if slots[x] >= most * MOST]

    def depth(place: tuple[str, ...]) -> tuple:
        return -len(place), -slots[place], place

    return (*sorted(articles, key=lambda x: (len(x), x)), *sorted(named, key=depth), *sorted(inner, key=depth))


def extract(html: str, template: tuple[tuple[str, int], ...]) -> str:
    """The article of a page: its blocks in their order, one to a line; empty if it has none.

    Side parts are left out below the article's slot only. Those that the template doesn't have
    must also be small.
    """
    blocks = list(read_blocks(html))
    places = {place for place, _ in blocks}
    slot = next((x for x in main_slots(template) if x in places), ())
    blocks = [(place, text) for place, text in blocks if text and place[: len(slot)] == slot]
    parts = dict(side_parts(template))
    most = ENOUGH * sum(len(text) for _, text in blocks)

    def is_part(place: tuple[str, ...]) -> bool:
        if place not in parts:
            parts[place] = is_aside(place[-1]) and sum(len(text) for x, text in blocks if x[: len(place)] == place) < most
        return parts[place]

    return "\n".join(text for place, text in blocks if not any(is_part(place[:k]) for k in range(len(slot) + 1, len(place) + 1)))


def host_of(url: str = "url") -> Column:
    """The host of a URL in lower case; null and malformed URLs share the empty host."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: for each host, the places of its template and the text inside each.

    Occurrence vectors are compared by a hash that tasks can merge, so no task sees a host whole.
    """

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["host", "page", "place", "times", "size"]
        for batch in batches:
            rows = []
            for host, page, html in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                times, sizes = Counter(), Counter()
                for place, text in read_blocks(html):
                    if text:
                        for depth in range(1, len(place) + 1):
                            sizes[place[:depth]] += len(text)
                    else:
                        times[place] += 1
                rows += [(host, page, "\n".join(place), n, sizes[place]) for place, n in times.items()]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    rows = pages.select(host_of().alias("host"), F.xxhash64("page_id", "url", "html").alias("page"), text_or_empty("html").alias("html"))
    found = rows.mapInArrow(occurrences, "host string, page long, place string, times long, size long")
    tokens = found.groupBy("host", "place").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("pages"), F.sum("size").alias("size"),
        (F.min("times") == F.max("times")).alias("steady"),
    )
    tokens = store(tokens, "page-tokens")
    # Every page has a body or at least some first element, so the largest count is that of pages.
    classes = tokens.where("steady").groupBy("host", "vector").agg(F.max("pages").alias("pages"), F.collect_list(F.struct("place", "size")).alias("members"))
    hosts = tokens.groupBy(F.col("host").alias("of")).agg((F.max("pages") * COMMON).alias("least"))
    valid = classes.join(hosts, F.col("host") == F.col("of")).where("pages >= least")
    return valid.groupBy("host").agg(F.array_sort(F.flatten(F.collect_list("members"))).alias("template"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page.

    Null and empty pages, and pages without an article, have the empty text. Pages with a null URL
    are taken as one host. Repeated rows stay.
    """
    templates = store(deduce_templates(pages), "page-templates").withColumnRenamed("host", "of")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                extract(html, tuple((x["place"], x["size"]) for x in template or ()))
                for html, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            ]
            sizes = pa.array(map(len, texts), pa.int64())
            yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", text_or_empty("html").alias("html"), host_of().alias("host"))
    rows = rows.join(templates, F.col("host") == F.col("of"), "left").select("page_id", "url", "html", "template")
    return rows.mapInArrow(read, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(read_parquet_table(spark, folder, "pages"))
