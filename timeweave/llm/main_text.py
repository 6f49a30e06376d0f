"""The main text of web pages, by a style tree merged from all pages of a site.

After Yi, Liu and Li, "Eliminating noisy information in web pages for data mining" (2003).
The pages of a host are laid over one another: blocks at the same place in the page
structure fall on one node of the site's tree. Menus, adverts and notices say the same on
many pages, articles say something new on each, so the entropy of a node's contents gives
its importance. A branch goes only if everything in it is unimportant: each node is judged by
the text directly in it, so repeated text never takes the nodes below along. Branches whose
element or class says what they are (navigation, forms, comments and the like) go as well.

Of the text that is left, what ``article`` or ``main`` marks is preferred if it outweighs the
rest of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeweave.llm.storage import stored

#: Elements inside a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output"
    " progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
OTHER = frozenset(
    "head script style noscript template nav footer aside form button select textarea dialog menu iframe object svg canvas audio video".split()
)
#: Words of a class, id or role that mark a branch as something else than main text.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo promoted related replies share sharing sidebar social"
    " sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that name the text after them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt th caption summary legend".split())
#: Elements that an open element ends, as HTML allows to leave out their end tags.
_ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}}
_ENDS["th"] = _ENDS["td"]
_CLOSES_P = frozenset("address article blockquote div dl fieldset figure h1 h2 h3 h4 h5 h6 header hr main ol pre section table ul".split())


Block = tuple[str, str, int]


class _Blocks(HTMLParser):
    """Collects a page's blocks as (place in the structure, text, number of the outermost
    ``article`` around it or 0)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, str, bool, int]] = [("", "", False, 0)]  # element, place, hidden, article
        self._articles = 0
        self._text: list[str] = []

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            self._text.clear()
            if text:
                self.blocks.append((self._open[-1][1], text, self._open[-1][3]))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = {w for k, v in attrs if v and k in ("class", "id", "role") for w in re.split(r"[^a-z]+", v.lower())}
        if tag in INLINE and not names & OTHER_NAMES:
            if tag == "br":
                self._text.append(" ")
            return
        self._end_block()
        if tag in VOID:
            return
        ended = _ENDS.get(tag, {"p"} if tag in _CLOSES_P else set())
        while self._open[-1][0] in ended:
            self._open.pop()
        _, place, hidden, article = self._open[-1]
        if tag == "article" and not article:
            self._articles += 1
            article = self._articles
        # A page's header is noise, the header of an article holds its title.
        header = tag == "header" and "/article" not in place and "/main" not in place
        hidden = hidden or header or tag in OTHER or bool(names & OTHER_NAMES)
        self._open.append((tag, f"{place}/{tag}" + "".join(f".{n}" for n in sorted(names) if n), hidden, article))

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag), 0)
        if at:
            self._end_block()
            del self._open[at:]

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a whole page in order, without elements that never hold main text."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.blocks


def preferred(blocks: list[Block]) -> list[Block]:
    """The part of a page that ``article`` or ``main`` marks, if it is at least as long as the
    rest; else all. Several articles that are each less than half as long as the text outside
    are teasers of other pages, and go."""
    lengths: Counter = Counter()
    for _, text, article in blocks:
        lengths[article] += len(text)
    outside = lengths.pop(0, 0)
    if len(lengths) > 1 and 2 * max(lengths.values()) < outside:
        blocks = [b for b in blocks if not b[2]]
    for mark in ("/article", "/main"):
        inside = [b for b in blocks if mark in b[0]]
        if inside and 2 * sum(len(b[1]) for b in inside) >= sum(len(b[1]) for b in blocks):
            return inside
    return blocks


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.try_parse_url(url.cast("string"), F.lit("HOST"))), F.lit(""))


def without_noise(blocks: list[Block], noise: Collection[str]) -> list[Block]:
    """``blocks`` without those directly at a place of ``noise``. A heading that repeats, such
    as "Summary", stays if the text after it does."""
    kept, follows = [], False
    for block in reversed(blocks):
        place = block[0]
        heading = place.rpartition("/")[2].partition(".")[0] in HEADINGS
        follows = place not in noise or (heading and follows)
        if follows:
            kept.append(block)
    return kept[::-1]


def site_noise(pages: DataFrame, least_importance: float = 0.3, least_pages: int = 20) -> DataFrame:
    """``host`` and its ``noise``: places whose own texts repeat from page to page.

    With m pages holding a place, a text found there on n of them has the entropy
    log n / log m. The place's importance is one minus the mean over its texts, weighted by
    pages. Pages of a host with the same blocks count once. Inside ``article`` or ``main`` a
    third of ``least_importance`` is enough. Places on fewer than ``least_pages`` pages are
    left alone.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if blocks := sorted({b[:2] for b in page_blocks(html)}):
                    hashes = [_hash(text) for _, text in blocks]
                    places = [place for place, _ in blocks]
                    found[host, _hash("\n".join(places) + repr(hashes))] = places, hashes
            columns = [[k[0] for k in found], [k[1] for k in found], [v[0] for v in found.values()], [v[1] for v in found.values()]]
            kinds = (pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "page", "place", "text"])

    seen = pages.select(_host(F.col("url")), F.col("html").cast("string"))
    seen = seen.mapInArrow(describe, "host string, page long, place array<string>, text array<long>").dropDuplicates(["host", "page"])
    # A row without a text counts the pages that hold the place.
    held = F.transform(F.array_distinct("place"), lambda p: F.struct(p.alias("place"), F.lit(None).cast("long").alias("text")))
    nodes = seen.select("host", F.inline(F.concat(F.arrays_zip("place", "text"), held))).groupBy("host", "place", "text").agg(F.count("*").alias("n"))
    texts = F.when(F.col("text").isNotNull(), F.col("n"))
    nodes = nodes.groupBy("host", "place").agg(
        F.max(F.when(F.col("text").isNull(), F.col("n"))).alias("pages"), F.sum(texts * F.log(texts)).alias("repeats"), F.sum(texts).alias("texts")
    )
    importance = 1 - F.col("repeats") / F.col("texts") / F.log("pages")
    least = F.when(F.col("place").rlike("/(article|main)"), least_importance / 3).otherwise(least_importance)
    noisy = nodes.where((F.col("pages") >= max(2, least_pages)) & (importance < least))
    return noisy.groupBy("host").agg(F.sort_array(F.collect_list("place")).alias("noise"))


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with the main ``text`` of each.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by two line ends. Null, empty and text-free pages give an empty
    text; pages without a readable url share one nameless site. Repeated rows stay.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, noise in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                kept = preferred(without_noise(page_blocks(html), frozenset(noise or ())))
                texts.append("\n\n".join(block[1] for block in kept))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    noise = stored(site_noise(pages), "site-noise").withColumnRenamed("host", "_host")
    found = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), _host(F.col("url")).alias("_host"))
    return found.join(noise, "_host", "left").select("page_id", "url", "html", "noise").mapInArrow(extract, "page_id long, url string, text string")
