"""The main text of web pages, without what their sites repeat around it.

A page is read into blocks of text and the elements around them. Every element is hashed with everything in it, and Spark
counts on how many pages of a host each hash occurs. What recurs is the site's template, inside articles too. It is left
out, like the parts that their tag or class names as no part of an article. Only hashes are kept between the two steps:
to read a page again costs less than to store its text.
"""

from __future__ import annotations

import html
import re
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.llm.tasks import map_slices, stored

#: An element is template if it stands on this share of a host's different pages. One page is taken from those that
#: have it and one added to all, so that few pages need to agree more; a common sentence recurs on far fewer.
LEAST_SHARE = 0.4

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Never template by themselves where an article is: its paragraphs, and the article.
_ARTICLE, _RUNNING_TEXT = ("article", "main"), set("p h1 h2 h3 h4 h5 h6 li blockquote pre td dd".split())
#: Opening one of these ends an open paragraph.
_ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_NO_TEXT_TAGS = set("head nav header footer aside form button select dialog menu object".split())
_NO_TEXT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|comment-list|respond|replies|cookies?|consent|footer|gdpr|header|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|modal|promo|related|share|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Page(NamedTuple):
    """Blocks of text in page order, each with the element right around it. For every element that holds a block: the
    hash of all that is in it (0 for elements that are never template) and the element around it (-1 for none)."""

    texts: list[str]
    inside: list[int]
    hashes: list[int]
    parents: list[int]


def _unwanted(tag: str, attributes: str) -> bool:
    return tag in _NO_TEXT_TAGS or (tag not in ("html", "body", "article", "main") and any(_NO_TEXT_NAMES.search("".join(found)) for found in _ATTRIBUTE.findall(attributes)))


def read_page(page: str) -> Page:
    """The blocks of the page's articles, or without any of its main part, or of all of it. Elements end where their end
    tag, their parent's end or the page's end is."""
    # Of every element: tag, parent, hash, whether it is unwanted or lies in something unwanted, in an article, in a main part.
    tags, parents, hashes, unwanted, within = ["html"], [-1], [0], [False], [(False, False)]
    open_ones, sums, depths = [0], [blake2b(digest_size=8)], {"html": [0]}
    found, parts, last = [], [], 0

    def flush() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            found.append((open_ones[-1], text))
        parts.clear()

    def close(depth: int) -> None:
        while len(open_ones) > depth:
            element, digest = open_ones.pop(), sums.pop().digest()
            depths[tags[element]].pop()
            hashes[element] = int.from_bytes(digest, "big", signed=True)
            sums[-1].update(digest)

    for m in _TOKEN.finditer(page):
        if last < m.start():
            text = page[last : m.start()]
            sums[-1].update(text.encode("utf-8", "replace"))
            if not unwanted[open_ones[-1]]:
                parts.append(text)
        last, tag = m.end(), (m[3] or "").lower()
        if not tag or tag in _INLINE or tag in _VOID:
            sums[-1].update(m[0].encode("utf-8", "replace"))
            if tag == "br":
                parts.append(" ")
            elif tag and tag not in _INLINE:
                flush()
            continue
        flush()
        if m[2]:
            if depths.get(tag) and (depth := depths[tag][-1]):
                close(depth)
            continue
        if tag in _ENDS_PARAGRAPH and tags[open_ones[-1]] == "p":
            close(len(open_ones) - 1)
        sums[-1].update(m[0].encode("utf-8", "replace"))
        if not m[4].rstrip().endswith("/"):
            around = open_ones[-1]
            unwanted.append(unwanted[around] or _unwanted(tag, m[4]))
            within.append(tuple(inside or tag == name for inside, name in zip(within[around], _ARTICLE)))
            depths.setdefault(tag, []).append(len(open_ones))
            open_ones.append(len(tags))
            tags.append(tag)
            parents.append(around)
            hashes.append(0)
            sums.append(blake2b(m[0].encode("utf-8", "replace"), digest_size=8))
    if last < len(page) and not unwanted[open_ones[-1]]:
        parts.append(page[last:])
    flush()
    close(1)

    kind = next((k for k, name in enumerate(_ARTICLE) if name in tags), None)
    kept = [(element, text) for element, text in found if kind is None or within[element][kind]]
    needed: dict[int, int] = {}
    for element, _ in kept:
        while element >= 0 and element not in needed:
            needed[element] = 0
            element = parents[element]
    needed = {element: number for number, element in enumerate(sorted(needed))}
    # An element around an article, or a paragraph in one, is no box of the site.
    never = lambda e: e == 0 or tags[e] in ("body", *_ARTICLE) or (kind is not None and (not within[e][kind] or tags[e] in _RUNNING_TEXT))
    return Page([text for _, text in kept], [needed[element] for element, _ in kept],
                [0 if never(e) else hashes[e] or 1 for e in needed], [needed.get(parents[e], -1) for e in needed])


def join_blocks(page: Page, template: set[int]) -> str:
    """The page's blocks outside the elements of the template, joined by an empty line."""
    cut: list[bool] = []
    for hashed, parent in zip(page.hashes, page.parents):  # parents come first
        cut.append((parent >= 0 and cut[parent]) or hashed in template)
    return "\n\n".join(text for text, element in zip(page.texts, page.inside) if not cut[element])


def main_text(page: str, template: set[int]) -> str:
    """The text of a single page."""
    return join_blocks(read_page(page), template)


def extract(pages: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """`page_id`, `url` and `text` for every row of `pages` (`page_id`, `url`, `html`).

    The text is empty for null pages and pages without text. Pages without a readable host share one. Rows of
    a host with equal html count as one page, so a page under many addresses is no template; all rows are returned.
    Rows without a page_id keep the template. Other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", "^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    rows = pages.select("page_id", F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    kind = pages.schema["page_id"].dataType.simpleString()

    def boxes(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [sorted({*read_page(page).hashes} - {0}) for page in batch.column("html").to_pylist()]
        return pa.RecordBatch.from_arrays([*map(batch.column, ("page_id", "host", "page")), pa.array(found, pa.list_(pa.int64()))], ["page_id", "host", "page", "hashes"])

    hashed = rows.select("page_id", host.alias("host"), F.xxhash64("html").alias("page"), "html")
    parts = stored(map_slices(hashed, boxes, f"page_id {kind}, host string, page bigint, hashes array<bigint>"), "page-boxes")
    sizes = parts.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
    counts = parts.select("host", "page", F.explode("hashes").alias("hash")).distinct().groupBy("host", "hash").agg(F.count(F.lit(1)).alias("pages"))
    recurring = counts.filter("pages > 1").join(sizes, "host").filter(F.col("pages") - 1 >= least_share * (F.col("all_pages") + 1))
    each = parts.select("page_id", "host", F.explode("hashes").alias("hash"))
    template = each.join(recurring, ["host", "hash"]).groupBy("page_id").agg(F.collect_set("hash").alias("template"))

    def texts(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [main_text(page, set(cut or ())) for page, cut in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
        return pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"])

    return map_slices(rows.join(template, "page_id", "left").select("page_id", "url", "html", "template"), texts, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{tables}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
