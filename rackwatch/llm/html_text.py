"""The main text of web pages, with a suffix array over each host's pages.

Markup says where the article is and names some of what surrounds it.  What it
leaves open is decided by repetition: the word streams of a host's pages are
put one after another, their suffixes are ordered, and runs of words that
stand on several distinct pages are the site's own furniture.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.hashing import BASE, mix
from rackwatch.session import written

RUN = 8  # words a repeated run has at least; a power of two
PAGES = 3  # distinct pages it must stand on, so that a reprint isn't furniture
TOGETHER = 500  # pages of a host that one task orders

PARTS = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>?|[^<]+|<""", re.S)
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
BLOCKS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
ARTICLE = {"article", "main"}
AROUND = {"aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "select"}
FURNITURE = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer|masthead|menu|nav\w*|"
    r"newsletter|notice|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe|widget)"
)
NAMED = r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*"
NAMES = re.compile(rf"{NAMED}\b{FURNITURE}\b", re.I)  # class, id and role names of what surrounds an article
WHOLE_NAMES = re.compile(rf"{NAMED}(?<![\w-]){FURNITURE}(?![\w-])", re.I)
HOLDS = re.compile(rf"{NAMED}(?<![\w-])(?:article|content|entry|hentry|post|story)(?![\w-])", re.I)


def surrounds(name: str, attributes: str) -> bool:
    """Whether an element's names say that it isn't part of the article.

    An element that holds an article by its tag or a name of its own only goes
    by whole names: ``comments-open`` or ``with-sidebar`` describe the article.
    """
    if not NAMES.search(attributes):
        return False
    return not (name in ARTICLE or HOLDS.search(attributes)) or bool(WHOLE_NAMES.search(attributes))


class Block(NamedTuple):
    words: list[str]
    article: bool  # inside the page's article


def blocks(html: str | None) -> list[Block]:
    """The page's text blocks in order, without those that markup rules out.

    A heading block inside an article's own header belongs to the article.
    Tags that are never closed end with the page or at the start of the
    article.
    """
    found: list[Block] = []
    text: list[str] = []
    inside, skipped, depth, raw = 0, "", 0, ""

    def close() -> None:
        if words := unescape("".join(text)).split():
            found.append(Block(words, inside > 0))
        text.clear()

    for part in PARTS.finditer(html or ""):
        name = (part[2] or "").lower()
        if raw:
            raw = "" if name == raw and part[1] else raw
        elif not name:
            if not skipped and not part[0].startswith(("<!", "<?")):
                text.append(part[0])
        elif skipped and not (name in ARTICLE and not part[1] and not any(b.article for b in found) and not surrounds(name, part[3])):
            depth += 0 if name != skipped else -1 if part[1] else 1
            skipped = skipped if depth else ""
        else:
            skipped = ""
            if name in BLOCKS or name in AROUND:
                close()
            elif name == "br":
                text.append(" ")
            if part[1]:
                inside -= name in ARTICLE and inside > 0
            elif name in RAW:
                raw = "" if part[0].endswith("/>") else name
            elif (name in AROUND and not (name == "header" and inside)) or (name not in ("body", "html") and surrounds(name, part[3])):
                skipped, depth = name, 1
            else:
                inside += name in ARTICLE
    close()
    return found


def runs(pages: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of ``RUN`` words in the pages' words (as numbers).

    For each run its start in the joined words, a number that equal runs share,
    and its page.  Suffixes are ordered by their first ``RUN`` words, doubling
    the length known each time; suffixes that are equal so far share a run.
    Pages with the same words throughout count as one page.
    """
    words = np.array([w for page in pages for w in page], np.int64)
    owner = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
    if len(words) < RUN:
        return owner[:0], owner[:0], owner[:0]
    rank, length = words, 1
    while length < RUN:
        rank = np.unique(rank[:-length] * (rank.max() + 1) + rank[length:], return_inverse=True)[1]
        length *= 2
    starts = np.flatnonzero(owner[: len(rank)] == owner[RUN - 1 :])
    same: dict[tuple[int, ...], int] = {}
    distinct = np.array([same.setdefault(tuple(page), i) for i, page in enumerate(pages)])
    return starts, rank[starts], distinct[owner[starts]]


def repeated(pages: list[list[int]]) -> np.ndarray:
    """Starts of the runs that stand on ``PAGES`` distinct pages."""
    starts, run, page = runs(pages)
    pairs = np.unique(run * len(pages) + page)
    return starts[np.bincount(pairs // max(len(pages), 1))[run] >= PAGES] if len(run) else starts


class Site:
    """Pages of one host: their blocks, and their words as numbers."""

    def __init__(self, pages: list[str | None]) -> None:
        numbers: dict[str, int] = {}
        self.pages = [blocks(html) for html in pages]
        self.streams = [[numbers.setdefault(w, len(numbers)) for block in page for w in block.words] for page in self.pages]
        self.words = list(numbers)

    def run_keys(self) -> np.ndarray:
        """A hash of the ``RUN`` words from each place on, the same in every task."""
        digests = b"".join([hashlib.blake2b(w.encode("utf-8", "replace"), digest_size=8).digest() for w in self.words])
        words = np.frombuffer(digests, np.uint64)[[w for page in self.streams for w in page] or np.zeros(0, int)]
        keys = np.zeros(max(len(words) - RUN + 1, 0), np.uint64)
        for i in range(RUN if len(keys) else 0):
            keys = mix(keys * BASE + words[i : i + len(keys)])
        return keys.view(np.int64)

    def starts(self) -> np.ndarray:
        """Places from which ``RUN`` words stand on one page."""
        owner = np.repeat(np.arange(len(self.streams)), [len(page) for page in self.streams])
        return np.flatnonzero(owner[: max(len(owner) - RUN + 1, 0)] == owner[RUN - 1 :])

    def undecided(self) -> np.ndarray:
        """Keys of the runs with a word outside an article."""
        if all(block.article for page in self.pages for block in page):
            return np.zeros(0, np.int64)
        outside = np.concatenate([np.full(len(block.words), not block.article) for page in self.pages for block in page])
        sums, starts = np.concatenate(([0], np.cumsum(outside))), self.starts()
        return np.unique(self.run_keys()[starts[sums[starts + RUN] > sums[starts]]])

    def sightings(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all runs, each with the hashes of up to ``PAGES`` distinct pages it stands on."""
        starts, run, page = runs(self.streams)
        pairs, at = np.unique(run * len(self.streams) + page, return_index=True)
        of = pairs // max(len(self.streams), 1)
        kept = at[np.arange(len(of)) - np.searchsorted(of, of) < PAGES]
        texts = ["\0".join(self.words[w] for w in stream).encode("utf-8", "replace") for stream in self.streams]
        hashes = np.frombuffer(b"".join([hashlib.blake2b(text, digest_size=8).digest() for text in texts]), np.int64)
        return self.run_keys()[starts[kept]], hashes[page[kept]]

    def main_texts(self, furniture: np.ndarray) -> list[str]:
        """Each page's main text, without the runs that start at ``furniture``."""
        sizes = [len(page) for page in self.streams]
        marks = np.zeros(sum(sizes) + 1, np.int64)
        np.add.at(marks, furniture, 1)
        np.add.at(marks, furniture + RUN, -1)
        texts = []
        for page, covered in zip(self.pages, np.split(np.cumsum(marks)[:-1] > 0, np.cumsum(sizes)[:-1]), strict=True):
            lines, at = [], 0
            for block in page:
                own = covered[at : at + len(block.words)]
                at += len(block.words)
                # a site's articles may quote each other, so their text stays whole
                words = block.words if block.article or not own.any() else [w for w, c in zip(block.words, own, strict=True) if not c]
                if words:
                    lines.append(" ".join(words))
            texts.append("\n".join(lines))
        return texts


def host_of(url: Column) -> Column:
    """The URL's host in lower case, without ``www.``; empty if it has none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/@]*@)?(?:www\.)?([^/:?#]+)", 1), F.lit(""))


def shared_runs(pages: DataFrame) -> DataFrame:
    """Host, part and key of the runs that stand on ``PAGES`` pages of a host in parts.

    Only runs with a word outside an article are looked up, since no other is
    ever cut.  Each part names up to ``PAGES`` distinct pages for a run, which
    is enough to tell whether all parts together have as many.
    """

    def ask(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            found = [Site([html]).undecided() for html in batch["html"].to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(keys) for keys in found])
            keys = pa.array(np.concatenate([np.zeros(0, np.int64), *found]))
            yield pa.RecordBatch.from_arrays([batch["host"].take(pa.array(rows)), batch["part"].take(pa.array(rows)), keys], ["host", "part", "run"])

    def answer(table: pa.Table) -> pa.Table:
        keys, seen = Site(table["html"].to_pylist()).sightings()
        return pa.table({"host": pa.repeat(table["host"][0], len(keys)), "run": keys, "page": seen})

    asked = written(pages.select("host", "part", "html").mapInArrow(ask, "host string, part long, run long").distinct(), "undecided-runs")
    open_hosts = pages.join(asked.select("host").distinct(), "host", "left_semi").select("host", "part", "html")
    seen = open_hosts.groupBy("host", "part").applyInArrow(answer, "host string, run long, page long")
    seen = seen.join(asked.select("host", "run"), ["host", "run"], "left_semi")
    shared = seen.groupBy("host", "run").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") >= PAGES)
    return asked.join(shared, ["host", "run"]).select("host", "part", "run")


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Every page's id, URL and main ``text``: one line for each block.

    Character references are decoded, white space in a block becomes one space.
    NULL and empty pages, and pages without main text, give an empty text.
    Pages without a URL are compared with each other.  Hosts with more than
    ``TOGETHER`` pages are split by a hash of page id and URL, so a large site
    spreads over many tasks; what its pages share is counted over all parts.
    Repeated rows are kept; other columns are not read.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    pages = pages.withColumn("host", host_of(F.col("url")))
    large = pages.groupBy("host").agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias("parts")).where("parts > 1")
    # written first, so that Spark knows its size and broadcasts it only if small
    pages = pages.join(written(large, "large-hosts"), "host", "left")
    pages = pages.withColumn("part", F.pmod(F.xxhash64("id", "url"), F.coalesce("parts", F.lit(1))))
    shared = shared_runs(pages.where("parts > 1"))

    def run(table: pa.Table, shared: pa.Table) -> pa.Table:
        site = Site(table["html"].to_pylist())
        if table["parts"][0].as_py() is None:
            furniture = repeated(site.streams)
        elif len(shared):
            starts = site.starts()
            furniture = starts[np.isin(site.run_keys()[starts], shared["run"].to_numpy())]
        else:
            furniture = np.zeros(0, np.int64)
        return pa.table({"id": table["id"], "url": table["url"], "text": pa.array(site.main_texts(furniture), pa.string())})

    schema = f"id {pages.schema['id'].dataType.simpleString()}, url string, text string"
    found = pages.groupBy("host", "part").cogroup(shared.groupBy("host", "part")).applyInArrow(run, schema)
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
