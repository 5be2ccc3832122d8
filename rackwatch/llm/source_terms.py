"""How far the vocabulary of each source departs from others in its language.

Terms are counted under a 64-bit digest, so shuffles carry numbers of fixed
width.  A table of its own holds the smallest and the largest term of each
digest: where they differ, the digest stands for several terms and is split.
Terms come back from that table for the reported ones alone.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackwatch.session import written

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")  # ASCII letters and all characters beyond ASCII, as UTF-8
HELD = 500_000  # terms that a task holds before it hands them on
DOCUMENT = 1 << 40  # one number counts a term's documents above this bit, its occurrences below
SHARE = 1_000_000_000


def _terms(text: pa.Scalar) -> list[bytes]:
    return TERM.findall(text.as_buffer().to_pybytes().lower())


def _strings(found: list[bytes]) -> pa.Array:
    return pa.array(found, pa.binary()).cast(pa.string())


def digest(term: Column, split: list[list[int]], bits: int = 64) -> Column:
    """The term's number; numbers in ``split`` were found to stand for several terms."""
    value = F.shiftright(F.xxhash64(term), 64 - bits)
    for i, shared in enumerate(split, 1):
        value = F.when(value.isin(shared), F.shiftright(F.xxhash64(term, F.lit(i)), 64 - bits)).otherwise(value)
    return value


def term_names(texts: DataFrame, bits: int = 64) -> tuple[DataFrame, list[list[int]]]:
    """``digest`` and ``term`` of all terms, and the digests that had to be split.

    Only these digests reach the driver; among ten billion terms about three
    are to be expected.
    """

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in parts:
            for text in batch["text"]:
                seen.update(_terms(text))
                if len(seen) >= HELD:
                    yield pa.RecordBatch.from_arrays([_strings(list(seen))], ["term"])
                    seen.clear()
        yield pa.RecordBatch.from_arrays([_strings(list(seen))], ["term"])

    split: list[list[int]] = []
    while True:
        found = texts.select("text").mapInArrow(read, "term string").groupBy(digest(F.col("term"), split, bits).alias("digest"))
        names = written(found.agg(F.min("term").alias("term"), F.max("term").alias("last")), "term-names")
        shared = [row["digest"] for row in names.where("term <> last").select("digest").toLocalIterator()]
        if not shared:
            return names.select("digest", "term"), split
        split.append(shared)


def term_counts(texts: DataFrame, split: list[list[int]], least: int, bits: int = 64) -> DataFrame:
    """``lang``, ``digest`` and ``places`` (source and count) of terms in at least ``least`` documents."""

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
        held = 0
        for batch in parts:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
                own = counts[lang, source]
                held -= len(own)
                for term, n in Counter(_terms(text)).items():
                    own[term] += n + DOCUMENT
                held += len(own)
                if held >= HELD:
                    yield from _counted(counts)
                    counts.clear()
                    held = 0
        yield from _counted(counts)

    found = texts.mapInArrow(read, "lang string, source string, term string, both long")
    numbers = found.select(
        "lang", "source", digest(F.col("term"), split, bits).alias("digest"), (F.col("both") % DOCUMENT).alias("n"),
        F.shiftright("both", 40).alias("docs"),
    )
    # one shuffle by term serves both steps; with the digest first, rows sort by a number
    summed = numbers.repartition("digest", "lang").groupBy("digest", "lang", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = summed.groupBy("digest", "lang").agg(F.collect_list(F.struct("source", "n")).alias("places"), F.sum("docs").alias("docs"))
    return terms.where(F.col("docs") >= least).drop("docs")


def _counted(counts: dict[tuple[str, str], dict[bytes, int]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), own in counts.items():
        names = [pa.array([name] * len(own), pa.string()) for name in (lang, source)]
        yield pa.RecordBatch.from_arrays([*names, _strings(list(own)), pa.array(own.values(), pa.int64())], ["lang", "source", "term", "both"])


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share of all occurrences, each term counted once more, in billionths and at least 1."""
    whole = F.greatest(total + terms, F.lit(1))  # a language may have no terms at all
    quick = F.call_function("div", (n + 1) * SHARE, whole)
    above = F.lit(SHARE).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)")  # too large for 64 bits
    return F.when(n < 9 * SHARE, quick).otherwise(F.call_function("div", above, whole.cast("decimal(20,0)"))) + 1


def gap(p: Column, q: Column) -> Column:
    """What a term adds to the divergence of shares ``p`` from shares ``q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def divergence(docs: DataFrame, least: int = 3, top: int = 200, bits: int = 64) -> DataFrame:
    """Divergence between sources of a language, and the terms that set each apart.

    Rows of part ``pair`` compare a source with each other one of its language
    over all terms in at least ``least`` of the language's documents.  Rows of
    part ``term`` hold up to ``top`` terms that the source uses more than its
    language does.  ``value`` is a chi-square distance between shares in
    billionths, in whole numbers, and ``rank`` counts from the largest.

    Terms are runs of letters, with A-Z in lower case.  NULL texts, languages
    and sources count as empty.  Rows that repeat count each time.  An empty
    table gives an empty one.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    names, split = term_names(texts, bits)
    terms = written(term_counts(texts, split, least, bits), "term-counts")
    uses = terms.select("lang", "digest", F.aggregate("places.n", F.lit(0).cast("long"), lambda a, b: a + b).alias("all"), F.inline("places"))

    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(kept, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = written(groups.fillna(0, ["terms", "total"]), "term-groups")

    pairs = _pairs(terms, uses, groups)
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("all"), F.col("lang_total"), F.col("terms"))
    own = uses.join(groups, ["lang", "source"]).join(whole, "lang").select("lang", "source", "digest", p.alias("p"), q.alias("q")).where("p > q")
    own = own.select("lang", "source", "digest", gap(F.col("p"), F.col("q")).alias("value"))
    # ties stay until the terms are there to settle them
    first = own.withColumn("rank", F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))).where(F.col("rank") <= top)
    named = first.drop("rank").join(names.withColumnRenamed("term", "item"), "digest").withColumn("rank", F.row_number().over(by_value))
    return pairs.unionByName(named.where(F.col("rank") <= top).select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


def _pairs(terms: DataFrame, uses: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of each source from each other one of its language.

    Terms are taken together that two sources use equally often.  A term that
    neither uses adds the same as any other such term, so the sum starts from
    all terms as unused, and terms in use only correct it.
    """
    one = terms.select("lang", "places", F.inline("places"))
    two = F.inline("places").alias("item", "m")
    both = one.select("lang", "source", "n", two).where("item > source")
    both = both.groupBy("lang", "source", "item", "n", "m").agg(F.count(F.lit(1)).alias("times"))
    both = both.unionByName(both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("m").alias("n"), F.col("n").alias("m"), "times"))

    one = groups.select("lang", "source", "terms", "total")
    two = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"))
    unused = one.join(two, "lang").where("source <> item").select(
        "*",
        share(F.lit(0).cast("long"), F.col("total"), F.col("terms")).alias("p0"),
        share(F.lit(0).cast("long"), F.col("item_total"), F.col("terms")).alias("q0"),
    )
    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("m"), F.col("item_total"), F.col("terms"))
    p0, q0 = F.col("p0"), F.col("q0")
    start = unused.select("lang", "source", "item", gap(p0, q0).alias("add"), F.col("terms").alias("times"))
    alone = uses.groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("times"))
    left = alone.join(unused, ["lang", "source"]).select("lang", "source", "item", (gap(p, q0) - gap(p0, q0)).alias("add"), "times")
    right = alone.select("lang", F.col("source").alias("item"), F.col("n").alias("m"), "times").join(unused, ["lang", "item"])
    right = right.select("lang", "source", "item", (gap(p0, q) - gap(p0, q0)).alias("add"), "times")
    shared = both.join(unused, ["lang", "source", "item"]).select(
        "lang", "source", "item", (gap(p, q) - gap(p, q0) - gap(p0, q) + gap(p0, q0)).alias("add"), "times"
    )
    parts = start.unionByName(left).unionByName(right).unionByName(shared)
    value = F.sum(F.col("add").cast("decimal(19,0)") * F.col("times").cast("decimal(19,0)")).cast("long")
    return parts.groupBy("lang", "source", "item").agg(value.alias("value"))
