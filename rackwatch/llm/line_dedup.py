"""Removing passages that repeat, by winnowing over word hashes.

A window is a run of ``min_words`` words.  The smallest hash among its half as
long runs is its fingerprint, which neighbouring windows mostly share; they
form a stretch.  Equal windows have equal fingerprints wherever they stand, in
a line or across lines, so no repeated passage can hide.  Where all stretches
of a fingerprint are equal, the later ones go as a whole; where they differ, as
at a passage's ends, their windows are compared one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rackwatch.llm.hashing import BASE, INVERSE, batches, mix, word_hashes
from rackwatch.session import passing, written

WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Runs:
    """Hashes of any runs of the texts' words."""

    def __init__(self, texts: list[str]) -> None:
        words, self.owner = word_hashes(texts, fold=False)
        self.first = np.searchsorted(self.owner, np.arange(len(texts)))  # each text's first word
        powers = np.full(len(words) + 1, BASE)
        powers[0] = 1
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * np.multiply.accumulate(powers)[:-1])))
        powers[1:] = INVERSE
        self.inverse = np.multiply.accumulate(powers)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def stretches(texts: list[str], min_words: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, fingerprint and content hash of each stretch."""
    runs = Runs(texts)
    owner, count = runs.owner, len(runs.owner) - min_words + 1
    if count < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    half = (min_words + 1) // 2
    span = min_words - half + 1
    at = np.arange(len(owner) - half + 1)
    low, length = runs.hashes(at, at + half), 1
    while 2 * length <= span:
        low = np.minimum(low[:-length], low[length:])
        length *= 2
    low = np.minimum(low[: len(low) - (span - length)], low[span - length :])
    places = np.flatnonzero(owner[:count] == owner[min_words - 1 :])
    if not len(places):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    fresh = np.ones(len(places), bool)
    fresh[1:] = (low[places[1:]] != low[places[:-1]]) | (np.diff(places) > 1) | (np.diff(owner[places]) > 0)
    begins = np.flatnonzero(fresh)
    offset = np.arange(len(places)) - begins[np.cumsum(fresh) - 1]
    # a longer stretch repeats itself; its pieces count as different, so that their windows are compared
    pieces = np.flatnonzero(offset % span == 0)
    sizes = np.diff(np.append(pieces, len(places)))
    starts = places[pieces]
    content = mix(runs.hashes(starts, starts + sizes - 1 + min_words) + (offset[pieces] // span).astype(np.uint64))
    text = owner[starts]
    return text, starts - runs.first[text], sizes, low[starts].view(np.int64), content.view(np.int64)


def by_text_size(parts: Iterator[pa.RecordBatch], text: Callable[[pa.RecordBatch], pa.Array]) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a part's texts have about a megabyte in all."""
    for batch in parts:
        sizes = pc.fill_null(pc.binary_length(text(batch)), 0).to_pylist()
        for first, last in batches(sizes):
            yield batch.slice(first, last - first)


def without(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[str, int]:
    """The text without the words from ``starts`` to ``ends``, and how many lines went whole.

    Lines without words go if the words on both sides do.
    """
    lines = text.split("\n")
    sizes = [len(line.encode("utf-8", "replace").split()) for line in lines]
    marks = np.zeros(sum(sizes) + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, ends, -1)
    gone = (np.cumsum(marks) > 0).tolist()  # one more than there are words, and that one stays
    kept, at = [], 0
    for line, size in zip(lines, sizes, strict=True):
        own = gone[at : at + size]
        whole = all(own) if size else at > 0 and gone[at - 1] and gone[at]
        at += size
        if whole:
            continue
        if any(own):
            parts, before = [], True
            for word, cut in zip(WORD.finditer(line), own, strict=True):
                if not cut and before:
                    parts.append(word[0])
                    start = word.start()
                elif not cut:
                    parts[-1] = line[start : word.end()]
                before = cut
            line = " ".join(parts)
        kept.append(line)
    return "\n".join(kept), len(lines) - len(kept)


def later(found: DataFrame, key: str, min_words: int, *more: Column) -> DataFrame:
    """Rows whose ``key`` stands in several places; ``again`` if an earlier one doesn't overlap."""
    place = F.struct("id", "document", "place")
    first = found.groupBy(key).agg(F.min(place).alias("first"), F.max(place).alias("last"), *more).where("first <> last")
    again = (F.col("document") != F.col("first.document")) | (F.col("place") - F.col("first.place") >= min_words)
    return found.join(first, key).withColumn("again", again)


def drop_repeats(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of repeated passages, but for the first copy.

    A passage is a run of at least ``min_words`` equal words, in another
    document or earlier in the same one; it may start and end inside a line.
    Documents are ordered by id (NULL first), equal ids by a hash of the text.
    ``text`` loses the words, and lines left without any; ``removed_lines``
    counts these lines (a column of that name is replaced).  A text may end up
    empty.  NULL and empty texts stay as they are, and rows equal in id and
    text are one document.  All other columns are kept.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    key = F.xxhash64(F.col(id_col), F.col(text_col), F.lit(min_words))
    keyed = docs.select(key.alias("document"), F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text <> ''")
    id_type = docs.schema[id_col].dataType.simpleString()

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(parts, lambda batch: batch["text"]):
            text, *found = stretches(batch["text"].to_pylist(), min_words)
            own = [batch[c].take(pa.array(text)) for c in ("document", "id")]
            yield pa.RecordBatch.from_arrays(
                [*own, *[pa.array(x.astype(np.int64)) for x in found]], ["document", "id", "place", "size", "fingerprint", "content"]
            )

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(parts, lambda batch: batch["text"]):
            runs = Runs(batch["text"].to_pylist())
            begins, sizes = (np.asarray(x) for x in batch["found"].flatten().flatten())
            text = np.repeat(np.repeat(np.arange(len(batch)), batch["found"].value_lengths()), sizes)
            place = np.arange(len(text)) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
            starts = place + runs.first[text]
            windows = runs.hashes(starts, starts + min_words).view(np.int64)
            # one row for a text's equal windows, however often it repeats itself
            order = np.lexsort((place, windows, text))
            text, place, windows = text[order], place[order], windows[order]
            heads = np.flatnonzero(np.concatenate((text[:1] == text[:1], (np.diff(text) != 0) | (windows[1:] != windows[:-1]))))
            own = [batch[c].take(pa.array(text[heads])) for c in ("document", "id")]
            places = pa.ListArray.from_arrays(pa.array(np.append(heads, len(text)), pa.int32()), pa.array(place))
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(place[heads]), pa.array(windows[heads]), places], ["document", "id", "place", "window", "places"]
            )

    schema = f"document long, id {id_type}, place long"
    stretch = keyed.mapInArrow(read, f"{schema}, size long, fingerprint long, content long")
    differ = (F.min("content") != F.max("content")).alias("differ")
    with ExitStack() as steps:
        with passing(stretch, "stretches") as found:
            several = later(found, "fingerprint", min_words, differ).select("document", "place", "size", "differ", "again")
            shared = steps.enter_context(passing(several, "shared-stretches"))
        unclear = shared.where("differ").groupBy("document").agg(F.collect_set(F.struct("place", "size")).alias("found"))
        texts = keyed.join(unclear, "document").select("document", "id", "text", "found")
        compared = texts.mapInArrow(compare, f"{schema}, window long, places array<long>")
        windows = steps.enter_context(passing(compared, "shared-windows"))
        repeats = F.filter("places", lambda place: place - F.col("place") >= min_words)
        cuts = written(
            shared.where("again AND NOT differ")
            .select("document", F.array("place").alias("places"), "size")
            .union(later(windows, "window", min_words).where("again").select("document", "places", F.lit(1)))
            .union(windows.where(F.size("places") > 1).select("document", repeats, F.lit(1)))
            .groupBy("document")
            .agg(F.collect_set(F.struct("places", "size")).alias("cuts")),
            "cuts",
        )
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    joined = docs.select(key.alias("document"), row).join(cuts, "document", "left")
    joined = joined.select("row", "cuts")

    def clean(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(parts, lambda batch: pc.struct_field(batch["row"], text_col)):
            cut = np.flatnonzero(batch["cuts"].is_valid())
            cuts = batch["cuts"].take(pa.array(cut))
            places, sizes = cuts.flatten().flatten()
            counts = np.asarray(places.value_lengths())
            starts = np.asarray(places.flatten())
            ends = starts + np.repeat(np.asarray(sizes), counts) - 1 + min_words
            borders = np.concatenate(([0], np.cumsum(counts)))[np.concatenate(([0], np.cumsum(cuts.value_lengths()))).astype(int)]
            texts = pc.struct_field(batch["row"], text_col).take(pa.array(cut)).to_pylist()
            rest, removed = [None] * len(batch), np.zeros(len(batch), np.int32)
            for i, text, first, last in zip(cut.tolist(), texts, borders[:-1], borders[1:], strict=True):
                if first < last:
                    rest[i], removed[i] = without(text, starts[first:last], ends[first:last])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(rest, pa.string()), pa.array(removed)], ["row", "rest", "removed"])

    added = [T.StructField("rest", T.StringType()), T.StructField("removed", T.IntegerType())]
    cleaned = joined.mapInArrow(clean, T.StructType([joined.schema["row"], *added]))
    text = F.coalesce("rest", F.col("row")[text_col])
    return cleaned.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in columns], F.col("removed").alias("removed_lines"))
