"""Spelling variants among the words of a corpus, by variable-length grams.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Every word, marked at both ends, gives one gram per letter: the
shortest run from there on that few words have, up to ``LONGEST`` letters.  A
dictionary of the frequent runs decides how far a gram reaches.

One edit touches only the grams that reach over one letter.  So near words
share a gram among the rarest ones of each, one more than any letter has grams
over it, at the same distance from the start or from the end.  Only these lists
are merged, and their pairs verified letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.hashing import BASE, mix
from rackwatch.session import written

RUN = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST, LONGEST = 2, 5  # letters of a gram; words need as many letters as the longest
HELD = 250_000  # words that a task counts before it hands them on
PAIRS = 1 << 18  # pairs verified at once


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for every run of Latin letters, with A-Z in lower case; NULL has none."""

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in parts:
            for text in batch["text"]:
                counts.update(RUN.findall(text.as_buffer().to_pybytes().lower().decode()))  # of bytes, only A-Z change
                if len(counts) >= HELD:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    texts = docs.select(F.col(f"`{text_col}`").alias("text")).where("text <> ''")
    return texts.mapInArrow(read, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def letters(words: list[str]) -> np.ndarray:
    """One row of Latin-1 codes per word, filled up with zeros."""
    found = np.array([word.encode("latin-1") for word in words], "S")
    return found.view(np.uint8).reshape(len(words), -1)


def runs(words: np.ndarray, size: int) -> list[np.ndarray]:
    """Hashes of the runs from each letter on, for each length; ``words`` have ``size`` letters.

    A run that reaches the word's end stops there.
    """
    marked = np.zeros((len(words), size + 2 + LONGEST), np.uint64)
    marked[:, 1 : size + 1] = words[:, :size]
    marked[:, 0], marked[:, size + 1] = 1, 2
    found, hashes = [], np.zeros((len(words), size + 1), np.uint64)
    for i in range(LONGEST):
        letter = marked[:, i : i + size + 1]
        hashes = np.where(letter > 0, mix(hashes * BASE + letter), hashes)
        if i + 1 >= SHORTEST:
            found.append(hashes)
    return found


def by_size(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and letters of the words of each length."""
    sizes = np.array([len(word) for word in words])
    for size in np.unique(sizes).tolist():
        places = np.flatnonzero(sizes == size)
        for part in np.array_split(places, len(places) * size // (1 << 20) + 1):
            yield size, part, letters([words[i] for i in part])


def frequency(grams: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each gram occurs, 0 for those that aren't common."""
    if not len(common):
        return np.zeros(grams.shape, np.int64)
    at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
    return np.where(common[at] == grams, counts[at], 0)


def index_keys(words: np.ndarray, size: int, common: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, gram, and distance from start and end of the grams a word is listed under."""
    lengths = runs(words, size)
    gram, reach = lengths[-1], np.full(lengths[-1].shape, LONGEST)
    often = frequency(gram, common, counts)
    for length in range(LONGEST - 1, SHORTEST - 1, -1):
        shorter = lengths[length - SHORTEST]
        held = frequency(shorter, common, counts)
        gram, reach, often = (np.where(held > 0, x, y) for x, y in ((gram, shorter), (reach, length), (often, held)))
    place = np.arange(size + 1)
    over = np.zeros((len(words), size + 1 + LONGEST), np.int64)
    for i in range(LONGEST):
        over[:, i : i + size + 1] += reach > i
    affected = over[:, 1 : size + 1].max(axis=1)
    rank = np.argsort(np.lexsort((gram, often), axis=1), axis=1)
    row, at = np.nonzero(rank <= affected[:, None])
    return row, gram[row, at], place[at], size - place[at]


def _letter_sums() -> tuple[np.ndarray, np.ndarray]:
    """A random number per letter, and which sums of two near words can differ by what.

    Only the differences' last 20 bits are looked up.
    """
    values = np.zeros(256, np.uint32)
    codes = np.r_[97:123, 192:256]
    values[codes] = mix(codes.astype(np.uint64)).astype(np.uint32)
    values = values & np.uint32(0xFFFFF)
    own = values[codes]
    possible = np.zeros(1 << 20, bool)
    possible[own] = possible[(0 - own) & np.uint32(0xFFFFF)] = True
    possible[(own[:, None] - own[None, :]) & np.uint32(0xFFFFF)] = True
    return values, possible


def one_apart(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which rows differ by one letter; those of ``two`` are as long or one longer."""
    replaced = (one != two).sum(axis=1) == 1
    width = one.shape[1]
    left = one != two
    right = one[:, :-1] != two[:, 1:]
    start = np.where(left.any(axis=1), left.argmax(axis=1), width)  # letters that agree from the start on
    last = np.where(right.any(axis=1), width - 1 - right[:, ::-1].argmax(axis=1), 0)
    longer = (two > 0).sum(axis=1) > (one > 0).sum(axis=1)
    return np.where(longer, last <= start, replaced)


def near_words(words: DataFrame, dictionary: int = 200_000, least: int = 64) -> DataFrame:
    """Number of near words and the ``best`` of them (minus count, word), for each word that has any.

    ``words`` has distinct words of at least five letters, and their count
    ``n``.  Grams in more than ``least`` places are frequent, in a large
    vocabulary those in more than one of ``dictionary`` places, so that never
    more grams of a length than that are sent to the tasks.
    """

    def gram_counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for size, _, rows in by_size(batch["word"].to_pylist()):
                grams, counts = np.unique(np.stack(runs(rows, size)[:-1]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    often = max(least, places // dictionary)
    grams = words.select("word").mapInArrow(gram_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    found = grams.where(F.col("n") > often).toArrow()
    common = np.asarray(found["gram"]).view(np.uint64)
    order = np.argsort(common)
    common, counts = common[order], np.asarray(found["n"])[order]

    def index(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for size, own, rows in by_size(batch["word"].to_pylist()):
                row, gram, start, end = index_keys(rows, size, common, counts)
                taken = batch.take(pa.array(own[row]))
                # a list holds words of one length, and those with one letter more
                for longer in (False, True):
                    for side, distance in enumerate((start, end)):
                        key = mix(mix(gram * BASE + distance.astype(np.uint64)) * BASE + np.uint64(size - longer))
                        key = (key << np.uint64(1) | np.uint64(side)).view(np.int64)
                        flags = pa.array(np.full(len(row), longer))
                        yield pa.RecordBatch.from_arrays([pa.array(key), flags, *taken.columns], ["key", "longer", "word", "n"])

    def merge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in parts:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            keys = np.asarray(table["key"])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last list may go on
            rest = table.slice(whole).to_batches()[0] if whole < len(keys) else None
            yield from _pairs(table.slice(0, whole))
        if rest is not None:
            yield from _pairs(pa.Table.from_batches([rest]))

    lists = words.select("word", "n").mapInArrow(index, "key long, longer boolean, word string, n long")
    lists = lists.repartition("key").sortWithinPartitions("key", "longer")
    pairs = lists.mapInArrow(merge, "word string, near struct<minus_n: long, word: string>")
    # lists overlap, so most pairs come several times
    return pairs.repartition("word").distinct().groupBy("word").agg(F.min("near").alias("best"), F.count(F.lit(1)).alias("n_near"))


def _pairs(lists: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near words of each list, in both directions."""
    if not len(lists):
        return
    keys, longer = np.asarray(lists["key"]), np.asarray(lists["longer"])
    words, counts = lists["word"].combine_chunks(), np.asarray(lists["n"])
    codes = letters(words.to_pylist())
    codes = np.pad(codes, ((0, 0), (0, 1)))
    values, possible = _letter_sums()
    sums = values[codes].sum(axis=1, dtype=np.uint32)
    ends = np.searchsorted(keys, keys, side="right")
    # each shorter word meets all words behind it in its list; words of one length that agree
    # from the start also do from the end, so in these lists it meets the longer ones only
    whole = np.concatenate(([0], np.cumsum(longer)))
    starts = np.where(keys & 1, ends - whole[ends] + whole[np.searchsorted(keys, keys)], np.arange(len(keys)) + 1)
    partners = np.where(longer, 0, ends - starts)
    total = np.cumsum(partners)
    first = 0
    while first < len(keys):
        last = max(first + 1, int(np.searchsorted(total, total[first] - partners[first] + PAIRS, side="right")))
        own = partners[first:last]
        one = np.repeat(np.arange(first, last), own)
        two = np.repeat(starts[first:last] - np.cumsum(own) + own, own) + np.arange(len(one))
        likely = possible[(sums[two] - sums[one]) & np.uint32(0xFFFFF)]  # quick, and rules out most pairs
        one, two = one[likely], two[likely]
        near = one_apart(codes[one], codes[two])
        one, two = one[near], two[near]
        own, other = np.concatenate((one, two)), np.concatenate((two, one))
        if len(own):
            fields = [pa.array(-counts[other]), words.take(pa.array(other))]
            yield pa.RecordBatch.from_arrays(
                [words.take(pa.array(own)), pa.StructArray.from_arrays(fields, ["minus_n", "word"])], ["word", "near"]
            )
        first = last


def variants(words: DataFrame) -> DataFrame:
    """Every word with the likely spelling it is a variant of.

    ``words`` has distinct words of at least five letters and their count
    ``n``.  ``form`` is the near word with the largest count (ties: the first in
    code-point order) if that is at least twice the word's own, else NULL, and
    ``form_n`` its count.  ``root`` follows the forms to the last one; it is the
    word itself if it has none.  ``n_near`` counts near words.  An empty table
    gives an empty one.
    """
    words = words.select("word", "n")
    best = F.col("best")
    taken = -best["minus_n"] >= 2 * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(taken, best["word"]).alias("form"),
        F.when(taken, -best["minus_n"]).alias("form_n"),
    )
    found = written(found, "spelling-forms")
    # each step doubles the way that is followed; counts double with every form, so few steps are enough
    roots = written(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(roots.join(onward, "root", "left").select("word", "root", "next"), "spelling-roots")
        if step.where("next IS NOT NULL").isEmpty():
            break
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
