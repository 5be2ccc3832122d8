"""A byte-level language model by context-tree weighting.

Every bit of a byte is predicted from the bytes before it.  At each context
length a Krichevsky-Trofimov estimator counts the zeros and ones seen; the
tree's weights, which follow from how well each length did on the training
texts, mix the estimates of all lengths.  Counts don't depend on order, so the
tree is built from distinct byte n-grams, counted by Spark.

Texts are scored in blocks.  A block asks for the n-grams and words it holds,
gets their values by a join, and then scores its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.hashing import batches, word_hashes
from rackwatch.session import written

DEPTH = 5  # bytes of context; an n-gram and a text's number in its chunk then fit 64 bits
BLOCK_BYTES = 32 << 20  # text in a block
GROUPS = 512  # tasks' worth of contexts, by their last two bytes
EDGE = 0xFF  # never in UTF-8: ends each text and stands before it
WORD = np.uint64(1 << 63)  # set in the keys of words, never in those of n-grams
LOG2 = np.log(2.0)


def byte_grams(texts: list[str | None], depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """(context, byte) of every byte and text end, and the text's index.

    The last context byte comes first in the key, so keys with a common start
    share their recent context.
    """
    parts = [(text or "").encode("utf-8", "replace").lower() for text in texts]
    pad, edge = bytes([EDGE]) * depth, bytes([EDGE])
    raw = np.frombuffer(b"".join([pad + part + edge for part in parts]), np.uint8)
    sizes = np.array([len(part) + 1 for part in parts])
    own = raw != EDGE
    own[np.cumsum(sizes + depth) - 1] = True
    keys = raw[depth:].astype(np.uint64)
    for back in range(1, depth + 1):
        keys |= raw[depth - back : -back].astype(np.uint64) << np.uint64(8 * (depth - back + 1))
    return keys[own[depth:]], np.repeat(np.arange(len(parts)), sizes)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, shifted by six to hold for small x."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gave to all the bits it has seen."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def subtree(keys: np.ndarray, counts: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray, list]:
    """Mix the contexts of two bytes and more.

    ``keys`` must hold all n-grams whose last two context bytes are theirs.
    Returns the probability of each key's eight bits, whether their two-byte
    context was seen in training, and, for each bit, the one-byte contexts'
    nodes with the log weights of what lies below them.
    """
    mixed = np.zeros((8, len(keys)))
    seen = np.zeros((8, len(keys)), bool)
    below: list = [None] * 8
    for length in range(depth, 1, -1):
        cut = np.uint64(8 * (depth - length + 1))
        symbols, place = np.unique((keys >> cut << np.uint64(8)) | (keys & np.uint64(255)), return_inverse=True)
        n = np.bincount(place, counts, len(symbols))
        for bit in range(8):
            nodes, node = np.unique(symbols >> np.uint64(8 - bit), return_inverse=True)
            one = (symbols >> np.uint64(7 - bit)) & np.uint64(1) == 1
            total, ones = np.bincount(node, n), np.bincount(node, n * one)
            own = _estimate(total - ones, ones)
            weight, stop = own, np.ones(len(nodes))
            if length < depth:
                deeper = np.bincount(np.searchsorted(nodes, below[bit][0]), below[bit][1], len(nodes))
                weight = np.logaddexp(own, deeper) - LOG2
                stop = np.exp(own - LOG2 - weight)
            chance = (np.where(one, ones[node], total[node] - ones[node]) + 0.5) / (total[node] + 1.0)
            chance, stop, known = chance[place], stop[node][place], (total > 0)[node][place]
            mixed[bit] = np.where(seen[bit], stop * chance + (1 - stop) * mixed[bit], chance)
            seen[bit] = known
            low = np.uint64((1 << bit) - 1)
            below[bit] = ((nodes >> np.uint64(bit + 8) << np.uint64(bit)) | (nodes & low), weight)
    return mixed, seen, below


class Root:
    """The contexts of one byte and none: at most 65,536 counts."""

    def __init__(self, counts: np.ndarray, below: list[np.ndarray]):
        """``counts``: by context byte and byte; ``below``: log weights by bit and node."""
        self.levels = []
        for table, deeper in ((counts, below), (counts.sum(axis=0, keepdims=True), None)):
            bits, up = [], []
            for bit in range(8):
                halves = table.reshape(len(table), 1 << bit, 2, -1).sum(axis=3)
                zeros, ones = halves[..., 0], halves[..., 1]
                own = _estimate(zeros, ones)
                under = deeper[bit].reshape(own.shape) if deeper else self.up[bit]
                weight = np.logaddexp(own, under) - LOG2
                up.append(weight.sum(axis=0, keepdims=True))
                bits.append((np.exp(own - LOG2 - weight), zeros, ones))
            self.up = up
            self.levels.append(bits)

    def finish(self, keys: np.ndarray, mixed: np.ndarray, seen: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """Log10 probability of each key's byte after its context."""
        recent, byte = (keys >> np.uint64(8 * depth)).astype(int), (keys & np.uint64(255)).astype(int)
        total = np.zeros(len(keys))
        for bit in range(8):
            chance, known = mixed[bit], seen[bit]
            for level, context in ((0, recent), (1, np.zeros_like(recent))):
                stop, zeros, ones = (x[context, byte >> (8 - bit)] for x in self.levels[level][bit])
                own = (np.where((byte >> (7 - bit)) & 1, ones, zeros) + 0.5) / (zeros + ones + 1.0)
                chance = np.where(known, stop * own + (1 - stop) * chance, own)
                known = zeros + ones > 0
            total += np.log10(chance)
        return total


def _unsigned(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the texts' words and of one end each, and the text's index."""
    words, owner = word_hashes(texts)
    ends = np.full(len(texts), WORD)
    return np.concatenate((words | WORD, ends)), np.concatenate((owner, np.arange(len(texts))))


def _chunks(table: pa.Table) -> Iterator[tuple[int, int, list[str]]]:
    """The table's texts, at most a quarter of a million bytes or 65,536 texts at a time.

    A longer text is a chunk of its own or ends one.
    """
    for first, last in batches(pa.compute.binary_length(table["text"]).to_numpy() + 4, 1 << 18):
        yield first, last, table["text"].slice(first, last - first).to_pylist()


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Counts by key, summed over the parts."""
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys))


def _contents(table: pa.Table, depth: int) -> pa.Table:
    """The distinct n-grams and words of a block, with their training counts."""
    train, found, waiting = table["train"].to_numpy(), [], 0
    for first, last, texts in _chunks(table):
        for keys, owner in (byte_grams(texts, depth), tokens_of(texts)):
            learned = train[first:last][owner]
            for part, weight in ((keys[learned], 1), (keys[~learned], 0)):
                part, n = np.unique(part, return_counts=True)
                found.append((part, n * weight))
                waiting += len(part)
        if waiting > max(1 << 20, len(found[0][0])):  # as many as are merged already
            found, waiting = [_added(found)], 0
    keys, n = _added(found)
    block = np.full(len(keys), table["block"][0].as_py(), np.int32)
    return pa.table({"block": block, "key": keys.view(np.int64), "n": n.astype(np.int64)})


def _sums(known: np.ndarray, values: np.ndarray, keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Each text's sum of the values of its n-grams.

    They are looked up in ascending order, which keeps the search in the
    processor's cache.
    """
    ordered = np.sort((keys << np.uint64(16)) | owner.astype(np.uint64))
    found = values[np.searchsorted(known, ordered >> np.uint64(16))]
    return np.bincount((ordered & np.uint64(0xFFFF)).astype(np.int64), found, n)


def score(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH) -> DataFrame:
    """Score every text with a model of the texts where ``train`` holds.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (those seen
    in training), ``train_tokens``, ``base_score`` (log10, add-one word counts)
    and ``score``: the model's log10 probability of the text with A-Z in lower
    case, its white space and its end included.  ``code_length`` is the same
    in bits per byte, the end counted as one.  NULL texts count as empty, a
    NULL ``train`` as false.  Without training texts every bit costs one bit.
    Repeated rows are scored one by one.  Other columns are not read.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(train, F.lit(False)).alias("train"),
    )
    size = rows.agg(F.sum(F.octet_length("text") + 1).alias("bytes")).first()["bytes"] or 0
    blocks = 1 + size // BLOCK_BYTES
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    contents = written(
        rows.groupBy("block").applyInArrow(lambda table: _contents(table, depth), "block int, key long, n long"),
        "text-contents",
    )
    counts = contents.groupBy("key").agg(F.sum("n").alias("n"))
    words = counts.where("key < 0")
    seen = words.agg(F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    tokens, distinct = seen["tokens"] or 0, seen["distinct"]

    recent = F.shiftright("key", 8 * (depth - 1))
    grams = written(counts.where("key >= 0").select("key", "n", F.pmod(recent, F.lit(GROUPS)).alias("part")), "byte-grams")

    def lower(table: pa.Table) -> pa.Table:
        """What the one-byte contexts need to know of a part: few numbers."""
        keys, n = _unsigned(table["key"]), table["n"].to_numpy().astype(float)
        _, _, below = subtree(keys, n, depth)
        pairs, place = np.unique((keys >> np.uint64(8 * depth) << np.uint64(8)) | (keys & np.uint64(255)), return_inverse=True)
        levels = [(8, pairs, np.bincount(place, n)), *[(bit, *below[bit]) for bit in range(8)]]
        return pa.table({
            "bit": np.concatenate([np.full(len(k), bit, np.int32) for bit, k, _ in levels]),
            "node": np.concatenate([k for _, k, _ in levels]).astype(np.int64),
            "value": np.concatenate([v for _, _, v in levels]),
        })

    top = grams.groupBy("part").applyInArrow(lower, "bit int, node long, value double")
    top = top.groupBy("bit", "node").agg(F.sum("value").alias("value")).toPandas()  # 131,000 rows at most
    tables = [np.zeros(256 << bit) for bit in range(9)]
    for bit, own in top.groupby("bit"):
        tables[bit][own["node"].to_numpy()] = own["value"].to_numpy()
    root = Root(tables[8].reshape(256, 256), tables[:8])

    def predict(table: pa.Table) -> pa.Table:
        keys = _unsigned(table["key"])
        mixed, known, _ = subtree(keys, table["n"].to_numpy().astype(float), depth)
        value = root.finish(keys, mixed, known, depth).astype(np.float32)
        return pa.table({"key": table["key"], "value": value})

    values = grams.groupBy("part").applyInArrow(predict, "key long, value float")
    values = values.unionByName(words.select("key", F.col("n").cast("float").alias("value")))
    answers = contents.select("block", "key").join(values, "key")

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        known, values = _unsigned(right["key"]), right["value"].to_numpy()
        order, parts = np.argsort(known), []
        known, values = known[order], values[order].astype(float)
        for first, last, texts in _chunks(left):
            n = last - first
            keys, owner = byte_grams(texts, depth)
            total, n_bytes = _sums(known, values, keys, owner, n), np.bincount(owner, minlength=n)
            keys, owner = tokens_of(texts)
            count = values[np.searchsorted(known, keys)]
            base = np.bincount(owner, np.log10((count + 1) / (tokens + distinct + 1)), n)
            parts.append((np.bincount(owner, minlength=n), np.bincount(owner, count > 0, n), base, total, n_bytes))
        n_tokens, n_known, base, total, n_bytes = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else [np.zeros(0)] * 5
        return pa.table({
            "id": left["id"],
            "n_tokens": n_tokens.astype(np.int64),
            "n_known": n_known.astype(np.int64),
            "train_tokens": np.full(len(total), tokens, np.int64),
            "base_score": base.astype(float),
            "score": total.astype(float),
            "code_length": -total / np.log10(2) / np.maximum(n_bytes, 1),
        })

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double, code_length double"
    return rows.drop("train").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, schema).withColumnRenamed("id", id_col)
