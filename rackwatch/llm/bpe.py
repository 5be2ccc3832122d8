"""Byte-pair encoding and decoding with published vocabularies.

A word starts as its bytes.  A segment tree over the ranks of adjacent pairs
keeps the lowest rank, leftmost first, at its root; each merge updates three
leaves and their ancestors.  Many words are merged side by side as array rows.
Ids equal those of the ``tokenizers`` library for the same vocabulary file.
"""

from __future__ import annotations

import itertools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Unicode white space, as the vocabularies' split patterns understand it.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to str.split alone
UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")  # no split pattern joins what these separate
# The split pattern that byte-level vocabularies use unless the file names one.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NONE = np.int64(1) << 60  # rank of a pair that never merges
REMEMBERED = 500_000  # distinct words a task keeps encoded
BLOCK = 1 << 16  # array cells in which words are merged side by side


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves; the others get the
    letters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class BytePairs:
    """A vocabulary file's text, ready to encode and decode."""

    def __init__(self, config: str):
        file = json.loads(config)
        vocab, merges = file["model"]["vocab"], file["model"]["merges"]
        suffix = file["model"].get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.first = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.span = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.span + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, NONE)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

        steps = json.dumps(file.get("normalizer") or {})
        self.composed, self.lower = '"NFC"' in steps, '"Lowercase"' in steps
        split = (file["pre_tokenizer"].get("pretokenizers") or [{}])[0]
        self.pattern = regex.compile(split.get("pattern", {}).get("Regex", BYTE_LEVEL).replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.joined = "Split" not in json.dumps(file["pre_tokenizer"])  # a word takes the space before it
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_at = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

        byte_of = {c: b for b, c in enumerate(letters)}
        self.pieces = [b""] * max(self.span, *[i + 1 for i in self.special.values()])
        for token, i in vocab.items():
            end = bool(suffix) and token.endswith(suffix)
            body = token.removesuffix(suffix) if end else token
            if token not in self.special and all(c in byte_of for c in body):
                self.pieces[i] = bytes(byte_of[c] for c in body) + b" " * end
        for token, i in self.special.items():
            self.pieces[i] = token.encode()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = np.where((left < 0) | (right < 0), -1, left * self.span + right)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of up to ``width`` bytes (a power of two), as int32 bytes."""
        n, sizes = len(words), np.array([len(w) for w in words])
        columns = np.arange(width)
        inside = columns < sizes[:, None]
        # one spare column at the end stands for "no neighbour"
        ids = np.full((n, width + 1), -1, np.int64)
        raw = np.frombuffer(b"".join(words), np.uint8)
        ids[:, :width][inside] = self.first[raw]
        ids[np.arange(n), sizes - 1] = self.last[raw[np.cumsum(sizes) - 1]]
        after = np.where(columns + 1 < sizes[:, None], columns + 1, width)
        after = np.hstack((after, np.full((n, 1), width)))
        before = np.tile(np.append(np.where(columns > 0, columns - 1, width), width), (n, 1))
        tree = np.full((n, 2 * width), NONE, np.int64)
        rank = self._rank(ids[:, :width], ids[:, 1:])
        tree[:, width:] = np.where(rank < NONE, rank * width + columns, NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            best = tree[rows, 1]
            at = best % width
            gone = after[rows, at]
            following, leading = after[rows, gone], before[rows, at]
            ids[rows, at] = self.merged[best // width]
            ids[rows, gone] = -1
            after[rows, at] = following
            before[rows, following] = at
            tree[rows, width + gone] = NONE
            rank = self._rank(ids[rows, at], ids[rows, following])
            tree[rows, width + at] = np.where(rank < NONE, rank * width + at, NONE)
            led = leading < width
            rank = self._rank(ids[rows, leading], ids[rows, at])[led]
            tree[rows[led], width + leading[led]] = np.where(rank < NONE, rank * width + leading[led], NONE)
            nodes = width + np.stack((gone, at, np.where(led, leading, at)))
            while nodes[0, 0] > 1:
                nodes = nodes // 2
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            rows = rows[tree[rows, 1] < NONE]

        left = ids[:, :width] >= 0
        flat = ids[:, :width][left].astype("<i4").tobytes()
        ends = (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, units: list[str]) -> None:
        """Encode units of text that are not yet known, and the words in them."""
        plain = {u for u in units if u.isalpha() or (self.joined and u[0] == " " and u[1:].isalpha())}
        mixed = {u: self.pattern.findall(u) for u in units if u not in plain}
        words = [w for w in plain.union(*mixed.values()) if w not in self.known]
        raw = [w.encode() for w in words]
        sizes = np.array([len(w) for w in raw])
        width, largest = 2, max([2, *sizes])
        while width < 2 * largest:
            own = np.flatnonzero((sizes <= width) & ((sizes > width // 2) | (width == 2))).tolist()
            step = max(1, BLOCK // width)
            for i in range(0, len(own), step):
                part = own[i : i + step]
                self.known.update(zip([words[k] for k in part], self._merge([raw[k] for k in part], width), strict=True))
            width *= 2
        for unit, parts in mixed.items():
            self.known[unit] = b"".join([self.known[w] for w in parts])

    def _units(self, text: str) -> list[str]:
        """The normalised text, cut at white space."""
        if self.composed:
            text = unicodedata.normalize("NFC", text)
        if self.lower:
            # letters are lowered one by one, so a closing sigma stays a plain one
            text = text.replace("Σ", "σ").lower()
        if self.joined or any(c in text for c in SEPARATORS):
            return UNIT.findall(text)
        return text.split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian int32 bytes; NULL gives none.

        Special tokens written out in a text become their ids, as they do in
        the ``tokenizers`` library.
        """
        found = []
        for text in texts:
            text = text or ""
            if self.special_at and "<|" in text:
                parts = self.special_at.split(text)
                # no unit ends in a space, so the keys of special tokens do
                found.append([u for p in parts for u in ([p + " "] if p in self.special else self._units(p))])
            else:
                found.append(self._units(text))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for token, i in self.special.items():
            self.known[token + " "] = np.int32(i).astype("<i4").tobytes()
        self._learn([u for u in set().union(*found) if u not in self.known])
        return [b"".join([self.known[u] for u in units]) for units in found]

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids, special tokens included."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def text_slices(batch: pa.RecordBatch, column: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batch cut so that a slice has about ``size`` characters of text."""
    lengths = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        done = lengths[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(lengths, done + size)))
        yield batch.slice(first, last - first)
        first = last


def encode_column(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the array column ``ids``: the token ids of ``text``.

    ``vocabulary`` is the text of a ``tokenizers`` JSON file (a few MB, sent
    with the task).  NULL and empty texts have no ids.  A column that is
    already called ``ids`` is replaced.
    """
    kept = [c for c in df.columns if c != ids]
    schema = T.StructType([*df.select(*[f"`{c}`" for c in kept]).schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(vocabulary)
        for batch in parts:
            for part in text_slices(batch, text):
                found = pairs.encode(part[text].to_pylist())
                ends = np.cumsum([0, *[len(x) // 4 for x in found]]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(found), "<i4"), pa.int32())
                columns = [part[c] for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), values)], [*kept, ids])

    return df.mapInArrow(run, schema)


def decode_column(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the string column ``text``: the text that ``ids`` stand for.

    NULL and empty arrays give an empty text.  A column already called
    ``text`` is replaced.
    """
    kept = [c for c in df.columns if c != text]
    schema = T.StructType([*df.select(*[f"`{c}`" for c in kept]).schema.fields, T.StructField(text, T.StringType(), False)])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(vocabulary)
        for batch in parts:
            ends = np.concatenate(([0], np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(batch[ids]), 0).to_numpy(zero_copy_only=False))))
            flat = batch[ids].flatten().to_numpy(zero_copy_only=False)
            texts = [pairs.decode(flat[a:b].tolist()) for a, b in itertools.pairwise(ends.tolist())]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(texts, pa.string())], [*kept, text])

    return df.mapInArrow(run, schema)
