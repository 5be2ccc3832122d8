"""Words and shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def batches(lengths: Iterable[int], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """(first, last) index ranges with a total length of about ``size`` each."""
    first, total, last = 0, 0, 0
    for last, length in enumerate(lengths, 1):
        total += length
        if total >= size:
            yield first, last
            first, total = last, 0
    if first < last:
        yield first, last


def word_hashes(texts: list[str | None], fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, in order, and the index of the word's text.

    Words are runs without ASCII white space, with A-Z in lower case if they
    are to ``fold``.  A word's hash is a polynomial in its bytes, so it doesn't depend on its place.
    """
    parts = [(text or "").encode("utf-8", "replace") for text in texts]
    joined = b"\n".join(parts) + b"\n"
    raw = np.frombuffer(joined.lower() if fold else joined, np.uint8)
    space = SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    powers = np.full(len(raw) + 1, BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(mix(np.arange(256, dtype=np.uint64) + np.uint64(1))[raw] * powers[:-1], out=sums[1:])
    powers[1:] = INVERSE
    np.multiply.accumulate(powers, out=powers)
    hashes = mix((sums[ends] - sums[starts]) * powers[starts])
    borders = np.cumsum([len(part) + 1 for part in parts])
    return hashes, np.searchsorted(borders, starts, side="right")


def shingle_hashes(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of each text, and their text.

    A text with fewer words gives its whole word sequence as one shingle.
    """
    if not len(words):
        return words, owner
    count = np.bincount(owner)
    whole = len(words) - size + 1
    hashes = np.zeros(max(whole, 0), np.uint64)
    for i in range(size if whole > 0 else 0):
        hashes = mix(hashes * BASE + words[i : i + whole])
    same = owner[: max(whole, 0)] == owner[size - 1 :][: max(whole, 0)]
    short = [i for i in np.flatnonzero((count > 0) & (count < size))]
    if not short:
        return hashes[same], owner[: len(hashes)][same]
    firsts = np.searchsorted(owner, short)
    rest = []
    for i, first in zip(short, firsts, strict=True):
        h = np.full(1, count[i], np.uint64)
        for word in words[first : first + count[i]]:
            h = mix(h * BASE + word)
        rest.append(h[0])
    owners = np.concatenate((owner[: len(hashes)][same], np.array(short, owner.dtype)))
    order = np.argsort(owners, kind="stable")
    return np.concatenate((hashes[same], np.array(rest, np.uint64)))[order], owners[order]
