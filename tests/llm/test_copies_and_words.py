"""Exact copies, divergence of sources and spelling variants against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from rackwatch.llm import exact_copies, source_terms, spelling

COPIES = "doc_id long, text string, kept string"


def _plain_copies(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    found = []
    for ids in groups.values():
        keep = min((i for i in ids if i is not None), default=None)
        found += [(i, keep, len(ids), i == keep) for i in ids]
    return sorted(found, key=str)


@pytest.mark.parametrize("options", [{}, {"piece": 50}, {"piece": 50, "primes": (7, 3)}])
def test_copies_match_a_plain_version(spark, options):
    """Short and long texts; with tiny primes nearly all fingerprints clash."""
    texts = ["a b", "a  b", "a\tb", " a b", None, "", " ", " ", "é" * 300, "\U0001f600 " * 90, "\U0001f600\n" * 90, "x" * 5000]
    rows = [(i, text, "old") for i, text in enumerate(texts * 2)] + [(None, "a b", None), (None, "alone", None), (3, " a b", "old")]
    found = exact_copies.copies(spark.createDataFrame(rows, COPIES), **options)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept"]
    assert sorted(map(tuple, found.collect()), key=str) == _plain_copies(rows)


def test_large_groups_and_empty_tables(spark):
    rows = [(i, "the same" if i % 3 else f"text {i}", "") for i in range(3000)]
    found = exact_copies.copies(spark.createDataFrame(rows, COPIES)).collect()
    assert sorted(map(tuple, found), key=str) == _plain_copies(rows)
    assert exact_copies.copies(spark.createDataFrame([], COPIES)).count() == 0


def test_fingerprints_come_together_from_parts(spark):
    texts = spark.createDataFrame([("né " * 70_000,), ("",), ("a",)], "text string")
    whole = exact_copies.fingerprinted(texts.selectExpr("text", "false AS long"), 1000)
    parts = exact_copies.fingerprinted(texts.selectExpr("text", "true AS long"), 1000)
    assert {tuple(r) for r in whole.select("text", "fingerprint").where("text <> ''").collect()} == {
        tuple(r) for r in parts.select("text", "fingerprint").where("text <> ''").collect()
    }


def _plain_divergence(rows, least, top):
    letters, lower = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), {i: i + 32 for i in range(65, 91)}
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        own = Counter(letters.findall((text or "").translate(lower)))
        counts[lang or "", source or ""].update(own)
        docs[lang or ""].update(own.keys())
    found = set()
    for lang, seen in docs.items():
        kept = [term for term, n in seen.items() if n >= least]

        def shares(own):
            total = sum(own[term] for term in kept)
            return {term: 1 + 10**9 * (own[term] + 1) // (total + len(kept)) for term in kept}

        sources = {source: own for (other, source), own in counts.items() if other == lang}
        whole = shares(sum(sources.values(), Counter()))
        each = {source: shares(own) for source, own in sources.items()}
        for source, p in each.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode(), o) for o, q in each.items() if o != source]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(values, 1)}
    return found


@pytest.mark.parametrize("bits", [64, 10])
def test_divergence_matches_a_plain_version(spark, bits):
    """With ten bits, digests clash and have to be split."""
    rng = random.Random(5)
    words = [a + b for a in ("Ka", "lo", "né", "ti", "ß", "um") for b in ("ra", "so", "È", "mi", "x", "日本")]
    rows = [(i, ", ".join(rng.choices(words[i % 4 :], k=rng.randint(0, 40))), rng.choice(["xx", "yy"]), f"s{i % 5}") for i in range(80)]
    rows += [(80, None, None, "s1"), (81, "Once only 12", "zz", None), (82, "", "zz", "s2"), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = source_terms.divergence(docs, top=7, bits=bits).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _plain_divergence(rows, 3, 7)
    if bits < 64:
        assert source_terms.term_names(docs.where("text <> ''"), bits)[1]
        assert source_terms.divergence(docs.limit(0)).count() == 0


def _one_edit(one, two):
    if len(one) > len(two):
        one, two = two, one
    if len(one) == len(two):
        return sum(a != b for a, b in zip(one, two, strict=True)) == 1
    return len(two) == len(one) + 1 and any(two[:i] + two[i + 1 :] == one for i in range(len(two)))


@pytest.mark.parametrize("least", [2, 64])
def test_variants_match_a_plain_version(spark, least):
    """A small ``least`` makes many grams frequent, so that they grow longer."""
    rng = random.Random(3)
    counts = {"aaaaa": 4, "aaaaaa": 9, "aaaaaaaaaaaa": 3, "zzzzz": 5, "ÿþýüû": 3, "ÿþýüûú": 6}
    while len(counts) < 700:
        word = "".join(rng.choices(["ti", "on", "ra", "é", "m", "a"], k=rng.randint(3, 7)))
        if len(word) >= 5:
            counts[word] = rng.choice([3, 4, 8, 16, 40])
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    near = {one: [two for two in counts if _one_edit(one, two)] for one in counts}
    found = {r["word"]: r for r in spelling.near_words(words, least=least).collect()}
    assert {word for word, others in near.items() if others} == set(found)
    for word, row in found.items():
        assert (row["n_near"], tuple(row["best"])) == (len(near[word]), min((-counts[other], other) for other in near[word]))
    if least == 2:
        return
    form = {word: min((-counts[o], o) for o in others)[1] for word, others in near.items() if others}
    form = {word: other for word, other in form.items() if counts[other] >= 2 * counts[word]}
    for row in spelling.variants(words).collect():
        root = row["word"]
        while root in form:
            root = form[root]
        assert (row["form"], row["form_n"], row["root"]) == (form.get(row["word"]), counts.get(form.get(row["word"])), root)


def test_word_counts(spark):
    docs = spark.createDataFrame([("Été ÉTÉ été x1y",), (None,), ("",), ("Σ a-A",)], "text string")
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == {"Été": 1, "ÉtÉ": 1, "été": 1, "x": 1, "y": 1, "a": 2}
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
