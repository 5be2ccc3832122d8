"""Text operators against brute-force versions, on small rows made up here.

Every operator also gets the awkward table: NULLs, empty and blank texts, a
very long text, repeated rows, and extra columns named like its own.
"""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rackwatch.llm import (
    bpe,
    fingerprints,
    html_text,
    jaccard_join,
    language_id,
    language_model,
    line_dedup,
    packing,
    quality,
    shards,
)

SCHEMA = "doc_id long, text string, lang string, shard int, slot long, score double, ids array<int>, removed_lines long"
WORDS = "the of river stone winter apple dark green seven house light walk under paper glass north quiet bread".split()


def sentence(rnd, n):
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """id: text, made up: copies, near copies, shared passages and odd texts."""
    rnd = random.Random(5)
    found = [sentence(rnd, rnd.randint(5, 120)) for _ in range(30)]
    found += found[:3]  # exact copies
    for text in found[3:9]:  # near copies: one word in sixty changed
        words = text.split()
        for i in range(0, len(words), 60):
            words[i] = "changed"
        found.append(" ".join(words))
    passage = sentence(rnd, 60)
    found += [f"{sentence(rnd, 9)}\n{passage}\n{sentence(rnd, 9)}" for _ in range(3)]
    found += [None, None, "", " \t\n ", "one", "One", "a b c", "日本語の文章です", sentence(rnd, 20_000)]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", 7, 7, 7.0, [7], 7) for i, t in texts.items()]
    rows += [(None, None, None, None, None, None, None, None), (None, "a text without an id", *[None] * 6)]
    rows += rows[:2]  # repeated rows
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, nothing):
    assert nothing.select(quality.ledger(F.col("text")).alias("l")).count() == 0
    for row in docs.select("text", quality.ledger(F.col("text")).alias("l")).collect():
        text, m = row["text"] or "", row["l"]["measures"]
        words = words_of(text)
        windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert m["n_words"] == len(words) and m["word_chars"] == sum(map(len, words))
        assert m["n_repeat_words"] == len(covered) and m["n_dup_lines"] == len(lines) - len(set(lines))
        assert bool(row["l"]["failed"] & quality.mask(("few_words",))) == (len(words) < 10)


def test_quality_repeats_and_ablation(spark):
    rows = [("again and again we go " * 9,), ("$$$ " + sentence(random.Random(1), 4),), (sentence(random.Random(2), 40),)]
    ledger = spark.createDataFrame(rows, "text string").select(quality.ledger(F.col("text")).alias("l")).select("l.*").cache()
    assert [r["n_repeat_words"] for r in ledger.select("measures.*").collect()] == [45, 0, 0]
    cost = {r["rule"]: (r["rejected"], r["only_this"]) for r in quality.ablation(ledger).collect()}
    assert cost["repeated_windows"] == (1, 1)
    assert cost["few_words"] == (1, 0) and cost["symbols"] == (1, 0)


def test_fingerprints(docs, nothing):
    signed = docs.select("doc_id", "text", fingerprints.fingerprint(F.col("text")).alias("own"))
    own = {(r["doc_id"], r["text"]): r["own"] for r in signed.collect()}
    assert all(len(v) == fingerprints.SLOTS for v in own.values())
    by_text = collections.defaultdict(set)
    for (_, text), value in own.items():
        by_text[text].add(tuple(value))
    assert all(len(v) == 1 for v in by_text.values())
    assert fingerprints.with_next(nothing, ["text"]).count() == 0


def test_fingerprints_follow_order(spark):
    rnd = random.Random(3)
    words = sentence(rnd, 400).split()
    moved = words[200:] + words[:200]
    changed = words[:390] + ["x"] * 10
    rows = [(" ".join(words), " ".join(x)) for x in (words, changed, moved, sentence(rnd, 400).split())]
    sign = fingerprints.fingerprint
    pairs = spark.createDataFrame(rows, "a string, b string").select(fingerprints.likeness(sign(F.col("a")), sign(F.col("b"))))
    same, near, swapped, other = (r[0] for r in pairs.collect())
    assert same == 1.0 and near > 0.8 and near > swapped > other and other < 0.05


@pytest.mark.parametrize("ranges", [1, 4, 50])
def test_next_row(docs, ranges):
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    following = {r["doc_id"]: r["next"]["doc_id"] for r in fingerprints.with_next(rows, ["text"], ranges=ranges).collect()}
    ids = sorted(following, reverse=True)
    assert following == dict(zip(ids, ids[1:] + ids[:1], strict=True))
    assert fingerprints.with_next(docs, ["text"], ranges=ranges).count() == docs.count()


def test_byte_pairs_match_the_tokenizers_library(spark, docs, nothing, texts):
    from tokenizers import Tokenizer

    odd = ["<|endoftext|>x <|endoftext|>", "ΑΣ Σ. é É", "a   b\n\n  c", "x" * 700, "it's 12½²\x1c!\x1c\x85"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library, pairs = Tokenizer.from_str(vocabulary(name)), bpe.BytePairs(vocabulary(name))
        every = odd + [t or "" for t in texts.values()]
        for text, ids in zip(every, pairs.encode(every), strict=True):
            assert np.frombuffer(ids, "<i4").tolist() == library.encode(text, add_special_tokens=False).ids
    file = vocabulary("byte_bpe_50k.json")
    back = bpe.decode_column(bpe.encode_column(docs, file), file)
    assert back.where("decoded <> coalesce(text, '')").count() == 0 and back.count() == docs.count()
    assert bpe.encode_column(nothing, file).count() == 0


def test_packing(docs, nothing):
    file = vocabulary("word_bpe_49k.json")
    pieces = packing.pack(docs, file, window=64, with_ids=True).collect()
    windows = collections.defaultdict(list)
    for p in pieces:
        windows[p["sequence_id"]].append(p)
        assert len(p["ids"]) == p["length"] and zlib.crc32(np.array(p["ids"], "<u4").tobytes()) == p["ids_crc32"]
    for own in windows.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:i]) for i in range(len(own))]
        assert sum(p["length"] for p in own) <= 64
    pairs = bpe.BytePairs(file)
    expected = sum(len(pairs.encode([r["text"]])[0]) // 4 + 1 for r in docs.select("text").collect())
    assert sum(p["length"] for p in pieces) == expected
    assert len(windows) < expected / 64 + 8
    assert packing.pack(nothing, file).count() == 0


def test_shards(docs, nothing):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    short = docs.where("text IS NULL OR length(text) < 2000")
    rows = shards.byte_shards(short.withColumn("size", size), F.col("size"), shards=4, ranges=5).collect()
    assert len(rows) == short.count()
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for shard in range(4):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 4) <= largest
    assert shards.byte_shards(nothing, F.lit(1)).count() == 0


def test_language_model_is_context_tree_weighting(spark, docs, nothing):
    """Against the textbook recursion, on short texts."""
    rows = [(1, "abab abba", True), (2, "baab ab", True), (3, "abz", False), (4, None, False)]
    made = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    scored = {r["doc_id"]: r for r in language_model.score(made, F.col("train"), depth=2).collect()}

    def steps(text):
        raw = b"\xff\xff" + (text or "").encode() + b"\xff"
        return [(raw[i - 2 : i], raw[i]) for i in range(2, len(raw))]

    seen = [s for _, text, train in rows if train for s in steps(text)]

    def estimate(zeros, ones):
        p = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1)
        return math.exp(p) / math.pi

    def counts(context, prefix, bit):
        bits = [byte >> (7 - bit) & 1 for before, byte in seen if before.endswith(context) and byte >> (8 - bit) == prefix]
        return bits.count(0), bits.count(1)

    def weighted(context, prefix, bit):
        own = estimate(*counts(context, prefix, bit))
        if len(context) == 2:
            return own
        longer = {before[1 - len(context) :] for before, _ in seen if before.endswith(context)}
        return 0.5 * own + 0.5 * math.prod(weighted(c, prefix, bit) for c in longer)

    def chance(before, byte, bit, length=0):
        context, prefix = before[2 - length :], byte >> (8 - bit)
        zeros, ones = counts(context, prefix, bit)
        own = ((ones if byte >> (7 - bit) & 1 else zeros) + 0.5) / (zeros + ones + 1)
        if length == 2 or not sum(counts(before[1 - length :], prefix, bit)):
            return own
        stop = 0.5 * estimate(zeros, ones) / weighted(context, prefix, bit)
        return stop * own + (1 - stop) * chance(before, byte, bit, length + 1)

    for doc_id, text, _ in rows:
        expected = sum(math.log10(chance(before, byte, bit)) for before, byte in steps(text) for bit in range(8))
        assert scored[doc_id]["score"] == pytest.approx(expected, rel=1e-5)
    assert scored[3]["n_tokens"] == 2 and scored[3]["n_known"] == 1 and scored[3]["train_tokens"] == 6

    every = language_model.score(docs, F.col("doc_id") % 2 == 0)
    assert every.count() == docs.count() and every.where("NOT score < 0").count() == 0
    assert language_model.score(nothing, F.lit(True)).count() == 0


def groups(rows, size, percent):
    """Smallest linked id, by comparing all pairs."""
    sets = {}
    for i, text in rows.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_groups(docs, nothing, texts, monkeypatch):
    expected = groups(texts, 4, 85)
    assert len({g for _, g in expected.values()}) < len(expected) - 5
    for block, frequent in ((2000, 1000), (2, 2)):  # also with split clusters and pairs of frequent tokens
        monkeypatch.setattr(jaccard_join, "BLOCK", block)
        monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
        found = jaccard_join.similar_groups(docs, 4, 85).collect()
        assert len(found) == docs.count()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == expected
    assert jaccard_join.similar_groups(nothing).count() == 0


@pytest.mark.parametrize("percent", [40, 50, 60, 70, 85])
@pytest.mark.parametrize("held", [[2, 5, 2000, 3000], [2000, 3000]])
def test_linked_sets_share_an_index_entry(percent, held):
    """Sets that differ by replaced tokens, or by tokens that one of them lacks."""
    rnd = np.random.default_rng(2)
    count, met = {}, 0
    for n in (1, 2, 3, 5, 7, 20, 90, 400):
        for i in range(30):
            one = np.unique(rnd.integers(0, 2**63, n).astype(np.uint64))
            if i % 2:
                two = np.sort(rnd.permutation(one)[: -(-n * percent // 100)])
            else:
                changes = n * (100 - percent) // (100 + percent)
                two = np.unique(np.concatenate((rnd.permutation(one)[changes:], rnd.integers(0, 2**63, changes).astype(np.uint64))))
            if 100 * len(np.intersect1d(one, two)) < percent * len(np.union1d(one, two)) or np.array_equal(one, two):
                continue
            for token in np.union1d(one, two).tolist():
                count[token] = int(rnd.choice(held))
            keys = [jaccard_join.index_keys(s, np.array([count[t] for t in s.tolist()]), percent) for s in (one, two)]
            assert len(np.intersect1d(*keys))
            met += 1
    assert met > 60


def test_language_id(spark, docs, nothing):
    rnd = random.Random(4)
    alphabets = {"aa": ["ka", "lo", "mi", "ten", "ru"], "bb": ["schu", "pf", "ei", "gen", "ach"]}

    def text(lang):
        return " ".join("".join(rnd.choices(alphabets[lang], k=3)) for _ in range(30))

    rows = [(text(lang), lang) for lang in alphabets for _ in range(60)]
    made = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.fit(made.union(spark.createDataFrame([(None, "aa"), ("12", "bb"), ("kalo", None)], made.schema)))
    fresh = spark.createDataFrame([(text(lang), lang) for lang in alphabets for _ in range(40)], made.schema)
    right = language_id.identify(fresh, model).where("lang_pred = lang").count()
    assert right >= 78
    odd = language_id.identify(docs, model)
    assert odd.count() == docs.count()
    assert {r["lang_pred"] for r in odd.where("text IS NULL OR trim(text) = ''").collect()} == {language_id.UNKNOWN}
    assert odd.where("score < 0 OR score > 1").count() == 0
    none = language_id.fit(nothing)
    assert language_id.identify(docs, none).where("lang_pred <> 'und'").count() == 0


def test_language_sample_has_distinct_texts(spark, monkeypatch):
    rnd = random.Random(2)
    made = [(sentence(rnd, 5), lang) for lang in ("aa", "bb") for _ in range(30)]
    learned, grams = [], language_id.grams
    monkeypatch.setattr(language_id, "grams", lambda text: learned.append(text) or grams(text))
    language_id.fit(spark.createDataFrame(made * 50, "text string, lang string"))
    assert sorted(learned) == sorted(text for text, _ in made)


def test_repeated_passages(spark, docs, nothing, texts):
    rows = {r["doc_id"]: r for r in line_dedup.drop_repeats(docs).collect() if r["doc_id"] is not None}
    assert len(rows) == len(texts)
    first, *later = [i for i, t in texts.items() if t and t.count("\n") == 2 and len(t) > 50]
    assert rows[first]["text"] == texts[first]
    for i in later:
        lines = texts[i].split("\n")
        assert rows[i]["text"] == f"{lines[0]}\n{lines[2]}" and rows[i]["removed_lines"] == 1
    assert all(rows[i]["text"] == t for i, t in texts.items() if t is None or len(t.split()) < 50)
    assert line_dedup.drop_repeats(nothing).count() == 0


def test_repeated_runs_of_short_lines(spark):
    rnd = random.Random(6)
    run = [sentence(rnd, 20) for _ in range(4)]
    rows = [
        (1, "\n".join(["start", *run[:2], "middle"])),  # 40 words of the run: too few to count
        (2, "\n".join(["other", *run, "end"])),
        (3, "\n".join([*run, "tail"])),
        (4, "\n".join([*run, "between", *run])),
    ]
    found = dict(line_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect())
    assert found == {1: rows[0][1], 2: rows[1][1], 3: "tail", 4: "between"}


def test_repeated_passages_inside_lines(spark):
    # made-up texts; the passage starts and ends inside lines, and document 1 has only 40 words of it
    rnd = random.Random(7)
    words = sentence(rnd, 59).split()
    passage, broken = " ".join(words), "\n".join([" ".join(words[:20]), "", " ".join(words[20:])])
    rows = [
        (1, f"begins {' '.join(words[:40])} ends"),
        (2, f"one two {passage} three"),
        (3, f"four\nfive  six {passage} seven eight\nnine"),
        (4, f"ten {broken} eleven"),
        (5, f"twelve {' '.join(words[:50])} thirteen"),
        (6, f"fourteen {' '.join(words[:49])} fifteen"),
        (7, "again and " * 100),
    ]
    found = line_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {
        1: rows[0][1], 2: rows[1][1], 3: "four\nfive  six seven eight\nnine", 4: "ten\neleven", 5: "twelve thirteen",
        6: rows[5][1], 7: " ".join(["again and"] * 25),
    }


def test_repeated_passages_word_by_word(spark):
    # made-up texts from a few snippets, so that passages overlap in many ways
    rnd = random.Random(3)
    snippets = [sentence(rnd, rnd.randint(3, 30)) for _ in range(12)]
    rows = [(i, " ".join(rnd.choices(snippets, k=rnd.randint(1, 14)))) for i in range(60)]
    seen, expected = {}, {}
    for i, text in rows:
        words = text.split()
        gone = set()
        for at in range(len(words) - 19):
            first = seen.setdefault(tuple(words[at : at + 20]), (i, at))
            if first[0] != i or at - first[1] >= 20:
                gone.update(range(at, at + 20))
        expected[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    found = line_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"), min_words=20)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected


def test_page_text(spark):
    # made-up pages of one site; the fourth has no article element
    menu = "<div>All our sections news sport weather travel food</div>"
    page = (
        "<html><head><title>T</title><style>p{{}}</style></head><body><nav><a>Home</a></nav>{menu}<div class='ad'>Buy</div>"
        "<article><h1>Head {i}</h1><p>Caf&eacute;  <b>number</b>\n {i}<br>here<p>Second <!-- no --> part</article>"
        "<section class=comments><p>Nice!</p></section><script>var a='<p>x</p>'</script><footer>(c)</footer></body></html>"
    )
    rows = [(i, "https://www.site.example/a", page.format(i=i, menu=menu)) for i in range(3)]
    rows.append((3, "http://site.example", f"{menu}<div>Only this page says so</div>"))
    rows += [(4, None, None), (5, "", ""), (None, "x", "<p>plain & simple"), (0, *rows[0][1:]), (6, "y", "<nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = [(r["page_id"], r["text"]) for r in html_text.extract(pages).collect()]
    assert len(found) == len(rows)
    assert dict(found) == {
        **{i: f"Head {i}\nCafé number {i} here\nSecond part" for i in range(3)},
        3: "Only this page says so", 4: "", 5: "", None: "plain & simple", 6: "",
    }
    assert html_text.extract(pages.where("false")).count() == 0


@pytest.mark.parametrize(
    "element",
    ['article class="post category-social"', 'article class="post comments-open"', 'div id="content" class="with-sidebar"'],
)
def test_names_that_describe_an_article_keep_it(element):
    """The page is made up for the test."""
    page = f'<body><div class="main-nav">Menu</div><{element}><p>The text.</p><div class="comments">Nice!</div></{element.split()[0]}></body>'
    assert [" ".join(block.words) for block in html_text.blocks(page)] == ["The text."]


def test_page_text_of_large_sites(spark, monkeypatch):
    # made-up pages: a notice on 3 of 40 pages, one on 2 pages, a menu on all, and a page published many times
    rnd = random.Random(9)
    menu, notice, rare, copy = (sentence(rnd, 12) for _ in range(4))
    rows = []
    for i in range(40):
        extra = notice if i in (3, 17, 31) else rare if i in (5, 22) else sentence(rnd, 9)
        quote = f"<article>{notice} {i}</article>" if i % 10 == 0 else ""
        rows.append((i, f"http://big.example/{i}", f"<div>{menu}</div>{quote}<div>{extra}</div><p>{sentence(rnd, 20)}"))
    rows += [(i, f"http://big.example/{i}", f"<p class=c{i}>{copy}") for i in range(40, 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    whole = {r["page_id"]: r["text"] for r in html_text.extract(pages).collect()}
    monkeypatch.setattr(html_text, "TOGETHER", 4)
    parts = {r["page_id"]: r["text"] for r in html_text.extract(pages).collect()}
    assert parts == whole
    assert not any(menu in text for text in parts.values())
    assert [i for i, text in parts.items() if notice in text] == [i for i in parts if i in (0, 10, 20, 30)]
    assert all(rare in parts[i] for i in (5, 22)) and all(parts[i] == copy for i in range(40, 60))
