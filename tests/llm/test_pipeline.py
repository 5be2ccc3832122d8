"""The pipeline's stages, one after the other, on a small table made up here."""

import random

import corpus_pipeline
from rackwatch.session import written


def test_stages(spark):
    rnd = random.Random(8)

    def text(n):
        return " ".join("".join(rnd.choices(["ka", "lo", "mi", "ten", "ru", "so"], k=3)) for _ in range(n))

    good = [text(80) for _ in range(12)]
    near = good[0].split()
    near[40] = "changed"
    made = [*good, " ".join(near), good[1], "too short", None, "", "buy now " * 40, f"{text(20)}\n{good[2]}"]
    rows = [(i, t, "aa", "s", len(t or "")) for i, t in enumerate(made)] + [(99, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, ""), "stage")
        assert docs.columns == columns
        left.append(sorted(r["doc_id"] for r in docs.collect()))
    assert left[0] == left[1] == [*range(14), 18]
    assert left[2] == [*range(13), 18]  # 13 is a copy; 18 keeps its own line
    assert left[3] == [*range(12), 18]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {p["doc_id"] for p in pieces} == set(left[3])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_documents_without_an_id_stay(spark):
    rows = [(None, "one text without an id"), (None, "another text, without one too"), (None, "one text without an id"), (1, "a text"), (1, "a text"), (1, "and a different one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r["text"] for r in left) == ["a text", "and a different one", "another text, without one too", "one text without an id"]
