"""From raw documents to packed training windows, stage by stage.

Every stage reads the table its predecessor wrote and returns the documents it
keeps, in the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackwatch.llm import jaccard_join, language_id, line_dedup, packing, quality
from rackwatch.session import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule, those without a text included."""
    return docs.where(quality.passes(quality.ledger(F.col("text"))["failed"]))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told.

    Without any labels to learn from, these are the ones without letters.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs.select(F.struct("*").alias("row"), "text"), model)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; what is left empty goes."""
    cleaned = line_dedup.drop_repeats(docs)
    return cleaned.where("removed_lines = 0 OR trim(text) <> ''").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the lowest id of every group of near copies.

    Five-word shingles, a similarity of 80 % or more.  Rows that repeat both id
    and text are one document, of which one row stays.
    """
    groups = jaccard_join.similar_groups(docs)
    kept = groups.where("doc_id = component_id OR doc_id IS NULL").select("doc_id").distinct()
    left = docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
    return left.dropDuplicates(["doc_id", "text"])


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack into windows of 2048 tokens, ids included."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack(docs, file.read(), with_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
