"""The text operators applied to a folder of tables.

Each function takes ``(spark, folder)``, runs one operator over a whole table
and returns one row per document, page or piece.  Texts and files stay with
the operators; the reports carry ids, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackwatch.llm import (
    bpe,
    exact_copies,
    fingerprints,
    html_text,
    jaccard_join,
    language_id,
    language_model,
    line_dedup,
    packing,
    quality,
    shards,
    source_terms,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _text(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def _vocabulary(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document's fingerprint moves when half of the text changes.

    The edited text swaps the document's second half for the start of the next
    document (descending id).  Near 1 means alike, near 0 unrelated.
    """
    docs = _table(spark, folder, "documents").select(
        "doc_id", _text().alias("text"), fingerprints.fingerprint(F.col("text")).alias("own")
    )
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next.text"), F.lit(1), half)
    )
    pairs = fingerprints.with_next(docs, ["text", "own"]).select("doc_id", "text", "own", "next", edited.alias("edited"))
    signed = pairs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "own",
        fingerprints.fingerprint(F.col("edited")).alias("changed"),
        F.col("next.own").alias("following"),
    )
    return signed.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements, failed rules and verdict of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", quality.ledger(F.col("text")).alias("ledger"))
    base = ~quality.passes(F.col("ledger.failed"), "length_and_repetition")
    return docs.select(
        "doc_id",
        *[f"ledger.measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base.alias("base_failed"),
        quality.passes(F.col("ledger.failed")).alias("kept"),
        F.col("ledger.failed").alias("failed_bits"),
    )


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to 16 contiguous shards of near-equal byte size."""
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(_text()) + 1).cast("long").alias("size"),
        F.crc32(_text().cast("binary")).alias("text_crc32"),
    )
    return shards.byte_shards(docs, F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    vocabulary = _vocabulary("byte_bpe_50k.json")
    docs = bpe.encode_column(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return bpe.decode_column(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of six in seven."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "code_length"
    )


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into windows of 2048 tokens, one row per piece."""
    return packing.pack(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def jaccard_groups_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with 85 % of their four-word shingles in common."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"), shingle=4, percent=85)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three in four."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def repeated_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeats(docs).select("doc_id", "removed_lines", "text")


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def exact_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its equal texts, white space aside."""
    digest = F.sha2(exact_copies.plain(F.col("text")), 256).alias("text_sha256")
    docs = _table(spark, folder, "documents").select("doc_id", "text", digest)
    return exact_copies.copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in vocabulary, and by which terms."""
    return source_terms.divergence(_table(spark, folder, "documents"))
