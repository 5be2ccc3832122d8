"""Exact copies among texts, by polynomial fingerprints that can be put together.

A text's fingerprint is a polynomial in its bytes, modulo two primes.  Pieces
can be hashed apart: moving the first piece's value up by the second one's
length and adding the two gives the value of both.  Very long texts are cut, and
their pieces hashed by many tasks.  Texts with equal fingerprints are then
compared piece by piece; should any differ, SHA-256 tells them apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rackwatch.llm.expressions import SPACES
from rackwatch.session import written

PRIMES = (2147483647, 2147483629)
BASES = (1000003, 805306457)
BLOCK = 1 << 16  # bytes summed at once; a block's sum stays below 2^64
SLOTS = 1 << 27  # of the bit map of repeated fingerprints, 16 MB


def plain(text: Column) -> Column:
    """The text with one space for each run of white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _powers(prime: int, base: int) -> list[int]:
    """The base to the power of BLOCK, BLOCK - 1, .. 0."""
    found = [1]
    for _ in range(BLOCK):
        found.append(found[-1] * base % prime)
    return found[::-1]


def piece_values(primes: tuple[int, int] = PRIMES):
    """A column function: a text's two polynomial values, and the bases to the power of its length."""
    tables: list[np.ndarray] = []

    def values(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.append(np.array([_powers(*x) for x in zip(primes, BASES, strict=True)], np.uint64))
        powers, found = tables[0], []
        for text in texts:
            raw = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and text.as_buffer().size else np.zeros(0, np.uint8)
            own, moved = [0, 0], [1, 1]
            for at in range(0, len(raw), BLOCK):
                block = raw[at : at + BLOCK]
                sums = powers[:, -len(block) :] @ (block.astype(np.uint64) + np.uint64(1))
                for i, prime in enumerate(primes):
                    shift = int(powers[i, BLOCK - len(block)])
                    own[i] = (own[i] * shift + int(sums[i])) % prime
                    moved[i] = moved[i] * shift % prime
            found.append(own + moved)
        return pa.array(found, pa.list_(pa.int64()))

    values.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(values, T.ArrayType(T.LongType()))


def put_together(pieces: Column, primes: tuple[int, int] = PRIMES) -> Column:
    """The fingerprint of a text from the values of its pieces, in order."""
    start = F.array(F.lit(0).cast("long"), F.lit(0).cast("long"))
    value = F.aggregate(
        pieces, start, lambda sofar, piece: F.array(*[(sofar[i] * piece[i + 2] + piece[i]) % primes[i] for i in (0, 1)])
    )
    return F.shiftleft(value[0], 31).bitwiseXOR(value[1])


def pieces_of(text: Column, size: int) -> Column:
    """The text cut into pieces of ``size`` characters, the last one shorter."""
    return F.when(F.length(text) <= size, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    )


def fingerprinted(texts: DataFrame, piece: int, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """``texts`` with their ``fingerprint``; those marked as ``long`` are hashed in parts."""
    values = piece_values(primes)
    short = texts.where("NOT long").withColumn("fingerprint", put_together(F.array(values("text")), primes))
    texts = texts.where("long").withColumn("document", F.sha2("text", 256))
    parts = texts.select("document", F.posexplode(pieces_of(F.col("text"), piece)).alias("at", "piece"))
    parts = parts.repartition("document", "at").select("document", F.struct("at", values("piece").alias("values")).alias("part"))
    # copies of one text give the same parts, which a set holds once
    whole = parts.groupBy("document").agg(F.array_sort(F.collect_set("part")).alias("parts"))
    whole = whole.select("document", put_together(F.col("parts.values"), primes).alias("fingerprint"))
    return short.unionByName(texts.join(whole, "document").drop("document"))


def repeated_only(texts: DataFrame, prints: DataFrame) -> DataFrame:
    """Texts whose fingerprint may stand in ``prints`` more than once.

    A bit map of fixed size tells, so that single texts need no shuffle.  Some
    of them may slip through.
    """
    slot = F.pmod(F.col("fingerprint"), F.lit(SLOTS))
    repeated = prints.groupBy("fingerprint").count().where("count > 1")
    bits = repeated.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.pmod(F.floor(byte / F.pow(F.lit(2), place % 8)), F.lit(2)) == 1
    marked = texts.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "bucket")
    return marked.where(held).drop("bucket", "bits")


def copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", piece: int = 1 << 20, primes: tuple[int, int] = PRIMES
) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept``, but without its text.

    Texts are equal if they are the same once each run of ASCII white space is
    one space; NULL counts as empty.  Of equal texts the row with the smallest
    id stays (``kept``), and ``keep_id`` is its id.  NULL ids come last: rows
    without one stay only if no equal text has an id.  Rows equal in id and
    text are one document, so they stay or go together.  Columns named like
    the new ones are replaced.  To drop the copies from ``docs``, join it with
    the ids that stay.
    """
    added = ("keep_id", "group_size", "kept")
    rest = [c for c in docs.columns if c not in (text_col, *added)]
    row = F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row")
    text = F.col(f"`{text_col}`")
    long = F.coalesce(F.octet_length(text) > piece, F.lit(False))  # of the text as it is, which is quick to tell
    texts = docs.select(row, F.col(f"`{id_col}`").alias("id"), plain(text).alias("text"), long.alias("long"))
    signed = fingerprinted(texts, piece, primes)
    prints = written(signed.select("row", "id", "fingerprint", F.lit("").alias("told")), "fingerprints")

    # the smallest and the largest of the pieces at one place are the same if all are
    again = repeated_only(signed.select("text", "fingerprint"), prints)
    compared = again.select("fingerprint", F.length("text").alias("size"), F.posexplode(pieces_of(F.col("text"), piece)).alias("at", "piece"))
    whole = F.struct("size", "piece")
    differ = compared.groupBy("fingerprint", "at").agg(F.min(whole).alias("low"), F.max(whole).alias("high")).where("low <> high")
    differ = written(differ.select("fingerprint").distinct(), "different-texts")
    if not differ.isEmpty():
        clash = differ.select("fingerprint", F.lit(True).alias("clash"))
        told = F.when(F.col("clash"), F.sha2("text", 256)).otherwise("")
        prints = written(signed.join(clash, "fingerprint", "left").select("row", "id", "fingerprint", told.alias("told")), "fingerprints")

    key = ["fingerprint", "told"]
    groups = prints.groupBy(*key).agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # fewer than 1000 groups can hold over a thousandth of the rows each; the rest spread evenly
    large = F.broadcast(groups.where(F.col("group_size") * 1000 > prints.count()))
    found = prints.join(large, key).unionByName(prints.join(large, key, "left_anti").join(groups, key))
    kept = F.col("id").eqNullSafe(F.col("keep_id"))
    return found.select("row.*", "keep_id", "group_size", kept.alias("kept"))
