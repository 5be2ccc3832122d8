"""Order MinHash: document fingerprints that follow the edit distance.

A text's k-mers are runs of words, numbered by occurrence, so repeats count.
A hash deals them to slots.  Each slot keeps its few smallest k-mers, puts them
back in text order and hashes that tuple.  Two texts agree in a slot only if
they share the k-mers *and* their order, which plain MinHash does not see.
Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackwatch.llm.expressions import id_ranges, indices, let, ordered_id, range_of

SLOTS = 64  # a power of two: the top bits of the hash name the slot
SLOT_BITS = 6
KMER = 2  # words in a k-mer
KEPT = 2  # k-mers in a slot's tuple

# Words end at white space; ideographs and kana are words of their own.
TOKENS = r"[\s]+|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}])"


def _high(packed: Column) -> Column:
    return F.shiftright(packed, 32)


def _pack(high: Column, low: Column) -> Column:
    """Two 32-bit numbers in one, which sorts by the first."""
    return F.shiftleft(high.cast("long"), 32).bitwiseOR(low.cast("long"))


def fingerprint(text: Column) -> Column:
    """The text's slots: an array of tuple hashes, NULL where a slot is empty.

    Equal texts give equal arrays.  A text of one word has one k-mer; NULL,
    empty and blank texts have none, so all their slots are NULL.  Texts of
    any length are read whole.
    """

    def kmers(tokens: Column) -> Column:
        count = F.when(F.size(tokens) >= KMER, F.size(tokens) - (KMER - 1)).otherwise(F.least(F.size(tokens), F.lit(1)))
        return F.transform(
            indices(count), lambda i: _pack(F.hash(*[F.get(tokens, i + k) for k in range(KMER)]), i)
        )

    def numbered(order: Column) -> Column:
        """Hash each k-mer together with its occurrence number in the text."""
        starts = F.filter(
            indices(F.size(order)),
            lambda i: (i == 0) | (_high(F.get(order, i)) != _high(F.get(order, i - 1))),
        )
        occurrences = let(
            starts,
            lambda starts: F.flatten(
                F.transform(starts, lambda s, i: indices(F.coalesce(F.get(starts, i + 1), F.size(order)) - s))
            ),
        )
        return let(
            occurrences,
            lambda n: F.transform(
                order, lambda x, i: _pack(F.hash(_high(x), F.get(n, i)), x.bitwiseAND(F.lit(0xFFFFFFFF)))
            ),
        )

    def slot(packed: Column) -> Column:
        return F.shiftright(packed, 64 - SLOT_BITS) + SLOTS // 2

    def smallest(order: Column) -> Column:
        return F.filter(order, lambda x, i: (i < KEPT) | (slot(F.get(order, i - KEPT)) != slot(x)))

    def tuples(kept: Column) -> Column:
        starts = F.filter(
            indices(F.size(kept)), lambda i: (i == 0) | (slot(F.get(kept, i)) != slot(F.get(kept, i - 1)))
        )

        def in_text_order(start: Column, end: Column) -> Column:
            own = F.transform(F.slice(kept, start + 1, end - start), lambda x: _pack(x, _high(x).bitwiseAND(F.lit(0xFFFFFFFF))))
            return F.hash(F.transform(F.sort_array(own), lambda x: x.bitwiseAND(F.lit(0xFFFFFFFF))))

        return let(
            starts,
            lambda starts: let(
                F.struct(
                    F.transform(starts, lambda s: slot(F.get(kept, s)).cast("int")).alias("slots"),
                    F.transform(
                        starts, lambda s, i: in_text_order(s, F.coalesce(F.get(starts, i + 1), F.size(kept)))
                    ).alias("hashes"),
                ),
                lambda found: F.transform(
                    F.sequence(F.lit(0), F.lit(SLOTS - 1)),
                    lambda s: F.get(found["hashes"], F.array_position(found["slots"], s).cast("int") - 1),
                ),
            ),
        )

    tokens = F.array_remove(F.split(F.coalesce(text, F.lit("")), TOKENS), "")
    return let(
        F.sort_array(let(F.sort_array(let(tokens, kmers)), numbered)), lambda order: let(smallest(order), tuples)
    )


def likeness(left: Column, right: Column) -> Column:
    """Share of equal slots, from 0 to 1, leaving out slots empty on both sides.

    Two fingerprints without any k-mer count as equal.
    """
    pairs = F.zip_with(
        left,
        right,
        lambda a, b: F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce((a == b).cast("int"), F.lit(0))),
    )
    return let(
        F.array_compact(pairs),
        lambda pairs: F.when(F.size(pairs) == 0, F.lit(1.0)).otherwise(
            F.aggregate(pairs, F.lit(0), lambda n, x: n + x) / F.size(pairs)
        ),
    )


def as_text(slots: Column) -> Column:
    """The fingerprint as a string: eight hex digits a slot, dashes if empty."""
    return F.array_join(
        F.transform(
            slots, lambda x: F.coalesce(F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"), F.lit("-" * 8))
        ),
        "",
    )


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id", ranges: int | None = None) -> DataFrame:
    """Each row with the row after it in descending id order, as struct ``next``.

    The last row's next is the first.  Rows are dealt to ranges of ids that are
    ordered apart; each range also gets the first row of the range below, so
    no task orders the whole table.  Equal ids are ordered by ``columns``;
    NULL ids come last.  Returns the id, ``columns`` and ``next``.
    """
    spark = docs.sparkSession
    ranges = ranges or min(1024, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = id_ranges(docs, id_col, ranges)
    key, last = ordered_id(id_col), max(len(bounds) - 1, 0)
    own = range_of(key, bounds)
    after = F.when(own == last, F.lit(0)).otherwise(own + 1)  # where a range's first row is also needed
    homes = F.when(
        F.array_contains(F.lit(bounds).cast("array<bigint>"), key),
        F.array(F.struct(own.alias("range"), F.lit(0).alias("guest")), F.struct(after.alias("range"), F.lit(1).alias("guest"))),
    ).otherwise(F.array(F.struct(own.alias("range"), F.lit(0).alias("guest"))))
    row = F.struct(F.col(id_col), *columns)
    dealt = docs.select(row.alias("row"), key.alias("key"), F.inline(homes))
    order = Window.partitionBy("range").orderBy("guest", F.desc("key"), F.desc("row"))
    return (
        dealt.withColumn("next", F.lead("row").over(order))
        .where("guest = 0")
        .select("row.*", "next")
    )
