"""Document quality rules, kept as a ledger of failure bits.

Every rule is evaluated once per text.  The ledger stores the measurements and
one bit per failed rule; a policy is a set of rules under a version name, so
changing a policy, or asking what one rule costs, reads the ledger and never
the texts again.  Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.expressions import indices, let, words_of

WINDOW = 5  # words in a window that may repeat

# Rule names in bit order; new rules go at the end, so old ledgers stay valid.
RULES = (
    "few_words",  # fewer than 10 words
    "repeated_windows",  # over 20 % of the words lie in repeated windows
    "symbols",  # more than one symbol in ten words
    "duplicate_lines",  # over 30 % of the lines repeat an earlier one
    "capitals",  # over half of the word characters are capitals
    "word_length",  # words of under 2 or over 20 characters on average
)

# Policy versions: the rules whose failure rejects a document.
POLICIES = {
    "length_and_repetition": ("few_words", "repeated_windows"),
    "standard": RULES,
}


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur at least twice in the text."""

    def hashes(words: Column) -> Column:
        return F.transform(
            indices(F.size(words) - (WINDOW - 1)),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
        )

    def repeated(order: Column) -> Column:
        """Start positions of windows with an equal neighbour in hash order."""
        return F.sort_array(
            F.transform(
                F.filter(
                    order,
                    lambda x, i: F.coalesce(F.get(order, i - 1)["h"] == x["h"], F.lit(False))
                    | F.coalesce(F.get(order, i + 1)["h"] == x["h"], F.lit(False)),
                ),
                lambda x: x["i"],
            )
        )

    def covered(starts: Column) -> Column:
        """Each start covers the words up to the next start, five at most."""
        return F.aggregate(
            F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.get(starts, i + 1) - s)),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        )

    return let(
        hashes(words),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            let(
                F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))),
                lambda order: let(repeated(order), covered),
            )
        ),
    )


def ledger(text: Column) -> Column:
    """Measurements and failure bits of one text, as a struct.

    NULL and empty texts have no words: all counts are 0 and ``few_words``
    fails.  Texts of any length are measured whole.  The column refers to
    nothing but ``text``, so other columns of the table cannot clash with it.
    """
    text = F.coalesce(text, F.lit(""))

    def measured(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return let(
            lines,
            lambda lines: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
                (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                _repeated_words(words).alias("n_repeat_words"),
                F.size(lines).cast("long").alias("n_lines"),
                (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
            ),
        )

    def judged(m: Column) -> Column:
        failed = {
            "few_words": m["n_words"] < 10,
            "repeated_windows": 100 * m["n_repeat_words"] > 20 * m["n_words"],
            "symbols": 10 * m["n_symbols"] > m["n_words"],
            "duplicate_lines": 10 * m["n_dup_lines"] > 3 * m["n_lines"],
            "capitals": 2 * m["n_capitals"] > m["word_chars"],
            "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
        }
        bits = F.lit(0).cast("long")
        for bit, rule in enumerate(RULES):
            bits = bits.bitwiseOR(F.when(failed[rule], F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
        return F.struct(m.alias("measures"), bits.alias("failed"))

    return let(let(words_of(text), measured), judged)


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << RULES.index(rule) for rule in rules)


def passes(failed: Column, policy: str = "standard") -> Column:
    """Whether the failure bits hold none of the policy's rules."""
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def ablation(ledgers: DataFrame, failed: str = "failed", policy: str = "standard") -> DataFrame:
    """What each rule of a policy rejects, and what it alone rejects.

    ``only_this`` is how many documents the policy would gain without the
    rule.  One pass over the ledger's bits; NULL bits count as no failure.
    """
    bits = F.coalesce(F.col(failed), F.lit(0)).bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long"))
    counts = ledgers.groupBy(bits.alias("bits")).agg(F.count("*").alias("documents"))
    rules = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << RULES.index(rule)).cast("long").alias("bit"))
        for rule in POLICIES[policy]
    ])
    return (
        counts.select("bits", "documents", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("documents")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("documents")).otherwise(0)).alias("only_this"),
        )
    )
