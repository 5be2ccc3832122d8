"""Language identification with string kernels.

Two texts are alike if they share many distinct byte n-grams (one to four
bytes), over the root of the product of their numbers.  The kernel is taken
against a few landmark texts (Nystroem), and a ridge regression for each
language separates it from the rest.  Since the kernel is a sum over shared
n-grams, the product of landmarks and regression folds into one weight per
n-gram and language, and scoring a text sums the weights of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONGEST = 4  # bytes in an n-gram
SAMPLE = 400  # labelled texts a language is learned from, at most
LANDMARKS = 32  # of them, texts the kernel is taken against
RIDGE = 1e-2
UNKNOWN = "und"


def grams(text: str) -> list[np.ndarray]:
    """The text's distinct n-grams, sorted, for each length."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    found, now = [], raw
    for n in range(1, LONGEST + 1):
        if n > 1:
            now = (now[:-1] << np.uint32(8)) | raw[n - 1 :]
        ordered = np.sort(now)
        found.append(ordered[np.concatenate((ordered[:1] == ordered[:1], ordered[1:] != ordered[:-1]))])
    return found


@dataclass
class Model:
    """n-grams with their weight for each language, by n-gram length."""

    languages: list[str]
    known: list[np.ndarray]
    weights: list[np.ndarray]
    bias: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` and 0 without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found = grams(text)
        total = np.zeros(len(self.languages))
        for own, known, weights in zip(found, self.known, self.weights, strict=True):
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            total += weights[at[known[at] == own]].sum(axis=0)
        values = total / np.sqrt(sum(map(len, found))) + self.bias
        best = int(np.argmax(values))
        return self.languages[best], float(np.clip((values[best] + 1) / 2, 0, 1))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> Model:
    """Learn from at most ``SAMPLE`` distinct texts of each label, chosen by hash.

    Rows without a text or a label, and texts without letters, teach nothing.
    With no rows left the model answers ``und`` to everything.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    rows = rows.where(F.col("text").rlike(r"\p{L}") & F.col("label").isNotNull())
    counts = {r["label"]: r["texts"] for r in rows.groupBy("label").agg(F.count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not counts:
        return Model([], [], [], np.zeros(0))
    # twice the share that gives SAMPLE texts, so chance leaves enough; the surplus is cut below
    share = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, 2 * SAMPLE / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(1 << 20)
    drawn = rows.where(draw < F.element_at(share, F.col("label"))).distinct().withColumn("draw", F.xxhash64("text", F.lit(1)))
    groups: dict[str, list[str]] = {}
    for row in sorted(drawn.collect(), key=lambda r: (r["label"], r["draw"])):
        own = groups.setdefault(row["label"], [])
        if len(own) < SAMPLE:
            own.append(row["text"])

    languages = sorted(groups)
    texts = [grams(t) for label in languages for t in groups[label]]
    labels = np.repeat(np.arange(len(languages)), [len(groups[label]) for label in languages])
    chosen = np.concatenate([np.flatnonzero(labels == i)[:LANDMARKS] for i in range(len(languages))])
    sizes = np.sqrt([sum(map(len, t)) for t in texts])

    known, presence, kernel = [], [], np.zeros((len(texts), len(chosen)))
    for n in range(LONGEST):
        vocabulary = np.unique(np.concatenate([texts[i][n] for i in chosen]))
        inside = np.zeros((len(vocabulary), len(chosen)), np.float32)
        for column, i in enumerate(chosen):
            inside[np.searchsorted(vocabulary, texts[i][n]), column] = 1
        for row, text in enumerate(texts):
            kernel[row] += inside[np.flatnonzero(np.isin(vocabulary, text[n], assume_unique=True))].sum(axis=0)
        known.append(vocabulary)
        presence.append(inside)
    kernel /= sizes[:, None] * sizes[chosen]

    values, vectors = np.linalg.eigh(kernel[chosen])
    kept = values > 1e-6 * values.max()
    project = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ project
    middle = features.mean(axis=0)
    targets = np.where(labels[:, None] == np.arange(len(languages)), 1.0, -1.0)
    centred = features - middle
    slope = np.linalg.solve(
        centred.T @ centred + RIDGE * len(texts) * np.eye(centred.shape[1]) / centred.shape[1],
        centred.T @ (targets - targets.mean(axis=0)),
    )
    folded = (project @ slope) / sizes[chosen][:, None]
    return Model(languages, known, [p @ folded for p in presence], targets.mean(axis=0) - middle @ slope)


def identify(docs: DataFrame, model: Model, text_col: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language of each whole text and its score.

    NULL texts and texts without a letter get ``und`` and 0.  Columns that
    already have the new names are replaced; no other column is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the landmarks' n-grams
    kept = [c for c in docs.columns if c not in (language, score)]
    held = docs.select(*[f"`{c}`" for c in kept])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            found = [shared.value.predict(text) for text in batch[text_col].to_pylist()]
            columns = [pa.array([a for a, _ in found], pa.string()), pa.array([b for _, b in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*kept, language, score])

    added = [T.StructField(language, T.StringType()), T.StructField(score, T.DoubleType())]
    return held.mapInArrow(run, T.StructType([*held.schema.fields, *added]))
