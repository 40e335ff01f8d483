"""Score texts by quality with a regularised quadratic discriminant.

Twelve statistics describe a text. Good and poor texts each have a mean and a covariance of
these, shrunk towards its diagonal; the score compares how far a text lies from both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .tables import documents, labels, split_of

FEATURES = [
    "words", "word_length", "capitals", "digits", "stops", "symbols", "lines", "distinct_words", "repeated_words",
    "letters", "symbol_kinds", "long_words",
]

#: By byte: 0 other, 1 capital, 2 small or beyond ASCII, 3 digit, 4 space, 5 line break, 6 comma or full stop, 7 symbol.
BYTE_KIND = np.array(
    [
        1 if 65 <= b <= 90 else 2 if 97 <= b <= 122 or b >= 128 else 3 if 48 <= b <= 57 else 4 if b in (9, 32)
        else 5 if b in (10, 13) else 6 if b in (44, 46) else 7 if 33 <= b <= 126 else 0
        for b in range(256)
    ]
)


def text_statistics(text: bytes | None) -> list[float]:
    """Counts as logarithms, shares as arcs of their roots, which brings both near a normal distribution."""
    text = text or b""
    words = text.split()
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    kinds = np.bincount(BYTE_KIND, weights=counts, minlength=8)
    size, n = max(1, len(text)), max(1, len(words))
    arc = lambda share: float(np.arcsin(np.sqrt(min(1.0, share))))
    return [
        float(np.log1p(len(words))),
        float(np.log1p((len(text) - kinds[4] - kinds[5]) / n)),
        arc(kinds[1] / max(1, kinds[1] + kinds[2])),
        arc(kinds[3] / size),
        arc(kinds[6] / size),
        arc(kinds[7] / size),
        float(np.log1p(100 * kinds[5] / n)),
        arc(len(set(words)) / n) / float(np.log(n + 2)) ** 0.5,
        arc(sum(map(eq, words, words[1:])) / n),
        arc((kinds[1] + kinds[2]) / size),
        float(np.log1p(np.count_nonzero(counts[BYTE_KIND == 7]))),
        arc(sum(len(w) > 20 for w in words) / n),
    ]


def measure(docs: DataFrame) -> DataFrame:
    """`doc_id` and `features` of every row's whole `text`; null counts as empty."""

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "features": [text_statistics(t) for t in batch["text"]]})

    text = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return text.mapInPandas(scan, "doc_id bigint, features array<double>")


class Discriminant:
    """Log densities of two normal distributions, by the Cholesky factors of their covariances."""

    def __init__(self, classes: dict[int, tuple[int, np.ndarray, np.ndarray]], shrinkage: float = 0.1, floor: float = 1e-4):
        total = sum(n for n, _, _ in classes.values())
        self.classes = {}
        for label, (n, mean, covariance) in classes.items():
            kept = shrinkage + (1 - shrinkage) / (1 + len(mean) / n)  # few rows: rely on the diagonal more
            spread = np.diag(np.diag(covariance) + floor)
            factor = np.linalg.cholesky((1 - shrinkage) * kept * covariance + (1 - (1 - shrinkage) * kept) * spread + floor * np.eye(len(mean)))
            self.classes[label] = (np.log(n / total) - np.log(np.diag(factor)).sum(), mean, np.linalg.inv(factor))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance of label 1; its share among the labels if only one was seen, 0.5 if none was."""
        if len(self.classes) < 2:
            return np.full(len(features), float(next(iter(self.classes), 0.5)))
        density = {k: base - 0.5 * (((features - mean) @ root.T) ** 2).sum(axis=1) for k, (base, mean, root) in self.classes.items()}
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def learn_quality(measured: DataFrame, marks: DataFrame) -> Discriminant:
    """Mean and covariance of the features for each `quality`, over all labelled rows that aren't held out."""
    labelled = marks.select("doc_id", "quality").where(F.col("quality").isin(0, 1) & (split_of(F.col("doc_id"), 4) != 2))
    at, k = (lambda i: F.col("features")[i]), len(FEATURES)
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    moments = measured.join(labelled, "doc_id").groupBy("quality").agg(
        F.count("*").alias("n"),
        F.array(*[F.avg(at(i)) for i in range(k)]).alias("mean"),
        F.array(*[F.covar_pop(at(i), at(j)) for i, j in pairs]).alias("covariance"),
    )
    classes = {}
    for r in moments.collect():
        covariance = np.zeros((k, k))
        for (i, j), value in zip(pairs, r["covariance"], strict=True):
            covariance[i, j] = covariance[j, i] = value
        classes[r["quality"]] = (r["n"], np.array(r["mean"]), covariance)
    return Discriminant(classes)


def score_quality(measured: DataFrame, model: Discriminant) -> DataFrame:
    """`doc_id` and `score`, from 0 to 1, of every measured row."""

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = np.array(batch["features"].tolist(), float).reshape(len(batch), len(FEATURES))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(features)})

    return measured.select("doc_id", "features").mapInPandas(scan, "doc_id bigint, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document of good quality? Learned from three quarters of the labelled ones."""
    measured = stored(measure(documents(spark, data_dir)))
    scored = score_quality(measured, learn_quality(measured, labels(spark, data_dir)))
    return scored.select(
        "doc_id", (split_of(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
