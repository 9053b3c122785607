"""Text quality by a regularised quadratic discriminant over document statistics.

Each class is a normal distribution of a few transformed statistics of the whole text.
Its covariance is shrunk towards that of all classes and towards its diagonal.
A score is the difference of the two log densities, which the cached Cholesky factors give.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored

STATISTICS = ("length", "words", "word_length", "distinct_words", "lines", "distinct_lines", "compression", "upper",
              "digits", "marks", "entropy", "longest_word")
KINDS = {"upper": range(65, 91), "digits": range(48, 58), "marks": [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]}
#: Shares of the pooled covariance and of the diagonal in each class's covariance.
POOLED, DIAGONAL = 0.3, 0.1
SECTION = 1 << 20


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one whole text, in the order of ``STATISTICS``."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), data.splitlines()
    n, size = max(1, len(words)), max(1, len(data))
    bytes_by_value = sum((np.bincount(np.frombuffer(data, np.uint8, min(SECTION, len(data) - at), at), minlength=256)
                          for at in range(0, len(data), SECTION)), np.zeros(256))
    packer = zlib.compressobj(1)
    packed = sum(len(packer.compress(data[at:at + SECTION])) for at in range(0, len(data), SECTION)) + len(packer.flush())
    share = bytes_by_value[bytes_by_value > 0] / size
    kinds = [np.log(bytes_by_value[list(KINDS[k])].sum() / size + 1e-3) for k in ("upper", "digits", "marks")]
    return [np.log(size), np.log(n), np.log(size / n), np.log(len(set(words)) / n + 1e-3), np.log(max(1, len(lines)) / n),
            np.log((len(set(lines)) + 1) / (len(lines) + 1)), np.log(packed / (size + 20)), *kinds,
            float(-(share * np.log(share)).sum()), np.log(max(map(len, words), default=1))]


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and constants of class 0 and class 1."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        log = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def fit(counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
    """The discriminant from each class's number of rows, sums and sums of products."""
    means = sums / counts[:, None]
    covariances = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = (covariances * counts[:, None, None]).sum(0) / counts.sum()
    factors, constants = [], []
    for covariance, n in zip(covariances, counts):
        mixed = (1 - POOLED) * covariance + POOLED * pooled
        mixed = (1 - DIAGONAL) * mixed + np.diag(DIAGONAL * np.diag(mixed) + 1e-4)
        root = np.linalg.cholesky(mixed)
        factors.append(np.linalg.inv(root))
        constants.append(np.log(n / counts.sum()) - np.log(np.diag(root)).sum())
    return Discriminant(means, np.array(factors), np.array(constants))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` for every row of ``docs``.

    Learns from all rows of ``docs`` for which ``learn_from`` holds and ``labels`` has one
    ``quality`` of 0 or 1; ids with contradicting labels are left out.  Scores depend on ``text``
    alone; null counts as empty.  Without rows of both classes, the score is the share of class 1, or 0.5.
    """
    @F.pandas_udf("array<double>")
    def measured(text: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in text])

    rows = stored(docs.select("doc_id", F.coalesce(~learn_from, F.lit(True)).alias("held_out"), measured("text").alias("x")))
    known = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most"))
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    learned = rows.where("not held_out").join(known.select("doc_id", "quality"), "doc_id")
    moments = learned.groupBy("quality").agg(
        F.count("*").alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(size)]).alias("sums"),
        F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]).alias("products")).orderBy("quality").collect()
    if len(moments) < 2:
        return rows.select("doc_id", "held_out", F.lit(float(moments[0]["quality"]) if moments else 0.5).alias("score")).withColumn(
            "predicted", (F.col("score") >= 0.5).cast("int"))
    products = np.zeros((2, size, size))
    for k, row in enumerate(moments):
        for (i, j), value in zip(pairs, row["products"]):
            products[k, i, j] = products[k, j, i] = value
    model = fit(np.array([float(r["n"]) for r in moments]), np.array([r["sums"] for r in moments]), products)

    @F.pandas_udf("double")
    def scored(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x)) if len(x) else [], dtype=float)

    return rows.select("doc_id", "held_out", scored("x").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
