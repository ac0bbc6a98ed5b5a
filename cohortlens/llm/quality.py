"""Score texts for quality from trusted examples and unlabelled text.

Good documents are known, bad ones aren't trusted to be complete, so the classifier learns
from positive and unlabelled documents.  It minimises the non-negative unbiased risk: what
the unlabelled texts say about negatives, less the part that the class prior assigns to
positives, never counted below zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import map_text, read_table
from cohortlens.llm.labels import bounded_sample, fold

FOLDS, HELD_OUT = 3, 1
SAMPLE = 20_000  # trusted documents, and as many unlabelled ones
HIDDEN, STEPS, RATE, DECAY = 16, 600, 0.02, 1e-4
WINDOW = 512  # bytes

# Kinds of bytes whose shares are compared, in this order; all others are the last kind.
BYTE_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:'\"()-",
              b"|", b"#$%&*@^~<>{}[]=+/\\_`", b" \t", b"\r\n")
KIND_OF_BYTE = np.full(256, len(BYTE_KINDS))
for _kind, _bytes in enumerate(BYTE_KINDS):
    KIND_OF_BYTE[list(_bytes)] = _kind


def features(text: str) -> list[float]:
    """Shares of kinds of characters, overall and in the most extreme window, and repetition."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    kinds = len(BYTE_KINDS) + 1
    windows = max(1, len(data) // WINDOW)
    window = np.minimum(np.arange(len(data)) // WINDOW, windows - 1)
    counts = np.bincount(window * kinds + KIND_OF_BYTE[data], minlength=windows * kinds).reshape(windows, kinds)
    sizes = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    words = text.split()
    lines = text.split("\n")
    n = max(len(words), 1)
    return [*(counts.sum(axis=0) / max(len(data), 1)), *(counts / sizes).max(axis=0),
            float(np.log1p(len(words))), len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
            len(data) / n / 10, len(set(lines)) / len(lines)]


@dataclass
class QualityModel:
    """A small network over standardised features; without layers it returns the prior."""

    prior: float
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    layers: tuple = ()

    def score(self, rows: np.ndarray) -> np.ndarray:
        if not self.layers:
            return np.full(len(rows), self.prior)
        inner, bias, outer, offset = self.layers
        hidden = np.tanh(np.clip((rows - self.centre) / self.spread, -8, 8) @ inner + bias)
        return 1 / (1 + np.exp(-np.clip(hidden @ outer + offset, -30, 30)))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk with gradient steps over both sets."""
    if not len(trusted) or not len(unlabelled) or not 0 < prior < 1:
        return QualityModel(prior)
    centre, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    rows = np.clip((np.concatenate([trusted, unlabelled]) - centre) / spread, -8, 8)
    positive = np.arange(len(rows)) < len(trusted)
    random = np.random.default_rng(7)
    weights = [random.normal(0, rows.shape[1] ** -0.5, (rows.shape[1], HIDDEN)), np.zeros(HIDDEN),
               random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        hidden = np.tanh(rows @ weights[0] + weights[1])
        output = hidden @ weights[2] + weights[3]
        good = 1 / (1 + np.exp(-output))
        as_negative = np.logaddexp(0, output)
        rest = as_negative[~positive].mean() - prior * as_negative[positive].mean()
        # Slopes of the loss of each row taken as positive (good - 1) and as negative (good).
        slope = np.where(positive, prior * (good - 1) / len(trusted), 0)
        if rest > 0:  # else the estimate counts as zero, which has no slope
            slope += np.where(positive, -prior * good / len(trusted), good / len(unlabelled))
        back = slope[:, None] * weights[2] * (1 - hidden ** 2)
        slopes = [rows.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]
        for k, w in enumerate(weights):
            g = slopes[k] + DECAY * w
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            w -= RATE * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(prior, centre, spread, tuple(weights))


def fit_on_labels(docs: DataFrame, labels: DataFrame, bound: int = SAMPLE) -> QualityModel:
    """Fit on about ``bound`` trusted and as many unlabelled documents, all outside the held-out fold.

    Trusted documents have the label 1.  The unlabelled ones are drawn from all documents,
    whatever their label says.  The class prior is the share of ones among the labels.
    """
    labels = labels.where(fold("doc_id", FOLDS) != HELD_OUT).where("quality IS NOT NULL").select("doc_id", "quality")
    prior = labels.agg(F.avg("quality")).first()[0]
    if prior is None:
        return QualityModel(0.5)
    trusted = bounded_sample(labels.where("quality = 1").select("doc_id"), "doc_id", bound)
    web = bounded_sample(docs.where(fold("doc_id", FOLDS) != HELD_OUT).select("doc_id"), "doc_id", bound)
    chosen = trusted.withColumn("trusted", F.lit(True)).union(web.withColumn("trusted", F.lit(False)))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "trusted", map_text(F.col("text"), "row array<double>", lambda: lambda t: (features(t),))["row"].alias("row")).toPandas()
    sets = [np.array(rows.row[rows.trusted == kind].tolist()) for kind in (True, False)]
    return fit(*sets, prior)


def with_quality(docs: DataFrame, model: QualityModel, name: str = "quality", text: str = "text") -> DataFrame:
    """All rows and columns, and the score (0 to 1, higher is better) of every whole text.

    Null and empty texts are scored like any other, from what little they show.
    """
    def of(value: str) -> tuple:
        return (float(model.score(np.array([features(value)]))[0]),)

    return docs.withColumn(name, map_text(F.col(text), "score double", lambda: of)["score"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_quality(docs, fit_on_labels(docs, read_table(spark, data_dir, "labels")), "score")
    return scored.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
