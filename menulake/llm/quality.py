"""Score documents for quality by positive-unlabelled learning.

Only trusted good documents are needed as labels.  A first classifier tells trusted
positives from unlabelled web text; the least ratio of unlabelled to positive documents
above any of its scores estimates the share of good text in the web (the class prior).
A second one minimises the non-negative unbiased risk (Kiryo et al., 2017),

    prior * risk(positives as good) + max(0, risk(unlabelled as bad) - prior * risk(positives as bad)),

so that its score ranks documents by how likely they are good.  The scores are then shifted so
that the decision threshold keeps 99 of 100 trusted positives: a filter should spare good text.

A document is described by shares of character classes and by how much its words and lines
repeat, each cut at quantiles, which lets a linear model follow any shape of each feature.
The model is fitted on a bounded sample (``sample_rows`` positives and twice as many
unlabelled documents, chosen by a hash of the id) and scores every document where it is read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.operators.shipping import ship_with_tasks
from menulake.sources.tables import read_table

ship_with_tasks(__name__)

CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".", ",;:", "!?", "|",
           "#$%&*+=@^_~<>/\\", "'\"()[]{}-")
N_FEATURES = len(CLASSES) + 10


def text_features(text: str) -> list[float]:
    """Shares of character classes, word lengths, and the repetition of words and lines."""
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(1, int(counts.sum()))
    shares = [float(counts[list(c.encode())].sum()) / size for c in CLASSES]
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    seen = Counter(words)
    odd = sum(k for w, k in seen.items() if not w[-1].isalnum() and w[-1] not in ".,;:!?)\"'")
    upper = sum(k for w, k in seen.items() if len(w) > 1 and w.isupper())
    return [*shares, float(counts[128:].sum()) / size, len(seen) / n, max(seen.values(), default=0) / n,
            len(seen) / n ** 0.8, float(sum(map(len, words))) / n, odd / n, upper / n,
            len(set(lines)) / len(lines), float(np.log1p(n)), n / len(lines)]


class PuClassifier:
    """A linear model over features cut at quantiles, with the non-negative unbiased risk.

    ``keep`` of the positives score at least ``threshold``.  Small samples get fewer cuts and a stronger penalty.
    """

    def __init__(self, positives: np.ndarray, unlabelled: np.ndarray, threshold: float = 0.7, keep: float = 0.99):
        bins = int(np.clip(len(positives) // 60, 4, 12))
        self.penalty = 1e-4 + 0.1 / len(positives)
        cuts = np.quantile(np.concatenate([positives, unlabelled]), np.linspace(0, 1, bins + 1)[1:-1], axis=0)
        self.cuts = [np.unique(c) for c in cuts.T]
        self.starts = np.cumsum([0, *(len(c) + 1 for c in self.cuts)])
        self.weights = np.zeros(self.starts[-1] + 1)
        p, u = self._places(positives), self._places(unlabelled)
        self._fit(p, u, None)
        self.prior = self._class_prior(self._margin(p), self._margin(u))
        self._fit(p, u, self.prior)
        self.weights[-1] += np.log(threshold / (1 - threshold)) - np.quantile(self._margin(p), 1 - keep)

    def _places(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, i], side="right") + s
                         for i, (c, s) in enumerate(zip(self.cuts, self.starts, strict=False))], axis=1)

    def _margin(self, places: np.ndarray) -> np.ndarray:
        return self.weights[places].sum(1) + self.weights[-1]

    def _fit(self, p: np.ndarray, u: np.ndarray, prior: float | None, steps: int = 400, rate: float = 0.05) -> None:
        """Full-batch Adam on the logistic loss; without a prior, unlabelled rows count as bad."""
        self.weights[:] = 0
        first, second = np.zeros_like(self.weights), np.zeros_like(self.weights)

        def gradient(places: np.ndarray, slope: np.ndarray) -> np.ndarray:
            g = np.bincount(places.ravel(), np.repeat(slope, places.shape[1]), len(self.weights))
            g[-1] = slope.sum()
            return g / len(places)

        for step in range(1, steps + 1):
            mp, mu = self._margin(p), self._margin(u)
            good, bad, unknown = -1 / (1 + np.exp(mp)), 1 / (1 + np.exp(-mp)), 1 / (1 + np.exp(-mu))
            if prior is None:
                g = gradient(p, good) + gradient(u, unknown)
            else:
                rest = np.logaddexp(0, mu).mean() - prior * np.logaddexp(0, mp).mean()
                part = gradient(u, unknown) - prior * gradient(p, bad)
                g = prior * gradient(p, good) + part if rest >= 0 else -part
            g = g + self.penalty * self.weights
            first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
            self.weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)

    @staticmethod
    def _class_prior(p: np.ndarray, u: np.ndarray) -> float:
        """The least share of unlabelled to positive rows above a score, over scores that a tenth of positives reach."""
        at = np.quantile(p, np.linspace(0.0, 0.9, 91))
        ratio = [(u >= t).mean() / (p >= t).mean() for t in at]
        return float(np.clip(min(ratio), 0.05, 0.98))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that each row is good."""
        return 1 / (1 + np.exp(-np.clip(self._margin(self._places(features)), -30, 30)))


def _features_of(texts: pa.Array) -> np.ndarray:
    return np.array([text_features(t.as_py() or "") for t in texts]).reshape(-1, N_FEATURES)


def _sampled(docs: DataFrame, ids: DataFrame, rows: int) -> np.ndarray:
    """Features of at most ``rows`` documents, those whose ids hash lowest."""
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(_features_of(b.column(0))), pa.list_(pa.float64()))], names=["x"])

    texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    return np.array([r[0] for r in texts.mapInArrow(run, "x array<double>").collect()]).reshape(-1, N_FEATURES)


def train_quality(docs: DataFrame, trusted: DataFrame, learn_from: Column, sample_rows: int = 10_000) -> PuClassifier | None:
    """A classifier from ``trusted`` (doc_id of good documents) and the documents that satisfy ``learn_from``.

    None if there is no trusted or no unlabelled document.
    """
    good = _sampled(docs, trusted.where(learn_from), sample_rows)
    unlabelled = _sampled(docs, docs.where(learn_from), 2 * sample_rows)
    return PuClassifier(good, unlabelled) if len(good) and len(unlabelled) else None


def score_quality(docs: DataFrame, model: PuClassifier | None, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    A NULL text scores as an empty one.  Without a model every document scores 1, so that nothing
    is rejected for want of labels.  Columns of ``docs`` named score or predicted are replaced.
    """
    kept = [f for f in docs.schema.fields if f.name.lower() not in ("score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = model.score(_features_of(b.column("_text"))) if model else np.ones(b.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=[*b.schema.names[:-1], "score", "predicted"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    rows = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col("text").alias("_text"))
    return rows.mapInArrow(run, f"{fields}, score double, predicted int")


def drop_poor(docs: DataFrame, model: PuClassifier | None, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score below ``threshold``; all columns stay as they are."""
    if model is None:
        return docs
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(model.score(_features_of(b.column(at))) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def fold(folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, lake: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from training."""
    docs, labels = read_table(spark, lake, "documents"), read_table(spark, lake, "labels")
    model = train_quality(docs, labels.where("quality = 1"), fold(4) != 2)
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")
