"""Quality rules: gradient-boosted trees over document statistics.

Trees are grown on histograms of the statistics with a logistic loss. On
chosen statistics the score may only fall as the value rises: more symbols,
repeated lines or repeated words never make a document look better. A split
that breaks this is not taken, and both sides of a taken one keep the bound
between them for all splits below. The grown trees are laid out in flat
arrays (feature, threshold, children, value), so scoring walks a whole batch of
documents down all trees with a few numpy operations per level.

Fitting uses a bounded, reproducible sample of labelled documents. Statistics
and scores cover every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.llm.statistics import COUNTS, FEATURES, document_statistics
from martlake.llm.texts import add_columns, encoded

FALLING = ("symbols_per_word", "duplicate_line_share", "repeated_word_share")
SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class FlatTrees:
    """All nodes of all trees in flat arrays; a leaf is its own child."""

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of good quality, one per row of ``x``."""
        out = np.full(len(x), self.base)
        if not len(self.roots) or not len(x):
            return out
        at = np.broadcast_to(self.roots, (len(x), len(self.roots))).copy()
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            low = x[rows, self.feature[at]] <= self.threshold[at]
            at = np.where(low, self.left[at], self.right[at])
        return out + self.value[at].sum(axis=1)


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    falling: tuple[int, ...] = (),
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    smoothing: float = 1.0,
) -> FlatTrees:
    """Boost ``trees`` trees on 0/1 labels; the score never rises with a ``falling`` feature.

    Without rows of both classes the result is a constant score.
    """
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots: list[int] = []
    if len(y) and 0 < y.sum() < len(y):
        cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
        binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
        score = np.full(len(y), base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            grad, hess = y - p, np.maximum(p * (1 - p), 1e-6)
            roots.append(_grow(nodes, np.arange(len(y)), binned, cuts, grad, hess, falling, depth,
                               -np.inf, np.inf, rate, smoothing, score))
    table = np.array(nodes, float).reshape(-1, 5)
    return FlatTrees(base, depth, np.array(roots, np.int64), table[:, 0].astype(np.int64), table[:, 1],
                     table[:, 2].astype(np.int64), table[:, 3].astype(np.int64), table[:, 4])


def _grow(nodes, rows, binned, cuts, grad, hess, falling, depth, low, high, rate, smoothing, score) -> int:
    """Add the subtree over ``rows`` to ``nodes``, update their scores, and return its index."""

    def weight(g, h):
        return np.clip(g / (h + smoothing), low, high)

    def gain(g, h):
        w = weight(g, h)
        return g * w - 0.5 * (h + smoothing) * w * w

    g, h = grad[rows].sum(), hess[rows].sum()
    at = len(nodes)
    nodes.append([0, np.inf, at, at, rate * float(weight(g, h))])
    best = (1e-6 + gain(g, h), None, None)
    for f, cut in enumerate(cuts) if depth else ():
        if not len(cut):
            continue
        where = binned[rows, f]
        gl = np.cumsum(np.bincount(where, grad[rows], len(cut) + 1))[:-1]
        hl = np.cumsum(np.bincount(where, hess[rows], len(cut) + 1))[:-1]
        total = gain(gl, hl) + gain(g - gl, h - hl)
        allowed = (hl > 1) & (h - hl > 1)
        if f in falling:
            allowed &= weight(gl, hl) >= weight(g - gl, h - hl)
        total = np.where(allowed, total, -np.inf)
        k = int(total.argmax())
        if total[k] > best[0]:
            best = (total[k], f, k)
    _, f, k = best
    if f is None:
        score[rows] += nodes[at][4]
        return at
    below = binned[rows, f] <= k
    sides = rows[below], rows[~below]
    bounds = [(low, high), (low, high)]
    if f in falling:
        middle = sum(float(weight(grad[s].sum(), hess[s].sum())) for s in sides) / 2
        bounds = [(middle, high), (low, middle)]
    nodes[at] = [f, cuts[f][k], 0, 0, 0.0]
    for side, (s, (lo, hi)) in enumerate(zip(sides, bounds)):
        nodes[at][2 + side] = _grow(nodes, s, binned, cuts, grad, hess, falling, depth - 1,
                                    lo, hi, rate, smoothing, score)
    return at


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(text, good) of at most ``rows`` labelled documents, chosen by a hash of their id.

    Labels without an id or a quality are left out; an id labelled twice
    counts as good only if both labels say so.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "good")


def fit_quality_trees(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> FlatTrees:
    """Trees fitted on the statistics of a sample of at most ``rows`` labelled documents."""
    fields = [T.StructField("features", T.ArrayType(T.DoubleType()))]
    sample = add_columns(
        labelled_sample(documents, labels, rows), "text", fields,
        lambda texts: [list(document_statistics(encoded(texts))[1])],
    ).select("good", "features").toPandas()
    # equal rows in equal order, whatever order the executors answered in
    table = np.array([[g, *f] for g, f in zip(sample.good, sample.features)]).reshape(-1, 1 + len(FEATURES))
    table = table[np.lexsort(table.T[::-1])]
    return fit_trees(table[:, 1:], table[:, 0], tuple(FEATURES.index(f) for f in FALLING))


def apply_quality_rules(
    documents: DataFrame,
    model: FlatTrees,
    threshold: float = 0.5,
    min_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """Score every document and say which to keep.

    Returns doc_id, the counts of ``statistics.COUNTS``, ``base_failed`` (too
    few words, or too many of them repeated), ``kept`` (base rules passed and quality at
    ``threshold`` or more) and ``quality`` (probability of good quality). A NULL or empty text has no words and fails. Repeated rows are
    scored alike, and other columns of ``documents`` are ignored.
    """
    fields = [T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField("quality", T.DoubleType())]

    def compute(texts: pa.Array) -> list:
        counts, features = document_statistics(encoded(texts))
        return [*counts.T, 1 / (1 + np.exp(-model.score(features)))]

    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return (
        add_columns(documents.select("doc_id", "text"), "text", fields, compute)
        .drop("text")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
        .select("doc_id", *COUNTS, "base_failed", "kept", "quality")
    )
