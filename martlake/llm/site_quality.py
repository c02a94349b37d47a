"""Quality classifier: document evidence shrunk towards its site by hierarchical empirical Bayes.

A logistic regression on document statistics gives each document its own
evidence: log-odds of good quality, less those of the training labels. Sites
add what their other documents show. The share of good documents is estimated for
the whole corpus, for each host and for each path of a host. Each level is a Beta
posterior whose prior mean is the level above: a host with few documents stays near the
corpus, a path with few near its host. How strongly is measured from the data: the
less the hosts (or paths) differ, the more their parents count. A document's probability joins its
own evidence with its path's share.

Sites are summed with partial aggregation, so a host with a third of all documents
shuffles a few rows. Only the regression sees a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.llm.boosted_rules import SAMPLE_ROWS, labelled_sample
from martlake.llm.statistics import FEATURES, document_statistics
from martlake.llm.texts import add_columns, encoded, free_name, stored


@dataclass(frozen=True)
class Evidence:
    """Logistic regression on standardised statistics and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        return np.hstack([np.ones((len(x), 1)), z, z * z])

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """What a document's statistics add to the log-odds of its site, within -8 to 8."""
        return np.clip(self.inputs(x) @ self.weights - self.prior, -8, 8)


def fit_evidence(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> Evidence:
    """Newton's method with a ridge penalty; labels of one class only give no evidence."""
    width = x.shape[1]
    blank = Evidence(np.zeros(width), np.ones(width), np.zeros(2 * width + 1), 0.0)
    if not len(y) or y.min() == y.max():
        return blank
    prior = float(np.log(y.mean() / (1 - y.mean())))
    model = Evidence(x.mean(axis=0), x.std(axis=0) + 1e-6, blank.weights, prior)
    z, w = model.inputs(x), np.zeros(2 * width + 1)
    ridge = np.full(len(w), penalty)
    ridge[0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z.T * (p * (1 - p))) @ z + np.diag(ridge), z.T @ (y - p) - ridge * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return Evidence(model.mean, model.scale, w, prior)


def fit_document_evidence(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Evidence:
    """The regression on a sample of at most ``rows`` labelled documents."""
    fields = [T.StructField("features", T.ArrayType(T.DoubleType()))]
    sample = add_columns(
        labelled_sample(documents, labels, rows), "text", fields,
        lambda texts: [list(document_statistics(encoded(texts))[1])],
    ).select("good", "features").toPandas()
    table = np.array([[g, *f] for g, f in zip(sample.good, sample.features)]).reshape(-1, 1 + len(FEATURES))
    table = table[np.lexsort(table.T[::-1])]
    return fit_evidence(table[:, 1:], table[:, 0])


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, parent: Column, least: float = 2.0, most: float = 1000.0) -> float:
    """Documents that a parent's share counts for, from how much its groups differ beyond chance."""
    share = F.col("good") / F.col("n")
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * (share - parent) ** 2).alias("between"),
        F.sum(parent * (1 - parent)).alias("chance"),
        F.sum((F.col("n") - 1) * parent * (1 - parent)).alias("room")).first()
    if row["between"] is None or not row["room"]:
        return most
    spread = (row["between"] - row["chance"]) / row["room"]  # 1 / (strength + 1) of a Beta prior
    return most if spread <= 1 / (most + 1) else max(least, 1 / spread - 1)


def _good(evidence: Column, prior: float) -> Column:
    """Probability of good quality by a document's own evidence."""
    return 1 / (1 + F.exp(-(evidence + prior)))


def _posterior(good: Column, n: Column, parent: Column, strength: float) -> Column:
    return (good + strength * parent) / (n + strength)


@dataclass(frozen=True)
class Sites:
    """What all documents show about their sites.

    ``paths`` has a row per path: host, path, good and n of the path, host_good and host_n of its host. ``good`` is a sum of
    probabilities and ``n`` a number of documents. The strengths say for how many documents the level above counts.
    """

    paths: DataFrame
    good: float
    n: int
    prior: float
    host_strength: float
    path_strength: float

    def share(self, totals: Column, own: Column) -> Column:
        """Share of good documents at a site, without a document that itself adds ``own``.

        ``totals`` is a struct of the site's row. The corpus starts from the labels' share, which counts for one document.
        """
        corpus = _posterior(self.good - own, F.lit(self.n - 1), F.lit(1 / (1 + np.exp(-self.prior))), 1.0)
        host = _posterior(totals["host_good"] - own, totals["host_n"] - 1, corpus, self.host_strength)
        return _posterior(totals["good"] - own, totals["n"] - 1, host, self.path_strength)


def sum_sites(evidence: DataFrame, prior: float) -> Sites:
    """Sum up documents (host, path, evidence) by site."""
    paths = stored(evidence.groupBy("host", "path").agg(
        F.sum(_good(F.col("evidence"), prior)).alias("good"), F.count("*").alias("n")))
    total = paths.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    good, n = total["good"] or 0.0, total["n"] or 0
    overall = F.lit(good / max(n, 1))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    host_strength = _strength(hosts, overall)
    hosts = hosts.select(F.col("host").alias("_host"), F.col("good").alias("host_good"), F.col("n").alias("host_n"))
    paths = stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host"))
    path_strength = _strength(paths, _posterior(F.col("host_good"), F.col("host_n"), overall, host_strength))
    return Sites(paths, good, n, prior, host_strength, path_strength)


def _with_evidence(documents: DataFrame, model: Evidence, name: str) -> DataFrame:
    return add_columns(documents, "text", [T.StructField(name, T.DoubleType())],
                       lambda texts: [model.log_odds(document_statistics(encoded(texts))[1])])


def with_probability(
    judged: DataFrame, sites: Sites, host: Column, path: Column, evidence: Column, share: str, probability: str
) -> DataFrame:
    """``judged`` with the share of good ones among its site's other documents, and both kinds of evidence joined."""
    h, p, t = (free_name(judged, f"site_{c}") for c in ("host", "path", "totals"))
    totals = sites.paths.select(
        F.col("host").alias(h), F.col("path").alias(p), F.struct("good", "n", "host_good", "host_n").alias(t))
    joined = judged.join(totals, host.eqNullSafe(F.col(h)) & path.eqNullSafe(F.col(p)), "left")
    return joined.withColumn(share, sites.share(F.col(t), _good(evidence, sites.prior))).drop(h, p, t).withColumn(
        probability, 1 / (1 + F.exp(-(evidence + _logit(F.col(share))))))


def classify_documents(
    documents: DataFrame, model: Evidence, host: Column, path: Column, threshold: float = 0.5
) -> DataFrame:
    """doc_id, host, path, evidence, site_share, probability and kept of every document.

    ``host`` and ``path`` are expressions over ``documents``; NULL is a site like any
    other. A NULL or empty text has the evidence of a text without words. Repeated rows are
    judged alike and each count for their site. Other columns are ignored.
    """
    needed = documents.select("doc_id", "text", host.alias("host"), path.alias("path"))
    found = stored(_with_evidence(needed, model, "evidence").drop("text"))
    judged = with_probability(found, sum_sites(found, model.prior), F.col("host"), F.col("path"),
                              F.col("evidence"), "site_share", "probability")
    return judged.withColumn("kept", F.col("probability") >= threshold)


def keep_good_documents(
    documents: DataFrame, model: Evidence, host: Column, path: Column, threshold: float = 0.5
) -> DataFrame:
    """The rows of ``documents`` that :func:`classify_documents` keeps, columns as they came.

    The evidence is computed twice, once to sum up the sites and once to filter, which costs less than a stored
    copy of all texts.
    """
    needed = documents.select("text", host.alias("host"), path.alias("path"))
    sites = sum_sites(_with_evidence(needed, model, "evidence"), model.prior)
    evidence, share, probability = (free_name(documents, n) for n in ("evidence", "site_share", "probability"))
    judged = with_probability(_with_evidence(documents, model, evidence), sites, host, path,
                              F.col(evidence), share, probability)
    return judged.where(F.col(probability) >= threshold).select(*documents.columns)
