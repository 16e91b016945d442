"""Quality classifier that weighs a document's text together with its site.

A logistic model over character and repetition features gives each text's
evidence: the log-likelihood ratio of good against bad. Sites add a prior: the
share of good texts on a host is shrunk toward the corpus-wide share, and the
share on a path of the host toward the host's, each by a strength that the
spread between sites implies (empirical Bayes). A site with few documents thus
follows its parent, a large one speaks for itself. The posterior adds both.

The model is fitted on at most ``max_labelled`` labelled documents, chosen by a
hash of their ids; site shares cover every document. Texts without words are
rejected; null hosts and paths are sites of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optiledger.llm.text import text_buffers, word_hashes
from optiledger.session import ship_package

MAX_LABELLED = 20_000
HOST, PATH = "source", "lang"

# Bytes whose shares of a text are features.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!?", b"|/\\<>{}[]=_", b"#$%&*@^~+", b"\n", b" \t",
            bytes(range(128, 256))]
_CLASS_MATRIX = np.zeros((256, len(_CLASSES)))
for _i, _bytes in enumerate(_CLASSES):
    _CLASS_MATRIX[list(_bytes), _i] = 1


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text; the first is its number of words."""
    raw, ends = text_buffers(texts)
    out = np.zeros((len(texts), 5 + len(_CLASSES)))
    for first, words, bounds in word_hashes(texts):
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), first):
            if a == b:
                continue
            own, data = words[a:b], raw[ends[i]:ends[i + 1]]
            shares = np.bincount(data, minlength=256) @ _CLASS_MATRIX / len(data)
            new = len(np.unique(own))
            out[i] = (b - a, np.log(b - a), np.mean(own[1:] == own[:-1]) if b - a > 1 else 0.0,
                      np.log(new) / np.log(b - a + 1), len(data) / (b - a) / 10, *np.sqrt(shares))
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights (the last is the intercept) of a ridge-penalised logistic model."""
    x = np.c_[x, np.ones(len(x))]
    penalty = np.r_[np.full(x.shape[1] - 1, ridge), 1e-3]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (y - p) - penalty * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def train_evidence(df: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "quality", max_labelled: int = MAX_LABELLED):
    """Fit the text model; a function from a text column to its evidence, and the share of good labels."""
    ship_package(df.sparkSession)
    chosen = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("_id"), F.col(label_column).cast("double").alias("_good")
    ).orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts)), pa.list_(pa.float64()))

    texts = df.select(F.col(id_column).alias("_doc"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    rows = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("_good", features("_text")).collect()
    x = np.array([r[1] for r in rows]).reshape(-1, 5 + len(_CLASSES))
    y = np.array([r[0] for r in rows])[x[:, 0] > 0]
    x = x[x[:, 0] > 0, 1:]
    share = (y.sum() + 1) / (len(y) + 2)
    centre, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    weights = fit_logistic((x - centre) / scale, y) if 0 < y.sum() < len(y) else np.zeros(x.shape[1] + 1)
    prior = np.log(share / (1 - share)) if weights.any() else 0.0

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        found = text_features(texts)
        ratio = (found[:, 1:] - centre) / scale @ weights[:-1] + weights[-1] - prior
        return pa.array(np.clip(ratio, -30, 30), mask=found[:, 0] == 0)

    return lambda text: evidence(F.coalesce(text, F.lit(""))), float(share)


def _strength(groups: DataFrame, parent: Column) -> DataFrame:
    """How many documents the parent's share is worth, from the spread between groups."""
    spread = F.sum(F.col("_n") * F.pow(F.col("_good") / F.col("_n") - parent, 2)) / F.sum("_n")
    noise = F.sum(parent * (1 - parent)) / F.sum("_n")
    within = F.sum(F.col("_n") * parent * (1 - parent)) / F.sum("_n")
    return groups.agg(F.least(F.greatest(within / F.greatest(spread - noise, F.lit(1e-6)) - 1, F.lit(1.0)),
                              F.lit(1e6)).alias("_strength"))


def site_priors(scored: DataFrame, host_column: str, path_column: str, share: float) -> DataFrame:
    """Prior share of good texts for each (``_host``, ``_path``) of rows that have ``_evidence``."""
    good = _sigmoid(F.col("_evidence") + F.lit(float(np.log(share / (1 - share)))))
    paths = scored.where(F.col("_evidence").isNotNull()).groupBy(
        F.col(host_column).alias("_host"), F.col(path_column).alias("_path")
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum(good).alias("_good"))
    hosts = paths.groupBy("_host").agg(F.sum("_n").alias("_n"), F.sum("_good").alias("_good"))
    corpus = hosts.agg((F.sum("_good") / F.sum("_n")).alias("_all"))
    hosts = hosts.crossJoin(corpus)
    hosts = hosts.crossJoin(_strength(hosts, F.col("_all"))).select(
        F.col("_host").alias("_of"),
        ((F.col("_strength") * F.col("_all") + F.col("_good")) / (F.col("_strength") + F.col("_n"))).alias("_parent"))
    paths = paths.join(hosts, F.col("_host").eqNullSafe(F.col("_of")))
    return paths.crossJoin(_strength(paths, F.col("_parent"))).select(
        "_host", "_path",
        ((F.col("_strength") * F.col("_parent") + F.col("_good")) / (F.col("_strength") + F.col("_n"))).alias("_prior"))


def score_quality(df: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  host_column: str = HOST, path_column: str = PATH, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Every row of ``df`` in the struct ``document``, with ``evidence``, ``site_prior``, ``quality`` and ``kept``."""
    evidence, share = train_evidence(df, labels, id_column, text_column, max_labelled=max_labelled)
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("document"),
                     F.col(host_column).alias("_h"), F.col(path_column).alias("_p"),
                     evidence(F.col(text_column)).alias("_evidence"))
    priors = site_priors(df.select(F.col(host_column).alias("_h"), F.col(path_column).alias("_p"),
                                   evidence(F.col(text_column)).alias("_evidence")), "_h", "_p", share)
    quality = F.coalesce(_sigmoid(F.col("_evidence") + _logit(F.col("_prior"))), F.lit(0.0))
    same = F.col("_h").eqNullSafe(F.col("_host")) & F.col("_p").eqNullSafe(F.col("_path"))
    return rows.join(priors, same, "left").select(
        "document", F.col("_evidence").alias("evidence"), F.col("_prior").alias("site_prior"),
        quality.alias("quality"), (quality >= 0.5).alias("kept"))


def keep_good(df: DataFrame, labels: DataFrame, **columns) -> DataFrame:
    """The rows of ``df`` that the classifier accepts."""
    return score_quality(df, labels, **columns).where("kept").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of a folder, learnt from its labels."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(documents, labels).select(
        "document.doc_id", "quality", "kept", "evidence", "site_prior")
