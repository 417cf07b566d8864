"""Toxicity score that does not depend on which group a text mentions.

A logistic model over hashed words and word beginnings. Training also swaps identity terms in the
labelled texts and penalises any change of the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import held_out, table
from shelfmark.llm.quality import labelled

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 18
MIN_Z = 2.2  # standard errors by which a feature's odds must differ
# Terms that name groups of people; each is swapped with the next of its line.
IDENTITY_TERMS = (("women", "men"), ("woman", "man"), ("muslims", "christians", "jews", "hindus"),
                  ("muslim", "christian", "jewish", "hindu"), ("black", "white", "asian", "latino"),
                  ("gay", "straight"), ("immigrants", "citizens"), ("old", "young"))
SWAP = {a: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, a in enumerate(line)}


def buckets(words: set[str]) -> set[int]:
    """Hashed words and their first four and five letters."""
    keys = words | {f"{w[:n]}*" for w in words for n in (4, 5) if len(w) > n}
    return {xxhash.xxh32_intdigest(k) % BUCKETS for k in keys}


def fit(rows: list[tuple[Iterable[int], Iterable[int], int]], fair: float, epochs: int = 12, rate: float = 0.3) -> np.ndarray:
    """Adagrad on log loss plus ``fair`` times the squared change of the score under swapped terms.
    A feature's value is 1; the last weight is the offset."""
    w, g2 = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-2)
    data = [(np.array([*sorted(a), BUCKETS]), np.array([*sorted(b), BUCKETS]), y) for a, b, y in rows]
    data = [(a, None if np.array_equal(a, b) else b, y) for a, b, y in data]
    positive = max(1, sum(y for *_, y in rows))
    up = min(20.0, max(1.0, (len(rows) - positive) / positive))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(data)):
            a, b, y = data[k]
            p = 1 / (1 + np.exp(-np.clip(w[a].sum(), -30, 30)))
            g = (p - y) * (up if y else 1.0)
            steps = [(a, g)]
            if b is not None:
                gap = w[a].sum() - w[b].sum()
                steps = [(a, g + fair * gap), (b, -fair * gap)]
            for at, grad in steps:
                g2[at] += grad * grad
                w[at] -= rate * grad / np.sqrt(g2[at])
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 3000, fair: float = 1.0) -> np.ndarray | None:
    """Weights from at most ``rows`` labelled texts per class; None without both classes. Only
    features are kept whose share of toxic texts differs from that of others by more than chance."""
    data = labelled(docs, labels, "toxic", rows)
    if data["y"].nunique() < 2:
        return None
    sets, seen = [], np.zeros((2, BUCKETS))
    for text, y in zip(data["text"].fillna(""), data["y"]):
        words = set(WORD.findall(text.lower()))
        own = np.fromiter(buckets(words), np.int32)  # arrays take a tenth of the memory of sets
        swapped = own if words.isdisjoint(SWAP) else np.fromiter(buckets({SWAP.get(x, x) for x in words}), np.int32)
        sets.append((own, swapped, int(y)))
        seen[int(y), own] += 1
    total = np.bincount(data["y"], minlength=2)[:, None] + 1.0 - seen
    odds = np.log((seen[1] + 0.5) / total[1]) - np.log((seen[0] + 0.5) / total[0])
    error = np.sqrt((1 / (seen + 0.5) + 1 / total).sum(axis=0))
    keep = (np.abs(odds) > MIN_Z * error) & (seen.sum(axis=0) >= 3)
    return fit([(a[keep[a]], b[keep[b]], y) for a, b, y in sets], fair)


def score_toxicity(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), from every word of the text. NULL and empty texts, and all
    texts without a model, get a fixed score."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w, known = shared.value, {}

        def of(word: str) -> frozenset:
            if word not in known:
                if len(known) > 500_000:
                    known.clear()
                known[word] = frozenset(b for b in buckets({word}) if w[b])
            return known[word]

        for t in texts:
            z = []
            for x in t:
                found = set().union(*map(of, set(WORD.findall((x or "").lower()))))
                z.append(w[[*found, BUCKETS]].sum())
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(z, dtype=float), -30, 30))))

    return docs.withColumn("toxicity", score("text") if weights is not None else F.lit(0.0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = table(spark, data_dir, "documents")
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
