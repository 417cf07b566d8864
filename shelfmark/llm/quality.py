"""Quality score from compression: does a text compress better with good or with bad examples?

Two zstandard dictionaries are trained, on good and on bad labelled texts. Each text is compressed
in blocks with both. The difference of the sizes, divided by their sum, goes through a logistic
curve fitted on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import held_out, table

BLOCK, DICT_BYTES = 2048, 65536


def features(text: str | None, good, bad) -> tuple[float, float, float]:
    """Normalised size difference, compressed share of the text, and 1."""
    raw = (text or "").encode("utf-8", "replace")
    a = b = 0
    for i in range(0, len(raw), BLOCK):
        a += len(good.compress(raw[i:i + BLOCK]))
        b += len(bad.compress(raw[i:i + BLOCK]))
    return ((b - a) / (a + b), min(a, b) / len(raw), 1.0) if raw else (0.0, 0.0, 1.0)


def compressors(dicts: tuple[bytes, bytes]):
    return [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d),
                                     write_content_size=False, write_dict_id=False) for d in dicts]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Newton's method for logistic regression with classes of equal weight."""
    w, share = np.zeros(x.shape[1]), np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * 1e-2 * np.eye(len(w))
        w -= np.linalg.solve(h, x.T @ (share * (p - y)) + ridge * 1e-2 * w)
    return w


def labelled(docs: DataFrame, labels: DataFrame, column: str, rows: int) -> pd.DataFrame:
    """At most ``rows`` labelled texts per class, chosen by a hash, outside the held-out third."""
    own = labels.select("doc_id", F.col(column).alias("y")).where(~held_out(F.col("doc_id"))).distinct()
    pick = [own.where(F.col("y") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for k in (0, 1)]
    chosen = F.broadcast(pick[0].unionByName(pick[1]))  # at most 2 * rows ids, so no text is shuffled
    found = docs.select("doc_id", "text").join(chosen, "doc_id")
    return found.orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).limit(2 * rows).select("text", "y").toPandas()


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = 2000) -> tuple | None:
    """(dictionaries, curve) from at most ``rows`` texts per class; None without both classes."""
    data = labelled(docs, labels, "quality", rows)
    data["text"] = data["text"].fillna("")
    parts = {}
    for k in (0, 1):
        own = data.loc[data["y"] == k, "text"].tolist()[::2]
        parts[k] = [r[i:i + BLOCK] for r in (t.encode() for t in own) for i in range(0, len(r), BLOCK)]
    if not parts[0] or not parts[1]:
        return None
    dicts = []
    for k in (1, 0):
        step = max(1, sum(map(len, parts[k])) // DICT_BYTES)
        dicts.append(b"".join(parts[k][::step])[-DICT_BYTES:] or b"\0" * 8)
        if len(parts[k]) > 50:
            dicts[-1] = zstandard.train_dictionary(DICT_BYTES, parts[k]).as_bytes()
    good, bad = compressors(tuple(dicts))
    rest = data.groupby("y").nth(slice(1, None, 2)) if len(data) > 40 else data
    x = np.array([features(t, good, bad) for t in rest["text"]])
    return tuple(dicts), fit_logistic(x, rest["y"].to_numpy())


def score_quality(docs: DataFrame, model: tuple | None) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1). NULL and empty texts, and all texts without a
    model, get a fixed score."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dicts, w = model
        good, bad = compressors(dicts)
        for t in texts:
            z = np.array([features(x, good, bad) for x in t]).reshape(-1, 3) @ w
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return docs.withColumn("quality_score", score("text") if model else F.lit(0.5))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = table(spark, data_dir, "documents")
    scored = score_quality(docs.select("doc_id", "text"), train_quality(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
