"""Nearest neighbours by inner product through multi-index hashing.

A learned rotation turns vectors into 64-bit codes. Codes are indexed by each of their eight bytes.
By the pigeonhole principle, a code within distance 8t+7 of the query's has a byte within t of the
query's byte. The search widens t until the 20th-best exact score shows that nearer codes are done.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.common import table

BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def learn_rotation(x: np.ndarray, steps: int = 30) -> np.ndarray:
    """A matrix from vectors to 64 bits: principal directions, turned so that signs lose least."""
    rng = np.random.default_rng(5)
    _, _, vt = np.linalg.svd(x, full_matrices=False)
    base = vt[:64].T
    if base.shape[1] < 64:  # few dimensions: further directions at random
        base = np.hstack([base, rng.normal(size=(x.shape[1], 64 - base.shape[1]))])
    v = x @ base
    turn = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    for _ in range(steps):
        u, _, wt = np.linalg.svd(np.where(v @ turn > 0, 1.0, -1.0).T @ v)
        turn = (u @ wt).T
    return base @ turn


def encode(x: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(x @ rotation > 0, axis=1)


def search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, rotation: np.ndarray,
           longest: float, k: int, margin: float) -> pd.DataFrame:
    """The k best of the rows (ids, x) for each query."""
    lift = np.sqrt(np.maximum(0, longest ** 2 - (x ** 2).sum(axis=1)))[:, None]  # equal lengths: angle orders products
    codes = encode(np.hstack([x, lift]), rotation)
    asked = encode(np.hstack([q, np.zeros((len(q), 1))]), rotation)
    lists = [np.split(np.argsort(codes[:, j], kind="stable"), np.cumsum(np.bincount(codes[:, j], minlength=256))[:-1])
             for j in range(8)]
    words, out = codes.view(np.uint64)[:, 0], []
    for qid, vec, code in zip(query_ids, q, asked):
        # Only codes that the index lists for a probed byte are compared with the query's.
        far, score = np.full(len(x), 255, np.uint8), np.full(len(x), -np.inf)

        def rate(within: float) -> None:
            new = np.flatnonzero((far <= within) & np.isneginf(score) & (ids != qid))
            score[new] = (x[new] * vec).sum(axis=1)

        radius = 7
        for t in range(9):
            hit = np.concatenate([lists[j][v] for j in range(8) for v in np.flatnonzero(BYTE_DISTANCE[code[j]] == t)])
            hit = hit[far[hit] == 255]
            far[hit] = np.bitwise_count(words[hit] ^ code.view(np.uint64)[0])
            rate(min(radius, 8 * t + 7))
            done = np.flatnonzero(score > -np.inf)
            if len(done) >= k:
                kth = -np.partition(-score[done], k - 1)[k - 1]
                angle = np.arccos(np.clip(kth / (np.linalg.norm(vec) * longest), -1, 1))
                radius = 64 * angle / np.pi + margin
                if radius <= 8 * t + 7:
                    rate(radius)
                    break
            else:
                radius = 8 * t + 15
        done = np.flatnonzero(score > -np.inf)
        top = done[np.lexsort((ids[done], -score[done]))[:k]]
        out.append(pd.DataFrame({"query_id": qid, "vec_id": ids[top], "score": score[top]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, train_rows: int = 10_000, shard_rows: int = 16_384,
            block_rows: int = 4096, margin: float = 5.0) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest rows of each query.

    Queries are the rows whose vec_id is divisible by ``every``. Vectors that are NULL, empty, all zero,
    or hold a NULL or non-finite number take no part, nor do those of another length than most; of
    lengths with equally many vectors, the greater counts. Rows are searched in shards, queries in blocks.
    The rotation is learned from at most ``train_rows`` vectors.
    """
    fine = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        "vec_id is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf')) "
        "and exists(v, x -> x <> 0)")
    most = fine.groupBy(F.size("v").alias("width")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).orderBy(
        F.desc("n"), F.desc("width")).first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if most is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, total, squared = most
    fine = fine.where(F.size("v") == width)
    longest = float(np.sqrt(squared))
    # Hashes choose the rows, so that only their vectors are sent, not the first of every task.
    hashed = fine.select("vec_id", "v", F.xxhash64("vec_id").alias("h"))
    last = hashed.select("h").orderBy("h").limit(train_rows).agg(F.max("h")).first()[0]
    sample = hashed.where(F.col("h") <= F.lit(last)).orderBy("h", "vec_id").limit(train_rows)
    x = np.array([r[0] for r in sample.select("v").collect()])
    rotation = learn_rotation(np.hstack([x, np.sqrt(np.maximum(0, squared - (x ** 2).sum(axis=1)))[:, None]]))
    shards, blocks = -(-total // shard_rows), -(-total // every // block_rows) or 1
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    rows = fine.select("vec_id", "v", spread(shards).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = fine.where(F.col("vec_id") % every == 0).select(
        "vec_id", "v", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), spread(blocks).alias("block"))

    def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        wide = lambda d: np.stack(d["v"].to_numpy()) if len(d) else np.empty((0, width))
        return search(a["vec_id"].to_numpy(), wide(a), b["vec_id"].to_numpy(), wide(b), rotation, longest, k, margin)

    found = rows.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        run, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(table(spark, data_dir, "embeddings"))
