"""Exact search for the highest inner products, block by block.

Rows with alike strongest components lie side by side, in ranges cut into small blocks. A component is a
term, once for its positive and once for its negative part. The maxima of a block's terms, summed with a
query's weights, bound every score in the block. A query takes the blocks by falling bound and stops when
the next bound is below its k-th best score.

The same bounds work on whole ranges: each query first searches its most promising range, then only those
ranges that can still hold a better row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.common import table
from shelfmark.session import materialize

FOUND = "query_id bigint, vec_id bigint, score bigint"


def exact_type(size: int, width: int) -> type:
    """The fastest number type that sums ``width`` products of whole numbers up to ``size`` exactly."""
    most = width * size * size
    return np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64


def maxima(x: np.ndarray) -> np.ndarray:
    """Greatest positive and greatest negative part of each component over the rows of the last but one axis."""
    return np.concatenate([np.maximum(x.max(axis=-2), 0), np.maximum(-x.min(axis=-2), 0)], axis=-1)


def weights(q: np.ndarray) -> np.ndarray:
    """A query's weights for the terms of ``maxima``."""
    return np.concatenate([np.maximum(q, 0), np.maximum(-q, 0)], axis=-1)


def top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(ids) > k:
        least = np.partition(scores, len(ids) - k)[len(ids) - k]
        some = np.flatnonzero(scores >= least)
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))


def search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int,
           block_rows: int) -> pd.DataFrame:
    """The k best rows of each query among the rows (ids, x), less those that score below the query's floor."""
    out = []
    if len(ids) and len(query_ids):
        kind = exact_type(int(max(np.abs(x).max(), np.abs(queries).max())), x.shape[1])
        short = -len(ids) % block_rows  # the last block is filled up with its last row
        place = np.minimum(np.arange(len(ids) + short), len(ids) - 1).reshape(-1, block_rows)
        blocks, asked = x.astype(kind)[place], queries.astype(kind)
        bounds = weights(asked) @ maxima(blocks).T
        if short:
            place[-1, block_rows - short:] = -1
        for query_id, q, floor, bound in zip(query_ids, asked, floors, bounds):
            order = np.argsort(-bound, kind="stable")
            best, scores, least, at, step = np.zeros(0, int), np.zeros(0, kind), floor, 0, 1
            while at < len(order) and bound[order[at]] >= least:
                now = order[at:at + step]  # ever more blocks at once: fewer steps when bounds are loose
                now = now[bound[now] >= least]
                where, value = place[now].ravel(), (blocks[now] @ q).ravel()
                fine = (where >= 0) & (value >= least)
                fine[fine] = ids[where[fine]] != query_id
                best, scores = np.concatenate([best, where[fine]]), np.concatenate([scores, value[fine]])
                kept = top(ids[best], scores, k)
                best, scores = best[kept], scores[kept]
                if len(best) == k:
                    least = max(floor, scores[-1])
                at, step = at + step, step * 2
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": scores.astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.empty((0, width), np.int64)


def highest_products(vectors: DataFrame, every: int = 50, k: int = 5, steps: int = 256, range_rows: int = 16_384,
                     block_rows: int = 64, batch_queries: int = 2048, most_ranges: int = 4096) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` rows with the highest inner product with each query.

    A component c counts as the whole number floor(steps * c), so scores are exact. Queries are the rows
    whose vec_id is divisible by ``every``; a row never finds itself. Ties go to the smaller vec_id.

    Vectors take no part if they are NULL or empty, hold a NULL or non-finite component or one so large that a
    score might not fit a long, have no vec_id, or have another length than most (of equally frequent
    lengths, the greater counts). Of several vectors with one vec_id, the greatest counts.

    A task searches about ``range_rows`` rows for at most ``batch_queries`` queries or so. Every task knows
    the term maxima of ``most_ranges`` ranges at most; in larger tables these cover several tasks' rows.
    """
    spark = vectors.sparkSession
    fine = vectors.select("vec_id", F.transform(F.col("embedding").cast("array<double>"), lambda c: c * steps).alias("v")).where(
        "vec_id is not null and size(v) > 0 and forall(v, c -> c is not null and not isnan(c) and "
        "abs(c) < sqrt(9.2e18D / size(v)) - 1)")
    most = fine.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if most is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    width, total = most
    whole = fine.where(F.size("v") == width).select("vec_id", F.transform("v", lambda c: F.floor(c).cast("bigint")).alias("v"))
    whole = whole.groupBy("vec_id").agg(F.max("v").alias("v"))

    def strongest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["v"], width)
            terms = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :4]
            yield batch.assign(terms=list(2 * terms + (np.take_along_axis(x, terms, axis=1) < 0)))

    parts = -(-total // range_rows)
    rows = materialize(whole.mapInPandas(strongest, "vec_id bigint, v array<bigint>, terms array<bigint>")
                       .repartitionByRange(parts, "terms", "vec_id").sortWithinPartitions("terms", "vec_id")
                       .select("vec_id", "v", F.spark_partition_id().alias("part")))
    span = -(-(rows.agg(F.max("part")).first()[0] + 1) // most_ranges)
    rows = rows.withColumn("range", F.floor(F.col("part") / span).cast("int"))

    def part_maxima(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, group in batch.groupby("range"):
                yield pd.DataFrame({"range": [number], "m": [maxima(_matrix(group["v"], width))]})

    tops = (rows.select("range", "v").mapInPandas(part_maxima, "range int, m array<bigint>")
            .select("range", F.posexplode("m")).groupBy("range", "pos").agg(F.max("col").alias("m")).toArrow().to_pandas()
            .pivot(index="range", columns="pos", values="m"))
    ranges, bounds = tops.index.to_numpy(), spark.sparkContext.broadcast(tops.to_numpy().astype(float))

    def send(first: bool):
        """Send each query to its most promising range, or to all others that may reach its floor."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), 256):
                    some = batch.iloc[start:start + 256]
                    if not len(some):
                        continue
                    bound = weights(_matrix(some["v"], width).astype(float)) @ bounds.value.T
                    best = bound.argmax(axis=1)[:, None] == np.arange(len(ranges))
                    # Rounding of very large sums must not rule out a range.
                    wanted = best if first else ~best & (bound * (1 + 1e-9) >= some["floor"].to_numpy()[:, None])
                    query, place = np.nonzero(wanted)
                    yield some.iloc[query].assign(range=ranges[place])
        return run

    def scored(asked: DataFrame) -> DataFrame:
        """The best rows of each query's ranges. Queries of a busy range are dealt to several tasks."""
        asked = materialize(asked)
        busy = asked.groupBy("range").agg(F.ceil(F.count("*") / batch_queries).cast("int").alias("batches"))
        busy = materialize(busy)
        here = rows.join(busy, "range").select("vec_id", "v", "part", F.explode(F.sequence(F.lit(0), F.col("batches") - 1)).alias("batch"))
        places = rows.select("range", F.col("part").alias("place")).distinct()
        there = asked.join(busy, "range").withColumn("turn", F.pmod(F.xxhash64("query_id"), "batches").cast("int")).join(places, "range")

        def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
            return search(a["vec_id"].to_numpy(), _matrix(a["v"], width), b["query_id"].to_numpy(), _matrix(b["v"], width),
                          b["floor"].to_numpy(), k, block_rows)

        return here.groupBy("part", "batch").cogroup(there.groupBy("place", "turn")).applyInPandas(run, FOUND)

    lowest = -2 ** 63
    queries = rows.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "v")
    sent = "query_id bigint, v array<bigint>, floor bigint, range int"
    near = materialize(scored(queries.withColumn("floor", F.lit(lowest)).mapInPandas(send(True), sent)))
    best = F.sort_array(F.collect_list("score"), False)  # a few for each query
    floors = near.groupBy("query_id").agg(F.get(best, F.lit(k - 1)).alias("floor"))
    rest = queries.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(lowest)))
    found = near.unionByName(scored(rest.mapInPandas(send(False), sent)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def highest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product with every fiftieth one."""
    return highest_products(table(spark, data_dir, "embeddings"))
