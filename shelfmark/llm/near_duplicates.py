"""Near-duplicate classes by weighted minimum hashing of word shingles.

A text is a bag of five-word shingles. Every shingle drives Poisson processes, one per doubling of
its count, whose first points fill a signature (BagMinHash). Two signatures agree at a place as
often as the weighted Jaccard similarity of the bags. Texts that agree on a band of places are
compared exactly, by the overlap of their bags, and linked texts form classes.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shelfmark.llm.common import WordHashes, connected_components, table
from shelfmark.session import materialize

WORD = re.compile(r"\w+")
WORDS, BANDS, ROWS = 5, 20, 4
PLACES = BANDS * ROWS
BLOCK = 1000
MIX = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hash of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(float) + 0.5) / float(1 << 53)


def bag(text: str | None, cache: WordHashes) -> np.ndarray:
    """Sorted 32-bit hashes of all shingles, with repeats; a text under five words is one shingle."""
    words = WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.uint32)
    h = np.array([cache[w] for w in words], np.uint64)
    n = min(WORDS, len(h))
    out = np.zeros(len(h) - n + 1, np.uint64)
    for i in range(n):
        out = scramble(out * MIX + h[i:len(h) - n + 1 + i])
    return np.sort((out >> np.uint64(32)).astype(np.uint32))


def signatures(bags: list[np.ndarray]) -> np.ndarray:
    """One row of PLACES hashes per bag that is not empty."""
    doc, items, counts = [], [], []
    for i, b in enumerate(bags):
        u, c = np.unique(b, return_counts=True)
        doc.append(np.full(len(u), i))
        items.append(u)
        counts.append(c)
    doc, item, count = np.concatenate(doc), np.concatenate(items).astype(np.uint64), np.concatenate(counts)
    # Weight levels (0,1], (1,2], (2,4], (4,8] ...: each has a process of its own.
    levels = [(doc, item, count, 0.0, 1.0)]
    low = 1
    while (more := count > low).any():
        levels.append((doc[more], item[more], count[more], float(low), float(low)))
        low *= 2
    d = np.concatenate([x[0] for x in levels])
    state = np.concatenate([scramble(x[1] * MIX + np.uint64(k + 1)) for k, x in enumerate(levels)])
    weight = np.concatenate([x[2] for x in levels])
    start = np.concatenate([np.full(len(x[0]), x[3]) for x in levels])
    width = np.concatenate([np.full(len(x[0]), x[4]) for x in levels])
    time = np.zeros(len(d))
    best = np.full(len(bags) * PLACES, np.inf)
    value = np.zeros(len(best), np.uint64)
    while len(d):
        state = scramble(state + MIX)
        time = time - np.log(uniform(state)) / width
        other = scramble(state ^ MIX)
        place = d * PLACES + (other % np.uint64(PLACES)).astype(int)
        fits = start + np.ceil(uniform(scramble(other)) * width) <= weight
        at, t, s = place[fits], time[fits], state[fits]
        np.minimum.at(best, at, t)
        won = best[at] == t
        value[at[won]] = s[won]
        go = time < best.reshape(-1, PLACES).max(axis=1)[d]
        d, state, weight, start, width, time = (x[go] for x in (d, state, weight, start, width, time))
    return value.reshape(-1, PLACES)


def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cache = WordHashes()
    for batch in batches:
        for i in range(0, len(batch), 200):
            part = batch.iloc[i:i + 200]
            bags = [bag(t, cache) for t in part["text"]]
            full = [k for k, b in enumerate(bags) if len(b)]
            bands, sketch = [None] * len(bags), [None] * len(bags)
            if full:
                sig = signatures([bags[k] for k in full])
                for k, row in zip(full, sig.astype(np.uint8)):
                    sketch[k] = row.tobytes()
                sig = sig.reshape(len(full), BANDS, ROWS)
                h = np.zeros(sig.shape[:2], np.uint64)
                for r in range(ROWS):
                    h = scramble(h * MIX + sig[:, :, r])
                for k, row in zip(full, h.view(np.int64)):
                    bands[k] = row
            yield pd.DataFrame({
                "doc_id": part["doc_id"].astype("Int64").to_numpy(), "bands": bands, "sketch": sketch,
                "bag": [b.view(np.int32) for b in bags],
                "node": [hashlib.blake2b(b.tobytes(), digest_size=16).hexdigest() for b in bags]})


@F.pandas_udf(DoubleType())
def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Shared shingles divided by all, repeats counted."""
    def one(x, y):
        u, at = np.unique(np.concatenate([x, y]), return_inverse=True)
        p, q = np.bincount(at[:len(x)], minlength=len(u)), np.bincount(at[len(x):], minlength=len(u))
        return np.minimum(p, q).sum() / np.maximum(p, q).sum()
    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=float)


def numbered(bag: np.ndarray) -> np.ndarray:
    """Sorted keys of a sorted bag in which the n-th repeat of a shingle is a key of its own."""
    item = np.asarray(bag, np.int32).view(np.uint32).astype(np.uint64)
    first = np.flatnonzero(np.concatenate([[True], item[1:] != item[:-1]]))
    repeat = np.arange(len(item)) - np.repeat(first, np.diff([*first, len(item)]))
    return (item << np.uint64(32)) | repeat.astype(np.uint64)


def class_links(threshold: float):
    """Compares the members of each cell that are in different classes and returns the classes to join.

    Signatures rule out most pairs; a pair that reaches ``threshold`` passes them but for an error of 4.5
    standard deviations. The bags decide. Classes joined in a cell aren't compared again, so a cell
    returns fewer rows than it has members.
    """
    least = int(PLACES * threshold - 4.5 * math.sqrt(PLACES * threshold * (1 - threshold)))

    def within(cell: pd.DataFrame) -> Iterator[tuple[int, int]]:
        sketch = np.frombuffer(b"".join(cell["sketch"]), np.uint8).reshape(len(cell), PLACES)
        own, side, bags = pd.factorize(cell["component"])[0], cell["side"].to_numpy(), cell["bag"].to_numpy()
        keys = {}
        for p in range(len(cell) - 1):
            q = p + 1 + np.flatnonzero((own[p + 1:] != own[p]) & ((side[p + 1:] != side[p]) | (side[p + 1:] == 2)))
            q = q[(sketch[q] == sketch[p]).sum(axis=1) >= least]
            for k in [p, *q] if len(q) else ():
                if k not in keys:
                    keys[k] = numbered(bags[k])
            for r in q:
                if own[r] == own[p]:
                    continue
                a, b = sorted((keys[p], keys[r]), key=len)
                if len(a) < threshold * len(b):
                    continue
                shared = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
                if shared >= threshold * (len(a) + len(b) - shared):
                    yield p, r
                    own[own == own[r]] = own[p]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in itertools.chain(batches, [None]):
            rows = held if batch is None else batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows is None:
                return
            key = rows["cell"].to_numpy()
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist()]
            if batch is None:
                cuts.append(len(rows))
            name = rows["component"].to_numpy()
            found = [(name[a + p], name[a + r]) for a, b in zip(cuts, cuts[1:]) for p, r in within(rows.iloc[a:b])]
            yield pd.DataFrame(found, columns=["src", "dst"], dtype="int64")
            held = rows.iloc[cuts[-1]:]

    return compare


def remaining_links(members: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Classes (src, dst) with similar members in one bucket.

    A bucket is cut into blocks of about BLOCK members, and each pair of blocks is a cell of its own, so
    no task holds a whole bucket.
    """
    mixed = members.groupBy("band", "hash").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = (members.join(mixed.select("band", "hash", blocks.alias("blocks")), ["band", "hash"])
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))))
    cells = placed.select(
        F.xxhash64("band", "hash", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
        F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side"),
        "node", "component")
    return materialize(cells.join(bags, "node").drop("node").repartition("cell").sortWithinPartitions("cell")
                       .mapInPandas(class_links(threshold), "src bigint, dst bigint").distinct())


def duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, class_id (the smallest doc_id of the class) and class_size of every row.

    NULL and empty texts are alone, each in a class of its own doc_id. Texts with equal bags share a
    class. First, the members of a bucket are compared with one of them, that in the fullest buckets;
    this joins large groups without making all their pairs. Then members of a bucket that are still in
    different classes are compared with each other.
    """
    signed = materialize(docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id bigint, bands array<bigint>, sketch binary, bag array<int>, node string")
        .withColumn("row", F.monotonically_increasing_id()))
    # From here on, a node is the row number of the first text with its bag.
    one = materialize(signed.where("bands is not null").groupBy("node").agg(F.min("row").alias("row")))
    members = signed.select(F.col("row").alias("node"), "bands").join(one.select(F.col("row").alias("node")), "node", "left_semi")
    members = members.select("node", F.posexplode("bands").alias("band", "hash"))
    sizes = members.groupBy("band", "hash").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(sizes, ["band", "hash"]))
    density = materialize(members.groupBy("node").agg(F.sum("n").alias("density")))
    bags = materialize(signed.select(F.col("row").alias("node"), "sketch", "bag").join(density, "node", "left_semi"))
    members = members.select("node", "band", "hash")
    pivots = members.join(density, "node").groupBy("band", "hash").agg(
        F.max(F.struct("density", "node")).alias("top")).select("band", "hash", F.col("top.node").alias("pivot"))
    pairs = members.join(pivots, ["band", "hash"]).where("node <> pivot").select(
        F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
    bag = bags.select("node", "bag")
    near = (pairs.join(bag.toDF("a", "bag_a"), "a").join(bag.toDF("b", "bag_b"), "b")
            .where(similarity("bag_a", "bag_b") >= threshold).select("a", "b"))
    groups = connected_components(near.toDF("src", "dst"))
    known = materialize(density.select("node").join(groups, "node", "left")
                        .withColumn("component", F.coalesce("component", "node")))
    late = connected_components(remaining_links(members.join(known, "node"), bags, threshold))
    final = (known.join(late.toDF("component", "whole"), "component", "left")
             .select("node", F.coalesce("whole", "component").alias("component")))
    named = (signed.select("doc_id", "node", F.col("bands").isNull().alias("empty")).join(one, "node", "left")
             .join(final.toDF("row", "component"), "row", "left"))
    named = materialize(named.select("doc_id", F.when(F.col("empty"), F.concat(F.lit("-"), F.coalesce(
        F.col("doc_id").cast("string"), F.lit("")))).otherwise(F.coalesce("component", "row").cast("string")).alias("class")))
    classes = named.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return named.join(classes, "class").select("doc_id", "class_id", "class_size")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(table(spark, data_dir, "documents"))
