"""Exact repeats of long byte strings, within and across documents.

Every window of ``min_bytes`` bytes has a smallest 32-byte hash, its anchor; equal windows have equal
anchors. Neighbouring windows with one anchor form a piece of text. Only pieces whose anchor occurs
again are gathered, by anchor, and one copy of each. In each task a Burrows-Wheeler transform of the
pieces is searched: common prefixes are derived in order of length by backward extension, up to
``min_bytes``. Windows that no shorter prefix tells apart are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import table
from shelfmark.session import materialize

GRAM = 32
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BATCH_BYTES = 1 << 20
CROWD = 3000  # pieces of one anchor that one task may hold
RUN = 24
SPANS = "array<struct<start:int,end:int>>"


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def gram_hashes(x: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each place on; equal bytes get equal hashes in every text."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(x * powers(BASE, len(x)), dtype=np.uint64)])
    h = (total[GRAM:] - total[:-GRAM]) * powers(INVERSE, len(x) - GRAM + 1)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def pieces(raw: bytes, min_bytes: int) -> np.ndarray:
    """Rows of start, n (windows), anchor and hash of each run of windows with one anchor; the last
    row tells whether the anchor stands in the piece more than once, so that it may repeat itself."""
    n = len(raw) - min_bytes + 1
    if n <= 0:
        return np.empty((5, 0), np.int64)
    x = np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1)
    grams, width = gram_hashes(x), min_bytes - GRAM + 1
    full = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    full[:len(grams)] = grams
    rows = full.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = np.minimum(right[:n], left[width - 1:width - 1 + n])
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    count = np.diff(np.concatenate([start, [n]]))
    whole = [int.from_bytes(hashlib.blake2b(raw[s:s + c + min_bytes - 1], digest_size=8).digest(), "little", signed=True)
             for s, c in zip(start, count)]
    again = [np.count_nonzero(grams[s:s + c + width - 1] == anchor[s]) > 1 for s, c in zip(start, count)]
    return np.array([start, count, anchor[start].view(np.int64), whole, again], np.int64)


def repeated_windows(texts: list[bytes], min_bytes: int) -> list[np.ndarray]:
    """For each text, which of its windows of ``min_bytes`` bytes start anywhere else in ``texts``."""
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    s = joined.astype(np.int64) + 1
    s[ends] = 0
    n = len(s)
    packed, depth = np.zeros(n, np.int64), 7  # seven bytes fit in one number
    for i in range(depth):
        packed[:max(0, n - i)] |= s[i:] << (9 * (depth - 1 - i))
    rank = np.unique(packed, return_inverse=True)[1]
    while depth < min_bytes:  # sort by ever longer prefixes
        after = np.zeros(n, np.int64)
        after[:max(0, n - depth)] = rank[depth:] + 1
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
        depth *= 2
    order = np.argsort(rank, kind="stable")
    bwt = s[order - 1]
    by_char = np.argsort(bwt, kind="stable")
    step = np.empty(n, np.int64)
    step[by_char] = np.arange(n)  # row of the text one byte longer to the left
    before = np.full(n, -1)  # previous row with the same byte
    same = bwt[by_char[1:]] == bwt[by_char[:-1]]
    before[by_char[1:][same]] = by_char[:-1][same]
    cut = np.zeros(n, bool)  # a shorter common prefix than min_bytes parts this row from the last
    new = np.flatnonzero(np.concatenate([[True], np.diff(s[order]) != 0]))
    cut[new] = True
    plain = before == np.arange(n) - 1
    plain[0] = False
    heads = np.flatnonzero((before >= 0) & ~plain)
    for _ in range(1, min_bytes):
        inside = np.searchsorted(new, heads, "right") > np.searchsorted(new, before[heads], "right")
        found = np.concatenate([step[new[plain[new]]], step[heads[inside]]])
        heads = heads[~inside]
        new = np.sort(found[~cut[found]])  # rows are distinct, as each has one row to its left
        if not len(new):
            break
        cut[new] = True
    alone = cut & np.concatenate([cut[1:], [True]])
    repeated = np.empty(n, bool)
    repeated[order] = ~alone
    starts = np.concatenate([[0], ends[:-1] + 1])
    return [repeated[a:max(a, b - min_bytes + 1)] for a, b in zip(starts, ends)]


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edge = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edge[::2].tolist(), edge[1::2].tolist()))


def anchored_runs(piece: bytes, anchor: int, a: int, b: int, width: int, min_bytes: int) -> list[tuple]:
    """Cut the windows from ``a`` to ``b`` into runs of up to ``width`` by their distance to the anchor.

    Returns start, end, core and whole of each run. Equal windows have equal distances, so they fall in
    runs with equal cores: the bytes that all windows at such distances share. Runs with equal wholes
    are equal in every window.
    """
    x = np.frombuffer(piece, np.uint8).astype(np.uint64) + np.uint64(1)
    places = np.flatnonzero(gram_hashes(x).view(np.int64) == anchor)
    starts = np.arange(a, b)
    place = places[np.searchsorted(places, starts)]
    block = (place - starts) // width
    cuts = np.flatnonzero((np.diff(place) != 0) | (np.diff(block) != 0)) + 1
    out = []
    for s, e in zip([0, *cuts.tolist()], [*cuts.tolist(), b - a]):
        core = int(place[s] - block[s] * width)
        out.append((a + s, a + e, *(hashlib.blake2b(t, digest_size=16).digest() for t in (
            piece[core:core - width + 1 + min_bytes], piece[a + s:a + e - 1 + min_bytes]))))
    return out


def crowded_spans(slices: DataFrame, min_bytes: int) -> DataFrame:
    """anchor, hash and spans of repeated windows, for anchors with too many pieces for one task.

    Pieces are cut into runs of RUN windows. A run that occurs again is repeated. Different runs with one
    core may still share some windows, so theirs are counted one by one, one copy of each run.
    """
    def cut(width: int):
        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in range(0, len(batch), 200):
                    part = batch.iloc[i:i + 200]
                    yield pd.DataFrame(
                        [(a, h, s["copies"], *run)
                         for a, h, piece, own in zip(part["anchor"], part["hash"], part["piece"], part["own"]) for s in own
                         for run in anchored_runs(bytes(piece), a, s["start"], s["end"], width, min_bytes)],
                        columns=["anchor", "hash", "copies", "start", "end", "core", "whole"])
        return rows

    schema = "anchor bigint, hash bigint, copies bigint, start int, end int, core binary, whole binary"
    every = F.array(F.struct(F.lit(0).alias("start"), (F.length("piece") - min_bytes + 1).alias("end"), "copies"))
    parts = materialize(slices.withColumn("own", every).drop("copies").mapInPandas(cut(RUN), schema))
    kinds = materialize(parts.groupBy("whole").agg(F.sum("copies").alias("copies"), F.min("core").alias("core"), F.min(
        F.struct("anchor", "hash", "start", "end")).alias("at")))
    mixed = kinds.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    open_ = (kinds.join(mixed, "core", "left_semi").groupBy("at.anchor", "at.hash")
             .agg(F.collect_list(F.struct("at.start", "at.end", "copies")).alias("own")))
    windows = materialize(slices.drop("copies").join(open_, ["anchor", "hash"]).mapInPandas(cut(1), schema))
    again = windows.groupBy("whole").agg(F.sum("copies").alias("n")).where("n > 1").select("whole")
    found = (parts.join(kinds.where("copies > 1").select("whole"), "whole", "left_semi")
             .unionByName(windows.join(again, "whole", "left_semi")))
    return found.select("anchor", "hash", F.array(F.struct("start", "end")).cast(SPANS).alias("spans"))


def text_key() -> Column:
    """Binary MD5 of the text."""
    return F.unhex(F.md5("text")).alias("text_key")


def repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """text_key (binary MD5 of the text) and the spans of starts of repeated windows, for texts that have any.

    NULL and empty texts, and texts under ``min_bytes`` bytes, have none. Repeated rows repeat each other.
    """
    keyed = docs.where("text is not null").select(text_key(), "text")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i:i + 500]
                found = [pieces(t.encode(), min_bytes) for t in part["text"]]
                out = pd.DataFrame(np.concatenate(found, axis=1).T, columns=["start", "n", "anchor", "hash", "again"])
                yield out.assign(text_key=np.repeat(part["text_key"].to_numpy(), [f.shape[1] for f in found]))

    every = materialize(keyed.mapInPandas(cut, "text_key binary, start int, n int, anchor bigint, hash bigint, again int"))
    # Most anchors stand in one piece only; those pieces can't repeat and go no further.
    often = materialize(every.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again"))
                        .where("n > 1 or again = 1").select("anchor"))
    found = materialize(every.join(often, "anchor", "left_semi").groupBy("text_key", "start", "n", "anchor", "hash", "again")
                        .agg(F.count("*").alias("copies")))
    kinds = materialize(found.groupBy("anchor", "hash").agg(
        F.sum("copies").alias("copies"), F.max("again").alias("again"), F.min(F.struct("text_key", "start", "n")).alias("at")))
    shared = materialize(kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("again").alias("again")).where(
        "kinds > 1 or again = 1"))

    # One copy of each piece with one of these anchors. The texts are shuffled once for all of them.
    wanted = (kinds.join(shared, "anchor", "left_semi").groupBy("at.text_key")
              .agg(F.collect_list(F.struct("at.start", "at.n", "anchor", "hash", "copies")).alias("parts")))
    one = keyed.join(wanted.select("text_key"), "text_key", "left_semi").groupBy("text_key").agg(
        F.first("text").alias("text"))
    slices = materialize(one.select("text_key", F.encode("text", "utf-8").alias("raw")).join(wanted, "text_key")
                         .select("raw", F.explode("parts").alias("p"))
                         .select("p.anchor", "p.hash", "p.copies",
                                 F.expr(f"substring(raw, p.start + 1, p.n + {min_bytes - 1})").alias("piece")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None

        def result():
            flags = repeated_windows([bytes(h[2]) for h in held], min_bytes)
            return pd.DataFrame({"anchor": [h[0] for h in held], "hash": [h[1] for h in held],
                                 "spans": [[{"start": a, "end": b} for a, b in runs(f)] for f in flags]})

        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if size > BATCH_BYTES and row[0] != last:
                    yield result()
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[2]), row[0]
        if held:
            yield result()

    crowded = materialize(shared.where(F.col("kinds") > CROWD).select("anchor"))
    compared = (slices.join(crowded, "anchor", "left_anti").drop("copies").repartition("anchor").sortWithinPartitions("anchor")
                .mapInPandas(search, f"anchor bigint, hash bigint, spans {SPANS}"))
    if not crowded.isEmpty():
        compared = compared.unionByName(crowded_spans(slices.join(crowded, "anchor", "left_semi"), min_bytes))
    whole = F.expr("array(named_struct('start', 0, 'end', at.n))")
    verdicts = materialize(
        compared.where("size(spans) > 0").join(kinds.where("copies = 1").select("anchor", "hash"), ["anchor", "hash"])
        .unionByName(kinds.where("copies > 1").select("anchor", "hash", whole.cast(SPANS).alias("spans"))))
    return (found.join(verdicts, ["anchor", "hash"])
            .select("text_key", F.expr("transform(spans, s -> struct(s.start + start as start, s.end + start as end))")
                    .alias("spans"))
            .groupBy("text_key").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def removed_bytes(size: int, spans, min_bytes: int) -> np.ndarray:
    """Marks the bytes covered by repeated windows."""
    change = np.zeros(size + 1, np.int64)
    for s in spans if spans is not None else ():
        change[s["start"]] += 1
        change[s["end"] + min_bytes - 1] -= 1
    return np.cumsum(change)[:size] > 0


def cut_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """``docs`` with ``cut``: n_bytes, n_removed, n_spans, kept_sha256 and the kept text.

    Every occurrence of a repeated string is removed. Where a cut splits a character, the kept text
    leaves that character out; the hash covers the exact bytes.
    """
    # Written, so that its size is known: while it is small, the texts needn't be shuffled.
    spans = materialize(repeated_spans(docs, min_bytes)).toDF("_key", "_spans")

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, text string")
    def keep(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, found):
            raw = (text or "").encode()
            gone = removed_bytes(len(raw), own, min_bytes)
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes() if gone.any() else raw
            out.append((len(raw), int(gone.sum()), len(runs(gone)), hashlib.sha256(kept).hexdigest(),
                        kept.decode("utf-8", "ignore")))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    return (docs.join(spans, text_key() == F.col("_key"), "left")
            .withColumn("cut", keep("text", "_spans")).drop("_key", "_spans"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without its repeated strings of 400 bytes."""
    return cut_repeats(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")
