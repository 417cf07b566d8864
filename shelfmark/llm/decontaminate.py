"""Find benchmark passages in documents, also where some words were changed.

Spaced seeds hash a few words at fixed offsets and ignore the words between. A text that shares a
seed with a benchmark item is compared with it word by word around that place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import WordHashes, table

WORD = re.compile(r"\w+")
# Word offsets that each mask keeps.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 7, 8), (0, 2, 3, 5, 8, 9))
FACTORS = np.array([3, 5, 7, 11, 13, 17], np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
FILTER_BITS = 22


def hashes(text: str | None, cache: WordHashes) -> np.ndarray:
    words = WORD.findall((text or "").lower())
    return np.array([cache[w] for w in words], np.uint64)


def seeds(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of mask ``n`` at every place where it fits."""
    mask = MASKS[n]
    size = max(0, len(h) - mask[-1])
    out = np.full(size, n, np.uint64)
    for k, f in zip(mask, FACTORS):
        out += (h[k:k + size] ^ (h[k:k + size] >> np.uint64(29))) * f
    return out * FACTORS[0]


def overlap(a: np.ndarray, b: np.ndarray, enough: float) -> tuple[int, int, int]:
    """(equal words, start, end) of two aligned texts: from the first equal word to the last if at least
    ``enough`` words are equal, else of the best stretch, where a changed word costs 2."""
    equal = np.flatnonzero(a == b)
    if len(equal) and len(equal) >= enough:
        return len(equal), int(equal[0]), int(equal[-1]) + 1
    score = np.where(a == b, 1, -2)
    total = np.concatenate([[0], np.cumsum(score)])
    gain = total - np.minimum.accumulate(total)
    end = int(gain.argmax())
    start = int(total[:end + 1].argmin())
    return int((score[start:end] > 0).sum()), start, end


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, min_share: float = 0.8,
               block_items: int = 20_000) -> DataFrame:
    """doc_id, item_id, matched words, share of the item and the span in the document, one row for
    each document row and item that overlap.

    An overlap counts from ``min_share`` of the item's words, wherever they are changed, or from ``min_words``
    equal words in one stretch. Items under six words and NULL or empty texts match nothing. The benchmark
    is taken in blocks of ``block_items`` items, and each block is sent to all tasks, so what is sent has a
    fixed bound.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null")
    n_blocks = max(1, -(-items.count() // block_items))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    out = None
    for k in range(n_blocks):
        cache = WordHashes()
        rows = [(r[0], hashes(r[1], cache)) for r in items.where(block == k).toLocalIterator()]
        seed, owner, place = [np.empty(0, np.uint64)], [np.empty(0, int)], [np.empty(0, int)]
        for i, (_, h) in enumerate(rows):
            for n in range(len(MASKS)):
                s = seeds(h, n)
                seed.append(s)
                owner.append(np.full(len(s), i))
                place.append(np.arange(len(s)))
        seed, owner, place = (np.concatenate(x) for x in (seed, owner, place))
        order = np.argsort(seed, kind="stable")
        shared = spark.sparkContext.broadcast((rows, seed[order], owner[order], place[order]))

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            rows, seed, owner, place = shared.value
            shift = np.uint64(64 - FILTER_BITS)
            maybe = np.zeros(1 << FILTER_BITS, bool)
            maybe[seed >> shift] = True
            cache = WordHashes()
            for batch in batches:
                found = []
                for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                    h, tried = hashes(text, cache), set()
                    for n in range(len(MASKS)):
                        s = seeds(h, n)
                        at = np.flatnonzero(maybe[s >> shift])
                        lo, hi = np.searchsorted(seed, s[at], "left"), np.searchsorted(seed, s[at], "right")
                        for p, a, b in zip(at[hi > lo], lo[hi > lo], hi[hi > lo]):
                            tried.update(zip(owner[a:b].tolist(), (p - place[a:b]).tolist()))
                    best = {}
                    for i, shift_by in tried:
                        item_id, words = rows[i]
                        a, b = max(0, shift_by), min(len(h), shift_by + len(words))
                        same, x, y = overlap(h[a:b], words[a - shift_by:b - shift_by], min_share * len(words))
                        if same >= min(min_words, min_share * len(words)):
                            best[i] = max(best.get(i, (0,)), (same, a + x, a + y))
                    found += [(doc_id, rows[i][0], m, m / len(rows[i][1]), x, y) for i, (m, x, y) in sorted(best.items())]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "matched", "share", "start", "end"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64"})

        part = docs.select("doc_id", "text").mapInPandas(
            scan, "doc_id bigint, item_id bigint, matched int, share double, start int, end int")
        out = part if out is None else out.unionByName(part)
    return out


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
