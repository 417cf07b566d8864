"""Spelling variants: words one edit apart, found with Bloom filters.

Every word generates its possible edits: each letter left out, each letter replaced by another of the
vocabulary's letters. (Insertions are the same pairs seen from the longer word.) Broadcast Bloom filters, one
for each word length, rule out nearly all edits that aren't words. Only the rest are shuffled, to an exact
join with the vocabulary that removes the filters' false positives.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import materialize

LONGEST = 64  # words of at least this length share one filter
LOWER = bytes(range(256)).lower()


def count_words(docs: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """(word, n) for all words in ``text`` with at least ``shortest`` letters and ``rarest`` occurrences.

    A word is a run of letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. NULL texts hold none;
    repeated rows count each time.
    """
    pattern = re.compile(rb"[a-z\xc0-\xff]{%d,}" % shortest)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()

        def counted() -> pd.DataFrame:
            found = pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": list(counts.values())})
            counts.clear()
            return found

        for batch in batches:
            for text in batch["text"]:
                # All letters have one byte in Latin-1; other characters become '?', which parts words too.
                words = (m[0] for m in pattern.finditer((text or "").encode("latin-1", "replace").translate(LOWER)))
                while some := list(islice(words, 100_000)):
                    counts.update(some)
                    if len(counts) > 200_000:
                        yield counted()
        if counts:
            yield counted()

    return (docs.select("text").mapInPandas(run, "word string, n bigint").groupBy("word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= rarest))


def by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words of one length and their code points, one row for each word; a million at once."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, 1_000_000 // max(length, 1))
        for start in range(0, len(places) if length else 0, step):
            some = places[start:start + step]
            codes = np.frombuffer("".join(words.iloc[some]).encode("utf-32-le"), np.uint32)
            yield some, codes.reshape(-1, length).astype(np.uint64)


def powers(length: int) -> np.ndarray:
    """Weights of the letters in a word's hash, modulo 2^64."""
    weight = np.full(length, 0x9E3779B97F4A7C15, np.uint64)
    weight[0] = 1
    return np.cumprod(weight, dtype=np.uint64)


def bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block of a filter and the five bits in it that stand for each hash."""
    h = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mask = np.zeros_like(h)
    for i in range(5):
        mask |= np.uint64(1) << ((h >> np.uint64(6 * i)) & np.uint64(63))
    return ((h >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), mask


def build_filters(words: DataFrame, most_blocks: int) -> dict[int, np.ndarray]:
    """A Bloom filter for each word length: about 16 bits for each word, ``most_blocks`` times 8 bytes in all."""
    length = F.least(F.length("word"), F.lit(LONGEST)).alias("length")
    sizes = {r["length"]: r["count"] for r in words.groupBy(length).count().collect()}
    fit = min(1.0, most_blocks / (sum(sizes.values()) / 4 or 1))
    blocks = {n: int(count / 4 * fit) + 16 for n, count in sizes.items()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, codes in by_length(batch["word"]):
                n = min(codes.shape[1], LONGEST)
                block, mask = bits((codes * powers(codes.shape[1])).sum(axis=1, dtype=np.uint64), blocks[n])
                yield pd.DataFrame({"length": n, "block": block.astype(np.int64), "mask": mask.view(np.int64)})

    found = (words.select("word").mapInPandas(run, "length int, block bigint, mask bigint")
             .groupBy("length", "block").agg(F.bit_or("mask").alias("mask")).toArrow())
    filters = {n: np.zeros(size, np.uint64) for n, size in blocks.items()}
    lengths, block, mask = (found[name].to_numpy() for name in ("length", "block", "mask"))
    for n in filters:
        here = lengths == n
        filters[n][block[here]] = mask[here].view(np.uint64)
    return filters


def near_words(words: DataFrame, most_blocks: int = 2 ** 24) -> DataFrame:
    """(word, n, near, near_n) for all pairs of words (word, n) that differ by exactly one inserted, deleted
    or replaced code point, in both directions. Words must be distinct and not NULL.

    The filters take at most ``most_blocks`` times 8 bytes; beyond that more false positives reach the join.
    """
    words = materialize(words)
    spark = words.sparkSession
    letters = sorted(ord(r[0]) for r in words.select(F.explode(F.split("word", ""))).where("col <> ''").distinct().collect())
    filters = spark.sparkContext.broadcast(build_filters(words, most_blocks))

    def edits(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int | None]]:
        """Words (row, position, new letter or None) whose edit may be a word."""
        length = codes.shape[1]
        weight = powers(length)
        terms = codes * weight
        whole = terms.sum(axis=1, dtype=np.uint64)[:, None]

        def hits(hashes: np.ndarray, wanted: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            rows, places = np.nonzero(wanted)
            known = filters.value.get(min(size, LONGEST))
            if known is None:
                return rows[:0], places[:0]
            block, mask = bits(hashes[rows, places], len(known))
            fine = known[block] & mask == mask
            return rows[fine], places[fine]

        if length > 1:  # leave one letter out; of equal letters in a row, the first
            before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
            shifted = np.zeros_like(codes)
            shifted[:, :-1] = codes[:, 1:] * weight[:-1]
            after = np.cumsum(shifted[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
            first = np.ones(codes.shape, bool)
            first[:, 1:] = codes[:, 1:] != codes[:, :-1]
            yield *hits(before + after, first, length - 1), None
        for letter in letters:  # replace a letter by a greater one; smaller ones are the same pairs reversed
            new = np.uint64(letter)
            yield *hits(whole + (new - codes) * weight, codes < new, length), letter

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, counts = batch["word"].tolist(), batch["n"].to_numpy()
            for some, codes in by_length(batch["word"]):
                for rows, places, letter in edits(codes):
                    if len(rows):
                        origin, new = some[rows], "" if letter is None else chr(letter)
                        yield pd.DataFrame({
                            "word": [texts[i] for i in origin], "n": counts[origin],
                            "near": [texts[i][:p] + new + texts[i][p + 1:] for i, p in zip(origin, places)]})

    tasks = words.count() // 20_000 + 1
    guesses = words.repartition(tasks).mapInPandas(run, "word string, n bigint, near string")
    pairs = guesses.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return pairs.select(F.inline(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def follow(links: DataFrame) -> DataFrame:
    """(word, root): where the links (word, form) lead in the end. Each round doubles the steps taken."""
    reached = materialize(links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not reached.where("moved").isEmpty():
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = materialize(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return reached.select("word", "root")


def spelling_forms(words: DataFrame, ratio: int = 2, most_blocks: int = 2 ** 24) -> DataFrame:
    """Each word (word, n) with the form that it is probably a variant of.

    - ``form``: the most frequent word one edit away (ties: the smallest by code point), if it is at least
      ``ratio`` times as frequent; else NULL. ``form_n`` is its count.
    - ``root``: where forms lead in the end; the word itself if it has none.
    - ``n_near``: words one edit away.
    """
    words = materialize(words)
    order = F.when(F.col("near_n") >= ratio * F.col("n"), F.struct((-F.col("near_n")).alias("minus"), "near"))
    forms = materialize(near_words(words, most_blocks).groupBy("word").agg(F.min(order).alias("best"), F.count("*").alias("n_near"))
                        .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.minus")).alias("form_n")))
    roots = follow(forms.where("form is not null"))
    return words.join(forms, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
