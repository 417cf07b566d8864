"""Licence scan: matching statistics of each text against an automaton of licence wording.

The word sequences of all templates go into one generalised suffix automaton. A text is streamed
through it word by word; at each word the automaton knows the longest run of words ending there
that occurs in any template. Long runs are chained into spans, and a template mostly covered by
spans labels the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.common import table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Phrases that name a licence by themselves.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}
# Standard licence notices.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
           "and associated documentation files (the Software), to deal in the Software without restriction, "
           "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
           "sublicense, and/or sell copies of the Software",
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except "
              "in compliance with the License. You may obtain a copy of the License at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the "
           "GNU General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc": "licensed under CC BY-NC 4.0",
    "cc-by-sa": "licensed under CC BY-SA 4.0",
}
SCHEMA = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
          "base_labels string, labels string, score double, spans array<struct<label:string,start:bigint,end:bigint>>")


def words_of(text: str | None) -> list[str]:
    """Words of the text with A-Z in lower case."""
    return WORD.findall((text or "").translate(UPPER))


class Automaton:
    """Generalised suffix automaton over word sequences."""

    def __init__(self, sequences: list[list[str]]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # per state: sequence -> one end position
        for n, seq in enumerate(sequences):
            last = 0
            for i, word in enumerate(seq):
                last = self._extend(last, word)
                self.ends[last][n] = i + 1
        for s in sorted(range(1, len(self.link)), key=lambda x: -self.length[x]):
            if self.link[s] > 0:
                self.ends[self.link[s]] = self.ends[s] | self.ends[self.link[s]]

    def _state(self, length: int, moves: dict[str, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.link) - 1

    def _split(self, p: int, word: str, q: int) -> int:
        clone = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        self.link[q] = clone
        return clone

    def _extend(self, last: int, word: str) -> int:
        q = self.next[last].get(word)
        if q is not None:
            return q if self.length[q] == self.length[last] + 1 else self._split(last, word, q)
        new, p = self._state(self.length[last] + 1, {}, 0), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][word]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, word, q)
        return new

    def matches(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of the longest known run ending at each word, where there is one."""
        state, length, root = 0, 0, self.next[0]
        for i, word in enumerate(words):
            if not state and word not in root:
                continue
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
                yield i + 1, length, state


def scanner(phrases: dict[str, str], templates: dict[str, str], min_run: int, min_cover: float):
    """A function from text to the scan's columns after doc_id."""
    names = [*phrases.values(), *templates]
    seqs = [words_of(x) for x in [*phrases, *templates.values()]]
    auto, n_phrases = Automaton(seqs), len(phrases)
    whole: list[list[int]] = [[] for _ in auto.link]  # phrases that end wherever this state is reached
    for n, seq in enumerate(seqs[:n_phrases]):
        state = 0
        for word in seq:
            state = auto.next[state][word]
        whole[state].append(n)
    for s in sorted(range(1, len(auto.link)), key=auto.length.__getitem__):
        whole[s] = whole[s] + whole[auto.link[s]]

    def scan(text: str | None) -> tuple:
        words = words_of(text)
        places, base, runs = [], set(), {}
        for end, length, state in auto.matches(words):
            for n in whole[state]:
                if length >= len(seqs[n]):
                    places.append(end - len(seqs[n]))
                    base.add(names[n])
            if length >= min_run:
                for n, at in auto.ends[state].items():
                    if n >= n_phrases:
                        runs.setdefault(n, {})[end - length] = (end, at - length, at)
        spans, score = [], 1.0 if base else 0.0
        for n, found in runs.items():
            chain, best, reach = [], (0, None), 0
            for start, (end, a, b) in [*sorted(found.items()), (1 << 60, (0, 0, 0))]:
                if chain and (a < reach - min_run or start > chain[-1][1] + len(seqs[n])):
                    cover = len(set().union(*(range(x, y) for _, _, x, y in chain))) / len(seqs[n])
                    best = max(best, (cover, (chain[0][0], chain[-1][1])), key=lambda x: x[0])
                    if cover >= min_cover:
                        spans.append((names[n], chain[0][0], chain[-1][1]))
                    chain = []
                chain.append((start, end, a, b))
                reach = b
            score = max(score, best[0])
        labels = base | {s[0] for s in spans}
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), min(1.0, score), sorted(spans))

    return scan


def scan_licenses(docs: DataFrame, phrases=PHRASES, templates=TEMPLATES, min_run: int = 4,
                  min_cover: float = 0.7) -> DataFrame:
    """Licence phrases, labels and covered spans of every document.

    NULL and empty texts have no words and no labels. Repeated rows are scanned each. A template
    labels a text when chained runs of at least ``min_run`` words cover ``min_cover`` of it.
    """
    def scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scan = scanner(phrases, templates, min_run, min_cover)
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for batch in batches:
            rows = [(i, *scan(t)) for i, t in zip(batch["doc_id"].astype("Int64"), batch["text"])]
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({c: "Int64" for c in names[:5]})

    return docs.select("doc_id", "text").mapInPandas(scan_batches, SCHEMA)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence wording found in every document."""
    return scan_licenses(table(spark, data_dir, "documents"))
