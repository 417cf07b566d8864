"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from shelfmark.llm.spelling import count_words, spelling_forms


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _brute(counts: dict) -> set:
    forms, out = {}, set()
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])))
    return out


@pytest.mark.parametrize("most_blocks", [1, 2 ** 20])
def test_forms_equal_all_pairs(make, most_blocks):
    """Also with filters so small that they let many wrong edits through."""
    rng = random.Random(6)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 7))): rng.randint(1, 400) for _ in range(500)}
    words |= {"x" * 70: 5, "x" * 71: 50, "x" * 69 + "y": 9, "日本語": 4, "日本誤": 9, "aaaa\U0001F600": 3, "aaaa": 7}
    found = spelling_forms(make(list(words.items()), "word string, n bigint"), most_blocks=most_blocks)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(words) and set(rows) == _brute(words)


def test_words_are_counted_in_whole_texts(make):
    texts = ["Über über ÜBER Éclair's ÉCLAIR; éclair", None, "", "wordy " * 40_000 + "Straße日Straße straße", "a" * 200_000]
    texts += [texts[-1]] * 2
    docs = make([(None, t, 1, "x") for t in texts], "doc_id bigint, text string, n bigint, word string")
    want = Counter()
    for t in texts:
        want.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = {r.word: r.n for r in count_words(docs, 5, 3).collect()}
    assert found == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3} and len(found) == 3


def test_no_words(make):
    empty = count_words(make([], "text string"))
    assert spelling_forms(empty).collect() == []
