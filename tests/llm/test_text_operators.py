"""Text operators against brute force, planted cases and odd rows. All texts are made up for the tests."""

import hashlib
import itertools
import random
from collections import Counter

import pytest

import corpus_pipeline
from shelfmark.llm import decontaminate, licenses, near_duplicates, quality, repeated_text, toxicity
from shelfmark.llm.common import connected_components, held_out

DOCS = "doc_id bigint, text string, lang string, source string, cut string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture()
def docs(make):
    passage = prose(99, 90)
    texts = [prose(1, 300), prose(1, 300), prose(1, 300).replace(" a", " b", 2), prose(2, 40) + passage,
             passage + prose(3, 50), None, "", "é" * 500, prose(4, 3), prose(5, 20000)]
    return make([(i, t, None, None, None) for i, t in enumerate(texts)] + [(None, "no id here", "en", "x", "y")], DOCS)


def test_repeated_windows_equal_a_count_of_all_windows():
    rng = random.Random(3)
    for case in range(60):
        size, letters = rng.choice([2, 3, 7]), b"ab" if case % 2 else b"abcde"
        texts = [bytes(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(5)]
        count = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
        want = [[count[t[i:i + size]] > 1 for i in range(len(t) - size + 1)] for t in texts]
        assert [x.tolist() for x in repeated_windows_of(texts, size)] == want


def repeated_windows_of(texts, size):
    return repeated_text.repeated_windows(texts, size)


def test_cut_repeats_equals_brute_force(docs):
    size = 400
    raws = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    count = Counter(t[i:i + size] for _, t in raws for i in range(len(t) - size + 1))
    want = {}
    for key, t in raws:
        gone = [False] * len(t)
        for i in range(len(t) - size + 1):
            if count[t[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want[key] = (len(t), sum(gone), hashlib.sha256(kept).hexdigest())
    got = repeated_text.cut_repeats(docs.drop("cut"), size).select("doc_id", "cut.*").collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in got} == want


def test_crowded_anchors_change_nothing(make, monkeypatch):
    """One passage in many surroundings, whole and cut short, and a text that repeats itself."""
    passage = prose(7, 150)
    rows = [(i, prose(100 + i, 30 + i) + passage[i % 7 * 20:len(passage) - i % 5 * 30] + prose(200 + i, 40)) for i in range(20)]
    rows += [(20, rows[3][1]), (21, "ab " * 400), (22, "xy" + "ab " * 300), (23, passage[:410]), (24, None)]
    docs = make(rows, "doc_id long, text string")

    def cut():
        return {r.doc_id: tuple(r.cut) for r in repeated_text.cut_repeats(docs).select("doc_id", "cut").collect()}

    plain = cut()
    assert sum(v[1] > 0 for v in plain.values()) > 15
    monkeypatch.setattr(repeated_text, "CROWD", 0)
    assert cut() == plain


def test_near_duplicates_share_a_class(docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got[0] == got[1] == got[2] == 0
    assert all(got[i] == i for i in range(3, 10))
    assert len(got) == 11


def test_near_duplicates_in_one_bucket_equal_brute_force(make, monkeypatch):
    """Chains of texts, each like the next only, beside unrelated ones; buckets span several blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    rows, k = [], 0
    for chain in range(4):
        words = [f"c{chain}w{i}" for i in range(200)]
        for step in range(8):
            words[step * 20:step * 20 + 14] = [f"c{chain}s{step}x{i}" for i in range(14)]
            rows.append((k, " ".join(words)))
            k += 1
    cache = near_duplicates.WordHashes()
    bags = {i: Counter(near_duplicates.bag(t, cache).tolist()) for i, t in rows}
    want = {i: i for i in bags}
    for a in bags:
        for b in bags:
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                low, high = sorted((want[a], want[b]))
                want = {i: low if c == high else c for i, c in want.items()}
    assert len(set(want.values())) == 4
    docs = make(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()} == want


def test_signature_agreement_follows_weighted_similarity():
    import numpy as np
    a = np.sort(np.repeat(np.arange(400, dtype=np.uint32) * 7919, 3))
    b = np.sort(np.concatenate([a[:900], np.arange(300, dtype=np.uint32) * 7919 + 5]))
    shared = []
    for k in range(30):
        x, y = near_duplicates.signatures([a + np.uint32(k * 101), b + np.uint32(k * 101)])
        shared.append((x == y).mean())
    assert abs(np.mean(shared) - 900 / 1500) < 0.05


def test_leaks_survive_changed_words(make):
    item = prose(7, 40).split()
    changed = [w if i % 9 else "changed" for i, w in enumerate(item)]
    docs = make([(1, prose(8, 50) + " " + " ".join(changed) + " " + prose(9, 50)), (2, prose(10, 200)), (3, None), (4, "")],
                "doc_id bigint, text string")
    bench = make([(5, " ".join(item)), (6, None), (7, "")], "item_id bigint, text string")
    got = decontaminate.find_leaks(docs, bench).collect()
    assert [(r.doc_id, r.item_id) for r in got] == [(1, 5)]
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0


def test_different_texts_with_one_id_are_kept(spark, make):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, a), (1, b), (1, b), (2, a), (3, c), (0, c + " end"), (None, a), (4, None), (4, "")]
    got = corpus_pipeline.keep_one_of_each(spark, make(rows, "doc_id bigint, text string"), "").collect()
    assert Counter(map(tuple, got)) == Counter([(1, a), (1, b), (0, c + " end"), (None, a), (4, None), (4, "")])


@pytest.mark.parametrize("n", [15, 16])
def test_short_leaks_survive_any_two_changed_words(make, n):
    item, pairs = prose(7, n).split(), list(itertools.combinations(range(n), 2))
    texts = [" ".join("changed" if i in pair else w for i, w in enumerate(item)) for pair in pairs]
    docs = make([(k, f"{prose(8, 20)} {t} {prose(9, 20)}") for k, t in enumerate(texts)], "doc_id bigint, text string")
    got = decontaminate.find_leaks(docs, make([(5, " ".join(item))], "item_id bigint, text string")).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(pairs))) and {r.matched for r in got} == {n - 2}


def test_license_places_and_labels(make):
    text = "Apache LICENSE, cc by and the MIT license; apache license " + licenses.TEMPLATES["bsd"]
    docs = make([(1, text), (2, None), (3, "apache the license")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word) == (4, 0, 8)
    assert got[1].base_labels == "apache,cc-by,mit" and got[1].labels == "apache,bsd,cc-by,mit"
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels) == (0, 0, None, "")
    assert got[3].n_base == 0


def test_license_phrases_equal_a_plain_search():
    rng, scan = random.Random(5), licenses.scanner(licenses.PHRASES, licenses.TEMPLATES, 4, 0.7)
    vocabulary = sorted({w for p in licenses.PHRASES for w in p.split()} | {"the", "nc", "version"})
    for _ in range(300):
        words = [rng.choice(vocabulary) for _ in range(60)]
        want = sorted(i for p in licenses.PHRASES for i in range(60) if words[i:i + len(p.split())] == p.split())
        n_words, n_base, first, last = scan(" ".join(words))[:4]
        assert (n_words, n_base, first, last) == (60, len(want), min(want, default=None), max(want, default=None))


@pytest.mark.parametrize("column", ["quality", "toxic"])
def test_classifiers_on_held_out_rows(spark, data_root, column):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    if column == "quality":
        scored = quality.score_quality(docs, quality.train_quality(docs, labels)).withColumn("s", quality.F.col("quality_score"))
    else:
        scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).withColumn("s", quality.F.col("toxicity"))
    rows = scored.where(held_out(scored.doc_id)).join(labels, "doc_id").select("s", column).collect()
    right = sum((r.s >= 0.5) == bool(r[column]) for r in rows) / len(rows)
    assert right > (0.97 if column == "quality" else 0.95)


def test_classifiers_without_labels(make):
    docs = make([(1, "a"), (2, None)], "doc_id bigint, text string")
    labels = make([], "doc_id bigint, quality int, toxic int")
    assert quality.train_quality(docs, labels) is None and toxicity.train_toxicity(docs, labels) is None
    assert quality.score_quality(docs, None).count() == toxicity.score_toxicity(docs, None).count() == 2


def test_identity_terms_do_not_change_the_score():
    rows = []
    for i in range(200):
        words = {f"w{i % 17}", "women" if i % 2 else "people"} | ({"idiot"} if i % 2 else set())
        rows.append((toxicity.buckets(words), toxicity.buckets({toxicity.SWAP.get(w, w) for w in words}), i % 2))
    def gap(w):
        score = lambda word: w[list(toxicity.buckets({word}))].sum()
        return abs(score("women") - score("men"))
    assert gap(toxicity.fit(rows, 3.0)) < gap(toxicity.fit(rows, 0.0)) / 2


def test_components(make):
    edges = make([(1, 2), (2, 3), (5, 6), (7, 7), (3, 1), (9, 6)], "src bigint, dst bigint")
    assert {tuple(r) for r in connected_components(edges).collect()} == {
        (1, 1), (2, 1), (3, 1), (5, 5), (6, 5), (9, 5), (7, 7)}
    assert connected_components(edges.limit(0)).count() == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    assert repeated_text.cut_repeats(none.drop("cut")).count() == 0
    assert near_duplicates.duplicate_classes(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
