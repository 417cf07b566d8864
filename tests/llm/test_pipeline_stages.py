"""Each stage of the corpus pipeline on rows with clashing column names, missing and shared ids. All texts are made
up for the tests."""

from collections import Counter

import pytest
from test_text_operators import prose

import corpus_pipeline as pipeline

SCHEMA = "quality_score string, doc_id bigint, cut string, text string, _key int, _n int, source string, `a.b` string, others int"


def rows(*ids_and_texts):
    return [("q", i, "c", t, 5, 6, "s", "dot", 7) for i, t in ids_and_texts]


@pytest.fixture()
def run(spark, make, tmp_path):
    """Run a stage on made-up documents, with the labels and benchmark it reads."""
    def stage(function, docs, labelled=(), benchmark=()):
        make([(k, t) for k, (t, _) in enumerate(labelled)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
        make([(k, y) for k, (_, y) in enumerate(labelled)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
        make(list(benchmark), "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return function(spark, make(docs, SCHEMA), str(tmp_path))
    return stage


def same(found, want):
    assert found.columns == ["quality_score", "doc_id", "cut", "text", "_key", "_n", "source", "a.b", "others"]
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_quality(run):
    good, bad = "a calm and careful account of the harbour {} ", "WIN $$$ click here now {} !!! "
    labelled = [((bad if k % 2 else good).format(k) * 8, 1 - k % 2) for k in range(120)]
    keep = rows((1, good.format(500) * 9), (1, good.format(501) * 9), (None, good.format(502) * 9), (1, good.format(500) * 9))
    same(run(pipeline.keep_good, keep + rows((2, bad.format(500) * 9), (None, bad.format(501) * 9)), labelled), keep)


def test_near_duplicates(run):
    a, b = prose(1, 80), prose(2, 80)
    docs = rows((3, a), (2, a + " end"), (2, b), (2, b), (None, a), (4, None), (5, ""))
    same(run(pipeline.keep_one_of_each, docs), rows((2, a + " end"), (2, b), (None, a), (4, None), (5, "")))


def test_repeated_passages(run):
    passage = prose(9, 90)
    docs = rows((1, "x " + passage + " y"), (None, passage), (1, prose(3, 50)), (2, None), (2, ""))
    found = run(pipeline.cut_passages, docs)
    same(found, rows((1, "x  y"), (None, ""), (1, prose(3, 50)), (2, None), (2, "")))


def test_leaks(run):
    item = prose(7, 40)
    clean = rows((1, prose(8, 60)), (None, prose(9, 60)), (2, None), (2, ""))
    same(run(pipeline.drop_leaks, clean + rows((1, "x " + item), (None, item + " y")), benchmark=[(1, item), (2, None)]), clean)


def test_mixing_returns_texts(run):
    texts = [prose(k, 20 + k) for k in range(30)]
    docs = rows(*[(k % 7 or None, t) for k, t in enumerate(texts)], (1, texts[1]), (3, None), (3, ""))
    found = run(pipeline.mix_sources, docs).collect()
    assert Counter(r.text for r in found) == Counter([*texts, texts[1]])
    assert all(r["size"] == len(r.text.split()) and 0 < r.taken <= 3 * r["size"] for r in found)


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES])
def test_empty_table(run, stage):
    assert run(stage, []).count() == 0
