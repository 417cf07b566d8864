"""Exact inner-product search against brute force."""

import numpy as np
import pytest

from shelfmark.llm.block_search import highest_products

SCHEMA = "vec_id bigint, embedding array<double>, rank int, part string"


def _brute(vectors: dict, every: int, k: int) -> list:
    whole = {i: [int(np.floor(c * 256)) for c in v] for i, v in vectors.items()}
    out = []
    for q in whole:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def _rows(vectors: dict) -> list:
    return [(i, [float(c) for c in v], 1, "x") for i, v in vectors.items()]


@pytest.mark.parametrize("size", [1.0, 30.0, 100_000.0])
def test_equals_brute_force(make, size):
    """Scattered and clustered rows, equal rows, several ranges and query batches."""
    rng = np.random.default_rng(int(size))
    centres = rng.normal(size=(8, 12))
    vectors = {i: size * (centres[i % 8] + rng.normal(size=12) * (0.02 if i % 3 else 1)) for i in range(400)}
    vectors |= {i: vectors[5] for i in range(400, 480)}
    odd = [(1000, None, 1, "x"), (1005, [None] * 12, 1, "x"), (1010, [float("nan")] * 12, 1, "x"), (1015, [1.0], 1, "x"),
           (1020, [], 1, "x"), (None, [9.0] * 12, 1, "x"), (1025, [1e300] * 12, 1, "x"), (1030, [float("-inf")] * 12, 1, "x")]
    rows = make(_rows(vectors) + _rows({5: vectors[5]}) + odd, SCHEMA)
    found = highest_products(rows, every=5, k=7, range_rows=90, block_rows=8, batch_queries=20, most_ranges=3)
    assert sorted(map(tuple, found.collect())) == _brute(vectors, 5, 7)


def test_few_and_no_rows(make):
    assert highest_products(make([], SCHEMA)).collect() == []
    assert highest_products(make(_rows({50: [1, 2]}), SCHEMA)).collect() == []
    found = highest_products(make(_rows({0: [1, 0], 3: [0, 0], 4: [-1, 5], 50: [1, 0]}), SCHEMA))
    assert sorted(map(tuple, found.collect())) == [
        (0, 1, 50, 65536), (0, 2, 3, 0), (0, 3, 4, -65536), (50, 1, 0, 65536), (50, 2, 3, 0), (50, 3, 4, -65536)]
