"""Whitening of embedding vectors with a bidiagonal qd solver.

Whitened vectors have uncorrelated components of variance one. Blocks of centred rows are reduced to
triangular factors by QR in the tasks, so only a matrix as wide as one vector reaches the driver. There,
Householder reflections make it bidiagonal, differential qd steps with shifts (dqds) find its singular
values, and a twisted factorisation for each value gives its direction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import table
from shelfmark.session import materialize

EPS = 2.0 ** -52
SCHEMA = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
          "identity_error double")


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor v of a square matrix a = u b v'."""
    a, d = a.astype(float).copy(), len(a)
    v = np.eye(d)

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(w)
        return w / size if size else w

    for k in range(d):
        w = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < d - 2:
            w = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd step: the factors (q, e) of the same matrix less ``shift``, and the pivots."""
    new_q, new_e, pivots, d = [], [], [], q[0] - shift
    for i in range(len(e)):
        pivots.append(d)
        new_q.append(d + e[i])
        ratio = q[i + 1] / new_q[i] if new_q[i] else np.inf
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    return new_q + [d], new_e, pivots + [d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, falling.

    Each step's pivots bound the smallest value from below; that bound is the next shift. A block splits
    where the entry above the diagonal no longer matters.
    """
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    # No exact zero on the diagonal, so that every ratio below exists; the change is far below rounding.
    q = (np.maximum(np.abs(diagonal) / scale, 1e-30) ** 2).tolist()
    blocks, found = [(q, ((above / scale) ** 2).tolist(), 0.0)], []
    while blocks:
        q, e, moved = blocks.pop()
        if len(q) == 1:
            found.append(moved + q[0])
            continue
        cut = next((i for i in reversed(range(len(e)))
                    if e[i] * max(q[i], q[i + 1], e[i]) <= (EPS * (moved + min(q[i], q[i + 1]))) ** 2), None)
        if cut is not None:
            blocks += [(q[:cut + 1], e[:cut], moved), (q[cut + 1:], e[cut + 1:], moved)]
            continue
        q, e, pivots = qd_step(q, e, 0.0)
        shift = (1 - 1e-12) / sum(1 / p for p in pivots) if min(pivots) > 0 else 0.0
        next_q, next_e, _ = qd_step(q, e, shift)
        if min(next_q) > 0:
            q, e, moved = next_q, next_e, moved + shift
        blocks.append((q, e, moved))
    return np.sort(found)[::-1] * scale ** 2


def twisted_directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors (as columns) of an upper bidiagonal matrix for its squared singular values.

    b'b less a value is factored from both ends. Where the two factorisations meet with the smallest
    remainder, the vector starts. Vectors of values close together are made orthogonal to each other.
    """
    scale = values[0] ** 0.5
    a = np.where(np.abs(diagonal) < 1e-30 * scale, 1e-30, diagonal / scale)
    b, size = above / scale, len(diagonal)
    pivot, low = a ** 2, b / a[:-1]
    values, out = values / scale ** 2, []
    some = lambda x: x if abs(x) > 1e-200 else 1e-200
    for j, value in enumerate(values):
        down, up, top, bottom = np.zeros(size), np.zeros(size), np.zeros(size), np.zeros(size)
        top[0] = -value
        for i in range(size - 1):
            down[i] = pivot[i] * low[i] / some(top[i] + pivot[i])
            top[i + 1] = down[i] * low[i] * top[i] - value
        bottom[-1] = some(pivot[-1] - value)
        for i in range(size - 2, -1, -1):
            ratio = pivot[i] / some(pivot[i] * low[i] ** 2 + bottom[i + 1])
            up[i] = low[i] * ratio
            bottom[i] = some(bottom[i + 1] * ratio - value)
        close = [out[i] for i in range(j) if values[i] - value <= 1e-3]
        best, left = None, 0.0
        for start in np.argsort(np.abs(top + bottom + value), kind="stable"):
            z = np.zeros(size)
            z[start] = 1
            for i in range(start - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(start, size - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                for other in close:
                    z = z - (other @ z) * other
            if np.linalg.norm(z) > left:
                best, left = z, np.linalg.norm(z)
            if left > 0.5:
                break
        out.append(best / left)
    return np.stack(out, axis=1)


def principal_directions(factor: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``keep`` greatest squared singular values of a square matrix (only those above rounding), their
    right singular vectors as columns, and the sum of all squared singular values."""
    diagonal, above, right = bidiagonal(factor)
    values = squared_singular_values(diagonal, above)
    kept = values[:keep][values[:keep] > values[0] * (EPS * len(values)) ** 2 * 16]
    if not len(kept):
        return kept, np.zeros((len(factor), 0)), 0.0
    return kept, right @ twisted_directions(diagonal, above, kept), float(values.sum())


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def _sums(df: DataFrame, add: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of ``add`` (matrix of a batch -> one row of sums). Each task sends one row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = add(_matrix(batch["x"]))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"part": [total]})

    parts = df.select("x").mapInPandas(run, f"part array<{kind}>").select(F.posexplode("part"))
    return np.array([r[1] for r in parts.groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()])


def _triangle(df: DataFrame, centred: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The triangular QR factor of all centred rows. The tasks' factors are merged in 16 groups; the driver
    merges those."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factor = np.zeros((0, width))
        for batch in batches:
            if len(batch):
                factor = np.linalg.qr(np.vstack([factor, centred(_matrix(batch["x"]))]), mode="r")
        yield pd.DataFrame({"x": pd.Series(list(factor), dtype=object)})  # without a row, too

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factor = np.zeros((0, width))
        for batch in batches:
            if len(batch):
                factor = np.linalg.qr(np.vstack([factor, _matrix(batch["x"])]), mode="r")
        yield pd.DataFrame({"x": pd.Series(list(factor), dtype=object)})  # without a row, too

    rows = df.select("x").mapInPandas(run, "x array<double>").repartition(16).mapInPandas(merge, "x array<double>")
    parts = np.array([r.x for r in rows.collect()]).reshape(-1, width)
    return np.linalg.qr(np.vstack([parts, np.zeros((width, width))]), mode="r")


def whiten(vectors: DataFrame, keep: int = 16, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whitened components of every vector, one row for each vector and component.

    An entry c counts as the whole number x = floor(steps * c) + offset. Mean and covariance are those of
    the distinct x vectors. Components are numbered from 1 by falling variance, ``keep`` at most;
    directions without variance are left out, so equal vectors alone give no rows.

    - ``n``: distinct x vectors.
    - ``deviation``: squared distance of n times x from the sum of the distinct vectors; NULL if it
      doesn't fit a long.
    - ``explained``: the component's share of the variance.
    - ``identity_error``: how far the covariance of the whitened vectors is from the identity.

    Vectors take no part if they are NULL, hold a NULL or non-finite entry or one whose x is beyond 2^53,
    or have another length than most (of equally frequent lengths, the greater counts). Repeated rows
    are each returned, as are rows without a vec_id.
    """
    fine = vectors.select("vec_id", F.transform(F.col("embedding").cast("array<double>"), lambda c: c * steps).alias("v")).where(
        "size(v) > 0 and forall(v, c -> c is not null and not isnan(c) and abs(c) < 9007199254740992)")
    most = fine.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    empty = vectors.sparkSession.createDataFrame([], SCHEMA)
    if most is None:
        return empty
    width = most["width"]
    rows = fine.where(F.size("v") == width).select(
        "vec_id", F.transform("v", lambda c: F.floor(c).cast("bigint") + offset).alias("x"))
    fit = materialize(rows.select("x").distinct())
    n = fit.count()
    total = _sums(fit, lambda x: x.sum(axis=0), "bigint")

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - total) / n  # whole numbers up to the division, so nothing cancels

    values, directions, spread = principal_directions(_triangle(fit, centred, width), keep)
    count = len(values)
    if not count:
        return empty
    turn = directions / np.sqrt(values / n)

    def moments(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ turn
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    found = _sums(fit, moments, "double") / n
    covariance = found[count:].reshape(count, count) - np.outer(found[:count], found[:count])
    error, explained = float(np.abs(covariance - np.eye(count)).max()), values / spread

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"])
            apart = x * n - total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pd.Series((apart ** 2).sum(axis=1), dtype="Int64").where(fits)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].astype("Int64").repeat(count).to_numpy(),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)), "n": n,
                "deviation": deviation.repeat(count).to_numpy(), "whitened": (centred(x) @ turn).ravel(),
                "explained": np.tile(explained, len(x)), "identity_error": error})

    return rows.mapInPandas(run, SCHEMA)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding vector."""
    return whiten(table(spark, data_dir, "embeddings"))
