"""Whitening of embeddings: principal components by spectral divide and conquer, then one scaled projection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkit.llm.corpus import stored

EPS = np.finfo(float).eps
# Greatest size of a scaled entry, so that sums and products of a batch stay exact.
LARGEST = 1 << 40


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by the QR-based dynamically weighted Halley iteration (QDWH).

    For a symmetric matrix it has the same eigenvectors, with the signs of the eigenvalues in their place.
    """
    n = len(a)
    x = a / np.linalg.norm(a)
    try:
        low = 1 / (np.sqrt(n) * np.linalg.norm(np.linalg.inv(x), 1))  # bounds the smallest singular value from below
    except np.linalg.LinAlgError:
        low = EPS
    low = min(max(low, EPS), 1.0)
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        upper, lower = np.split(np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0], 2)
        following = q / r * x + (p - q / r) / np.sqrt(r) * upper @ lower.T
        moved, x = np.linalg.norm(following - x), following
        low = min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
        if moved < np.cbrt(4 * EPS) and 1 - low < 10 * EPS:
            break
    return x


def leading(a: np.ndarray, most: int, size: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    A shift parts the spectrum. The polar factor of the shifted matrix gives the projector onto the subspace above it, and
    each invariant subspace is divided in turn until one dimension is left. Subspaces below
    the wanted eigenvalues are not divided.
    """
    n = len(a)
    size = np.linalg.norm(a) if size is None else size
    middle = np.trace(a) / n
    if n == 1 or np.linalg.norm(a - middle * np.eye(n)) <= n * EPS * size:
        order = np.argsort(-np.diag(a))[:most]
        return np.diag(a)[order], np.eye(n)[:, order]
    rng = np.random.default_rng(0)
    # The mean of the eigenvalues has some on either side; where it falls on one, a shift beside it will do.
    spread = np.linalg.norm(a - middle * np.eye(n)) / np.sqrt(n)
    for beside in (0.0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
        above = (polar(a - (middle + beside * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(above))
        if 0 < rank < n and np.linalg.norm(above @ above - above) < 1e-10:
            break
    basis = np.linalg.qr(above @ rng.standard_normal((n, rank)))[0]
    basis = np.linalg.qr(above @ basis, mode="complete")[0]
    top, rest = basis[:, :rank], basis[:, rank:]
    values, vectors = leading(_symmetric(top.T @ a @ top), most, size)
    vectors = top @ vectors
    if rank < most:
        more, others = leading(_symmetric(rest.T @ a @ rest), most - rank, size)
        values, vectors = np.r_[values, more], np.c_[vectors, rest @ others]
    return values, vectors


def _symmetric(a: np.ndarray) -> np.ndarray:
    return (a + a.T) / 2


@dataclass
class Whitening:
    """What a table of vectors was found to be: its size, centre and leading components."""

    n: int
    centre: np.ndarray  # whole numbers near the mean
    off: np.ndarray  # n times the mean, less n times the centre
    variances: np.ndarray  # falling
    directions: np.ndarray  # one unit column per component
    explained: np.ndarray  # shares of the whole variance
    identity_error: float  # greatest deviation of the whitened vectors' covariance from the identity

    def project(self, near: np.ndarray) -> np.ndarray:
        """Whiten rows given relative to the centre."""
        return (near - self.off / self.n) @ (self.directions / np.sqrt(self.variances))


def usable(vector: Column, scale: float) -> Column:
    """Whether a vector is there and has only finite entries (scaled ones of up to ``LARGEST``)."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * scale) <= LARGEST, F.lit(False))), F.lit(False))


def scaled(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id, x``: the usable vectors with entries in whole steps of ``1 / scale``, rounded down.

    The commonest length is the table's dimension (the greater of equally common ones); vectors of another length are left out.
    """
    sound = vectors.select("vec_id", F.col("embedding").alias("v")).filter(usable(F.col("v"), scale) & (F.size("v") > 0))
    lengths = sound.groupBy(F.size("v").alias("size")).count()
    best = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    x = F.transform("v", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return sound.filter(F.size("v") == (best.size if best else 0)).select("vec_id", x.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _covariance(rows: DataFrame, centred, dims: int, n: int) -> np.ndarray:
    """The covariance of ``x`` after ``centred`` was applied to it; each task adds up its own products first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for b in batches:
            if b.num_rows:
                y = centred(_matrix(b.column(0)))
                total += y.T @ y
        i, j = np.triu_indices(dims)
        yield pa.RecordBatch.from_arrays([pa.array(i.astype("i4")), pa.array(j.astype("i4")), pa.array(total[i, j])], ["i", "j", "total"])

    out = np.zeros((dims, dims))
    sums = rows.select("x").mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    for r in sums.collect():  # as many rows as the matrix has entries, whatever the table's size
        out[r.i, r.j] = out[r.j, r.i] = r.total / n
    return out


def fit(x: DataFrame, components: int) -> Whitening | None:
    """Find the leading components of the distinct vectors ``x``; None if all are equal or there are none.

    Vectors are centred before they are multiplied: first around whole numbers, which is exact, then by what is left of
    the mean. Components without variance, beyond rounding, are left out.
    """
    distinct = stored(x.select("x").distinct(), "whitening")
    places = distinct.select(F.posexplode("x").alias("i", "value")).groupBy("i")
    sums = {r.i: (r.n, int(r.total)) for r in places.agg(F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect()}
    if not sums:
        return None
    dims, n = len(sums), sums[0][0]
    totals = [sums[i][1] for i in range(dims)]
    centre = np.array([(2 * t + n) // (2 * n) for t in totals], np.int64)
    off = np.array([t - n * int(c) for t, c in zip(totals, centre)], np.int64)
    mean = off / n
    covariance = _covariance(distinct, lambda m: (m - centre) - mean, dims, n)
    if not covariance.any():
        return None
    variances, directions = leading(covariance, min(components, dims))
    real = variances > dims * EPS * variances[0]
    variances, directions = variances[real], directions[:, real]
    found = Whitening(n, centre, off, variances, directions, variances / np.trace(covariance), 0.0)
    after = _covariance(distinct, lambda m: found.project(m - centre), len(variances), n)
    found.identity_error = float(np.abs(after - np.eye(len(variances))).max())
    return found


def deviations(near: np.ndarray, n: int, off: np.ndarray) -> list[int | None]:
    """Per row the sum of ``(n * x - total) ** 2``, exact; None where it exceeds a 64-bit integer."""
    most = n * int(np.abs(near).max(initial=0)) + n
    if most * most * near.shape[1] < 1 << 63:
        far = n * near - off
        return (far * far).sum(axis=1).tolist()
    offs = off.tolist()
    exact = (sum((n * v - o) ** 2 for v, o in zip(row, offs)) for row in near.tolist())
    return [d if d < 1 << 63 else None for d in exact]


def whitened(vectors: DataFrame, components: int = 16, scale: float = 64.0) -> tuple[DataFrame, Whitening | None]:
    """``vec_id, deviation, whitened`` per usable vector, and what was fitted.

    ``whitened`` has an entry per component: the vector, in steps of ``1 / scale``, less the mean, projected on the
    component and divided by its standard deviation. ``deviation`` is the exact squared distance from the mean, times n squared; null
    where it exceeds a long. Equal vectors count once in the fit, so copies don't bend it.

    Vectors that are null or hold a null or non-finite entry are left out, as are those of another length than most. Rows
    repeated under one vec_id each get a row, rows without vec_id too. Without two different vectors there is nothing to whiten
    and the result is empty.
    """
    x = scaled(vectors, scale)
    model = fit(x, components)
    kind = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], kind), None
    sent = vectors.sparkSession.sparkContext.broadcast(model)  # a few numbers per dimension and component

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for b in batches:
            if b.num_rows:
                near = _matrix(b.column(1)) - own.centre
                out = own.project(near)
                ends = pa.array(np.arange(0, out.size + 1, out.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), pa.array(deviations(near, own.n, own.off), pa.int64()), pa.ListArray.from_arrays(ends, pa.array(out.ravel()))],
                    ["vec_id", "deviation", "whitened"],
                )

    return x.mapInArrow(run, kind), model
