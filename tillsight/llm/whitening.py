"""Whitened embeddings: the leading principal components, each scaled to unit variance.

The components are eigenvectors of the covariance matrix, which is never built. A block of
directions Q is multiplied by it in passes over the rows, each adding up XᵀXQ of the centred
rows X. A Chebyshev polynomial of the matrix, built up pass by pass from a three-term
recurrence, stays small on the unwanted part of the spectrum and grows steeply above it, so a
few passes turn the block towards the leading eigenvectors. Orthonormalising the block (QR)
and solving the small eigenproblem inside it (Rayleigh-Ritz) gives the components.
The residuals certify them, or another filter follows.

Components are rounded to multiples of 1/64 first, which makes sums, means and distances
exact, so results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import read_table
from tillsight.session import run_folder

STEPS, SHIFT = 64, 1_000_000   # a component c becomes floor(64 c) + 1,000,000
COMPONENTS = 16
SPARE = 2                      # spare directions for each component, which speed up the filter
DEGREE = 10                    # passes of one filter
RANGE_PASSES = 8               # passes that find the ends of the spectrum
CERTAIN = 1e-12                # residual that certifies a component, relative to the largest eigenvalue
MAX_FILTERS = 60


@dataclass
class Whitening:
    n: int                   # distinct vectors that the fit used
    sums: np.ndarray         # exact sums of their dimensions (Python integers)
    values: np.ndarray       # eigenvalues, falling
    axes: np.ndarray         # one unit eigenvector per column
    total: float             # trace of the covariance matrix
    identity_error: float    # largest entry of the whitened rows' covariance minus the identity


def steps(vector: Column) -> Column:
    """A vector in whole steps of 1/64, or NULL if it is NULL, empty or has an entry that is NULL, not finite or 10^15 and more."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < 1e15, F.lit(False)))
    return F.when(fine & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("long") + SHIFT))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    lists = batch.column("x")
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x minus the mean. The mean's whole part is taken off as integers, so no digits are lost."""
    whole = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n / n for s in sums])
    return (x - whole) - rest


def _summed(points: DataFrame, summand, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``summand(rows)`` over all batches, added up by Spark cell by cell."""
    def partial(batches):
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += summand(_rows(batch))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "part"])
    cells = points.mapInArrow(partial, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    result = np.zeros(math.prod(shape))
    result[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    return result.reshape(shape)


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of ``points`` (column x: vectors of one length in whole steps), or None if there are no rows.

    Directions without any variance are left out, so there can be fewer than ``components``."""
    width = (points.select(F.size("x")).first() or (0,))[0]
    if not width:
        return None
    facts = points.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"), F.count("*").alias("n")).orderBy("at").collect()
    n, sums = facts[0]["n"], np.array([int(row["sum"]) for row in facts], object)

    def times(block: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``block``, in one pass."""
        def summand(x):
            x = _centred(x, n, sums)
            return x.T @ (x @ block)
        return _summed(points, summand, block.shape) / n
    total = float(_summed(points, lambda x: (_centred(x, n, sums) ** 2).sum(axis=0), (width,)).sum() / n)
    values, axes = leading_eigenvectors(times, width, components)
    wanted = values > max(values[0], 0) * 1e-12
    values, axes = values[wanted], axes[:, wanted]

    def whitened_square(x):
        z = _centred(x, n, sums) @ axes / np.sqrt(values)
        return z.T @ z
    size = len(values)
    error = np.abs(_summed(points, whitened_square, (size, size)) / n - np.eye(size)).max(initial=0) if size else 0.0
    return Whitening(n, sums, values, axes, total, float(error))


def leading_eigenvectors(times, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` eigenvalues (falling) of a symmetric matrix without negative ones, and their eigenvectors.

    ``times(block)`` multiplies the matrix by a block of columns."""
    draw = np.random.default_rng(11)
    wanted = min(wanted, width)
    block = np.linalg.qr(draw.standard_normal((width, min(width, wanted * (1 + SPARE)))))[0]
    whole = block.shape[1] == width
    low = 0.0 if whole else _lowest(times, draw.standard_normal(width))
    product, best = times(block), np.inf
    for _ in range(MAX_FILTERS):
        # Rayleigh-Ritz: the eigenvectors of the matrix as seen inside the block.
        inside = block.T @ product
        values, turn = np.linalg.eigh((inside + inside.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product - block * values, axis=0)[:wanted]
        worst = residuals.max() / max(values[0], 1e-300)
        # Certified, or at the limit of double precision.
        if whole or worst <= CERTAIN or best < 1e-9 and worst > best / 2:
            break
        best = min(best, worst)
        block = np.linalg.qr(_filtered(times, block, product, min(low, values[-1] * 0.999), values[-1], values[0]))[0]
        product = times(block)
    else:
        raise ArithmeticError(f"components not certified after {MAX_FILTERS} filters; residual {worst:.1e}")
    return values[:wanted], block[:, :wanted]


def _filtered(times, block: np.ndarray, product: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times ``block``: at most 1 on eigenvalues from ``low`` to ``high``, scaled to about 1 at ``top``."""
    centre, half = (high + low) / 2, max((high - low) / 2, top * 1e-9)
    scale = first = half / (top - centre)
    before, now = block, (product - centre * block) * (scale / half)
    for _ in range(DEGREE - 1):
        scale_next = 1 / (2 / first - scale)
        before, now = now, (times(now) - centre * now) * (2 * scale_next / half) - before * (scale * scale_next)
        scale = scale_next
    return now


def _lowest(times, start: np.ndarray) -> float:
    """A value a little below the smallest eigenvalue, by a short Lanczos run."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(RANGE_PASSES):
        step = times(basis[-1][:, None])[:, 0]
        diagonal.append(float(step @ basis[-1]))
        for _ in range(2):
            step = step - np.array(basis).T @ (np.array(basis) @ step)
        beside.append(float(np.linalg.norm(step)))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(step / beside[-1])
    inner = beside[:len(diagonal) - 1]
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(inner, 1) + np.diag(inner, -1))
    return max(0.0, float(values[0] - beside[-1] * abs(vectors[-1, 0])))


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: the id, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    The fit counts each distinct vector once (``n`` of them); all rows are projected, repeated ones
    too. ``deviation`` is n² times the squared distance from the mean, exact, or NULL if it exceeds a
    long. ``explained`` is the component's share of all variance. Vectors that are NULL, empty or have an
    entry that is NULL, not finite or 10^15 and more take no part, nor do those whose length isn't the most frequent one
    (the greater, if two are). Other columns are ignored."""
    spark = vectors.sparkSession
    folder = run_folder(spark, "whitening")
    rows = vectors.select(F.col(id_col).alias("id"), steps(F.col(vector_col)).alias("x")).where("x is not null")
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 0
    rows = rows.where(F.size("x") == width)
    rows.select("x").distinct().write.parquet(folder)
    model = fit(spark.read.schema("x array<long>").parquet(folder), components)

    def project(batches):
        for batch in batches:
            if model is None or not batch.num_rows:
                continue
            x, size = _rows(batch), len(model.values)
            whitened = _centred(x, model.n, model.sums) @ model.axes / np.sqrt(model.values)
            index = pa.array(np.repeat(np.arange(len(x)), size))
            constant = lambda value, kind: pa.array(np.full(len(x) * size, value), kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(index), pa.array(np.tile(np.arange(1, size + 1), len(x)), pa.int32()), constant(model.n, pa.int64()),
                 _deviations(x, model.n, model.sums).take(index), pa.array(whitened.ravel()),
                 pa.array(np.tile(model.values / model.total, len(x))), constant(model.identity_error, pa.float64())],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(project, f"id {id_type}, component int, n long, deviation long, whitened double, explained double, "
                                    "identity_error double").withColumnRenamed("id", id_col)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """n² times each row's squared distance from the mean, as exact integers."""
    whole, rest = (np.array([part(s) for s in sums], object) for part in (lambda s: s // n, lambda s: s % n))
    furthest = n * int(np.abs(x - whole.astype(np.int64)).max() + 1)
    if x.shape[1] * furthest ** 2 < 2 ** 63:
        apart = (x - whole.astype(np.int64)) * n - rest.astype(np.int64)
        return pa.array((apart * apart).sum(axis=1))
    exact = (sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x.tolist())
    return pa.array([d if d < 2 ** 63 else None for d in exact], pa.int64())


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on their sixteen leading components."""
    return whiten(read_table(spark, source_dir, "embeddings"))
