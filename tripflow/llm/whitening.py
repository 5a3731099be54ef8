"""Whiten embeddings along their main directions.

The leading eigenvectors of the covariance come from a block Jacobi-Davidson
iteration.  The covariance matrix is never formed: each step needs only its products
with a few vectors, and one pass of a Spark job over the centred vectors gives them
all.  Between passes the driver holds a few dozen vectors of the embeddings' width.

Vectors are put on a grid of whole numbers first, so copies are recognised exactly
and counts and sums have no rounding.  The fit uses each distinct vector once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.plans.workspace import scratch_table

SCALE = 256
COMPONENTS = 4
INNER_STEPS = 4
SEARCH_WIDTH, RESTART_WIDTH = 48, 16
MOST_ROUNDS = 200
#: Residuals count as zero up to this share of the whole variance.
TOLERANCE = 16 * np.finfo(float).eps


class Whitening(NamedTuple):
    """What :func:`fit` learns.  Directions are columns, by falling variance."""

    count: int  # distinct vectors
    sums: list[int]  # of these, by dimension
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def on_grid(vectors: DataFrame, scale: int = SCALE, column: str = "embedding") -> DataFrame:
    """(vec_id, x): entries times ``scale``, rounded down to whole numbers.

    Leaves out vectors that are NULL or empty or hold NULL or non-finite entries.
    Vectors narrower than the widest are filled up with zeros.  Repeated rows stay.
    """
    entries = F.transform(F.col(column), lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    sound = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    width = sound.agg(F.max(F.size(column))).first()[0] or 0
    whole = F.transform(entries, lambda c: F.floor(c * scale).cast("long"))
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(column))
    return sound.select("vec_id", F.concat(whole, missing).alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's vectors as one block of the narrowest whole numbers that hold them."""
    for batch in batches:
        if batch.num_rows:
            flat = batch.column("x").flatten().to_numpy()
            kind = np.result_type(np.min_scalar_type(int(flat.min())), np.min_scalar_type(int(flat.max())), np.int8)
            kind = kind if kind.kind == "i" else np.dtype(np.int64)
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "kind": [kind.str], "x": [flat.astype(kind).tobytes()]})


def _added(blocks: DataFrame, measure: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> list:
    """The sum over all blocks of ``measure``, which turns the vectors (rows) into ``size`` numbers."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for n, width, x in zip(*(batch.column(name) for name in ("n", "kind", "x")), strict=True):
                total = total + measure(np.frombuffer(x.as_buffer(), width.as_py()).reshape(n.as_py(), -1))
        if np.ndim(total):
            value = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0)) if kind != "double" else pa.array(total)
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), value], ["place", "value"])

    sums = blocks.mapInArrow(partial, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return [value for _, value in sorted(sums.collect())]


def covariance_products(blocks: DataFrame, mean: np.ndarray, count: int) -> Callable[[np.ndarray], np.ndarray]:
    """The covariance matrix as a function of a block of vectors: one pass over ``blocks`` for each call."""

    def multiply(block: np.ndarray) -> np.ndarray:
        def measure(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ block)).ravel()

        return np.array(_added(blocks, measure, block.size, "double")).reshape(block.shape) / count

    return multiply


def _minres(multiply, residuals: np.ndarray, shifts: np.ndarray, found: np.ndarray, steps: int) -> np.ndarray:
    """Corrections t orthogonal to ``found`` that best solve (A - shift) t = -residual there, column by column.

    All columns take each step with one product.  MINRES picks, from the Krylov space
    of a column, the vector with the smallest remaining residual.
    """
    project = lambda block: block - found @ (found.T @ block)
    start = project(-residuals)
    norms = np.linalg.norm(start, axis=0)
    basis = [start / norms]
    steps = min(steps, len(start) - found.shape[1])
    small = np.zeros((steps + 1, steps, start.shape[1]))
    for step in range(steps):
        image = project(multiply(basis[step]) - basis[step] * shifts)
        for _ in range(2):
            for row, vector in enumerate(basis):
                part = np.sum(vector * image, axis=0)
                small[row, step] += part
                image = image - vector * part
        small[step + 1, step] = np.linalg.norm(image, axis=0)
        basis.append(image / np.maximum(small[step + 1, step], np.finfo(float).tiny))
    out = np.empty_like(start)
    for column, norm in enumerate(norms):
        target = np.zeros(steps + 1)
        target[0] = norm
        weights = np.linalg.lstsq(small[:, :, column], target, rcond=None)[0]
        out[:, column] = sum(w * b[:, column] for w, b in zip(weights, basis, strict=False))
    return project(out)


def _orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the space of ``against``."""
    kept = against
    for vector in block.T:
        size = np.linalg.norm(vector)
        for _ in range(3):
            vector = vector - kept @ (kept.T @ vector)
        if size > 0 and np.linalg.norm(vector) > 1e-10 * size:
            kept = np.column_stack([kept, vector / np.linalg.norm(vector)])
    return kept[:, against.shape[1]:]


def leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, scale: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, their vectors (columns) and the matrix's products with these.

    Jacobi-Davidson: the best approximations in a search space are corrected by
    equations that ``_minres`` solves in part, and the corrections widen the space.
    A vector whose residual is below ``TOLERANCE`` times ``scale`` is locked and
    corrected no more.  Ends when all are locked, or residuals stop falling.
    """
    wanted = min(wanted, width)
    space = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, 2 * wanted))))[0]
    images = multiply(space)
    least, stalled = np.inf, 0
    for _ in range(MOST_ROUNDS):
        small = space.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        found, products = space @ turns[:, :wanted], images @ turns[:, :wanted]
        residuals = products - found * values[:wanted]
        sizes = np.linalg.norm(residuals, axis=0)
        open_ones = sizes > TOLERANCE * scale
        stalled = 0 if sizes.max() < least / 2 else stalled + 1
        least = min(least, sizes.max())
        if not open_ones.any() or space.shape[1] == width and stalled > 1 or stalled > 20:
            break
        if space.shape[1] + wanted > min(SEARCH_WIDTH, width) and width > SEARCH_WIDTH:
            space, images = space @ turns[:, :RESTART_WIDTH], images @ turns[:, :RESTART_WIDTH]
        corrections = _minres(multiply, residuals[:, open_ones], values[:wanted][open_ones], found, INNER_STEPS)
        added = _orthonormal(corrections, space)
        if not added.shape[1]:
            break
        space, images = np.column_stack([space, added]), np.column_stack([images, multiply(added)])
    return values[:wanted], found, products


def fit(x: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The leading directions of the distinct vectors in ``x``, as :func:`on_grid` gives them.

    Directions without variance are left out, so there are fewer than ``components``
    for narrow vectors or few distinct ones, and none for a single one.  None if there
    are no vectors.  Each direction's largest entry is positive.
    """
    packed = x.select("x").distinct().mapInArrow(_blocks, "n long, kind string, x binary")
    with scratch_table(x.sparkSession, packed, "whitening") as blocks:
        first = blocks.first()
        if first is None:
            return None
        width = len(first["x"]) // np.dtype(first["kind"]).itemsize // first["n"]
        count = blocks.agg(F.sum("n")).first()[0]
        exact = lambda v: v.sum(axis=0, dtype=object if v.dtype == np.int64 else np.int64)
        sums = [int(total) for total in _added(blocks, exact, width, "decimal(38,0)")]
        mean = np.array([total / count for total in sums])
        total_variance = sum(_added(blocks, lambda v: np.square(v - mean).sum(axis=0), width, "double")) / count
        values, found, products = leading_eigenvectors(covariance_products(blocks, mean, count), width, components, total_variance)
    real = values > TOLERANCE * total_variance
    signs = np.sign(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])])
    values, found, products = values[real], (found * signs)[:, real], (products * signs)[:, real]
    covariance = found.T @ products / np.sqrt(np.outer(values, values))
    error = np.abs(covariance - np.eye(len(values))).max(initial=0.0)
    return Whitening(count, sums, found, values, total_variance, float(error))


def whiten(x: DataFrame, whitening: Whitening) -> DataFrame:
    """``x`` with ``whitened``: each vector, centred, along the directions in units of their standard deviation."""
    mean = np.array([total / whitening.count for total in whitening.sums])
    directions = whitening.directions / np.sqrt(whitening.variances)
    schema = x.select("*", F.array().cast("array<double>").alias("whitened")).schema

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = (batch.column("x").flatten().to_numpy().reshape(-1, len(mean)) - mean) @ directions
            offsets = pa.array(np.arange(batch.num_rows + 1) * directions.shape[1], pa.int32())
            whitened = pa.ListArray.from_arrays(offsets, pa.array(along.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, whitened], [*batch.schema.names, "whitened"])

    return x.mapInArrow(project, schema)
