"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a Hadamard transform, three times over) turns
a unit vector; the hash is the axis it then lies nearest to, with its sign.  Several
hashes together name a cell, so that cells multiply as the table grows and each holds
about ``CELL_ROWS`` vectors.  Every vector is stored in one cell of each of several
tables.  A query looks into the cells where its neighbours most likely are, by its own
height along their axes (multiprobe), and what it finds there is ranked by exact inner
products.  The number of cells it looks into grows much slower than their number, up to
``MOST_PROBES``, and not beyond.

The largest inner product is turned into the smallest angle by one more
coordinate that brings all vectors to the same length; it is left out where they
have the same length already.  Vectors are hashed in bands of similar length, as
one much longer vector would push all others towards the added coordinate.  Cells
are dealt into blocks of bounded size, on both sides, so neither a popular cell
nor many equal vectors overload a task.

Bands of up to ``WHOLE_ROWS`` vectors are compared in full, and so are queries whose
cells held fewer vectors than asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.plans.workspace import materialized

TABLES = 8
CELL_ROWS = 16
#: A query looks into PROBES x n ** GROWTH of a table's n cells, and at most so many.
PROBES, GROWTH, MOST_PROBES = 0.75, 0.6, 1_024
BLOCK_ROWS = 20_000
WHOLE_ROWS = 1_000
RESULT = "query_id long, vec_id long, score double"


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    count, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, width)
        half *= 2
    return rows / np.sqrt(width)


def cell_widths(count: int, width: int) -> list[int]:
    """Coordinates that each hash of a cell looks at, so that ``count`` vectors fill their cells with about CELL_ROWS.

    A hash that looks at w coordinates has 2 w values.
    """
    widths, wanted = [], count / CELL_ROWS
    while wanted >= 2 or not widths:
        widths.append(min(width, 1 << max(0, round(np.log2(max(2, wanted) / 2)))))
        wanted /= 2 * widths[-1]
    return widths


def heights(vectors: np.ndarray, table: int, part: int, width: int) -> np.ndarray:
    """How far each vector reaches along ``width`` axes after a pseudo-rotation of its own, and against them."""
    signs = np.random.default_rng((table, part)).choice((-1.0, 1.0), (3, vectors.shape[1]))
    for turn in signs:
        vectors = _hadamard(vectors * turn)
    return np.concatenate([vectors[:, :width], -vectors[:, :width]], axis=1)


def own_cells(vectors: np.ndarray, table: int, widths: list[int]) -> np.ndarray:
    """The cell in which each vector is stored, as a column."""
    cells = np.zeros(len(vectors), np.int64)
    for part, width in enumerate(widths):
        cells = cells * 2 * width + heights(vectors, table, part, width).argmax(axis=1)
    return cells[:, None]


def likely_cells(vectors: np.ndarray, table: int, widths: list[int], probes: int) -> np.ndarray:
    """The ``probes`` cells with the greatest sum of heights along their axes.

    A cell among the best has its first hashes among the best of these, so only so many are kept at each step.
    """
    cells, sums = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
    for part, width in enumerate(widths):
        along = heights(vectors, table, part, width) * np.sqrt(np.log(2 * width))
        sums = (sums[:, :, None] + along[:, None, :]).reshape(len(vectors), -1)
        cells = (cells[:, :, None] * 2 * width + np.arange(2 * width)).reshape(len(vectors), -1)
        if sums.shape[1] > probes:
            best = np.argpartition(-sums, probes - 1, axis=1)[:, :probes]
            cells, sums = np.take_along_axis(cells, best, axis=1), np.take_along_axis(sums, best, axis=1)
    return cells


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _best(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, rough: np.ndarray, k: int) -> list[tuple]:
    """The k best candidates, ties to smaller ids; ``rough`` products only preselect."""
    rough = np.where(ids == query_id, -np.inf, rough)
    if np.isfinite(rough).sum() > k:
        last = np.partition(rough, -k)[-k]
        near = np.flatnonzero(rough >= last - 1e-9 * max(1.0, abs(last)))
    else:
        near = np.flatnonzero(np.isfinite(rough))
    exact = (vectors[near] * query).sum(axis=1)
    order = np.lexsort((ids[near], -exact))[:k]
    return [(query_id, int(ids[near][i]), float(exact[i])) for i in order]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has finite numbers only, not all zero, and the most common length."""
    clean = vectors.where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    ).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return clean.withColumn("width", F.size("embedding"))


@dataclass(frozen=True)
class Band:
    """Vectors of similar length: the shortest and longest length, and their number."""

    least: float
    most: float
    count: int


def length_bands(steps: list[Band]) -> list[Band]:
    """Join narrow steps of length, longest first, into bands in which no vector is twice as long as another."""
    bands: list[Band] = []
    for step in sorted(steps, key=lambda s: -s.most):
        if bands and 2 * step.least >= bands[-1].most:
            bands[-1] = Band(step.least, bands[-1].most, bands[-1].count + step.count)
        else:
            bands.append(step)
    return bands


def _compared(asking: DataFrame, stored: DataFrame, dims: int, k: int, block_rows: int) -> DataFrame:
    """The k best of each block for each query, among the vectors in the cells it looks into.

    Both sides have vec_id, embedding, cells and block.
    """
    parts = lambda side, name: side.groupBy("block").agg(F.ceil(F.count("*") / (2 * block_rows)).cast("int").alias(name))
    sizes = parts(stored, "stored_parts").join(parts(asking, "asking_parts"), "block")  # one row per block
    part = lambda name: F.pmod(F.xxhash64("vec_id"), name).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    stored = stored.join(sizes, "block").withColumn("own", part("stored_parts")).withColumn("other", every("asking_parts"))
    asking = asking.join(sizes, "block").withColumn("other", part("asking_parts")).withColumn("own", every("stored_parts"))
    keys, fields = ["block", "own", "other"], ["vec_id", "embedding", "cells"]

    def rank(queries: pa.Table, stock: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(queries) and len(stock):
            stocked = stock["cells"].combine_chunks().flatten().to_numpy()
            order = np.argsort(stocked, kind="stable")
            stocked, ids, vectors = stocked[order], stock["vec_id"].to_numpy()[order], _matrix(stock["embedding"], dims)[order]
            asked, looked = _matrix(queries["embedding"], dims), queries["cells"].combine_chunks()
            starts, ends = (np.searchsorted(stocked, looked.flatten().to_numpy(), side) for side in ("left", "right"))
            offsets = looked.offsets.to_numpy() - looked.offsets[0].as_py()
            for row, query_id in enumerate(queries["vec_id"].to_pylist()):
                own = slice(offsets[row], offsets[row + 1])
                near = _ranges(starts[own], ends[own])
                if len(near):
                    some = vectors[near]
                    found += _best(ids[near], some, query_id, asked[row], some @ asked[row], k)
        columns = zip(*found, strict=True) if found else ((), (), ())
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    return asking.select(*keys, *fields).groupBy(*keys).cogroup(stored.select(*keys, *fields).groupBy(*keys)).applyInArrow(rank, RESULT)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start to before its end."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.dropDuplicates(["query_id", "vec_id"])
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest(vectors: DataFrame, is_query, k: int = 20, tables: int = TABLES, probes: float = PROBES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest found for each query among all other vectors.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on its rows.
    ``probes`` scales how many cells a query looks into.  Tables of up to ``WHOLE_ROWS`` vectors are searched exactly.  Returns
    query_id, rank (from 1), vec_id and score, the inner product in double
    precision.  Vectors that are NULL, zero, of another length than most, or hold
    NULL or a non-finite number take no part.  Rows that repeat a vec_id count as one
    vector, whichever is nearer.  A query gets fewer rows only if there are fewer
    candidates.  An empty table gives an empty result.
    """
    clean = usable_vectors(vectors)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x))
    steps = (
        clean.withColumn("norm", norm).groupBy("width", F.floor(8 * F.log2("norm")).alias("step"))
        .agg(F.min("norm").alias("least"), F.max("norm").alias("most"), F.count("*").alias("n")).collect()
    )
    if not steps:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    counts: dict[int, int] = {}
    for step in steps:
        counts[step.width] = counts.get(step.width, 0) + step.n
    dims = min(counts, key=lambda width: (-counts[width], width))
    bands = length_bands([Band(step.least, step.most, step.n) for step in steps if step.width == dims])
    level = any(band.least < band.most * (1 - 1e-6) for band in bands)
    width = 1 << (dims + level - 1).bit_length()
    # A table's cells are dealt over so many blocks; a band without blocks is compared in full.
    blocks = [0 if band.count <= WHOLE_ROWS else max(1, band.count // block_rows) for band in bands]
    widths = [cell_widths(band.count, width) for band in bands]
    looked = [min(MOST_PROBES, max(1, round(probes * np.prod([2.0 * w for w in each]) ** GROWTH))) for each in widths]
    firsts = np.cumsum([0] + [max(1, tables * count) for count in blocks]).tolist()
    floors = np.array([band.least for band in bands[:-1]]) * (1 - 1e-9)  # lengths below a floor belong to a later band
    rows = clean.where(F.col("width") == dims).withColumn("asks", F.coalesce(is_query, F.lit(False)))

    def turned(matrix: np.ndarray, longest: float | None) -> np.ndarray:
        """Unit vectors: queries, which have no ``longest``, by their direction, stored ones with the added coordinate."""
        wide = np.zeros((len(matrix), width))
        wide[:, :dims] = matrix / (longest or np.linalg.norm(matrix, axis=1, keepdims=True))
        if level and longest:
            wide[:, dims] = np.sqrt(np.maximum(0, 1 - (wide[:, :dims] ** 2).sum(axis=1)))
        return wide

    def placed(part: pa.RecordBatch, axes: np.ndarray, block: int, count: int) -> Iterator[pa.RecordBatch]:
        """The rows with their cells, once for each of the ``count`` blocks from ``block`` on that hold any of these."""
        for n in range(count):
            own = [row[row % count == n].tolist() for row in axes] if count > 1 else axes.tolist()
            take = pa.array([i for i, row in enumerate(own) if row], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id").take(take), part.column("embedding").take(take),
                 pa.array([row for row in own if row], pa.list_(pa.int64())), pa.array([block + n] * len(take), pa.int32())],
                ["vec_id", "embedding", "cells", "block"])

    def hashed(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 2048):
                    part = batch.slice(at, 2048)
                    matrix = _matrix(part.column("embedding"), dims)
                    band_of = (np.linalg.norm(matrix, axis=1)[:, None] < floors).sum(axis=1)
                    for n, band in enumerate(bands):
                        own = np.arange(len(matrix)) if query else np.flatnonzero(band_of == n)
                        if not len(own):
                            continue
                        some = part if len(own) == len(matrix) else part.take(pa.array(own))
                        if not blocks[n]:
                            yield from placed(some, np.zeros((len(own), 1), int), firsts[n], 1)
                            continue
                        wide = turned(matrix[own], None if query else band.most)
                        for table in range(tables):
                            cells = likely_cells(wide, table, widths[n], looked[n]) if query else own_cells(wide, table, widths[n])
                            yield from placed(some, cells, firsts[n] + table * blocks[n], blocks[n])
        return run

    kind = dict(clean.dtypes)["embedding"]
    schema = f"vec_id long, embedding {kind}, cells array<long>, block int"
    stored = rows.select("vec_id", "embedding").mapInArrow(hashed(False), schema)
    asking = rows.where("asks").select("vec_id", "embedding").mapInArrow(hashed(True), schema)
    found = _ranked(_compared(asking, stored, dims, k, block_rows), k)
    if not any(blocks) and len(bands) == 1:
        return found
    found = materialized(vectors.sparkSession, found, "neighbours")
    full = found.groupBy("query_id").count().where(F.col("count") >= min(k, counts[dims] - 1)).select(F.col("query_id").alias("vec_id"))
    short = materialized(vectors.sparkSession, rows.where("asks").select("vec_id", "embedding").join(full, "vec_id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    whole = lambda side: side.select("vec_id", "embedding", F.array(F.lit(0).cast("long")).alias("cells"), F.lit(0).alias("block"))
    completed = _ranked(_compared(whole(short), whole(rows), dims, k, block_rows), k)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(completed)
