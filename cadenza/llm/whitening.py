"""Whitening of embeddings: project vectors on the principal directions of a fit list, each scaled to variance 1.

Vectors are packed into blocks inside the tasks that read them, and centred
blocks form an MLlib ``BlockMatrix``.  Its transpose times itself is the
scatter matrix, whose eigenvectors are computed on the driver (it has only as
many rows as a vector has entries).  Multiplying the centred rows by the
whitening matrix projects them, again block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.skew import checkpointed, schema_of

CELLS = 1 << 18  # entries of one block, 2 MB as doubles
TOGETHER = 16  # blocks that one task multiplies
MATRIX = T.StructType([T.StructField("part", T.LongType()), T.StructField("place", T.LongType()), T.StructField("matrix", MatrixUDT(), False)])


class Whitening(NamedTuple):
    """A fitted projection, its directions sorted by falling variance.

    ``sums`` are the column sums of the ``rows`` fitted vectors, exact for
    integers.  ``shares`` are the parts of the whole variance that lie along
    the directions.  ``error`` is the largest entry by which the covariance of
    the projected fit list differs from the identity.
    """

    rows: int
    sums: np.ndarray
    shares: np.ndarray
    matrix: np.ndarray
    error: float


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector can be projected: not null or empty, all entries finite, and of the commonest length (of two, the longer)."""
    sizes = vectors.filter(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    finite = F.forall(vector, lambda e: F.coalesce(F.abs(e) < float("inf"), F.lit(False)))
    return vectors.filter((F.size(vector) == sizes.agg(F.max_by("size", F.struct("count", "size"))).scalar()) & finite)


def pack(vectors: DataFrame, vector: str) -> DataFrame:
    """(part, place, rest, kind, values): blocks of vectors, with the other columns as a list.

    Blocks are named by the task that read them and their place in it.  Their
    entries are kept column by column in the smallest type that holds them.
    """
    rest = [c for c in vectors.columns if c != vector]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(place: int, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
            flat = table.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
            if flat.dtype.kind == "i":
                flat = flat.astype(np.result_type(np.min_scalar_type(min(flat.min(), -1)), np.min_scalar_type(-max(flat.max(), 0) - 1)))
            return pa.RecordBatch.from_arrays([
                pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([place], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table.column("rest")),
                pa.array([flat.dtype.str]), pa.array([flat.T.tobytes()], pa.binary()),
            ], names=["part", "place", "rest", "kind", "values"])

        waiting, held, place = [], 0, 0
        for batch in batches:
            while len(batch):
                most = rows_per_block(len(batch.column("vector")[0]))
                taken = batch.slice(0, most - held)
                waiting, held, batch = [*waiting, taken], held + len(taken), batch.slice(len(taken))
                if held == most:
                    yield block(place, waiting)
                    waiting, held, place = [], 0, place + 1
        if held:
            yield block(place, waiting)

    plain = vectors.select(F.struct(*rest or [F.lit(0).alias("none")]).alias("rest"), F.col(vector).alias("vector"))
    rows = plain.select(F.lit(0).cast("long").alias("part"), F.lit(0).cast("long").alias("place"), F.array("rest").alias("rest"))
    return checkpointed(plain.mapInArrow(run, schema_of(rows, "kind string, values binary")))


def rows_per_block(size: int) -> int:
    return max(1, CELLS // size)


def entries(kind: str, values: pa.Scalar, size: int) -> np.ndarray:
    """The vectors of a packed block, one per column."""
    return np.frombuffer(values.as_buffer(), kind).reshape(size, -1)


def column_sums(packed: DataFrame) -> tuple[int, np.ndarray]:
    """Number and column sums of all packed vectors; exact for integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            for rows, kind, values in zip(batch.column("rest"), batch.column("kind").to_pylist(), batch.column("values")):
                n, total = n + len(rows), total + np.frombuffer(values.as_buffer(), kind).reshape(-1, len(rows)).sum(1)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.dtype.str]), pa.array([total.tobytes()], pa.binary())], names=["n", "kind", "sums"])

    found = packed.select("rest", "kind", "values").mapInArrow(run, "n long, kind string, sums binary").collect()  # one row for each task
    return sum(row.n for row in found), sum(np.frombuffer(row.sums, row.kind) for row in found)


def centred(packed: DataFrame, mean: np.ndarray) -> DataFrame:
    """(part, place, matrix): the packed vectors less ``mean``, as rows; short blocks are filled up with zeros."""
    size = len(mean)
    most = rows_per_block(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (kind, values) in enumerate(zip(batch.column("kind").to_pylist(), batch.column("values"))):
                block = entries(kind, values, size) - mean[:, None]
                filled = np.zeros((size, most))
                filled[:, :block.shape[1]] = block
                none = pa.nulls(1, pa.list_(pa.int32()))
                matrix = pa.StructArray.from_arrays(
                    [pa.array([1], pa.int8()), pa.array([most], pa.int32()), pa.array([size], pa.int32()), none, none,
                     pa.ListArray.from_arrays(pa.array([0, filled.size], pa.int32()), pa.array(filled.ravel())), pa.array([False])],
                    names=["type", "numRows", "numCols", "colPtrs", "rowIndices", "values", "isTransposed"])
                yield pa.RecordBatch.from_arrays([batch.column("part").slice(i, 1), batch.column("place").slice(i, 1), matrix], names=["part", "place", "matrix"])

    return packed.select("part", "place", "kind", "values").mapInArrow(run, MATRIX)


def block_matrix(blocks: DataFrame, row, column, rows: int, columns: int, shape: tuple[int, int]) -> BlockMatrix:
    """The ``BlockMatrix`` with each block's ``matrix`` at (row, column), made without passing Python objects."""
    placed = blocks.select(F.struct(row.alias("_1"), column.alias("_2")).alias("_1"), F.col("matrix").alias("_2"))
    return BlockMatrix(callMLlibFunc("createBlockMatrix", placed, rows, columns, rows * shape[0], columns * shape[1]), rows, columns)


def scatter(blocks: DataFrame, parts: int, places: int, size: int) -> np.ndarray:
    """The sum over all rows of the products of their entries.  Each task multiplies a few blocks, then the products are added up."""
    column = block_matrix(blocks, F.col("part") * places + F.col("place"), F.lit(0).cast("long"), rows_per_block(size), size, (parts * places, 1))
    splits = -(-parts * places // TOGETHER)
    product = column.transpose()._java_matrix_wrapper.call("multiply", column._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, size, size).toLocalMatrix().toArray()


def projected(blocks: DataFrame, matrix: np.ndarray, parts: int, places: int) -> DataFrame:
    """(part, place, matrix): each block times ``matrix``.

    MLlib cuts the rows and the columns of a product among tasks alike, so
    blocks lie on a grid of tasks and places, and are multiplied by a matrix
    that holds ``matrix`` once for every place.
    """
    size, kept = matrix.shape
    rows = rows_per_block(size)
    grid = block_matrix(blocks, F.col("part"), F.col("place"), rows, size, (parts, places))
    each = blocks.sparkSession.sparkContext.parallelize([((i, i), Matrices.dense(size, kept, matrix.ravel("F"))) for i in range(places)], 1)
    product = grid.multiply(BlockMatrix(each, size, kept, size * places, kept * places))
    found = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model)
    return found.select(F.col("_1._1").cast("long").alias("part"), F.col("_1._2").cast("long").alias("place"), F.col("_2").alias("matrix"))


def grid_of(packed: DataFrame) -> tuple[int, int]:
    """Numbers of tasks and of blocks in a task, at most."""
    return tuple(packed.agg(F.coalesce(F.max("part") + 1, F.lit(0)), F.coalesce(F.max("place") + 1, F.lit(0))).first())


def fit(vectors: DataFrame, vector: str = "vector", components: int = 4) -> Whitening:
    """Learn the first ``components`` directions from all rows of ``vectors``, which are as ``usable`` returns them.

    Directions without variance get a column of zeros, so every vector is 0
    along them.  An empty table gives a model without directions.
    """
    packed = pack(vectors.select(vector), vector)
    n, sums = column_sums(packed)
    if not n:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    parts, places = grid_of(packed)
    blocks = centred(packed, sums / n)
    covariance = scatter(blocks, parts, places, len(sums)) / n
    variances, directions = np.linalg.eigh(covariance)
    variances, directions, total = variances[::-1][:components], directions[:, ::-1][:, :components], np.trace(covariance)
    real = variances > total * len(sums) * np.finfo(float).eps
    matrix = np.where(real, directions / np.sqrt(np.where(real, variances, 1)), 0)
    error = covariance_error(projected(blocks, matrix, parts, places), n, real) if real.any() else 0.0
    return Whitening(n, sums, np.where(real, variances, 0) / (total or 1), matrix, error)


def covariance_error(whitened: DataFrame, n: int, real: np.ndarray) -> float:
    """The largest entry by which the covariance of projected, centred rows differs from the identity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(real) + 1, len(real)))
        for batch in batches:
            for values in batch.column("matrix").field("values"):
                rows = values.values.to_numpy().reshape(len(real), -1)
                total += np.vstack([rows @ rows.T, rows.sum(1)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    total = sum(np.frombuffer(row.sums).reshape(-1, len(real)) for row in whitened.select("matrix").mapInArrow(run, "sums binary").collect())
    mean = total[-1] / n
    covariance = total[:-1] / n - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(len(real)))[np.ix_(real, real)].max())


def apply(vectors: DataFrame, model: Whitening, vector: str = "vector", into: str = "whitened") -> DataFrame:
    """Replace the vectors, as ``usable`` returns them, by their projections, an array in column ``into``.

    All other columns stay; one that is named ``into`` is replaced.
    """
    size, kept = model.matrix.shape
    rest = [c for c in vectors.columns if c not in (vector, into)]
    packed = pack(vectors.select(*rest, vector), vector)
    parts, places = grid_of(packed)
    if not parts:
        return vectors.select(*rest, F.array().cast("array<double>").alias(into))
    found = projected(centred(packed, model.sums / model.rows), model.matrix, parts, places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in zip(batch.column("rest"), batch.column("matrix").field("values")):
                block = values.values.to_numpy().reshape(kept, -1).T[:len(rows.values)]
                places = pa.array(np.arange(len(block) + 1) * kept, pa.int32())
                columns = rows.values.flatten()[:len(rest)]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(places, pa.array(block.ravel()))], names=[*rest, into])

    joined = packed.select("part", "place", "rest").join(found, ["part", "place"])
    return joined.select("rest", "matrix").mapInArrow(run, schema_of(vectors.select(*rest), f"`{into}` array<double>"))
