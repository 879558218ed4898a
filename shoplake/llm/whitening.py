"""Embedding whitening with distributed block matrices.

Rows are put on a whole-number grid, so that means are exact, and gathered into
blocks. The centred blocks form an MLlib BlockMatrix: its transpose times itself is
the scatter matrix, a small eigenproblem gives the whitening matrix, and
multiplying the blocks by that matrix projects every row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored
from shoplake.llm.vectors import finite_vectors

BLOCK_ROWS = 4096
#: Numbers that each task has for its blocks.
BLOCKS_PER_TASK = 1 << 15
#: Blocks projected by one multiplication; their matrix of doubles is spread over the square root of as many tasks.
BLOCKS_AT_ONCE = 1024
#: An eigenvalue below this part of the largest one is rounding error, not variance.
LEAST_VARIANCE = 1e-13


def grid_blocks(vectors: DataFrame, scale: int, offset: int) -> DataFrame:
    """Whole vectors in blocks of rows: block number, width of the rows, their ids, and floor(scale * entry) + offset of all entries."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() * BLOCKS_PER_TASK, {}

        def block(width: int) -> pa.RecordBatch:
            ids, entries = (np.concatenate(part) for part in zip(*waiting.pop(width), strict=True))
            return pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int32()), "width": pa.array([width], pa.int32()), "ids": [ids], "entries": [entries.ravel()]})

        for batch in batches:
            matrix, whole = finite_vectors(batch.column("embedding"))
            widths, ids = batch.column("width").to_numpy(), batch.column("vec_id").to_numpy()
            for width in np.unique(widths[whole]):
                own = np.flatnonzero(whole & (widths == width))
                for start in range(0, len(own), BLOCK_ROWS):
                    rows = own[start : start + BLOCK_ROWS]
                    if sum(len(part) for part, _ in waiting.get(width, [])) + len(rows) > BLOCK_ROWS:
                        yield block(width)
                        number += 1
                    waiting.setdefault(width, []).append((ids[rows], np.floor(matrix[rows, :width] * scale).astype(np.int64) + offset))
        for width in list(waiting):
            yield block(width)
            number += 1

    rows = vectors.where("vec_id is not null and size(embedding) > 0").select(F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("width"))
    return rows.mapInArrow(gather, "block int, width int, ids array<long>, entries array<long>")


def entry_sums(blocks: DataFrame) -> tuple[int, np.ndarray]:
    """Number of rows and the exact sum of each entry, over the rows of the most frequent width (of equals the greatest)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, entries in zip(*(batch.column(name) for name in ("width", "ids", "entries")), strict=True):
                sums = entries.values.to_numpy().reshape(-1, width.as_py()).sum(0)
                yield pa.RecordBatch.from_pydict({"width": np.full(len(sums), width.as_py()), "place": np.arange(len(sums)), "n": np.full(len(sums), len(ids)), "total": sums})

    sums = blocks.mapInArrow(add, "width long, place long, n long, total long").groupBy("width", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    frequent = sums.groupBy("width").agg(F.max("n").alias("most")).orderBy(F.desc("most"), F.desc("width")).limit(1)
    rows = sums.join(F.broadcast(frequent), "width").orderBy("place").select("n", "total").toArrow()
    return (rows.column("n")[0].as_py() if len(rows) else 0), rows.column("total").to_numpy()


def _matrices(blocks: DataFrame, width: int, column: str = "matrix") -> RDD:
    return blocks.select("block", column).rdd.map(lambda row: ((row[0], 0), DenseMatrix(len(row[1]) // 8 // width, width, np.frombuffer(row[1]), True)))


def scatter_matrix(blocks: DataFrame, width: int) -> np.ndarray:
    """Transpose times matrix, over blocks of centred rows (block, matrix).

    Each task first reduces its rows to a triangular factor with the same scatter,
    so only width * width numbers of each task are multiplied across the cluster.
    """

    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.zeros((width, width))
        for batch in batches:
            for rows in batch.column("matrix"):
                upper = np.linalg.qr(np.vstack([upper, np.frombuffer(rows.as_buffer()).reshape(-1, width)]), "r")
        yield pa.RecordBatch.from_pydict({"block": pa.array([TaskContext.get().partitionId()], pa.int32()), "matrix": [upper.tobytes()]})

    factors = BlockMatrix(_matrices(blocks.select("block", "matrix").mapInArrow(factor, "block int, matrix binary"), width).cache(), width, width)
    tasks = factors.blocks.getNumPartitions()
    # The Scala method can split the sum over several tasks; the Python wrapper lacks that parameter.
    product = factors.transpose()._java_matrix_wrapper.call("multiply", factors._java_matrix_wrapper._java_model, max(1, tasks // 32))
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def project(blocks: DataFrame, directions: np.ndarray) -> DataFrame:
    """Blocks of centred rows times a small matrix: block and matrix."""
    spark, (width, kept) = blocks.sparkSession, directions.shape
    numbers = np.sort(blocks.select("block").toArrow().column("block").to_numpy())  # one number for BLOCK_ROWS rows, as MLlib itself gathers
    products = []
    for start in range(0, len(numbers), BLOCKS_AT_ONCE):
        own = numbers[start : start + BLOCKS_AT_ONCE]
        rows = BlockMatrix(_matrices(blocks.where(F.col("block").between(int(own[0]), int(own[-1]))), width), BLOCK_ROWS, width, (int(own[-1]) + 1) * BLOCK_ROWS, width)
        whitener = spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, kept, directions.ravel("F")))], len(own))
        products.append(rows.multiply(BlockMatrix(whitener, width, kept, width, kept)).blocks)
    rows = spark.sparkContext.union(products).map(lambda block: (block[0][0], bytearray(block[1].toArray().tobytes())))
    return spark.createDataFrame(rows, "block int, matrix binary")


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, offset: int = 0) -> DataFrame:
    """Every row's coordinates along the strongest principal components, each with variance one.

    `vectors` has vec_id and embedding; other columns are ignored. Each entry becomes
    floor(scale * entry) + offset. The result has a row for each row and component:
    vec_id, component (from 1, by falling variance), n (rows), deviation (sum of
    (n * entry - sum of the entry)^2, exact; null beyond 64 bits), whitened, explained
    (the component's share of the variance) and identity_error (largest entry of the
    whitened covariance minus the identity). Rows with a null vec_id or a vector that
    is null, empty or has a null or non-finite entry are left out, and so are vectors of
    another length than most. Repeated rows all count. Components without variance
    are left out, so equal rows or an empty table give an empty result.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    grid = stored(grid_blocks(vectors, scale, offset))
    n, sums = entry_sums(grid)
    width = len(sums)
    grid = grid.where(F.col("width") == width)

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = [(entries.values.to_numpy().reshape(-1, width) - sums / n).tobytes() for entries in batch.column("entries")]
            yield pa.RecordBatch.from_pydict({"block": batch.column("block"), "matrix": centred})

    centred = grid.select("block", "entries").mapInArrow(centre, "block int, matrix binary")
    if not n:
        return spark.createDataFrame([], schema)
    values, directions = np.linalg.eigh(scatter_matrix(centred, width) / n)
    values, directions, total = values[::-1][:components], directions[:, ::-1][:, :components], values.sum()
    varied = values > LEAST_VARIANCE * max(values[0], 1)
    values, directions = values[varied], directions[:, varied]
    if not len(values):
        return spark.createDataFrame([], schema)
    whitened = stored(project(centred, directions / np.sqrt(values)))
    error = float(np.abs(scatter_matrix(whitened, len(values)) / n - np.eye(len(values))).max())

    def deviations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for entries in batch.column("entries"):
                distance = n * entries.values.to_numpy().reshape(-1, width) - sums
                fits = (distance.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                found.append(pa.array((distance**2).sum(1), pa.int64(), mask=~fits))
            yield pa.RecordBatch.from_pydict({"of_block": batch.column("block"), "ids": batch.column("ids"), "deviations": pa.array([x.to_pylist() for x in found], pa.list_(pa.int64()))})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, deviation, matrix in zip(*(batch.column(name) for name in ("ids", "deviations", "matrix")), strict=True):
                count, kept = len(ids), len(values)
                each = np.repeat(np.arange(count), kept)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids.values.take(pa.array(each)), "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), count), "n": np.full(count * kept, n),
                    "deviation": deviation.values.take(pa.array(each)), "whitened": np.frombuffer(matrix.as_buffer()),
                    "explained": np.tile(values / total, count), "identity_error": np.full(count * kept, error),
                })

    exact = grid.select("block", "ids", "entries").mapInArrow(deviations, "of_block int, ids array<long>, deviations array<long>")
    return exact.join(whitened, F.col("of_block") == F.col("block")).select("ids", "deviations", "matrix").mapInArrow(rows, schema)
