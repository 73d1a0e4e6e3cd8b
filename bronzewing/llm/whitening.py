"""Whitening of embeddings: centred, turned onto their main directions and scaled to variance 1.

Entries are first rounded down to steps of 1/64 and kept as whole numbers, so sums over any
number of vectors are exact and don't depend on how they are dealt to tasks. Each task adds
up its vectors and sends one row per dimension. The covariance is taken of centred
numbers in a second pass, so an offset common to all vectors costs no precision. Only sums, of the
size of one covariance matrix, reach the driver, where its eigenvectors are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzewing.llm.eigen import leading_eigenvectors
from bronzewing.llm.tables import table

STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 32
LARGEST = 2.0**45  # larger entries count as this, so that sums stay exact


def whole_numbers(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per length of vector: the rows that have only finite entries, and these as whole numbers."""
    values = vectors.values.to_numpy(zero_copy_only=False)
    begins, sizes = vectors.offsets.to_numpy()[:-1], np.diff(vectors.offsets.to_numpy())
    sizes = np.where(vectors.is_valid().to_numpy(zero_copy_only=False), sizes, 0)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        entries = values[begins[rows][:, None] + np.arange(size)]
        finite = np.isfinite(entries).all(axis=1)
        entries = np.clip(entries[finite], -LARGEST, LARGEST)
        yield rows[finite], np.floor(entries * STEPS).astype(np.int64) + OFFSET


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per length and dimension, the number of vectors and their sum."""
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for _, x in whole_numbers(batch["vector"]):
            n, total = found.get(x.shape[1], (0, 0))
            found[x.shape[1]] = n + len(x), total + x.sum(axis=0)
    for size, (n, total) in found.items():
        same = np.full(size, size), np.arange(size), np.full(size, n), total
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in same], ["size", "dimension", "n", "total"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the rows of partial matrices, per row number."""
    rows: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, values in zip(batch["i"].to_pylist(), batch["row"], strict=True):
            rows[i] = rows.get(i, 0.0) + values.values.to_numpy()
    yield _matrix_rows(rows)


def _matrix_rows(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    kind = pa.list_(pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int32()), pa.array(list(rows.values()), kind)], ["i", "row"])


def covariance(vectors: DataFrame, size: int, n: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of values(x), which are centred, over all vectors x, divided by n."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, x in whole_numbers(batch["vector"]):
                if x.shape[1] == size:
                    y = values(x)
                    total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            yield _matrix_rows(dict(enumerate(total)))

    kind = "i int, row array<double>"
    rows = vectors.select("vector").mapInArrow(products, kind).repartition("i").mapInArrow(_added, kind).collect()
    return np.array([r.row for r in sorted(rows)]) / n


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Vectors that are null or have null, infinite or NaN entries are left out, and so are those
    of another length than most (of two lengths as frequent, the greater counts). Components
    without variance have no rows, so equal vectors or a single one give none. Repeated rows
    count as often as they occur. deviation is the exact squared distance of n * x from the sum of all;
    it is null where a long can't hold it. Other columns aren't read, whatever their names.
    """
    numbers = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = f"vec_id {vectors.schema[id_col].dataType.simpleString()}, {numbers}"
    source = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sums = source.select("vector").mapInArrow(_sums, "size long, dimension long, n long, total long")
    by_size = sums.groupBy("size", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    most = by_size.agg(F.max(F.struct("n", "size")).alias("m")).select("m.*").first()
    if most.n is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, size = most
    total = np.array([r.total for r in by_size.where(F.col("size") == size).orderBy("dimension").collect()], dtype=np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    v = covariance(source, size, n, centred)
    if not v.any():
        return vectors.sparkSession.createDataFrame([], schema)
    values, directions = leading_eigenvectors(v, min(components, size))
    some = values > values[0] * size * np.finfo(float).eps
    values, directions = values[some], directions[:, some]
    scaled, explained = directions / np.sqrt(values), values / np.trace(v)
    check = covariance(source, size, n, lambda x: centred(x) @ scaled)
    error = float(np.abs(check - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            for rows, x in whole_numbers(batch["vector"]):
                if x.shape[1] != size:
                    continue
                apart = n * x - total
                fits = (apart.astype(float) ** 2).sum(axis=1) < 9.2e18
                deviation = pa.array((apart**2).sum(axis=1), pa.int64(), mask=~fits)
                each = np.repeat(np.arange(len(rows)), k)
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].take(pa.array(rows[each])),
                    pa.array(np.tile(np.arange(1, k + 1), len(rows)), pa.int32()),
                    pa.array(np.full(len(each), n), pa.int64()),
                    deviation.take(pa.array(each)),
                    pa.array((centred(x) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(len(each), error)),
                ], names=[part.split()[0] for part in schema.split(", ")])

    return source.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main components of every embedding, scaled to variance 1."""
    return whitened(table(spark, data_dir, "embeddings"))
