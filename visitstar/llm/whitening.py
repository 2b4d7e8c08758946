"""Whitening of embeddings: uncorrelated components of equal variance.

Entries become whole numbers first, so that copies are recognised and sums are exact.
The mean and the covariance are taken over the different vectors, by partial sums in
every task; only sums of the vectors' dimension reach the Spark driver.  There the
covariance is split into its components (``spectral``), which are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.llm.spectral import EPS, eigenvectors
from visitstar.session import cut_lineage

# Steps per unit of an entry, and what is added to keep entries positive.
STEPS = 64
OFFSET = 1_000_000
# Tasks that add up the sums of all others; as many sums reach the Spark driver.
MERGERS = 16
# Larger entries have no exact whole number.
LARGEST = float(1 << 46)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x): entries as whole numbers, for vectors whose entries are all finite."""
    usable = F.forall("embedding", lambda e: F.coalesce(F.abs(e.cast("double")) < LARGEST, F.lit(False)))
    return embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(usable).select(
        "vec_id", F.transform("embedding", lambda e: F.floor(e.cast("double") * STEPS) + OFFSET).alias("x"))


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _total(vectors: DataFrame, size: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors.

    Every task sums its own vectors, and MERGERS tasks add up what those found.
    """
    def packed(total: np.ndarray | None) -> pa.RecordBatch:
        found = [] if total is None else [total.astype(kind).tobytes()]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = part(_matrix(batch, size))
                total = more if total is None else total + more
        yield packed(total)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column("total"):
                more = np.frombuffer(value.as_buffer(), kind)
                total = more if total is None else total + more
        yield packed(total)

    rows = vectors.select("x").mapInArrow(add, "total binary").repartition(MERGERS).mapInArrow(merge, "total binary")
    return sum(np.frombuffer(row.total, kind) for row in rows.collect())


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Whitened components of every vector, the strongest first.

    Reads ``vec_id`` and ``embedding``; other columns are ignored.  Returns vec_id,
    component (from 1), n (different vectors), deviation (squared distance from the
    mean, times n squared; NULL where 64 bits can't hold it), whitened, explained (the
    component's share of all variance) and identity_error (the largest entry by which
    the covariance of the whitened vectors differs from the identity).

    Vectors that are NULL, empty or hold an entry that is NULL or not finite are left
    out, as are those of another length than most.  Rows that share an id are each
    returned.  Components without variance don't exist; an empty table has none.
    """
    schema = f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, component int, n long, " \
             "deviation long, whitened double, explained double, identity_error double"
    vectors = whole_vectors(embeddings)
    lengths = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    size = lengths["size"]
    vectors = vectors.where(F.size("x") == size)
    fit = cut_lineage(vectors.select("x").distinct())
    count = fit.count()
    sums = _total(fit, size, "int64", lambda x: x.sum(axis=0))

    def centred(x: np.ndarray) -> np.ndarray:
        return (count * x - sums) / count

    def products(x: np.ndarray) -> np.ndarray:
        y = centred(x)
        return (y.T @ y).ravel()

    covariance = _total(fit, size, "float64", products).reshape(size, size) / count
    values, axes = eigenvectors(covariance)
    kept = min(components, int((values > 100 * size * EPS * max(values[0], 0)).sum()))
    weights = axes[:, :kept] / np.sqrt(values[:kept])

    def whitened_products(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ weights
        return (y.T @ y).ravel()

    error = 0.0
    if kept:
        again = _total(fit, size, "float64", whitened_products).reshape(kept, kept) / count
        error = float(np.abs(again - np.eye(kept)).max())
    shares = values[:kept] / np.trace(covariance) if kept else np.empty(0)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, size)
            off = count * x - sums
            deviation = (off * off).sum(axis=1)
            too_large = (off.astype(np.float64) ** 2).sum(axis=1) > 9e18
            rows = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), count)),
                pa.array(deviation[rows], mask=too_large[rows]),
                pa.array((centred(x) @ weights).ravel()),
                pa.array(np.tile(shares, len(x))),
                pa.array(np.full(len(rows), error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(apply, schema)
