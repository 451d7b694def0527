"""Embedding whitening from exact integer scatter sums.

Entries become integers (256 steps a unit).  Their cross-products are formed from bits: each
dimension's shifted values are split into bit planes, every plane is packed over the rows into
64-bit words, and a cross-product is the sum of the AND-popcounts of two dimensions' planes, each
weighted by its power of two.  The sums are exact, so they can be merged in any order, and the
covariance is centred while still an integer.  Only the sums of all pairs of dimensions reach the
driver; the vectors never do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.config import ship_by_value, stored

STEPS = 256
# Entries beyond this many steps count as this many, which keeps every sum within a decimal(38).
LARGEST = 2.0**40


def quantized(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, x``: usable vectors as integers; those that are NULL, empty or hold NULL, NaN or infinity go."""
    entry = lambda c: c.cast("double")
    usable = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(entry(c)) & (F.abs(entry(c)) < float("inf")))
    steps = lambda c: F.floor(F.greatest(F.least(entry(c) * STEPS, F.lit(LARGEST)), F.lit(-LARGEST)))
    return vectors.where((F.size(vector_col) > 0) & usable).select(
        F.col(id_col).alias("vec_id"), F.transform(vector_col, steps).alias("x")
    )


def bit_products(u: np.ndarray) -> np.ndarray:
    """Sums over the rows of ``u[:, i] * u[:, j]`` as Python integers, for non-negative ``u``."""
    rows, dims = u.shape
    padded = np.zeros((-(-rows // 64) * 64, dims), np.uint64)
    padded[:rows] = u
    planes = []
    for bit in range(int(u.max()).bit_length()):
        ones = ((padded >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8)
        planes.append(np.ascontiguousarray(np.packbits(ones, axis=0).T).view(np.uint64))
    total = np.zeros((dims, dims), object)
    for a, one in enumerate(planes):
        for b, two in enumerate(planes[: a + 1]):
            common = np.stack([np.bitwise_count(row & two).sum(axis=1, dtype=np.int64) for row in one])
            total += (common if a == b else common + common.T).astype(object) * (1 << (a + b))
    return total


def scatter(x: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of columns of ``x`` and of one more column that is always 1."""
    low = x.min(axis=0)
    shifted = np.column_stack([x - low, np.ones(len(x), np.int64)])
    total = bit_products(shifted.astype(np.uint64))
    low = np.append(low, 0).astype(object)
    sums, rows = total[-1], total[-1, -1]
    return total + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scatter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            part = scatter(_matrix(batch.column(0)))
            total = part if total is None else total + part
    if total is not None:
        i, j = np.triu_indices(len(total))
        cross = pa.array([str(v) for v in total[i, j]])
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), cross], ["i", "j", "cross"])


def _project(n: int, sums: np.ndarray, axes: np.ndarray):
    """Per vector its exact squared distance from the mean, times n squared, and its place on each axis."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            far = max(abs(int(x.min())), abs(int(x.max()))) * n + max(abs(int(s)) for s in sums)
            if far * far * x.shape[1] < 2**63:
                moved = x * n - sums.astype(np.int64)
                deviation = (moved * moved).sum(axis=1)
            else:
                moved = x.astype(object) * n - sums
                deviation = [int(d) if d < 2**63 else None for d in (moved * moved).sum(axis=1)]
            places = (moved.astype(np.float64) / n) @ axes
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * axes.shape[1], places.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deviation, pa.int64()), lists], ["vec_id", "deviation", "places"])

    return apply


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project vectors on their leading principal components, each scaled to variance 1.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``, one row per
    usable vector and component.  The mean and the covariance are those of the distinct integer
    vectors, ``n`` in number, so repeated rows don't shift them.  ``deviation`` is the exact squared
    distance from the mean times ``n`` squared, NULL where it exceeds a long.  ``explained`` is the
    component's share of the variance; ``identity_error`` says how far the covariance of the
    whitened distinct vectors is from the identity.  A component without variance has NULL as
    ``whitened``.  Vectors that are NULL, empty or hold a NULL, NaN or infinite entry are left out;
    vectors of different lengths raise a ValueError.  Other columns are ignored.
    """
    clean = quantized(vectors, id_col, vector_col)
    distinct = stored(clean.select("x").distinct(), "distinct-vectors")
    lengths = distinct.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if lengths[0] != lengths[1]:
        raise ValueError(f"vectors have different lengths, from {lengths[0]} to {lengths[1]}")
    id_type = clean.schema["vec_id"].dataType.simpleString()
    if lengths[0] is None:
        none = "CAST(NULL AS {}) AS {}".format
        return clean.select("vec_id").where("false").selectExpr(
            "vec_id", none("int", "component"), none("long", "n"), none("long", "deviation"),
            none("double", "whitened"), none("double", "explained"), none("double", "identity_error"),
        )
    dims = lengths[0]
    parts = distinct.mapInArrow(_scatter_batches, "i int, j int, cross string")
    total = np.zeros((dims + 1, dims + 1), object)
    for i, j, cross in parts.groupBy("i", "j").agg(F.sum(F.col("cross").cast("decimal(38,0)"))).collect():
        total[i, j] = total[j, i] = int(cross)
    n, sums = total[dims, dims], total[dims, :dims]
    centred = n * total[:dims, :dims] - np.outer(sums, sums)
    values, axes = np.linalg.eigh((centred / (n * n)).astype(np.float64))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    spread = float(sum(centred.diagonal()) / (n * n))
    real = values > dims * np.finfo(float).eps * max(values[0], 0)
    scale = np.where(real, 1 / np.sqrt(np.where(real, values, 1)), 0)

    def places(rows: DataFrame, id_type: str) -> DataFrame:
        return rows.mapInArrow(_project(n, sums, axes * scale), f"vec_id {id_type}, deviation long, places array<double>")

    found = [k for k in range(len(values)) if real[k]]
    pairs = [(a, b) for a in found for b in found if a <= b]
    fitted = places(distinct.select(F.lit(0).alias("vec_id"), "x"), "int")
    at = lambda k: F.col("places")[k]
    covariance = fitted.agg(F.count("*"), *[F.covar_pop(at(a), at(b)) for a, b in pairs]).first()[1:]
    error = max((abs(c - (a == b)) for c, (a, b) in zip(covariance, pairs)), default=0.0)

    shares = F.array(*[F.lit(float(v) / spread if r else 0.0) for v, r in zip(values, real)])
    return places(clean, id_type).select("vec_id", "deviation", F.posexplode("places").alias("k", "place")).select(
        "vec_id",
        (F.col("k") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.when(F.array(*[F.lit(bool(r)) for r in real])[F.col("k")], F.col("place")).alias("whitened"),
        shares[F.col("k")].alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


ship_by_value(__name__)
