"""PCA whitening of embeddings.

Vectors are centred, projected on the leading eigenvectors of their covariance
and scaled to unit variance.  Spark sums the vectors and their centred products
in tasks and adds the partial sums row by row; the driver only gets sums whose
size is set by the number of dimensions, and finds the eigenvectors in them by
spectrum slicing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.spectrum import leading_eigenvectors
from linetally.sources.tables import read_table

# Variances below this share of the total are rounding errors, not directions.
LEAST_SHARE = 1e-13


class Moments(NamedTuple):
    """Number of vectors, their sums by dimension, and their covariance with
    their number as the divisor."""

    count: int
    sums: list
    covariance: np.ndarray


class Whitening(NamedTuple):
    """What :func:`whitened` needs: ``components`` are unit vectors in rows, by
    falling ``variances``; ``total`` is the variance of all dimensions."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray
    total: float


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // len(column))


def usable(vector: str | Column) -> Column:
    """True for vectors that have entries, all of them finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def comparable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """The rows with a usable vector of the commonest length (the longest of
    equally common ones)."""
    rows = df.where(usable(vector))
    lengths = rows.groupBy(F.size(vector).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    return rows.where(F.size(vector) == (common["length"] if common else 0))


def moments(df: DataFrame, vector: str) -> Moments:
    """Moments of vectors of equal length.  Sums of whole numbers are exact.

    Products are centred before they are multiplied, so a large common offset
    costs no digits."""
    whole = df.schema[vector].dataType.elementType.typeName() in ("long", "integer", "short", "byte")
    kind = "long" if whole else "double"
    vectors = df.select(F.col(vector).cast(f"array<{kind}>").alias("vector"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, 0
        for batch in batches:
            if batch.num_rows:
                count += batch.num_rows
                sums = sums + _matrix(batch.column(0)).sum(axis=0)
        if count:
            yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([sums.tolist()])], ["count", "sums"])

    partial = vectors.mapInArrow(add_up, f"count long, sums array<{kind}>")
    totals = (
        partial.select("count", F.posexplode("sums").alias("dimension", "value"))
        .groupBy("dimension").agg(F.sum("count").alias("count"), F.sum("value").alias("value"))
        .orderBy("dimension").collect()
    )
    if not totals:
        return Moments(0, [], np.zeros((0, 0)))
    count, sums = totals[0]["count"], [row["value"] for row in totals]
    mean = np.array([value / count for value in sums])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column(0)) - mean
                products += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(len(mean)), pa.int32()), pa.array(list(products))],
                                         ["dimension", "products"])

    def add_rows(table: pa.Table) -> pa.Table:
        total = _matrix(table["products"].combine_chunks()).sum(axis=0)
        return pa.table({"dimension": table["dimension"][:1], "products": pa.array([total])})

    schema = "dimension int, products array<double>"
    rows = vectors.mapInArrow(multiply, schema).groupBy("dimension").applyInArrow(add_rows, schema)
    covariance = np.array([row["products"] for row in rows.orderBy("dimension").collect()]) / count
    return Moments(count, sums, (covariance + covariance.T) / 2)


def fit_whitening(df: DataFrame, vector: str, components: int) -> Whitening:
    """The leading ``components`` of vectors of equal length; fewer if the
    vectors vary in fewer directions, none if they are all equal or none."""
    found = moments(df, vector)
    total = float(np.trace(found.covariance))
    variances, directions = leading_eigenvectors(found.covariance, components)
    real = variances > LEAST_SHARE * total
    return Whitening(found, directions[real], variances[real], total)


def whitened(df: DataFrame, vector: str, fit: Whitening, output: str = "whitened") -> DataFrame:
    """``df`` with the whitened vector in ``output``, which replaces a column of
    that name.  Vectors must have the length of the fitted ones."""
    rows = df.select(*[c for c in df.columns if c != output], F.col(vector).cast("array<double>").alias(output))
    mean = np.array([value / fit.moments.count for value in fit.moments.sums])
    scale = fit.components.T / np.sqrt(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = (_matrix(batch.column(batch.num_columns - 1)) - mean) @ scale
                offsets = np.arange(len(points) + 1, dtype=np.int32) * points.shape[1]
                points = pa.ListArray.from_arrays(offsets, points.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], points], batch.schema.names)

    return rows.mapInArrow(project, rows.schema)


def identity_error(df: DataFrame, vector: str) -> float:
    """Largest entry by which the covariance of vectors differs from the identity."""
    covariance = moments(df, vector).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def embedding_components(spark: SparkSession, tables_dir: str, components: int = 8) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``:
    the whitened embeddings, a row for each of the leading components.

    Embeddings are put on a whole-number grid of 1/1024 first, so that sums do
    not depend on the order of rows.  ``deviation`` is a vector's squared
    distance from the mean times n squared, null where 64 bits can't hold it."""
    on_grid = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    usable_rows = comparable_vectors(read_table(spark, tables_dir, "embeddings"), "embedding")
    rows = usable_rows.select("vec_id", on_grid.alias("point"))
    fit = fit_whitening(rows, "point", components)
    count = F.lit(fit.moments.count).cast("long")
    sums = F.array(*[F.lit(s).cast("long") for s in fit.moments.sums]).cast("array<long>")
    off = F.zip_with("point", sums, lambda x, s: F.try_subtract(F.try_multiply(count, x), s))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    shares = F.array(*[F.lit(float(v / fit.total)) for v in fit.variances]).cast("array<double>")
    results = whitened(rows.select("vec_id", "point", deviation.alias("deviation")), "point", fit)
    return results.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), count.alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(identity_error(results, "whitened")).alias("identity_error"),
    )
