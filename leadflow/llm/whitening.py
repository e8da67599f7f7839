"""Whitening of embeddings: principal components of the corpus, each scaled to unit variance.

Every partition keeps the spectrum (eigenvalues and eigenvectors) of the scatter
of the vectors it has seen. A further vector changes that scatter by a matrix of
rank one, so the new eigenvalues are the roots of a secular equation in the old
ones, and the eigenvectors follow from the roots. Entries that the change does
not touch, and eigenvalues that occur more than once, are set aside first
(deflation). Spectra of partitions are combined the same way, one eigenvector of
the second at a time, a few spectra in each task, until one is left.

Rounding adds up over millions of updates. So a last pass over all vectors
computes their covariance in the basis found, which is almost diagonal there, and
its eigenvectors correct the basis (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.session import ensure_checkpoint_dir
from leadflow.sources.tables import read_table

COMPONENTS = 4
SCALE = 256
#: Spectra that one task combines.
FAN_IN = 8
EPS = np.finfo(float).eps
ROOT_STEPS = 40


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots r of 1 + sum(z^2 / (d - r)) = 0 for ascending, distinct d and nonzero z: one above each d.

    They come as (origin, offset), r = d[origin] + offset, where the origin is the closer neighbour among d:
    differences r - d keep their full precision that way.
    """
    n, weight = len(d), z * z
    poles = np.append(d, d[-1] + weight.sum())
    gap = np.diff(poles)
    middle = 1 + (weight / (d - (d + gap / 2)[:, None])).sum(axis=1)
    origin = np.arange(n) + ((middle < 0) & (np.arange(n) < n - 1))
    delta = d - d[origin][:, None]
    left, right = d - d[origin], poles[1:] - d[origin]
    low, high = np.where(middle < 0, left + gap / 2, left), np.where(middle < 0, right, left + gap / 2)
    x = (low + high) / 2
    below = np.tri(n, dtype=bool)
    for _ in range(ROOT_STEPS):
        inverse = 1 / (delta - x[:, None])
        terms = weight * inverse
        value = 1 + terms.sum(axis=1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        done = np.abs(value) <= EPS * n * (1 + np.abs(terms).sum(axis=1))
        if done.all():
            break
        terms *= inverse
        slope = terms.sum(axis=1)
        slope_left = (terms * below).sum(axis=1)
        # fit a function with the two neighbouring poles to value and slopes, and take its root
        a, b = left - x, right - x
        c = value - a * slope_left - b * (slope - slope_left)
        p, q = (a + b) * value - a * b * slope, a * b * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(all="ignore"):
            new = x + np.where(p > 0, 2 * q / (p + root), (p - root) / (2 * c))
        x = np.where(done, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return origin, x


def update_spectrum(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of A + change * change^T from that of A: ascending eigenvalues, eigenvectors as columns."""
    z = vectors.T @ change
    size = max(float(values[-1]), float(z @ z))
    if size == 0:
        return values, vectors
    # of eigenvalues that are equal, turn the vectors so that only the last one is touched
    edges = np.flatnonzero(np.diff(values, prepend=-np.inf, append=np.inf) > 8 * EPS * size)
    if len(edges) <= len(values):
        vectors = vectors.copy()
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            length = np.sqrt(z[a:b] @ z[a:b])
            if b - a > 1 and length > 0:
                mirror = z[a:b].copy()
                mirror[-1] += length if mirror[-1] >= 0 else -length
                mirror /= np.sqrt(mirror @ mirror)
                vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
                z[a:b] -= 2 * (mirror @ z[a:b]) * mirror
                z[a:b - 1] = 0
    touched = np.flatnonzero(np.abs(z) * np.sqrt(size) > 8 * EPS * size)
    if len(touched) == 0:
        return values, vectors
    d = values[touched]
    origin, offset = secular_roots(d, z[touched])
    apart = (d[origin] - d[:, None]) + offset  # root j minus d i, exact to the last digits
    # the weights for which these are the exact roots: their vectors are orthogonal to full precision
    ratio = apart / np.where(np.eye(len(d), dtype=bool), 1, d - d[:, None])
    fitted = np.sqrt(np.abs(np.prod(ratio, axis=1)))
    turn = np.copysign(fitted, z[touched])[:, None] / apart
    turn /= np.sqrt((turn * turn).sum(axis=0))
    values, basis = values.copy(), vectors.copy()
    values[touched] = d[origin] + offset
    basis[:, touched] = vectors[:, touched] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Number, sums and scatter (as a spectrum) of a set of vectors with whole-number components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def add(self, x: np.ndarray) -> None:
        if self.n:
            change = (x - self.sums / self.n) * np.sqrt(self.n / (self.n + 1))
            self.values, self.vectors = update_spectrum(self.values, self.vectors, change)
        self.n += 1
        self.sums = self.sums + x

    def combine(self, other: Spectrum) -> None:
        if self.n and other.n:
            for value, vector in zip(other.values, other.vectors.T, strict=True):
                if value > 0:
                    self.values, self.vectors = update_spectrum(self.values, self.vectors, np.sqrt(value) * vector)
            apart = other.sums / other.n - self.sums / self.n
            change = apart * np.sqrt(self.n * other.n / (self.n + other.n))
            self.values, self.vectors = update_spectrum(self.values, self.vectors, change)
        elif other.n:
            self.values, self.vectors = other.values, other.vectors
        self.n += other.n
        self.sums = self.sums + other.sums

    def row(self) -> list[pa.Array]:
        return [pa.array([x]) for x in (self.n, self.sums, self.values, self.vectors.ravel())]

    @classmethod
    def of_row(cls, row: dict) -> Spectrum:
        return cls(row["n"], np.array(row["sums"], np.int64), np.array(row["eigenvalues"], float),
                   np.array(row["basis"], float).reshape(len(row["sums"]), -1))


NAMES = ["n", "sums", "eigenvalues", "basis"]
SPECTRUM = "n long, sums array<long>, eigenvalues array<double>, basis array<double>"


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_spectrum(vectors: DataFrame, width: int) -> Spectrum:
    """Spectrum of the scatter of all rows of the column `x`, an array of `width` whole numbers."""
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Spectrum.empty(width)
        for batch in batches:
            for x in _matrix(batch.column(0), width):
                seen.add(x)
        yield pa.record_batch(seen.row(), names=NAMES)

    def of_group(rows: pa.Table) -> pa.Table:
        first, *others = map(Spectrum.of_row, rows.select(NAMES).to_pylist())
        for other in others:
            first.combine(other)
        return pa.table([*first.row()], names=NAMES)

    spectra = vectors.select("x").mapInArrow(of_partition, SPECTRUM).checkpoint()
    while (left := spectra.count()) > 1:
        # numbers of rows are gapless only within a partition, so groups are dealt by hash: about FAN_IN in each
        groups = -(-left // FAN_IN)
        part = F.pmod(F.hash("n", "sums"), F.lit(groups))
        spectra = spectra.withColumn("part", part).groupBy("part").applyInArrow(of_group, SPECTRUM).checkpoint()
    return Spectrum.of_row(spectra.first().asDict()) if left else Spectrum.empty(width)


def covariance_in(vectors: DataFrame, spectrum: Spectrum, basis: np.ndarray) -> np.ndarray:
    """Covariance of the column `x` after projection on the columns of `basis`."""
    mean, size = spectrum.sums / spectrum.n, basis.shape[1]

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            projected = (_matrix(batch.column(0), len(mean)) - mean) @ basis
            total += projected.T @ projected
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["place", "part"])

    entries = vectors.select("x").mapInArrow(of_partition, "place long, part double").groupBy("place").agg(
        F.sum("part").alias("total")).orderBy("place").collect()  # size^2 rows
    found = np.array([e["total"] for e in entries]).reshape(size, size) / spectrum.n
    return (found + found.T) / 2


def whole_components(vector: Column) -> Column:
    """floor(SCALE * c) of each component; NULL if the vector is NULL, empty, or holds a NULL or non-finite one."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for rows (vec_id, x) of whole numbers.

    Components are fitted on the distinct vectors, of which there are n, and come in falling order of variance.
    Rows without a vector take no part. If vectors differ in length, only those of the most frequent length do
    (of several, the greatest). Repeated rows and NULL ids give rows like any other. Components without
    variance are left out, so an empty table or a single distinct vector gives an empty result. `deviation`
    is exact, and NULL where it exceeds 64 bits.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select("vec_id", "x").where("x IS NOT NULL")
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 1
    rows = rows.where(F.size("x") == width)
    # an update costs far more than its bytes suggest, so the partitions must not be merged
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = rows.select("x").distinct().repartition(spread).checkpoint()

    spectrum = fit_spectrum(distinct, width)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if spectrum.n < 2:
        return spark.createDataFrame([], schema)
    values, turn = np.linalg.eigh(covariance_in(distinct, spectrum, spectrum.vectors))
    values, basis = values[::-1], (spectrum.vectors @ turn)[:, ::-1]
    basis = basis / np.linalg.norm(basis, axis=0)
    count = min(components, int((values > width * EPS * 16 * values[0]).sum()))
    explained, scaled = values / values.sum(), basis[:, :count] / np.sqrt(values[:count])
    error = float(np.abs(covariance_in(distinct, spectrum, scaled) - np.eye(count)).max())
    mean = spectrum.sums / spectrum.n

    def project(x: pa.Array) -> pa.Array:
        found = (_matrix(x, width) - mean) @ scaled
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * count), pa.array(found.ravel()))

    sums = F.array(*[F.lit(int(s)) for s in spectrum.sums])
    apart = F.zip_with("x", sums, lambda a, s: F.try_subtract(F.try_multiply(a, F.lit(spectrum.n)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    share = F.element_at(F.array(*[F.lit(float(e)) for e in explained[:count]]), F.col("component"))
    return (rows.select("vec_id", deviation.alias("deviation"), F.arrow_udf(project, "array<double>")("x").alias("all"))
            .select("vec_id", "deviation", F.posexplode("all").alias("place", "whitened"))
            .withColumn("component", F.col("place") + 1)
            .select("vec_id", "component", F.lit(spectrum.n).cast("long").alias("n"), "deviation", "whitened",
                    share.alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitened coordinates of every embedding on the first COMPONENTS components."""
    return whiten(read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), whole_components(F.col("embedding")).alias("x")))
