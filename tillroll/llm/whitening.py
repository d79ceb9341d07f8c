"""Whitening of embeddings: uncorrelated components of unit variance, numbered by certified counts.

Every entry ``c`` becomes the whole number ``floor(1024 c) + 100000``, so that
sums and products over the table are exact, whatever the order in which tasks
finish.  One pass counts the vectors and adds them up; the next centres them and
adds up their products.  Only these sums, as large as the number of dimensions
squared, reach Spark's driver.

There the leading eigenvalues of the covariance are found by slicing its
spectrum: the signs of an LDL' factorisation of the shifted matrix tell how many
eigenvalues lie above the shift.  Halving a range by these counts leaves one
eigenvalue in it, from where Rayleigh quotient iteration converges cubically.  A
result counts only if it lies in the range that holds its number.

Defined cases: vectors that are null, empty or of another length than most, or
that hold a null, a non-finite number or one beyond ``LARGEST`` (whose products
would not fit exact sums), take no part; repeated rows and null or repeated ids
count as often as they occur; equal eigenvalues get any orthogonal directions;
directions without variance are left out, so a table of equal vectors has no
components; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
LARGEST = 2.0**32
EXACT = 2.0**53
PIVOT_RATIO = (1 + math.sqrt(17)) / 8
ROWS = 4096


def whole_numbers(column: pa.Array) -> np.ndarray:
    """One row of scaled whole numbers per vector."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(column), -1) + OFFSET


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of whole numbers as Python integers; in doubles where those are exact."""
    if len(b) * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < EXACT:
        return (a.astype(float) @ b.astype(float)).astype(np.int64).astype(object)
    return a.astype(object) @ b.astype(object)


def products(rows: np.ndarray) -> np.ndarray:
    """The exact sum over all rows of each row's product with itself; rows with large numbers go apart."""
    large = np.abs(rows).max(axis=1, initial=0) >= 2**20
    return exact_product(rows[~large].T, rows[~large]) + exact_product(rows[large].T, rows[large])


def added_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The total of ``measure`` over all vectors; tasks' totals merge in a few tasks before the driver adds the rest."""
    element = pa.decimal128(38, 0) if kind == "decimal(38,0)" else pa.float64()

    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = None
        for part in parts:
            held = part if held is None else held + part
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array([held.tolist()], pa.list_(element))], names=["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(i, ROWS) for batch in batches for i in range(0, batch.num_rows, ROWS))
        return total(measure(whole_numbers(part.column("embedding"))).ravel() for part in parts)

    def read(row: list) -> np.ndarray:
        return np.array([int(x) for x in row], object) if kind == "decimal(38,0)" else np.array(row)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(read(row.as_py()) for batch in batches for row in batch.column("sums"))

    tasks = math.isqrt(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    schema = f"sums array<{kind}>"
    sums = vectors.select("embedding").mapInArrow(add, schema).repartition(tasks).mapInArrow(merge, schema).collect()
    return sum(read(row["sums"]) for row in sums) if sums else None


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive part of an LDL' factorisation.

    The largest entry left is the pivot: alone if it is (nearly) on the diagonal,
    else as a block of two, which has one positive and one negative eigenvalue.
    """
    left = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(left):
        size = np.abs(left)
        i = int(size.diagonal().argmax())
        j, k = np.unravel_index(int(size.argmax()), size.shape)
        if size[j, k] == 0:
            break
        pivots = [i] if size[i, i] >= PIVOT_RATIO * size[j, k] else [j, k]
        above += int(len(pivots) == 2 or left[i, i] > 0)
        rest = np.delete(np.arange(len(left)), pivots)
        across = left[np.ix_(rest, pivots)]
        left = left[np.ix_(rest, rest)] - across @ np.linalg.solve(left[np.ix_(pivots, pivots)], across.T)
        left = (left + left.T) / 2
    return above


def rayleigh_iteration(matrix: np.ndarray, shift: float, found: np.ndarray, steps: int = 30) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit eigenvector, at right angles to those found before."""
    scale, unit = np.abs(matrix).sum(axis=1).max(), np.eye(len(matrix))
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    best = (math.inf, shift, vector)
    for step in range(steps):
        try:
            vector = np.linalg.solve(matrix - shift * unit, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + scale * 1e-15) * unit, vector)
        vector /= np.linalg.norm(vector)
        vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error >= best[0] and error < scale * 1e-12:
            break
        best = min(best, (error, value, vector), key=lambda x: x[0])
        if step:  # the first step keeps the shift, to settle near the wanted eigenvalue
            shift = value
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows; those without variance are left out."""
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    least = scale * size * 1e-14
    counts = {-1.01 * scale: size, 1.01 * scale: 0}
    values, vectors = [], np.zeros((0, size))
    for number in range(1, min(most, size if scale else 0) + 1):
        while True:
            low = max(shift for shift, count in counts.items() if count >= number)
            high = min(shift for shift, count in counts.items() if count < number)
            middle = (low + high) / 2
            equal = high - low <= scale * 1e-13
            if equal or counts[low] - counts[high] == 1:
                value, vector = rayleigh_iteration(matrix, middle, vectors)
                slack = scale * 1e-12 if equal else 0.0
                if low - slack <= value <= high + slack:
                    break
                if equal:
                    raise ArithmeticError(f"eigenvalue {number} did not converge between {low} and {high}")
            counts[middle] = eigenvalues_above(matrix, middle)
        if value <= least:
            break
        values.append(value)
        vectors = np.vstack((vectors, vector))
    return np.array(values), vectors


@dataclass(frozen=True)
class Whitening:
    """What the table's sums say: its size, its mean (sums over size) and its leading components."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def centre(self) -> np.ndarray:
        """The whole number nearest to the mean in each dimension."""
        return np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums.tolist()], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """n times what the centre lacks to the mean, exactly."""
        return self.sums - self.n * self.centre.astype(object)

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        centred = (rows - self.centre) - (self.rest / self.n).astype(float)
        return centred @ (self.components / np.sqrt(self.variances)[:, None]).T

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Of each row, the exact sum of (n x - sums)^2 over the dimensions."""
        centred, rest = rows - self.centre, self.rest
        small = np.abs(centred).max(initial=0) < 2**26
        squares = (centred**2).sum(axis=1) if small else (centred.astype(object) ** 2).sum(axis=1)
        return (self.n**2 * squares.astype(object) - 2 * self.n * exact_product(centred, rest) + (rest**2).sum()).tolist()


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, embedding): the vectors that take part."""
    v = F.col("embedding")
    usable = F.forall(v, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False))) & (F.size(v) > 0)
    rows = table.select("vec_id", "embedding").where(usable)
    usual = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("embedding") == (usual["length"] if usual else 0))


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of all usable vectors; None without any."""
    first = added_up(vectors, lambda rows: np.append(rows.sum(axis=0), len(rows)).astype(object), "decimal(38,0)")
    if first is None:
        return None
    n, sums = int(first[-1]), first[:-1]
    mean = Whitening(n, sums, np.zeros(0), np.zeros((0, len(sums))), 0.0)
    centre, rest = mean.centre, mean.rest
    around = added_up(vectors, lambda rows: products(rows - centre), "decimal(38,0)").reshape(len(sums), -1)
    covariance = ((n * around - np.outer(rest, rest)) / n**2).astype(float)
    return Whitening(n, sums, *leading_eigenpairs(covariance, most), float(np.trace(covariance)))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """vec_id, ``deviation`` (exact) and ``whitened``, the array of a vector's components."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                rows = whole_numbers(part.column("embedding"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(fitted.deviations(rows), pa.decimal128(38, 0)),
                     pa.array(list(fitted.whitened(rows)), pa.list_(pa.float64()))],
                    names=["vec_id", "deviation", "whitened"],
                )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(
        project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>"
    )


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""

    def measure(rows: np.ndarray) -> np.ndarray:
        z = fitted.whitened(rows)
        return np.vstack((z.T @ z, z.sum(axis=0)))

    size = len(fitted.variances)
    held = added_up(vectors, measure, "double").reshape(size + 1, size) / fitted.n
    return float(np.abs(held[:-1] - np.outer(held[-1], held[-1]) - np.eye(size)).max(initial=0))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's eight leading components, one row apiece, with how much of the variance each explains.

    ``deviation`` is null where the exact value, in ``exact_deviation``, passes 64 bits.
    """
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    fitted = fit_whitening(vectors)
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double, exact_deviation decimal(38,0)"
        )
    explained = F.array(*[F.lit(float(e / fitted.total_variance)) for e in fitted.variances])
    return whiten(vectors, fitted).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(vectors, fitted)).alias("identity_error"),
        F.col("deviation").alias("exact_deviation"),
    )
