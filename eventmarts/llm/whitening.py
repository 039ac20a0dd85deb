"""Whitens embedding vectors: their strongest components, each with variance one.

The covariance is summed up in tasks. Its largest eigenvalues are then found by
contour integration: solving the covariance, shifted to points on a circle in the
complex plane, for some random vectors and adding up the solutions leaves only
what belongs to the eigenvalues within the circle. A small eigenvalue problem in
that space gives the components. Counting the signs of a shifted tridiagonal form
tells beforehand how many eigenvalues there are, so that none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.llm.common import key_runs, stored
from eventmarts.storage import read_table

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, value: float) -> int:
    """How many eigenvalues exceed `value`: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, count, squares = 1.0, 0, np.append(0.0, side**2)
    for d, square in zip(diagonal - value, squares):
        pivot = d - square / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        count += pivot > 0
    return count


def top_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; none that are zero."""
    size = len(covariance)
    scale = float(np.abs(covariance).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    if not scale:
        return np.zeros(0), np.zeros((size, 0))
    matrix = covariance / scale
    form = tridiagonal(matrix)
    zero = size * 1e-15

    def nth(k: int) -> float:
        """The k-th largest eigenvalue, by bisection."""
        low, high = -zero, 1 + zero
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(*form, middle) >= k else (low, middle)
        return low

    wanted = min(wanted, count_above(*form, zero))
    inside, values = wanted, [nth(k) for k in range(1, min(size, wanted + 1) + 1)]
    while inside < len(values) and values[inside - 1] - values[inside] < 1e-3 * values[0]:
        inside += 1  # equal or close eigenvalues lie in the circle together
        if inside < size:
            values.append(nth(inside + 1))
    low = (values[inside - 1] + values[inside]) / 2 if inside < size else values[-1] - 0.1 * values[0]
    high = values[0] + 0.1 * (values[0] - low)
    middle, radius = (low + high) / 2, (high - low) / 2

    nodes, weights = np.polynomial.legendre.leggauss(12)
    points = np.exp(0.5j * np.pi * (nodes + 1))
    basis = np.random.default_rng(1).standard_normal((size, min(size, inside + max(4, inside // 2))))
    for _ in range(30):
        projected = sum(
            weight / 2 * radius * (point * np.linalg.solve((middle + radius * point) * np.eye(size) - matrix, basis)).real
            for point, weight in zip(points, weights))
        space = np.linalg.qr(projected)[0]
        found, turned = np.linalg.eigh(space.T @ matrix @ space)
        basis = space @ turned
        within = np.flatnonzero(found > low)[::-1]
        error = np.abs(matrix @ basis[:, within] - basis[:, within] * found[within]).max(initial=0)
        if len(within) == inside and error < size * 1e-16 + 4e-15:
            break
    if len(within) != inside:
        raise ArithmeticError(f"found {len(within)} of {inside} eigenvalues")
    chosen = within[:wanted]
    return found[chosen] * scale, basis[:, chosen]


def _matrix(column) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def covariance(vectors: DataFrame, name: str, centre: np.ndarray) -> np.ndarray:
    """Covariance of an array column of `vectors` whose mean is `centre`; divisor is the number of rows."""
    size = len(centre)

    def multiply(batches):
        total, count = np.zeros((size, size)), 0
        for batch in batches:
            centred = _matrix(batch.column(name)) - centre
            total += centred.T @ centred
            count += len(centred)
        if count:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(size)), pa.array(np.full(size, count)), pa.array(list(total))], ["line", "n", "sums"])

    def add(batches):
        for table in key_runs(batches, ["line"]):
            lines, n, sums = table.column("line").to_numpy(), table.column("n").to_numpy(), _matrix(table.column("sums"))
            for line in np.unique(lines):
                own = lines == line
                yield pa.RecordBatch.from_arrays(
                    [pa.array([line]), pa.array([n[own].sum()]), pa.array([sums[own].sum(axis=0)])], ["line", "n", "sums"])

    schema = "line long, n long, sums array<double>"
    lines = vectors.select(name).mapInArrow(multiply, schema).repartition("line").sortWithinPartitions("line", "n").mapInArrow(
        add, schema).collect()  # as many rows as dimensions
    result = np.zeros((size, size))
    for line, n, sums in lines:
        result[line] = np.array(sums) / n
    return (result + result.T) / 2


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 4) -> DataFrame:
    """Each vector's strongest components with mean zero and variance one.

    Columns: vec_id, component (from 1, strongest first), n (different vectors),
    deviation (n squared times the squared distance from the mean), whitened,
    explained (share of all variance), identity_error (the largest deviation of
    the result's covariance from the identity).

    `vectors` has vec_id and an array column of numbers; other columns are
    ignored. Entries are taken in steps of 1/256, rounded down. Mean and
    covariance count each different vector once. Rows are left out whose vector
    is null or empty, holds null, NaN or infinity, or is not of the commonest
    length (of the greater one if two are equally common). Repeated rows each have
    their result. Components without any variance are left out, so one vector
    alone gives no rows. A deviation too large for a long is null.
    """
    def steps(value: Column) -> Column:
        return F.floor(value.cast("double") * 256)

    given = F.col(column)
    rows = vectors.where(given.isNotNull() & F.forall(given, lambda c: F.coalesce(
        F.abs(c.cast("double")) < float("inf"), F.lit(False)))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(given, steps).alias("x"))
    common = rows.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).count().orderBy(
        F.desc("count"), F.desc("size")).first()
    size = common[0] if common else 1
    rows = rows.where(F.size("x") == size)
    fit = stored(rows.select("x").distinct(), "different_vectors")
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)")), F.count("*")).collect()  # a row per dimension
    n, total = (sums[0][2] if sums else 1), np.zeros(size, object)
    for place, value, _ in sums:
        total[place] = int(value)
    mean = np.array([s / n for s in total])
    variance = covariance(fit, "x", mean)
    strength, axes = top_components(variance, components)
    scaled = axes / np.sqrt(strength)
    explained = strength / max(np.trace(variance), np.finfo(float).tiny)

    def project(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list((_matrix(batch.column("x")) - mean) @ scaled))], ["whitened"])

    error = 0.0
    if len(strength):
        results = fit.mapInArrow(project, "whitened array<double>")
        error = float(np.abs(covariance(results, "whitened", np.zeros(len(strength))) - np.eye(len(strength))).max())

    def describe(batches):
        count = len(strength)
        for batch in batches:
            x = _matrix(batch.column("x"))
            if not count or not len(x):
                continue
            about = (((x - mean) * n) ** 2).sum(axis=1)
            exact = [int(((row * n - total) ** 2).sum()) if far else None
                     for row, far in zip(x.astype(object), about < 2**64)] if about.max() > 2**61 else (
                (x * n - total.astype(np.int64)) ** 2).sum(axis=1).tolist()
            exact = [value if value is not None and value < 2**63 else None for value in exact]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), count))),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * count, n)),
                 pa.array([value for value in exact for _ in range(count)], pa.int64()),
                 pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(x) * count, error))], [field.split()[0] for field in RESULT.split(", ")])

    return rows.mapInArrow(describe, RESULT)


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest components of all embeddings."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
