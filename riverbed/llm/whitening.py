"""Whitening of embeddings from singular values, never from a covariance matrix.

The distinct vectors, centred, are reduced to one triangle R by QR factorisations of blocks, whose
triangles are stacked and factorised again until one is left. Householder reflections turn R into a
bidiagonal matrix, the dqds transforms find its singular values to high relative accuracy, and twisted
factorisations give one direction for each. Squaring the data first would lose half of the digits.

Vectors are compared and averaged on a grid of 1/64, so that equal vectors, counts and sums are exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.batches import materialise
from riverbed.llm.grid_join import matrix
from riverbed.session import ship_code
from riverbed.tables import load

STEPS = 64
COMPONENTS = 16
# Entries beyond this have no place on the grid.
LARGEST = float(1 << 34)
BLOCK_ROWS = 4096
# Triangles that one task stacks and factorises.
FAN_IN = 16
EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """A fitted transform: directions are columns, already divided by the standard deviation."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def grid_rows(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``steps``, the vector's entries in steps of the grid, of every usable row."""
    entries = F.col(vector_col).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) <= LARGEST))
    steps = F.transform(entries, lambda c: F.floor(c * STEPS))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(id_col).alias("id"), steps.alias("steps"))


def scaled_deviations(column: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times each row's distance from the mean, as exact integers."""
    rows = matrix(column, len(sums))[0]  # whole numbers below 2 ** 41, exact as doubles
    top = n * int(np.abs(rows).max(initial=0)) + max((abs(int(s)) for s in sums), default=0)
    rows = rows.astype(np.int64)
    return n * rows - sums.astype(np.int64) if top < 1 << 62 else n * rows.astype(object) - sums


def column_sums(fit: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """Number of rows and exact sum of every column."""

    def run(batches):
        for batch in batches:
            rows = matrix(batch.column("steps"), width)[0].astype(np.int64)
            values = np.append(rows.sum(axis=0), len(rows))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(values)], names=["cell", "value"])

    cells = fit.mapInArrow(run, "cell long, value long").groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")))
    total = dict(cells.collect())
    return int(total[width]), np.array([int(total[k]) for k in range(width)], object)


def _triangles(batches, rows_of, width: int):
    """Factorise blocks of rows one after another; what is left of all of them is one triangle."""
    triangle = np.zeros((0, width))
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            triangle = np.linalg.qr(np.vstack((triangle, rows_of(batch.column(0).slice(at, BLOCK_ROWS)))), mode="r")
    yield pa.RecordBatch.from_arrays([pa.array(list(triangle), pa.list_(pa.float64()))], names=["row"])


def triangle(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangle R of the centred rows: ``R.T @ R`` is their scatter matrix."""
    width = len(sums)
    centred = lambda column: scaled_deviations(column, n, sums).astype(float) / n
    stacked = lambda column: matrix(column, width)[0]
    rows = materialise(fit.mapInArrow(lambda b: _triangles(b, centred, width), "row array<double>"), "triangles")
    left = rows.count()
    while left > width:
        tasks = -(-left // (FAN_IN * width))
        rows = rows.repartition(tasks).mapInArrow(lambda b: _triangles(b, stacked, width), "row array<double>")
        left = tasks * width if tasks > 1 else 0
    found = [r.row for r in rows.collect()]
    return np.array(found) if found else np.zeros((0, width))


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right-hand rotation ``w`` with ``r = u @ b @ w.T``."""
    n = r.shape[1]
    a = np.vstack((r, np.zeros((max(0, n - len(r)), n))))
    w = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            w[:, k + 1 :] -= 2 * np.outer(w[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), w


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One shifted quotient-difference transform; None if the shift exceeds the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        new_q.append(d + e[k])
        ratio = q[k + 1] / new_q[k] if new_q[k] else float("inf")
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
        if not d == d or abs(d) == float("inf"):
            return None
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first, by dqds."""
    scale = float(max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0)))
    if not scale:
        return np.zeros(len(diagonal))
    # Exact zeros stop the quotients; this much is far below rounding.
    least = EPS**3
    q = [max((x / scale) ** 2, least) for x in diagonal.tolist()]
    e = [(x / scale) ** 2 for x in above.tolist()]
    found, shifted = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPS**2 * (shifted + q[-1]):
            found.append(shifted + q.pop())
            e = e[: len(q) - 1] if q else []
            continue
        # The smaller eigenvalue of the last two rows is close to the smallest of all.
        a, b, c = q[-2] + (e[-3] if len(e) > 2 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
        half = (a + b) / 2
        guess = max(0.0, (a * b - c) / (half + max(half * half - (a * b - c), 0.0) ** 0.5)) if half else 0.0
        guess = min(guess, q[-1])
        for shift in (guess * (1 - 4 * EPS), guess * 0.9, guess * 0.5, guess * 0.1, 0.0):
            step = _dqds(q, e, shift)
            if step:
                break
        q, e = [max(x, least) for x in step[0]], step[1]
        shifted += shift
    return np.sort(found)[::-1] * scale**2


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The eigenvector of ``b.T @ b`` for ``value``: factorised from both ends to where they meet best."""
    n = len(diagonal)
    tiny = EPS**2 * max(value, 1e-300)
    d, lower = diagonal**2, above / np.where(diagonal[:-1] == 0, tiny, diagonal[:-1])
    s, p, down, up = np.empty(n), np.empty(n), np.empty(max(n - 1, 0)), np.empty(max(n - 1, 0))
    s[0], p[-1] = -value, d[-1] - value
    for k in range(n - 1):
        pivot = s[k] + d[k] or tiny
        down[k] = d[k] * lower[k] / pivot
        s[k + 1] = down[k] * lower[k] * s[k] - value
    for k in range(n - 2, -1, -1):
        pivot = d[k] * lower[k] ** 2 + p[k + 1] or tiny
        up[k] = lower[k] * d[k] / pivot
        p[k] = p[k + 1] * d[k] / pivot - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[twist] = 1.0
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal columns, one for each of the largest ``values``.

    Values that lie too close together to tell their directions apart share a plane; there the
    direction is solved for again, at right angles to the earlier ones.
    """
    found = np.zeros((len(diagonal), len(values)))
    whole = np.diag(diagonal) + np.diag(above, 1)
    square = whole.T @ whole
    random = np.random.default_rng(1)
    for k, value in enumerate(values):
        z = twisted_vector(diagonal, above, value)
        earlier = found[:, :k]
        if not np.isfinite(z).all() or np.abs(earlier.T @ z).max(initial=0.0) > 1e-11:
            z = random.standard_normal(len(z))
            for _ in range(4):
                z -= earlier @ (earlier.T @ z)
                z = np.linalg.solve(square - np.eye(len(z)) * value * (1 + 8 * EPS * (k + 1)), z)
                z /= np.linalg.norm(z)
        for _ in range(2):
            z = z - earlier @ (earlier.T @ z)
        found[:, k] = z / np.linalg.norm(z)
    return found


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors of ``rows`` (``steps``); None if there are none."""
    ship_code(rows.sparkSession)
    fit = materialise(rows.select("steps").distinct(), "distinct-vectors")
    width = fit.select(F.max(F.size("steps"))).first()[0]
    if width is None:
        return None
    n, sums = column_sums(fit, width)
    r = triangle(fit, n, sums)
    diagonal, above, w = bidiagonalise(r)
    values = squared_singular_values(diagonal, above)
    # Directions without variance cannot be scaled to variance 1.
    kept = values[: min(components, width)]
    kept = kept[kept > values.max(initial=0.0) * (EPS * max(n, width)) ** 2] if n > 1 else kept[:0]
    directions = w @ right_vectors(diagonal, above, kept) / np.sqrt(kept / n) if len(kept) else np.zeros((width, 0))
    fitted = Whitening(n, sums, directions, kept / (r**2).sum() if len(kept) else kept, 0.0)
    return fitted._replace(identity_error=_identity_error(fit, fitted))


def _identity_error(fit: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened distinct vectors and the identity."""
    k = len(fitted.explained)

    def run(batches):
        for batch in batches:
            rows = scaled_deviations(batch.column("steps"), fitted.n, fitted.sums).astype(float) / fitted.n @ fitted.directions
            rows = np.hstack((rows, np.ones((len(rows), 1))))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange((k + 1) ** 2)), pa.array((rows.T @ rows).ravel())], names=["cell", "value"])

    total = np.zeros((k + 1) ** 2)
    for cell, value in fit.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    total = total.reshape(k + 1, k + 1) / fitted.n
    covariance = total[:k, :k] - np.outer(total[k, :k], total[k, :k])
    return float(np.abs(covariance - np.eye(k)).max(initial=0.0))


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` (one value per component) of every row of ``rows``.

    ``deviation`` is ``n`` squared times the squared distance from the mean, as an exact integer.
    """

    def run(batches):
        for batch in batches:
            scaled = scaled_deviations(batch.column("steps"), fitted.n, fitted.sums)
            if int(np.abs(scaled).max(initial=0)) ** 2 * scaled.shape[1] >= 1 << 63:
                scaled = scaled.astype(object)
            squares = pa.array((scaled * scaled).sum(axis=1).tolist(), pa.decimal128(38, 0))
            whitened = pa.array(list(scaled.astype(float) / fitted.n @ fitted.directions), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), squares, whitened], names=["id", "deviation", "whitened"])

    ship_code(rows.sparkSession)
    return rows.select(F.col("id").cast("long").alias("id"), "steps").mapInArrow(run, "id long, deviation decimal(38,0), whitened array<double>")


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    Rows whose vector is null or holds a null, non-finite or very large entry (over 2 ** 34) are left
    out. Equal vectors count once in the fit and each get their rows. Shorter vectors are filled with
    zeros. Components without variance are left out, so equal vectors alone give no rows, and neither
    does an empty table. Other columns are ignored.
    """
    columns = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = grid_rows(vectors, id_col, vector_col)
    fitted = fit_whitening(rows, components)
    if fitted is None:
        types = ["long", "int", "long", "decimal(38,0)", "double", "double", "double"]
        return vectors.sparkSession.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in zip(columns, types)))
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    values = whiten(rows, fitted).select("id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return values.select(
        F.col("id").alias(id_col),
        (F.col("k") + 1).cast("int").alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("k")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings; a deviation that 64 bits cannot hold is null."""
    found = whiten_vectors(load(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
