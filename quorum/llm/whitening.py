"""Whitening of embeddings by the leading eigenvectors of their covariance.

The covariance matrix is never formed. A Jacobi-Davidson iteration asks only for its products with a few
vectors, and each product is one pass over the rows: every task centres its rows, multiplies them and
returns one small sum. All wanted components advance together, so one pass serves them all. The
correction equations are solved by MINRES in the same manner.

Components are whole numbers (fixed point), so sums and deviations are exact and don't depend on order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm.top_k import usable
from quorum.session import write_and_reread

COMPONENTS = 32
#: Spare vectors that advance with the wanted ones, so that close eigenvalues at the end are told apart.
SPARE = 4
#: Passes that one correction equation may take, and the residual it stops at.
INNER_STEPS, INNER_RESIDUAL = 12, 1e-3
OUTER_STEPS = 100
EPSILON = np.finfo(float).eps


@dataclass
class Whitening:
    """A fitted whitening: ``rows`` vectors with the sums ``total``, unit ``components`` (columns) and their ``variances``."""
    rows: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    whole_variance: float

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Centred rows projected on the components, each with variance 1 over the fitted rows."""
        return centred(vectors, self.rows, self.total) @ self.components / np.sqrt(self.variances)


def centred(vectors: np.ndarray, rows: int, total: np.ndarray) -> np.ndarray:
    """Vectors less their mean; the difference is taken in whole numbers and rounded once."""
    return (rows * vectors - total) / rows


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sum_over_rows(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(rows)`` over all rows of ``vector``, flat. Tasks add up their own rows, Spark adds up the tasks."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = np.ravel(part(_matrix(batch.column(0))))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["cells"])

    cells = vectors.select("vector").mapInArrow(work, f"cells array<{kind}>").select(F.posexplode("cells").alias("at", "value"))
    found = cells.groupBy("at").agg(F.sum("value").alias("value")).toArrow().sort_by("at")
    return found.column("value").to_numpy()


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray) -> np.ndarray:
    """Solve one symmetric system for each column of ``right``, side by side; ``product`` takes a vector for each.

    Lanczos vectors come from one product a step, and plane rotations keep the residual least.
    """
    beta = np.linalg.norm(right, axis=0)
    first = np.where(beta > 0, beta, 1)
    now, before = right / first, np.zeros_like(right)
    step, step_before, out = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left, beta = beta.copy(), np.zeros_like(beta)
    cos = cos_before = np.ones_like(beta)
    sin = sin_before = np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        new = product(now) - beta * before
        alpha = (now * new).sum(axis=0)
        new -= alpha * now
        beta_new = np.linalg.norm(new, axis=0)
        diagonal = cos * alpha - cos_before * sin * beta
        length = np.hypot(diagonal, beta_new)
        length[length == 0] = 1
        direction = (now - sin_before * beta * step_before - (sin * alpha + cos_before * cos * beta) * step) / length
        cos_before, sin_before, cos, sin = cos, sin, diagonal / length, beta_new / length
        out += cos * left * direction
        left = -sin * left
        step_before, step = step, direction
        before, now, beta = now, new / np.where(beta_new > 0, beta_new, 1), beta_new
        if np.all(np.abs(left) <= INNER_RESIDUAL * first):
            break
    return out


def _orthonormal(new: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of ``new`` add to the others' span; what adds nothing is left out."""
    held = np.hstack(others)
    size = np.linalg.norm(new, axis=0)
    new = new[:, size > 0] / size[size > 0]
    for _ in range(2):
        new = new - held @ (held.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-10]
    return new


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int,
                       tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors (columns).

    ``product`` multiplies the matrix with the columns it is given. The iteration ends when all residuals
    are at most ``tolerance``; found pairs are locked in order and the search goes on beside them.
    """
    wanted = min(wanted, dimensions)
    together = min(dimensions, wanted + SPARE)
    locked, values = np.zeros((dimensions, 0)), np.zeros(0)
    basis = _orthonormal(np.random.default_rng(0).standard_normal((dimensions, together)), locked)
    image = product(basis)
    for _ in range(OUTER_STEPS):
        ritz, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        order = np.argsort(-ritz)
        ritz, turn = ritz[order], turn[:, order]
        vectors, images = basis @ turn, image @ turn
        residual = images - vectors * ritz
        residual -= locked @ (locked.T @ residual)
        open_ones = np.linalg.norm(residual, axis=0) > tolerance
        done = int(open_ones.argmax()) if open_ones.any() else len(ritz)
        locked, values = np.hstack([locked, vectors[:, :done]]), np.concatenate([values, ritz[:done]])
        if len(values) >= wanted:
            order = np.argsort(-values, kind="stable")[:wanted]
            return values[order], locked[:, order]
        # With a full basis the best ones start the next; they span the wanted space already.
        kept = slice(done, done + together if len(ritz) > 3 * together else None)
        basis, image, ritz, residual = vectors[:, kept], images[:, kept], ritz[kept], residual[:, kept]
        aim = slice(0, min(wanted - len(values) + SPARE, basis.shape[1]))
        fixed = np.hstack([locked, basis[:, aim]])

        def corrected(x: np.ndarray, fixed: np.ndarray = fixed, shift: np.ndarray = ritz[aim]) -> np.ndarray:
            y = product(x) - x * shift
            return y - fixed @ (fixed.T @ y)

        off = residual[:, aim] - fixed @ (fixed.T @ residual[:, aim])
        new = _orthonormal(minres(corrected, -off), locked, basis)
        if not new.shape[1]:
            new = _orthonormal(residual[:, aim], locked, basis)
        if new.shape[1]:
            basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
        else:
            image = product(basis)
    raise ArithmeticError(f"{wanted - len(values)} of {wanted} components did not reach a residual of {tolerance}")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all rows of ``vector`` (array of long, equal lengths). None without rows.

    Directions in which the rows don't differ have no component, so there may be fewer than asked for.
    """
    sums = sum_over_rows(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(sums):
        return None
    total, rows = sums[:-1], int(sums[-1])
    whole = float(sum_over_rows(vectors, lambda x: (centred(x, rows, total) ** 2).sum())[0]) / rows
    if whole == 0:
        return Whitening(rows, total, np.zeros((len(total), 0)), np.zeros(0), whole)

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            near = centred(x, rows, total)
            return near.T @ (near @ block)
        return sum_over_rows(vectors, part).reshape(block.shape) / rows

    values, found = leading_eigenpairs(product, len(total), components, 8 * EPSILON * whole)
    real = values > len(total) * 8 * EPSILON * whole
    return Whitening(rows, total, found[:, real], values[real], whole)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest difference between the covariance of the whitened rows and the identity."""
    if not len(fitted.variances):
        return 0.0

    def part(x: np.ndarray) -> np.ndarray:
        white = fitted.whiten(x)
        return white.T @ white

    size = len(fitted.variances)
    return float(np.abs(sum_over_rows(vectors, part).reshape(size, size) / fitted.rows - np.eye(size)).max())


def deviations(vectors: np.ndarray, rows: int, total: np.ndarray) -> pa.Array:
    """For each vector the exact sum of ``(rows * x - total) ** 2``, in wider numbers where 64 bits don't hold it."""
    off = rows * vectors - total
    if len(off) and float(np.abs(off).max()) ** 2 * off.shape[1] >= 2.0**62:
        return pa.array([Decimal(sum(x * x for x in row)) for row in off.tolist()], pa.decimal128(38, 0))
    return pa.array((off * off).sum(axis=1)).cast(pa.decimal128(38, 0))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``id``, ``deviation`` (decimal, see :func:`deviations`) and ``whitened`` (array of double) of rows (id, vector)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vector"))
                white = fitted.whiten(x)
                bounds = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), deviations(x, fitted.rows, fitted.total), pa.ListArray.from_arrays(bounds, white.ravel())],
                    ["id", "deviation", "whitened"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(work, f"id {id_type}, deviation decimal(38,0), whitened array<double>")


def fixed_point(vectors: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """Rows (id, vector) with each component x as the whole number ``floor(scale * x) + offset``.

    Left out are vectors that are null, empty, hold a component that is null or not finite, or differ in length from
    most others (from the longest, if two lengths are equally common). Repeated rows count as often as they come.
    """
    usable_rows = vectors.where(usable(F.col("vector"))).select(
        "id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("long") + offset).alias("vector"))
    held = write_and_reread(usable_rows, "fixed-point-vectors")
    usual = held.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return held if usual is None else held.where(F.size("vector") == usual["length"])


def whitened_components(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable embedding, one row for each of its whitened components; see :func:`fixed_point` for what is usable."""
    rows = fixed_point(embeddings.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector")), 64, 1_000_000)
    fitted = fit_whitening(rows)
    if fitted is None:
        return rows.selectExpr("id AS vec_id", "1 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained",
                               "0D AS identity_error")
    explained = F.array(*(F.lit(float(v) / fitted.whole_variance) for v in fitted.variances)).cast("array<double>")
    return (whiten(rows, fitted).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"),
                    F.col("deviation").cast("long").alias("deviation"), "whitened", F.get(explained, "at").alias("explained"),
                    F.lit(identity_error(rows, fitted)).alias("identity_error")))


def whitened_embeddings(spark, tables_dir: str) -> DataFrame:
    """All usable embeddings on their 32 leading components, whitened."""
    return whitened_components(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
