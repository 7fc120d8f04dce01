"""Whitening of embeddings: projection on the main axes of their covariance, each scaled to variance 1.

The covariance matrix is never built.  A Jacobi-Davidson search needs only its products with small
blocks of vectors, and every product is one pass of all tasks over the stored vectors.  Each search
step solves the projected correction equations of all open axes together by MINRES, adds the
corrections to the search space, takes the best axes there (Rayleigh-Ritz) and locks those whose
residual is down to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewatch.sources.tables import stored

BLOCK_BYTES = 128 << 10
INNER_STEPS = 4
EPS = np.finfo(float).eps
Product = Callable[[np.ndarray], np.ndarray]


def solve_shifted(product: Product, shifts: np.ndarray, right: np.ndarray, project: Product,
                  steps: int) -> np.ndarray:
    """MINRES for ``(A - shift) x = right`` in the projected space, one shift per column at once."""
    tiny = np.finfo(float).tiny
    x, w, w_old, v_old = (np.zeros_like(right) for _ in range(4))
    beta = np.linalg.norm(right, axis=0)
    v, eta = right / np.maximum(beta, tiny), beta.copy()
    c, c_old, s, s_old = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        p = project(product(v) - v * shifts)
        alpha = (v * p).sum(axis=0)
        p -= v * alpha + v_old * beta
        beta_new = np.linalg.norm(p, axis=0)
        turned = c * alpha - c_old * s * beta
        length = np.maximum(np.hypot(turned, beta_new), tiny)
        w, w_old = (v - w_old * (s_old * beta) - w * (s * alpha + c_old * c * beta)) / length, w
        c, c_old, s, s_old = turned / length, c, beta_new / length, s
        x += w * (c * eta)
        eta = -s * eta
        v, v_old, beta = p / np.maximum(beta_new, tiny), v, beta_new
    return x


def _orthogonal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the given bases."""
    for _ in range(2):
        for basis in bases:
            new = new - basis @ (basis.T @ new)
        length = np.linalg.norm(new, axis=0)
        new = new[:, length > 1e-12] / length[length > 1e-12]
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-8]
    return new


def main_axes(product: Product, size: int, wanted: int, most_steps: int = 200
              ) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit eigenvectors of a symmetric matrix of ``size`` rows.

    The matrix is given by its product with a block of columns.  Ends when every residual is below
    ``size`` units of rounding; fails if that needs more than ``most_steps`` search steps.
    """
    wanted = min(wanted, size)
    start = np.random.default_rng(0).standard_normal((size, min(size, wanted + 4)))
    basis = _orthogonal(start)
    image, axes, values = product(basis), np.zeros((size, 0)), np.zeros(0)
    for _ in range(most_steps):
        small = basis.T @ image
        found, mix = np.linalg.eigh((small + small.T) / 2)
        mix = mix[:, ::-1]
        shifts, open_axes = found[::-1][:wanted - len(values)], wanted - len(values)
        ritz = basis @ mix[:, :open_axes]
        residual = image @ mix[:, :open_axes] - ritz * shifts
        top = max(*np.abs(values), *np.abs(found), np.finfo(float).tiny)
        small_enough = np.linalg.norm(residual, axis=0) <= size * EPS * top
        ready = open_axes if small_enough.all() else int(np.argmin(small_enough))
        if ready:
            axes, values = np.hstack([axes, ritz[:, :ready]]), np.append(values, shifts[:ready])
            basis, image, mix = basis @ mix[:, ready:], image @ mix[:, ready:], None
            ritz, residual, shifts = ritz[:, ready:], residual[:, ready:], shifts[ready:]
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], axes[:, order]
        if basis.shape[1] + len(shifts) > max(3 * wanted, 20) and mix is not None:
            keep = max(2 * len(shifts), 10)  # start again from the best part of the search space
            basis, image = basis @ mix[:, :keep], image @ mix[:, :keep]

        def project(block: np.ndarray, known=np.hstack([axes, ritz])) -> np.ndarray:
            return block - known @ (known.T @ block)

        steps = solve_shifted(product, shifts, -project(residual), project, INNER_STEPS)
        new = _orthogonal(steps, axes, basis)
        if not new.shape[1]:  # the space is used up: renew the images to remove old rounding
            basis = _orthogonal(basis, axes)
            image = product(basis)
            continue
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"{wanted - len(values)} axes did not settle in {most_steps} steps")


def usable(vector: Column) -> Column:
    """Vectors without nulls, NaN or infinite entries."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & ~bad


class Covariance:
    """Sums and centred products of whole-number vectors that are stored in packed blocks."""

    def __init__(self, vectors: DataFrame, column: str, size: int, grid: Callable):
        rows = max(1, BLOCK_BYTES // (8 * size))

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), rows):
                    x = grid(batch[column].iloc[at:at + rows])
                    yield pd.DataFrame({"n": [len(x)], "sums": [x.sum(axis=0)],
                                        "least": [x.min()], "most": [x.max()], "data": [x.tobytes()]})

        self.blocks = stored(vectors.select(column).mapInPandas(
            pack, "n long, sums array<long>, least long, most long, data binary"), "vectors")
        self.n, self.least, self.most = self.blocks.agg(F.sum("n"), F.min("least"), F.max("most")).first()
        sums = (self.blocks.select(F.posexplode("sums")).groupBy("pos")
                .agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s")).collect())
        self.sums = [int(r.s) for r in sorted(sums)]
        self.size, self.trace = size, 0.0
        # The mean in two parts: whole numbers to subtract exactly, and a rest below one half.
        self.whole = np.array([round(s / self.n) for s in self.sums], dtype=np.int64)
        self.over = [s - self.n * int(w) for s, w in zip(self.sums, self.whole)]
        self.rest = np.array([o / self.n for o in self.over])

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole).astype(float) - self.rest

    def product(self, block: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``block``, by one pass over all vectors."""
        size, whole, rest = self.size, self.whole, self.rest

        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, squares = np.zeros(block.shape), 0.0
            for batch in batches:
                for data in batch["data"]:
                    x = (np.frombuffer(data, "<i8").reshape(-1, size) - whole) - rest
                    total += x.T @ (x @ block)
                    squares += (x * x).sum()
            values = np.append(total.ravel(), squares)
            yield pd.DataFrame({"at": np.arange(len(values)), "value": values})

        found = (self.blocks.select("data").mapInPandas(partial, "at int, value double")
                 .groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at"))
        values = found["value"].to_numpy() / self.n
        self.trace = values[-1]
        return values[:-1].reshape(block.shape)


def whiten(vectors: DataFrame, vec_id: str = "vec_id", column: str = "embedding",
           components: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Every usable vector on the main axes: one row per vector and component.

    Entries are first put on a grid of whole numbers, ``floor(scale * c) + offset``, so that sums
    are exact.  Columns: the id, ``component`` (from 1, by falling variance), ``n`` vectors fitted,
    ``deviation`` (sum over dimensions of ``(n * x - S)^2``, exact), ``whitened``, ``explained``
    (share of all variance) and ``identity_error`` (largest difference between the covariance of the
    result and the identity matrix).

    Null vectors, vectors with null or non-finite entries and those of another than the most common
    length are left out.  Axes without variance have no rows, so one vector or equal ones give none.
    Repeated rows each count and return; null ids stay null.
    """
    rows = vectors.select(F.col(vec_id).alias("_id"), F.col(column).cast("array<double>").alias("_v"))
    rows = rows.where(usable(F.col("_v")) & (F.size("_v") > 0))
    common = (rows.groupBy(F.size("_v").alias("size")).count()
              .orderBy(F.desc("count"), F.desc("size")).first())

    def grid(column: pd.Series) -> np.ndarray:
        return np.floor(np.stack(column.to_numpy()) * scale).astype(np.int64) + offset

    kind, values, work = "long", [], None
    if common is not None:
        rows = rows.where(F.size("_v") == common["size"])
        work = Covariance(rows, "_v", common["size"], grid)
        values, axes = main_axes(work.product, work.size, components)
        real = values > work.size * 10 * EPS * max(values[0], 1.0)
        values, axes = values[real], axes[:, real]
        axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(len(values))])
        reach = max(int(work.most) - min(work.sums) // work.n, max(work.sums) // work.n - int(work.least)) + 1
        kind = "long" if work.size * (work.n * reach) ** 2 < 2 ** 63 else "decimal(38,0)"
    if not len(values):
        return vectors.select(F.col(vec_id), *[F.lit(None).cast(t).alias(c) for c, t in (
            ("component", "int"), ("n", "long"), ("deviation", kind), ("whitened", "double"),
            ("explained", "double"), ("identity_error", "double"))]).limit(0)
    scaled = axes / np.sqrt(values)
    error = np.abs(scaled.T @ work.product(scaled) - np.eye(len(values))).max()
    n, over, fits = work.n, np.array(work.over, dtype=object), kind == "long"

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = grid(batch.column("_v").to_pandas())
            exact = (x - work.whole).astype(np.int64 if fits else object)
            deviation = ((exact * n - over.astype(exact.dtype)) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([
                batch.column("_id"),  # as it came: pandas would round long ids beside nulls
                pa.array(list(work.centred(x) @ scaled), pa.list_(pa.float64())),
                pa.array(deviation) if fits
                else pa.array([Decimal(d) for d in deviation], pa.decimal128(38, 0))],
                names=["_id", "whitened", "deviation"])

    work.blocks = None  # tasks need only the sums
    id_type = rows.schema["_id"].dataType.simpleString()
    shares = F.array(*[F.lit(float(v / work.trace)) for v in values])
    return (rows.mapInArrow(project, f"_id {id_type}, whitened array<double>, deviation {kind}")
            .select("_id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
            .select(F.col("_id").alias(vec_id), (F.col("_at") + 1).alias("component"),
                    F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("_at")).alias("explained"),
                    F.lit(float(error)).alias("identity_error")))
