"""Whitening of embedding vectors: uncorrelated coordinates of unit variance.

The leading eigenvectors of the covariance are found by subspace iteration. No covariance
matrix is formed: each pass over the vectors multiplies a thin block by it. A Chebyshev
polynomial in those products damps the part of the spectrum that is not wanted, and a
Rayleigh-Ritz step turns the block towards the eigenvectors, until their residuals
certify them.

Vectors are put on a grid first. So sums over any number of them are exact, and copies of a
vector, which would bias the covariance, are recognised and count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm.stages import stored

#: Residual of an eigenvector, as a share of the largest eigenvalue, at which it is accepted.
TOLERANCE = 1e-13
#: Residual at which it is also accepted if rounding keeps it from getting smaller.
ROUNDED = 1e-10
#: How much more the filter may amplify the first wanted direction than the last.
SPREAD = 1e8
#: Entries beyond this many grid steps have no exact place on the grid.
LARGEST = 2.0**52


def _on_grid(vector: Column, steps: int, origin: int) -> Column:
    """The vector in whole grid steps; null if any entry is missing or not finite."""
    scaled = F.transform(vector, lambda c: c.cast("double") * F.lit(float(steps)))
    fits = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(fits, F.transform(scaled, lambda c: F.floor(c) + F.lit(origin)))


def _matrices(batches, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        yield batch, pc.list_flatten(batch.column("grid")).to_numpy().reshape(len(batch), size)


def _summed(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum of `part` over all vectors. Tasks add up their own share, so only small matrices move."""

    def total(batches):
        whole = np.zeros(shape, np.dtype(kind))
        for _, x in _matrices(batches, size):
            whole += part(x)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(whole.size)), pa.array(whole.ravel())], ["place", "value"])

    cells = vectors.select("grid").mapInArrow(total, f"place bigint, value {'bigint' if kind == 'i8' else 'double'}")
    cells = cells.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(shape, np.dtype(kind))
    out.ravel()[cells["place"].to_numpy()] = cells["value"].to_numpy()
    return out


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, passes: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """The largest `wanted` eigenvalues, falling, and unit eigenvectors of a symmetric matrix without negative ones.

    The matrix of order `size` is known only by its `product` with a block of columns. Raises
    ArithmeticError if the vectors can't be certified within about `passes` products.
    """
    width = min(size, 3 * wanted)
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    image, done, best = product(block), 1, np.inf
    while True:
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        if values[0] <= 0:
            return values[:wanted].clip(0), block[:, :wanted]
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / values[0]
        if residual <= TOLERANCE or (residual <= ROUNDED and residual > best / 2):
            return values[:wanted], block[:, :wanted]
        if done > passes:
            raise ArithmeticError(f"eigenvectors keep a residual of {residual:.1e} after {done} passes")
        best = min(best, residual)
        # The unwanted spectrum lies between 0 and the smallest value of the block.
        half = max(values[-1], values[0] * 1e-6) / 2
        growth = np.arccosh(np.maximum(values[[0, wanted - 1]] / half - 1, 1))
        degree = int(np.clip(np.log(SPREAD) / (growth[0] - growth[1] + 1e-9), 1, 20))
        # Three-term recurrence, scaled so that the largest eigenvalue is not amplified.
        scale = first = half / (values[0] - half)
        before, now = block, (image - half * block) * (scale / half)
        for _ in range(degree - 1):
            following = 1 / (2 / first - scale)
            before, now = now, (product(now) - half * now) * (2 * following / half) - scale * following * before
            scale, done = following, done + 1
        block = np.linalg.qr(now)[0]
        image, done = product(block), done + 1


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 16, steps: int = 64, origin: int = 0) -> DataFrame:
    """`rows` with the coordinates of their vectors along the leading principal components.

    Entries are counted in whole grid steps of 1 / `steps`, from `origin`. The model is fitted on
    each distinct grid vector once. Added columns:

    - `n`: how many distinct vectors there are
    - `deviation` (decimal): the squared distance from their mean, times n squared; exact
    - `whitened`: one coordinate for each component, by falling variance
    - `explained`: each component's share of the whole variance
    - `identity_error`: how far the covariance of the whitened vectors is from the identity, at most

    Rows without a vector, or with an entry that is null, not finite or beyond the grid, are left out,
    and so are vectors of another length than most. There are at most as many components as the vectors
    span; equal vectors span none, and their lists are empty. Columns of `rows` that are called like an
    added one are replaced.
    """
    spark = session.configure(rows.sparkSession)
    gridded = rows.select(F.struct("*").alias("row"), _on_grid(F.col(vector), steps, origin).alias("grid")).filter("grid IS NOT NULL")
    fitted = stored(gridded.select("grid").distinct(), "whitening_vectors")
    sizes = fitted.groupBy(F.size("grid").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    size, n = sizes[0] if sizes else (0, 0)
    of_size = F.size("grid") == size
    fitted, gridded = fitted.filter(of_size), gridded.filter(of_size)
    found = min(components, size)
    sums = _summed(fitted, size, lambda x: x.sum(axis=0), (size,), "i8") if found else np.zeros(size, np.int64)
    whole = sums // max(n, 1)
    rest = sums - whole * n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest / max(n, 1)

    def covariance(block: np.ndarray) -> np.ndarray:
        def part(x):
            a = centred(x)
            return a.T @ (a @ block)

        return _summed(fitted, size, part, block.shape, "f8") / n

    variance = float(_summed(fitted, size, lambda x: np.array([(centred(x) ** 2).sum()]), (1,), "f8")[0]) / n if found else 0.0
    values, vectors = leading_eigenpairs(covariance, size, found) if variance else (np.zeros(0), np.zeros((size, 0)))
    spanned = values > 1e-12 * variance
    values, axes = values[spanned], vectors[:, spanned] / np.sqrt(values[spanned])

    def outer(x):
        y = centred(x) @ axes
        return y.T @ y

    error = 0.0
    if len(values):
        error = float(np.abs(_summed(fitted, size, outer, (len(values),) * 2, "f8") / n - np.eye(len(values))).max())

    def project(batches):
        for batch, x in _matrices(batches, size):
            spread = (x - whole) * n - rest
            exact = (spread.astype(float) ** 2).sum(axis=1) < 2.0**62
            deviation = np.where(exact, (np.where(exact[:, None], spread, 0) ** 2).sum(axis=1), 0).tolist()
            for i in np.flatnonzero(~exact).tolist():
                deviation[i] = sum(int(v) ** 2 for v in spread[i])
            y = centred(x) @ axes
            bounds = pa.array(np.arange(len(y) + 1) * axes.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(map(Decimal, deviation), pa.decimal128(38, 0)), pa.ListArray.from_arrays(bounds, pa.array(y.ravel()))],
                ["row", "deviation", "whitened"],
            )

    kind = gridded.schema["row"].dataType.simpleString()
    out = gridded.mapInArrow(project, f"row {kind}, deviation decimal(38,0), whitened array<double>")
    added = {
        "n": F.lit(n).cast("bigint"),
        "deviation": F.col("deviation"),
        "whitened": F.col("whitened"),
        "explained": F.array(*map(F.lit, (values / (variance or 1)).tolist())).cast("array<double>"),
        "identity_error": F.lit(error),
    }
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in added]
    return out.select(*kept, *(value.alias(name) for name, value in added.items()))
