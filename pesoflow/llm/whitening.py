"""Whitening of embedding vectors: uncorrelated components of unit variance.

Vectors are put on an integer grid first. Equal grid vectors form one group, whose size is its weight in the mean and
the covariance, so each distinct vector is multiplied and whitened once and its components are joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.staging import staged

#: A group is joined by broadcast if it holds more than one in so many rows; there are fewer groups than this.
COMMON = 1000


def on_grid(vector: Column, scale: int, shift: int) -> Column:
    """Each component, as double, times `scale`, rounded down, plus `shift`."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + shift)


def is_usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


class Grid:
    """Number, sums and whitening of grid vectors. Products are taken of their distance from the mean."""

    def __init__(self, n: int, sums: np.ndarray):
        self.n, self.sums = n, sums
        self.whole, self.part = sums // n, (sums % n) / n
        self.axes = np.eye(len(sums))

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Grid vectors minus their mean, turned to the axes."""
        return ((x - self.whole).astype(np.float64) - self.part) @ self.axes

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of (n * x - sums) ** 2 for every vector; none where that exceeds 64 bits."""
        apart = x * self.n - self.sums
        if float(np.abs(apart).max()) ** 2 * apart.shape[1] < 2**62:
            return (apart * apart).sum(axis=1).tolist()
        exact = [sum(int(a) ** 2 for a in row) for row in apart]
        return [e if e < 2**63 else None for e in exact]


def summed(groups: DataFrame, of: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of `of(grid vectors, weights)` over all groups. One small array of each task reaches the driver."""
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [of(np.stack(b["x"]), b["weight"].to_numpy()) for b in batches if len(b)]
        if found:
            yield pd.DataFrame({"part": [np.sum(found, axis=0).ravel()]})

    return np.sum([r.part for r in groups.select("x", "weight").mapInPandas(parts, f"part array<{kind}>").collect()], axis=0)


def covariance(groups: DataFrame, grid: Grid) -> np.ndarray:
    """The covariance of the vectors as `grid` turns them."""
    def product(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        y = grid.centred(x)
        return (y * weight[:, None]).T @ y

    size = grid.axes.shape[1]
    return summed(groups, product, "double").reshape(size, size) / grid.n


def whitened(vectors: DataFrame, key: str, vector: str, components: int = 32, scale: int = 64, shift: int = 1_000_000,
             by_count: bool = True) -> DataFrame:
    """The first `components` whitened components of every vector.

    Vectors c are fitted and whitened as x = floor(scale * c) + shift. With `by_count` every row counts in the
    fit, else every distinct x once. Components are numbered from 1 by falling variance; those without any
    variance are left out.

    Returns, for every row and component, `key`, component, n (rows or vectors in the fit), deviation (sum of
    (n * x - sums) ** 2, null beyond 64 bits), whitened, explained (the component's share of the variance) and
    identity_error (how far the whitened components' covariance is from the identity at most; the same everywhere).

    Rows are dropped if the vector is null or empty, or holds a null or a value that isn't finite. All others must
    have the same length. Repeated rows stay. An empty table, or one whose vectors are all equal, gives no rows.
    Columns other than `key` and `vector` are not read.
    """
    x = on_grid(F.col(vector), scale, shift)
    rows = vectors.where(is_usable(F.col(vector))).select(F.col(key).alias("key"), x.alias("x")).withColumn(
        "code", F.md5(F.array_join("x", " ").cast("binary")))
    groups = staged(rows.groupBy("code").agg(F.first("x").alias("x"), F.count("*").alias("size")).withColumn(
        "weight", F.col("size") if by_count else F.lit(1).cast("long")), "vectors")
    result = f"{key} {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, " \
             "whitened double, explained double, identity_error double"
    if groups.isEmpty():
        return vectors.sparkSession.createDataFrame([], result)

    n, total = groups.agg(F.sum("weight"), F.sum("size")).first()
    grid = Grid(n, summed(groups, lambda x, weight: (x * weight[:, None]).sum(axis=0), "long"))
    variances, axes = np.linalg.eigh(covariance(groups, grid))
    variances, axes = variances[::-1], axes[:, ::-1]
    spread = variances > variances[0] * len(variances) * np.finfo(float).eps
    kept = int(min(components, spread.sum()))
    if not kept or variances[0] <= 0:
        return vectors.sparkSession.createDataFrame([], result)
    explained = [float(v) for v in variances[:kept] / variances.sum()]
    grid.axes = axes[:, :kept] / np.sqrt(variances[:kept])
    error = float(np.abs(covariance(groups, grid) - np.eye(kept)).max())

    def whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"])
                yield pd.DataFrame({"code": batch["code"], "deviation": pd.array(grid.deviation(x), "Int64"),
                                    "components": list(grid.centred(x))})

    turned = lambda some: some.select("code", "x").mapInPandas(whiten, "code string, deviation long, components array<double>")
    is_common = F.col("size") * COMMON > total
    common = F.broadcast(groups.where(is_common).select("code"))
    of_row = rows.select("key", "code")
    joined = of_row.join(F.broadcast(turned(groups.where(is_common))), "code").unionByName(
        of_row.join(common, "code", "left_anti").join(turned(groups.where(~is_common)), "code"))
    return joined.select("key", "deviation", F.posexplode("components").alias("at", "whitened")).select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
