"""Embedding vectors that are nearly the same, compared within cells of a spherical k-means."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.components import connected_components
from pesoflow.llm.staging import staged

#: Vectors that the cells are fitted on, the most cells, and the vectors of one label that a cell should hold.
FITTED_ROWS, MOST_CELLS, CELL_ROWS = 20_000, 4_096, 4_000
#: Vectors of a cell and label that meet in one task at a time, and those of them multiplied at once.
BLOCK_ROWS, SLICE_ROWS = 4_000, 250


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of `cells` groups of unit vectors; starts from evenly spread rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)].copy()
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(vectors, len(vectors) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1)
        centres[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return centres


def unit_rows(column, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, their unit vectors in double precision) of the lists of `width` numbers in a column."""
    good, vectors = [], []
    for i, v in enumerate(column.to_pylist()):
        if len(v) == width:
            x = np.array(v, np.float64)
            x /= np.abs(x).max()
            good.append(i)
            vectors.append(x / np.linalg.norm(x))
    return np.array(good, np.int64), np.array(vectors)


def near_vectors(table: DataFrame, cosine: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `table` (vec_id, embedding, label).

    Two rows are linked if their labels are equal and not null and the cosine of their vectors is
    `cosine` or more. n_links counts the other rows linked directly, component_id is the smallest
    vec_id that links reach, and one row of each component, that with this id, is kept.

    Equal vectors of a label are compared once, with their number as weight. Every vector lives in the
    cell of its nearest centre and also visits each cell that could hold a partner: one whose border lies
    within the greatest distance of a linked pair. So the result is exact, and the cells only save work.
    Cells are cut into blocks that are compared pair by pair in separate tasks.

    Vectors that are null, empty, zero, or hold null or non-finite components link with nothing, as do
    rows without vec_id or label; vectors of different lengths are never linked. Repeated rows link with
    each other. Other columns are ignored.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                        F.col("label").cast("string").alias("label"))
    sound = rows.where("""vec_id is not null and label is not null and exists(embedding, x -> x <> 0)
                          and forall(embedding, x -> x is not null and abs(x) < double('infinity'))""")
    distinct = staged(sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("low"), F.count("*").alias("weight"))
                      .withColumn("width", F.size("embedding")), "distinct-vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    fitted = distinct.orderBy(F.xxhash64("low", "label")).limit(FITTED_ROWS).select("embedding", "width").toArrow()
    centres: dict[int, np.ndarray] = {}
    for width in set(fitted.column("width").to_pylist()):
        _, vectors = unit_rows(fitted.column("embedding"), width)
        if len(vectors):
            cells = min(MOST_CELLS, math.ceil(largest / CELL_ROWS), len(vectors))
            centres[width] = spherical_kmeans(vectors, cells)
    shared = table.sparkSession.sparkContext.broadcast(centres)
    reach = math.sqrt(2 - 2 * cosine) + 1e-9

    def assign(batches):
        for batch in batches:
            low, label, weight = (batch.column(c) for c in ("low", "label", "weight"))
            for width in set(batch.column("width").to_pylist()):
                good, vectors = unit_rows(batch.column("embedding"), width)
                if not len(good):
                    continue
                own = shared.value.get(width, np.eye(1, width))
                apart = np.linalg.norm(own[:, None] - own[None], axis=2) if len(own) <= 512 else None
                near = vectors @ own.T
                home = near.argmax(axis=1)
                gap = near[np.arange(len(home)), home][:, None] - near
                between = apart[home] if apart is not None else np.sqrt(np.maximum(0, 2 - 2 * own[home] @ own.T))
                at, cell = np.nonzero(gap <= reach * between + 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [label.take(pa.array(good[at])), pa.array(width * MOST_CELLS + cell), pa.array(cell == home[at]),
                     low.take(pa.array(good[at])), weight.take(pa.array(good[at])),
                     pa.array([v.tobytes() for v in vectors[at]], pa.binary())],
                    ["label", "cell", "home", "low", "weight", "vector"])

    placed = staged(distinct.mapInArrow(assign, "label string, cell long, home boolean, low long, weight long, vector binary"), "cells")
    blocks = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocked = (placed.join(blocks, ["label", "cell"]).withColumn("own", F.pmod(F.xxhash64("low"), "blocks").cast("int"))
               .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    payload = ["label", "cell", "low", "weight", "vector"]
    # Those at home in a cell meet every vector in it, so each link is found once from either end.
    meetings = (blocked.where("home").select(*payload, F.col("own").alias("x"), F.col("met").alias("y"), F.lit(True).alias("host"))
                .unionByName(blocked.select(*payload, F.col("met").alias("x"), F.col("own").alias("y"), F.lit(False).alias("host"))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        host, low, weight = (group.column(c).to_numpy() for c in ("host", "low", "weight"))
        vectors = np.frombuffer(b"".join(group.column("vector").to_pylist())).reshape(len(host), -1)
        guests = np.flatnonzero(~host)
        across = vectors[guests].T
        hosts = np.flatnonzero(host)
        for first in range(0, len(hosts), SLICE_ROWS):
            p, q = np.nonzero(vectors[hosts[first:first + SLICE_ROWS]] @ across >= cosine)
            p, q = hosts[first + p], guests[q]
            other = low[p] != low[q]
            yield pa.RecordBatch.from_arrays([pa.array(low[p[other]]), pa.array(low[q[other]]), pa.array(weight[q[other]])],
                                             ["a", "b", "weight"])

    links = staged(meetings.groupBy("label", "cell", "x", "y").applyInArrow(compare, "a long, b long, weight long"), "vector-links")
    direct = links.groupBy(F.col("a").alias("low")).agg(F.sum("weight").alias("others"))
    reached = connected_components(links, "a", "b").withColumnRenamed("node", "low")
    return (rows.join(distinct.select("label", "embedding", "low", "weight"), ["label", "embedding"], "left")
            .join(direct, "low", "left").join(reached, "low", "left")
            .select("vec_id", (F.coalesce("others", F.lit(0)) + F.coalesce(F.col("weight") - 1, F.lit(0))).alias("n_links"),
                    F.coalesce("component", "low", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
