"""Near-duplicate vectors through an inverted multi-index.

Vectors are scaled to length 1 and cut into halves. Each half has its own codebook of K
centroids, and the pairs of centroids form a grid of K x K cells; a vector lies in the
cell of its nearest centroids. A vector visits cells from the nearest on, in the order of
the summed squared distances (multi-sequence traversal), until partners at the wanted
similarity would be found with the target recall. In the visited cells every vector is
compared exactly, in double precision.

Equal vectors are compared once. Cells are cut into blocks, so a cell that holds much of
the table is compared block by block, by many tasks. A block returns counts and the links
that connect its vectors, never all pairs.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.links import smallest_linked
from starforge.operators.components import connected_components
from starforge.operators.materialize import materialize

#: Vectors that the codebooks and the traversal's reach are fitted on at most.
SAMPLE_VECTORS = 20_000
#: Vectors of one label that a cell holds on average.
CELL_VECTORS = 400
BLOCK_VECTORS = 2048
TARGET_RECALL = 0.995


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _centroids(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centers = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(12):
        nearest = _squared(points, centers).argmin(1)
        size = np.bincount(nearest, minlength=len(centers))
        sums = np.stack([np.bincount(nearest, column, len(centers)) for column in points.T], axis=1)
        centers = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centers)
    return centers


@dataclass
class MultiIndex:
    first: np.ndarray  # centroids of the first halves
    second: np.ndarray
    reach: float = 0.0  # how much farther than the nearest cell a visited cell may be

    @classmethod
    def fit(cls, vectors: np.ndarray, k: int, threshold: float, recall: float = TARGET_RECALL) -> "MultiIndex":
        """vectors: of length 1. The reach is measured with partners drawn at the threshold,
        the farthest that have to be found."""
        rng = np.random.default_rng(7)
        half = vectors.shape[1] // 2
        index = cls(_centroids(vectors[:, :half], k, rng), _centroids(vectors[:, half:], k, rng))
        some = vectors[rng.permutation(len(vectors))[:4000]]
        aside = rng.normal(size=some.shape)
        aside -= (aside * some).sum(1)[:, None] * some
        aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
        partner = threshold * some + math.sqrt(max(0.0, 1 - threshold ** 2)) * aside
        a, b = index.distances(some)
        c, d = index.distances(partner)
        rows = np.arange(len(some))
        extra = a[rows, c.argmin(1)] + b[rows, d.argmin(1)] - a.min(1) - b.min(1)
        index.reach = float(np.quantile(extra, recall)) + 1e-9
        return index

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = vectors.shape[1] // 2
        return _squared(vectors[:, :half], self.first), _squared(vectors[:, half:], self.second)

    @classmethod
    def of_one_cell(cls, size: int) -> "MultiIndex":
        """For vectors of a size that is too rare to be worth a grid: all meet in one cell."""
        return cls(np.zeros((1, size // 2)), np.zeros((1, size - size // 2)), math.inf)

    def cell(self, i, j):
        return i * len(self.second) + j

    def visited(self, a: np.ndarray, b: np.ndarray) -> list[int]:
        """Cells in the order of their distance, for one vector's distances to both codebooks."""
        p, q = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
        limit = a[p[0]] + b[q[0]] + self.reach
        out, agenda = [], [(a[p[0]] + b[q[0]], 0, 0)]
        while agenda and agenda[0][0] <= limit:
            _, i, j = heapq.heappop(agenda)
            out.append(int(self.cell(p[i], q[j])))
            if j + 1 < len(q):
                heapq.heappush(agenda, (a[p[i]] + b[q[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(p):  # each cell is reached once: along its row, rows from the first column
                heapq.heappush(agenda, (a[p[i + 1]] + b[q[0]], i + 1, 0))
        return out

    def within_reach(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Whether each vector (row) visits each cell (column)."""
        a, b = self.distances(vectors)
        i, j = np.divmod(cells, len(self.second))
        return a[:, i] + b[:, j] <= (a.min(1) + b.min(1) + self.reach)[:, None]


def _compare(index_of: Callable[[int], MultiIndex], threshold: float):
    """Compare a block's residents (role 0) with its visitors (role 1)."""
    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        own, guests = rows[rows.role == 0], rows[rows.role == 1]
        empty = pd.DataFrame({"id": [], "links": [], "other": []}).astype("int64")
        if own.empty or guests.empty:
            return empty
        x, ids, copies, home = np.stack(own.vector), own.id.to_numpy(), own.copies.to_numpy(), own.home.to_numpy()
        index = index_of(x.shape[1])
        out = []
        for k in range(0, len(guests), BLOCK_VECTORS):
            g = guests.iloc[k:k + BLOCK_VECTORS]
            y, gids, gcopies, ghome = np.stack(g.vector), g.id.to_numpy(), g.copies.to_numpy(), g.home.to_numpy()
            near = (y @ x.T >= threshold) & (gids[:, None] != ids)
            a, b = np.nonzero(near)
            if not len(a):
                continue
            # A pair is met again in the visitor's own cell if the resident goes there: then each counts at home.
            homes, at = np.unique(ghome, return_inverse=True)
            again = index.within_reach(x, homes)[:, at].T | (ghome[:, None] == home)
            links = np.concatenate([near @ copies, (near & ~again).T @ gcopies])
            everyone = np.concatenate([gids, ids])
            distinct, where = np.unique(everyone, return_inverse=True)
            root = smallest_linked(len(distinct), where[a], where[len(gids) + b])
            out.append(pd.DataFrame({"id": everyone, "links": links, "other": distinct[root[where]]})[links > 0])
            extra = np.setdiff1d(distinct[root != np.arange(len(distinct))], everyone[links > 0])  # linked, but counted at home
            to = distinct[root[np.searchsorted(distinct, extra)]]
            out.append(pd.DataFrame({"id": extra, "links": 0, "other": to}))
        return pd.concat(out).astype("int64") if out else empty
    return compared


def _fitted(distinct: DataFrame, threshold: float) -> dict[int, MultiIndex]:
    """An index for each size of vector that fills several cells; the sample's vectors are shared among them."""
    counts = distinct.groupBy("size", "label").count().groupBy("size").agg(F.max("count").alias("most"), F.sum("count").alias("all"))
    grids = {r.size: (round(math.sqrt(r.most / CELL_VECTORS)), r.all) for r in counts.where(F.col("most") > 2 * CELL_VECTORS).collect()}
    out = {}
    for size, (k, n) in grids.items():
        if k < 2 or size < 2:
            continue
        wanted = max(4 * k, SAMPLE_VECTORS // len(grids))
        share = min(1.0, 1.2 * wanted / n)
        sample = distinct.where((F.col("size") == size) & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * share)))
        points = np.array([r[0] for r in sample.select("vector").limit(wanted).toLocalIterator()], float)
        if len(points):
            out[size] = MultiIndex.fit(points / np.linalg.norm(points, axis=1)[:, None], k, threshold)
    return out


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row.

    ``embeddings`` has vec_id, embedding and label; only vectors of one label and one size
    are compared, and they link at a cosine of ``threshold`` or more. A vector without a
    label, without a length, or with a component that is NULL or not finite, links with
    nothing. component_id is the smallest vec_id that links reach, the row's own included;
    rows that repeat a vec_id count as copies of it.
    """
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    largest = F.array_max(F.transform("vector", F.abs))
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
              & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x)) & (largest > 0) & (largest < float("inf")))
    # Of a single component only the sign matters: so all such vectors are one of two.
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn(
        "vector", F.when(F.col("usable") & (F.size("vector") == 1), F.transform("vector", F.signum)).otherwise(F.col("vector")))
    rows = materialize(rows.withColumn(
        "hash", F.when(F.col("usable"), F.struct(F.xxhash64("label", "vector"), F.xxhash64(F.lit(1), "label", "vector")))), "vectors")
    scaled = F.transform("vector", lambda x: x / F.array_max(F.transform("vector", F.abs)))  # squares neither vanish nor overflow
    distinct = materialize(rows.where("usable").groupBy("label", "vector", "hash").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).select(
        "label", "hash", "id", "copies", scaled.alias("vector"), F.size("vector").alias("size")), "distinct")
    indexes = _fitted(distinct, threshold)

    def index_of(size: int) -> MultiIndex:
        return indexes.get(size) or MultiIndex.of_one_cell(size)

    def placed(batches):
        for batch in batches:
            for size, part in batch.groupby("size"):
                x = np.stack(part.vector).astype(float)
                x /= np.linalg.norm(x, axis=1)[:, None]
                index = index_of(size)
                a, b = index.distances(x)
                yield pd.DataFrame({"label": part.label, "size": size, "id": part.id, "copies": part.copies, "vector": list(x),
                                    "home": index.cell(a.argmin(1), b.argmin(1)),
                                    "cells": [index.visited(*r) for r in zip(a, b)]})

    label = distinct.schema["label"].dataType.simpleString()
    cells = materialize(distinct.select("label", "size", "id", "copies", "vector").mapInPandas(
        placed, f"label {label}, size int, id long, copies long, vector array<double>, home long, cells array<long>"), "cells")
    residents = cells.withColumn("cell", F.col("home"))
    visitors = cells.withColumn("cell", F.explode("cells"))
    blocks = materialize(  # how many blocks a cell's residents and its visitors fill
        residents.select("label", "size", "cell", F.lit(0).alias("role")).unionAll(visitors.select("label", "size", "cell", F.lit(1).alias("role")))
        .groupBy("label", "size", "cell").agg(*[F.ceil(F.sum(F.when(F.col("role") == r, 1).otherwise(0)) / BLOCK_VECTORS).cast("int").alias(n)
                                        for r, n in ((0, "own_blocks"), (1, "guest_blocks"))]), "blocks")
    place = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["label", "size", "cell", "id", "copies", "vector", "home"]
    dealt = (residents.join(blocks.where("own_blocks > 0"), ["label", "size", "cell"])
             .select(*columns, F.lit(0).alias("role"), place("own_blocks", 1).alias("own_block"), every("guest_blocks").alias("guest_block"))
             .unionByName(visitors.join(blocks.where("own_blocks > 0"), ["label", "size", "cell"])
                          .select(*columns, F.lit(1).alias("role"), every("own_blocks").alias("own_block"), place("guest_blocks", 2).alias("guest_block"))))
    found = materialize(dealt.groupBy("label", "size", "cell", "own_block", "guest_block").applyInPandas(
        _compare(index_of, threshold), "id long, links long, other long"), "found")
    edges = found.where("id <> other").select(F.col("id").alias("src"), F.col("other").alias("dst"))
    components = connected_components(edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), edges)
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = materialize(
        distinct.select("label", "hash", "id", "copies").join(linked, "id", "left").join(components, "id", "left").select(
            "hash", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")), "groups")
    joined = rows.select("vec_id", "hash").join(groups, "hash", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
