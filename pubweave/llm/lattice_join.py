"""Near-duplicate embeddings by lattice hashing.

Random projections take each vector to a few points in eight dimensions.  A point's nearest point of the
E8 lattice names the cell that holds the vector in that table.  In large tables of vectors, the lattice points of
several projections name a cell together, so that cells stay small however many vectors there are.  Vectors also visit the neighbouring cells that
they nearly fell into, so similar ones meet although a border runs between them.  All that meet are compared by
their cosine in double precision.
"""

from __future__ import annotations

from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.llm.text_bytes import mix
from pubweave.operators.components import connected_components
from pubweave.runtime import checkpoint_root, new_output_dir


class Grid(NamedTuple):
    """How finely cells divide the vectors: projections that name a cell, their scale, and the number of tables."""

    codes: int
    scale: float
    tables: int


# Each grid with the share of unrelated vectors that meet a vector in its cells, measured with three probes on random vectors.
# In all of them a pair at a cosine of 0.9 meets with a probability of about 0.94.
GRIDS = {Grid(1, 1.8, 4): 1e-2, Grid(2, 1.3, 8): 9e-4, Grid(3, 1.1, 12): 1.5e-4, Grid(4, 1.1, 30): 1.5e-5}
COMPARISONS = 500  # that take about as long as sending a vector to one more cell


def grid_for(vectors: int, probes: int) -> Grid:
    """The grid with the least work for each vector, which is sending it to its cells and comparing it there."""
    return min(GRIDS, key=lambda grid: grid.tables * (1 + probes) + GRIDS[grid] * vectors / COMPARISONS)


def shortest_vectors() -> np.ndarray:
    """The 240 lattice points next to the origin."""
    whole = [[a * (k == i) + b * (k == j) for k in range(8)] for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    half = [signs for signs in product((0.5, -0.5), repeat=8) if np.prod(np.sign(signs)) > 0]
    return np.array([*whole, *half], float)


def nearest_points(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: whole or half-odd coordinates with an even sum."""

    def even_sum(x: np.ndarray) -> np.ndarray:
        rounded = np.rint(x)
        gap = x - rounded
        worst = np.abs(gap).argmax(1)
        odd = np.flatnonzero(rounded.sum(1) % 2)
        rounded[odd, worst[odd]] += np.where(gap[odd, worst[odd]] >= 0, 1.0, -1.0)
        return rounded

    whole, half = even_sum(points), even_sum(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half)


def cells_of(units: np.ndarray, grid: Grid, probes: int, seed: int) -> np.ndarray:
    """Cell hashes of unit vectors, shaped (vectors, tables, 1 + probes); the first is the vector's own cell."""
    width, near = units.shape[1], shortest_vectors()
    cells = np.empty((len(units), grid.tables, 1 + probes), np.int64)
    for t in range(grid.tables):
        random = np.random.default_rng([seed, t, width])
        homes, reach = [], []
        for _ in range(grid.codes):
            axes = np.linalg.qr(random.normal(size=(max(width, 8), 8)))[0][:width]
            points = units @ axes * np.sqrt(max(width, 8) / 8) * grid.scale  # keeps mean distances, times scale
            points += random.random(8)
            homes.append(nearest_points(points))
            reach.append(2 * (points - homes[-1]) @ near.T - (near**2).sum(1))
        best = np.argsort(-np.concatenate(reach, axis=1), axis=1, kind="stable")[:, :probes]
        code = np.full((len(units), 1 + probes), t * 1000 + width, np.uint64)
        for c, home in enumerate(homes):
            step = np.where((best // len(near) == c)[:, :, None], near[best % len(near)], 0)
            own = np.concatenate([home[:, None], home[:, None] + step], axis=1)
            for k in range(8):
                code = mix(code + np.rint(2 * own[:, :, k]).astype(np.int64).view(np.uint64) + np.uint64(k))
        cells[:, t] = code.view(np.int64)
    return cells


def is_comparable(vector: Column) -> Column:
    """Whether a vector has a direction: some component is not 0 and all are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def place_in_cells(vectors: DataFrame, grid: Grid, probes: int, seed: int) -> DataFrame:
    """One row for every cell that a vector lives in or visits: ``cell, lives, id, copies, vector, cells``."""

    copies = grid.tables * (1 + probes)
    at_once = max(1, 32000 // copies)

    def place(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                some = batch.slice(start, at_once)
                lists = some.column(2).to_pylist()
                for width in sorted({len(v) for v in lists}):
                    rows = np.array([i for i, v in enumerate(lists) if len(v) == width])
                    units = np.array([lists[i] for i in rows], np.float64)
                    units /= np.abs(units).max(1, keepdims=True)
                    units /= np.linalg.norm(units, axis=1, keepdims=True)
                    cells = cells_of(units, grid, probes, seed)
                    take = pa.array(np.repeat(rows, copies))
                    bodies = pa.array([np.asarray(lists[i], np.float64).tobytes() for i in rows], pa.binary())
                    known = pa.array([c.tobytes() for c in cells], pa.binary())
                    again = pa.array(np.repeat(np.arange(len(rows)), copies))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(cells.ravel()), pa.array(np.tile(np.arange(copies) % (1 + probes) == 0, len(rows))),
                        some.column(0).take(take), some.column(1).take(take), bodies.take(again), known.take(again),
                    ], names=["cell", "lives", "id", "copies", "vector", "cells"])

    return vectors.select("id", "copies", "vector").mapInArrow(
        place, "cell long, lives boolean, id long, copies long, vector binary, cells binary"
    )


def compare_in_cells(placed: DataFrame, tables: int, threshold: float, block: int) -> DataFrame:
    """``id, links, other``: links found for a vector in one cell, and a linked vector that stands for its group there.

    Cells with many vectors are cut into blocks, and each pair of blocks is compared on its own, so that no task gets
    a whole large cell.  A pair that meets in several cells counts in one of them only.
    """
    spark = placed.sparkSession
    placed_dir, cells_dir = new_output_dir(spark, "placed-vectors"), new_output_dir(spark, "cells")
    placed.write.parquet(placed_dir)
    placed = spark.read.parquet(placed_dir)
    placed.groupBy(F.col("cell").alias("of")).agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"), F.max("lives").alias("lived_in")
    ).where("n > 1 and lived_in").select("of", "blocks").write.parquet(cells_dir)
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cut = placed.join(spark.read.parquet(cells_dir), F.col("cell") == F.col("of")).withColumn("own", own).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    cut = cut.withColumns({"low": F.least("own", "with"), "high": F.greatest("own", "with")})
    groups = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compare(table: pa.Table) -> pa.Table:
        low, high, own_block, cell = (table.column(c).to_numpy() for c in ("low", "high", "own", "cell"))
        order = np.lexsort((high, low, cell))
        key = np.stack([cell[order], low[order], high[order]])
        starts = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(0)))
        ids, copies, lives = (table.column(c).to_numpy() for c in ("id", "copies", "lives"))
        vectors, cells = table.column("vector").to_pylist(), table.column("cells").to_pylist()
        out = []
        for a, b in zip(starts, [*starts[1:], len(order)]):
            rows = order[a:b]
            if len(rows) < 2 or not lives[rows].any():
                continue
            units = np.stack([np.frombuffer(vectors[i]) for i in rows])
            units = units / np.abs(units).max(1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            close = np.triu(units @ units.T >= threshold, 1)
            close &= lives[rows][:, None] | lives[rows][None]
            if low[rows[0]] != high[rows[0]]:
                close &= own_block[rows][:, None] != own_block[rows][None]
            one, two = np.nonzero(close)
            if not len(one):
                continue
            known = np.stack([np.frombuffer(cells[i], np.int64) for i in rows]).reshape(len(rows), tables, -1)
            first = np.full(len(one), np.iinfo(np.int64).max)
            for x, y in ((one, two), (two, one)):
                home = known[x, :, 0]
                meets = (home[:, :, None] == known[y]).any(2)
                first = np.minimum(first, np.where(meets, home, np.iinfo(np.int64).max).min(1))
            counts = first == cell[rows[0]]
            links = np.bincount(one[counts], copies[rows][two[counts]], len(rows)) + np.bincount(
                two[counts], copies[rows][one[counts]], len(rows))
            group = np.arange(len(rows))
            while True:
                least = np.minimum(group[one], group[two])
                before = group.copy()
                np.minimum.at(group, one, least)
                np.minimum.at(group, two, least)
                group = group[group]
                if (group == before).all():
                    break
            keep = (links > 0) | (group != np.arange(len(rows)))
            out.append((ids[rows][keep], links[keep].astype(np.int64), ids[rows][group][keep]))
        parts = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table({"id": parts[0], "links": parts[1], "other": parts[2]})

    return cut.groupBy(F.pmod(F.xxhash64("cell", "low", "high"), F.lit(groups))).applyInArrow(
        compare, "id long, links long, other long"
    )


def link_vectors(
    embeddings: DataFrame, threshold: float = 0.9, grid: Grid | None = None, probes: int = 3, block: int = 600, seed: int = 3
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings`` (``vec_id, embedding``).

    ``n_links`` counts the other vectors found with a cosine of ``threshold`` or more, ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks the rows that have that id.  Copies are compared once and counted each.
    Vectors that are null, zero or empty, or hold null or non-finite components, link with nothing; nor do vectors of
    different lengths.  An empty table gives an empty result.  The grid follows from the number of different vectors
    unless given.  A pair at a cosine of 0.9 meets with a probability of about 0.94, one at 0.95 nearly always.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    found_dir, result_dir = new_output_dir(spark, "vector-links"), new_output_dir(spark, "vector-groups")
    keyed = embeddings.select("vec_id", F.when(is_comparable(F.col("embedding")), F.xxhash64("embedding")).alias("key"), "embedding")
    different = keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("vector")
    ).checkpoint()
    grid = grid or grid_for(different.count(), probes)
    compare_in_cells(place_in_cells(different, grid, probes, seed), grid.tables, threshold, block).write.parquet(found_dir)
    found = spark.read.parquet(found_dir)
    groups = connected_components(found, "id", "other")
    links = found.groupBy(F.col("id").alias("of")).agg(F.sum("links").alias("links"))
    different.join(links, F.col("id") == F.col("of"), "left").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("key").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    ).write.parquet(result_dir)
    result = spark.read.parquet(result_dir)
    return keyed.select("vec_id", "key").join(result, F.col("key") == F.col("same"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
