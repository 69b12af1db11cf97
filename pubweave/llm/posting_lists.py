"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

A bounded sample of the vectors is halved again and again until the parts are small.  The centre of each part owns
a posting list, so dense regions get many lists.  Every vector goes to the list of its nearest centre and, near a
boundary, to further ones.  A graph that links near centres finds the lists of a vector without comparing it with
all of them.  A query reads those lists whose centres are not much further away than the nearest; how much is
measured on the sample, so that the wanted share of neighbours is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubweave.llm.lattice_join import is_comparable
from pubweave.runtime import new_output_dir


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of an Arrow list column as rows of doubles; short ones are filled up with zeros."""
    ends = np.cumsum(lengths := np.diff(column.offsets.to_numpy()))
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) == width * len(column) and (lengths == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), lengths)
    rows[row, np.arange(len(flat)) - np.repeat(ends - lengths, lengths)] = flat
    return rows


def on_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Add a component that gives all vectors the length ``radius``.

    A query of that length, with 0 in that place, is then nearest to the vector with the largest inner product.
    """
    rest = np.sqrt(np.maximum(radius**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def query_points(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors * (radius / np.linalg.norm(vectors, axis=1, keepdims=True))
    return np.column_stack([scaled, np.zeros(len(scaled))]).astype(np.float32)


def balanced_centres(points: np.ndarray, lists: int, seed: int) -> np.ndarray:
    """Centres of ``lists`` equal parts, cut by medians along the line between two far apart groups of each part."""
    random, parts, done = np.random.default_rng(seed), [(points, lists)], []
    while parts:
        part, wanted = parts.pop()
        if wanted <= 1 or len(part) < 2:
            done.append(part.mean(0))
            continue
        ends = part[random.choice(len(part), 2, replace=False)]
        for _ in range(4):
            side = part @ (ends[1] - ends[0]) > (ends[1] - ends[0]) @ (ends[0] + ends[1]) / 2
            if side.all() or not side.any():
                break
            ends = np.stack([part[~side].mean(0), part[side].mean(0)])
        order = np.argsort(part @ (ends[1] - ends[0]), kind="stable")
        cut = len(part) * (wanted // 2) // wanted
        parts += [(part[order[:cut]], wanted // 2), (part[order[cut:]], wanted - wanted // 2)]
    return np.stack(done)


@dataclass
class CentreGraph:
    """Centres, the near centres that each is linked with, and some centres from all regions to start from."""

    centres: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, centres: np.ndarray, degree: int = 16) -> CentreGraph:
        count = len(centres)
        degree = min(degree, count)
        links = np.empty((count, degree), np.int64)
        for start in range(0, count, 512):
            far = distances(centres[start : start + 512], centres)
            links[start : start + 512] = np.argpartition(far, degree - 1, axis=1)[:, :degree]
        back = np.full((count, degree), -1)  # each centre is also linked with some that chose it
        filled = np.zeros(count, np.int64)
        for rank in range(degree):
            for one, other in enumerate(links[:, rank]):
                if filled[other] < degree:
                    back[other, filled[other]] = one
                    filled[other] += 1
        back = np.where(back < 0, np.arange(count)[:, None], back)
        return cls(centres, np.hstack([links, back]), np.arange(0, count, max(1, int(count**0.5) // 2)))

    def nearest(self, points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` nearest centres found for each point, nearest first, and their squared distances."""
        most = min(most, len(self.centres))
        every = np.arange(len(points))[:, None]
        known = np.zeros((len(points), len(self.centres)), bool)
        known[:, self.entries] = True
        best = np.broadcast_to(self.entries, (len(points), len(self.entries)))
        far = distances(points, self.centres[self.entries])
        open_ = np.ones(best.shape, bool)
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :most]
            best, far, open_ = best[every, order], far[every, order], open_[every, order] & np.isfinite(far[every, order])
            if not open_.any():
                return best, far
            step = np.argsort(~open_, axis=1, kind="stable")[:, : 2 + most // 16]  # the nearest whose links are still to follow
            follow = open_[every, step]
            open_[every, step] = False
            new = np.sort(self.links[best[every, step]].reshape(len(points), -1), axis=1)
            fresh = ~known[every, new] & np.repeat(follow, self.links.shape[1], axis=1).any(1, keepdims=True)
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            known[every, new] = True
            gaps = np.full(new.shape, np.inf, np.float32)
            row, at = np.nonzero(fresh)
            gaps[row, at] = ((points[row] - self.centres[new[row, at]]) ** 2).sum(1)
            best, far, open_ = np.hstack([best, new]), np.hstack([far, gaps]), np.hstack([open_, fresh])


def reading_range(points: np.ndarray, graph: CentreGraph, nearest: int, recall: float, copies: int, overlap: float) -> tuple[float, int]:
    """How many times as far away as the nearest centre a query must read lists to find ``recall`` of its neighbours.

    Measured with 200 of the sampled vectors as queries.  Also returns how many lists such a query reads at most.
    """
    queries = points[:: -(-len(points) // 200)].copy()
    queries[:, -1] = 0
    scores = queries @ points.T
    close = np.argpartition(-scores, min(nearest, len(points) - 1), axis=1)[:, : nearest + 1]
    lists, far = graph.nearest(points[close.ravel()], copies)
    away = np.sqrt(distances(queries, graph.centres))
    away = (away + 1e-6) / (away.min(1, keepdims=True) + 1e-6)
    needed = away[np.repeat(np.arange(len(close)), close.shape[1])[:, None], lists]
    needed = np.where(stored_in(far, overlap), needed, np.inf).min(1)
    ratio = float(np.quantile(needed, recall))
    return ratio, int((away <= ratio).sum(1).max())


def stored_in(far: np.ndarray, overlap: float) -> np.ndarray:
    """Which of the nearest lists of a vector hold it, by the squared distances of their centres."""
    return far <= overlap**2 * far[:, :1] + 1e-9


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def different_vectors(vectors: DataFrame, nearest: int) -> DataFrame:
    """``key, key2, ids, vector``: one row per different vector, with the ids that can be among the ``nearest``.

    Of equal vectors only the smallest ids can be, one more than asked for, as a query does not find itself.
    """
    copies = Window.partitionBy("key", "key2").orderBy("vec_id")
    some = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= nearest + 1)
    return some.groupBy("key", "key2").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"), F.first("embedding").alias("vector"))


def route(rows: DataFrame, name: str, graph: CentreGraph, to_points, width: int, most: int, ratio: float, sizes: np.ndarray | None = None, need: int = 0) -> DataFrame:
    """Add ``list``: one row per list whose centre is at most ``ratio`` times as far away as the nearest.

    With ``sizes``, the vectors in each list, a row gets further lists until they hold ``need``; all if that is not enough.
    The nearest lists are marked ``first``: those that together hold as many, and as many as the square root of all that the row
    gets.  That number makes for the fewest results if the first lists set the score that the others must reach.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                found, far = graph.nearest(to_points(matrix(some.column(name), width)), most)
                take, first = stored_in(far, ratio), np.ones(found.shape, bool)
                if sizes is not None:
                    first = np.cumsum(sizes[found], axis=1) - sizes[found] < need
                    take |= first
                    first |= np.arange(found.shape[1]) < np.sqrt(take.sum(1, keepdims=True))
                row, at = np.nonzero(take)
                lists, first = found[row, at], first[row, at]
                if sizes is not None and len(short := np.flatnonzero(sizes[found].sum(1) < need)):
                    others = ~np.isin(row, short)
                    row = np.append(row[others], np.repeat(short, len(sizes)))
                    lists = np.append(lists[others], np.tile(np.arange(len(sizes)), len(short)))
                    first = np.append(first[others], np.ones(len(short) * len(sizes), bool))
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in some.columns), pa.array(lists, pa.int32()), pa.array(first)],
                                                 names=[*some.schema.names, "list", "first"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{columns}, list int, first boolean")


def in_blocks(rows: DataFrame, own: np.ndarray, other: np.ndarray, own_name: str, other_name: str) -> DataFrame:
    """Deal each list's rows to its blocks; each goes along with every block of the other side."""
    blocks = lambda counts: F.lit(counts.tolist())[F.col("list")]
    return rows.withColumn(own_name, F.pmod(F.xxhash64("key", "key2"), blocks(own)).cast("int")).withColumn(
        other_name, F.explode(F.sequence(F.lit(0), blocks(other).cast("int") - 1))
    )


def compare_lists(stored: DataFrame, asked: DataFrame, nearest: int, width: int) -> DataFrame:
    """``key, key2, ids, score``: the best vectors for each query in each block of a list that score ``least`` or more."""

    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids, out = vectors.column("ids").combine_chunks(), []
        if len(ids) and len(queries):
            bodies = matrix(vectors.column("vector").combine_chunks(), width)
            first = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
            for start in range(0, len(queries), 1000):
                some = queries.slice(start, 1000)
                points = matrix(some.column("vector").combine_chunks(), width)
                scores = points @ bodies.T
                most = min(nearest + 1, len(ids))
                least = np.partition(scores, len(ids) - most, axis=1)[:, len(ids) - most]
                least = np.maximum(least, some.column("least").to_numpy() - 1e-9)
                query, at = np.nonzero(scores >= least[:, None])
                order = np.lexsort((first[at], -scores[query, at], query))
                query, at = query[order], at[order]
                kept = np.arange(len(query)) - np.searchsorted(query, query) < most
                query, at = query[kept], at[kept]
                exact = (points[query] * bodies[at]).sum(1)  # the same whatever else is in the block
                out.append(pa.table({"key": some.column("key").take(pa.array(query)), "key2": some.column("key2").take(pa.array(query)),
                                     "ids": ids.take(pa.array(at)), "score": pa.array(exact)}))
        empty = {"key": pa.array([], pa.int64()), "key2": pa.array([], pa.int64()), "ids": pa.array([], ids.type), "score": pa.array([], pa.float64())}
        return pa.concat_tables(out) if out else pa.table(empty)

    keys = ["list", "part", "query_part"]
    return stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, "key long, key2 long, ids array<long>, score double")


def nearest_vectors(
    embeddings: DataFrame, is_query: Column, nearest: int = 20, recall: float = 0.97, list_size: int = 400,
    overlap: float = 1.02, copies: int = 4, sample: int = 100_000, block: int = 5_000, seed: int = 7,
) -> DataFrame:
    """The ``nearest`` rows with the largest inner product for every row of ``embeddings`` (``vec_id, embedding``) that
    ``is_query`` marks, found among all other rows.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties by smaller id.  Scores are exact, in double precision.
    The search is approximate: a neighbour in a list that the query does not read is missed.

    The lists are laid out on a sample of about ``sample`` vectors, a fixed bound; all vectors are put into lists.  There is one
    list for ``list_size`` vectors, at most one for 8 in the sample.  A vector is stored in up to ``copies`` lists, at most
    ``overlap`` times as far away as the nearest.  A query reads as many lists as are needed to find about ``recall`` of the
    neighbours in the sample, and always enough to return ``nearest`` rows if there are as many.  Long lists are compared in blocks of ``block`` rows by separate tasks.

    Vectors that are null, zero or empty, or hold null or non-finite components, take no part, nor do rows without
    an id.  Of vectors with different lengths the shorter counts as if zeros followed.  Equal vectors are compared once, and
    repeated rows count once.  An empty table gives no rows.  Other columns are not used.
    """
    spark = embeddings.sparkSession
    usable = embeddings.where(is_comparable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", "embedding", F.xxhash64("embedding").alias("key"), F.xxhash64(F.lit(seed), "embedding").alias("key2"), is_query.alias("asks")
    )
    different_dir, stored_dir, asked_dir, found_dir = (new_output_dir(spark, x) for x in ("vectors", "lists", "queries", "found"))
    different_vectors(usable, nearest).write.parquet(different_dir)
    different = spark.read.parquet(different_dir)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    count, width, radius = different.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(length)).first()
    width, radius = width or 1, radius or 1.0
    share = min(1.0, sample / max(count, 1))
    chosen = different.where(F.pmod("key2", F.lit(1 << 20)) < int(share * (1 << 20))).select("vector").toArrow()
    points = on_sphere(matrix(chosen.column(0).combine_chunks(), width), radius)
    lists = max(1, min(count // list_size, len(points) // 8))
    graph = CentreGraph.of(balanced_centres(points, lists, seed) if len(points) else np.zeros((1, width + 1), np.float32))
    share = len(points) / max(count, 1)
    ratio, probes = reading_range(points, graph, max(1, round(share * nearest)), recall, copies, overlap) if len(points) else (1.0, 1)

    route(different, "vector", graph, lambda v: on_sphere(v, radius), width, copies, overlap).write.parquet(stored_dir)
    stored = spark.read.parquet(stored_dir)
    sizes = counts_by_list(stored, len(graph.centres))
    asking = different.join(usable.where("asks").select("key", "key2").distinct(), ["key", "key2"], "left_semi").select("key", "key2", "vector")
    route(asking, "vector", graph, lambda v: query_points(v, radius), width, probes, ratio, sizes, (nearest + 1) * copies).write.parquet(asked_dir)
    asked = spark.read.parquet(asked_dir)
    asking_sizes = counts_by_list(asked, len(graph.centres))

    parts, query_parts = -(-sizes // block) + (sizes == 0), -(-asking_sizes // block) + (asking_sizes == 0)
    vectors, asked = in_blocks(stored, parts, query_parts, "part", "query_part"), in_blocks(asked, query_parts, parts, "query_part", "part")
    # The nearest lists show which score is needed at least, so that the others return few rows.
    compare_lists(vectors, asked.where("first").withColumn("least", F.lit(float("-inf"))), nearest, width).write.parquet(found_dir)
    scores = F.sort_array(F.collect_set("score"), False)
    floors = spark.read.parquet(found_dir).groupBy("key", "key2").agg(F.get(scores, F.lit(nearest)).alias("floor"))
    further = asked.where("not first").join(floors, ["key", "key2"], "left").withColumn("least", F.coalesce("floor", F.lit(float("-inf"))))
    compare_lists(vectors, further.drop("floor"), nearest, width).write.mode("append").parquet(found_dir)
    best = lambda tie: F.row_number().over(Window.partitionBy("key", "key2").orderBy(F.desc("score"), tie))
    found = spark.read.parquet(found_dir).distinct().withColumn("place", best(F.col("ids")[0])).where(F.col("place") <= nearest + 1)
    found = found.select("key", "key2", F.explode("ids").alias("vec_id"), "score")
    found = found.withColumn("place", best(F.col("vec_id"))).where(F.col("place") <= nearest + 1)
    queries = usable.where("asks").select(F.col("vec_id").alias("query_id"), "key", "key2").distinct()
    rank = Window.partitionBy("query_id", "key", "key2").orderBy("place")
    return (
        queries.join(found, ["key", "key2"]).where("vec_id != query_id").withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
    )


def counts_by_list(rows: DataFrame, lists: int) -> np.ndarray:
    counts = np.zeros(lists, np.int64)
    for row in rows.groupBy("list").count().collect():  # at most one row per list
        counts[row["list"]] = row["count"]
    return counts
