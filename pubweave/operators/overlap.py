"""Pairs of members that share groups, and for each member those it shares the most with."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubweave.runtime import checkpoint_root


def shared_groups(probes: DataFrame, members: DataFrame, block: int = 1000) -> DataFrame:
    """``member, other, shared``: in how many groups each probe meets each other member.

    Both tables have distinct rows ``member, group``.  A group with more than ``block`` members is cut into blocks, and each
    pair of blocks is joined on its own, so a group that holds most members is spread over many tasks.
    """
    large = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks")).where("blocks > 1")
    own = lambda name: F.pmod(F.xxhash64(name), "blocks")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cut = lambda rows: rows.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)).cast("long"))
    left = cut(probes).select("group", "member", own("member").alias("row"), every.alias("column"))
    right = cut(members.withColumnRenamed("member", "other")).select("group", "other", every.alias("row"), own("other").alias("column"))
    return left.join(right, ["group", "row", "column"]).where("member != other").groupBy("member", "other").agg(
        F.count(F.lit(1)).alias("shared"))


def numbered(members: DataFrame) -> DataFrame:
    """``members`` with the ``number`` of each group in place of ``group``; groups with a single row are left out."""
    groups = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "group", F.monotonically_increasing_id().alias("number")).checkpoint()
    return members.join(groups, members["group"].eqNullSafe(groups["group"])).drop("group")


def in_pairs_of_blocks(members: DataFrame, blocks: int) -> DataFrame:
    """Each row once for every pair of blocks, ``low`` and ``high``, that its own ``block`` is in."""
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    return members.withColumn("block", F.pmod(F.xxhash64("member"), F.lit(blocks)).cast("int")).select("*", other).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")


class Holders:
    """Which members are in a group, by their places."""

    def __init__(self, column: pa.ChunkedArray):
        self.groups = [own.values.to_numpy() if own.is_valid else np.zeros(0, np.int64) for own in column]
        owner = np.repeat(np.arange(len(self.groups)), [len(own) for own in self.groups])
        every = np.concatenate([np.zeros(0, np.int64), *self.groups])
        order = np.argsort(every, kind="stable")
        self.members, (self.known, self.starts) = owner[order], np.unique(every[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(every))

    def of(self, groups: np.ndarray) -> np.ndarray:
        """The members of all ``groups``, each as often as it is in one of them."""
        if not len(self.known):
            return self.members
        at = np.minimum(np.searchsorted(self.known, groups), len(self.known) - 1)
        at = at[self.known[at] == groups]
        return np.concatenate([self.members[:0], *[self.members[i:j] for i, j in zip(self.starts[at].tolist(), self.ends[at].tolist())]])


def best_of_blocks(most: int):
    """Compares the members of two blocks, or of one with each other."""

    def best(rows: pa.Table) -> pa.Table:
        # Equal numbers go to the smaller name, which is the earlier one in this order.
        rows = rows.sort_by("member")
        blocks = [rows.filter(pc.equal(rows["block"], number)) for number in pc.unique(rows["block"]).to_pylist()]
        within = rows["low"][0].as_py() == rows["high"][0].as_py()
        sides = [(part, Holders(part["groups"]), Holders(part["apart"])) for part in blocks]
        found: list[list] = [[], [], []]
        for (part, groups, apart), (others, theirs, kept_apart) in [(side, side) for side in sides] if within else zip(sides, sides[1:] + sides[:1]) if len(sides) > 1 else []:
            names, places = others["member"], {}
            if pc.any(pc.is_valid(part["excluded"])).as_py():
                places = {name: i for i, name in enumerate(names.to_pylist())}
            tops, counts = [], []
            for i in range(len(part)):
                shared = np.bincount(theirs.of(groups.groups[i]), minlength=len(others))
                shared[kept_apart.of(apart.groups[i])] = 0
                if places:
                    shared[[places[name] for name in part["excluded"][i].as_py() or () if name in places]] = 0
                if within:
                    shared[i] = 0
                # The best of some are no better than the best of all.
                some = shared[::16]
                least = max(1, np.partition(some, -most)[-most]) if len(some) > most else 1
                top = np.flatnonzero(shared >= least)
                top = top[np.argsort(-shared[top], kind="stable")[:most]]
                tops.append(top)
                counts.append(shared[top])
            found[0].append(part["member"].take(pa.array(np.repeat(np.arange(len(part)), [len(top) for top in tops]))))
            found[1].append(names.take(pa.array(np.concatenate(tops))))
            found[2].append(pa.chunked_array([np.concatenate(counts)]))
        chunks = [[chunk for column in columns for chunk in column.chunks] for columns in found]
        kinds = [rows.schema.field("member").type] * 2 + [pa.int64()]
        return pa.table({name: pa.chunked_array(own, kind) for name, own, kind in zip(("member", "other", "shared"), chunks, kinds)})

    return best


def most_shared(members: DataFrame, excluded: DataFrame | None, most: int = 5, block: int = 10_000, apart: DataFrame | None = None) -> DataFrame:
    """``member, rank, other, shared``: the ``most`` others with whom each member shares the most groups, ties by name.

    ``members`` has distinct rows ``member, group``.  Pairs ``member, other`` in ``excluded`` don't count, nor do two members
    that are in a common group of ``apart``, which has distinct rows like ``members``.

    Groups that nearly all members are in make all of them partners of each other.  So pairs are never stored: members are cut
    into blocks of about ``block``, each task compares two blocks, and only the best of each member leave it.
    """
    checkpoint_root(members.sparkSession)
    kind = members.schema["member"].dataType.simpleString()
    of_member = lambda rows, out: numbered(rows).groupBy("member").agg(F.collect_list("number").alias(out))
    rows = of_member(members.select("member", "group"), "groups")
    none = F.lit(None).cast("array<long>")
    rows = rows.withColumn("apart", none) if apart is None else rows.join(of_member(apart.select("member", "group"), "apart"), "member", "left")
    if excluded is None:
        rows = rows.withColumn("excluded", F.lit(None).cast(f"array<{kind}>"))
    else:
        rows = rows.join(excluded.groupBy("member").agg(F.collect_list("other").alias("excluded")), "member", "left")
    rows = rows.checkpoint()
    blocks = -(-rows.count() // max(block, 1)) or 1
    pairs = in_pairs_of_blocks(rows, blocks).groupBy("low", "high").applyInArrow(
        best_of_blocks(most), f"member {kind}, other {kind}, shared long")
    by_shared = Window.partitionBy("member").orderBy(F.desc("shared"), "other")
    return pairs.withColumn("rank", F.row_number().over(by_shared)).where(F.col("rank") <= most).select("member", "rank", "other", "shared")
