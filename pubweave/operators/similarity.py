"""Top-1 name matching by a longest-common-subsequence ratio.

score(a, b) = round(100 * 2 * LCS(p(a), p(b)) / (|p(a)| + |p(b)|)), where p lower-
cases, turns every character that is not a letter, digit or underscore into a
space and trims.  Names that are equal after p are matched by an equi-join.  For the
others, probes are hashed into blocks and candidates into chunks, and each (block, chunk) group is
handled in one Arrow task.  A common subsequence is never longer than the characters that both names have, counted
with repeats.  That bound takes a few bit operations for all candidates of a chunk at once, and only those whose bound
reaches the score of the most promising ones are scored, also together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubweave.functions.names import match_key
from pubweave.runtime import checkpoint_root

#: Longest names that are scored together, one bit for each character.
WORD_BITS = 64


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence (bit-parallel, one pass over ``b``)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio(a: str, b: str) -> int:
    total = len(a) + len(b)
    if total == 0:
        return 0
    return round(100 * 2 * lcs_length(a, b) / total)


def letter_bits(keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of each key as 128 bits, and how many characters have none.

    A character that comes up n times sets the first n of the 4 bits of its kind.  Characters may share a kind, so two keys have
    at least as many bits in common as characters, but for those beyond 4 of a kind.
    """
    counts = np.zeros((len(keys), 32), np.int64)
    for i, key in enumerate(keys):
        for ch in key:
            counts[i, ord(ch) % 32] += 1
    first = ((1 << np.minimum(counts, 4)) - 1).astype(np.uint64).reshape(len(keys), 2, 16)
    return np.bitwise_or.reduce(first << np.arange(0, 64, 4, dtype=np.uint64), axis=2), np.maximum(counts - 4, 0).sum(axis=1)


class Scorer:
    """Scores a name against many candidates at once."""

    def __init__(self, keys: list[str]):
        self.keys, self.lengths = keys, np.array([len(k) for k in keys])
        self.kinds = {ch: i for i, ch in enumerate(sorted({ch for k in keys if len(k) <= WORD_BITS for ch in k}), 1)}
        self.codes = np.zeros((len(keys), WORD_BITS), np.int32)
        for i, key in enumerate(keys):
            if len(key) <= WORD_BITS:
                self.codes[i, :len(key)] = [self.kinds[ch] for ch in key]
        self.bits, _ = letter_bits(keys)
        self.low, self.high = np.ascontiguousarray(self.bits.T)

    def scores(self, key: str, chosen: np.ndarray) -> np.ndarray:
        """:func:`ratio` of ``key`` and each chosen candidate."""
        lengths = self.lengths[chosen]
        if not key or len(key) > WORD_BITS or lengths.max() > WORD_BITS:
            return np.array([ratio(key, self.keys[i]) for i in chosen])
        masks = [0] * (len(self.kinds) + 1)
        for i, ch in enumerate(key):
            masks[self.kinds.get(ch, 0)] |= 1 << i
        masks[0] = 0
        met = np.array(masks, np.uint64)[self.codes[chosen, :lengths.max()].T]
        full = np.uint64((1 << len(key)) - 1)
        v = np.full(len(chosen), full)
        for own in met:
            u = v & own
            v = (v + u) | (v - u)
        common = len(key) - np.bitwise_count(v & full).astype(np.int64)
        return np.rint(100 * 2 * common / (lengths + len(key))).astype(np.int64)

    def best(self, key: str, bits: np.ndarray, beyond: int) -> tuple[int, int]:
        """The highest score and the first candidate that has it."""
        shared = np.bitwise_count(self.low & bits[0]) + np.bitwise_count(self.high & bits[1]) + float(beyond)
        bound = np.rint(100 * 2 * shared / np.maximum(self.lengths + len(key), 1))
        promising = np.flatnonzero(bound >= bound.max() - 2)[:100]
        chosen = np.flatnonzero(bound >= self.scores(key, promising).max())
        scores = self.scores(key, chosen)
        return int(scores.max()), int(chosen[scores.argmax()])


_BEST = T.StructType([
    T.StructField("probe", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("cand_rank", T.LongType()),
    T.StructField("candidate", T.StringType()),
])


def _best_in_group(probes: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
    if probes.empty or cands.empty:
        return pd.DataFrame(columns=[f.name for f in _BEST.fields])
    cands = cands.sort_values("cand_rank")
    c_rank, c_name = list(cands["cand_rank"]), list(cands["candidate"])
    scorer = Scorer(list(cands["cand_key"]))
    rows = []
    for probe, pkey, bits, beyond in zip(probes["probe"], probes["probe_key"], *letter_bits(list(probes["probe_key"]))):
        best, best_i = scorer.best(pkey, bits, beyond)
        rows.append((probe, best, c_rank[best_i], c_name[best_i]))
    return pd.DataFrame(rows, columns=[f.name for f in _BEST.fields])


def best_matches(probes: DataFrame, probe: str, candidates: DataFrame, candidate: str, rank: str,
                 probe_block: int = 2000, cand_chunk: int = 20_000) -> DataFrame:
    """(probe, candidate, score): the highest-scoring candidate per distinct probe,
    ties to the lowest ``rank``.

    ``probes`` and ``candidates`` are distinct values; ``rank`` orders candidates.
    """
    p = probes.select(F.col(probe).alias("probe")).distinct().withColumn("probe_key", match_key("probe"))
    c = candidates.select(F.col(candidate).alias("candidate"), F.col(rank).cast("long").alias("cand_rank")) \
        .withColumn("cand_key", match_key("candidate"))
    # Below 100 characters only an equal name can reach the full score; longer ones may round up to it.
    checkpoint_root(probes.sparkSession)
    equal = c.groupBy(F.col("cand_key").alias("probe_key")).agg(F.min(F.struct("cand_rank", "candidate")).alias("same"))
    p = p.join(equal.where(F.length("probe_key").between(1, 98)), "probe_key", "left").checkpoint()
    found = p.where("same is not null").select("probe", F.col("same.candidate").alias("candidate"), F.lit(100).alias("score"))
    p = p.where("same is null").drop("same")
    n_probes = p.count()
    n_cands = c.count()
    p_blocks = max(1, -(-n_probes // probe_block))
    c_chunks = max(1, -(-n_cands // cand_chunk))
    p = p.withColumn("__pb", F.pmod(F.xxhash64("probe"), F.lit(p_blocks)).cast("int"))
    c = c.withColumn("__cc", F.pmod(F.xxhash64("candidate"), F.lit(c_chunks)).cast("int"))
    chunk_ids = F.sequence(F.lit(0), F.lit(c_chunks - 1)).cast("array<int>")
    block_ids = F.sequence(F.lit(0), F.lit(p_blocks - 1)).cast("array<int>")
    p_rep = p.withColumn("__cc", F.explode(chunk_ids))
    c_rep = c.withColumn("__pb", F.explode(block_ids))
    per_chunk = p_rep.groupBy("__pb", "__cc").cogroup(c_rep.groupBy("__pb", "__cc")).applyInPandas(
        _best_in_group, _BEST)
    best = per_chunk.groupBy("probe").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), "cand_rank", "candidate", "score")).alias("__b"))
    return found.unionByName(best.select(
        "probe", F.col("__b.candidate").alias("candidate"), F.col("__b.score").cast("int").alias("score")))
