"""Toxic passages by maximum-scoring segments.

Words get the log-odds of standing in toxic rather than clean labelled documents, smoothed by a
Dirichlet prior.  Every other word costs a little, so a passage scores high only where telling words
stand close together.  A linear scan finds all maximal passages of a text.  The best score that chance
gives a clean text of its length follows an extreme-value law, which makes scores of short and long
texts comparable; a logistic curve turns them into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.llm.text_bytes import ALPHANUMERIC, slices, word_hashes

EULER = 0.5772156649


@dataclass
class ToxicityModel:
    """Weights of telling words (sorted hashes), cost of other words, and calibration."""

    words: np.ndarray
    weights: np.ndarray
    cost: float
    scale: float = 1.0
    log_k: float = 0.0
    offset: float = 0.0
    slope: float = 0.0

    def significance(self, score: float, n_words: int) -> float:
        """Minus the natural logarithm of the expected number of such passages in a clean text of this length."""
        return self.scale * score - self.log_k - math.log(max(n_words, 1))

    def probability(self, significance: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.offset + self.slope * bounded(significance)))))


def bounded(significance: float) -> float:
    return max(-10.0, min(20.0, significance))


def passages(places: list[int], weights: list[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score), in linear time.

    ``places`` are the word numbers with a weight; each word between them costs ``cost``.  Each segment kept remembers the
    last one before it that began at a lower total, so a search never visits a segment twice.
    """
    kept: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, the one remembered
    total, previous = 0.0, -1
    for place, weight in zip(places, weights):
        total -= cost * (place - previous - 1)
        previous = place
        before, total = total, total + weight
        if weight <= 0:
            continue
        first, left, j = place, before, len(kept) - 1
        while True:
            while j >= 0 and kept[j][2] >= left:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= total:
                kept.append((first, place, left, total, j))
                break
            first, _, left, _, lower = kept[j]
            del kept[j:]
            j = lower
    return [(first, last, right - left) for first, last, left, right, _ in kept]


def count_words(labelled: DataFrame, text: str) -> DataFrame:
    """Per word hash, the number of toxic and of clean documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for texts in slices(batch.column(0)):
                words = word_hashes(texts, ALPHANUMERIC)
                order = np.lexsort((words.text, words.hashes))
                hashes, owner = words.hashes[order], words.text[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                hashes, is_toxic = hashes[new], toxic[texts.first + owner[new]]
                distinct, where = np.unique(hashes, return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(distinct.view(np.int64)), pa.array(np.bincount(where, is_toxic, len(distinct)).astype(np.int64)),
                    pa.array(np.bincount(where, ~is_toxic, len(distinct)).astype(np.int64)),
                ], names=["word", "toxic", "clean"])

    partial = labelled.select(text, "toxic").mapInArrow(count, "word long, toxic long, clean long")
    return partial.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def weigh_words(
    counts: DataFrame, n_toxic_docs: int, prior: float, min_z: float, min_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """The most telling words: counts at least ``min_z`` standard deviations from chance.

    Telling words for toxicity must also occur in a share of ``min_share`` of the toxic documents, or a passage
    that a few documents share would bring its rare words in.
    """
    totals = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    n_toxic, n_clean = float(totals["toxic"] or 0), float(totals["clean"] or 0)
    both = F.col("toxic") + F.col("clean")
    toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(toxic / (n_toxic + prior)) - F.log(clean / (n_clean + prior))
    share = n_toxic / max(n_toxic + n_clean, 1.0)
    z = (F.col("toxic") - both * share) / F.sqrt(both * (share * (1 - share) + 1e-12))
    scored = counts.where(both >= 5).select("word", "toxic", odds.alias("odds"), z.alias("z"))
    rows = scored.where(F.abs("z") >= min_z).where((F.col("z") < 0) | (F.col("toxic") >= min_share * n_toxic_docs)).collect()
    rows.sort(key=lambda r: r["word"] & 0xFFFFFFFFFFFFFFFF)
    return (np.array([r["word"] for r in rows], np.int64).view(np.uint64), np.array([r["odds"] for r in rows], float))


def best_passages(docs: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    """Each row of ``docs`` without its text, with ``n_words, best`` and all significant ``passages``.

    A passage is significant when a clean text of the length would hold less than 0.01 such passages.
    """
    others = [c for c in docs.columns if c not in (text, "n_words", "best", "passages")]
    schema = docs.select(*others).schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    found = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                words = word_hashes(texts, ALPHANUMERIC)
                if len(model.words):
                    at = np.minimum(np.searchsorted(model.words, words.hashes), len(model.words) - 1)
                    hits = np.flatnonzero(model.words[at] == words.hashes)
                else:
                    at = hits = np.zeros(0, np.int64)
                cuts = np.searchsorted(hits, words.bounds)
                best, lists = np.zeros(len(texts)), []
                for i in range(len(texts)):
                    own = hits[cuts[i] : cuts[i + 1]]
                    parts = passages((own - words.bounds[i]).tolist(), model.weights[at[own]].tolist(), model.cost) if len(own) else []
                    n = int(words.bounds[i + 1] - words.bounds[i])
                    best[i] = max((p[2] for p in parts), default=0.0)
                    lists.append([
                        {"first_word": a, "last_word": b, "score": s} for a, b, s in parts if model.significance(s, n) > math.log(100)
                    ])
                rows = [batch.column(k + 1).slice(texts.first, len(texts)) for k in range(len(others))]
                yield pa.RecordBatch.from_arrays(
                    [*rows, pa.array(np.diff(words.bounds)), pa.array(best), pa.array(lists, found)],
                    names=[*others, "n_words", "best", "passages"],
                )

    return docs.select(text, *others).mapInArrow(
        scan, fields + ", n_words long, best double, passages array<struct<first_word: long, last_word: long, score: double>>"
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", max_labelled: int = 20_000, prior: float = 0.5,
    min_z: float = 5.0, min_share: float = 0.01, cost: float = 0.05,
) -> ToxicityModel:
    """Fit the model on at most ``max_labelled`` labelled documents, chosen by hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out).  The sample's ids and labels are
    small enough for every task, so only texts of the sample are shuffled.  The bound on the sample also bounds the words
    of the model.  Without labels of both kinds every document scores 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [tuple(r) for r in known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).collect()]
    empty = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), cost, offset=-30.0)
    if len({toxic for _, toxic in chosen}) < 2:
        return empty
    sample = docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int")
    labelled = docs.select("doc_id", text).join(F.broadcast(sample), "doc_id").select(text, "toxic")
    different = labelled.groupBy(F.xxhash64(text)).agg(F.first(text).alias(text), F.max("toxic").alias("toxic"))
    counts = count_words(different, text)
    n_toxic = sum(toxic for _, toxic in chosen)
    model = ToxicityModel(*weigh_words(counts, n_toxic, prior, min_z, min_share), cost)
    rows = best_passages(labelled, model, text).select("toxic", "n_words", "best").collect()  # numbers of the sample
    if not rows:
        return empty
    toxic, size, best = (np.array([r[i] for r in rows], float) for i in range(3))
    clean = (toxic == 0) & (size > 0)
    spread = np.std(best[clean]) if clean.any() else 0.0
    model.scale = math.pi / math.sqrt(6) / max(spread, 0.25)  # the extreme-value law's standard deviation
    model.log_k = float(np.mean(model.scale * best[clean] - np.log(size[clean]))) - EULER if clean.any() else 0.0
    x = np.array([bounded(model.significance(s, n)) for s, n in zip(best, size)])
    model.offset, model.slope = fit_logistic(x, toxic)
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve, by Newton's method with a weak pull towards 0."""
    design, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + 1e-2 * np.eye(2), design.T @ (y - p) - 1e-2 * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Each row of ``docs`` without its text, with ``score`` (0 to 1) and its significant ``passages``.

    Scores depend on the text alone.  Null and empty texts get the score of a text without telling words.  Repeated rows
    stay, and an empty table gives no rows.  Input columns that carry a name of the result are replaced, also ``n_words`` and ``best``.
    """
    scored = best_passages(docs, model, text)
    size = F.greatest(F.col("n_words"), F.lit(1))
    level = F.lit(model.scale) * F.col("best") - model.log_k - F.log(size)
    logit = model.offset + model.slope * F.greatest(F.lit(-10.0), F.least(F.lit(20.0), level))
    return scored.withColumn("score", 1 / (1 + F.exp(-logit)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    carried = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))
    return score_toxicity(carried, model).where(F.col("score") < threshold).select("row.*")
