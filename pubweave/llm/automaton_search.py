"""Ranked lexical search that reads the documents instead of an index.

All terms of the items to search for form one Aho-Corasick automaton.  Each term is guarded by a space on both
sides, so it only matches whole terms of a text.  One pass over the documents counts in how many each
term occurs, a second one scores them and keeps the best for each item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubweave.llm.text_bytes import ALPHANUMERIC, LOWER, Texts, slices
from pubweave.runtime import new_output_dir

SPACE = 32
#: Lower-cases A-Z and turns every byte outside of terms into a space.
PLAIN = np.where(ALPHANUMERIC[LOWER], LOWER, SPACE).astype(np.uint8)
NO_ID = np.iinfo(np.int64).min


def plain_texts(column: pa.Array) -> Iterator[tuple[Texts, np.ndarray]]:
    """Slices of an Arrow column as bytes with terms parted by spaces, and the number of terms of each text."""
    ended = pc.binary_join_element_wise(pc.fill_null(column, "").cast(pa.large_string()), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    for texts in slices(ended):
        data = PLAIN[texts.data]
        last = np.flatnonzero((data[1:] == SPACE) & (data[:-1] != SPACE))
        yield Texts(texts.first, data, texts.bounds), np.diff(np.searchsorted(last, texts.bounds))


@dataclass
class Items:
    """Items to search for: ``terms`` in order, and for each the items that hold it with their repeats."""

    names: list
    terms: list[bytes]
    starts: np.ndarray
    item: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Items:
        numbers, pairs = {}, []
        for texts, _ in plain_texts(pa.array([text for _, text in rows], pa.string())):
            for i in range(len(texts)):
                for term in texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes().split():
                    pairs.append((numbers.setdefault(term, len(numbers)), texts.first + i))
        found, repeats = np.unique(np.array(pairs, np.int64).reshape(-1, 2), axis=0, return_counts=True)
        starts = np.searchsorted(found[:, 0], np.arange(len(numbers) + 1))
        return cls([name for name, _ in rows], list(numbers), starts, found[:, 1], repeats)


class TermScanner:
    """Counts the occurrences of given terms in texts."""

    def __init__(self, terms: list[bytes]):
        from ahocorasick import Automaton

        self.automaton, self.size = Automaton(), len(terms)
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)  # one character per byte
        if terms:
            self.automaton.make_automaton()

    def counts(self, texts: Texts, window: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, term number and count of every term that a text holds.

        Long texts are read in windows that begin and end with a space between two terms.
        """
        data = b" " + texts.data.tobytes()
        keys, start = [], 0
        while self.size and start < len(data) - 1:
            stop = data.rfind(b" ", start + 1, start + window)
            stop = data.find(b" ", start + 1) if stop < 0 else stop
            found = np.fromiter(chain.from_iterable(self.automaton.iter(data[start : stop + 1].decode("latin-1"))), np.int64)
            text = np.searchsorted(texts.bounds, found[::2] + start - 1, side="right") - 1
            keys.append(text * self.size + found[1::2])
            start = stop
        unique, counts = np.unique(np.concatenate(keys or [np.zeros(0, np.int64)]), return_counts=True)
        return unique // max(self.size, 1), unique % max(self.size, 1), counts


def corpus_counts(docs: DataFrame, terms: list[bytes]) -> tuple[np.ndarray, int, int]:
    """In how many documents each term occurs; the documents that have terms; all their terms with repeats."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, total = TermScanner(terms), np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for texts, lengths in plain_texts(batch.column(0)):
                total[:-2] += np.bincount(scanner.counts(texts)[1], minlength=len(terms))
                total[-2:] += (lengths > 0).sum(), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["term", "n"])

    totals = np.zeros(len(terms) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        totals[row["term"]] = row["n"]  # at most one row per term of the items
    return totals[:-2], int(totals[-2]), int(totals[-1])


class BestDocuments:
    """The ``most`` best documents of each item among all that were added; of equals those with the smaller id."""

    def __init__(self, items: int, most: int):
        self.most, self.least = most, np.ones(items, np.int64)
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """``scores`` has a row per document and a column per item."""
        row, item = np.nonzero(scores >= self.least)
        self.item = np.concatenate([self.item, item])
        self.score = np.concatenate([self.score, scores[row, item]])
        self.doc = np.concatenate([self.doc, docs[row]])
        if len(self.item) > 4 * self.most * len(self.least):
            self.cut()

    def cut(self) -> None:
        order = np.lexsort((self.doc, -self.score, self.item))
        item = self.item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        order = order[rank < self.most]
        self.item, self.score, self.doc = self.item[order], self.score[order], self.doc[order]
        last = rank[rank < self.most] == self.most - 1
        self.least[self.item[last]] = self.score[last]


def search_block(docs: DataFrame, rows: list[tuple], most: int, item_type: str) -> DataFrame:
    """The best documents that each task finds for each of some items: ``item_id, doc_id, score``."""
    items = Items.of(rows)
    holders, n_docs, n_terms = corpus_counts(docs, items.terms)
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
    per_call = max(1, (1 << 21) // max(1, len(rows)))  # documents scored at once

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, best = TermScanner(items.terms), BestDocuments(len(items.names), most)
        for batch in batches:
            ids = pc.fill_null(batch.column(0), NO_ID).to_numpy()
            for texts, lengths in plain_texts(batch.column(1)):
                text, term, count = scanner.counts(texts)
                norm = 25 + 75 * lengths * n_docs // max(n_terms, 1)
                value = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * norm[text]))
                for first in range(0, len(texts), per_call):
                    a, b = np.searchsorted(text, [first, first + per_call])
                    held = items.starts[term[a:b] + 1] - items.starts[term[a:b]]
                    hit = np.repeat(np.arange(a, b), held)
                    at = np.arange(len(hit)) + np.repeat(items.starts[term[a:b]] - np.cumsum(held) + held, held)
                    scores = np.zeros((min(per_call, len(texts) - first), len(items.names)), np.int64)
                    np.add.at(scores.ravel(), (text[hit] - first) * len(items.names) + items.item[at], value[hit] * items.repeats[at])
                    best.add(scores, ids[texts.first + first : texts.first + first + len(scores)])
        best.cut()
        doc = pa.array(best.doc, mask=best.doc == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(best.item), doc, pa.array(best.score)], names=["item", "doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(score, "item long, doc_id long, score long")
    names = docs.sparkSession.createDataFrame(list(enumerate(items.names)), f"number long, item_id {item_type}")
    return found.join(names, F.col("item") == F.col("number")).select("item", "item_id", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, most: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """Rank the documents (``doc_id, text``) for each item (``item_id, text``) and return the ``most`` best.

    Returns ``item_id, rank, doc_id, score``, rank 1 having the highest score, equal scores by ascending id.  The score is
    a BM25 formula in whole numbers over the item's terms, repeats included.  Only scores above 0 count.

    Items are searched in blocks of about ``block_bytes`` of text, which bounds what is sent to the tasks.  Each block
    reads the documents twice.  Null and empty texts have no terms: such documents are never found, such items find
    nothing.  Documents without an id take part and sort first among equals.  Repeated documents are ranked one by
    one, as are repeated items.  Other columns are not used, so their names do not matter.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    item_type = items.schema["item_id"].dataType.simpleString()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block_bytes)
    numbered = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    path = new_output_dir(spark, "found")
    for block in range(blocks):
        rows = [tuple(r) for r in numbered.where(F.col("block") == block).select("item_id", "text").collect()]
        search_block(docs, rows, most, item_type).withColumn("block", F.lit(block)).write.mode("append").parquet(path)
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc("doc_id"))
    ranked = spark.read.parquet(path).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
