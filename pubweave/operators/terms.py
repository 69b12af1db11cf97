"""Finding the terms of a vocabulary inside texts with one automaton.

A text is read once, whatever the number of terms.  The vocabulary is sent to every task, which builds the automaton
once; :func:`small_vocabulary` checks its size first.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most terms, and bytes of terms and values, that are sent to every task.
MOST_TERMS, MOST_BYTES = 200_000, 16 << 20
BETWEEN = "\x00"


def small_vocabulary(vocab: DataFrame, value: str) -> list[tuple[str, str | None]] | None:
    """``(lower-cased term, value)`` in the order of ``term_ord``, or None if that is too much to send to every task."""
    vocab = vocab.where("term is not null").select(F.lower("term").alias("needle"), F.col(value).alias("value"), "term_ord")
    size = vocab.agg(
        F.count(F.lit(1)).alias("terms"),
        F.sum(F.octet_length("needle") + F.coalesce(F.octet_length("value"), F.lit(0))).alias("bytes"),
        F.bool_or(F.contains("needle", F.lit(BETWEEN))).alias("odd"),
    ).first()
    if size.terms > MOST_TERMS or (size.bytes or 0) > MOST_BYTES or size.odd:
        return None
    return [(r.needle, r.value) for r in vocab.orderBy("term_ord").collect()]


class TermFinder:
    """Which of some strings occur in a text, and which contain it, by their numbers."""

    def __init__(self, needles: Sequence[str]):
        places = defaultdict(list)
        for i, needle in enumerate(needles):
            places[needle].append(i)
        self.everywhere = places.pop("", [])
        self.automaton = ahocorasick.Automaton()
        for needle, own in places.items():
            self.automaton.add_word(needle, own)
        self.automaton.make_automaton()
        self.joined = BETWEEN.join(needles)
        self.starts = list(accumulate((len(n) + 1 for n in needles), initial=0))[:-1]

    def inside(self, text: str) -> set[int]:
        found = set(self.everywhere)
        if len(self.automaton):
            for _, own in self.automaton.iter(text):
                found.update(own)
        return found

    def first_around(self, text: str) -> int | None:
        """The first string that contains ``text``."""
        at = -1 if BETWEEN in text or not self.starts else self.joined.find(text)
        return None if at < 0 else bisect_right(self.starts, at) - 1


def _with_column(df: DataFrame, text: Column, out: str, kind: T.DataType, arrow_kind: pa.DataType, needles: Sequence[str], value) -> DataFrame:
    """Add ``out``, what ``value(finder, text)`` returns."""

    def run(batches):
        finder = TermFinder(needles)
        for batch in batches:
            *columns, texts = batch.columns
            found = pa.array([value(finder, t) for t in texts.to_pylist()], arrow_kind)
            yield pa.RecordBatch.from_arrays([*columns, found], names=[*batch.schema.names[:-1], out])

    return df.withColumn("__text", text).mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(out, kind)]))


def with_terms_inside(df: DataFrame, text: Column, vocabulary: list[tuple[str, str | None]], out: str) -> DataFrame:
    """Add ``out``, the values of all terms that occur in ``text``, in vocabulary order; empty for a null text."""
    needles, values = [n for n, _ in vocabulary], [v for _, v in vocabulary]
    return _with_column(df, text, out, T.ArrayType(T.StringType()), pa.list_(pa.string()), needles,
                        lambda finder, t: [] if t is None else [values[i] for i in sorted(finder.inside(t))])


def with_first_two_way(df: DataFrame, text: Column, vocabulary: list[tuple[str, str | None]], out: str) -> DataFrame:
    """Add ``out``, the value of the first term that occurs in ``text`` or contains it; null if none does."""
    needles, values = [n for n, _ in vocabulary], [v for _, v in vocabulary]

    def first(finder: TermFinder, t: str | None) -> str | None:
        if t is None:
            return None
        around, found = finder.first_around(t), finder.inside(t)
        if around is not None:
            found.add(around)
        return values[min(found)] if found else None

    return _with_column(df, text, out, T.StringType(), pa.string(), needles, first)
