"""Spelling variants of the words of a corpus, found with a bit-sliced position index.

The vocabulary is cut into blocks of words that may be near each other.  For every position and letter a
block keeps one bit per word: whether the word has that letter there.  A word is then compared with all words
of its block at once.  While its letters are read, four sets of words are carried on as bits: those
equal so far, and those with one letter replaced, added or left out so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.runtime import checkpoint_root, new_output_dir

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n``: runs of letters with A-Z in lower case, and how often each occurs in all texts."""
    run = F.lit(f"[{LETTERS}]{{{least_letters},}}")
    runs = docs.select(F.explode(F.regexp_extract_all(text, run, F.lit(0))).alias("run"))
    return (
        runs.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_count)
    )


def halves(word: Column) -> Column:
    """Keys of which two words that differ by one letter share at least one.

    Let ``short`` be the length of the shorter word.  The differing letter lies either behind the first half of that
    length or before the second, so one of the halves is equal.  A word can be the shorter or the longer one.
    """

    def keys(short: Column) -> list[Column]:
        half = F.floor(short / 2).cast("int")
        return [
            F.struct(short.alias("short"), F.lit(True).alias("front"), F.substring(word, F.lit(1), half).alias("half")),
            F.struct(short.alias("short"), F.lit(False).alias("front"), F.right(word, short - half).alias("half")),
        ]

    return F.array(*keys(F.length(word)), *keys(F.length(word) - 1))


class PositionIndex:
    """Bits of a block of words: ``bits[p + 1, c]`` marks the words that have letter ``c`` at position ``p``."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words])
        longest = int(self.lengths.max())
        points = np.array(words, dtype=f"<U{longest}").view(np.uint32).reshape(len(words), longest)
        letters, codes = np.unique(points, return_inverse=True)
        self.codes = codes.reshape(points.shape)
        width = -(-len(words) // 64) * 64
        self.bits = np.zeros((longest + 3, len(letters), width // 64), np.uint64)
        for at in range(longest):
            has = np.zeros((len(letters), width), bool)
            has[self.codes[:, at], np.arange(len(words))] = self.lengths > at
            self.bits[at + 1] = np.packbits(has, axis=1, bitorder="little").view(np.uint64)

    def of_length(self, length: int) -> np.ndarray:
        has = np.zeros(self.bits.shape[2] * 64, bool)
        has[: len(self.lengths)] = self.lengths == length
        return np.packbits(has, bitorder="little").view(np.uint64)

    def one_letter_apart(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) that differ by one letter; all ``queries`` are numbers of words of one length."""
        length = int(self.lengths[queries[0]])
        equal = np.full((len(queries), self.bits.shape[2]), ~np.uint64(0))
        replaced, longer, shorter = (np.zeros_like(equal) for _ in range(3))
        for at in range(length):
            letter = self.codes[queries, at]
            before, here, after = self.bits[at, letter], self.bits[at + 1, letter], self.bits[at + 2, letter]
            replaced = (replaced & here) | (equal & ~here)
            longer = (longer | equal) & after
            shorter = (shorter & before) | equal
            equal = equal & here
        found = replaced & self.of_length(length)
        found |= (longer | equal) & self.of_length(length + 1)
        found |= shorter & self.of_length(length - 1)
        query, slot = np.nonzero(found)
        bit = np.unpackbits(found[query, slot].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit, offset = np.nonzero(bit)
        return queries[query[hit]], slot[hit] * 64 + offset


def near_words(vocabulary: DataFrame, block: int = 1024) -> DataFrame:
    """``word, near, near_n``: all pairs of words that differ by one added, missing or replaced letter.

    A block takes whole groups of words with an equal half, about ``block`` words in all.  Each pair is returned by one
    group only, once in each direction.
    """

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        group, short, front, words, counts = (list(x) for x in zip(*rows)) if rows else [[]] * 5
        one = two = np.zeros(0, np.int64)
        if len(words) > 1:
            index = PositionIndex(words)
            pairs = []
            for length in np.unique(index.lengths):
                queries = np.flatnonzero(index.lengths == length)
                pairs += [index.one_letter_apart(queries[a : a + 512]) for a in range(0, len(queries), 512)]
            one, two = (np.concatenate(x) for x in zip(*pairs))
            group, short, front = np.array(group), np.array(short), np.array(front)
            ours = (group[one] == group[two]) & (short[one] == np.minimum(index.lengths[one], index.lengths[two]))
            one, two = one[ours], two[ours]
            # A pair with both halves equal belongs to the group of the first half.
            both = [not front[a] and words[a][: short[a] // 2] == words[b][: short[a] // 2] for a, b in zip(one, two)]
            one, two = one[~np.array(both, bool)], two[~np.array(both, bool)]
        texts, numbers = pa.array(words, pa.string()), pa.array(counts, pa.int64())
        return pa.RecordBatch.from_arrays([texts.take(pa.array(one)), texts.take(pa.array(two)), numbers.take(pa.array(two))],
                                          names=["word", "near", "near_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, last, group = [], None, 0
        for batch in batches:
            for short, front, half, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                if (short, front, half) != last:
                    last, group = (short, front, half), group + 1
                    if len(rows) >= block:
                        yield compare(rows)
                        rows = []
                rows.append((group, short, front, word, n))
        yield compare(rows)

    parts = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = vocabulary.select(F.explode(halves(F.col("word"))).alias("key"), "word", "n").select("key.*", "word", "n")
    return keyed.repartition(parts, "short", "front", "half").sortWithinPartitions("short", "front", "half").mapInArrow(
        run, "word string, near string, near_n long"
    )


def follow_forms(words: DataFrame, ratio: int) -> DataFrame:
    """Add ``root``: the last word reached from each word by its ``form``; the word itself if it has none.

    Counts grow by ``ratio`` with every step, which bounds the steps; each round here doubles their number.
    """
    top = words.agg(F.max("n")).first()[0] or 0
    steps = words.select("word", F.coalesce("form", "word").alias("root"))
    reach = 1
    while ratio**reach <= top:
        onward = steps.where("root != word").select(F.col("word").alias("via"), F.col("root").alias("end"))
        steps = steps.join(onward, F.col("root") == F.col("via"), "left").select("word", F.coalesce("end", "root").alias("root")).checkpoint()
        reach *= 2
    return words.join(steps, "word")


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words of all texts by the common form that each is a rare variant of.

    Returns ``word, form, root, n, n_near, form_n``, one row per word with at least ``least_letters`` letters and
    ``least_count`` occurrences.  ``n_near`` counts the words one letter away.  The most frequent of them (of equals the
    first in code-point order) is the ``form`` if it is at least ``ratio`` times as frequent as the word.  ``root`` is the
    last form reached from form to form.

    Null and empty texts have no words, and an empty table gives no rows.  A repeated row counts again.  Long texts
    are read whole.  Other columns of ``docs`` are not used, so their names do not matter.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    words_dir, forms_dir = new_output_dir(spark, "words"), new_output_dir(spark, "forms")
    count_words(docs, text, least_letters, least_count).write.parquet(words_dir)
    vocabulary = spark.read.parquet(words_dir)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"), F.col("near_n")))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = F.col("best.near_n") >= ratio * F.col("n")
    vocabulary.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near_n")).alias("form_n"),
    ).write.parquet(forms_dir)
    return follow_forms(spark.read.parquet(forms_dir), ratio).select("word", "form", "root", "n", "n_near", "form_n")
