"""Removing long passages that occur more than once in a corpus, byte for byte.

Every start of a passage of ``length`` bytes belongs to one bucket, named by the gram with the smallest hash inside the
passage.  Equal passages have the same such gram, so they meet in one bucket.  Neighbouring passages mostly share it and travel
together as one piece of text.  Only pieces whose gram occurs again are sent.  Each bucket is then handled alone: the suffixes in it are put in order, long ties by the
ranks of a difference cover (:mod:`pubweave.llm.suffix_order`).  The number of buckets grows with the corpus, their size doesn't.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.llm.shared_hashes import PACKED, match_hashes, pack_hashes
from pubweave.llm.suffix_order import repeated_starts
from pubweave.llm.text_bytes import StretchHasher, Texts, slices
from pubweave.runtime import new_output_dir

GRAM = 40
#: Passages handled at once, and bytes of all texts for each bucket of pieces and for each range of grams.
BLOCK, BUCKET_BYTES, RANGE_BYTES = 1 << 18, 4 << 20, 64 << 20


def text_key(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    count = len(values) - width + 1
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def pieces(texts: Texts, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Neighbouring passages around one gram: first and last start, hash of the gram, and hash of all their bytes."""
    for begin in range(0, len(texts.data) - length + 1, BLOCK):
        data = texts.data[begin : begin + BLOCK + length - 1]
        starts = np.arange(len(data) - length + 1)
        ends = texts.bounds[np.searchsorted(texts.bounds, starts[[0, -1]] + begin, side="right")]
        inside = np.ones(len(starts), bool)
        for end in texts.bounds[np.searchsorted(texts.bounds, ends[0]) : np.searchsorted(texts.bounds, ends[1]) + 1] - begin:
            inside[max(end - length + 1, 0) : max(end, 0)] = False  # these passages would cross into the next text
        hasher = StretchHasher(data)
        places = np.arange(len(data) - GRAM + 1)
        grams = hasher(places, places + GRAM)
        # The upper half of the hash decides, then the place: the first of equal grams.
        chosen = smallest_in_windows((grams >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64), length - GRAM + 1)
        change = np.append(True, (chosen[1:] != chosen[:-1]) | ~inside[:-1])
        first = np.flatnonzero(inside & change)
        last = np.flatnonzero(inside & np.append(change[1:] | ~inside[1:], True))
        gram = grams[(chosen[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
        yield first + begin, last + begin, gram.view(np.int64), hasher(first, last + length).view(np.int64)


def all_pieces(texts: Texts, length: int) -> list[np.ndarray]:
    found = list(pieces(texts, length))
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4


def pack_grams(docs: DataFrame, text: str, length: int, parts: int) -> DataFrame:
    """The grams of all texts, packed for :func:`match_hashes`; one found twice in a text has a second, made-up holder."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            for texts in slices(batch.column(1)):
                first, _, gram, _ = all_pieces(texts, length)
                owner = np.searchsorted(texts.bounds, first, side="right") - 1
                order = np.lexsort((gram, owner))
                gram, owner = gram[order].view(np.uint64), owner[order]
                again = np.flatnonzero((gram[1:] == gram[:-1]) & (owner[1:] == owner[:-1]))
                own, sizes = keys[texts.first : texts.first + len(texts)], np.diff(texts.bounds)
                yield pack_hashes(np.append(gram, gram[again]), np.append(owner, owner[again] + len(texts)),
                                  np.append(own, ~own), np.append(sizes, sizes), parts)

    return docs.select(text_key(text), text).mapInArrow(pack, PACKED)


def shared_pieces(column: pa.Array, shared: pa.Array, length: int) -> Iterator[tuple[Texts, list[np.ndarray]]]:
    """Slices of texts with the pieces whose gram, known by the low half of its hash, is among the ``shared`` ones."""
    for texts in slices(column):
        found = all_pieces(texts, length)
        known = shared.slice(texts.first, len(texts)).flatten().to_numpy()
        keep = np.isin(found[2].astype(np.uint32).view(np.int32), known)
        yield texts, [c[keep] for c in found]


def send_pieces(likely: DataFrame, length: int, buckets: int) -> DataFrame:
    """``bucket, gram, piece, times, bytes``: a task sends the bytes of a piece once, and then only that it came again."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            for texts, (first, last, gram, name) in shared_pieces(*batch.columns, length):
                name, index, times = np.unique(name, return_index=True, return_counts=True)
                first, last, gram = first[index], last[index] + length, gram[index]
                new = [n not in sent for n in name.tolist()]
                if len(sent) > 1 << 20:  # only costs sending some bytes again
                    sent.clear()
                sent.update(name.tolist())
                data = texts.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array((gram.view(np.uint64) % np.uint64(buckets)).astype(np.int64)), pa.array(gram), pa.array(name), pa.array(times),
                     pa.array([data[a:b] if n else None for a, b, n in zip(first.tolist(), last.tolist(), new)], pa.binary())],
                    names=["bucket", "gram", "piece", "times", "bytes"],
                )

    return likely.select("text", "shared").mapInArrow(send, "bucket long, gram long, piece long, times long, bytes binary")


def order_bucket(length: int):
    """For a bucket, each piece with repeated passages and the runs of their starts, counted from the piece's first."""

    def order(table: pa.Table) -> pa.Table:
        name, gram = table.column("piece").to_numpy(), table.column("gram").to_numpy()
        held = table.column("bytes").is_valid().to_numpy()
        by_name = np.lexsort((~held, name))  # the row with the bytes comes first
        first = np.flatnonzero(np.append(True, name[by_name][1:] != name[by_name][:-1]))
        often = np.add.reduceat(table.column("times").to_numpy()[by_name], first) > 1
        rows = by_name[first]
        _, kind, together = np.unique(gram[rows], return_inverse=True, return_counts=True)
        alone = together[kind] == 1
        rows, often, alone = (x[often | ~alone] for x in (rows, often, alone))
        texts = table.column("bytes").take(pa.array(rows)).to_pylist()
        counts = np.array([len(t) - length + 1 for t in texts], np.int64)
        bounds = np.append(0, np.cumsum(counts))
        repeated = np.repeat(often, counts)
        mixed = np.flatnonzero(~alone)
        if len(mixed):
            data = np.frombuffer(b"".join(texts[i] for i in mixed), np.uint8)
            sizes = counts[mixed]
            shift = np.append(0, np.cumsum(sizes + length - 1))[:-1] - np.append(0, np.cumsum(sizes))[:-1]
            starts = np.arange(sizes.sum()) + np.repeat(shift, sizes)
            repeated[np.repeat(~alone, counts)] |= repeated_starts(data, starts, length)
        change = np.append(repeated, False).astype(np.int8)
        edge = np.append(True, change[1:] != change[:-1])
        edge[bounds] = True
        cuts = np.flatnonzero(edge)
        begin, end = cuts[:-1][repeated[cuts[:-1]]], cuts[1:][repeated[cuts[:-1]]]
        owner = np.searchsorted(bounds, begin, side="right") - 1
        return pa.table({"piece": pa.array(name[rows[owner]]), "begin": pa.array(begin - bounds[owner]), "end": pa.array(end - bounds[owner])})

    return order


def piece_owners(likely: DataFrame, length: int) -> DataFrame:
    """``key, piece``: which texts hold which pieces."""

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for texts, (first, _, _, name) in shared_pieces(*batch.columns[1:], length):
                key = keys[texts.first + np.searchsorted(texts.bounds, first, side="right") - 1]
                order = np.lexsort((name, key))
                key, name = key[order], name[order]
                new = np.append(True, (key[1:] != key[:-1]) | (name[1:] != name[:-1]))[: len(key)]
                yield pa.RecordBatch.from_arrays([pa.array(key[new]), pa.array(name[new])], names=["key", "piece"])

    return likely.select("key", "text", "shared").mapInArrow(owners, "key long, piece long")


def remove(data: np.ndarray, change: np.ndarray) -> tuple[int, int, str]:
    """Bytes removed, removed runs, and the digest of what is left; sums of ``change`` tell how many passages cover a byte."""
    gone = np.cumsum(change[:-1]) > 0
    runs = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), runs, hashlib.sha256(data[~gone]).hexdigest()


def finish(length: int):
    """For texts with runs of repeated starts in their pieces, what is removed and the digest of the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                rows = []
                for i, (a, b) in enumerate(zip(texts.bounds[:-1], texts.bounds[1:])):
                    data = texts.data[a:b]
                    piece, begin, end = (batch.column(2)[texts.first + i].values.field(k).to_numpy() for k in range(3))
                    order = np.argsort(piece, kind="stable")
                    piece, begin, end = piece[order], begin[order], end[order]
                    change = np.zeros(len(data) + 1, np.int32)
                    for first, _, _, name in pieces(Texts(0, data, np.array([0, len(data)])), length):
                        low = np.searchsorted(piece, name)
                        count = np.searchsorted(piece, name, side="right") - low
                        at = np.repeat(low - np.append(0, np.cumsum(count))[:-1], count) + np.arange(count.sum())
                        np.add.at(change, np.repeat(first, count) + begin[at], 1)
                        np.add.at(change, np.repeat(first, count) + end[at] + length - 1, -1)
                    rows.append(remove(data, change))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), *columns],
                                                 names=["key", "removed", "spans", "digest"])

    return run


def remove_repeated(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs``.

    A byte is removed when a passage of ``length`` bytes (more than ``GRAM``) that covers it also starts anywhere else, in
    another row or the same.  Passages are judged on the texts as given and never cross rows.  A null text is
    empty, repeated rows are copies of each other, and an empty table gives no rows.  Other columns are not read.
    Suffixes are compared byte by byte; texts and pieces that recur whole are recognised by 64-bit hashes.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    whole = F.coalesce(F.col(text), F.lit(""))
    own = docs.select("doc_id", text_key(text).alias("key"), whole.alias("text"))
    copies = own.groupBy("key").agg(F.min("doc_id").alias("one"), F.count(F.lit(1)).alias("copies"))

    parts = size // RANGE_BYTES + 1
    low_half = F.transform("grams.gram", lambda g: F.shiftright(F.shiftleft(g, 32), 32).cast("int"))
    shared = match_hashes(pack_grams(docs, text, length, parts), parts).select(F.col("text_key").alias("key"), low_half.alias("shared"))
    likely_dir = new_output_dir(spark, "likely-repeats")
    own.join(shared.join(copies, "key"), "key").where(F.col("doc_id").eqNullSafe(F.col("one"))).select(
        "key", "text", "shared", "copies").write.parquet(likely_dir)
    likely = spark.read.parquet(likely_dir)

    found = send_pieces(likely, length, size // BUCKET_BYTES + 1).groupBy("bucket").applyInArrow(
        order_bucket(length), "piece long, begin long, end long")
    single = likely.where("copies = 1")
    runs = piece_owners(single, length).join(found, "piece").groupBy("key").agg(
        F.collect_list(F.struct("piece", "begin", "end")).alias("runs"))
    cleaned = single.select("key", "text").join(runs, "key").select("key", "text", "runs").mapInArrow(
        finish(length), "key long, removed long, spans long, digest string")

    sizes = docs.select("doc_id", text_key(text).alias("key"), F.octet_length(whole).cast("long").alias("n_bytes"), F.sha2(whole, 256).alias("digest_before"))
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= length)  # a copy elsewhere repeats every passage
    return sizes.join(copies.where("copies > 1").select("key", "copies"), "key", "left").join(cleaned, "key", "left").select(
        "doc_id", "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copied, F.lit(1)).otherwise(F.coalesce("spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, F.lit(hashlib.sha256().hexdigest())).otherwise(F.coalesce("digest", "digest_before")).alias("kept_sha256"),
    )
