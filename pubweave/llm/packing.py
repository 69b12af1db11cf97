"""Packing documents into training sequences together with lexically similar ones.

Documents are sorted by a signature of their tokens, so that alike ones come to the same shard.  Each shard
has a BM25 inverted index.  A seed document opens a sequence, and the unused documents that the index ranks
highest for it fill the rest.  What does not fit goes on in the next sequence, so nothing is padded or dropped.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.llm.text_bytes import SPACES, Texts, mix, slices, word_hashes
from pubweave.runtime import new_output_dir

VOCABULARY = 1 << 16
NO_RANK = (1 << 32) - 1
#: Signs that never share a token with a letter before them.
PARTING = np.zeros(256, bool)
PARTING[list(b".,;:!?)*\"'-")] = True
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_PIECE_NAMES = [part.split()[0] for part in PIECES.split(", ")]


class WordTokenizer:
    """Token ids of texts, for tokenizers that ignore the case of A-Z and join nothing that ``PARTING`` marks or white space parts.

    The ids of the first ``most`` different words are kept, in about 25 bytes each; further ones are tokenized once per slice of
    texts.  Words are told apart by 64-bit hashes.
    """

    def __init__(self, path: str, most: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        if self.tokenizer.get_vocab_size() > VOCABULARY:
            raise ValueError("token ids must fit into 16 bits")
        self.known = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(0, "<u2")

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where those of each text begin and end."""
        words = word_hashes(texts, ~SPACES, PARTING)
        order = np.argsort(words.hashes)
        new = np.append(True, words.hashes[order[1:]] != words.hashes[order[:-1]])[: len(order)]
        first, hashes = order[new], words.hashes[order[new]]
        known, places, ids = self.known  # sorted hashes, place and number of ids in one number, all ids
        at = np.searchsorted(known, hashes)
        place = places[np.minimum(at, len(known) - 1)]
        unseen = np.flatnonzero(known[np.minimum(at, len(known) - 1)] != hashes)
        if len(unseen):
            more, counts = self.ids_by_word(texts.data, words.starts[first[unseen]], words.stops[first[unseen]])
            place[unseen] = (len(ids) + np.cumsum(counts) - counts) << 32 | counts
            ids = np.concatenate([ids, more])
            if len(known) + len(unseen) <= self.most:
                self.known = np.insert(known, at[unseen], hashes[unseen]), np.insert(places, at[unseen], place[unseen]), ids
        of_word = np.empty(len(order), np.int64)
        of_word[order] = np.repeat(place, np.diff(np.append(np.flatnonzero(new), len(order))))
        counts = of_word & 0xFFFFFFFF
        ends = np.append(0, np.cumsum(counts))
        return ids[np.arange(ends[-1]) + np.repeat((of_word >> 32) - ends[:-1], counts)], ends[words.bounds]

    def ids_by_word(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, together: int = 1000) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words, and how many each has.  Many words are tokenized as one text: a token belongs to the word in which it begins."""
        ends = np.cumsum(stops - starts + 1)
        begins = ends - (stops - starts + 1)
        joined = np.append(data, np.uint8(32))[np.minimum(np.arange(ends[-1]) + np.repeat(starts - begins, ends - begins), len(data))]
        joined[ends - 1] = 32
        letters = np.append(0, np.cumsum((joined & 0xC0) != 0x80))  # characters before each byte
        cuts = [*range(0, len(starts), together), len(starts)]
        parts = [joined[begins[a] : ends[b - 1]].tobytes().decode() for a, b in zip(cuts, cuts[1:])]
        ids, counts = [], []
        for a, b, found in zip(cuts, cuts[1:], self.tokenizer.encode_batch(parts, add_special_tokens=False)):
            ids.append(np.array(found.ids, "<u2"))
            at = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(ids[-1]))[::2]
            counts.append(np.diff(np.searchsorted(at, letters[np.append(begins[a:b], ends[b - 1])] - letters[begins[a]])))
        return np.concatenate(ids), np.concatenate(counts)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process, which later tasks use again."""
    return WordTokenizer(path)


def tokenize(docs: DataFrame, tokenizer_path: str, text: str, end_id: int) -> DataFrame:
    """``doc_id, ids`` of every row; ``ids`` ends with ``end_id`` and holds 16-bit numbers."""
    end = np.array([end_id], "<u2").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for texts in slices(batch.column(1)):
                ids, bounds = tokenizer.ids(texts)
                data, cuts = ids.tobytes(), (2 * bounds).tolist()
                bodies = pa.array([data[a:b] + end for a, b in zip(cuts, cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), bodies], names=["doc_id", "ids"])

    return docs.select("doc_id", text).mapInArrow(run, "doc_id long, ids binary")


def sign(tokenized: DataFrame, telling: np.ndarray) -> DataFrame:
    """Add ``signature``: the three smallest hashes of a document's different ``telling`` tokens.

    Documents with similar tokens sort close together by it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.where(telling, mix(np.arange(VOCABULARY, dtype=np.uint64)) >> np.uint64(33), NO_RANK).astype(np.uint32)
        token_of = np.argsort(rank, kind="stable")
        place = np.empty(VOCABULARY, np.uint16)
        place[token_of] = np.arange(VOCABULARY)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                least = []
                for ids in some.column(1).to_pylist():
                    own, signed = place[np.frombuffer(ids, "<u2")], []
                    while len(own) and len(signed) < 3:
                        signed.append(own.min())
                        own = own[own > signed[-1]]
                    ranks = rank[token_of[signed]]
                    least.append(ranks[ranks < NO_RANK].astype(">u4").tobytes())
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(least, pa.binary())], names=["doc_id", "ids", "signature"])

    return tokenized.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, signature binary")


def token_frequencies(tokenized: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each token occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(VOCABULARY + 1, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                owner, token = flat(batch.column(0).slice(start, 1000).to_pylist())
                total += np.bincount(distinct(owner, token)[0] & 0xFFFF, minlength=VOCABULARY + 1)
            total[VOCABULARY] += batch.num_rows
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["token", "n"])

    found = np.zeros(VOCABULARY + 1, np.int64)
    rows = tokenized.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # at most one row per token of the vocabulary
        found[row["token"]] = row["n"]
    return found[:VOCABULARY], int(found[VOCABULARY])


def flat(ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and token of every token of some texts."""
    lengths = np.array([len(x) // 2 for x in ids])
    return np.repeat(np.arange(len(ids)), lengths), np.frombuffer(b"".join(ids), "<u2")


def distinct(owner: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (owner, token) pairs as ``owner << 16 | token``, sorted, with their counts."""
    keys = np.sort((owner.astype(np.uint32) << np.uint32(16)) | token)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts].astype(np.int64), np.diff(np.append(starts, len(keys)))


class Index:
    """BM25 inverted index of one shard, with document frequencies of the whole corpus.

    It holds the ``telling`` tokens only, those that few documents have.
    """

    def __init__(self, ids: list[bytes], idf: np.ndarray, telling: np.ndarray, mean_length: float):
        owner, token = flat(ids)
        keys, counts = distinct(owner[telling[token]], token[telling[token]])
        doc, term = keys >> 16, keys & 0xFFFF
        length = np.array([len(x) // 2 for x in ids])
        weight = idf[term] * counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * length[doc] / mean_length))
        self.cuts = np.searchsorted(doc, np.arange(len(ids) + 1))
        self.term = term
        order = np.argsort(term, kind="stable")
        self.doc, self.score = doc[order], weight[order]
        self.lists = np.searchsorted(term[order], np.arange(VOCABULARY + 1))
        self.size = len(ids)

    def neighbours(self, seed: int, used: np.ndarray, most: int = 64) -> list[int]:
        """The ``most`` best unused documents that share telling tokens with the seed, best first."""
        scores = np.zeros(self.size)
        for term in self.term[self.cuts[seed] : self.cuts[seed + 1]].tolist():
            a, b = self.lists[term], self.lists[term + 1]
            scores[self.doc[a:b]] += self.score[a:b]
        scores[used] = 0
        best = np.argpartition(-scores, most)[:most] if self.size > most else np.arange(self.size)
        best = best[np.lexsort((best, -scores[best]))]
        return best[scores[best] > 0].tolist()


def reading_order(index: Index, lengths: list[int], room: int, window: int) -> Iterator[int]:
    """Every document of a shard once: seeds in turn, each followed by neighbours until its sequence is full.

    Neighbours are asked for again when they run out; the next seed only comes when none is left.
    """
    used, queue, seed = np.zeros(index.size, bool), [], None
    for start in range(index.size):
        while not used[start]:
            if not queue and seed is not None:
                queue = index.neighbours(seed, used)[::-1]
            if queue:
                doc = queue.pop()
            else:
                doc = seed = start
            used[doc] = True
            yield doc
            if lengths[doc] >= room:  # this document opens the next sequence and is its seed
                room = window - (lengths[doc] - room) % window
                seed, queue = doc, []
            else:
                room -= lengths[doc]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, text: str = "text", end_id: int = 1, window: int = 2048, shard_tokens: int = 1 << 21, common: float = 0.05
) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.  A document's
    tokens are its text's ids and ``end_id``; each lies in exactly one piece.  Only the end of a task's output falls
    short of a full sequence, and that rest is cut into sequences whose lengths are powers of two.  A null
    text counts as empty.  A shard holds about ``shard_tokens`` tokens, which bounds a task's memory.  Tokens that more than
    ``common`` of the documents hold do not count for similarity.

    Repeated rows and rows without an id are packed like all others.  An empty table gives no pieces.  Other columns are not
    used, so their names do not matter.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "tokens")
    tokenize(docs, tokenizer_path, text, end_id).write.parquet(path)
    tokenized = spark.read.parquet(path)
    holders, n_docs = token_frequencies(tokenized)
    telling = holders <= common * n_docs + 1
    telling[end_id] = False
    idf = np.log1p((n_docs - holders + 0.5) / (holders + 0.5))
    mean_length = max(1.0, (tokenized.agg(F.avg(F.length("ids"))).first()[0] or 2) / 2)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id, opened = TaskContext.get().partitionId() << 33, 0
        offset = 0
        rest: list[list] = []  # pieces of the sequence that is not yet full, with their ids

        def pack_shard(names: list, ids: list[bytes]) -> pa.RecordBatch:
            nonlocal opened, offset
            lengths = [len(x) // 2 for x in ids]
            rows = []
            for doc in reading_order(Index(ids, idf, telling, mean_length), lengths, window - offset, window):
                wide, start = np.frombuffer(ids[doc], "<u2").astype("<u4"), 0
                while start < lengths[doc]:
                    take = min(window - offset, lengths[doc] - start)
                    rest.append([names[doc], start, take, wide[start : start + take], lengths[doc], first_id + opened, offset])
                    start, offset = start + take, offset + take
                    if offset == window:
                        rows += rest
                        rest.clear()
                        opened, offset = opened + 1, 0
            return batch_of(rows)

        def close() -> pa.RecordBatch:
            """Cut what is left into sequences of 1024, 512, ... tokens."""
            nonlocal opened
            rows, left, filled = [], offset, 0
            size = 1 << max(left.bit_length() - 1, 0)
            for name, start, length, ids, total, _, _ in rest:
                done = 0
                while done < length:
                    take = min(size - filled, length - done)
                    rows.append([name, start + done, take, ids[done : done + take], total, first_id + opened, filled])
                    done, filled = done + take, filled + take
                    if filled == size:
                        left, filled, opened = left - size, 0, opened + 1
                        size = 1 << max(left.bit_length() - 1, 0)
            return batch_of(rows)

        names, ids, held = [], [], 0
        for batch in batches:
            for name, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                names.append(name)
                ids.append(own)
                held += len(own) // 2
                if held >= shard_tokens or len(ids) == VOCABULARY:
                    yield pack_shard(names, ids)
                    names, ids, held = [], [], 0
        if ids:
            yield pack_shard(names, ids)
        yield close()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = sign(tokenized, telling).repartitionByRange(parts, "signature", "doc_id").sortWithinPartitions("signature", "doc_id", "ids")
    return ordered.select("doc_id", "ids").mapInArrow(pack, PIECES)


def batch_of(rows: list[list]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in _PIECE_NAMES]
    columns[3] = [zlib.crc32(ids.tobytes()) for ids in columns[3]]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_PIECE_NAMES)
