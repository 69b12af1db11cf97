"""Finding hashes that several texts hold, or only one, with packed shuffles.

Every task packs the hashes of a few megabytes of text by ranges of their values, so that a shuffled hash
costs little more than its own bytes.  All hashes of a range then meet and are sorted, one range at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "part int, keys binary, sizes binary, users binary, hashes binary"


def pack_hashes(hashes: np.ndarray, owner: np.ndarray, keys: np.ndarray, sizes: np.ndarray, parts: int, kind=np.uint32) -> pa.RecordBatch:
    """One row per range with its ``hashes`` and who holds each: text ``owner`` has a key and a size.

    With 32-bit ``kind`` the low half of a hash and its range identify it.
    """
    part = (hashes >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    rows = []
    for p in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[p] : cuts[p + 1]]
        users, user = np.unique(owner[own], return_inverse=True)
        small = np.uint16 if len(users) <= 65536 else np.uint32
        rows.append((int(p), keys[users].tobytes(), sizes[users].astype(np.uint32).tobytes(),
                     user.astype(small).tobytes(), hashes[own].astype(kind).tobytes()))
    columns = list(zip(*rows)) if rows else [[]] * 5
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["part", "keys", "sizes", "users", "hashes"])


def unpack(table: pa.Table, names: list[str], kinds: list) -> list[np.ndarray]:
    """Key and size of the holder of every packed value, then the values of the columns ``names``."""
    columns = [[] for _ in range(2 + len(names))]
    for k, s, u, *values in zip(*[table.column(c).to_pylist() for c in ("keys", "sizes", "users", *names)]):
        values = [np.frombuffer(v, kind) for v, kind in zip(values, kinds)]
        u = np.frombuffer(u, np.uint16 if len(u) == 2 * len(values[0]) else np.uint32)
        for column, part in zip(columns, [np.frombuffer(k, np.uint64)[u], np.frombuffer(s, np.uint32)[u], *values]):
            column.append(part)
    return [np.concatenate(c) for c in columns]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0)))


def match_hashes(packed: DataFrame, parts: int, alone: bool = False, kind=np.uint32) -> DataFrame:
    """``text_key, size, grams``: one row per text with the hashes that other texts hold too, the rarest first.

    ``grams`` has each hash with its number of holders.  With ``alone``, it has those that no other text
    holds.  Texts without any get no row, and texts with equal keys are one text.
    """

    def match(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        key, size, gram = unpack(table, ["hashes"], [kind])
        if not alone:  # most hashes occur once; leave them out before the full sort
            ordered = np.sort(gram)
            keep = np.isin(gram, ordered[1:][ordered[1:] == ordered[:-1]])
            key, size, gram = key[keep], size[keep], gram[keep]
        order = np.lexsort((key, gram))
        key, size, gram = key[order], size[order], gram[order]
        new = run_starts(key, gram)
        key, size, gram = key[new], size[new], gram[new]
        counts = np.diff(np.append(run_starts(gram), len(gram)))
        holders = np.repeat(counts, counts)
        keep = np.flatnonzero((holders == 1) == alone)
        back = key[keep] % np.uint64(parts)
        keep, back = keep[np.argsort(back, kind="stable")], np.sort(back)
        rows = []
        for own in np.split(keep, run_starts(back)[1:]) if len(keep) else []:
            users, first, user = np.unique(key[own], return_index=True, return_inverse=True)
            rows.append((int(users[0] % np.uint64(parts)), part, users.tobytes(), size[own][first].tobytes(),
                         user.astype(np.uint16 if len(users) <= 65536 else np.uint32).tobytes(),
                         gram[own].tobytes(), holders[own].astype(np.uint32).tobytes()))
        columns = list(zip(*rows)) if rows else [[]] * 7
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
        names = ["back", "part", "keys", "sizes", "users", "hashes", "holders"]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, kinds)})

    def gather(table: pa.Table) -> pa.Table:
        key, size, gram, holders = unpack(table, ["hashes", "holders"], [kind, np.uint32])
        if kind is np.uint32:
            lengths = [len(h) // 4 for h in table.column("hashes").to_pylist()]
            gram = gram.astype(np.int64) + (np.repeat(table.column("part").to_numpy().astype(np.int64), lengths) << 32)
        else:
            gram = gram.view(np.int64)
        order = np.lexsort((gram, holders, key))
        key, size, gram, holders = key[order], size[order], gram[order], holders[order]
        starts = run_starts(key)
        items = pa.StructArray.from_arrays([pa.array(holders.astype(np.int32)), pa.array(gram)], names=["holders", "gram"])
        return pa.table({
            "text_key": pa.array(key[starts].view(np.int64)), "size": pa.array(size[starts].astype(np.int32)),
            "grams": pa.ListArray.from_arrays(pa.array(np.append(starts, len(key)).astype(np.int32)), items),
        })

    matched = packed.groupBy("part").applyInArrow(match, "back int, " + PACKED + ", holders binary")
    return matched.groupBy("back").applyInArrow(gather, "text_key long, size int, grams array<struct<holders: int, gram: long>>")
