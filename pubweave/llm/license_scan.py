"""Scanning texts for license notices by an exact set-similarity join with templates.

A block of text matches a template when it has as many words as the template and holds at least a
given share of its distinct words.  Words are ordered by how many documents hold them, rarest first.
A matching block must hold one of the template's few rarest words (prefix filter), stand in a text that
is long enough (length filter), and find the rest among words no rarer than that one (positional
filter), so nearly all text is passed over without a comparison, and no match is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.llm.text_bytes import ALPHANUMERIC, Words, hash_words, slices, word_hashes

#: Phrases that name a license wherever their words stand consecutively.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices, with the label that they stand for.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
            "by the Free Software Foundation"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
]

SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, matches array<struct<template: int, first_word: long, share: double>>"
)


def word_frequencies(docs: DataFrame, vocabulary: np.ndarray, text: str) -> np.ndarray:
    """In how many documents each word of the sorted ``vocabulary`` of hashes occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                words = word_hashes(texts, ALPHANUMERIC)
                at, known = lookup(words.hashes, vocabulary)
                pairs = np.unique(words.text[known] * len(vocabulary) + at[known])
                totals += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], names=["word", "n"])

    counts = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = np.zeros(len(vocabulary), np.int64)
    for row in counts.collect():  # one row per word of the templates
        found[row["word"]] = row["n"]
    return found


def lookup(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


class Template:
    def __init__(self, words: np.ndarray, rarity: dict[int, tuple], threshold: float):
        self.size = len(words)
        self.words = np.array(sorted(set(words.tolist()), key=rarity.get), np.uint64)  # rarest first
        self.need = math.ceil(threshold * len(self.words) - 1e-9)
        self.prefix = len(self.words) - self.need + 1
        self.order = np.argsort(self.words)
        self.sorted = self.words[self.order]


def match_template(template: Template, hashes: np.ndarray) -> list[tuple[int, float]]:
    """First word and share of the best block around every rare word of the template in one text."""
    if len(hashes) < template.need:
        return []
    at, known = lookup(hashes, template.sorted)
    places = np.flatnonzero(known)
    ranks = template.order[at[places]]
    found: list[tuple[int, float]] = []
    for place, rank in zip(places[ranks < template.prefix].tolist(), ranks[ranks < template.prefix].tolist()):
        lo, hi = np.searchsorted(places, [place - template.size + 1, place + template.size])
        if hi - lo < template.need:
            continue
        near = [(p, r) for p, r in zip(places[lo:hi].tolist(), ranks[lo:hi].tolist()) if r >= rank]
        if len({r for _, r in near}) < template.need:
            continue
        best, first = max(
            (len({r for p, r in near if start <= p < start + template.size}), -start)
            for start in {p for p, _ in near if p <= place}
        )
        if best >= template.need:
            found.append((-first, best / len(template.words)))
    return found


def phrase_places(words: Words, phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Word numbers within the slice where a phrase starts, with its label."""
    places = []
    for phrase, label in phrases.items():
        parts = hash_words(phrase)
        starts = np.flatnonzero(words.hashes[: max(len(words.hashes) - len(parts) + 1, 0)] == parts[0])
        for i, part in enumerate(parts[1:], 1):
            starts = starts[(words.hashes[starts + i] == part) & (words.text[starts + i] == words.text[starts])]
        places += [(int(s), label) for s in starts]
    return sorted(places)


def scan_licenses(
    docs: DataFrame, templates=TEMPLATES, phrases=PHRASES, threshold: float = 0.9, text: str = "text"
) -> DataFrame:
    """One row for every row of ``docs``: its words, base phrases, labels and matching blocks.

    ``matches`` lists each block with its template's number, first word and share of the template's words.
    ``score`` is 1 for texts with a phrase, else the best share, else 0.  Whole texts are read, as words of
    digits, letters and non-ASCII characters in lower case.  A null text has no words.  ``templates`` is a
    short list that every task holds.
    """
    hashed = [hash_words(body) for _, body in templates]
    vocabulary = np.unique(np.concatenate(hashed))
    frequency = word_frequencies(docs, vocabulary, text)
    rarity = {int(w): (int(n), int(w)) for w, n in zip(vocabulary, frequency)}
    prepared = [Template(words, rarity, threshold) for words in hashed]
    rare = np.unique(np.concatenate([t.words[: t.prefix] for t in prepared]))
    labels = [label for label, _ in templates]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                words = word_hashes(texts, ALPHANUMERIC)
                hits: dict[int, list] = {}
                for place, label in phrase_places(words, phrases):
                    hits.setdefault(int(words.text[place]), []).append((place - int(words.bounds[words.text[place]]), label))
                rows = []
                candidates = set(np.unique(words.text[lookup(words.hashes, rare)[1]]).tolist())
                for i in range(len(texts)):
                    base, matches = hits.get(i, []), []
                    if i in candidates:
                        own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
                        matches = sorted({(t, *m) for t, item in enumerate(prepared) for m in match_template(item, own)})
                    base_labels = {label for _, label in base}
                    rows.append({
                        "doc_id": batch.column(0)[texts.first + i].as_py(),
                        "n_words": int(words.bounds[i + 1] - words.bounds[i]), "n_base": len(base),
                        "first_word": min((p for p, _ in base), default=None),
                        "last_word": max((p for p, _ in base), default=None),
                        "base_labels": ",".join(sorted(base_labels)),
                        "labels": ",".join(sorted(base_labels | {labels[t] for t, _, _ in matches})),
                        "score": 1.0 if base else max((share for _, _, share in matches), default=0.0),
                        "matches": [{"template": t, "first_word": p, "share": share} for t, p, share in matches],
                    })
                yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)

    return docs.select("doc_id", text).mapInArrow(scan, SCHEMA)


ARROW_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("matches", pa.list_(pa.struct([("template", pa.int32()), ("first_word", pa.int64()), ("share", pa.float64())]))),
])
