"""Searches and spelling variants against plain Python versions, on small rows made up here."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pubweave.llm import automaton_search, posting_lists, spelling

DOCS = "doc_id long, text string, rank int, item string"  # the last two clash with result names
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def make_texts(rng, count=120):
    words = ["".join(rng.choice(list("abcé1"), rng.integers(1, 5))) for _ in range(60)]
    texts = [" ".join(rng.choice(words, rng.integers(1, 40))) for _ in range(count)]
    return [*texts, texts[0], texts[0].upper(), None, "", " .,;", "ab" * 30_000, "ab-" * 500_000, "É é x", *texts[:5]]


def ranked(docs, items, most):
    """Best documents per item by the same whole-number formula, term by term."""
    terms = [(doc, Counter(TERM.findall(lower(text)))) for doc, text in docs]
    held = sum(1 for _, t in terms if t)
    total, holders = sum(sum(t.values()) for _, t in terms), Counter(x for _, t in terms for x in t)
    out = []
    for item, text in items:
        scores = []
        for doc, own in terms:
            norm = 25 + 75 * sum(own.values()) * held // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * held + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * norm))
                for t in TERM.findall(lower(text)) if own[t]
            )
            scores += [(-score, doc)] * (score > 0)
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores, key=lambda x: (x[0], x[1] is not None, x[1] or 0))[:most])]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_search_equals_scoring_every_document(spark, block_bytes):
    texts = make_texts(np.random.default_rng(3))
    docs = [*enumerate(texts), (None, texts[1])]
    items = [(1, texts[0]), (2, "ab AB ab é"), (3, None), (4, "?"), (5, "unseen"), (6, texts[7]), (7, "1")]
    found = automaton_search.search_documents(
        spark.createDataFrame([(d, t, 0, "x") for d, t in docs], DOCS).repartition(5), spark.createDataFrame(items, "item_id long, text string"),
        most=4, block_bytes=block_bytes,
    )
    assert sorted(tuple(r) for r in found.collect()) == ranked(docs, items, 4)


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "x")], "item_id string, text string")
    assert automaton_search.search_documents(docs, items).count() == 0
    assert automaton_search.search_documents(spark.createDataFrame([(1, "x")], docs.schema), items.limit(0)).count() == 0


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    words = sorted({"".join(rng.choice(list("abé"), rng.integers(1, 9))) for _ in range(700)} | {"a", "b", "ab"})
    vocabulary = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    expected = sorted((a, b) for a in words for b in words if a != b and one_apart(a, b))
    for block in (1, 50, 5000):
        assert sorted((r.word, r.near) for r in spelling.near_words(vocabulary, block).collect()) == expected


def test_spelling_variants(spark):
    said = {"keyboard": 700, "keybord": 100, "keybordd": 11, "Keybird": 5, "kéyboard": 6, "short": 90, "zzzzzz": 4, "lonely": 5}
    rows = [(i, f"{w}-" * n, 1, "x") for i, (w, n) in enumerate(said.items())] + [(90, None, 0, ""), (91, "", 0, ""), (92, "KEYBOARD", 0, "")]
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {
        "keyboard": (None, "keyboard", 701, 2, None), "keybord": ("keyboard", "keyboard", 100, 3, 701),
        "keybordd": ("keybord", "keyboard", 11, 1, 100), "keybird": ("keybord", "keyboard", 5, 1, 100),
        "kéyboard": ("keyboard", "keyboard", 6, 1, 701), "lonely": (None, "lonely", 5, 0, None),
    }
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    data = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, size=(3000, 1))
    data[1000:2000] = data[0]  # a third of all rows are copies
    data[2000:2400] = data[1] + rng.normal(size=(400, 16)) * 1e-3
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(4000 + 20 * i, v, "x") for i, v in enumerate(odd)] + [(None, [1.0] * 16, "x"), (0, data[0].tolist(), "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = defaultdict(list)
    for r in posting_lists.nearest_vectors(table, F.col("vec_id") % 20 == 0, list_size=50).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    ids = [*range(3000), 4100]
    full = np.vstack([data, np.array([1.0] * 3 + [0] * 13)])
    assert set(found) == {i for i in ids if i % 20 == 0}
    hits = 0
    for query, near in found.items():
        scores = full @ full[ids.index(query)]
        best = sorted((-round(s, 9), i) for i, s in zip(ids, scores) if i != query)[:20]
        assert [r for r, _, _ in near] == list(range(1, 21)) and len({i for _, i, _ in near} - {query}) == 20
        assert all(abs(s - scores[ids.index(i)]) < 1e-9 for _, i, s in near)
        hits += len({i for _, i in best} & {i for _, i, _ in near})
    assert hits / (20 * len(found)) >= 0.9


def test_nearest_of_few_vectors(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "vec_id long, embedding array<float>")
    found = posting_lists.nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)]
    assert posting_lists.nearest_vectors(table.limit(0), F.lit(True)).count() == 0
