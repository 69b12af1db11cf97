"""Vocabulary building and substring tagging against plain-Python brute force."""

import os

import pandas as pd
import pytest

from pubweave.operators import terms, vocabulary
from pubweave.plans import keyword_jobs
from reference_impl import cell_keywords, utrim


@pytest.fixture(scope="module")
def vocab_terms(sf001):
    lines = pd.read_parquet(os.path.join(sf001, "mesh_lines.parquet")).sort_values("line_no")
    kept = [utrim(x) for x in lines.line if utrim(x)]
    pairs = [(kept[i], kept[i + 1]) for i in range(0, len(kept) - 1, 2)]
    first, code = {}, {}
    for i, (t, c) in enumerate(pairs):
        first.setdefault(t, i)
        code[t] = c
    order = sorted(first, key=first.get)
    return [(t, code[t], i) for i, t in enumerate(order)]


def test_vocab_from_lines(spark, sf001, vocab_terms):
    got = sorted(tuple(r) for r in keyword_jobs.mesh_vocab_from_lines(spark, sf001).collect())
    assert got == sorted(vocab_terms)


def test_tag_titles_brute_force(spark, sf001, vocab_terms):
    master = pd.read_parquet(os.path.join(sf001, "pub_master.parquet"))
    expected = {}
    for o, title in zip(master.master_ord, master.title):
        low = title.lower() if isinstance(title, str) else None
        expected[o] = [t for t, _, _ in vocab_terms if low is not None and t.lower() in low]
    got = {r.master_ord: list(r.terms) for r in keyword_jobs.tag_titles_by_vocabulary(spark, sf001).collect()}
    assert got == expected


def test_categorize_keywords_brute_force(spark, sf001):
    cats = pd.read_parquet(os.path.join(sf001, "mesh_categories.parquet")).sort_values("cat_ord")
    first, last = {}, {}
    for i, (m, c) in enumerate(zip(cats.mesh, cats.category)):
        first.setdefault(m, i)
        last[m] = None if not isinstance(c, str) else c
    vocab = [(m, last[m]) for m in sorted((m for m in first if isinstance(m, str)), key=first.get)]
    master = pd.read_parquet(os.path.join(sf001, "pub_master.parquet"))
    kws = {k for c in master.keywords for k in cell_keywords(c if isinstance(c, str) else None)}
    expected = {}
    for k in kws:
        lk = k.lower()
        expected[k] = next((c for m, c in vocab if m.lower() in lk or lk in m.lower()), None)
    got = {r.keyword: r.category for r in keyword_jobs.categorize_keywords(spark, sf001, write=False).collect()}
    assert got == expected


@pytest.mark.parametrize("most", [terms.MOST_TERMS, 0])
def test_odd_terms_match_with_and_without_the_automaton(spark, monkeypatch, most):
    monkeypatch.setattr(terms, "MOST_TERMS", most)
    vocab = spark.createDataFrame([("Heart", "organ", 0), ("ear", None, 1), ("EAR", "sense", 2), ("x", "letter", 3), (None, "none", 4)],
                                  "term string, category string, term_ord int")
    texts = {1: "Hearts", 2: None, 3: "", 4: "tax", 5: "art", 6: "dear", 7: "zz"}
    rows = spark.createDataFrame(list(texts.items()), "id int, text string")
    tagged = {r.id: r.terms for r in vocabulary.tag_by_vocabulary(rows, "id", "text", vocab).collect()}
    assert tagged == {1: ["Heart", "ear", "EAR"], 2: [], 3: [], 4: ["x"], 5: [], 6: ["ear", "EAR"], 7: []}
    first = {r.text: r.category for r in vocabulary.first_two_way_match(rows.where("id > 3"), "text", vocab).collect()}
    assert first == {"tax": "letter", "art": "organ", "dear": None, "zz": None}
