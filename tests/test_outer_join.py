"""The split full outer join gives the rows of the plain one, and spreads a common key."""

from collections import Counter
from itertools import product

import pytest
from pubweave.plans import harvest_jobs
from pubweave.sources.tables import read_table

COMMON, LEFT_ONLY, RIGHT_ONLY = "in both", "left", "right"


def tables(spark):
    left = [COMMON] * 40 + [LEFT_ONLY] * 30 + [None] * 25 + ["a", "a", "b", "c"]
    right = [COMMON] * 35 + [RIGHT_ONLY] * 30 + [None] * 3 + ["a", "b", "b", "d"]
    make = lambda keys, key, row: spark.createDataFrame(list(zip(keys, range(len(keys)))), f"{key} string, {row} long")
    return make(left, "title", "n"), make(right, "name", "m")


def test_merged_sources_take_each_field_from_the_first_that_has_it(spark, sf001):
    """Every row of the three-source merge, put together again in plain Python."""
    rows = lambda df: [r.asDict() for r in df.collect()]
    by_title = lambda table: {t: [r for r in table if r["title"] == t] or [{}] for t in titles}
    pubmed = rows(read_table(spark, sf001, "pubmed_export"))
    scopus = rows(harvest_jobs.scopus_publications(spark, sf001))
    papers = rows(harvest_jobs.recent_publications(spark, sf001))
    titles = {r["title"] for table in (pubmed, scopus, papers) for r in table}
    p_rows, s_rows, g_rows = map(by_title, (pubmed, scopus, papers))
    first = lambda *values: next((v for v in values if v is not None), None)
    want = Counter()
    for t in titles:
        for p, s, g in product(p_rows[t], s_rows[t], g_rows[t]):
            year = g.get("year")
            want[(
                t, first(p.get("full_name"), s.get("name"), g.get("name")), first(p.get("journal"), s.get("journal"), g.get("venue")),
                first(p.get("year"), s.get("year"), None if year is None else str(year)), first(p.get("doi"), s.get("doi")),
                *[s.get(c) for c in ("pub_type", "abstract", "article_affiliation", "orcid", "scopus_id")], g.get("author_id"),
                "; ".join(k for k in (p.get("keywords"), s.get("keywords")) if k) or None,
            )] += 1
    assert Counter(map(tuple, harvest_jobs.outer_merge_sources(spark, sf001).collect())) == want
