"""Report jobs against plain-Python computations over the same table."""

import itertools
import os

import pandas as pd
import pytest

from pubweave.plans import harvest_jobs, keyword_jobs
from reference_impl import cell_keywords


@pytest.fixture(scope="module")
def master_pdf(sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "pub_master.parquet"))
    return pdf.astype(object).where(pdf.notna(), None)


def test_keyword_publication_counts(spark, sf001, master_pdf):
    rows = [(kw, n, t) for n, t, c in zip(master_pdf.name, master_pdf.title, master_pdf.keywords)
            for kw in cell_keywords(c)]
    df = pd.DataFrame(rows, columns=["keyword", "name", "title"])
    expected = {k: (g.title.dropna().nunique(), g.name.dropna().nunique(), len(g)) for k, g in df.groupby("keyword")}
    got = {r.keyword: (r.publications, r.authors, r.rows) for r in
           keyword_jobs.keyword_publication_counts(spark, sf001).collect()}
    assert got == expected


def test_approximations_within_bounds(spark, sf001, master_pdf):
    rows = [(kw, n) for n, c in zip(master_pdf.name, master_pdf.keywords) for kw in cell_keywords(c)]
    df = pd.DataFrame(rows, columns=["keyword", "name"])
    exact = df.groupby("keyword").name.nunique()
    got = {r.keyword: r.approx_authors for r in keyword_jobs.approx_distinct_authors_per_keyword(spark, sf001).collect()}
    assert all(abs(got[k] - v) <= 0.15 * v for k, v in exact.items())
    top = keyword_jobs.approx_top_keywords(spark, sf001, k=5).collect()
    counts = df.keyword.value_counts()
    n = len(df)
    assert len(top) <= 5
    assert all(abs(r.approx_rows - counts[r.keyword]) <= 0.001 * n for r in top)


def test_listing_roster_stops_at_first_bad_page(spark, sf001):
    names = harvest_jobs.listing_roster(spark, sf001).collect()
    pages = harvest_jobs.listing_page_names(spark, sf001).collect()
    assert 0 < len(names) <= len(pages)
