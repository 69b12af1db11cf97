import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pubweave.plans import merge_jobs

MASTER = "master_ord long, name string, title string, journal string, orcid string, scopus_id string, doi string"


def test_propagate_ids_keeps_row_count(spark, sf001):
    out = merge_jobs.propagate_ids(spark, sf001)
    assert out.count() == spark.read.parquet(os.path.join(sf001, "pub_master.parquet")).count()


def test_incremental_merge_keys_rows_and_index(spark, sf001):
    merged, keys = merge_jobs.merge_master(spark, sf001)
    assert keys[0] == "attention_score" and "title" in keys
    rows = merged.collect()
    idx = sorted(r.row_index for r in rows)
    assert idx == list(range(len(rows)))
    key_tuples = [tuple(getattr(r, k) for k in keys) for r in rows]
    assert len(set(key_tuples)) == len(key_tuples)
    no_metrics, k2 = merge_jobs.merge_master(spark, sf001, with_metrics=False)
    assert k2 == ["name", "title"]
    assert no_metrics.select("name", "title").distinct().count() == no_metrics.count()


def test_validate_exports_reasons(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, " ", "T", None), (2, "A", None, "2020"), (3, "A", "T", "2020-13-01"), (4, "A", "T", "2020-02"),
         (5, "A", "T", "Spring 2020")], "export_ord long, name string, title string, publication_date string")
    from pubweave.operators.cleaning import export_problems
    got = {r.export_ord: r.reason for r in df.select("export_ord", export_problems(df).alias("reason")).collect()}
    assert got == {1: "missing_name", 2: "missing_title", 3: "bad_date", 4: None, 5: "bad_date"}


def test_fill_defaults_years(spark):
    from pubweave.operators.cleaning import fill_defaults
    df = spark.createDataFrame([(1, "2019", "x DOI not found"), (2, " 2019.0 ", None), (3, "No year found", "d"),
                                (4, None, "d"), (5, "n.d.", "d")], "pubmed_ord long, year string, doi string")
    got = sorted(tuple(r) for r in fill_defaults(df).select("pubmed_ord", "year", "doi").collect())
    assert got == [(1, 2019, ""), (2, 2019, "")]
    assert fill_defaults(df).where(F.col("year") == 0).count() == 0
