"""Merging CSV files, and the report on a merge, against the same steps on tables and in plain Python."""

import pytest

from pubweave.operators import cleaning
from pubweave.plans import merge_jobs
from pubweave.runtime import new_output_dir
from pubweave.sources.tables import read_table

#: Made-up rows with everything that quoting must protect.
TITLES = ["plain", 'say "so", twice', "two\nlines", "three\r\n\"quoted\n\nlines\"", "", " outer ", "NA", "0012", "‘curly’ – €5", '"', "\n", "end\\", None]


@pytest.fixture
def small_splits(spark):
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for key, value in kept.items():
        spark.conf.set(key, value)


def write_text(spark, text, encoding="utf-8"):
    """One file with exactly these bytes, below the checkpoint folder."""
    path = new_output_dir(spark, "csv-file").removeprefix("file:")
    with open(path, "wb") as f:
        f.write(text.encode(encoding))
    return path


def test_a_missing_column_fails(spark):
    path = write_text(spark, "master_ord,name\n1,A\n")
    with pytest.raises(ValueError, match="title"):
        merge_jobs.merge_csv_exports(spark, {"pub_master": (path, "UTF-8")}, new_output_dir(spark, "never-written"))


def test_dates_with_a_line_feed_are_bad(spark):
    rows = spark.createDataFrame([("A", "T", "2020-01\n"), ("A", "T", "2020-01")], "name string, title string, publication_date string")
    assert [r[0] for r in rows.select(cleaning.export_problems(rows)).collect()] == ["bad_date", None]


def test_mojibake_report_names_empty_tables(spark, sf001):
    root = new_output_dir(spark, "empty-tables")
    for name in ("pub_master", "element_exports", "pubmed_export"):
        read_table(spark, sf001, name).limit(0).write.parquet(f"{root}/{name}.parquet")
    assert sorted(tuple(r) for r in merge_jobs.mojibake_report(spark, root).collect()) == [
        ("element_exports", 0, 0, None), ("pub_master", 0, 0, None), ("pubmed_export", 0, 0, None)]
