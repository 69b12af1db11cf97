"""Results do not depend on how Spark deals rows to partitions, and small values keep their exact form."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pubweave.operators import enrich
from pubweave.operators.components import connected_components
from pubweave.plans import harvest_jobs, merge_jobs
from pubweave.runtime import new_output_dir
from pubweave.sources import payloads

SCATTERED = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.files.maxPartitionBytes": "100k",
}


@pytest.mark.parametrize("job", [
    harvest_jobs.orcid_publications, merge_jobs.clean_master_names,
    harvest_jobs.scopus_publications,
])
def test_same_rows_with_many_partitions(spark, data_root, job):
    base = os.path.join(data_root, "sf0.001")
    usual = Counter(map(str, job(spark, base).collect()))
    try:
        for key, value in SCATTERED.items():
            spark.conf.set(key, value)
        scattered = Counter(map(str, job(spark, base).collect()))
    finally:
        for key in SCATTERED:
            spark.conf.unset(key)
    assert usual and scattered == usual


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select("id", (F.col("id") + 1).alias("next"))
    rows = connected_components(links, "id", "next").collect()
    assert len(rows) == 301 and {r.component for r in rows} == {0}


def test_components_of_nothing(spark):
    links = spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")
    assert connected_components(links, "a", "b").count() == 0


def test_stopped_enrichment_keeps_finished_blocks(spark, tmp_path):
    marks = str(tmp_path)
    rows = spark.createDataFrame([(i, f"title {i}", "", "") for i in range(40)], "master_ord long, title string, abstract string, keywords string")
    log_dir = new_output_dir(spark, "stopped-run")

    def make(stops):
        def model(title, abstract):  # a made-up model that records its calls, and stops the whole job on one row
            if stops and title == "title 17":
                raise SystemExit("made-up stop")
            with open(os.path.join(marks, "calls"), "a") as calls:
                calls.write(title + "\n")
            return title
        return model

    stored = spark.createDataFrame([], enrich.LOG_SCHEMA)
    with pytest.raises(Exception):
        enrich.fill_keywords(rows, stored, make(True), log_dir, block_rows=4).collect()
    kept = {f"title {r.master_ord}" for r in enrich.read_log(spark, log_dir).collect()}
    open(os.path.join(marks, "calls"), "w").close()
    out = enrich.fill_keywords(rows, stored, make(False), log_dir, block_rows=4).collect()
    again = open(os.path.join(marks, "calls")).read().split("\n")[:-1]
    assert all(r.keywords == f"title {r.master_ord}" for r in out) and len(out) == 40
    assert kept and not kept & set(again) and len(again) == 40 - len(kept)


def test_only_the_class_attribute_counts(spark):
    page = ('<h2 data-class="node__title node-title">No</h2><h2 class="Node__title node-title">No</h2>'
            '<H2 id="x" class="node__title node-title">Yes</H2>')
    got = spark.createDataFrame([(page,)], "body string").select(F.regexp_extract_all("body", F.lit(payloads.H2_PATTERN), 2)).first()[0]
    assert got == ["Yes"]
