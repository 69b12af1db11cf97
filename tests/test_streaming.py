"""Streaming jobs give the batch answer, also across a stop and restart."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from pubweave.plans import harvest_jobs, keyword_jobs
from pubweave.runtime import new_output_dir
from pubweave.sources.tables import read_table
from pubweave.streaming import jobs


def _same(a, b):
    cols = a.columns
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*cols).collect()))


def _land(df, source_dir, order, lo, hi):
    df.where((F.col(order) >= lo) & (F.col(order) < hi)).coalesce(1).write.mode("append").parquet(source_dir)


def _run_in_two_parts(spark, sf001, table, order, start):
    root = new_output_dir(spark, f"test-stream-{table}")
    src = f"{root}/source"
    df = read_table(spark, sf001, table)
    hi = df.agg(F.max(order)).first()[0] + 1
    _land(df, src, order, 0, hi // 2)
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src)
    start(stream, root, f"{root}/checkpoint").awaitTermination()
    _land(df, src, order, hi // 2, hi)
    start(stream, root, f"{root}/checkpoint").awaitTermination()
    return root


def test_stream_keyword_counts_equal_batch(spark, sf001):
    root = _run_in_two_parts(spark, sf001, "pub_master", "master_ord",
                             lambda s, r, c: jobs.start_keyword_counts(s, f"{r}/state", c))
    got = jobs.read_keyword_counts(spark, f"{root}/state")
    batch = keyword_jobs.keyword_publication_counts(spark, sf001)
    assert _same(got, batch)


def test_stream_response_compaction_equal_batch(spark, sf001):
    root = _run_in_two_parts(spark, sf001, "api_responses", "resp_id",
                             lambda s, r, c: jobs.start_response_compaction(s, f"{r}/out", c))
    got = jobs.read_response_compaction(spark, f"{root}/out")
    batch = harvest_jobs.latest_api_responses(spark, sf001)
    assert _same(got, batch)


def test_daily_fetch_counts_equal_batch(spark, sf001):
    root = _run_in_two_parts(spark, sf001, "api_responses", "resp_id",
                             lambda s, r, c: jobs.start_daily_fetch_counts(s, f"{r}/state", c))
    got = jobs.read_daily_fetch_counts(spark, f"{root}/state")
    resp = spark.read.parquet(os.path.join(sf001, "api_responses.parquet")).dropDuplicates(["resp_id"])
    batch = resp.groupBy(F.to_date("fetched_at").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("status") != 200).alias("failures"),
        F.count_distinct("request_key").alias("keys"))
    assert _same(got, batch)


def test_batches_read_no_earlier_state(spark):
    """Counts stay right over many batches, and no batch reads the files that earlier ones wrote."""
    root = new_output_dir(spark, "test-stream-flat")
    schema = "master_ord long, name string, title string, keywords string"
    rows = [(i, [None, "Ann", "Bo"][i % 3], f"T{i % 4}" if i % 5 else None, "a, b" if i % 2 else "a") for i in range(24)]
    for i in range(0, 24, 2):
        spark.createDataFrame(rows[i:i + 2], schema).coalesce(1).write.mode("append").parquet(f"{root}/source")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/source")
    query = jobs.start_keyword_counts(stream, f"{root}/state", f"{root}/checkpoint")
    query.awaitTermination()
    assert len(query.recentProgress) >= 12
    assert os.listdir(f"{root}/state".removeprefix("file:")) == ["increments"]
    got = {r.keyword: (r.publications, r.authors, r.rows) for r in jobs.read_keyword_counts(spark, f"{root}/state").collect()}
    held = {k: [r for r in rows if k in r[3]] for k in "ab"}
    assert got == {k: (len({r[2] for r in v} - {None}), len({r[1] for r in v} - {None}), len(v)) for k, v in held.items()}


def test_late_results_of_one_task_keep_those_of_the_other(spark):
    root = new_output_dir(spark, "test-stream-results")
    master = spark.createDataFrame([(1, None, None, None), (2, "kept", None, 0), (3, "!ERROR", "t", 1)],
                                   "master_ord long, keywords string, clean_title string, clean_data_flag int")
    schema = "log_id long, master_ord long, task string, status string, answer string, logged_at timestamp"
    at = lambda hour: datetime(2025, 1, 1, hour)
    batches = [
        [(1, 1, "keywords", "ok", "new", at(5)), (2, 2, "keywords", "ok", "unused", at(5))],
        [(3, 1, "clean_title", "ok", "Title", at(6)), (4, 3, "keywords", "error", None, at(6))],
        [(5, 1, "keywords", "ok", "late", at(1)), (6, 2, "clean_title", "ok", "Two", at(2))],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/source")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/source")
    jobs.start_enrich_results(stream, master, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    got = sorted(map(tuple, jobs.read_enrich_results(spark, f"{root}/out", master).collect()))
    assert got == [(1, "new", "Title", 1), (2, "kept", "Two", 1), (3, "!ERROR", "t", 1)]


def test_compaction_keeps_only_the_ids_of_responses(spark):
    """One state for all: a late older response and a copy in a later batch change nothing but the counts."""
    root = new_output_dir(spark, "test-stream-compaction")
    schema = "resp_id long, source string, request_key string, page int, status int, body string, fetched_at timestamp"
    at = lambda hour: datetime(2025, 1, 1, hour)
    new, old = (2, "s", "k", None, 200, "four", at(5)), (3, "s", "k", None, 500, "x", at(1))
    for rows in ([new, (1, "s", "k", 0, 404, "", at(2))], [old, new], [(4, "s", "k", 0, 200, None, at(2)), old]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/source")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/source")
    query = jobs.start_response_compaction(stream, f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    assert {len(p["stateOperators"]) for p in query.recentProgress} == {1}
    got = sorted(map(tuple, jobs.read_response_compaction(spark, f"{root}/out").collect()), key=str)
    assert got == [("s", "k", 0, 4, 200, at(2), None, 2, 1), ("s", "k", None, 2, 200, at(5), 4, 2, 1)]
