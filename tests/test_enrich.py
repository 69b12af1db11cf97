import os

from pyspark.sql import functions as F

from pubweave.operators import enrich
from pubweave.runtime import new_output_dir

MASTER = "master_ord long, title string, abstract string, keywords string, clean_title string, clean_data_flag int"


def _master(spark):
    return spark.createDataFrame([
        (1, "Done", None, "a, b", None, 1),
        (2, "Blank one", "x", None, None, None),
        (3, "Err", None, "!ERROR", None, 0),
        (4, "failing title", None, "  ", "old", 0),
        (5, "Stored", None, "", None, None),
    ], MASTER)


def make_keyword_fn():
    # Built inside a function so Spark ships it by value to the Python workers.
    def keyword_fn(title, abstract):
        # A made-up model for the test: fails on one title, answers otherwise.
        if title.startswith("failing"):
            raise RuntimeError("made-up failure")
        return f" {title.upper()} "

    return keyword_fn


def test_fill_keywords_resumes_without_repeating_calls(spark):
    stored = spark.createDataFrame(
        [(100, 5, "keywords", 1, "ok", "from log", "m", None)], enrich.LOG_SCHEMA).withColumn(
        "logged_at", F.current_timestamp())
    log_dir = new_output_dir(spark, "test-enrich-log")
    keyword_fn = make_keyword_fn()
    first = {r.master_ord: (r.keywords, r.called) for r in
             enrich.fill_keywords(_master(spark), stored, keyword_fn, log_dir).collect()}
    assert first == {1: ("a, b", False), 2: ("BLANK ONE", True), 3: ("ERR", True), 4: ("!ERROR", True),
                     5: ("from log", False)}
    logged = enrich.read_log(spark, log_dir)
    assert logged.where(F.col("status") == "ok").count() == 2
    again = {r.master_ord: (r.keywords, r.called) for r in
             enrich.fill_keywords(_master(spark), stored, keyword_fn, log_dir).collect()}
    # Only the failed row is called again; stored successes are reused.
    assert again[2] == ("BLANK ONE", False) and again[3] == ("ERR", False) and again[4] == ("!ERROR", True)


def test_blocks_of_calls_share_no_file(spark):
    rows = spark.range(90).select(F.col("id").alias("master_ord"), F.lit("t").alias("title"))
    queue, blocks = enrich.call_queue(spark, rows, 20)
    files = queue.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count_distinct("block").alias("n"), F.count("*").alias("rows")).collect()
    assert blocks == 5 and sum(r.rows for r in files) == 90 and {r.n for r in files} == {1}
    assert enrich.call_queue(spark, rows.where("false"), 20)[1] == 0


def test_clean_titles_flags(spark):
    log_dir = new_output_dir(spark, "test-title-log")
    empty = spark.createDataFrame([], enrich.LOG_SCHEMA)
    keyword_fn = make_keyword_fn()
    got = {r.master_ord: (r.clean_title, r.clean_data_flag, r.called) for r in
           enrich.clean_titles(_master(spark), empty, lambda t: keyword_fn(t, ""), log_dir).collect()}
    assert got[1] == (None, 1, False)
    assert got[2] == ("BLANK ONE", 1, True)
    assert got[4] == ("old", 0, True)


def test_enrich_rounds_counts_calls(spark):
    log_dir = new_output_dir(spark, "test-rounds-log")

    def flaky(title, abstract, round_no):
        # A made-up model for the test that succeeds only from round 2 on.
        if round_no < 2:
            raise RuntimeError("made-up failure")
        return title

    got = {r.master_ord: (r.keywords, r.rounds) for r in
           enrich.enrich_rounds(_master(spark), flaky, log_dir, max_rounds=3).collect()}
    assert got[1] == ("a, b", 0)
    assert got[2] == ("Blank one", 2)
    again = {r.master_ord: r.rounds for r in enrich.enrich_rounds(_master(spark), flaky, log_dir, 3).collect()}
    assert again == {k: v[1] for k, v in got.items()}


def test_apply_stored_latest_ok_wins(spark, sf001):
    import pandas as pd
    log = pd.read_parquet(os.path.join(sf001, "enrich_log.parquet"))
    master = spark.read.parquet(os.path.join(sf001, "pub_master.parquet"))
    stored = spark.read.parquet(os.path.join(sf001, "enrich_log.parquet"))
    out = {r.master_ord: r for r in enrich.apply_stored(master, stored).collect()}
    ok = log[(log.status == "ok") & (log.task == "keywords")].drop_duplicates("log_id")
    latest = ok.sort_values(["logged_at", "log_id"]).groupby("master_ord").tail(1)
    pm = pd.read_parquet(os.path.join(sf001, "pub_master.parquet")).set_index("master_ord")
    for _, row in latest.iterrows():
        if row.master_ord not in pm.index:
            continue
        kw = pm.loc[row.master_ord, "keywords"]
        pending = kw is None or (isinstance(kw, float)) or str(kw).strip() in ("", "!ERROR")
        if pending:
            assert out[row.master_ord].keywords == row.answer


def test_errors_before_the_first_blank_row_are_not_called(spark):
    """New rows have negative ids here, so the place in the table decides what comes first."""
    rows = spark.createDataFrame([(7, 0, "a", "", "!ERROR"), (-1, 1, "b", "", None), (8, 2, "c", "", "!ERROR")],
                                 "master_ord long, row_index long, title string, abstract string, keywords string")
    out = enrich.fill_keywords(rows, spark.createDataFrame([], enrich.LOG_SCHEMA), lambda title, abstract: f"about {title}",
                               new_output_dir(spark, "enrich-order"), order="row_index")
    assert {r.title: r.keywords for r in out.collect()} == {"a": "!ERROR", "b": "about b", "c": "about c"}


def _batches_stored(spark, log_dir):
    return spark.read.parquet(log_dir).select("__batch").distinct().count()


def _many(spark):
    return spark.range(200).selectExpr("id master_ord", "concat('t', id) title", "'' abstract", "string(null) keywords",
                                       "string(null) clean_title", "0 clean_data_flag")


def test_results_of_a_quick_model_are_stored_in_growing_batches(spark, monkeypatch):
    rows = _many(spark).select("master_ord", "title")
    call = lambda part: enrich.call_rows(part, lambda title: title, ["title"], "clean_title", "m")
    quick, slow = new_output_dir(spark, "quick-log"), new_output_dir(spark, "slow-log")
    monkeypatch.setattr(enrich, "STORED_AFTER", 1e9)
    assert enrich.append_results(spark, rows, call, quick, 25).select("master_ord").distinct().count() == 200
    monkeypatch.setattr(enrich, "STORED_AFTER", 0.0)
    assert enrich.append_results(spark, rows, call, slow, 25).select("master_ord").distinct().count() == 200
    assert (_batches_stored(spark, quick), _batches_stored(spark, slow)) == (4, 8)


def test_rounds_of_a_quick_model_store_few_batches(spark, monkeypatch):
    monkeypatch.setattr(enrich, "STORED_AFTER", 1e9)
    log_dir = new_output_dir(spark, "rounds-log")
    out = enrich.enrich_rounds(_many(spark), lambda title, abstract, round_no: title, log_dir, block_rows=25)
    assert out.where("keywords = concat('t', master_ord) and rounds = 1").count() == 200
    assert _batches_stored(spark, log_dir) == 4


def test_quickly_cleaned_titles_store_few_batches(spark, monkeypatch):
    monkeypatch.setattr(enrich, "STORED_AFTER", 1e9)
    log_dir = new_output_dir(spark, "titles-log")
    out = enrich.clean_titles(_many(spark), spark.createDataFrame([], enrich.LOG_SCHEMA), lambda title: title, log_dir, block_rows=25)
    assert out.where("clean_title = title and clean_data_flag = 1 and called").count() == 200
    assert _batches_stored(spark, log_dir) == 4


def test_quickly_found_keywords_store_few_batches(spark, monkeypatch):
    monkeypatch.setattr(enrich, "STORED_AFTER", 1e9)
    log_dir = new_output_dir(spark, "keywords-log")
    out = enrich.fill_keywords(_many(spark), spark.createDataFrame([], enrich.LOG_SCHEMA), lambda title, abstract: title, log_dir, block_rows=25)
    assert out.where("keywords = title and called").count() == 200
    assert _batches_stored(spark, log_dir) == 4


def test_an_empty_log_starts_no_python(spark):
    empty = enrich.read_log(spark, None)
    assert empty.columns == enrich.LOG_SCHEMA.names and empty.isEmpty()
    assert "ExistingRDD" not in empty._jdf.queryExecution().executedPlan().toString()


def test_cleaned_titles_join_pending_rows_once(spark):
    out = enrich.clean_titles(_many(spark), enrich.no_results(spark), lambda title: title, new_output_dir(spark, "title-joins"))
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_filled_keywords_join_pending_rows_once(spark):
    out = enrich.fill_keywords(_many(spark), enrich.no_results(spark), lambda title, abstract: title, new_output_dir(spark, "keyword-joins"))
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
