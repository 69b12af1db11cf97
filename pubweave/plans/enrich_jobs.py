"""Enrichment jobs: prompts, model keywords, model title cleaning, tagging-service
keywords, resuming from stored results, and the full restartable refresh.

Model functions are supplied by the caller; the library ships no model client.
Each job writes the updated master as a new table below the checkpoint folder.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubweave.operators import cleaning, enrich
from pubweave.operators import keywords as kw
from pubweave.plans.merge_jobs import merge_master, write_table
from pubweave.runtime import new_output_dir
from pubweave.sources import payloads
from pubweave.sources.tables import read_table

log = logging.getLogger(__name__)

#: Default instructions sent with each request, one per task.
KEYWORD_SYSTEM_TEXT = (
    "You assign subject keywords to research articles. Answer with a comma-separated list of "
    "keywords for the article below, or NA when none applies."
)
TITLE_SYSTEM_TEXT = (
    "You tidy research article titles. Answer with the bare title of the article below: leave out author names, "
    "journal names and dates, and correct capitalisation, spacing and punctuation. Add nothing."
)


def _master(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pub_master")


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "enrich_log").select(*enrich.LOG_SCHEMA.names)


def build_prompts(spark: SparkSession, base_dir: str, sys_keywords: str = KEYWORD_SYSTEM_TEXT,
                  sys_titles: str = TITLE_SYSTEM_TEXT) -> DataFrame:
    """Model input messages for every row pending keyword or title enrichment."""
    master = _master(spark, base_dir).select("master_ord", "title", "abstract", "keywords", "clean_data_flag")
    kw_rows = cleaning.pending_keywords(master).select(
        "master_ord", F.lit("keywords").alias("task"), enrich.keyword_messages(sys_keywords).alias("messages"))
    title_rows = cleaning.pending_titles(master).select(
        "master_ord", F.lit("clean_title").alias("task"), enrich.title_messages(sys_titles).alias("messages"))
    return kw_rows.unionByName(title_rows)


def model_keywords(spark: SparkSession, base_dir: str, fn: Callable[[str, str], str],
                   log_dir: str | None = None, model: str = "model", attempts: int = 2,
                   backoff: float = 0.0) -> DataFrame:
    """Fill blank keywords with ``fn(title, abstract)``, reusing stored results.

    Pass the same ``log_dir`` to a rerun to resume a stopped run.
    """
    log_dir = log_dir or new_output_dir(spark, "enrich-log")
    out = enrich.fill_keywords(_master(spark, base_dir), _stored(spark, base_dir), fn, log_dir, model,
                               attempts, backoff)
    written = write_table(spark, out, "master-keywords")
    return written.select("master_ord", "keywords", "called")


def model_clean_titles(spark: SparkSession, base_dir: str, fn: Callable[[str], str],
                       log_dir: str | None = None, model: str = "model", attempts: int = 2,
                       backoff: float = 0.0) -> DataFrame:
    """Write ``fn(title)`` to ``clean_title`` for rows not yet cleaned, reusing stored results."""
    log_dir = log_dir or new_output_dir(spark, "enrich-log")
    out = enrich.clean_titles(_master(spark, base_dir), _stored(spark, base_dir), fn, log_dir, model,
                              attempts, backoff)
    written = write_table(spark, out, "master-titles")
    return written.select("master_ord", "title", "clean_title", "clean_data_flag", "called")


def service_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill blank keywords from recorded tagging-service responses; a failed response
    marks the row '!ERROR', which this job never retries."""
    master = _master(spark, base_dir)
    resp = payloads.distinct_responses(
        read_table(spark, base_dir, "api_responses").where(F.col("source") == "mesh_service"))
    latest = resp.groupBy("request_key").agg(
        F.max(F.struct("fetched_at", "resp_id", "status", "body")).alias("__r"))
    terms = payloads.service_terms(F.col("__r.body"))
    service = latest.select(
        F.col("request_key").alias("__key"),
        F.when(F.col("__r.status") != payloads.OK, F.lit(cleaning.ERROR_MARK))
        .otherwise(F.coalesce(F.array_join(terms, ", "), F.lit(""))).alias("__kw"),
    )
    joined = master.join(service, F.col("master_ord").cast("string") == F.col("__key"), "left")
    pending = cleaning.keywords_blank("keywords")
    out = joined.withColumn(
        "keywords", F.when(pending & F.col("__key").isNotNull(), F.col("__kw")).otherwise(F.col("keywords"))
    ).select(*master.columns)
    return write_table(spark, out, "master-service-keywords").select("master_ord", "keywords")


def resume_from_enrich_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the latest stored successes to the master without any new call."""
    out = enrich.apply_stored(_master(spark, base_dir), _stored(spark, base_dir))
    return write_table(spark, out, "master-resumed").select("master_ord", "keywords", "clean_title",
                                                            "clean_data_flag")


def enrich_until_complete(spark: SparkSession, base_dir: str, fn: Callable[[str, str, int], str],
                          max_rounds: int = 3, log_dir: str | None = None, model: str = "model") -> DataFrame:
    """Keyword rounds over still-failing rows until none is pending or ``max_rounds``."""
    log_dir = log_dir or new_output_dir(spark, "enrich-rounds")
    out = enrich.enrich_rounds(_master(spark, base_dir), fn, log_dir, max_rounds, model)
    return write_table(spark, out, "master-rounds")


def full_refresh(spark: SparkSession, base_dir: str, keyword_fn: Callable[[str, str], str],
                 title_fn: Callable[[str], str], log_dir: str | None = None,
                 model: str = "model") -> DataFrame:
    """Merge, fill keywords, write the keyword bridge table, clean titles.

    Every step's result is a written table, and model results go to the log
    first, so rerunning with the same ``log_dir`` after a stop repeats no
    successful call.  Rows appended from exports have no master id yet; they are
    keyed by ``-(export_ord + 1)`` in the log.  Returns the refreshed master; the
    bridge table is written beside it (its path is logged).
    """
    log_dir = log_dir or new_output_dir(spark, "refresh-log")
    merged, keys = merge_master(spark, base_dir)
    merged = write_table(spark, merged, "refresh-merged")
    keyed = merged.withColumnRenamed("master_ord", "__master_ord").withColumn(
        "master_ord", F.coalesce(F.col("__master_ord"), -(F.col("export_ord") + 1)))
    stored = _stored(spark, base_dir)
    with_kw = write_table(spark, enrich.fill_keywords(keyed, stored, keyword_fn, log_dir, model, order="row_index").drop("called"),
                          "refresh-keywords")
    bridge = kw.keyword_bridge_table(with_kw, order="row_index")
    bridge_table = write_table(spark, bridge, "refresh-bridge")
    log.info("keyword bridge rows: %d", bridge_table.count())
    cleaned = enrich.clean_titles(with_kw, stored, title_fn, log_dir, model).drop("called")
    final = cleaned.drop("master_ord").withColumnRenamed("__master_ord", "master_ord").select(*merged.columns)
    return write_table(spark, final, "refresh-master")


# Reference SQL (DuckDB, tables as views under their names) stating what the job returns.
_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]"

RESUME_FROM_ENRICH_LOG_SQL = f"""
WITH ok AS (SELECT master_ord, task, arg_max_null(answer, (logged_at, log_id)) AS answer
            FROM enrich_log WHERE status = 'ok' GROUP BY master_ord, task)
SELECT m.master_ord,
  CASE WHEN (m.keywords IS NULL OR regexp_replace(m.keywords, '^{_WS}+|{_WS}+$', '', 'g') IN ('', '!ERROR'))
        AND k.master_ord IS NOT NULL THEN k.answer ELSE m.keywords END AS keywords,
  CASE WHEN (m.clean_data_flag IS NULL OR m.clean_data_flag = 0) AND c.master_ord IS NOT NULL
       THEN c.answer ELSE m.clean_title END AS clean_title,
  CASE WHEN (m.clean_data_flag IS NULL OR m.clean_data_flag = 0) AND c.master_ord IS NOT NULL
       THEN 1 ELSE m.clean_data_flag END AS clean_data_flag
FROM pub_master m
LEFT JOIN ok k ON k.master_ord = m.master_ord AND k.task = 'keywords'
LEFT JOIN ok c ON c.master_ord = m.master_ord AND c.task = 'clean_title'
"""
