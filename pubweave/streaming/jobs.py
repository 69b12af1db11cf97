"""Structured Streaming versions of the incremental jobs.

Every job reads its input with ``readStream`` and writes through
``foreachBatch`` into a folder with one sub-folder per micro-batch id.  A batch
that is replayed after a restart overwrites exactly its own sub-folder, and the
stream's checkpoint records finished batches, so output is written once and
nothing is lost or repeated.  Readers merge the batch folders on read.

All state lives in Spark's state store, without a watermark because a row that
arrives late must still count.  The table of latest enrichment results is a streaming
aggregation in update mode.  Counts of distinct values, and the compaction of
responses, keep the values seen so far as keys of a streaming deduplication, so a
batch costs the same however many came before it.  For states larger than the executors'
memory, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB
provider.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pubweave.operators import enrich, merge
from pubweave.operators import keywords as kw
from pubweave.sources.payloads import OK
from pubweave.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

BATCH_COL = "batch_id"
#: What names a request whose responses are compacted.
REQUEST = ["source", "request_key", "page"]


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files landing in ``source_dir``, oldest first."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def batch_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder (replaces a partial earlier try)."""
    df.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))


def read_batches(spark: SparkSession, out_dir: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(out_dir)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _start(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- new exports

def start_new_exports(exports: DataFrame, master: DataFrame, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append to ``out_dir`` each streamed export row whose (name, merged title) is
    not in ``master`` (the master as it stood before the stream began)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = merge.with_merged_title(batch)
        new = merge.new_records(rows, merge.rows_with_keys_of(master, rows))
        write_batch(new.select("export_ord", "name", "title", "journal", "publication_date", "doi", "pub_type"),
                    out_dir, batch_id)

    return _start(exports, handle, checkpoint_dir, available_now)


def read_new_exports(spark: SparkSession, out_dir: str) -> DataFrame:
    df = read_batches(spark, out_dir)
    return df.drop(BATCH_COL)


# ---------------------------------------------------------------- latest-wins upserts

def start_enrich_results(log_stream: DataFrame, master: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep, per master row, the latest 'ok' result of each task in the state store;
    each batch upserts the master rows it touches.

    ``out_dir/results`` holds the latest results of the touched rows by batch and
    ``out_dir/master`` the new version of each touched master row, computed from
    all of that row's latest results, so the newest version of a row is complete.
    """
    spark = log_stream.sparkSession
    tasks = ("keywords", "clean_title")
    latest = log_stream.where(F.col("status") == "ok").groupBy("master_ord").agg(*[
        F.max(F.when(F.col("task") == task, F.struct("logged_at", "log_id", "answer"))).alias(task) for task in tasks])
    base = master.select("master_ord", "keywords", "clean_title", "clean_data_flag")

    def handle(batch: DataFrame, batch_id: int) -> None:
        each = F.explode(F.array(*[F.struct(F.lit(task).alias("task"), F.col(task).alias("last")) for task in tasks]))
        results = batch.select("master_ord", each.alias("r")).where("r.last is not null").select(
            "master_ord", "r.task", F.lit("ok").alias("status"), "r.last.*")
        write_batch(results, f"{out_dir}/results", batch_id)
        stored = spark.read.schema(results.schema).parquet(batch_path(f"{out_dir}/results", batch_id))
        rows = base.join(stored.select("master_ord").distinct(), "master_ord")
        write_batch(enrich.apply_stored(rows, stored), f"{out_dir}/master", batch_id)

    return _start(latest, handle, checkpoint_dir, available_now, mode="update")


def read_enrich_results(spark: SparkSession, out_dir: str, master: DataFrame) -> DataFrame:
    """The master with each upserted row replaced by its newest version."""
    base = master.select("master_ord", "keywords", "clean_title", "clean_data_flag")
    df = read_batches(spark, f"{out_dir}/master")
    if df is None:
        return base
    cols = ["keywords", "clean_title", "clean_data_flag"]
    newest = df.groupBy("master_ord").agg(F.max(F.struct(BATCH_COL, *cols)).alias("__n"))
    joined = base.join(newest, "master_ord", "left")
    return joined.select("master_ord", *[
        F.when(F.col("__n").isNotNull(), F.col(f"__n.{c}")).otherwise(F.col(c)).alias(c) for c in cols])


def start_response_compaction(responses: DataFrame, out_dir: str, checkpoint_dir: str,
                              available_now: bool = True) -> StreamingQuery:
    """Latest response per (source, request_key, page) with fetch and failure counts.

    The ids of responses seen so far are the only state.  Each batch writes what its new responses add to their requests."""
    once = responses.select(*REQUEST, "resp_id", "status", "fetched_at", F.length("body").cast("long").alias("body_chars")).dropDuplicates(
        ["resp_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(*REQUEST).agg(
            F.max(F.struct("fetched_at", "resp_id", "status", "body_chars")).alias("latest"),
            F.count(F.lit(1)).alias("fetches"), F.count_if(F.col("status") != OK).alias("failures")), out_dir, batch_id)

    return _start(once, handle, checkpoint_dir, available_now)


def read_response_compaction(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = read_batches(spark, out_dir).groupBy(*REQUEST).agg(
        F.max("latest").alias("latest"), *[F.sum(c).cast("long").alias(c) for c in ("fetches", "failures")])
    return latest.select(*REQUEST, *[f"latest.{c}" for c in ("resp_id", "status", "fetched_at", "body_chars")], "fetches", "failures")


# ---------------------------------------------------------------- counts with distinct values

def _start_increments(rows: DataFrame, keys: list[str], distinct: dict[str, Column], every: str | None, out_dir: str,
                      checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Per batch, write what its rows add to the counts of each group of ``keys``.

    ``distinct`` names counts of different values, nulls left out; ``every`` names a count of all rows, repeats included.
    One deduplication holds the values of all counts."""
    names = [*distinct, *([every] if every else [])]
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("count"), value.cast("string").alias("value"))
                                 for name, value in distinct.items()]))
    first = rows.select(*keys, values.alias("v")).select(*keys, "v.*").where("value is not null").dropDuplicates(
        [*keys, "count", "value"]).drop("value")
    added = first.unionByName(rows.select(*keys, F.lit(every).alias("count"))) if every else first

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(*keys).agg(*[F.count_if(F.col("count") == name).alias(name) for name in names]),
                    out_dir, batch_id)

    return _start(added, handle, checkpoint_dir, available_now)


def start_keyword_counts(master_stream: DataFrame, state_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keyword publication, author and row counts kept current as master rows arrive.

    Each batch writes what it adds to the counts of the keywords it touches.  Titles are kept as their digests, which take less room."""
    rows = kw.keyword_rows(master_stream, keep=("name", "title"))
    return _start_increments(rows, ["keyword"], {"publications": F.md5("title"), "authors": F.col("name")}, "rows",
                             f"{state_dir}/increments", checkpoint_dir, available_now)


def read_keyword_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    inc = read_batches(spark, f"{state_dir}/increments")
    return inc.groupBy("keyword").agg(*[F.sum(c).cast("long").alias(c) for c in ("publications", "authors", "rows")])


def start_daily_fetch_counts(responses: DataFrame, state_dir: str, checkpoint_dir: str,
                             available_now: bool = True) -> StreamingQuery:
    """Responses, failures and distinct keys per (UTC day, source), late rows included.

    A response logged again is a copy and counts once."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    counts = {"responses": F.col("resp_id"), "failures": F.when(F.col("status") != OK, F.col("resp_id")),
              "keys": F.col("request_key")}
    return _start_increments(responses.withColumn("day", day), ["day", "source"], counts, None,
                             f"{state_dir}/increments", checkpoint_dir, available_now)


def read_daily_fetch_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    inc = read_batches(spark, f"{state_dir}/increments")
    return inc.groupBy("day", "source").agg(*[F.sum(c).cast("long").alias(c)
                                              for c in ("responses", "failures", "keys")])
