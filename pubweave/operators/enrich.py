"""Resumable enrichment of master rows by a user-supplied function (a model or a
tagging service client).

Calls are paid and not deterministic, while Spark may recompute a plan or retry
a task.  So every call result is first appended to an enrichment log (a Parquet
folder), then read back, and only the stored result is used.  A rerun with the
same log skips every row that already has a stored success, so a stopped run
resumes without repeating successful calls.  Calls run in ``mapInArrow`` over
the pending rows only; the number of partitions bounds concurrency.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubweave.functions.text import utrim
from pubweave.operators.cleaning import ERROR_MARK, keywords_blank, keywords_error
from pubweave.runtime import new_output_dir

log = logging.getLogger(__name__)

#: Seconds of calls that may be stored together, and so be lost when a run is stopped.
STORED_AFTER = 20.0

LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("master_ord", T.LongType()),
    T.StructField("task", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("answer", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

_CALL_SCHEMA = T.StructType([f for f in LOG_SCHEMA.fields if f.name != "log_id"])


def message(role: str, content: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def keyword_messages(system_text: str, title: str = "title", abstract: str = "abstract") -> Column:
    """System text, then 'Title: <title>\\nAbstract: <abstract>' (nulls as '')."""
    user = F.concat(F.lit("Title: "), F.coalesce(title, F.lit("")), F.lit("\nAbstract: "),
                    F.coalesce(abstract, F.lit("")))
    return F.array(message("system", F.lit(system_text)), message("user", user))


def title_messages(system_text: str, title: str = "title") -> Column:
    return F.array(message("system", F.lit(system_text)), message("user", F.coalesce(title, F.lit(""))))


def no_results(spark: SparkSession) -> DataFrame:
    """An empty log that starts no Python workers."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields])


def read_log(spark: SparkSession, path: str | None) -> DataFrame:
    """The results stored under ``path`` (an empty table when nothing is stored yet)."""
    if path:
        try:
            return spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_SCHEMA.names)
        except AnalysisException as exc:
            # A log folder that no run has written yet holds no results.
            if "PATH_NOT_FOUND" not in str(exc):
                raise
    return no_results(spark)


def latest_ok(results: DataFrame, task: str) -> DataFrame:
    """(master_ord, answer): per row, the 'ok' result with the latest logged_at, ties
    by higher log_id; rows logged twice count once and errors never undo a success."""
    ok = results.where((F.col("task") == task) & (F.col("status") == "ok"))
    return ok.groupBy("master_ord").agg(
        F.max(F.struct("logged_at", "log_id", "answer"))["answer"].alias("answer"), F.lit(True).alias("found"))


def call_rows(rows: DataFrame, fn: Callable, inputs: list[str], task: str, model: str,
              attempts: int = 2, backoff: float = 0.0, round_no: int | None = None) -> DataFrame:
    """Call ``fn`` once per row (retrying failures up to ``attempts`` with linear
    back-off); one result row per call: status 'ok' with the answer, or 'error'.

    ``inputs`` are passed positionally with nulls as ''; when ``round_no`` is given
    it is passed last and recorded as the attempt number.
    """

    def called(args: list) -> tuple[int, str, str | None]:
        for tried in range(1, attempts + 1):
            try:
                answer = fn(*args)
                return tried, "ok", None if answer is None else str(answer)
            except Exception:
                # A failed call is recorded as an error result, not raised.
                if backoff and tried < attempts:
                    time.sleep(backoff * tried)
        return attempts, "error", None

    def run(batches):
        for batch in batches:
            ids, *columns = batch.columns
            given = [["" if v is None else v for v in column.to_pylist()] for column in columns]
            if round_no is not None:
                given.append([round_no] * len(ids))
            results, at = [], []
            for args in zip(*given):
                results.append(called(args))
                at.append(time.time_ns() // 1000)
            tried, status, answers = zip(*results) if results else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([task] * len(ids), pa.string()),
                pa.array(tried if round_no is None else [round_no] * len(ids), pa.int32()), pa.array(status, pa.string()),
                pa.array(answers, pa.string()), pa.array([model] * len(ids), pa.string()), pa.array(at, pa.timestamp("us", "UTC")),
            ], names=_CALL_SCHEMA.names)

    return rows.select(F.col("master_ord").cast("long"), *inputs).mapInArrow(run, _CALL_SCHEMA)


def call_queue(spark: SparkSession, rows: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """``rows`` with their ``block``, and the number of blocks of about ``block_rows``.

    Each block is stored in a folder of its own, so reading one doesn't read the others.
    """
    todo, queue = new_output_dir(spark, "pending-calls"), new_output_dir(spark, "call-queue")
    rows.write.parquet(todo)
    pending = spark.read.parquet(todo)
    blocks = -(-pending.count() // block_rows)
    number = F.pmod(F.xxhash64("master_ord"), F.lit(max(blocks, 1)))
    pending.withColumn("block", number).repartition("block").write.partitionBy("block").parquet(queue)
    stored = T.StructType([*pending.schema.fields, T.StructField("block", T.LongType())])
    return spark.read.schema(stored).parquet(queue), blocks


def append_results(spark: SparkSession, rows: DataFrame, call: Callable[[DataFrame], DataFrame], log_dir: str,
                   block_rows: int) -> DataFrame:
    """Call a model for ``rows`` and return the results, as stored in the log folder.

    Rows are called in blocks of about ``block_rows``, and results are stored before the next calls start.  While that takes
    less than half of ``STORED_AFTER`` seconds, twice as many blocks are called the next time, so a quick model
    isn't slowed down by storing and a stopped run of a slow one loses one block at most.
    """
    pending, blocks = call_queue(spark, rows, block_rows)
    stamps = []
    begin, together = 0, 1
    while begin < blocks:
        started = time.monotonic()
        stamps.append(time.time_ns() // 1000)
        batch = F.lit(stamps[-1])
        # The stored answer is the trimmed text that is applied, so a reused result equals a fresh one.
        own = pending.where(F.col("block").between(begin, begin + together - 1)).drop("block")
        calls = call(own.repartition(spark.sparkContext.defaultParallelism)).withColumn("answer", utrim("answer"))
        stamped = calls.withColumn(
            "log_id", F.abs(F.xxhash64(batch, "master_ord", "task", "attempt", "logged_at"))
        ).withColumn("__batch", batch)
        stamped.select(*LOG_SCHEMA.names, "__batch").write.mode("append").partitionBy("__batch").parquet(log_dir)
        begin += together
        if time.monotonic() - started < STORED_AFTER / 2:
            together *= 2
    if not stamps:
        return no_results(spark)
    schema = T.StructType([*LOG_SCHEMA.fields, T.StructField("__batch", T.LongType())])
    return spark.read.schema(schema).parquet(log_dir).where(F.col("__batch") >= stamps[0]).select(*LOG_SCHEMA.names)


def with_answers(master: DataFrame, pending: Column, task: str, stored: DataFrame, call: Callable[[DataFrame], DataFrame] | None,
                 inputs: list[str], log_dir: str, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """The pending rows with ``__status`` and ``__answer`` (null without a result) and ``called``, and the other rows as they are.

    A stored success is reused, and ``call`` answers the other pending rows.  Only pending rows are joined with results.
    """
    spark = master.sparkSession
    pending = F.coalesce(pending, F.lit(False))
    waiting = master.where(pending)
    done = latest_ok(stored.unionByName(read_log(spark, log_dir)), task).select(
        "master_ord", F.lit("ok").alias("__status"), F.col("answer").alias("__answer"), F.lit(False).alias("called"))
    results = done
    if call is not None:
        to_call = waiting.select("master_ord", *inputs).join(done, "master_ord", "left_anti")
        fresh = append_results(spark, to_call, call, log_dir, block_rows).groupBy("master_ord").agg(
            F.max(F.struct("logged_at", "log_id", "status", "answer")).alias("n"))
        results = done.unionByName(fresh.select(
            "master_ord", F.col("n.status").alias("__status"), utrim("n.answer").alias("__answer"), F.lit(True).alias("called")))
    return waiting.join(results, "master_ord", "left").withColumn("called", F.coalesce("called", F.lit(False))), master.where(~pending)


def fill_keywords(master: DataFrame, stored: DataFrame, fn: Callable | None, log_dir: str,
                  model: str = "model", attempts: int = 2, backoff: float = 0.0, block_rows: int = 2000,
                  order: str = "master_ord") -> DataFrame:
    """Keyword enrichment: rows from the first blank row on (by ``order``) that are blank or
    '!ERROR' are pending; a stored success is reused; other pending rows are called.

    Returns the master's columns with updated ``keywords`` and a ``called`` flag.
    """
    blank, error = keywords_blank("keywords"), keywords_error("keywords")
    start = master.where(blank).agg(F.min(order)).first()[0]
    pending = F.lit(False) if start is None else (F.col(order) >= F.lit(start)) & (blank | error)
    inputs = ["title", "abstract"]
    answered, others = with_answers(master, pending, "keywords", stored, fn and (lambda rows: call_rows(
        rows, fn, inputs, "keywords", model, attempts, backoff)), inputs, log_dir, block_rows)
    status = F.col("__status")
    keywords = F.when(status == "ok", F.col("__answer")).when(status.isNotNull(), F.lit(ERROR_MARK)).otherwise(F.col("keywords"))
    return answered.withColumn("keywords", keywords).select(*master.columns, "called").unionByName(
        others.withColumn("called", F.lit(False)))


def clean_titles(master: DataFrame, stored: DataFrame, fn: Callable | None, log_dir: str,
                 model: str = "model", attempts: int = 2, backoff: float = 0.0, block_rows: int = 2000) -> DataFrame:
    """Title cleaning: rows with a null or 0 flag are pending; a stored success is
    reused; other pending rows are called.  Success writes ``clean_title`` and flag 1;
    failure sets flag 0 and keeps ``clean_title``.  ``title`` never changes."""
    flag = F.col("clean_data_flag")
    pending = flag.isNull() | (flag.cast("double") == 0)
    answered, others = with_answers(master, pending, "clean_title", stored, fn and (lambda rows: call_rows(
        rows, fn, ["title"], "clean_title", model, attempts, backoff)), ["title"], log_dir, block_rows)
    status = F.col("__status")
    return answered.withColumns({
        "clean_title": F.when(status == "ok", F.col("__answer")).otherwise(F.col("clean_title")),
        "clean_data_flag": F.when(status == "ok", F.lit(1)).when(status.isNotNull(), F.lit(0)).otherwise(flag).cast("int"),
    }).select(*master.columns, "called").unionByName(
        others.withColumns({"clean_data_flag": flag.cast("int"), "called": F.lit(False)}))


def apply_stored(master: DataFrame, stored: DataFrame) -> DataFrame:
    """Apply the latest stored successes without any call: keywords where they are
    blank or '!ERROR', clean titles (flag 1) where the flag is null or 0."""
    kw = latest_ok(stored, "keywords").withColumnRenamed("answer", "__kw").withColumnRenamed("found", "__hk")
    ct = latest_ok(stored, "clean_title").withColumnRenamed("answer", "__ct").withColumnRenamed("found", "__hc")
    j = master.join(kw, "master_ord", "left").join(ct, "master_ord", "left")
    kw_pending = keywords_blank("keywords") | keywords_error("keywords")
    flag = F.col("clean_data_flag")
    t_pending = flag.isNull() | (flag.cast("double") == 0)
    return j.withColumns({
        "keywords": F.when(kw_pending & F.col("__hk").isNotNull(), F.col("__kw")).otherwise(F.col("keywords")),
        "clean_title": F.when(t_pending & F.col("__hc").isNotNull(), F.col("__ct")).otherwise(F.col("clean_title")),
        "clean_data_flag": F.when(t_pending & F.col("__hc").isNotNull(), F.lit(1)).otherwise(flag).cast("int"),
    }).select(*master.columns)


def enrich_rounds(master: DataFrame, fn: Callable, log_dir: str, max_rounds: int = 3,
                  model: str = "model", block_rows: int = 2000) -> DataFrame:
    """Repeat keyword calls over still-failing rows, one call per pending row per
    round, until nothing is pending or ``max_rounds`` is reached.

    The log is the state: a row's rounds so far are its logged results, so a
    rerun with the same ``log_dir`` continues at the round and rows where a
    stopped run left off.  Returns master_ord, keywords and rounds.
    """
    spark = master.sparkSession
    base = master.select("master_ord", "title", "abstract", "keywords").withColumn(
        "__pending0", keywords_blank("keywords") | keywords_error("keywords"))
    for round_no in range(1, max_rounds + 1):
        hist = read_log(spark, log_dir).where(F.col("task") == "keywords")
        state = hist.groupBy("master_ord").agg(
            F.count(F.lit(1)).alias("__rounds"), F.max(F.col("status") == "ok").alias("__ok"))
        cur = base.join(state, "master_ord", "left")
        todo = cur.where(F.col("__pending0") & ~F.coalesce("__ok", F.lit(False))
                         & (F.coalesce("__rounds", F.lit(0)) == round_no - 1))
        written = append_results(spark, todo.select("master_ord", "title", "abstract"), lambda rows, n=round_no: call_rows(
            rows, fn, ["title", "abstract"], "keywords", model, attempts=1, round_no=n), log_dir, block_rows)
        n = written.count()
        log.info("enrichment round %d: %d calls", round_no, n)
        if n == 0:
            still = cur.where(F.col("__pending0") & ~F.coalesce("__ok", F.lit(False))
                              & (F.coalesce("__rounds", F.lit(0)) >= round_no)).limit(1).count()
            if still == 0:
                break
    hist = read_log(spark, log_dir).where(F.col("task") == "keywords")
    final = hist.groupBy("master_ord").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.max(F.when(F.col("status") == "ok", F.struct("attempt", "answer")))["answer"].alias("__ans"))
    out = base.join(final, "master_ord", "left")
    keywords = (
        F.when(F.col("__ans").isNotNull(), utrim("__ans"))
        .when(F.col("rounds").isNotNull(), F.lit(ERROR_MARK))
        .otherwise(F.col("keywords"))
    )
    return out.select("master_ord", keywords.alias("keywords"),
                      F.coalesce("rounds", F.lit(0)).cast("int").alias("rounds"))
