"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in a shuffled but repeatable order.  A document's virtual finish
time is the number of words its source has sent up to it, divided by the source's target.  Sorting
all documents by that time interleaves the sources in proportion to their targets, so the list can
be cut at the total budget and every source has then delivered about its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubweave.llm.columns import word_count
from pubweave.operators.ordering import dense_index
from pubweave.runtime import new_output_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the checkpoint folder and read it back."""
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_total(df: DataFrame, group: list[str], bucket: Column, order: list, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` up to and with each row, in ``order`` within ``group``.

    ``bucket`` must not decrease along the order.  Rows are summed inside (group, bucket) and a
    small table of bucket sums carries the totals over, so one large group is spread over tasks.
    """
    cut = df.withColumn("__bucket", bucket)
    sums = cut.groupBy(*group, "__bucket").agg(F.sum(value).alias("__sum"))
    before = sums.select(
        *[F.col(g).alias(f"__{g}") for g in group], F.col("__bucket").alias("__of"),
        F.coalesce(F.sum("__sum").over(
            Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
        ), F.lit(0)).alias("__before"),
    )
    match = F.col("__bucket") == F.col("__of")
    for g in group:
        match &= F.col(g).eqNullSafe(F.col(f"__{g}"))
    inner = F.sum(value).over(
        Window.partitionBy(*group, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return cut.withColumn("__inner", inner).join(before, match).withColumn(
        out, F.col("__inner") + F.col("__before")
    ).drop("__bucket", "__inner", "__before", "__of", *[f"__{g}" for g in group])


def cyclic_weights(sources: DataFrame, source: str, weights=(1, 2, 3)) -> DataFrame:
    """Give the sources the weights in turn, in the order of their names' code points, null last."""
    ranked = dense_index(sources, [F.col(source).isNull(), F.col(source)], "__rank")
    choice = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("__rank") % len(weights) + 1).cast("int"))
    return ranked.withColumn("weight", choice).drop("__rank")


def share_targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Add ``target``: the budget shared by weight, at most ``max_passes`` times each source's size.

    What a full source cannot take is shared again among the others.  Each step is one aggregate
    over the sources that returns one row.  ``sources`` has ``source_size`` and ``weight``.
    """
    limit = F.col("source_size") * max_passes
    level, full = 0.0, -1
    while True:
        is_full = limit <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.sum(F.when(is_full, limit).otherwise(0)).alias("taken"), F.sum(F.when(is_full, 1).otherwise(0)).alias("full"),
            F.sum(F.when(~is_full, F.col("weight"))).alias("open"),
        ).first()
        if not row["open"] or row["full"] == full:
            break
        full = row["full"]
        level = max(level, (budget - row["taken"]) / row["open"])
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(level)))


def mix_sources(
    docs: DataFrame, source: str = "source", text: str = "text", weights=(1, 2, 3), max_passes: int = 3
) -> DataFrame:
    """Every row of ``docs`` without its text, with how often the mix takes it.

    Adds ``row_key`` (hash of id, source and text), ``size`` (words), ``source_size``, ``target``
    (words wanted of the source), ``passes`` (times the row is taken, 0 to ``max_passes``) and
    ``taken`` (``passes * size``).  The budget is the size of the whole table.

    Rows alike in id, source and text share one place in the queue.  The order depends on the rows
    alone, so reruns agree.  Null sources form one source, a null text has size 0, and documents of
    size 0 are taken 0 times.  Input columns that carry a name of the result are replaced.
    """
    spark = docs.sparkSession
    added = {"row_key", "size", "source_size", "weight", "target", "passes", "taken"}
    rest = [c for c in docs.columns if c not in added and c != text]
    sized = stored(docs.select(
        *rest, row_key(docs, source, text).alias("row_key"), word_count(F.col(text)).alias("size")
    ), "sizes")
    sources = stored(cyclic_weights(sized.groupBy(source).agg(F.sum("size").alias("source_size")), source, weights), "sources")
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = stored(share_targets(sources, budget, max_passes), "targets")

    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    queue = sized.where("size > 0").groupBy(source, "row_key").agg(F.sum("size").alias("amount"))
    # keys are uniform, so equal ranges of keys hold about equally many rows
    key_range = F.floor(F.col("row_key") / F.lit(2.0**64 / buckets)).cast("long")
    queue = running_total(queue, [source], key_range, ["row_key"], "amount", "sent")
    goal = targets.select(F.col(source).alias("__goal"), "source_size", "target")
    sends = queue.join(goal, queue[source].eqNullSafe(goal["__goal"])).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1)))
    ).withColumn("sent", F.col("sent") + F.col("pass") * F.col("source_size"))
    sends = sends.where(F.col("sent") - F.col("amount") < F.col("target")).withColumn(
        "finish", F.col("sent") / F.col("target")
    )
    time_range = F.when(F.col("finish") <= 2, F.floor(F.col("finish") * buckets)).otherwise(
        2 * buckets + F.floor(16 * F.log2("finish"))
    ).cast("long")
    sends = running_total(
        sends.select("row_key", "amount", "finish", "pass"), [], time_range, ["finish", "row_key", "pass"], "amount", "total"
    )
    chosen = stored(
        sends.where(F.col("total") <= budget).groupBy("row_key").agg(F.count(F.lit(1)).alias("passes")), "chosen"
    )
    return (
        sized.join(chosen, "row_key", "left")
        .join(F.broadcast(goal) if sources.count() < 10_000 else goal, F.col(source).eqNullSafe(F.col("__goal")), "left")
        .drop("__goal")
        .withColumn("passes", F.coalesce("passes", F.lit(0)))
        .withColumn("taken", F.col("passes") * F.col("size"))
    )


def row_key(docs: DataFrame, source: str = "source", text: str = "text") -> Column:
    """Hash that tells rows apart and shuffles them: of the id, the source and the whole text."""
    ids = [F.col(c) for c in ("doc_id",) if c in docs.columns]
    return F.xxhash64(*ids, F.coalesce(source, F.lit("")), F.coalesce(text, F.lit("")))


def take_mixed(docs: DataFrame, plan: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as its ``passes`` say, with all their columns."""
    passes = plan.where("passes > 0").groupBy("row_key").agg(F.max("passes").alias("passes"))
    keyed = docs.select(F.struct("*").alias("row"), row_key(docs, source, text).alias("row_key"))
    return keyed.join(passes, "row_key").select("row", F.explode(F.sequence(F.lit(1), F.col("passes").cast("int")))).select("row.*")
