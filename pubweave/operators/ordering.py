"""Order-dependent building blocks that stay distributed and skew-safe.

Publication exports carry a unique line-order column (``*_ord``).  Everything
that depends on row order takes that column explicitly:

* :func:`first_per_key` keeps the first row of each key tuple with a hash
  aggregate (``min`` of a struct that starts with the order), so Spark combines
  map-side and a key holding a third of the rows never lands whole in one task.
* :func:`dense_index` numbers rows 0..n-1 in a total order without a
  single-partition window: rows are range-partitioned on the order, each
  partition is counted, and partition offsets (one small row per partition)
  are added back.
* :func:`fill_from_neighbours` fills nulls from the nearest earlier, else later,
  non-null value of the same group, with groups cut into order-range chunks so a
  hot group is scanned by many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubweave.functions.text import col_
from pubweave.runtime import checkpoint_root


def null_safe_match(left: DataFrame, right: DataFrame, keys, right_keys=None) -> Column:
    """Join condition: every key equal, null equal to null.

    Spark still plans this as an equi-join (hash or sort-merge), not a nested loop.
    """
    right_keys = right_keys or keys
    return reduce(
        lambda a, b: a & b,
        [left[lk].eqNullSafe(right[rk]) for lk, rk in zip(keys, right_keys)],
    )


def first_per_key(df: DataFrame, keys, order, prefer: Column | None = None) -> DataFrame:
    """First row per key tuple by ``order`` (nulls in keys form their own group).

    ``prefer`` is an optional boolean column; rows where it is true win over rows
    where it is false before the order is consulted.  Implemented as a grouped
    ``min`` over a struct so the aggregation is partial (map-side) and
    deterministic, unlike ``dropDuplicates``.
    """
    keys = list(keys)
    order = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys]
    sort_fields = []
    if prefer is not None:
        sort_fields.append((~prefer).alias("__pref"))
    sort_fields += [F.col(o).alias(f"__o{i}") for i, o in enumerate(order)]
    packed = F.struct(*sort_fields, F.struct(*[F.col(c) for c in rest]).alias("__row"))
    out = df.groupBy(*keys).agg(F.min(packed).alias("__first"))
    return out.select(*keys, *[F.col(f"__first.__row.{c}").alias(c) for c in rest]).select(*df.columns)


def dense_index(df: DataFrame, order, out: str = "row_index", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = number of rows before this one in the total order ``order``.

    The order must be total (end it with a unique column).  Range partitioning
    keeps each partition bounded; the per-partition counts table has one row per
    partition and is the only thing broadcast, so the plan holds at any size.
    The range-partitioned, position-tagged rows are materialised once with a
    reliable ``checkpoint()`` (in the session's checkpoint folder), so the
    counting pass and the numbering pass see the same partitions, also after an
    executor is lost.
    """
    order_cols = [col_(o) for o in ([order] if isinstance(order, (str, Column)) else order)]
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("__part", F.shiftright(F.col("__mid"), 33)).withColumn(
        "__pos", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__off",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__part", "__off")
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(out, (F.col("__off") + F.col("__pos")).cast("long"))
        .drop("__mid", "__part", "__pos", "__off")
    )


def fill_from_neighbours(
    df: DataFrame, group: str, order, columns, chunk_span: int = 1 << 20
) -> DataFrame:
    """Fill each null in ``columns`` with the nearest earlier non-null value of the
    same ``group`` (by ``order``), else the nearest later one.

    ``order`` is one column name or a list; it must be total within a group and
    its last column numeric.  Rows whose group is null keep their own values.
    Groups are cut into chunks of ``chunk_span`` consecutive values of the last
    order column; windows run per (group, chunk), and the carry between chunks
    comes from a per-chunk summary table, so a group holding a large share of
    the rows is spread over many tasks.
    """
    columns = list(columns)
    order = [order] if isinstance(order, str) else list(order)
    chunk_cols = [f"__c{i}" for i in range(len(order))]
    chunked = df.withColumns(
        {**{chunk_cols[i]: F.col(o) for i, o in enumerate(order[:-1])},
         chunk_cols[-1]: F.floor(F.col(order[-1]) / F.lit(chunk_span)).cast("long")}
    )
    part = [group, *chunk_cols]
    w_past = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    w_future = Window.partitionBy(*part).orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    inner = chunked.select(
        "*",
        *[F.last(c, ignorenulls=True).over(w_past).alias(f"__fwd_{i}") for i, c in enumerate(columns)],
        *[F.first(c, ignorenulls=True).over(w_future).alias(f"__bwd_{i}") for i, c in enumerate(columns)],
    )
    summary_aggs = []
    ord_struct = F.struct(*[F.col(o) for o in order])
    for i, c in enumerate(columns):
        tagged = F.when(F.col(c).isNotNull(), F.struct(ord_struct.alias("o"), F.col(c).alias("v")))
        summary_aggs.append(F.max(tagged)["v"].alias(f"__last_{i}"))
        summary_aggs.append(F.min(tagged)["v"].alias(f"__first_{i}"))
    summary = chunked.where(F.col(group).isNotNull()).groupBy(*part).agg(*summary_aggs)
    w_before = Window.partitionBy(group).orderBy(*chunk_cols).rowsBetween(Window.unboundedPreceding, -1)
    w_after = Window.partitionBy(group).orderBy(*chunk_cols).rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(
        *part,
        *[F.last(f"__last_{i}", ignorenulls=True).over(w_before).alias(f"__cin_{i}") for i in range(len(columns))],
        *[F.first(f"__first_{i}", ignorenulls=True).over(w_after).alias(f"__cout_{i}") for i in range(len(columns))],
    )
    joined = inner.join(carry, part, "left")
    filled = {
        c: F.when(F.col(group).isNull(), F.col(c)).otherwise(
            F.coalesce(F.col(c), F.col(f"__fwd_{i}"), F.col(f"__cin_{i}"), F.col(f"__bwd_{i}"), F.col(f"__cout_{i}"))
        )
        for i, c in enumerate(columns)
    }
    return joined.withColumns(filled).select(*df.columns)


def previous_non_null(
    df: DataFrame, order: str, column: str, out: str, group: str | None = None, chunk_span: int = 1 << 20
) -> DataFrame:
    """Add ``out`` = ``column`` of the nearest strictly earlier row (by ``order``,
    within ``group`` when given) where it is non-null.

    The same chunked scan as :func:`fill_from_neighbours`: windows per order-range
    chunk, plus a carry from a one-row-per-chunk summary, so even an ungrouped
    scan over the whole table runs in parallel.
    """
    gcols = [group] if group else []
    chunked = df.withColumn("__chunk", F.floor(F.col(order) / F.lit(chunk_span)).cast("long"))
    w_before = (
        Window.partitionBy(*gcols, "__chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    inner = chunked.withColumn("__in", F.last(column, ignorenulls=True).over(w_before))
    tagged = F.when(F.col(column).isNotNull(), F.struct(F.col(order).alias("o"), F.col(column).alias("v")))
    summary = chunked.groupBy(*gcols, "__chunk").agg(F.max(tagged)["v"].alias("__last"))
    w_chunks = Window.partitionBy(*gcols).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*gcols, "__chunk", F.last("__last", ignorenulls=True).over(w_chunks).alias("__cin"))
    joined = inner.join(carry, [*gcols, "__chunk"], "left")
    return joined.withColumn(out, F.coalesce("__in", "__cin")).drop("__chunk", "__in", "__cin")
