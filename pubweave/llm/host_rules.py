"""Quality rules judged per host.

Every document is measured by simple rules.  The share of failing documents of each host
(web domain or other source) is shrunk towards the corpus with a beta prior whose strength
is estimated from the hosts themselves, so that a host with three documents is not condemned
by one bad page.  Hosts whose shrunk rate is too high lose all their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.llm.columns import NON_SPACE_CLASS, SPACE_CLASS, let, words
from pubweave.runtime import new_output_dir

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_window_words(hashes: Column) -> Column:
    """How many words lie in a window of three words that the text holds twice or more.

    ``hashes`` has one hash per word.  Windows are sorted by content, so equal ones become
    neighbours; no window is compared with all others.
    """
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda first, i: F.struct(
            F.xxhash64(first, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("key"), i.alias("at")
        ),
    )
    repeated = let(
        F.sort_array(windows),
        lambda s: F.sort_array(F.array_compact(F.transform(
            s,
            lambda w, i: F.when(
                (w["key"] == F.get(s, i - 1)["key"]) | (w["key"] == F.get(s, i + 1)["key"]), w["at"]
            ),
        ))),
    )
    return let(
        repeated,
        lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        ),
    )


def measure_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of every whole text, and the rules that it fails.

    ``base_failed`` marks texts of fewer than 50 words and texts with more than half of their
    words in repeated three-word windows.  ``rule_failed`` also counts texts with more than one
    symbol (``#*$%&|<>``) per ten word characters and texts that repeat over a third as many
    lines as they have words.  A null text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(NON_SPACE_CLASS))
    measured = docs.withColumns({
        "__hashes": F.transform(words(F.col(text)), lambda w: F.xxhash64(w)),
        "word_chars": F.length(F.regexp_replace(body, SPACE_CLASS + "+", "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, "[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    })
    measured = measured.withColumns({
        "n_words": F.size("__hashes").cast("long"),
        "n_repeat_words": let(F.col("__hashes"), repeated_window_words),
    })
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumns({
        "base_failed": base,
        "rule_failed": base | (10 * F.col("n_symbols") > F.col("word_chars"))
        | (3 * F.col("n_dup_lines") > F.col("n_words")),
    }).drop("__hashes")


def host_rates(measured: DataFrame, host: str, failed: str = "rule_failed") -> DataFrame:
    """One row per host: documents, failures and the failure rate shrunk by an empirical beta prior.

    The prior's mean is the corpus's failure rate.  Its strength follows from how much the hosts
    differ beyond what chance explains (moments of the beta-binomial distribution); with one host,
    or hosts that differ no more than by chance, every rate is close to the corpus's.
    """
    hosts = measured.groupBy(host).agg(
        F.count(F.lit(1)).alias("host_docs"), F.sum(F.col(failed).cast("long")).alias("host_failed_docs")
    )
    total = hosts.agg(
        F.sum("host_docs").alias("n"), F.sum("host_failed_docs").alias("bad"), F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("host_docs").cast("double") ** 2).alias("squares"),
        F.sum(F.col("host_failed_docs").cast("double") ** 2 / F.col("host_docs")).alias("bad_squares"),
    ).first()
    n, mean = total["n"] or 0, (total["bad"] or 0) / max(total["n"] or 0, 1)
    correlation = 0.0
    if total["hosts"] > 1 and 0 < mean < 1:
        spread = total["bad_squares"] - n * mean * mean
        by_chance = mean * (1 - mean) * (total["hosts"] - 1)
        room = mean * (1 - mean) * (n - total["squares"] / n - (total["hosts"] - 1))
        correlation = (spread - by_chance) / room if room > 0 else 0.0
    correlation = min(max(correlation, 1e-6), 1 - 1e-6)
    strength = 1 / correlation - 1
    return hosts.withColumn(
        "host_rate", (F.col("host_failed_docs") + F.lit(mean * strength)) / (F.col("host_docs") + F.lit(strength))
    )


def judge_by_host(
    docs: DataFrame, host: str = "source", text: str = "text", max_rate: float = 0.5
) -> DataFrame:
    """All rows of ``docs`` without their text, with measures, host rates and the verdict ``kept``.

    A document stays if it passes the base rules and its host's shrunk failure rate is at most
    ``max_rate``.  Null hosts form one host.  Repeated rows stay repeated; an empty table gives
    an empty result.  Input columns that carry a name of the result are replaced.

    The measures are written once below the session's checkpoint folder, so texts are read a
    single time.  Only counts per host are shuffled.
    """
    added = {*MEASURES, "base_failed", "rule_failed", "host_docs", "host_failed_docs", "host_rate", "kept"}
    spark = docs.sparkSession
    own = docs.select(*[c for c in docs.columns if c not in added])
    measured_dir, rates_dir = new_output_dir(spark, "measures"), new_output_dir(spark, "host-rates")
    measure_documents(own, text).drop(text).write.parquet(measured_dir)
    measured = spark.read.parquet(measured_dir)
    host_rates(measured, host).withColumnRenamed(host, "__host").write.parquet(rates_dir)
    rates = spark.read.parquet(rates_dir)
    return (
        measured.join(rates, measured[host].eqNullSafe(rates["__host"]), "left").drop("__host")
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_rate))
    )
