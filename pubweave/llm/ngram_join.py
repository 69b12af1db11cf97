"""Near-duplicate documents by an exact Jaccard join over word n-grams.

Documents link when their sets of n-grams overlap enough.  The n-grams of a set are ordered by how many
texts hold them, rarest first.  Two linked sets must share at least ``m`` of their first
``size - required + m`` n-grams, for any ``m``.  Each document picks the ``m`` that promises the least work:
a longer prefix costs more look-ups, but candidates must then match more often before they are compared.

N-grams that a single text holds cannot match.  They only count towards the sizes, and a text with too
many of them has no partner.  So beyond one pass over the hashes, work is done only where texts repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.llm.shared_hashes import PACKED, match_hashes, pack_hashes
from pubweave.llm.text_bytes import SPACES, Texts, mix, slices, word_hashes
from pubweave.operators.components import connected_components
from pubweave.runtime import checkpoint_root, new_output_dir

ORDER = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                  0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def ngram_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of every text: hashes and text numbers, then each text's set size and own hash.

    A text of fewer than ``n`` words has all its words as one n-gram; one without words has none.
    """
    words = word_hashes(texts, SPACES == 0)
    count = np.diff(words.bounds)
    place = np.arange(len(words.hashes)) - words.bounds[words.text]
    padded = np.concatenate([words.hashes, np.zeros(n, np.uint64)])
    left = count[words.text] - place  # words from here to the text's end
    grams = np.zeros(len(words.hashes), np.uint64)
    for i in range(n):
        grams += np.where(i < left, mix(padded[i : i + len(grams)] + ORDER[i]) * ORDER[i], np.uint64(0))
    starts = (left >= n) | (place == 0)
    grams, owner = mix(grams[starts]), words.text[starts]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    size = np.bincount(owner, minlength=len(texts))
    # the hash of the whole word sequence: equal for texts that are copies
    whole = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(mix(words.hashes + mix(place.astype(np.uint64))), out=whole[1:])
    return grams, owner, size, mix(whole[words.bounds[1:]] - whole[words.bounds[:-1]] + count.astype(np.uint64))


def text_keys(docs: DataFrame, text: str, n: int) -> DataFrame:
    """``doc_id, text_key, n_shingles`` for every row; the key is null for texts without words."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                _, _, size, key = ngram_sets(texts, n)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, len(texts)), pa.array(key.view(np.int64), mask=size == 0),
                    pa.array(size.astype(np.int64)),
                ], names=["doc_id", "text_key", "n_shingles"])

    return docs.select("doc_id", text).mapInArrow(keys, "doc_id long, text_key long, n_shingles long")


def shared_ngrams(docs: DataFrame, text: str, n: int, parts: int) -> DataFrame:
    """Per text, its n-grams that other texts hold too: ``text_key, size, grams`` with document frequencies.

    They are matched in ``parts`` ranges of hashes.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                grams, owner, size, key = ngram_sets(texts, n)
                first = np.zeros(len(texts), bool)
                first[np.unique(key, return_index=True)[1]] = True  # copies within the slice travel once
                grams, owner = grams[first[owner]], owner[first[owner]]
                yield pack_hashes(grams, owner, key, size, parts)

    return match_hashes(docs.select(text).mapInArrow(pack, PACKED), parts)


def required(size: Column, percent: int) -> Column:
    """How many of its n-grams a set must share with any partner."""
    return F.ceil(size * percent / 100).cast("int")


def choose_prefix(sets: DataFrame, percent: int, most: int = 4) -> DataFrame:
    """Add ``matches``, the number of shared n-grams asked of candidates, and ``prefix``, the n-grams to look up.

    ``matches = m`` needs a prefix of ``size - required + m`` n-grams.  Its cost is estimated from how many
    texts hold them: one step per look-up and hit, and a comparison for every ``m`` hits.
    """
    single = F.col("size") - F.size("grams")  # held by no other text, so first in the order
    free = F.col("size") - required(F.col("size"), percent)

    def cost(m: Column) -> Column:
        looked_up = F.slice("grams", F.lit(1), F.greatest(free + m - single, F.lit(0)))
        hits = F.aggregate(looked_up, F.lit(0.0), lambda total, g: total + g["holders"] - 1)
        return F.struct((F.size(looked_up) + hits + hits / m * 10).alias("cost"), m.alias("m"))

    options = F.transform(F.sequence(F.lit(1), F.least(F.lit(most), required(F.col("size"), percent))), cost)
    return sets.withColumn("matches", F.array_min(options)["m"]).withColumn(
        "prefix", F.slice("grams", F.lit(1), F.greatest(free + F.col("matches") - single, F.lit(0)))
    )


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of text keys whose whole sets overlap enough."""
    grams = F.transform("grams", lambda g: g["gram"])
    one = sets.select(F.col("text_key").alias("a"), F.col("size").alias("size_a"), grams.alias("grams_a"))
    two = sets.select(F.col("text_key").alias("b"), F.col("size").alias("size_b"), grams.alias("grams_b"))
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    checked = pairs.join(one, "a").join(two, "b").select("a", "b", "size_a", "size_b", shared.alias("shared"))
    return checked.where(100 * F.col("shared") >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))).select("a", "b")


def link_texts(sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` of all texts that link with another one, with text keys as nodes.

    First every text is compared with one text for each n-gram of its prefix, the one that has the fewest
    n-grams of its own before it.  That joins nearly all of a large group of copies with a number of comparisons
    in proportion to its texts.  Then texts that share prefix n-grams across different groups are compared, all of them, so
    no link between groups is missed.
    """
    spark = sets.sparkSession
    entries_dir, hubs_dir = new_output_dir(spark, "prefixes"), new_output_dir(spark, "hubs")
    chosen = choose_prefix(sets, percent)
    chosen.select(
        "text_key", "size", "matches", F.size("grams").alias("shared"), F.explode("prefix.gram").alias("gram"),
    ).write.parquet(entries_dir)
    entries = spark.read.parquet(entries_dir)
    entries.groupBy("gram").agg(
        F.min(F.struct((F.col("size") - F.col("shared")).alias("own"), F.col("text_key"))).alias("hub"), F.count(F.lit(1)).alias("n")
    ).where("n > 1").select("gram", F.col("hub.text_key").alias("b")).write.parquet(hubs_dir)
    pairs = entries.join(spark.read.parquet(hubs_dir), "gram").where("text_key != b").select(F.col("text_key").alias("a"), "b")
    links = linked(pairs.distinct().checkpoint(), sets, percent).checkpoint()
    groups = connected_components(links, "a", "b").checkpoint()

    placed_dir, mixed_dir = new_output_dir(spark, "placed"), new_output_dir(spark, "mixed")
    entries.join(groups, F.col("text_key") == F.col("node"), "left").select(
        *entries.columns, F.coalesce("component", "text_key").alias("component")
    ).write.parquet(placed_dir)
    placed = spark.read.parquet(placed_dir)
    sizes = placed.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("n"))
    sizes.groupBy("gram").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("groups")).where(
        "groups > 1"
    ).select("gram", "main").write.parquet(mixed_dir)
    prefixes = chosen.select("text_key", F.col("prefix.gram").alias("prefix"))
    mixed = placed.join(spark.read.parquet(mixed_dir), "gram").join(prefixes, "text_key").checkpoint()
    one, two = (mixed.select("gram", *[F.col(c).alias(f"{c}_{x}") for c in mixed.columns if c != "gram"]) for x in "ab")
    minor = one.where("component_a != main_a")  # of two texts in different groups, one at least is outside the main group
    total = F.col("size_a") + F.col("size_b")
    once = (F.col("component_b") == F.col("main_b")) | (F.col("text_key_a") < F.col("text_key_b"))
    alike = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    common = F.array_intersect("prefix_a", "prefix_b")  # in the common order, so a pair meets once, at its first
    met = F.size(common) >= F.least("matches_a", "matches_b")
    # nothing before the first common n-gram is shared, which bounds the overlap
    left = F.least(*[F.col(f"shared_{x}") - F.array_position(f"prefix_{x}", F.col("gram")) + 1 for x in "ab"])
    across = minor.join(two, "gram").where(
        (F.col("component_a") != F.col("component_b")) & once & alike & (left * (100 + percent) >= total * percent)
        & (common[0] == F.col("gram")) & met
    )
    candidates = across.select(F.col("text_key_a").alias("a"), F.col("text_key_b").alias("b"))
    more = linked(candidates.checkpoint(), sets, percent).checkpoint()
    if more.isEmpty():
        return groups
    stars = groups.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(stars.unionByName(more), "a", "b").checkpoint()


def near_duplicate_groups(docs: DataFrame, text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``docs`` has ``doc_id`` (long) and a text.  Words are separated by ASCII white space and compared with A-Z in
    lower case.  Two documents link when their sets of ``n``-word shingles share at least ``percent`` per cent of
    their union; ``component_id`` is the smallest id reachable by links, the document's own included.  Null texts and
    texts without words link with nothing.  Texts are identified by 64-bit hashes of their words, and shingles by hashes
    of 32 bits and more.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys_dir, sets_dir, found_dir = (new_output_dir(spark, x) for x in ("text-keys", "shared-ngrams", "groups"))
    text_keys(docs, text, n).write.parquet(keys_dir)
    shared_ngrams(docs, text, n, parts).where(F.size("grams") >= required(F.col("size"), percent)).write.parquet(sets_dir)
    groups = link_texts(spark.read.parquet(sets_dir), percent)

    keys = spark.read.parquet(keys_dir)
    copies = keys.where("text_key is not null").groupBy("text_key").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
    grouped = copies.join(groups, F.col("text_key") == F.col("node"), "left").where("n > 1 or node is not null").select(
        "text_key", "least", F.coalesce("component", "text_key").alias("component")
    ).checkpoint()
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id")).checkpoint()
    grouped.join(smallest, "component").select(F.col("text_key").alias("key"), "component_id").write.parquet(found_dir)
    found = spark.read.parquet(found_dir)
    return keys.join(found, F.col("text_key") == F.col("key"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group; repeated rows of one id stay together."""
    groups = near_duplicate_groups(docs.select("doc_id", F.col(text).alias("text")), "text", n, percent)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct().checkpoint()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
