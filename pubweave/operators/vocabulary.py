"""Controlled vocabularies and substring tagging against them.

A vocabulary is a DataFrame (term, value, term_ord): order decides which match
wins, so it is a column, not a map.  Matching ignores case and word boundaries
('Ear' matches 'Heart'), so token joins cannot express it.  An automaton of all
terms reads each text once; a vocabulary too large to send to every task is
joined on three-character windows of the text instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.functions.text import utrim
from pubweave.operators.ordering import dense_index
from pubweave.operators.terms import small_vocabulary, with_first_two_way, with_terms_inside

GRAM = 3


def vocab_from_lines(lines: DataFrame, order: str = "line_no", line: str = "line") -> DataFrame:
    """(term, code, term_ord) from a file of alternating term and code lines.

    Lines are trimmed, blank ones dropped, the rest paired in order; an unpaired
    last line is dropped.  A repeated term keeps the code of its last pair and the
    position of its first.
    """
    kept = lines.select(order, utrim(line).alias("__t")).where(F.col("__t") != "")
    numbered = dense_index(kept, order, out="__i")
    paired = numbered.groupBy(F.floor(F.col("__i") / 2).alias("__pair")).agg(
        F.max(F.when(F.col("__i") % 2 == 0, F.col("__t"))).alias("term"),
        F.max(F.when(F.col("__i") % 2 == 1, F.col("__t"))).alias("code"),
        F.count(F.lit(1)).alias("__n"),
    ).where(F.col("__n") == 2)
    terms = paired.groupBy("term").agg(
        F.min("__pair").alias("__first"), F.max(F.struct("__pair", "code"))["code"].alias("code")
    )
    return dense_index(terms, "__first", out="term_ord").select(
        "term", "code", F.col("term_ord").cast("int").alias("term_ord")
    )


def vocab_from_table(table: DataFrame, order: str = "cat_ord", term: str = "mesh",
                     value: str = "category") -> DataFrame:
    """(term, category, term_ord): a repeated term keeps its first position and the
    value of its last row, even when that value is null."""
    terms = table.groupBy(term).agg(
        F.min(order).alias("__first"), F.max(F.struct(order, value))[value].alias("category")
    )
    return dense_index(terms, "__first", out="term_ord").select(
        F.col(term).alias("term"), "category", F.col("term_ord").cast("int").alias("term_ord")
    )


def substring_pairs(texts: DataFrame, text_id: str, text: Column, vocab: DataFrame, needle: Column) -> DataFrame:
    """(text_id, every vocab column) for each vocab row whose ``needle`` occurs in
    ``text``.  Both are compared as given (lower-case them first to ignore case);
    an empty needle occurs everywhere.

    Each text is cut into its distinct windows of up to three characters and
    equi-joined with the needles' first three characters, then ``contains``
    confirms the match.  Nothing is broadcast, so both tables may be large.
    """
    t = texts.select(text_id, text.alias("__hay")).where(F.col("__hay").isNotNull())
    v = vocab.withColumn("__needle", needle).where(F.col("__needle").isNotNull())

    def windows(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length("__hay") - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring("__hay", i, size))

    grams = t.select(text_id, "__hay", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), *map(windows, range(1, GRAM + 1))))).alias("__g"))
    return grams.join(v.withColumn("__g", F.substring("__needle", 1, GRAM)), "__g").where(
        F.col("__hay").contains(F.col("__needle"))).drop("__g", "__hay", "__needle")


def tag_by_vocabulary(df: DataFrame, key: str, text: str, vocab: DataFrame, out: str = "terms") -> DataFrame:
    """All vocabulary terms found in ``text`` ignoring case, in vocabulary order, each
    once; an empty array when none (or the text is null).  One row per input row."""
    small = small_vocabulary(vocab, "term")
    if small is not None:
        return with_terms_inside(df, F.lower(text), small, out)
    matches = substring_pairs(df, key, F.lower(text), vocab.select("term", "term_ord"), F.lower("term"))
    grouped = matches.groupBy(key).agg(F.array_sort(F.collect_set(F.struct("term_ord", "term"))).alias("__m"))
    joined = df.join(grouped, key, "left")
    return joined.withColumn(
        out, F.coalesce(F.transform("__m", lambda s: s["term"]), F.array().cast("array<string>"))
    ).drop("__m")


def first_two_way_match(keywords: DataFrame, keyword: str, vocab: DataFrame) -> DataFrame:
    """(keyword, category): the category of the first term (by term_ord) where either
    lower-cased string contains the other; null without a match.  A matching term
    with a null category still ends the search."""
    v = vocab.select("term", "category", "term_ord")
    distinct = keywords.select(keyword).distinct()
    small = small_vocabulary(v, "category")
    if small is not None:
        return with_first_two_way(distinct, F.lower(keyword), small, "category")
    kw = distinct.withColumn("__lk", F.lower(keyword))
    term_in_kw = substring_pairs(kw, keyword, F.col("__lk"), v, F.lower("term"))
    kw_in_term = substring_pairs(
        v.withColumn("__lt", F.lower("term")), "term_ord", F.col("__lt"), kw, F.col("__lk")
    ).join(v, "term_ord")
    cols = [keyword, "term_ord", "category"]
    both = term_in_kw.select(*cols).unionByName(kw_in_term.select(*cols))
    best = both.groupBy(keyword).agg(F.min(F.struct("term_ord", "category"))["category"].alias("category"))
    return kw.drop("__lk").join(best, keyword, "left")
