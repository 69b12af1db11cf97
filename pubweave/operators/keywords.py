"""Keyword reshaping: one row per (article, keyword) from delimited keyword cells.

The per-cell work (split, trim, locant repair) is an array expression evaluated
inside whole-stage code generation; no shuffle is needed except the dense
article numbering, and, for ``carry=True``, a chunked scan that hands a trailing
number to the next article.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.functions.keywords import DIGITS, is_marker, keyword_pieces, repair_locants
from pubweave.functions.text import col_
from pubweave.operators.ordering import dense_index, previous_non_null


def bridge_rows(df: DataFrame, keywords: str, keep, *, position: str = "position",
                keyword: str = "keyword", drop_markers: bool = True, delimiter: str = ",") -> DataFrame:
    """Explode ``keywords`` into (``*keep``, position, keyword) rows, locants repaired
    within each cell."""
    # A column of their own: the repair looks at the pieces several times, and they are cut once.
    pieces = df.where(~is_marker(keywords)) if drop_markers else df
    pieces = pieces.select(*keep, keyword_pieces(keywords, delimiter).alias("__pieces"))
    return pieces.select(*keep, F.posexplode(repair_locants(F.col("__pieces"))).alias(position, keyword))


def keyword_bridge_table(master: DataFrame, order: str = "master_ord", keywords: str = "keywords",
                         title: str = "title") -> DataFrame:
    """(article_index, position, title, keyword): one row per keyword of each master
    row; cells that record enrichment state ('!ERROR', 'NA') give no rows."""
    indexed = dense_index(master.select(order, title, keywords), order, out="article_index")
    return bridge_rows(indexed, keywords, ["article_index", title]).select(
        "article_index", F.col("position").cast("int").alias("position"), title, "keyword"
    )


def keyword_rows(master: DataFrame, keep=("master_ord", "name", "title"), keywords: str = "keywords") -> DataFrame:
    """Keyword rows with chosen master columns, for counting (no article numbering)."""
    return bridge_rows(master, keywords, list(keep))


def explode_keywords(df: DataFrame, order: str, keywords: str = "keywords", title: str = "title",
                     delimiter: str = ",", carry: bool = False) -> DataFrame:
    """(article_index, position, title, keyword) rows of a delimited keyword column.

    With ``carry=False`` a number left at the end of an article is that article's
    own keyword.  With ``carry=True`` it prefixes the next piece of a later
    article instead, and one left after the last article becomes a row with
    ``article_index`` = number of articles and an empty title.
    """
    indexed = dense_index(df.select(order, title, keywords), order, out="article_index")
    if not carry:
        return bridge_rows(indexed, keywords, ["article_index", title], drop_markers=False,
                           delimiter=delimiter).select(
            "article_index", F.col("position").cast("int").alias("position"), title, "keyword")

    pieces = indexed.withColumn("__p", keyword_pieces(keywords, delimiter))
    # Sentinel article after the last one, so a number still held at the end is emitted.
    sentinel = indexed.agg(F.count(F.lit(1)).alias("article_index")).select(
        "article_index", F.lit("").alias(title), F.array().cast("array<string>").alias("__p"),
        F.lit(True).alias("__sent"),
    )
    seq = pieces.select("article_index", title, "__p", F.lit(False).alias("__sent")).unionByName(sentinel)
    last_piece = F.get(F.col("__p"), F.size("__p") - 1)
    seq = seq.withColumn(
        "__tail", F.when(F.size("__p") > 0, F.struct(last_piece.rlike(DIGITS).alias("d"), last_piece.alias("v")))
    )
    seq = previous_non_null(seq, "article_index", "__tail", "__prev")
    held = F.when(F.col("__prev.d"), F.col("__prev.v"))
    # An article without pieces passes a held number on untouched.
    consumes = held.isNotNull() & ((F.size("__p") > 0) | F.col("__sent"))
    full = F.when(consumes, F.concat(F.array(held), F.col("__p"))).otherwise(F.col("__p"))
    is_last_article = F.col("__sent")
    seq = seq.withColumn("__seq", full)
    # Digit pieces never stand alone here: they are consumed by the next piece,
    # possibly in a later article; only the sentinel emits a held number as is.
    out_arr = F.when(is_last_article, F.col("__seq")).otherwise(repair_locants(F.col("__seq"), keep_trailing=False))
    return seq.select("article_index", title, F.posexplode(out_arr).alias("position", "keyword")).select(
        "article_index", F.col("position").cast("int").alias("position"), col_(title), "keyword"
    )
