"""Keyword-cell tokenisation as array expressions (no shuffle, no Python).

A keyword cell such as ``"Asthma, 2,4-D, ,Child"`` is split on the delimiter,
pieces are trimmed and empty ones dropped.  A piece made only of digits was
split off the keyword after it (a locant such as ``2,4-D``), so it is glued back
as ``digits + ',' + next``; of several digit pieces in a row only the last is
kept, and one left at the end of the cell stands alone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubweave.functions.text import col_, utrim

DIGITS = "^[0-9]+$"

# Cells that mark "no keywords" or a failed enrichment rather than keywords.
NON_KEYWORD_CELLS = ("!ERROR", "NA")


def keyword_pieces(c, delimiter: str = ",") -> Column:
    """Trimmed, non-empty pieces of the cell; null cell gives an empty array."""
    parts = F.split(F.coalesce(col_(c), F.lit("")), re.escape(delimiter), -1)
    trimmed = F.transform(parts, lambda x: utrim(x))
    return F.filter(trimmed, lambda x: x != F.lit(""))


def shifted(arr: Column, by: int) -> Column:
    """``arr`` moved by ``by`` places (-1: previous element, +1: next element),
    null where there is none; same length as ``arr``."""
    n = F.size(arr)
    gap = F.array(F.lit(None).cast("string"))
    rest = F.slice(arr, 1, F.greatest(n - 1, F.lit(0))) if by < 0 else F.slice(arr, 2, F.greatest(n - 1, F.lit(0)))
    moved = F.concat(gap, rest) if by < 0 else F.concat(rest, gap)
    return F.when(n > 0, moved).otherwise(F.array().cast("array<string>"))


def repair_locants(pieces: Column, keep_trailing: bool = True) -> Column:
    """Glue all-digit pieces to the piece after them within one array.

    A piece survives unless it is all digits and followed by another piece; a
    non-digit piece after a digit piece becomes ``digits,piece``.  With
    ``keep_trailing=False`` a digit piece at the end is dropped as well.
    Neighbours come from shifted copies joined with ``zip_with``, so each
    element is visited once.
    """
    with_prev = F.zip_with(pieces, shifted(pieces, -1), lambda x, p: F.struct(x.alias("kw"), p.alias("prev")))
    tagged = F.zip_with(with_prev, shifted(pieces, 1), lambda s, nx: F.struct(
        s["kw"].alias("kw"), s["prev"].alias("prev"), nx.alias("next"), s["kw"].rlike(DIGITS).alias("digit")))
    if keep_trailing:
        kept = F.filter(tagged, lambda s: (~s["digit"]) | s["next"].isNull())
    else:
        kept = F.filter(tagged, lambda s: ~s["digit"])
    return F.transform(
        kept,
        lambda s: F.when(
            (~s["digit"]) & s["prev"].isNotNull() & s["prev"].rlike(DIGITS),
            F.concat(s["prev"], F.lit(","), s["kw"]),
        ).otherwise(s["kw"]),
    )


def is_marker(c) -> Column:
    """Whether the cell records enrichment state instead of keywords; false for null."""
    return F.coalesce(utrim(col_(c)).isin(*NON_KEYWORD_CELLS), F.lit(False))


def keyword_array(c, delimiter: str = ",", drop_markers: bool = False) -> Column:
    """Keywords of one cell after locant repair.

    With ``drop_markers`` a cell that is ``!ERROR`` or ``NA`` after trimming gives
    no keywords (those cells record enrichment state, not keywords).
    """
    arr = repair_locants(keyword_pieces(c, delimiter))
    if drop_markers:
        arr = F.when(is_marker(c), F.array().cast("array<string>")).otherwise(arr)
    return arr


def clean_keyword_list(c) -> Column:
    """List text ``['a', 'b']`` to ``a; b``: delete brackets and apostrophes, commas to ';',
    trim; null becomes ''."""
    return F.coalesce(utrim(F.translate(col_(c), ",[]'", ";")), F.lit(""))


def list_text(arr) -> Column:
    """Render an array of strings the way Python prints a list: ``['a', 'b']``."""
    return F.concat(
        F.lit("["),
        F.array_join(F.transform(col_(arr), lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", "),
        F.lit("]"),
    )


def join_nonempty(sep: str, *cols) -> Column:
    """Join the non-null, non-empty values with ``sep``; null when none is left."""
    joined = F.concat_ws(sep, *[F.nullif(col_(c), F.lit("")) for c in cols])
    return F.nullif(joined, F.lit(""))
