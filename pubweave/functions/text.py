"""Column expressions for text cleaning.

All of these are JVM-side expressions (regular expressions, ``translate``,
higher-order array functions) so they stay inside whole-stage code generation.
Only the mis-decoding repair needs Python, as a vectorised pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Python's str.strip() and str.split() treat as white space
# (Unicode White_Space plus the four ASCII separators 0x1C-0x1F), as a Java regex class.
WS = r"[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NOT_WS = "[^" + WS[1:]

# Tokens a CSV reader turns into missing values (pandas' default NA list).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Fixed repairs of mis-decoded sequences in titles, applied before re-decoding.
TITLE_REPLACEMENTS = (
    ("Œ±", "α"), ("Œ≤", "β"), ("Œº", "μ"), ("Œî", "Δ"),
    ("‚Äò", "'"), ("‚Äô", "'"), ("‚Äú", '"'), ("‚Äù", '"'), ("‚Äì", "-"),
)

# Mis-decoded quotes mapped to curly quotes in Scopus titles.
CURLY_QUOTE_REPLACEMENTS = (("‚Äô", "’"), ("‚Äú", "“"), ("‚Äù", "”"))

# Marks that betray text decoded with the wrong code page.
MOJIBAKE_MARKS = ("Œ", "‚Ä", "â€", "Ã", "Î", "Ï")


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c) -> Column:
    """Trim Unicode white space at both ends (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(col_(c), f"^{WS}+|{WS}+\\z", "")


def is_blank(c) -> Column:
    """True when null or empty after trimming Unicode white space."""
    c = col_(c)
    return c.isNull() | (utrim(c) == F.lit(""))


def id_present(c) -> Column:
    """An identifier counts when non-null, non-blank and not the text 'nan' in any case."""
    t = utrim(col_(c))
    return col_(c).isNotNull() & (t != F.lit("")) & (F.lower(t) != F.lit("nan"))


def null_tokens_to_null(c) -> Column:
    """Exact CSV missing-value tokens become null; everything else is kept."""
    c = col_(c)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def merge_subtitle(title, subtitle) -> Column:
    """``trim(title): trim(subtitle)``; the trimmed title alone if the subtitle is missing,
    blank or 'nan' in any case.  A null title stays null."""
    t, s = utrim(title), utrim(subtitle)
    usable = col_(subtitle).isNotNull() & (s != "") & (F.lower(s) != "nan")
    return F.when(col_(title).isNull(), F.lit(None).cast("string")).when(
        usable, F.concat(t, F.lit(": "), s)
    ).otherwise(t)


def word_count(c) -> Column:
    """Number of white-space-separated tokens; null counts as zero."""
    return F.regexp_count(F.coalesce(col_(c), F.lit("")), F.lit(f"{NOT_WS}+")).cast("long")


def year_of(c) -> Column:
    """Integer of the first four characters when they are four ASCII digits, else null."""
    head = F.substring(col_(c), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def has_mojibake(c) -> Column:
    c = col_(c)
    cond = F.lit(False)
    for mark in MOJIBAKE_MARKS:
        cond = cond | c.contains(mark)
    return c.isNotNull() & cond


def replace_all(c, pairs) -> Column:
    out = col_(c)
    for bad, good in pairs:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return out


def _redecode_one(s):
    if s is None or s.isascii():
        return s
    for codec in ("cp1252", "mac_roman"):
        try:
            fixed = s.encode(codec).decode("utf-8")
        except (UnicodeEncodeError, UnicodeDecodeError):
            continue
        if fixed != s:
            return fixed
    return s


@F.pandas_udf(T.StringType())
def _redecode(s: pd.Series) -> pd.Series:
    return s.map(_redecode_one, na_action="ignore")


def redecode_mojibake(c) -> Column:
    """Undo UTF-8 text that was decoded as Windows-1252 or Mac Roman.

    The text is re-encoded with the wrong code page; if those bytes are valid
    UTF-8 and decode to something different, that is the repaired text.  The
    Python helper gets null for ASCII text.
    """
    c = col_(c)
    return F.coalesce(_redecode(F.when(c.rlike("[^\\x00-\\x7F]"), c)), c)


def repair_title(c) -> Column:
    """Fixed replacements, then code-page re-decoding, then strip all trailing dots."""
    fixed = redecode_mojibake(replace_all(c, TITLE_REPLACEMENTS))
    return F.regexp_replace(fixed, r"\.+\z", "")


def fix_punctuation(c) -> Column:
    """Mis-decoded quotes to curly quotes; unwrap ``<sup>`` around digits only."""
    return F.regexp_replace(
        replace_all(c, CURLY_QUOTE_REPLACEMENTS), r"<sup>(\p{Nd}+)</sup>", "$1"
    )


def strip_leading_symbols(c) -> Column:
    """Remove leading non-word characters (Unicode-aware, so 'É' survives)."""
    return F.regexp_replace(col_(c), r"(?U)^\W+", "")
