from pubweave.functions.text import (
    fix_punctuation, merge_subtitle, null_tokens_to_null, repair_title, strip_leading_symbols, utrim, word_count,
)


def _one(spark, expr_fn, values, schema="a string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn("a")).collect()]


def test_unicode_trim_and_word_count(spark):
    assert _one(spark, utrim, ["  x 　", "\x1cy\t", None]) == ["x", "y", None]
    assert _one(spark, word_count, ["a  b c", "", None]) == [3, 0, 0]


def test_merge_subtitle(spark):
    df = spark.createDataFrame(
        [(" T ", " S "), ("T", "NaN"), ("T", "  "), ("T", None), (None, "S")], "t string, s string")
    got = [r[0] for r in df.select(merge_subtitle("t", "s")).collect()]
    assert got == ["T: S", "T", "T", "T", None]


def test_title_repairs(spark):
    # Made-up mis-decoded titles for the test.
    assert _one(spark, repair_title, ["Œ±-synuclein‚Äôs role...", "CafÃ© study.", "Plain."]) == [
        "α-synuclein's role", "Café study", "Plain"]
    assert _one(spark, fix_punctuation, ["x<sup>2</sup> ‚Äúq‚Äù <sup>a</sup>"]) == ["x2 “q” <sup>a</sup>"]
    assert _one(spark, strip_leading_symbols, ["** Étude", None]) == ["Étude", None]
    assert _one(spark, null_tokens_to_null, ["nan", " nan", "NULL", "Nan", ""]) == [None, " nan", None, "Nan", None]
