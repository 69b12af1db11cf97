import os

import pandas as pd
from pyspark.sql import functions as F

from pubweave.operators import keywords as kw
from pubweave.functions.keywords import keyword_array
from pubweave.operators.keywords import explode_keywords, keyword_bridge_table
from reference_impl import cell_keywords, explode_carry, pieces, repair

ODD_CELLS = [
    None, "", "   ", "Asthma", "Asthma, Cough", " a ,, b ,", "2,4-D", "1, 2, 4-D", "x, 5", "5",
    "Physicians, Family", "a; b, c", "!ERROR", " NA ", "NA, x", "　Kidney , 3", "12,13,14-Z, end",
]


def test_keyword_array_matches_reference(spark):
    df = spark.createDataFrame([(c,) for c in ODD_CELLS], "k string")
    got = [r.a for r in df.select(keyword_array("k", drop_markers=True).alias("a")).collect()]
    assert got == [cell_keywords(c) for c in ODD_CELLS]


def test_explode_carry_matches_reference(spark):
    cells = [("t0", "x, 5"), ("t1", None), ("t2", "4-D, y, 7"), ("t3", "8"), ("t4", "9, z"), ("t5", "1")]
    df = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate(cells)], "o long, title string, keywords string")
    got = sorted(tuple(r) for r in explode_keywords(df, "o", carry=True).collect())
    assert got == sorted(explode_carry(cells))
    plain = sorted(tuple(r) for r in explode_keywords(df, "o", carry=False).collect())
    expected = [(i, p, t, k) for i, (t, c) in enumerate(cells) for p, k in enumerate(repair(pieces(c)))]
    assert plain == sorted(expected)


def test_bridge_table_matches_plain_python(spark, sf001):
    master = spark.read.parquet(os.path.join(sf001, "pub_master.parquet"))
    got = keyword_bridge_table(master).select("article_index", "position", "title", "keyword").collect()
    pdf = pd.read_parquet(os.path.join(sf001, "pub_master.parquet")).sort_values("master_ord").reset_index(drop=True)
    expected = []
    for idx, row in pdf.iterrows():
        cell = row.keywords if isinstance(row.keywords, str) else None
        title = row.title if isinstance(row.title, str) else None
        for pos, kw in enumerate(cell_keywords(cell)):
            expected.append((idx, pos, title, kw))
    assert sorted(tuple(r) for r in got) == sorted(expected, key=lambda r: (r[0], r[1]))


def test_keyword_cells_are_cut_once(spark):
    cells = [("a, 2, 4-D ,",), (" NA ",), ("!ERROR",), (None,), ("7",), ("1, 2, b",)]
    rows = kw.keyword_rows(spark.createDataFrame(cells, "keywords string").repartition(2), keep=("keywords",))
    assert rows._jdf.queryExecution().executedPlan().toString().count("split(") == 1
    assert sorted(map(tuple, rows.collect())) == [
        ("1, 2, b", 0, "2,b"), ("7", 0, "7"), ("a, 2, 4-D ,", 0, "a"), ("a, 2, 4-D ,", 1, "2,4-D")]
