import random

from pyspark.sql import functions as F

from pubweave.operators.ordering import dense_index, fill_from_neighbours, first_per_key, previous_non_null


def test_dense_index_is_gapless_in_order(spark):
    ords = random.Random(1).sample(range(10_000), 500)
    df = spark.createDataFrame([(o,) for o in ords], "o long")
    out = dense_index(df, "o", out="i", partitions=7).collect()
    got = sorted((r.o, r.i) for r in out)
    assert [i for _, i in got] == list(range(len(ords)))


def test_first_per_key_null_keys_and_preference(spark):
    rows = [(1, None, None), (2, None, "d"), (3, "a", None), (4, "a", None), (5, "a", "x")]
    df = spark.createDataFrame(rows, "o long, k string, m string")
    first = {r.k: r.o for r in first_per_key(df, ["k"], "o").collect()}
    assert first == {None: 1, "a": 3}
    pref = {r.k: r.o for r in first_per_key(df, ["k"], "o", prefer=F.col("m").isNotNull()).collect()}
    assert pref == {None: 2, "a": 5}


def _fill_reference(rows):
    out = {}
    by_group = {}
    for o, g, v in sorted(rows):
        by_group.setdefault(g, []).append((o, v))
    for g, items in by_group.items():
        for i, (o, v) in enumerate(items):
            if v is not None or g is None:
                out[o] = v
                continue
            earlier = [w for _, w in items[:i] if w is not None]
            later = [w for _, w in items[i + 1:] if w is not None]
            out[o] = earlier[-1] if earlier else (later[0] if later else None)
    return out


def test_fill_from_neighbours_matches_reference_across_chunks(spark):
    rnd = random.Random(7)
    rows = [(o, rnd.choice(["a", "b", None]), rnd.choice([None, None, None, f"v{o}"])) for o in range(300)]
    df = spark.createDataFrame(rows, "o long, g string, v string")
    # A tiny chunk span forces carries between many chunks of the same group.
    got = {r.o: r.v for r in fill_from_neighbours(df, "g", "o", ["v"], chunk_span=8).collect()}
    assert got == _fill_reference(rows)


def test_previous_non_null(spark):
    rows = [(0, "x"), (1, None), (2, None), (3, "y"), (4, None)]
    df = spark.createDataFrame(rows, "o long, v string")
    got = {r.o: r.p for r in previous_non_null(df, "o", "v", "p", chunk_span=2).collect()}
    assert got == {0: None, 1: "x", 2: "x", 3: "x", 4: "y"}
