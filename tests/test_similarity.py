import random

import numpy as np

from pubweave.operators.similarity import Scorer, best_matches, lcs_length, letter_bits, ratio


def _lcs_dp(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_bit_parallel_lcs_matches_dynamic_programming():
    rnd = random.Random(3)
    for _ in range(500):
        a = "".join(rnd.choice("abcde ") for _ in range(rnd.randint(0, 30)))
        b = "".join(rnd.choice("abcde ") for _ in range(rnd.randint(0, 30)))
        assert lcs_length(a, b) == _lcs_dp(a, b)
    assert ratio("", "") == 0


def test_best_matches_ties_go_to_earlier_candidate(spark):
    probes = spark.createDataFrame([("Ana Ruiz",), ("Bo Li",), ("zzz",)], "name string")
    cands = spark.createDataFrame([("Ana  Ruiz", 2), ("ana ruiz", 1), ("Bo Lee", 3), ("Bob Li", 4)], "c string, r long")
    got = {r.probe: (r.candidate, r.score) for r in best_matches(probes, "name", cands, "c", "r", 2, 2).collect()}
    assert got["Ana Ruiz"] == ("ana ruiz", 100)
    assert got["Bo Li"][0] == "Bob Li"
    assert got["zzz"] == ("ana ruiz", 18)


def test_best_matches_like_comparing_all(spark):
    rnd = random.Random(5)
    names = ["".join(rnd.choice("abcd ") for _ in range(rnd.choice([3, 8, 9, 120]))).strip() for _ in range(60)] + ["...", "x" * 150]
    probes, cands = sorted(set(names[:40] + ["...", "x" * 149 + "y"])), list(dict.fromkeys(names[20:]))
    keys = {n: "" if n == "..." else n for n in {*probes, *cands}}
    expected = {p: max((ratio(keys[p], keys[c]), -i) for i, c in enumerate(cands)) for p in probes}
    got = best_matches(spark.createDataFrame([(p,) for p in probes], "name string"), "name",
                       spark.createDataFrame([(c, i) for i, c in enumerate(cands)], "c string, r long"), "c", "r", 7, 9)
    assert {r.probe: (r.score, -cands.index(r.candidate)) for r in got.collect()} == expected


def test_many_candidates_are_scored_together():
    rnd = random.Random(7)
    keys = ["".join(rnd.choice(letters) for _ in range(rnd.randint(0, 64))).strip() for letters in ("abcdé ", "aab") for _ in range(100)]
    scorer = Scorer(keys)
    for key, bits, beyond in zip(keys[::9] + [""], *letter_bits(keys[::9] + [""])):
        assert scorer.scores(key, np.arange(len(keys))).tolist() == [ratio(key, k) for k in keys]
        score, first = max((ratio(key, k), -i) for i, k in enumerate(keys))
        assert scorer.best(key, bits, beyond) == (score, -first)
