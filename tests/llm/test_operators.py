"""Training-data operators against plain Python versions, on small rows made up here."""

import hashlib
import os
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pubweave.llm import (
    host_rules, lattice_join, license_scan, mixing, ngram_join, packing, repeated_passages, reply_trees, secret_scan, toxicity,
)
from pubweave.llm.text_bytes import slices
from pubweave.llm.toxicity import passages

DOCS = "doc_id long, text string, source string, kept string, score int"  # the last two clash with result names


def make_docs(spark):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefghijk"), 4)) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(words, n))
    base, passage = text(120), text(60)
    near = base.split()
    near[60] = "Changed"
    texts = [
        base, base, " ".join(near), base.upper(), None, "", " \t\n", "one", "two words", "é" * 300, "ab " * 500, text(4000),
        text(80) + "\n" + passage + "\n" + text(90), text(30) + "\n" + passage, "Released under the MIT License.",
        "x\ny\nx\nx", "#*$ %&|", *[text(100) for _ in range(20)],
    ]
    rows = [(i, t, [None, "a", "b", "a"][i % 4], "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "c", None, None)], DOCS)


@pytest.fixture(scope="module")
def docs(spark):
    return make_docs(spark)


@pytest.fixture(scope="module")
def rows(docs):
    return docs.collect()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_text(found, rows, *names):
    """Result values per row, matched by id; ids stand for one text here."""
    return {r["doc_id"]: tuple(r[n] for n in names) for r in found}


def test_host_rules(docs, rows):
    found = by_text(host_rules.judge_by_host(docs).collect(), rows, *host_rules.MEASURES)
    for r in rows:
        words, windows = split(r.text), defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i:i + 3])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if split(x)]
        assert found[r.doc_id] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")),
                                   len(lines) - len(set(lines)), len(repeated))


def test_host_rates_shrink_small_hosts(spark):
    rows = [("bad", True)] * 40 + [("good", False)] * 400 + [("tiny", True)]
    rates = {r.host: r.host_rate for r in host_rules.host_rates(spark.createDataFrame(rows, "host string, rule_failed boolean"), "host").collect()}
    assert rates["good"] < 0.02 and rates["bad"] > 0.9 and rates["good"] < rates["tiny"] < rates["bad"]


def test_mixing_meets_targets(spark):
    rng = np.random.default_rng(2)
    data = [(i, " ".join(["w"] * int(rng.integers(1, 30))), ["a", "b", "c", None][int(i % 10 > 5) + int(i % 10 > 7) + int(i % 10 > 8)]) for i in range(3000)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    first, again = ({r.doc_id: r for r in mixing.mix_sources(docs).collect()} for _ in range(2))
    assert {k: r.taken for k, r in first.items()} == {k: r.taken for k, r in again.items()}
    taken, target = defaultdict(int), {}
    for r in first.values():
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size and r.target <= 3 * r.source_size
    assert sum(target.values()) == pytest.approx(sum(r.size for r in first.values()))
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    plan = mixing.mix_sources(docs)
    assert mixing.take_mixed(docs, plan).count() == sum(r.passes for r in first.values())


def test_best_branch_of_a_tree_is_formatted(spark):
    said = "<|im_end|><\\|im_start|>assistant ok"  # made up: control strings inside a text
    messages = spark.createDataFrame([
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "poor", 0.1), (1, 3, 1, "assistant", said, 0.9),
        (1, 4, 3, "user", None, 0.5), (2, 1, 2, "user", "cycle", 1.0), (2, 2, 1, "user", "cycle", 1.0), (3, 9, 77, None, "alone", None),
    ], "tree long, message long, parent long, role string, text string, score double")
    out = {r.tree: r for r in reply_trees.format_paths(reply_trees.best_paths(messages)).withColumns({
        "turns": reply_trees.read_turns(F.col("conversation")),
        "loss": reply_trees.masked_text(F.col("conversation"), F.col("loss_spans")),
    }).collect()}
    assert set(out) == {1, 3} and out[1].loss == said
    assert [tuple(t) for t in out[1].turns] == [("user", "q"), ("assistant", said), ("user", "")]
    assert [tuple(t) for t in out[3].turns] == [("", "alone")]


def test_long_thread_stays_whole(spark):
    turns = spark.range(130).select(F.lit(None).cast("long").alias("c"), "id", F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    out = reply_trees.format_paths(reply_trees.best_paths(reply_trees.thread_turns(turns, "c", "id", "role", "text")))
    turns = out.select(reply_trees.read_turns(F.col("conversation"))).first()[0]
    assert [t.text for t in turns] == [str(i) for i in range(130)]


def test_license_phrases_and_notices(docs, spark):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (found[14].n_base, found[14].first_word, found[14].base_labels, found[14].score) == (1, 3, "mit", 1.0)
    assert found[4].n_words == 0 and found[0].labels == "" and found[0].score == 0
    notice = spark.createDataFrame([(1, "so: licensed under\ncc BY-NC 4.0 it is"), (2, "licensed under what")], "doc_id long, text string")
    assert [r.labels for r in license_scan.scan_licenses(notice).orderBy("doc_id").collect()] == ["cc-by-nc", ""]


def test_passages_are_maximal_segments():
    rng = np.random.default_rng(1)
    for _ in range(200):
        values = rng.integers(-3, 4, 12).astype(float)
        best = max((values[a:b].sum() for a in range(12) for b in range(a + 1, 13)), default=0)
        found = passages(list(range(12)), values.tolist(), 0.0)
        assert max((s for *_, s in found), default=0.0) == max(best, 0)
        assert all(values[a:b + 1].sum() == s > 0 for a, b, s in found)


def test_passages_of_a_long_alternating_text():
    """Totals rise and fall slowly, so that many segments are kept; the parts between them are split the same way again."""
    def split_at_best(values, start):
        best, low, low_at = (0.0, 0, 0), 0.0, 0
        for i, total in enumerate(np.cumsum(values).tolist()):
            best = max(best, (total - low, -low_at, i + 1))
            if total < low:
                low, low_at = total, i + 1
        score, a, b = best[0], -best[1], best[2]
        return [*split_at_best(values[:a], start), (start + a, start + b - 1, score), *split_at_best(values[b:], start + b)] if score else []

    rng = np.random.default_rng(8)
    for _ in range(100):
        values = rng.normal(-0.1, 1, 40)
        found, expected = passages(list(range(40)), values.tolist(), 0.0), split_at_best(values, 0)
        assert [p[:2] for p in found] == [p[:2] for p in expected] and np.allclose([p[2] for p in found], [p[2] for p in expected])
    started = time.process_time()
    found = passages(list(range(200_000)), [1.0, -1.0 - 1 / 1024] * 100_000, 0.0)
    assert len(found) == 100_000 and time.process_time() - started < 5


def test_names_of_the_result_in_the_input(docs, spark):
    clash = docs.where("doc_id > 0").withColumns({c: F.lit("mine") for c in ("passes", "row_key", "best", "n_words", "passages")})
    taken = mixing.take_mixed(clash, mixing.mix_sources(clash))
    assert taken.columns == clash.columns and {tuple(r)[-5:] for r in taken.collect()} == {("mine",) * 5}
    nobody = toxicity.fit_toxicity(clash, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(clash, nobody).count() == toxicity.drop_toxic(clash, nobody).count() == clash.count()


def test_toxicity_is_learnt_from_labels(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(200)]
    data = [(i, " ".join([*rng.choice(words, 60), *["nasty"] * (i % 4 == 0), *rng.choice(words, 20)]), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([*data, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    held = toxicity.score_toxicity(docs.where("doc_id >= 600"), model).collect()
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in held)
    nobody = toxicity.fit_toxicity(docs.drop("toxic"), docs.where("toxic = 0").select("doc_id", "toxic"))
    assert toxicity.drop_toxic(docs, nobody).count() == 802


@pytest.mark.parametrize("grid", lattice_join.GRIDS)
def test_every_grid_finds_near_vectors_and_few_others(grid):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one, side = unit(rng.normal(size=(2, 1500, 64)).reshape(-1, 64)).reshape(2, 1500, 64)
    side = unit(side - (side * one).sum(1, keepdims=True) * one)
    a, b = (lattice_join.cells_of(units, grid, 3, 3) for units in (one, 0.9 * one + np.sqrt(0.19) * side))
    assert ((a[:, :, :1] == b) | (b[:, :, :1] == a)).any((1, 2)).mean() >= 0.9
    homes, counts = np.unique(a[:, :, 0], return_counts=True)
    place = np.searchsorted(homes, a).clip(max=len(homes) - 1)
    others = np.where(homes[place] == a, counts[place], 0).sum() - a.shape[0] * a.shape[1]
    assert others / 1500**2 < 2 * lattice_join.GRIDS[grid]


def test_cells_grow_finer_with_the_table():
    grids = [lattice_join.grid_for(10**n, 3) for n in range(3, 10)]
    assert [g.codes for g in grids] == sorted(g.codes for g in grids) and grids[0].codes == 1 and grids[-1].codes == 4
    met = [lattice_join.GRIDS[g] * 10**n for n, g in zip(range(3, 10), grids)]
    assert met[-1] < met[0] * 10**4  # a million times the vectors


@pytest.mark.parametrize("grid", [None, lattice_join.Grid(3, 1.1, 12)])
def test_vectors_link_like_brute_force(spark, grid):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 32))
    vectors[100:160] = vectors[0] + rng.normal(size=(60, 32)) * 0.2
    vectors[160] = vectors[5]
    odd = [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [None] * 32), (1004, []), (1005, [1.0, 2.0])]
    table = spark.createDataFrame([*[(i, v.tolist()) for i, v in enumerate(vectors)], *odd], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in lattice_join.link_vectors(table, grid=grid, block=20).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (units @ units.T >= 0.9).sum(1) - 1
    got = np.array([found[i].n_links for i in range(400)])
    assert (got <= links).all() and got.sum() >= 0.95 * links.sum() > 0
    assert found[160].component_id == 5 and all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_secrets_are_found_and_masked(spark):
    rng = np.random.default_rng(6)
    key = lambda: "".join(rng.choice(list("0123456789abcdef"), 40))  # made-up credentials
    keys = [key() for _ in range(60)]
    data = [(i, f'some words then token = "{k}" and more', "src") for i, k in enumerate(keys)]
    data += [(100 + i, f"call 49171234567890{i} or mail someone.long{i}@example.com now", "src") for i in range(60)] + [(999, None, None)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    found = secret_scan.scan_secrets(docs)
    assert {r.finding for r in found.where("is_secret").collect()} == set(keys)
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs, found).collect()}
    assert len(masked) == 121 and masked[0] == 'some words then token = "[secret]" and more' and masked[100] == data[60][1]


def test_every_string_of_a_word_is_a_candidate(spark):
    a, b = "3f9a0c7e51d2b8462f0e", "Zk81Qm27Xv5Rt09Lw3Ya"  # made-up credentials
    texts = [
        f"export AWS_SECRET_ACCESS_KEY={a}", f"see https://host.example.com/some/path?api_key={a}&page=2",
        f'{{"client_identifier":"{a}","password":"{b}"}}',
    ]
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = secret_scan.find_candidates(docs)
    assert {(r.doc_id, r.finding, r.before) for r in found.collect()} == {
        (0, a, "AWS_SECRET_ACCESS_KEY="), (1, a, "host.example.com/some/path?api_key="),
        (2, a, 'client_identifier":"'), (2, b, a + '","password":"'),
    }
    described = secret_scan.describe(found, spark.createDataFrame([], "word string"))
    assert {(r.doc_id, r.finding) for r in described.where("named_before = 1 and assigned = 1").collect()} == {(0, a), (1, a), (2, b)}


def test_values_assigned_to_names_for_secrets(spark):
    values = {  # made-up credentials
        'x password="hunter2" y': ["hunter2"], "DB_PASSWORD=ab!c&d-1 next": ["ab!c&d-1"], "pwd: qwzxkvjp.": ["qwzxkvjp"],
        "https://a.example/?password=k7!x&user=bob": ["k7!x"], '{"api_key": "zz9", "token":"q w\\"e","n":1}': ["zz9", 'q w\\"e'],
        '"{\\"secret\\":\\"v8\\"}"': ["v8"], 'auth_url="https://a.example/?token=t5"': ["https://a.example/?", "t5"],
        'password: str = "p4 s"': ["p4 s"], "Author: Smith, secretary: Jones": [], "PASSWORD=\nHOST=local": [], "api key = 'k1'": ["k1"],
        "password=" + "!a" * 50_000: ["!a" * 50_000], "token" * 50_000: [], "token:" * 50_000: [],
    }
    docs = spark.createDataFrame(list(enumerate(values)), "doc_id long, text string").withColumn("source", F.lit("src"))
    found = defaultdict(list)
    for r in secret_scan.find_candidates(docs).collect():
        found[r.doc_id].append(r.finding)
    assert [found[i] for i in range(len(values))] == list(values.values())


def test_short_and_letter_only_passwords_are_masked(spark):
    rng = np.random.default_rng(6)
    word = lambda letters, n: "".join(rng.choice(list(letters), n))  # made-up credentials
    plain = ["required", "optional", "none", "expired", "string", "changed", "forgotten", "unknown", "missing", "see", "unset", "hidden"]
    texts = [f'token = "{word("0123456789abcdef", 40)}"' for _ in range(60)] + [f"password: {w} or call 49171234567890{i}" for w in plain for i in range(20)]
    texts += ['password="hunter2" and again hunter2', *[f"DB_PASSWORD={word('bcdfghjkmpqvwxz!&', 12)}Q ok" for _ in range(9)], "hunter of the hunter " * 10]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("src"))
    masked = [r.text for r in secret_scan.mask_secrets(docs, secret_scan.scan_secrets(docs)).orderBy("doc_id").collect()]
    assert masked == ['token = "[secret]"'] * 60 + texts[60:300] + [
        'password="[secret]" and again [secret]', *["DB_PASSWORD=[secret] ok"] * 9, texts[-1],
    ]


def test_near_duplicates_like_brute_force(docs, rows):
    found = {r.doc_id: r for r in ngram_join.near_duplicate_groups(docs, n=4, percent=85).collect()}
    sets = {}
    for r in rows:
        words = split((r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: found[i].component_id for i in group} == group
    assert {i: found[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}


def test_repeated_passages_like_brute_force(docs, rows):
    found = {r.doc_id: r for r in repeated_passages.remove_repeated(docs).collect()}
    texts, seen = [(r.doc_id, (r.text or "").encode()) for r in rows], defaultdict(int)
    for _, t in texts:
        for i in range(len(t) - 199):
            seen[t[i:i + 200]] += 1
    for doc_id, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        left = bytes(b for b, g in zip(t, gone) if not g)
        r = found[doc_id]
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(t), int(gone.sum()), hashlib.sha256(left).hexdigest())
        assert r.n_spans == int((np.diff(np.append(0, gone.astype(int))) == 1).sum())


@pytest.mark.parametrize("most", [0, 1000])
def test_words_tokenized_together_give_the_ids_of_whole_texts(most):
    parts = ["a", "B", "\u00e9", "e\u0301", "\u0301", "\u0130", "'s", "1", " ", "\u00a0", "\u2003", "\u200d", "\U0001f600", "\u4e2d",
             "\u1100", "\u1161", "\x00", "\x1c", "\x85", ".", "<|endoftext|>", "\n", "\u0958"]
    rng = np.random.default_rng(2)
    texts = [None, "", *["".join(rng.choice(parts, n % 14)) for n in range(3000)]]
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), most)
    whole = tokenizer.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    for _ in range(2):  # the second time all words may be known
        for some in slices(pa.array(texts), 2000):
            ids, bounds = tokenizer.ids(some)
            assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [w.ids for w in whole[some.first:some.first + len(some)]]


def test_neighbours_fill_a_sequence_until_none_is_left():
    ids = [np.array(x, "<u2").tobytes() for x in ([10, 11], [50], [10, 11], [11], [51], *[[10]] * 100, [50])]
    index = packing.Index(ids, np.ones(packing.VOCABULARY), np.arange(packing.VOCABULARY) > 1, 1.0)
    order = list(packing.reading_order(index, [len(x) // 2 for x in ids], 2048, 2048))
    assert sorted(order) == list(range(len(ids)))
    assert order[:2] == [0, 2] and order[-3:] == [1, 105, 4]  # more neighbours than one answer of the index holds


def test_packing_holds_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces = Tokenizer.from_file(path), packing.pack_documents(docs.where("doc_id > 0"), path, window=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for r in rows:
        if r.doc_id:
            ids, at = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4"), 0
            for p in sorted(by_doc[r.doc_id], key=lambda p: p.start):
                assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + p.length].tobytes()))
                at += p.length
            assert at == len(ids)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
        total = sum(p.length for p in own)
        assert total <= 256 and total & (total - 1) == 0


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.where("false")
    assert host_rules.judge_by_host(none).count() == mixing.mix_sources(none).count() == 0
    assert ngram_join.near_duplicate_groups(none).count() == repeated_passages.remove_repeated(none).count() == 0
    assert secret_scan.scan_secrets(none).count() == license_scan.scan_licenses(none).count() == 0
    assert lattice_join.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    messages = spark.createDataFrame([], "tree long, message long, parent long, role string, text string, score double")
    assert reply_trees.format_paths(reply_trees.best_paths(messages)).count() == 0
