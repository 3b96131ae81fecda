"""Every text-corpus operator on odd rows and on an empty table, and its results against plain versions.

All texts here, credentials and personal data among them, are made up for the tests.
"""

import json
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.llm import (
    chunks,
    credentials,
    decontaminate,
    language,
    mixing,
    personal,
    quality,
    simhash,
    toolcalls,
    toxicity,
    vantage,
)
from graphloom.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, target string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "pra", "sto", "tri") for b in ("den", "fal", "gor", "hin", "jut", "sk")]


def prose(seed, n, words=WORDS):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


def table(spark, texts, source="web", lang="en"):
    rows = [(i, t, lang, source, len(t or ""), None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    long = prose(1, 60_000)
    rows = [
        (1, None, None, None, None, "x", "x"),
        (2, "", "en", None, 0, None, None),
        (3, " \n\t ", None, "web", 3, None, None),
        (4, long, "en", "web", None, None, None),
        (4, long, "en", "web", None, None, None),
        (5, long, "en", "books", None, None, None),
        (None, prose(2, 80), "en", "web", None, None, None),
        (6, "é" * 5000, "xx", "web", None, None, None),
        (7, prose(3, 80), "en", "web", None, None, None),
    ]
    return spark.createDataFrame(rows, DOCS)


def operators(spark):
    items = spark.createDataFrame([(1, prose(9, 20)), (2, None), (3, "too short")], "item_id long, text string")
    scorer = toxicity.ToxicityModel({}, np.array([0.0] * 3 + [-5.0]), set())
    return {
        "mixing": lambda d: mixing.mix_sources(d.withColumn("size", mixing.word_count(F.col("text")))),
        "credentials": lambda d: credentials.redacted(credentials.find_credentials(d)),
        "near duplicates": simhash.near_duplicate_groups,
        "benchmark": lambda d: decontaminate.with_benchmark_matches(d, items),
        "toxicity": lambda d: d.withColumn("score", toxicity.toxicity_score(F.col("text"), scorer)),
        "languages": lambda d: language.with_language(d, language.train_languages(d)),
        "quality": quality.judged,
        "personal data": lambda d: personal.with_personal_data(d, personal.train_finder(d)),
    }


@pytest.mark.parametrize(
    "name",
    ["benchmark", "credentials", "languages", "mixing", "near duplicates", "personal data", "quality", "toxicity"],
)
def test_odd_rows_and_empty_tables(spark, odd_docs, name):
    apply = operators(spark)[name]
    assert apply(odd_docs).count() == odd_docs.count()
    assert apply(odd_docs.limit(0)).count() == 0


def test_one_of_repeated_ids_stays(spark, odd_docs):
    kept = simhash.without_near_duplicates(odd_docs)
    assert sorted(kept.select("doc_id").toPandas()["doc_id"].fillna(-1)) == [-1, 1, 4, 6, 7]
    assert kept.columns == odd_docs.columns


def test_targets_follow_the_weights_up_to_the_cap(spark):
    rows = [("a", 100, 1.0), ("b", 10, 2.0), ("c", 500, 3.0), (None, 0, 1.0)]
    found = mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long, weight double"))
    got = {r.source: r.target for r in found.collect()}
    # b is capped at 30; the other 580 are shared 1 : 3.
    assert got == pytest.approx({"a": 145, "b": 30, "c": 435, None: 0})


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    texts = [(i, "abc"[i % 7 % 3], 10 + i % 50) for i in range(6000)]
    docs = spark.createDataFrame(texts, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs)
    for row in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.max("target").alias("t")).collect():
        assert row.n == pytest.approx(row.t, rel=0.01)
    assert mixed.exceptAll(mixing.mix_sources(docs)).isEmpty()
    assert mixing.repeated(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_credentials_are_located_and_weak_parts_need_each_other(spark):
    key = "aB3" * 9
    texts = [
        'x password = "tiny" token: abcdefgh1 AKIA1234567890ABCD ' + "0f" * 20,
        f"see https://db.example.org/x with client_id=service7 and {key} there",
        f"see https://db.example.org/x alone, or {key} alone",
        "é token=abcdefgh api_key:secret=12345678",
    ]
    found = credentials.find_credentials(table(spark, texts)).orderBy("doc_id")
    spans = [r.s for r in found.select(credentials.span_text(F.col("credential_spans")).alias("s")).collect()]
    assert spans[0] == "assign:20:36,access:37:55,hex:56:96"
    assert [s.split(":")[0] for s in spans[1].split(",")] == ["endpoint", "identifier", "key"]
    assert spans[2] == ""
    assert spans[3] == "assign:2:16,assign:17:40"
    masked = [r.text for r in credentials.redacted(found).orderBy("doc_id").collect()]
    assert masked[0] == 'x password = "tiny" [SECRET] [SECRET] [SECRET]'
    assert masked[2] == texts[2]


def test_long_parts_of_credentials_meet(spark):
    key, url = "aB3" * 200, "https://db.example.org/" + "x" * 900
    texts = [
        f"{key} and then, client_id=service7",
        f"client_id=service7 {url} password=abcdefgh1",
        f"{key} {'far ' * 51} client_id=service7",
    ]
    found = credentials.find_credentials(table(spark, texts)).orderBy("doc_id")
    spans = [r.s for r in found.select(credentials.span_text(F.col("credential_spans")).alias("s")).collect()]
    assert [[s.split(":")[0] for s in row.split(",")] for row in spans] == [["key", "identifier"], ["endpoint", "assign"], [""]]
    assert [r.text for r in credentials.redacted(found).orderBy("doc_id").collect()][0] == "[SECRET] and then, [SECRET]"


def test_vantage_tree_finds_every_near_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(1 << 63, size=3000, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False)) for _ in base], np.uint64)
    values = np.unique(np.concatenate([base, base ^ flips]))
    want = {(i, j) for i, j in zip(*np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= 3, 1)))}
    exact = vantage.Forest(len(values))
    exact.join(*map(np.array, zip(*want)))
    found = vantage.Forest(len(values))
    for shift in (0, 32):
        tree = vantage.VantageTree(values[:500], 3, shift, 32)
        home, (row, leaf) = tree.home(values), tree.visits(values, 1)
        for shard in range(8):
            inner, outer = values[home == shard], values[row[(leaf == shard) & (home[row] < shard)]]
            a, b = vantage.link_within(inner, outer, 3, shift, 32, 1)
            found.join(np.searchsorted(values, a), np.searchsorted(values, b))
    assert (exact.root == found.root).all()


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 30)}}


def test_near_duplicates_match_all_pairs(spark):
    base = prose(5, 400)
    texts = [base, base.replace("badenXX", ""), base + " end", base.upper(), prose(6, 400), "", None, "one two"]
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(table(spark, texts)).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    assert prints == {i: simhash.fingerprint(t) for i, t in enumerate(texts)}
    assert [rows[i].component_id for i in range(8)] == [0, 0, 0 if (prints[0] ^ prints[2]).bit_count() <= 3 else 2, 0, 4, 5, 5, 7]


def test_edited_benchmark_items_are_found():
    rng = random.Random(4)
    items = [(str(i), prose(100 + i, 15 + i % 40)) for i in range(60)]
    passages, texts = decontaminate.Passages(items, 0.8, 5), []
    for _, text in items * 3:
        words = text.split()
        for _ in range(int(0.15 * len(words))):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [rng.choice(WORDS)] * rng.randrange(2)
        texts.append(f"{prose(rng.random(), 90)} {' '.join(words)}. {prose(rng.random(), 90)}")
    found = passages.search(texts)
    assert np.mean([items[i % 60][0] in {m["item_id"] for m in f} for i, f in enumerate(found)]) >= 0.95
    assert not any(passages.search([prose(i, 300) for i in range(2000, 2100)]))
    exact = passages.search(["Oh: " + items[7][1].upper() + "!"])[0]
    assert exact == [{"item_id": "7", "start": 4, "end": 4 + len(items[7][1]), "edits": 0}]


def test_short_repeated_and_unspaced_benchmark_items():
    item, han = prose("item", 20), "白鹭站在浅水里等待一条小鱼游过来然后飞走"
    passages = decontaminate.Passages([("short", "grey heron waits"), ("word", "Egret"), ("long", item), ("han", han)], 0.8, 1)
    edited = item.split()
    edited[4:6] = ["new"]
    text = f"{prose(1, 30)} {item} {item} {' '.join(edited)} {prose(2, 30)}"
    found = passages.search([text])[0]
    assert [(m["item_id"], m["edits"]) for m in found] == [("long", 0), ("long", 0), ("long", 2)]
    assert [text[m["start"] : m["end"]] for m in found] == [item, item, " ".join(edited)]
    found = passages.search(["A grey heron waits. Grey heron, waits; egret! grey heron", f"昨天{han[:9]}又{han[10:]}。"])
    assert [(m["item_id"], m["start"], m["end"]) for m in found[0]] == [("word", 39, 44), ("short", 2, 18), ("short", 20, 37)]
    assert [(m["item_id"], m["start"], m["end"], m["edits"]) for m in found[1]] == [("han", 2, 22, 1)]
    assert decontaminate.Passages([("word", "egret")], 0.8, 1).search(["no", "", "Egret"])[2]


@pytest.mark.parametrize("length", [59, 240, 600])
def test_long_benchmark_items_are_found_after_edits(length):
    rng = random.Random(length)
    items, texts = [(str(i), prose(f"{length} {i}", length)) for i in range(40)], []
    for _, text in items:
        words = text.split()
        for _ in range(int(0.19 * length)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [rng.choice(WORDS)] * rng.randrange(2)
        texts.append(f"{prose(rng.random(), 90)} {' '.join(words)} {prose(rng.random(), 90)}")
    found = decontaminate.Passages(items, 0.8, 5).search(texts)
    assert np.mean([str(i) in {m["item_id"] for m in f} for i, f in enumerate(found)]) >= 0.95


def test_toxicity_is_learnt_from_labels(spark):
    rows = [(i, prose(i, 60) + (" vilest grimble " if i % 5 == 0 else "") + prose(-i, 20), int(i % 5 == 0)) for i in range(600)]
    learnt = spark.createDataFrame([r[1:] for r in rows[:400]], "text string, toxic int")
    model = toxicity.train_toxicity(learnt)
    assert np.mean([(model.score(text) >= 0.5) == toxic for _, text, toxic in rows[400:]]) > 0.98
    assert toxicity.train_toxicity(learnt.limit(0)).score("vilest") < 0.5


def test_languages_and_their_mixtures(spark):
    other = [w[::-1] + "ø" for w in WORDS]
    rows = [("aa" if i % 2 else "bb", prose(i, 50, WORDS if i % 2 else other)) for i in range(100)]
    model = language.train_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert all(next(iter(model.mixture(prose(i, 30)))) == "aa" for i in range(200, 240))
    both = model.mixture(prose(1, 150) + " " + prose(2, 50, other))
    assert list(both) == ["aa", "bb"] and both["aa"] == pytest.approx(0.75, abs=0.08)
    assert model.mixture("123 !?") == model.mixture(None) == {}


def test_text_counts_match_a_plain_version():
    spaces = re.compile(r"[^\x20\x09-\x0D]+")
    for seed in range(60):
        text = "".join(random.Random(seed).choices(["a", "b", "é", "#", " ", "\n", "\n\n", " a b", " ", "\t"], k=80))
        words, lines = spaces.findall(text), text.split("\n")
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 3)}
        repeated = sum(bool(spaces.search(x)) and x in lines[:i] for i, x in enumerate(lines))
        assert quality.text_counts(text) == (len(words), len("".join(words)), text.count("#"), repeated, len(again))


def test_unusual_texts_of_a_source_are_dropped(spark):
    texts = [prose(i, 80) for i in range(400)] + [" ".join(w + "#$" for w in prose(1, 80).split()), prose(2, 20)]
    kept = {r.doc_id: r.kept for r in quality.judged(table(spark, texts)).collect()}
    assert [i for i, k in kept.items() if not k] == [400, 401]


def test_limits_follow_the_group_alone(spark):
    long_words = " ".join(a + b for a, b in zip(prose(1, 80).split(), prose(2, 80).split()))
    texts = [prose(i, 80) for i in range(400)] + [long_words]
    kept = {r.doc_id: r.kept for r in quality.judged(table(spark, texts)).collect()}
    assert [i for i, k in kept.items() if not k] == [400]


def test_repeated_passages_resist_shifts(spark):
    passage = prose("shared", 70)
    texts = [f"{prose(i, 100)} {passage} {prose(f"end {i}", 40)}" for i in range(1, 9)] + [prose(50 + i, 150) for i in range(8)] + [None, ""]
    found = chunks.repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id for r in found} == set(range(8))
    assert all(r.start_word >= 99 and r.end_word <= 171 and r.first_doc_id == 0 for r in found)
    assert [r.doc_id for r in found if r.is_first] == [0]


def test_one_copy_of_every_repeated_text_stays(spark):
    licence, story, refrain = prose("licence", 60), prose("story", 200), prose("refrain", 150)
    copied = f"{story} {licence}"
    song = " ".join(f"{prose(i, 50)} {refrain}" for i in range(70, 74))
    texts = [prose(60, 90), f"{prose(61, 90)} {licence}", copied, copied, song]
    left = [t.split() for t in texts]
    for r in chunks.repeated_passages(table(spark, texts)).collect():
        if not r.is_first:
            left[r.doc_id][r.start_word : r.end_word] = [None] * (r.end_word - r.start_word)
    sizes = [sum(w is not None for w in words) for words in left]
    assert sizes[:2] == [90, 150] and left[2][:200] == story.split()
    # Up to two chunks at either end of a later copy may stay.
    assert sizes[2] < 230 and sizes[3] < 30
    assert left[4][:200] == song.split()[:200] and sizes[4] < 4 * 50 + 150 + 3 * 40


def test_copies_that_share_an_id_are_passages(spark, odd_docs):
    docs = spark.createDataFrame([(3, prose("one", 80), 1), (3, prose("one", 80), 2), (3, prose("two", 80), 3)], "doc_id long, text string, row int")
    found = chunks.repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.start_word, r.end_word, r.is_first) for r in found) == [(3, 0, 80, False), (3, 0, 80, True)]
    # Three of the odd rows hold one long text, two of them under one id.
    firsts = [(r.doc_id, r.is_first) for r in chunks.repeated_passages(odd_docs).where("end_word - start_word > 50000").collect()]
    assert sorted(firsts) == [(4, False), (4, True), (5, False)]
    assert chunks.repeated_passages(odd_docs.limit(0)).isEmpty()


def test_personal_data_matches_plain_patterns(spark):
    texts = ["a.b@c.org_d@e.f @x a@b", "1.2.3.4 999.1.1.1 x 4111 1111 1111 1111, +49 (30) 123-4567 or 4111111111111112"]
    rows = personal.with_personal_data(table(spark, texts), personal.PersonalDataFinder()).orderBy("doc_id").select("personal.*").collect()
    assert rows[0].spans == "email:0:9,email:9:15"
    assert rows[1].spans == "ip:0:7,card:20:39,phone:41:58"


def test_tool_calls_link_in_order(spark):
    schemas = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer", "maximum": 9}}}}
    calls = [(1, i, f"c{i}", f"c{i - 1}" if i else None, "add", json.dumps({"b": "é", "a": i})) for i in range(12)]
    calls += [(2, 0, "x", "y", "add", "{}"), (2, 1, "y", "x", "none", "{"), (None, 0, "z", None, None, None), calls[3]]
    results = [(1, i + 1, f"c{i}", "ok") for i in range(11)] + [(3, 0, "lost", "ok")]
    found = toolcalls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, after_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        schemas,
    )
    rows = {(r.conv_id, r.call_id): r for r in found.collect()}
    assert [rows[1, f"c{i}"].depth for i in range(12)] == list(range(12))
    assert rows[1, "c3"].record == '{"arguments":{"a":3,"b":"é"},"errors":[],"id":"c3","name":"add","result":"ok"}'
    assert [rows[1, c].valid for c in ("c9", "c10", "c11")] == [True, False, False]
    assert rows[2, "x"].depth is None and json.loads(rows[2, "x"].record)["errors"] == ["arguments.a: missing", "no result"]
    assert json.loads(rows[3, "lost"].record)["errors"] == ["no such call"] and len(rows) == 15
