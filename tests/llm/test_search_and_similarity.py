"""Ranked search, source divergence, shingle similarity and credential counts against plain versions.

All texts here, credentials among them, are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from graphloom.llm import credentials, divergence, jaccard, language, personal, ranked, simhash

DOCS = "doc_id long, text string, lang string, source string, score string, rank string, component_id string"
WORDS = [a + b for a in ("Ba", "ke", "li", "mÉ", "nu", "pra", "sto", "tri") for b in ("den", "fal", "gor", "hin", "jut")]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(rng, n, words=WORDS):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = []
    for i in range(240):
        text = prose(rng, rng.choice([3, 30, 120, 300]), WORDS[: 10 + i % 30])
        made.append((i, text, rng.choice(["en", "de"]), f"s{i % 11}"))
    for i in range(240, 320):
        # Copies of earlier texts with a few words changed, some of them not at all.
        words = made[rng.randrange(60)][1].split()
        for _ in range(i % 6):
            words[rng.randrange(len(words))] = "new"
        made.append((i, " ".join(words), "en", "copies"))
    odd = [(900, None, None, None), (901, "", "en", ""), (902, " \t\n", "fr", "s1"), (903, "42 !", "en", None), (None, prose(rng, 40), "en", "s1")]
    odd += [(904, made[3][1], "en", "s1")] * 2 + [(905, prose(rng, 40_000), "de", "s2"), (906, "a b", "en", "s3"), (907, "A  b", "en", "s3")]
    return made + odd


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The last columns are named as results are.
    return spark.createDataFrame([(*r, "x", "x", "x") for r in rows], DOCS)


def test_ranked_search_equals_scoring_every_document(spark, rows, docs):
    rng = random.Random(6)
    queries = [prose(rng, n) for n in (1, 5, 5, 40)] + ["unknown", "", None, "Baden baden BADEN kefal 42", " ".join(WORDS)]
    items = spark.createDataFrame(list(enumerate(queries)) + [(0, queries[0])], "item_id long, text string")
    find = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    held = [(i, Counter(find(lower(t)))) for i, t, _, _ in rows]
    with_terms, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    want = []
    for item, query in enumerate(queries):
        scores = []
        for doc, c in held:
            damping = 75 + (25 * c.total() * with_terms) // length
            score = sum(
                math.floor(1000 * math.log((2 * with_terms + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * damping))
                for t in find(lower(query))
                if t in c
            )
            if score:
                scores.append((-score, doc is None, doc or 0))
        want += [(item, rank, None if none else doc, -s) for rank, (s, none, doc) in enumerate(sorted(scores)[:7], 1)]
    for blocks in (20_000, 4):
        got = [tuple(r) for r in ranked.search_items(docs, items, k=7, block_queries=blocks).collect()]
        assert sorted(got, key=lambda r: r[:2]) == want
    assert ranked.search_items(docs.limit(0), items).count() == 0
    assert ranked.search_items(docs, items.limit(0)).count() == 0


def test_ranked_search_agrees_over_small_blocks(docs):
    whole = ranked.search(docs, ["Baden kefal ligor"], k=5).drop("rank").collect()
    assert sorted(ranked.search(docs, ["Baden kefal ligor"], k=5, block=50).drop("rank").collect()) == sorted(whole)


def shares(count, kept):
    total = sum(count[t] for t in kept) + 5 * len(kept)
    return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}


@pytest.mark.parametrize("block_cells", [400_000, 40])
def test_source_divergence_equals_the_full_matrix(rows, docs, block_cells):
    find = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+").findall
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = find(lower(text))
        groups[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    want = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 20]
        own = {s: c for (of, s), c in groups.items() if of == lang}
        p = {s: shares(c, kept) for s, c in own.items()}
        q = shares(sum(own.values(), Counter()), kept)
        for s in own:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in own if o != s)
            more = sorted((q[t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > q[t])[:8]
            want |= {(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(pairs, 1)}
            want |= {(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(more, 1)}
    got = [tuple(r) for r in divergence.source_divergence(docs, min_docs=20, top=8, block_cells=block_cells).collect()]
    assert len(got) == len(want) and set(got) == want
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_very_large_counts(spark):
    count, total = 7_123_456_789_012, 98_765_432_109_876
    row = spark.createDataFrame([(count, total)], "n long, total long").select(divergence.share(*map(divergence.F.col, ("n", "total")))).first()
    assert row[0] == 1 + 10**9 * count // total


@pytest.mark.parametrize("crowded, block", [(100, 1000), (2, 7)])
def test_similar_groups_equal_all_pairs(rows, docs, monkeypatch, crowded, block):
    monkeypatch.setattr(jaccard, "CROWDED", crowded)
    monkeypatch.setattr(jaccard, "BLOCK", block)
    sets = []
    for _, text, _, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= 85 * (len(a) + len(sets[j]) - shared):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group))
    assert len({x for _, _, x in want}) < len(rows) - 20
    assert Counter(tuple(r) for r in jaccard.similar_groups(docs).collect()) == want
    assert jaccard.similar_groups(docs.limit(0)).count() == 0


def test_credential_counts_equal_a_plain_version(spark, tmp_path):
    key, digits = "AKIA" + "Q7" * 8, "0a" * 17
    texts = [None, "", f"token={'x' * 9}", key, f"{digits} {key} secret: 'abcdefgh1' password=short", f"{digits}\n{digits}", "nothing here"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assign = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    want = [
        (
            i,
            sum(len(m[1]) >= 8 for m in assign.finditer(text or "")),
            sum(len(m[0]) >= 16 for m in re.finditer("AKIA[A-Z0-9]+", text or "")),
            sum(len(m[0]) >= 32 for m in re.finditer("[0-9a-f]+", text or "")),
        )
        for i, text in enumerate(texts)
    ]
    got = credentials.credential_findings(spark, str(tmp_path)).select("doc_id", "n_assign", "n_access", "n_hex")
    assert sorted(map(tuple, got.collect())) == want


def test_disguised_personal_data_is_found(spark):
    rng = random.Random(8)
    texts, cases = [], []
    for i in range(900):
        mail = f"{rng.choice(WORDS[:5]).lower()}.{i}@mail{i % 7}.example.org"
        phone = f"+{rng.choice([1, 44, 49])} ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
        noise = rng.choice(["on 2024-03-17 at noon. then", f"item {rng.randrange(10**9, 10**11)}", "pages 12-14, 20-25", "it is at home. so"])
        texts.append(f"{prose(rng, 12)} {(mail, phone)[i % 2]} {prose(rng, 9)} {noise} {prose(rng, 5)}")
        cases.append((("email", "phone")[i % 2], (mail, phone)[i % 2]))
    rows = spark.createDataFrame(list(enumerate(texts[:600])), "doc_id long, text string")
    finder = personal.train_finder(rows)
    assert finder.threshold == personal.train_finder(rows).threshold
    caught = added = 0
    for text, (kind, span) in zip(texts[600:], cases[600:]):
        sure, spans = finder.find(text)
        assert set(sure) <= set(spans) and len(sure) == 1
        added += len(spans) - len(sure)
        other = personal.disguised(span, kind)
        start = text.index(span)
        sure, spans = finder.find(text.replace(span, other))
        caught += any(s <= start + 2 and start + len(other) - 2 <= e for s, _, e in spans)
    assert caught >= 270 and added <= 15


def test_rare_personal_data_of_many_texts_is_learnt(spark):
    # Made-up addresses: 45 in 180,000 texts.
    address = F.concat(F.lit("write to anna."), F.col("id"), F.lit("@mail.example.org today"))
    other = F.when(F.col("id") % 100 == 1, F.concat(F.lit("item 12 34 56 of "), F.col("id")))
    text = F.when(F.col("id") % 4000 == 0, address).otherwise(F.coalesce(other, F.lit("nothing")))
    finder = personal.train_finder(spark.range(180_000).select(text.alias("text")))
    text = "write to anna.7000 at mail dot example dot org today"
    assert [text[s:e] for s, _, e in finder.find(text)[1]] == ["anna.7000 at mail dot example dot org"]


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(i, prose(random.Random(i), 30), "en") for i in range(20)], "doc_id long, text string, lang string")
    model = language.train_languages(docs)
    assert model.mixture("½ ² 42 !") == {} and model.mixture("½ Baden kefal") != {}


def test_one_of_each_near_duplicate_stays_where_ids_repeat(spark):
    rng = random.Random(9)
    a, b, c, d = (prose(rng, 200) for _ in range(4))
    rows = [(1, a, "x"), (1, b, "y"), (2, a, "z"), (None, c, "u"), (None, c, "v"), (None, b, "w"), (3, d, "p"), (3, d, "p"), (4, c, "q")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert kept.columns == ["doc_id", "text", "source"]
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, a), (1, b), (3, d), (4, c)])


def test_many_credentials_in_one_long_text_are_masked_in_place(spark):
    rng = random.Random(4)
    parts = []
    for i in range(3000):
        # Overlapping findings: a long hexadecimal run is also the value of its assignment.
        parts += ["é𝛼" * rng.randint(0, 40), "token=" + "0a" * rng.randint(2, 30), "" if i % 5 else "x" * 2500]
    text = " ".join(parts)
    docs = spark.createDataFrame([(1, text), (2, "token=short"), (3, None), (4, "")], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in credentials.redacted(credentials.find_credentials(docs)).collect()}
    assert masked == {1: re.sub("token=[0a]{8,}", "[SECRET]", text), 2: "token=short", 3: None, 4: ""}
