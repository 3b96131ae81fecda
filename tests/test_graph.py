"""Dump-graph jobs against the brute-force versions in ``brute``."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute as B
from graphloom.plans import graph as G


def _lines(folder):
    t = pq.read_table(f"{folder}/ntriples.parquet").to_pydict()
    return list(zip(t["file"], t["line_no"], t["line"]))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_scan_ntriples_matches_line_parser(spark, folder):
    want, rejects = B.scan(_lines(folder))
    got = {tuple(r) for r in G.scan_ntriples(spark, folder).collect()}
    assert got == want
    got_rejects = sorted(tuple(r) for r in G.ntriples_rejects(spark, folder).collect())
    assert got_rejects == sorted(rejects)


def test_ingest_rows_match_solutions(spark, folder):
    triples, _ = B.scan(_lines(folder))
    want = Counter(B.ingest_rows(B.ingest_solutions(triples)))
    rows = G.ingest_dcat_rows(spark, folder).collect()
    got = Counter((r["name"], r["description"], r["website"], r["contactEmail"]) for r in rows)
    assert got == want
    assert all(r["id"].startswith("import-") and len(r["id"]) == 39 for r in rows)


def test_ingest_ids_are_stable_and_distinct_per_values(spark, folder):
    a = G.ingest_dcat_rows(spark, folder)
    ids = {tuple(r) for r in a.collect()}
    by_id = {}
    for r in ids:
        by_id.setdefault(r[0], set()).add(r[1:])
    assert all(len(v) == 1 for v in by_id.values())
    assert ids == {tuple(r) for r in G.ingest_dcat_rows(spark, folder).collect()}


def test_ingest_report_min_count_and_datatype(spark, folder):
    triples, _ = B.scan(_lines(folder))
    sub = {}
    for s, p, o, *_ in triples:
        if p == B.RDFS + "subClassOf":
            sub.setdefault(s, set()).add(o)
    target = B.DCAT + "Dataset"

    def reaches(c, seen=None):
        seen = seen or set()
        if c == target:
            return True
        return any(reaches(x, seen | {c}) for x in sub.get(c, ()) if x not in seen)

    focus = {s for s, p, o, *_ in triples if p == B.RDF + "type" and reaches(o)}
    want = set()
    for f in focus:
        for path in (B.DCT + "title", B.DCT + "description"):
            vals = [t for t in triples if t[0] == f and t[1] == path]
            if not vals:
                want.add((f, path, "MinCount", None, "Violation"))
            for t in vals:
                if not (t[3] == "literal" and t[4] == B.XSD + "string"):
                    want.add((f, path, "Datatype", t[2], "Violation"))
    got = {tuple(r) for r in G.ingest_validation_report(spark, folder).collect()}
    assert got == want


def test_datasets_without_description(spark, folder):
    triples, _ = B.scan(_lines(folder))
    ds = B.typed(triples, B.DCAT + "Dataset")
    titled = {t[0] for t in triples if t[1] == B.DCT + "title"}
    described = {t[0] for t in triples if t[1] == B.DCT + "description"}
    want = (ds & titled) - described
    got = {r[0] for r in G.datasets_without_description(spark, folder).collect()}
    assert got == want


def test_value_rules(spark, folder):
    import re

    triples, _ = B.scan(_lines(folder))
    ds = B.typed(triples, B.DCAT + "Dataset")
    want = set()
    for s, p, o, kind, dt, lang in triples:
        if p == B.VCARD + "hasEmail" and not re.fullmatch(r"mailto:[^@\s,;]+@[^@\s,;]+", o):
            want.add((s, p, "Pattern", o))
        if p == B.DCT + "title" and s in ds:
            if len(o) > 200:
                want.add((s, p, "MaxLength", o))
            if lang and lang.lower() not in ("en", "de"):
                want.add((s, p, "LanguageIn", o))
    got = {tuple(r) for r in G.check_value_constraints(spark, folder).collect()}
    assert got == want
