"""Reports on links, graphs and portfolios against SQL and plain Python."""

import pytest

import brute as B
from graphloom.plans import reports
from oracle import assert_same
from test_graph import _lines


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_record_links_match_sql(spark, folder):
    assert assert_same(reports.check_record_links(spark, folder), folder, reports.RECORD_LINKS_SQL)


def test_portfolios_match_sql(spark, folder):
    assert assert_same(reports.organisation_portfolios(spark, folder), folder, reports.PORTFOLIOS_SQL)


def test_graph_profile_matches_counting(spark, folder):
    triples, _ = B.scan(_lines(folder))
    classes, held = {}, {}
    for s, p, o, kind, *_ in triples:
        classes.setdefault(s, set()).update({o} if p == B.RDF + "type" and kind == "iri" else ())
    for s, p, *o in triples:
        for c in classes[s] or {""}:
            held.setdefault((c, p), {}).setdefault(s, set()).add(tuple(o))
    want = {
        (c, p, sum(c in (own or {""}) for own in classes.values()), len(nodes), sum(map(len, nodes.values())),
         len(set().union(*nodes.values())), max(map(len, nodes.values())))
        for (c, p), nodes in held.items()
    }
    got = [tuple(r) for r in reports.profile_dump_graph(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)
