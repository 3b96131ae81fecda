"""Uploaded catalogues merged into one graph; all documents here are made up for the tests."""

import json

import pytest

from graphloom import vocab as V
from graphloom.operators.canonical import canonical_lines
from graphloom.plans.documents import merge_uploads
from graphloom.sources.documents import read_rdf
from graphloom.sources.jsonld import parse_jsonld
from graphloom.sources.rdfxml import parse_rdfxml
from graphloom.sources.turtle import RdfSyntaxError

EX = "http://example.org/"


def facts(triples):
    return {(s, p, o) for s, p, o, *_ in triples}


def test_jsonld_maps_give_their_values_and_keys():
    doc = {
        "@context": {
            "@vocab": EX,
            "@base": EX,
            "part": {"@container": "@index"},
            "named": {"@container": "@index", "@index": "name"},
            "byId": {"@container": "@id"},
            "byType": {"@container": "@type"},
            "of": {"@reverse": "has", "@container": "@index"},
        },
        "@id": "a",
        "part": {"x": [{"@id": "p1"}, "text"], "y": {"@id": "p2", "size": 3}},
        "named": {"first": {"@id": "n1"}, "@none": {"@id": "n2"}},
        "byId": {"i1": {"size": 1}},
        "byType": {"Kind": ["t1", {"@id": "t2", "@type": "Other"}]},
        "of": {"z": {"@id": "whole"}},
        "tag": {"@set": ["u", ["v"]]},
        "@included": [{"@id": "b", "size": 2}],
    }
    expected = """a part p1|a part text|a part p2|p2 size 3|a named n1|n1 name first|a named n2|a byId i1|i1 size 1
        a byType t1|t1 type Kind|a byType t2|t2 type Kind|t2 type Other|whole has a|a tag u|a tag v|b size 2"""
    literals = {"text", "first", "u", "v", "1", "2", "3"}
    want = set()
    for line in expected.replace("\n", "|").split("|"):
        s, p, o = line.split()
        want.add((EX + s, V.RDF_TYPE if p == "type" else EX + p, o if o in literals else EX + o))
    assert facts(parse_jsonld(json.dumps(doc))) == want
    with pytest.raises(RdfSyntaxError):
        parse_jsonld(json.dumps({"@context": {"@vocab": EX}, "@included": ["text"]}))


def rdfxml(body):
    return f'<rdf:RDF xmlns:rdf="{V.RDF}" xmlns:e="{EX}" xml:base="{EX}doc">{body}</rdf:RDF>'


def test_rdfxml_ids_name_statements():
    body = '<e:C rdf:about="a"><e:p rdf:ID="s1" rdf:resource="b"/><e:q rdf:ID="s2" xml:lang="en">text</e:q></e:C>'
    triples = parse_rdfxml(rdfxml(body))
    want = {(EX + "a", V.RDF_TYPE, EX + "C"), (EX + "a", EX + "p", EX + "b"), (EX + "a", EX + "q", "text")}
    for name, p, o in (("s1", "p", EX + "b"), ("s2", "q", "text")):
        s = f"{EX}doc#{name}"
        want |= {(s, V.RDF_TYPE, V.RDF + "Statement"), (s, V.RDF + "subject", EX + "a")}
        want |= {(s, V.RDF + "predicate", EX + p), (s, V.RDF + "object", o)}
    assert facts(triples) == want
    assert (f"{EX}doc#s2", V.RDF + "object", "text", "literal", V.RDF_LANGSTRING, "en") in triples
    with pytest.raises(RdfSyntaxError, match="twice"):
        parse_rdfxml(rdfxml('<e:C rdf:ID="x"/><e:C rdf:ID="x"/>'))


def test_merged_uploads_read_back_whole_from_every_format(spark, scratch):
    items = " ".join(f"[ <{EX}name> {i} ]" for i in range(150))
    docs = [
        ("a.ttl", f"<{EX}a> <{EX}list> ( {items} ) . _:x <{EX}p> 1 ."),
        ("b.rdf", rdfxml('<rdf:Description rdf:nodeID="x"><e:p><rdf:Bag><rdf:li>1</rdf:li></rdf:Bag></e:p></rdf:Description>')),
        ("c.jsonld", json.dumps({"@context": {"@vocab": EX}, "@id": EX + "a", "in": {"deep": {"deeper": ["1", 1.5]}}})),
        ("broken.ttl", "<a> <b>"),
        ("d.TTL", f"<{EX}lost> <{EX}p> 1 ."),
        ("e.nt", f"<{EX}lost> <{EX}p> <{EX}q> ."),
        ("plain", ""),
    ]
    folders = merge_uploads(spark.createDataFrame(docs, "doc_path string, content string"), f"{scratch}/merged")
    rejects = {r.doc_path: r.reason for r in spark.read.parquet(f"{scratch}/merged/rejects").collect()}
    assert rejects == {"broken.ttl": "parse error"} | dict.fromkeys(("d.TTL", "e.nt", "plain"), "unknown format")
    syntaxes = {"nt": "ntriples", "ttl": "turtle", "jsonld": "jsonld", "rdfxml": "rdfxml"}
    graphs = {name: read_rdf(spark, folder, syntaxes[name]) for name, folder in folders.items()}
    # 1 link, 150 cells of two triples, 150 names and one triple of _:x; 3 of the bag; 4 of the nested nodes.
    assert {name: g.count() for name, g in graphs.items()} == dict.fromkeys(syntaxes, 1 + 450 + 1 + 3 + 4)
    forms = [[r.line for r in canonical_lines(graphs[name]).orderBy("line_no").collect()] for name in ("nt", "rdfxml")]
    assert forms[0] == forms[1]
