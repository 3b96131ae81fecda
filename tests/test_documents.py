"""RDF document readers: exact triples per syntax, scoping of blank nodes, rejects."""

from __future__ import annotations

import pytest

from graphloom import vocab as V
from graphloom.sources import documents as D
from graphloom.sources.jsonld import parse_jsonld
from graphloom.sources.rdfxml import parse_rdfxml
from graphloom.sources.turtle import RdfSyntaxError, parse_turtle

EX = "http://example.org/"
S = V.XSD_STRING

# One small catalogue graph in three syntaxes, made up for the test.  Text with a line break,
# quotes, a backslash and non-Latin letters, a language tag, a typed value,
# an IRI, and a blank contact node.
TURTLE = r'''@prefix dcat: <http://www.w3.org/ns/dcat#> .
@prefix dct: <http://purl.org/dc/terms/> .
PREFIX vcard: <http://www.w3.org/2006/vcard/ns#>
@base <http://example.org/> .
<ds/1> a dcat:Dataset ;
    dct:title "Kohorte \"Nord\"\nzwei"@de, """研究 \\ long""" ;
    dct:issued "2024-01-02"^^<http://www.w3.org/2001/XMLSchema#date> ;
    dcat:landingPage <page/1> ;
    dcat:contactPoint [ vcard:hasEmail "mailto:a@example.org" ] .
'''

JSONLD = r'''{
  "@context": {"@base": "http://example.org/", "dcat": "http://www.w3.org/ns/dcat#",
               "dct": "http://purl.org/dc/terms/", "vcard": "http://www.w3.org/2006/vcard/ns#",
               "title": {"@id": "dct:title"},
               "page": {"@id": "dcat:landingPage", "@type": "@id"},
               "issued": {"@id": "dct:issued", "@type": "http://www.w3.org/2001/XMLSchema#date"}},
  "@graph": [{
    "@id": "ds/1", "@type": "dcat:Dataset",
    "title": [{"@value": "Kohorte \"Nord\"\nzwei", "@language": "de"}, "研究 \\ long"],
    "issued": "2024-01-02",
    "page": "page/1",
    "dcat:contactPoint": {"vcard:hasEmail": "mailto:a@example.org"}
  }]
}'''

RDFXML = '''<?xml version="1.0" encoding="utf-8"?>
<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:dcat="http://www.w3.org/ns/dcat#"
         xmlns:dct="http://purl.org/dc/terms/" xmlns:vcard="http://www.w3.org/2006/vcard/ns#"
         xml:base="http://example.org/">
  <dcat:Dataset rdf:about="ds/1">
    <dct:title xml:lang="de">Kohorte &quot;Nord&quot;
zwei</dct:title>
    <dct:title>研究 \\ long</dct:title>
    <dct:issued rdf:datatype="http://www.w3.org/2001/XMLSchema#date">2024-01-02</dct:issued>
    <dcat:landingPage rdf:resource="page/1"/>
    <dcat:contactPoint rdf:parseType="Resource"><vcard:hasEmail>mailto:a@example.org</vcard:hasEmail></dcat:contactPoint>
  </dcat:Dataset>
</rdf:RDF>
'''

DS = EX + "ds/1"


def _expected(bnode: str, backslashes: str):
    return {
        (DS, V.RDF_TYPE, V.DCAT + "Dataset", "iri", "", ""),
        (DS, V.DCT + "title", 'Kohorte "Nord"\nzwei', "literal", V.RDF_LANGSTRING, "de"),
        (DS, V.DCT + "title", f"研究 {backslashes} long", "literal", S, ""),
        (DS, V.DCT + "issued", "2024-01-02", "literal", V.XSD_DATE, ""),
        (DS, V.DCAT + "landingPage", EX + "page/1", "iri", "", ""),
        (DS, V.DCAT + "contactPoint", bnode, "bnode", "", ""),
        (bnode, V.VCARD + "hasEmail", "mailto:a@example.org", "literal", S, ""),
    }


def _bnode(triples):
    return next(t[2] for t in triples if t[1] == V.DCAT + "contactPoint")


def test_turtle_exact():
    got = set(parse_turtle(TURTLE))
    assert got == _expected(_bnode(got), "\\")


def test_jsonld_exact():
    got = set(parse_jsonld(JSONLD))
    assert got == _expected(_bnode(got), "\\")


def test_rdfxml_exact():
    got = set(parse_rdfxml(RDFXML))
    assert got == _expected(_bnode(got), "\\")


def test_turtle_collections_numbers_and_anonymous_subjects():
    got = parse_turtle('@prefix : <http://e/> . [] :p ( 1 2.5 -3e2 true ) . :a :b "x" .')
    kinds = {(t[2], t[4]) for t in got if t[1] == V.RDF + "first"}
    assert kinds == {("1", V.XSD_INTEGER), ("2.5", V.XSD_DECIMAL), ("-3e2", V.XSD_DOUBLE), ("true", V.XSD_BOOLEAN)}
    assert sum(1 for t in got if t[1] == V.RDF + "rest") == 4
    assert ("http://e/a", "http://e/b", "x", "literal", S, "") in got


# Deliberately broken documents, made up for the test: truncated, undeclared, remote, DTD.
@pytest.mark.parametrize(
    "parser, text",
    [
        (parse_turtle, '@prefix : <http://e/> . :a :b "never closed'),
        (parse_turtle, "undeclared:a undeclared:b undeclared:c ."),
        (parse_jsonld, '{"@context": "http://example.org/remote-context.jsonld", "@id": "x"}'),
        (parse_jsonld, '{"@graph": [{"@id": "http://e/a", '),
        (parse_rdfxml, '<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#"><rdf:Description>'),
        (parse_rdfxml, '<!DOCTYPE x [<!ENTITY e "boom">]><x/>'),
    ],
)
def test_broken_documents_raise(parser, text):
    with pytest.raises(RdfSyntaxError):
        parser(text)


def test_document_triples_scope_blank_nodes_and_reject_broken(spark):
    # Uploads made up for the test, some deliberately broken or misnamed.
    docs = spark.createDataFrame(
        [
            ("a.ttl", '@prefix : <http://e/> . _:shared :p "1" .'),
            ("b.ttl", '@prefix : <http://e/> . _:shared :p "1" .'),
            ("c.nt", '<http://e/x> <http://e/p> "ok" .\n# comment\n\n'),
            ("d.nt", '<http://e/y> <http://e/p> "ok" .\nnot a statement\n'),
            ("e.jsonld", '{"@id": "http://e/z", "http://e/p": "v"'),
            ("f.txt", "<http://e/q> <http://e/p> <http://e/r> ."),
            ("g", "nothing"),
            ("h.TTL", "@prefix : <http://e/> . :a :b :c ."),
        ],
        "doc_path string, content string",
    )
    triples = {tuple(r) for r in D.document_triples(docs).collect()}
    shared = {t[0] for t in triples if t[1] == "http://e/p" and t[2] == "1"}
    assert len(shared) == 2 and all(s.startswith("_:") for s in shared)
    assert ("http://e/x", "http://e/p", "ok", "literal", S, "") in triples
    assert not any(t[0] in ("http://e/y", "http://e/z", "http://e/q", "http://e/a") for t in triples)
    assert len(triples) == 3
    rejects = {(r.doc_path, r.reason) for r in D.document_rejects(docs).collect()}
    assert rejects == {
        ("d.nt", "parse error"),
        ("e.jsonld", "parse error"),
        ("f.txt", "unknown format"),
        ("g", "unknown format"),
        ("h.TTL", "unknown format"),
    }


def test_same_graph_from_every_syntax(spark):
    docs = spark.createDataFrame(
        [("x.ttl", TURTLE), ("x.jsonld", JSONLD), ("x.rdf", RDFXML)], "doc_path string, content string"
    )
    triples = D.document_triples(docs).collect()
    no_bnodes = {tuple(t) for t in triples if t.o_kind != "bnode" and not t.s.startswith("_:")}
    expected = {t for t in _expected("_:x", "\\") if t[3] != "bnode" and not t[0].startswith("_:")}
    assert no_bnodes == expected
    # One contact node per document: blank nodes never merge across documents.
    assert len({t.o for t in triples if t.p == V.DCAT + "contactPoint"}) == 3


def test_ntriples_long_escapes_in_the_jvm(spark):
    from graphloom.sources.ntriples import triples_from_lines

    lines = spark.createDataFrame(
        [
            ("f", r'<http://e/a> <http://e/p> "smile \U0001F600 and \u00e9" .'),
            ("f", r'<http://e/a> <http://e/p> "not an escape: \\U0001F600" .'),
            ("f", r'<http://e/\U0000004Fk> <http://e/p> "q\U00000022" .'),
        ],
        "file string, line string",
    )
    got = {(r.s, r.o) for r in triples_from_lines(lines).collect()}
    assert got == {
        ("http://e/a", "smile \U0001F600 and \u00e9"),
        ("http://e/a", "not an escape: \\U0001F600"),
        ("http://e/Ok", 'q"'),
    }
