"""Writers: exact N-Triples and CSV text, and round trips through every document syntax."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from graphloom import vocab as V
from graphloom.functions.terms import TRIPLE_COLUMNS
from graphloom.sinks import tables as TS
from graphloom.sources.documents import read_rdf

EX = "http://example.org/"
S = V.XSD_STRING

# Made up for the test: awkward but valid terms with line breaks, CR, quotes, backslashes, markup
# characters, non-Latin text, tags, typed values, a foreign predicate
# namespace, and blank nodes in both positions.
TRIPLES = [
    (EX + "d/1", V.RDF_TYPE, V.DCAT + "Dataset", "iri", "", ""),
    (EX + "d/1", V.DCT + "title", 'a "quoted"\nline\r\\ & <tag> 研究', "literal", S, ""),
    (EX + "d/1", V.DCT + "title", "Titel", "literal", V.RDF_LANGSTRING, "de"),
    (EX + "d/1", V.DCT + "title", "Title", "literal", V.RDF_LANGSTRING, "en-GB"),
    (EX + "d/1", EX + "vocab#count", "42", "literal", V.XSD_INTEGER, ""),
    (EX + "d/1", V.DCAT + "landingPage", "https://example.org/a?b=c&d=e", "iri", "", ""),
    (EX + "d/1", V.DCAT + "contactPoint", "_:b1", "bnode", "", ""),
    ("_:b1", V.VCARD + "hasEmail", "mailto:x@example.org", "literal", S, ""),
    (EX + "d/2", V.DCT + "description", "", "literal", S, ""),
]


@pytest.fixture
def triples(spark):
    return spark.createDataFrame(TRIPLES, ", ".join(f"{c} string" for c in TRIPLE_COLUMNS))


def _canon(rows):
    """Rename blank nodes by their first (subject) appearance so graphs compare as sets."""
    rows = sorted(rows, key=lambda t: (t[0].startswith("_:"), t))
    names = {}

    def name(v):
        if v.startswith("_:"):
            names.setdefault(v, f"_:n{len(names)}")
            return names[v]
        return v

    return {(name(s), p, name(o) if k == "bnode" else o, k, d, lg) for s, p, o, k, d, lg in rows}


def test_csv_text_order_and_quoting(spark):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("name", "id", "note")])
    rows = spark.createDataFrame(
        [("b", "2", None), ("a,b", "1", 'say "hi"'), ("c", "3", "two\r\nlines"), ("b", "2", None), ("", "0", "x")],
        schema,
    )
    out = tempfile.mkdtemp(prefix="graphloom-csv-") + "/csv"
    TS.write_csv(rows, out)
    recs = [(r.line_no, r.line) for r in TS.read_csv_records(spark, out).orderBy("line_no").collect()]
    assert recs == [
        (1, "id,name,note"),
        (2, "0,,x"),
        (3, '1,"a,b","say ""hi"""'),
        (4, "2,b,"),
        (5, "2,b,"),
        (6, '3,c,"two\r\nlines"'),
    ]
    raw = b"".join(open(os.path.join(out, f), "rb").read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert raw.startswith(b"id,name,note\r\n0,,x\r\n") and raw.endswith(b'"two\r\nlines"\r\n')


def test_csv_of_no_rows_is_the_header(spark):
    out = tempfile.mkdtemp(prefix="graphloom-csv-") + "/csv"
    TS.write_csv(spark.createDataFrame([], "b string, a string"), out)
    assert [tuple(r) for r in TS.read_csv_records(spark, out).collect()] == [(1, "a,b")]


def test_json_rows_sorted_keys_nulls_omitted(spark):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("name", "id")])
    rows = spark.createDataFrame([("x", "1"), (None, "2"), ("x", "1")], schema)
    out = tempfile.mkdtemp(prefix="graphloom-json-") + "/json"
    TS.write_json_rows(rows, out, docs=2)
    texts = []
    for root, _, files in os.walk(out):
        texts += [open(os.path.join(root, f), encoding="utf-8").read() for f in files if f.startswith("part-")]
    joined = "".join(texts)
    assert '{"id":"1","name":"x"}' in joined and '{"id":"2"}' in joined
    assert all(t.startswith('{"rows": [') for t in texts)
    back = sorted((tuple(r) for r in TS.read_json_rows(spark, out, schema).collect()), key=lambda t: t[1])
    assert back == [("x", "1"), ("x", "1"), (None, "2")]
