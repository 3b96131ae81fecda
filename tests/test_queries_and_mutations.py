"""Solution order, value comparisons on literals, and batched mutations through a fake transport."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile
import uuid

import pytest

from graphloom import vocab as V
from graphloom.functions.terms import TRIPLE_COLUMNS
from graphloom.operators.patterns import compare_literals, order_key, ordered_slice
from graphloom.sinks.mutations import send_mutations

EX = "http://example.org/"
INT = V.XSD_INTEGER


def _g(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRIPLE_COLUMNS))


def test_sparql_order_puts_numbers_by_value(spark):
    rows = [
        (EX + "a", EX + "v", "10", "literal", INT, ""),
        (EX + "a", EX + "v", "9", "literal", INT, ""),
        (EX + "a", EX + "v", "apple", "literal", V.XSD_STRING, ""),
        (EX + "a", EX + "v", EX + "z", "iri", "", ""),
        (EX + "a", EX + "v", "_:b", "bnode", "", ""),
        (EX + "a", EX + "v", "9", "literal", INT, ""),
    ]
    g = _g(spark, rows)
    got = [r.o for r in ordered_slice(g, order_key()).collect()]
    assert got == ["_:b", EX + "z", "9", "10", "apple"]
    page = [r.o for r in ordered_slice(g, order_key(), offset=1, limit=2).collect()]
    assert page == [EX + "z", "9"]


def test_literals_compare_by_value(spark):
    g = _g(spark, [
        (EX + "a", EX + "n", "10", "literal", INT, ""),
        (EX + "b", EX + "n", "9", "literal", INT, ""),
        (EX + "c", EX + "n", "ten", "literal", INT, ""),
        (EX + "d", EX + "n", "2.5e1", "literal", V.XSD_DOUBLE, ""),
        (EX + "e", EX + "when", "2024-05-01", "literal", V.XSD_DATE, ""),
        (EX + "f", EX + "when", "2023-05-01T10:00:00Z", "literal", V.XSD_DATETIME, ""),
    ])
    assert {r.s for r in compare_literals(g, EX + "n", ">", 9).collect()} == {EX + "a", EX + "d"}
    since = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    assert {r.s for r in compare_literals(g, EX + "when", ">=", since).collect()} == {EX + "e"}
    with pytest.raises(ValueError):
        compare_literals(g, EX + "n", "~", 1)


def _capture(folder):
    # A made-up API for the test: each request is saved as a file instead of being sent.
    def transport(url, query, variables, options):
        path = os.path.join(folder, f"{uuid.uuid4().hex}.json")
        with open(path, "w", encoding="utf-8") as fh:
            json.dump({"url": url, "query": query, "variables": variables}, fh)
        return {"data": {"upsert": {"message": "ok"}}}

    return transport


def test_mutations_send_every_row_once_in_bounded_batches(spark):
    folder = tempfile.mkdtemp(prefix="graphloom-api-")
    rows = spark.createDataFrame(
        [(f"import-{i:032x}", f"name {i}", None if i % 3 else "d") for i in range(250)],
        "id string, name string, description string",
    ).repartition(3)
    send_mutations(rows, "http://catalogue.invalid/api", transport=_capture(folder), batch_size=40)
    sent = [json.load(open(p, encoding="utf-8")) for p in glob.glob(os.path.join(folder, "*.json"))]
    batches = [s["variables"]["value"] for s in sent]
    assert all(1 <= len(b) <= 40 for b in batches)
    ids = sorted(r["id"] for b in batches for r in b)
    assert ids == sorted(f"import-{i:032x}" for i in range(250))
    by_id = {r["id"]: r for b in batches for r in b}
    # NULL values are left out of the sent rows; present ones are sent as they are.
    assert all(("description" in by_id[f"import-{i:032x}"]) == (i % 3 == 0) for i in range(250))
    assert all(s["query"].startswith("mutation upsert") for s in sent)


def test_no_rows_send_nothing(spark):
    folder = tempfile.mkdtemp(prefix="graphloom-api-")
    empty = spark.createDataFrame([], "id string, name string")
    send_mutations(empty, "http://catalogue.invalid/api", transport=_capture(folder), mode="insert")
    assert glob.glob(os.path.join(folder, "*.json")) == []


def test_mutation_errors_fail_the_job(spark):
    def refuse(url, query, variables, options):
        return {"errors": [{"message": "refused"}]}

    rows = spark.createDataFrame([("a", "n")], "id string, name string")
    with pytest.raises(Exception):
        send_mutations(rows, "http://catalogue.invalid/api", transport=refuse)
