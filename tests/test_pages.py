"""Schema.org documents of dataset pages."""

import json
import re

import pytest

from graphloom.functions import terms
from graphloom.plans import pages, schemaorg
from graphloom.session import read_table
from oracle import assert_same


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_page_members_match_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert assert_same(pages.export_schemaorg_pages(spark, folder), folder, pages.SCHEMAORG_PAGES_SQL)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_each_document_parses_alone_and_all_hold_the_graph(spark, data_root, name):
    records = read_table(spark, f"{data_root}/{name}", "resources")
    ns, found = "http://schema.org/", set()

    def full(text):
        return text.replace("schema:", ns, 1) if text.startswith("schema:") else text

    for page, document in pages.dataset_pages(records).collect():
        doc = json.loads(document)
        assert doc["@context"] == {"schema": ns} and doc["@graph"][0]["@id"] == page
        for node in doc["@graph"]:
            assert len(node) > 1
            for member, items in node.items():
                if member != "@id":
                    for item in items:
                        value = full(item) if member == "@type" else item["@id"] if isinstance(item, dict) else item
                        found.add((node["@id"], full(member).replace("@type", "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"), value))
    ds = schemaorg.dataset_records(records)
    graph = schemaorg.union_triples(schemaorg.dataset_nodes(ds), schemaorg.contact_points(ds), schemaorg.access_publishers(ds))
    assert found == {tuple(r) for r in graph.select("s", "p", "o").collect()}


def test_pages_are_put_together_and_read_in_parts_that_grow_with_them(spark, sf0001, monkeypatch):
    records = read_table(spark, sf0001, "resources")
    monkeypatch.setattr(terms, "ROWS_PER_PART", 100)
    documents = pages.dataset_pages(records)
    parts = r"RepartitionByExpression \[page#\d+\], (\d+)"
    assert int(re.search(parts, documents._jdf.queryExecution().optimizedPlan().toString())[1]) >= records.count() // 10
    # A page that comes twice and one without nodes, made up for the test.
    node = '{"@graph": [{"@id": "a", "schema:name": ["x", "x", {"@id": "x"}], "schema:url": ["y"]}]}'
    found = pages.page_members(spark.createDataFrame([("a", node), ("a", node), ("b", '{"@graph": []}')], "page string, document string"))
    assert sorted(tuple(r) for r in found.collect()) == [("a", "a", "schema:name", "x"), ("a", "a", "schema:url", "y")]
    assert "ENSURE_REQUIREMENTS" not in found._jdf.queryExecution().executedPlan().toString()
