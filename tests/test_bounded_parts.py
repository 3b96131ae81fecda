"""Steps whose tasks hold a bounded share of a graph, however large it is."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F
from graphloom.functions import terms
from graphloom.operators import entities as E
from graphloom.plans import  schemaorg, snapshots
from graphloom.sources import documents as D


def test_repeats_are_removed_in_parts_that_grow_with_the_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(terms, "ROWS_PER_PART", 100)
    lines = spark.range(1000).select(F.format_string('<http://example.org/%d> <http://example.org/p> "x" .', F.col("id") % 900))
    lines.write.text(os.path.join(scratch, "nt"))
    triples = D.read_rdf(spark, os.path.join(scratch, "nt"), "ntriples")
    assert triples.count() == 900
    assert triples.rdd.getNumPartitions() == 10
    known = D.read_rdf(spark, os.path.join(scratch, "nt"), "ntriples", expected=1150)
    assert known.count() == 900
    assert known.rdd.getNumPartitions() == 12


@pytest.mark.parametrize("plan", [schemaorg.schemaorg_graph])
def test_exported_graphs_have_parts_that_grow_with_the_records(spark, sf0001, monkeypatch, plan):
    records = E.with_subject(spark.read.parquet(os.path.join(sf0001, "resources.parquet")))
    monkeypatch.setattr(terms, "ROWS_PER_PART", 400)
    graph = plan(records)
    text = graph._jdf.queryExecution().optimizedPlan().toString()
    parts = max(int(n) for n in re.findall(r"RepartitionByExpression \[s#\d+, p#.*\], (\d+)", text))
    titled = schemaorg.dataset_records(records).count()
    assert parts >= titled // 10


def test_saved_pages_of_one_file_are_parsed_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(snapshots, "PAGES_PER_PART", 4)
    # Pages made up for the test, all in one row group.
    body = json.dumps({"data": {"Resources": [{"id": "r1", "name": "Study"}]}})
    spark.range(200).select(F.col("id").alias("page_id"), F.lit(body).alias("body")).coalesce(1).write.parquet(f"{scratch}/api_pages.parquet")
    records = snapshots.scan_json_envelope(spark, scratch)
    shares = [r["count"] for r in records.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 200
    assert max(shares) <= 20
