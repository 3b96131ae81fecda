"""Exports whose tasks stay small, however large the catalogue is."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from graphloom.operators import entities as E
from graphloom.plans import dcat
from graphloom.sources import documents as D


def test_parts_grow_with_the_records_and_hold_whole_subjects(spark, monkeypatch):
    monkeypatch.setattr(E, "RECORDS_PER_TASK", 10)
    records = spark.range(400).select((F.col("id") % 150).cast("string").alias("s"), "id")
    kept = E.kept_by_subject(records)
    assert kept.count() == 400
    parts = kept.select("s", F.spark_partition_id().alias("part"))
    assert kept.rdd.getNumPartitions() == 40
    assert parts.distinct().count() == 150


def test_the_table_is_joined_without_broadcasts(spark):
    fields = "id string, name string, description string, website string, contactEmail string"
    records = spark.createDataFrame([("a", "A", "first", None, "a@example.org"), ("b", "B", "second", None, None)], fields)
    table = dcat.dcat_table(records)
    assert sorted(r["id"] for r in table.collect()) == ["a", "b"]
    assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()


def test_a_large_document_is_passed_on_in_pieces(monkeypatch):
    monkeypatch.setattr(D, "_FLUSH_ROWS", 10)
    text = "".join(f'<http://example.org/{i}> <http://example.org/p> "{i}" .\n' for i in range(25))
    docs = pd.DataFrame({"doc": ["d"], "fmt": ["turtle"], "content": [text], "base": [None]})
    assert [len(piece) for piece in D._parse_documents([docs])] == [10, 10, 5]
