"""The streamed current table, the report graph, validated uploads and graph change sets."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from graphloom import vocab as V
from graphloom.functions.terms import TRIPLE_COLUMNS
from graphloom.operators.records import apply_changes
from graphloom.plans import dcat, documents, graph
from graphloom.streaming import current
from graphloom.streaming.incremental import change_feed_stream

TRIPLES = ", ".join(f"{c} string" for c in TRIPLE_COLUMNS)
S = V.XSD_STRING


def test_table_is_current_after_every_batch_and_restart(spark, scratch):
    target = spark.createDataFrame([("a", "old"), ("b", "old"), ("c", "old")], "id string, name string")
    schema = "change_id long, resource_id string, change_type string, mg_updatedOn timestamp, name string"

    def change(i, key, kind, day, name):
        return spark.createDataFrame([(i, key, kind, name, day)], "i long, k string, t string, n string, d string").select(
            F.col("i").alias("change_id"), F.col("k").alias("resource_id"), F.col("t").alias("change_type"),
            F.to_timestamp("d").alias("mg_updatedOn"), F.col("n").alias("name"))

    arrivals = [
        [(1, "a", "upsert", "2024-01-05", "new"), (2, "b", "delete", "2024-01-09", None)],
        # A late change must not bring b back, and a tie goes to the larger change_id.
        [(3, "b", "upsert", "2024-01-02", "late"), (4, "a", "upsert", "2024-01-05", "tie")],
        [(1, "a", "upsert", "2024-01-05", "new"), (5, "d", "upsert", "2024-01-01", "added")],
    ]
    feed, seen = f"{scratch}/feed", spark.createDataFrame([], schema)
    for batch in arrivals:
        for row in batch:
            rows = change(*row)
            rows.write.mode("append").parquet(feed)
            seen = seen.unionByName(rows)
        stream = change_feed_stream(spark, feed)
        current.start_change_log(stream, f"{scratch}/log", f"{scratch}/checkpoint").awaitTermination()
        got = {tuple(r) for r in current.current_records(target, f"{scratch}/log").collect()}
        assert got == {tuple(r) for r in apply_changes(target, seen, columns=target.columns).collect()}
    assert got == {("a", "tie"), ("c", "old"), ("d", "added")}


def test_only_conforming_documents_give_rows(spark, scratch):
    head = f"@prefix dcat: <{V.DCAT}> . @prefix dct: <{V.DCT}> . @prefix rdfs: <{V.RDFS}> .\n"
    docs = [
        ("good.ttl", head + '<http://e/1> a dcat:Dataset ; dct:title " A " ; dct:description "d" .'),
        # The description that this one lacks stands in another document.
        ("bad.ttl", head + '<http://e/2> a dcat:Dataset ; dct:title "B" .'),
        ("other.ttl", head + '<http://e/2> dct:description "d" . <http://e/K> rdfs:subClassOf dcat:Dataset .'),
        ("tagged.ttl", head + '<http://e/K> rdfs:subClassOf dcat:Dataset . <http://e/3> a <http://e/K> ; dct:title "C"@en ; dct:description "d" .'),
        # Its class is a dataset class in other documents alone.
        ("plain.ttl", head + '<http://e/4> a <http://e/K> . <http://e/1> a dcat:Dataset ; dct:title "A" ; dct:description "d" .'),
        ("broken.ttl", "<http://e/5> a"),
    ]
    out = f"{scratch}/out"
    rows = documents.ingest_validated(spark.createDataFrame(docs, "doc_path string, content string"), out).collect()
    assert sorted((r.doc_path, r.name, r.description) for r in rows) == [("good.ttl", "A", "d"), ("plain.ttl", "A", "d")]
    assert len({r.id for r in rows}) == 1
    broken = {(r.doc_path, r.focus, r.component, r.value) for r in spark.read.parquet(f"{out}/violations").collect()}
    assert broken == {("bad.ttl", "http://e/2", "MinCount", None), ("tagged.ttl", "http://e/3", "Datatype", "C")}
    assert [r.doc_path for r in spark.read.parquet(f"{out}/rejects").collect()] == ["broken.ttl"]


def test_change_sets_turn_the_old_graph_into_the_new_one(spark, sf0001):
    old = dcat.dcat_graph(spark.read.parquet(os.path.join(sf0001, "catalog_rows.parquet")))
    new = dcat.dcat_graph(spark.read.parquet(os.path.join(sf0001, "resources.parquet")))
    changes = dcat.graph_changes(old, new)
    deleted, inserted = (changes.where(F.col("change") == c).select(*TRIPLE_COLUMNS) for c in ("delete", "insert"))
    assert old.exceptAll(deleted).unionAll(inserted).exceptAll(new).isEmpty()
    assert dcat.graph_changes(old, old).isEmpty()
