"""DCAT-AP audit with planted violations, user rules, export profiles, and the incremental stream."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from graphloom import vocab as V
from graphloom.functions.terms import TRIPLE_COLUMNS
from graphloom.operators.rules import (
    ConstraintRule,
    RulesDidNotConverge,
    TripleRule,
    apply_triple_rules,
    check_rules,
)
from graphloom.plans import custom as C
from graphloom.plans.dcat import dcat_graph
from graphloom.streaming import incremental as INC

EX = "http://example.org/"
S = V.XSD_STRING


def _g(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRIPLE_COLUMNS))


def _iri(s, p, o):
    return (s, p, o, "iri", "", "")


def _lit(s, p, o, datatype=S, lang=""):
    return (s, p, o, "literal", datatype, lang)


def test_triple_rules_reach_a_fixed_point(spark):
    # A chain a -> b -> c -> d; the rule makes the relation transitive.
    graph = _g(spark, [_iri(EX + x, EX + "next", EX + y) for x, y in ("ab", "bc", "cd")])

    def transitive(g):
        a = g.where(F.col("p") == EX + "next").alias("a")
        b = g.where(F.col("p") == EX + "next").alias("b")
        return a.join(b, F.col("a.o") == F.col("b.s")).select(
            F.col("a.s").alias("s"), F.lit(EX + "next").alias("p"), F.col("b.o").alias("o"),
            F.lit("iri").alias("o_kind"), F.lit("").alias("o_datatype"), F.lit("").alias("o_lang"),
        )

    closed = apply_triple_rules(graph, [TripleRule("transitive", transitive)])
    assert closed.where(F.col("p") == EX + "next").count() == 6


def test_triple_rules_that_never_settle_raise(spark):
    graph = _g(spark, [_lit(EX + "a", EX + "n", "0")])

    def grow(g):
        return g.select("s", "p", F.concat(F.col("o"), F.lit("+")).alias("o"), "o_kind", "o_datatype", "o_lang")

    with pytest.raises(RulesDidNotConverge):
        apply_triple_rules(graph, [TripleRule("grow", grow)], max_rounds=3)


def test_constraint_rules_and_the_rule_report(spark):
    ds = EX + "ds"
    graph = _g(spark, [
        _iri(ds, V.RDF_TYPE, V.DCAT + "Dataset"),
        _lit(ds, V.FOAF + "homepage", "https://example.org/study"),
        ("_:c", V.VCARD + "hasEmail", "MAILTO:x@example.org", "literal", S, ""),
        _iri(ds, V.DCAT + "contactPoint", "_:c")[:3] + ("bnode", "", ""),
    ])
    report = {(r.rule, r.outcome, r.focus, r.value) for r in C.rule_report(
        graph, C.DUMP_TRIPLE_RULES, C.DUMP_CONSTRAINT_RULES).collect()}
    assert report == {
        ("homepage_literals_as_iris", "added", ds, "https://example.org/study"),
        ("landing_pages_from_homepages", "added", ds, "https://example.org/study"),
        ("contact_points_are_kinds", "added", "_:c", V.VCARD + "Kind"),
        ("linked_but_undescribed", "violation", ds, None),
        ("emails_without_mailto", "violation", "_:c", "MAILTO:x@example.org"),
    }
    empty = check_rules(graph, [ConstraintRule("none", lambda g: g.where("false").select(F.col("s").alias("focus")))])
    assert empty.count() == 0


def test_stream_restarts_without_loss_or_repeats(spark):
    # A change feed made up for the test, landed in two loads.
    feed = tempfile.mkdtemp(prefix="graphloom-feed-")
    base = tempfile.mkdtemp(prefix="graphloom-stream-")
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    cols = "change_id long, resource_id string, change_type string, mg_updatedOn timestamp, " \
           "received_at timestamp, name string, description string, website string, contactEmail string"

    def land(name, rows):
        spark.createDataFrame(rows, cols).coalesce(1).write.parquet(f"{feed}/{name}")

    land("part1", [(1, "a", "upsert", t, t, "A", None, "https://a.example", None),
                   (2, "b", "delete", t, t, None, None, None, None)])
    since, until = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

    def run():
        changes = INC.change_feed_stream(spark, feed, "*.parquet", recursive=True)
        INC.start_incremental_export(changes, f"{base}/batches", f"{base}/cp", since, until).awaitTermination()

    run()
    first = {tuple(r) for r in INC.published_triples(spark, f"{base}/batches").collect()}
    # A redelivered change, a late one, one outside the window, and a nameless one arrive later.
    late = t - dt.timedelta(days=20)
    land("part2", [(1, "a", "upsert", t, t, "A", None, "https://a.example", None),
                   (3, "c", "upsert", late, t, "C", "d", None, None),
                   (4, "d", "upsert", dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), t, "D", None, None, None),
                   (5, "e", "upsert", t, t, None, "no name", None, None)])
    run()
    run()
    batches = sorted(d for d in os.listdir(f"{base}/batches") if d.startswith("batch="))
    assert batches == ["batch=0", "batch=1"]
    got = {tuple(r) for r in INC.published_triples(spark, f"{base}/batches").collect()}
    records = spark.createDataFrame(
        [("a", "A", None, "https://a.example"), ("c", "C", "d", None)],
        "id string, name string, description string, website string",
    )
    assert got == {tuple(r) for r in dcat_graph(records).collect()}
    assert first < got


def test_small_files_of_a_feed_share_a_batch(spark, scratch):
    # Changes made up for the test.
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(str(n), "upsert", t, f"Study {n}", None, None) for n in range(6)]
    cols = "resource_id string, change_type string, mg_updatedOn timestamp, name string, description string, website string"
    spark.createDataFrame(rows, cols).repartition(3).write.parquet(f"{scratch}/small-files/resource_updates.parquet")
    found = INC.stream_incremental_export(spark, f"{scratch}/small-files", out_dir=f"{scratch}/small-files-out")
    assert found.select("s").distinct().count() == 6
    assert [d for d in os.listdir(f"{scratch}/small-files-out/batches") if d.startswith("batch=")] == ["batch=0"]
