"""Dataset records, report columns and the edge cases of shared operators."""

import os

import pytest
from pyspark.sql import functions as F
from graphloom.functions.terms import is_valid_iri
from graphloom.operators import records as R
from graphloom.plans import records, snapshots
from graphloom.sources.ntriples import rejected_lines
from graphloom.streaming.incremental import stream_incremental_export
from tests.oracle import spark_rows

TRIPLE = "s string, p string, o string, o_kind string, o_datatype string, o_lang string"


def test_every_row_gets_one_rank(spark):
    rows = spark.range(600_000).select(F.xxhash64("id").alias("k"), F.uuid().alias("a"), F.col("id").alias("b"))
    ranked = R.ranked_page(rows.repartition(7), ["k"])
    found = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.countDistinct("b")).first()
    assert tuple(found) == (600_000, 600_000, 1, 600_000, 600_000)


def test_addresses_and_lines_that_are_no_iris(spark):
    texts = spark.createDataFrame([("http://x.org",), ("http://x.org\n",)], "t string")
    assert [r[0] for r in texts.select(is_valid_iri(F.col("t"))).collect()] == [True, False]
    lines = [("f", "<> <http://p> <http://o> ."), ("f", "<http://s> <http://p> <> ."), ("f", '<http://s> <http://p> "" .')]
    assert rejected_lines(spark.createDataFrame(lines, "file string, line string")).count() == 2


def test_records_that_differ_in_microseconds_are_two(spark):
    rows = spark.sql("select timestamp'2024-01-01 00:00:00.000001' t union all select timestamp'2024-01-01 00:00:00.000002'")
    assert R.distinct_records(rows).select("_row").distinct().count() == 2


def test_pages_without_records_are_reported(spark):
    pages = [(1, '{"errors": ["slow down"]}'), (2, '{"data": {}}'), (3, '{"data": {"Resources": []}}'), (4, "<html>")]
    found = snapshots.EV.envelope_problems(spark.createDataFrame(pages, "page_id long, body string"))
    assert {r.page_id: r.reason for r in found.collect()} == {1: "errors", 2: "no root", 4: "not json"}


def test_stream_reads_one_file_or_a_folder_of_parts(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    feed = spark.read.parquet(os.path.join(tables, "resource_updates.parquet"))
    feed.repartition(3).write.parquet(os.path.join(scratch, "resource_updates.parquet"))
    parts, whole = stream_incremental_export(spark, scratch), stream_incremental_export(spark, tables)
    assert spark_rows(parts) == spark_rows(whole) and whole.count()
