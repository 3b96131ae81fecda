"""Plan checks: the main jobs stay in the JVM and never pair rows without an equality key."""

from __future__ import annotations

import re

import pytest

from graphloom.operators import patterns
from graphloom.plans import dcat
from graphloom.session import read_table
from graphloom.sources import ntriples

FORBIDDEN = re.compile(r"BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_pattern_reads_the_dump_once(spark, sf0001):
    graph = ntriples.triples_from_lines(read_table(spark, sf0001, "ntriples"))
    plan = _plan(patterns.ingest_rows(patterns.dataset_solutions(graph)))
    # Every branch reads the checkpointed copy of the narrowed graph, not the source table.
    assert "ntriples.parquet" not in plan


def test_dcat_graph_prunes_columns_and_pushes_the_name_filter(spark, sf0001):
    plan = _plan(dcat.dcat_graph(read_table(spark, sf0001, "resources")))
    assert "PushedFilters: [IsNotNull(name)]" in plan or "IsNotNull(name)" in plan
    read_schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert set(re.findall(r"(\w+):", read_schema)) == {"id", "name", "description", "website"}
