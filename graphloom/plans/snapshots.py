"""Jobs over saved API pages: read the records, keep one current copy, publish them as DCAT."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.plans.dcat import dcat_graph
from graphloom.session import fresh_dir, read_table
from graphloom.sources import envelope as EV


# Saved pages that one task parses.
PAGES_PER_PART = 50


def saved_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved API pages, dealt out evenly: one part of a file can hold very many, and each is a long text to parse."""
    pages = read_table(spark, tables_dir, "api_pages")
    parts = max(spark.sparkContext.defaultParallelism, -(-pages.count() // PAGES_PER_PART))
    return pages.repartition(parts, "page_id")


def page_records(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return EV.envelope_records(saved_pages(spark, tables_dir), keep=keep)


def scan_json_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the saved API pages, one row per record object with its page and position."""
    return page_records(spark, tables_dir)


def envelope_problem_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved pages that hold no record list, with the reason."""
    return EV.envelope_problems(saved_pages(spark, tables_dir))


def convert_snapshot_to_dcat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The DCAT dataset graph of the records in the saved API pages."""
    return dcat_graph(page_records(spark, tables_dir))


def snapshot(records: DataFrame, out_dir: str) -> DataFrame:
    """Write one current copy per record id as a Parquet snapshot and read it back.

    The snapshot is the replayable input of later exports: it no longer
    depends on the pages, their repeats or the API.
    """
    latest = EV.latest_records(records)
    latest.write.mode("errorifexists").parquet(out_dir)
    return records.sparkSession.read.parquet(out_dir)


def fetch_snapshot_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current copy of every fetched record (latest page wins), saved as a snapshot."""
    recs = page_records(spark, tables_dir, keep=("fetched_at",))
    out = snapshot(recs, out_dir or fresh_dir(spark, "record-snapshot"))
    return out.select("id", "name", "description", "website", "contactEmail", "mg_updatedOn")


# ---------------------------------------------------------------- reference SQL

_ITEMS = """(SELECT page_id, fetched_at, CAST(g.pos - 1 AS INTEGER) AS position, u.it
  FROM (SELECT page_id, fetched_at, try_cast(body AS JSON) AS j FROM api_pages) p,
  LATERAL (SELECT unnest(generate_series(1, CAST(json_array_length(j->'$.data.Resources') AS BIGINT))) AS pos) g,
  LATERAL (SELECT j->'$.data.Resources'->(CAST(g.pos - 1 AS INTEGER)) AS it) u
  WHERE json_type(j->'$.data.Resources') = 'ARRAY' AND json_type(u.it) = 'OBJECT')"""


def _txt(k: str) -> str:
    return f"CASE WHEN json_type(it->'$.{k}') IN ('NULL') THEN NULL ELSE it->>'$.{k}' END"


_COLS = ", ".join(f"{_txt(k)} AS {k}" for k in ("id", "name", "description", "website", "contactEmail"))
_TS = "try_cast(it->>'$.mg_updatedOn' AS TIMESTAMPTZ)"

ENVELOPE_RECORDS_SQL = f"""
SELECT page_id, position, {_COLS}, {_TS} AS mg_updatedOn FROM {_ITEMS}
"""

SNAPSHOT_SQL = f"""
SELECT id, name, description, website, contactEmail, mg_updatedOn FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, position DESC) AS k
  FROM (SELECT page_id, fetched_at, position, {_COLS}, {_TS} AS mg_updatedOn FROM {_ITEMS})
  WHERE id IS NOT NULL AND id <> '') WHERE k = 1
"""


def _dcat_over_records_sql() -> str:
    from graphloom.plans.dcat import DCAT_GRAPH_SQL

    return DCAT_GRAPH_SQL.replace("FROM resources", f"FROM ({ENVELOPE_RECORDS_SQL}) AS records")


SNAPSHOT_DCAT_SQL = _dcat_over_records_sql()
