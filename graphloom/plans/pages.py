"""Structured data for web pages: one Schema.org document for each dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions import sqlparts as P
from graphloom.functions.terms import parts_of, union_triples
from graphloom.operators import entities as E
from graphloom.plans import schemaorg as SO
from graphloom.session import read_table, saved
from graphloom.sinks.rdf import page_documents


def dataset_pages(records: DataFrame) -> DataFrame:
    """``page`` (the dataset) and ``document``, its JSON-LD ready to embed.

    A document holds the dataset and the contact points, publishers and
    download stated for it, but nothing that other datasets say about a
    shared publisher.
    """
    ds = E.kept_by_subject(SO.dataset_records(records))
    jobs = (SO.dataset_nodes, SO.contact_points, SO.access_publishers)
    triples = union_triples(*(job(ds, distinct=False, paged=True) for job in jobs), keep=("page",))
    return page_documents(triples, ("schema",), records.count() * SO.TRIPLES_PER_RECORD)


def page_members(pages: DataFrame) -> DataFrame:
    """The documents' raw JSON as rows: ``s``, ``node``, ``member`` and ``value``, one for each item of a member.

    Documents are dealt out by page before they are taken apart, so repeats are
    removed where they are found, and only the shorter documents are shuffled.
    """
    pages = pages.repartition(parts_of(pages.count() * SO.TRIPLES_PER_RECORD), "page")
    graph = F.variant_get(F.parse_json("document"), '$["@graph"]', "array<variant>")
    nodes = pages.select(F.col("page").alias("s"), F.explode(graph).alias("object"))
    members = nodes.select(
        "s", F.variant_get("object", '$["@id"]', "string").alias("node"), F.explode(F.col("object").cast("map<string,variant>")).alias("member", "items")
    ).where(~F.col("member").isin("@id", "@context"))
    items = members.select("s", "node", "member", F.explode(F.col("items").cast("array<variant>")).alias("item"))
    value = F.coalesce(F.try_variant_get("item", '$["@id"]', "string"), F.try_variant_get("item", "$", "string"))
    return items.select("s", "node", "member", value.alias("value")).distinct()


def export_schemaorg_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one Schema.org document per dataset to the shared folder, and read back what the documents say."""
    return page_members(saved(dataset_pages(read_table(spark, tables_dir, "resources")), "schemaorg-pages"))


def _rows(node: str, source: str, **members: str) -> str:
    """A select for each member of a node."""
    parts = [(f"schema:{m}" if m != "type" else "@type", value) for m, value in members.items()]
    return " UNION ALL ".join(f"SELECT s, {node} AS node, '{m}' AS member, {value} AS value FROM {source}" for m, value in parts)


# Reference SQL: what the document of each dataset says.
SCHEMAORG_PAGES_SQL = f"""
WITH ds AS {SO._DS},
found AS (
  SELECT s, 1 AS place, accessRights.ontologyTermURI AS c FROM ds
  UNION ALL SELECT s, 2, unnest(dataAccessConditions).ontologyTermURI FROM ds
  UNION ALL SELECT s, 3, unnest(dataUseConditions).ontologyTermURI FROM ds),
valid AS (SELECT * FROM found WHERE {P.valid_iri('c')}),
cond AS (SELECT s, c FROM valid JOIN (SELECT s, min(place) AS place FROM valid GROUP BY s) USING (s, place)),
org AS (SELECT * FROM (SELECT s, unnest([publisher.organisationName, publisher.name, publisher.id]) AS n FROM ds) WHERE n IS NOT NULL),
site AS (SELECT s, n, publisher.website AS w FROM ds JOIN org USING (s) WHERE {P.valid_iri('publisher.website')}),
web AS (SELECT s, website AS w FROM ds WHERE {P.valid_iri('website')}),
mail AS (SELECT * FROM (SELECT s, regexp_replace(unnest([contactEmail, contactPoint.email]), '^mailto:', '') AS e FROM ds) WHERE e IS NOT NULL),
person AS (SELECT s, max(n) AS n FROM (SELECT s, unnest([contactPoint.displayName, contactPoint.firstName, contactPoint.lastName]) AS n FROM ds) GROUP BY s)
SELECT DISTINCT * FROM (
  {_rows('s', 'ds', type="'schema:Dataset'", name='name', identifier='id', description='description', keywords='unnest(keywords)')}
  UNION ALL {_rows('s', 'web', url='w', distribution=SO._DL)}
  UNION ALL {_rows(SO._DL, 'web', type="'schema:DataDownload'", contentUrl='w')}
  UNION ALL {_rows(SO._DL, 'web JOIN cond USING (s)', conditionsOfAccess='c')}
  UNION ALL {_rows('s', 'cond', conditionsOfAccess='c')}
  UNION ALL SELECT * FROM ({_rows('s', 'ds', about='unnest(type).ontologyTermURI')}) WHERE {P.valid_iri('value')}
  UNION ALL {_rows('s', 'org', publisher=SO._ORG)}
  UNION ALL {_rows(SO._ORG, 'org', type="'schema:Organization'", name='n')}
  UNION ALL {_rows(SO._ORG, 'site', url='w')}
  UNION ALL {_rows('s', 'mail', contactPoint=SO._CP)}
  UNION ALL {_rows(SO._CP, 'mail', type="'schema:ContactPoint'", email='e')}
  UNION ALL {_rows(SO._CP, 'mail JOIN person USING (s)', name='n')}
) WHERE value IS NOT NULL
"""
