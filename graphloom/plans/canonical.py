"""The canonical record graph of catalogue and organisation records, and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import vocab as V
from graphloom.functions import sqlparts as P
from graphloom.operators import lift
from graphloom.operators.subjects import mint_subjects as _mint_subjects
from graphloom.operators.subjects import pid_subjects
from graphloom.session import read_table

RECORDS = lift.Mapping()
ORGANISATIONS = lift.Mapping(entity_name="Organisation", subject_path="organisation", iri_fields=("website", "pid"))

TYPED_FIELDS = [
    "startYear",
    "endYear",
    "numberOfParticipants",
    "numberOfParticipantsWithSamples",
    "dataAccessFee",
    "mg_updatedOn",
]

# Derived contact, publisher, country and keyword fields: (own field, paths).
DERIVED_FIELDS = {
    "contactEmail": ("contactEmail", ("contactPoint.email",)),
    "contactName": (None, ("contactPoint.displayName", "contactPoint.firstName", "contactPoint.lastName")),
    "publisherName": (None, ("publisher.organisationName", "publisher.name", "publisher.id")),
    "publisherWebsite": (None, ("publisher.website",)),
    "countryNames": (None, ("countries[].name",)),
    "keywords": ("keywords", ("keywords[]",)),
}


def _records(spark, tables_dir):
    return read_table(spark, tables_dir, "resources")


def lift_flat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical graph of ``resources``: scalar fields kept, nested ones dropped."""
    return lift.lift_records(_records(spark, tables_dir), RECORDS)


def typed_literals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric, boolean and time fields of each record as typed literals."""
    df = _records(spark, tables_dir).select("id", *TYPED_FIELDS)
    return lift.typed_literal_rows(df, TYPED_FIELDS, RECORDS)


def merge_field_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived contact and publisher fields merged from nested paths."""
    df = _records(spark, tables_dir).select(
        "id", "contactEmail", "contactPoint", "publisher", "countries", "keywords"
    )
    return lift.merge_field_paths(df, DERIVED_FIELDS, RECORDS)


def lift_auto_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each nested object of a record promoted to a linked node."""
    return lift.auto_nodes(_records(spark, tables_dir), RECORDS)


def lift_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type terms of each record as SKOS concepts linked from it."""
    return lift.concepts(_records(spark, tables_dir).select("id", "type"), "type", RECORDS)


def lift_node_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead organisations of each record as typed organisation nodes."""
    return lift.node_fields(
        _records(spark, tables_dir).select("id", "leadOrganisations"),
        "leadOrganisations",
        predicate=V.FIELD_NS + "creator",
        node_ns=V.BASE_URI + "organisation/",
        type_iri=V.FOAF + "Organization",
        properties={"name": V.FIELD_NS + "orgName", "website": V.FIELD_NS + "homepage"},
        iri_properties=("website",),
        m=RECORDS,
    )


def lift_organisations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical graph of ``organisations`` with websites and pids as IRIs."""
    return lift.lift_records(read_table(spark, tables_dir, "organisations"), ORGANISATIONS)


def path_first_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First named country of each record with an id."""
    df = _records(spark, tables_dir).select("id", "countries").where(F.col("id").isNotNull())
    return df.select("id", lift.path_first(df.schema, "countries[].name").alias("first_country"))


def nested_lead_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead organisations that have a website, as a ``leads`` list per record."""
    df = _records(spark, tables_dir).select("id", "leadOrganisations")
    leads = F.transform(
        F.filter(F.col("leadOrganisations"), lambda x: x.getField("website").isNotNull()),
        lambda x: F.struct(x.getField("id").alias("org"), x.getField("website").alias("url")),
    )
    return df.select("id", leads.alias("leads"))


def mint_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject IRIs from ids, trimmed, lower-cased and percent-encoded."""
    return _mint_subjects(_records(spark, tables_dir).select("id"), lowercase=True)


def select_pid_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier from the acronym first, then the id, and its subject."""
    return pid_subjects(_records(spark, tables_dir), pid_fields=("acronym",), fallback_fields=("id",)).select(
        "id", "acronym", "chosen", "subject"
    )


# ---------------------------------------------------------------- reference SQL

_RS = f"(SELECT *, {P.subject('id')} AS s FROM resources WHERE id IS NOT NULL AND id <> '')"
_F = V.FIELD_NS


def _str_rows(table: str, cols: list[str]) -> str:
    return "\n".join(
        f"UNION ALL SELECT {P.lit_row('s', _F + c, c)} FROM {table} WHERE {c} IS NOT NULL" for c in cols
    )


def _int_rows(table: str, cols: list[str]) -> str:
    return "\n".join(
        f"UNION ALL SELECT {P.lit_row('s', _F + c, f'CAST({c} AS VARCHAR)', V.XSD_INTEGER)} FROM {table} WHERE {c} IS NOT NULL"
        for c in cols
    )


# Reference SQL: the canonical graph of catalogue records.
CANONICAL_RECORDS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {P.iri_row('s', V.RDF_TYPE, "'" + V.ENTITY_NS + "Resource'")} FROM {_RS}
  {_str_rows(_RS, ['id', 'name', 'acronym', 'description', 'contactEmail'])}
  UNION ALL SELECT {P.iri_row('s', _F + 'website', 'website')} FROM {_RS} WHERE website IS NOT NULL AND {P.valid_iri('website')}
  {_int_rows(_RS, ['startYear', 'endYear', 'numberOfParticipants', 'numberOfParticipantsWithSamples'])}
  UNION ALL SELECT {P.lit_row('s', _F + 'dataAccessFee', "CASE WHEN dataAccessFee THEN 'true' ELSE 'false' END", V.XSD_BOOLEAN)}
            FROM {_RS} WHERE dataAccessFee IS NOT NULL
  UNION ALL SELECT {P.lit_row('s', _F + 'mg_updatedOn', P.xsd_datetime('mg_updatedOn'), V.XSD_DATETIME)}
            FROM {_RS} WHERE mg_updatedOn IS NOT NULL
  UNION ALL SELECT {P.lit_row('s', _F + 'keywords', 'k')} FROM (SELECT s, unnest(keywords) AS k FROM {_RS}) WHERE k IS NOT NULL
)
"""

# Reference SQL: typed literal rows of the numeric, boolean and time fields.
TYPED_LITERALS_SQL = f"""
SELECT DISTINCT * FROM (
  {' UNION ALL '.join(f"SELECT s, '{c}' AS field, CAST({c} AS VARCHAR) AS text, '{V.XSD_INTEGER}' AS datatype FROM {_RS} WHERE {c} IS NOT NULL" for c in TYPED_FIELDS[:4])}
  UNION ALL SELECT s, 'dataAccessFee', CASE WHEN dataAccessFee THEN 'true' ELSE 'false' END, '{V.XSD_BOOLEAN}' FROM {_RS} WHERE dataAccessFee IS NOT NULL
  UNION ALL SELECT s, 'mg_updatedOn', {P.xsd_datetime('mg_updatedOn')}, '{V.XSD_DATETIME}' FROM {_RS} WHERE mg_updatedOn IS NOT NULL
)
"""

# Reference SQL: derived fields merged from nested paths.
MERGED_FIELDS_SQL = f"""
SELECT DISTINCT s, '{_F}' || f AS p, v AS o, 'literal' AS o_kind, '{V.XSD_STRING}' AS o_datatype, '' AS o_lang FROM (
  SELECT s, 'contactEmail' AS f, contactEmail AS v FROM {_RS}
  UNION ALL SELECT s, 'contactEmail', contactPoint.email FROM {_RS}
  UNION ALL SELECT s, 'contactName', contactPoint.displayName FROM {_RS}
  UNION ALL SELECT s, 'contactName', contactPoint.firstName FROM {_RS}
  UNION ALL SELECT s, 'contactName', contactPoint.lastName FROM {_RS}
  UNION ALL SELECT s, 'publisherName', publisher.organisationName FROM {_RS}
  UNION ALL SELECT s, 'publisherName', publisher.name FROM {_RS}
  UNION ALL SELECT s, 'publisherName', publisher.id FROM {_RS}
  UNION ALL SELECT s, 'publisherWebsite', publisher.website FROM {_RS}
  UNION ALL SELECT s, 'countryNames', unnest(countries).name FROM {_RS}
  UNION ALL SELECT s, 'keywords', unnest(keywords) FROM {_RS}
) WHERE v IS NOT NULL
"""

_LEADS = f"(SELECT s, unnest(leadOrganisations) AS l FROM {_RS})"
_ORG = f"('{V.BASE_URI}organisation/' || url_encode(l.id))"
# Reference SQL: lead organisations as typed nodes.
NODE_FIELDS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {P.iri_row('s', _F + 'creator', _ORG)} FROM {_LEADS} WHERE l.id IS NOT NULL
  UNION ALL SELECT {P.iri_row(_ORG, V.RDF_TYPE, "'" + V.FOAF + "Organization'")} FROM {_LEADS} WHERE l.id IS NOT NULL
  UNION ALL SELECT {P.lit_row(_ORG, _F + 'orgName', 'l.name')} FROM {_LEADS} WHERE l.id IS NOT NULL AND l.name IS NOT NULL
  UNION ALL SELECT {P.iri_row(_ORG, _F + 'homepage', 'l.website')} FROM {_LEADS}
            WHERE l.id IS NOT NULL AND l.website IS NOT NULL AND {P.valid_iri('l.website')}
)
"""

_OS = f"(SELECT *, {P.subject('id', 'organisation')} AS s FROM organisations WHERE id IS NOT NULL AND id <> '')"
# Reference SQL: the canonical graph of organisation records.
CANONICAL_ORGANISATIONS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {P.iri_row('s', V.RDF_TYPE, "'" + V.ENTITY_NS + "Organisation'")} FROM {_OS}
  {_str_rows(_OS, ['id', 'name', 'acronym', 'country', 'parent_id'])}
  UNION ALL SELECT {P.iri_row('s', _F + 'website', 'website')} FROM {_OS} WHERE website IS NOT NULL AND {P.valid_iri('website')}
  UNION ALL SELECT {P.iri_row('s', _F + 'pid', 'pid')} FROM {_OS} WHERE pid IS NOT NULL AND {P.valid_iri('pid')}
  UNION ALL SELECT {P.lit_row('s', _F + 'mg_updatedOn', P.xsd_datetime('mg_updatedOn'), V.XSD_DATETIME)}
            FROM {_OS} WHERE mg_updatedOn IS NOT NULL
)
"""

# Reference SQL: first named country per record.
FIRST_COUNTRY_SQL = """
SELECT id, list_filter(countries, lambda x: x.name IS NOT NULL)[1].name AS first_country
FROM resources WHERE id IS NOT NULL
"""

# Reference SQL: lead organisations with a website, renamed.
LEAD_FILTER_SQL = """
SELECT id, CASE WHEN leadOrganisations IS NULL THEN NULL ELSE
  list_transform(list_filter(leadOrganisations, lambda x: x.website IS NOT NULL),
                 lambda x: {'org': x.id, 'url': x.website}) END AS leads
FROM resources
"""

# Reference SQL: minted subjects with lower-casing.
MINT_SUBJECTS_SQL = f"""
SELECT DISTINCT id, '{V.BASE_URI}resource/' || url_encode(lower({P.strip_or_raw('id')})) AS subject
FROM resources WHERE id IS NOT NULL AND id <> ''
"""

# Reference SQL: identifier from acronym, then id.
PID_SUBJECTS_SQL = f"""
WITH d AS (SELECT DISTINCT id, acronym FROM resources),
c AS (SELECT id, acronym, CASE WHEN acronym IS NOT NULL AND acronym <> '' THEN acronym
                               WHEN id IS NOT NULL AND id <> '' THEN id END AS chosen FROM d)
SELECT id, acronym, chosen, {P.subject('chosen')} AS subject FROM c
"""
