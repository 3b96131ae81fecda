"""Publishing catalogue records as DCAT datasets, as a graph and as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import vocab as V
from graphloom.functions import sqlparts as P
from graphloom.functions.terms import TRIPLE_COLUMNS, checked_iri, emit, iri, is_valid_iri, literal, triple
from graphloom.operators.subjects import record_subject
from graphloom.session import read_table

DCAT_TABLE_COLUMNS = ["id", "name", "desc", "website", "email"]


def dcat_graph(records: DataFrame, *, distinct: bool = True) -> DataFrame:
    """DCAT triples for every record that has a title.

    Per record with a non-NULL ``name`` and a usable id: the dataset type,
    title, identifier, description and a landing page when the website is a
    valid IRI.  Records sharing a subject merge because the result is a set.
    The plan is one scan (only these five columns), one generator and one
    de-duplicating shuffle.
    """
    r = records.select("id", "name", "description", "website").where(F.col("name").isNotNull())
    s = record_subject(F.col("id"))
    return emit(
        r.where(s.isNotNull()).select(s.alias("s"), "id", "name", "description", "website"),
        [
            F.array(
                triple(F.col("s"), V.RDF_TYPE, iri(V.DCAT + "Dataset")),
                triple(F.col("s"), V.DCT + "title", literal(F.col("name"))),
                triple(F.col("s"), V.DCT + "identifier", literal(F.col("id"))),
                triple(F.col("s"), V.DCT + "description", literal(F.col("description"))),
                triple(F.col("s"), V.DCAT + "landingPage", checked_iri(F.col("website"))),
            )
        ],
        distinct=distinct,
    )


def export_dcat_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue record of ``resources`` as a DCAT dataset graph."""
    return dcat_graph(read_table(spark, tables_dir, "resources"))


def graph_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Triples that only one of two graphs holds: ``delete`` from the old, ``insert`` from the new.

    Both may repeat triples.  One partial aggregation over their union sees
    every triple once, so unchanged triples cost no join.
    """
    tagged = old.withColumn("side", F.lit("delete")).unionByName(new.withColumn("side", F.lit("insert")))
    sides = tagged.groupBy(*TRIPLE_COLUMNS).agg(F.min("side").alias("change"), F.max("side").alias("last"))
    return sides.where(F.col("change") == F.col("last")).select("change", *TRIPLE_COLUMNS)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that cannot be published: no usable id, or an invalid website."""
    reason = (
        F.when(record_subject(F.col("id")).isNull(), F.lit("no usable id"))
        .when(F.col("website").isNotNull() & ~is_valid_iri(F.col("website")), F.lit("invalid website IRI"))
    )
    return records.select("id", "name", "website", reason.alias("reason")).where(F.col("reason").isNotNull())


def _values(subjects: DataFrame, column: str, alias: str) -> DataFrame:
    return subjects.select("s", F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def dcat_table(records: DataFrame) -> DataFrame:
    """The five-column DCAT table: id, name, desc required; website, email optional.

    Records sharing a subject merge, so each subject contributes every
    combination of its distinct values.  Each field's values are a distinct
    (subject, value) projection joined on the subject: nothing is collected
    into one group, and adaptive skew handling splits a subject with very
    many rows over several tasks.  Every side grows with the records, so none
    is broadcast through the driver.
    """
    s = record_subject(F.col("id"))
    subj = records.select(
        s.alias("s"),
        "id",
        "name",
        "description",
        F.when(is_valid_iri(F.col("website")), F.col("website")).alias("website"),
        "contactEmail",
    ).where(F.col("s").isNotNull())
    ids = _values(subj, "id", "id")
    names = _values(subj, "name", "name")
    descs = _values(subj, "description", "desc")
    sites = _values(subj, "website", "website")
    emails = _values(subj, "contactEmail", "email")
    out = (
        ids.join(names.hint("merge"), "s")
        .join(descs.hint("merge"), "s")
        .join(sites.hint("merge"), "s", "left")
        .join(emails.hint("merge"), "s", "left")
    )
    return out.select(*DCAT_TABLE_COLUMNS)


def export_dcat_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-column DCAT table of ``resources``."""
    return dcat_table(read_table(spark, tables_dir, "resources"))


# Reference SQL (DuckDB, tables as views): the DCAT dataset graph.
_R = f"""(SELECT id, name, description, website, {P.subject('id')} AS s FROM resources
         WHERE name IS NOT NULL AND id IS NOT NULL AND id <> '')"""
DCAT_GRAPH_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {P.iri_row('s', V.RDF_TYPE, "'" + V.DCAT + "Dataset'")} FROM {_R}
  UNION ALL SELECT {P.lit_row('s', V.DCT + 'title', 'name')} FROM {_R}
  UNION ALL SELECT {P.lit_row('s', V.DCT + 'identifier', 'id')} FROM {_R}
  UNION ALL SELECT {P.lit_row('s', V.DCT + 'description', 'description')} FROM {_R} WHERE description IS NOT NULL
  UNION ALL SELECT {P.iri_row('s', V.DCAT + 'landingPage', 'website')} FROM {_R}
            WHERE website IS NOT NULL AND {P.valid_iri('website')}
)
"""

# Reference SQL: the five-column DCAT table, one row per value combination of a subject.
_S = f"""(SELECT {P.subject('id')} AS s, id, name, description,
                CASE WHEN {P.valid_iri('website')} THEN website END AS website, contactEmail
         FROM resources WHERE id IS NOT NULL AND id <> '')"""
DCAT_TABLE_SQL = f"""
WITH subj AS {_S},
 i AS (SELECT DISTINCT s, id FROM subj WHERE id IS NOT NULL),
 n AS (SELECT DISTINCT s, name FROM subj WHERE name IS NOT NULL),
 d AS (SELECT DISTINCT s, description AS "desc" FROM subj WHERE description IS NOT NULL),
 w AS (SELECT DISTINCT s, website FROM subj WHERE website IS NOT NULL),
 e AS (SELECT DISTINCT s, contactEmail AS email FROM subj WHERE contactEmail IS NOT NULL)
SELECT i.id, n.name, d."desc", w.website, e.email
FROM i JOIN n USING (s) JOIN d USING (s) LEFT JOIN w USING (s) LEFT JOIN e USING (s)
"""
