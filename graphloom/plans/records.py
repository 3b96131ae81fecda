"""Record-table jobs: windows, pages, hierarchies, summaries, template maps and loads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import vocab as V
from graphloom.functions import sqlparts as P
from graphloom.functions.terms import strip_ws
from graphloom.operators import records as R
from graphloom.operators.closure import transitive_closure
from graphloom.operators.subjects import record_subject
from graphloom.operators.template import ObjectMap, TriplesMap, template_join, template_triples
from graphloom.plans.dcat import DCAT_GRAPH_SQL, dcat_graph, graph_changes
from graphloom.session import fresh_dir, read_table

# An example window (the first half of 2024); the registered query leaves both bounds open.
WINDOW_SINCE = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)
WINDOW_UNTIL = _dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)

PAGE_OFFSET = 10
PAGE_LIMIT = 100

FLAT_COLUMNS = ("name", "country_code", "start_year", "participants", "latitude", "longitude")

FLAT_MAP = TriplesMap(
    subject=V.BASE_URI + "resource/{id}",
    classes=(V.DCAT + "Dataset",),
    objects=tuple(ObjectMap(V.FIELD_NS + c, column=c) for c in FLAT_COLUMNS),
)
FLAT_LINK_MAP = TriplesMap(subject=V.BASE_URI + "resource/{id}")
ORGANISATION_MAP = TriplesMap(
    subject=V.BASE_URI + "organisation/{id}",
    classes=(V.FOAF + "Organization",),
    objects=(ObjectMap(V.FOAF + "name", column="name"),),
)


def updated_window_records(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Records updated in [since, until); a bound left as None is open, and with none every row is kept."""
    r = read_table(spark, tables_dir, "resources").select("id", "name", "mg_updatedOn")
    return R.updated_window(r, since, until)


def ordered_limit_records(spark: SparkSession, tables_dir: str, offset: int = PAGE_OFFSET,
                          limit: int = PAGE_LIMIT) -> DataFrame:
    """A page of records in id order, counted before any mapping."""
    ids = read_table(spark, tables_dir, "resources").select("id").where(F.col("id").isNotNull())
    return R.ranked_page(ids, ["id"], offset, limit).select("rank", "id")


def organisation_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ancestor of each organisation with the fewest parent steps to it."""
    orgs = read_table(spark, tables_dir, "organisations").select("id", "parent_id")
    return transitive_closure(orgs, "id", "parent_id", out_src="id", out_dst="ancestor")


def concept_broader_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transitively broader concept of each concept."""
    c = read_table(spark, tables_dir, "concepts").select("uri", "broader")
    return transitive_closure(c, "uri", "broader", out_src="uri", out_dst="ancestor")


def nest_child_organisations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each organisation with the sorted list of its direct children."""
    orgs = read_table(spark, tables_dir, "organisations").select("id", "name", "parent_id")
    return R.child_lists(orgs).select("id", "name", "children")


def publisher_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publisher with two or more records: counts, countries, participants, first start."""
    return R.publisher_summary(read_table(spark, tables_dir, "resources"))


def publisher_dataset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct records each organisation publishes, zero included."""
    orgs = read_table(spark, tables_dir, "organisations")
    res = read_table(spark, tables_dir, "resources")
    return R.child_counts(orgs, res, fk=F.col("publisher.id"), child_id=F.col("id"))


def filter_participants_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record subjects with over 1000 participants that started in 2000-2009, compared as numbers."""
    r = read_table(spark, tables_dir, "resources").select(
        record_subject(F.col("id")).alias("subject"), "numberOfParticipants", "startYear"
    ).where(F.col("subject").isNotNull())
    big = r.select("subject", F.col("numberOfParticipants").cast("long").alias("participants")).where(
        F.col("participants") > 1000
    ).distinct()
    years = r.select("subject", F.col("startYear").cast("long").alias("start_year")).where(
        (F.col("start_year") >= 2000) & (F.col("start_year") < 2010)
    ).distinct()
    return big.join(years, "subject").select("subject", "participants", "start_year")


def load_insert_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids that already exist in the catalogue table, which an insert would refuse."""
    return R.insert_conflicts(
        read_table(spark, tables_dir, "resources"), read_table(spark, tables_dir, "catalog_rows")
    )


def template_map_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat catalogue rows as triples by subject template and column references."""
    return template_triples(read_table(spark, tables_dir, "flat_resources"), FLAT_MAP)


def template_map_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows linked to their publishing organisations by a join on publisher id."""
    flat = read_table(spark, tables_dir, "flat_resources").select("id", "publisher_id").where(
        F.col("id").isNotNull()
    )
    orgs = read_table(spark, tables_dir, "organisations").select("id", "name")
    return template_join(flat, orgs, child_key="publisher_id", parent_key="id", child_map=FLAT_LINK_MAP,
                         parent_map=ORGANISATION_MAP, predicate=V.DCT + "publisher")


def changed_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue table after the change feed."""
    target = read_table(spark, tables_dir, "catalog_rows")
    changes = read_table(spark, tables_dir, "resource_updates").drop("received_at", "keywords")
    return R.apply_changes(target, changes, columns=target.columns)


def apply_record_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue table after the change feed, written to a new folder and read back."""
    path = out_dir or fresh_dir(spark, "catalog_rows")
    changed_catalogue(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def export_graph_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the change feed deletes from and inserts into the published catalogue graph."""
    old = dcat_graph(read_table(spark, tables_dir, "catalog_rows"), distinct=False)
    return graph_changes(old, dcat_graph(changed_catalogue(spark, tables_dir), distinct=False))


# ---------------------------------------------------------------- reference SQL

_SINCE = WINDOW_SINCE.strftime("%Y-%m-%d %H:%M:%S+00")
_UNTIL = WINDOW_UNTIL.strftime("%Y-%m-%d %H:%M:%S+00")

UPDATED_WINDOW_SQL = """
SELECT id, name, mg_updatedOn FROM resources
"""

# Reference SQL: the same query with the example window [WINDOW_SINCE, WINDOW_UNTIL).
UPDATED_IN_WINDOW_SQL = f"""
SELECT id, name, mg_updatedOn FROM resources
WHERE mg_updatedOn >= TIMESTAMPTZ '{_SINCE}' AND mg_updatedOn < TIMESTAMPTZ '{_UNTIL}'
"""

ORDERED_LIMIT_SQL = f"""
SELECT rank, id FROM (
  SELECT row_number() OVER (ORDER BY id COLLATE "C") AS rank, id FROM resources WHERE id IS NOT NULL)
WHERE rank > {PAGE_OFFSET} AND rank <= {PAGE_OFFSET + PAGE_LIMIT}
"""


def _closure_sql(table: str, node: str, parent: str) -> str:
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT {node} AS a, {parent} AS b FROM {table}
                     WHERE {node} IS NOT NULL AND {parent} IS NOT NULL),
r(a, b, depth, path) AS (
  SELECT a, b, 1, [a, b] FROM e
  UNION ALL
  SELECT r.a, e.b, r.depth + 1, list_append(r.path, e.b)
  FROM r JOIN e ON r.b = e.a
  WHERE r.b <> r.a AND NOT list_contains(list_slice(r.path, 2, len(r.path)), e.b)
)
SELECT a AS {node}, b AS ancestor, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY a, b
"""


ORGANISATION_ANCESTORS_SQL = _closure_sql("organisations", "id", "parent_id")
CONCEPT_CLOSURE_SQL = _closure_sql("concepts", "uri", "broader")

NEST_CHILDREN_SQL = """
SELECT o.id, o.name,
  coalesce((SELECT list(struct_pack(id := c.id, name := c.name) ORDER BY c.id COLLATE "C", c.name COLLATE "C")
            FROM organisations c WHERE c.parent_id = o.id), []) AS children
FROM organisations o
"""

PUBLISHER_AGGREGATES_SQL = """
WITH r AS (SELECT DISTINCT * FROM resources WHERE publisher.id IS NOT NULL),
b AS (SELECT publisher.id AS publisher_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
             sum(numberOfParticipants) AS total_participants, avg(numberOfParticipants) AS avg_participants,
             min(startYear) AS min_start_year FROM r GROUP BY 1),
c AS (SELECT publisher_id, count(DISTINCT code) AS n_countries FROM
       (SELECT publisher.id AS publisher_id, unnest(countries).code AS code FROM r) WHERE code IS NOT NULL GROUP BY 1)
SELECT b.publisher_id, n_rows, n_ids, coalesce(n_countries, 0) AS n_countries,
       CAST(total_participants AS BIGINT), CAST(avg_participants AS DOUBLE), CAST(min_start_year AS BIGINT)
FROM b LEFT JOIN c USING (publisher_id) WHERE n_ids >= 2
"""

PUBLISHER_COUNTS_SQL = """
SELECT o.id, CAST(count(DISTINCT r.id) AS BIGINT) AS n_records
FROM organisations o LEFT JOIN resources r ON r.publisher.id = o.id
GROUP BY o.id
"""

_SUBJ = f"(SELECT {P.subject('id')} AS subject, numberOfParticipants AS n, startYear AS y FROM resources WHERE id IS NOT NULL AND id <> '')"
PARTICIPANTS_COMPARE_SQL = f"""
SELECT DISTINCT a.subject, a.n AS participants, b.y AS start_year
FROM {_SUBJ} a JOIN {_SUBJ} b USING (subject)
WHERE a.n > 1000 AND b.y >= 2000 AND b.y < 2010
"""

INSERT_CONFLICTS_SQL = """
SELECT DISTINCT id FROM resources WHERE id IS NOT NULL AND id IN (SELECT id FROM catalog_rows)
"""

_FS = f"('{V.BASE_URI}resource/' || url_encode(id))"
TEMPLATE_CSV_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(
    [f"SELECT {P.iri_row(_FS, V.RDF_TYPE, repr(V.DCAT + 'Dataset'))} FROM flat_resources WHERE id IS NOT NULL"]
    + [
        f"SELECT {P.lit_row(_FS, V.FIELD_NS + c, c)} FROM flat_resources WHERE id IS NOT NULL AND {c} IS NOT NULL"
        for c in FLAT_COLUMNS
    ]
) + ")"

_ORG = f"('{V.BASE_URI}organisation/' || url_encode(o.id))"
_J = "flat_resources f JOIN organisations o ON f.publisher_id = o.id WHERE f.id IS NOT NULL"
TEMPLATE_JOIN_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {P.iri_row("('" + V.BASE_URI + "resource/' || url_encode(f.id))", V.DCT + 'publisher', _ORG)} FROM {_J}
  UNION ALL SELECT {P.iri_row(_ORG, V.RDF_TYPE, repr(V.FOAF + 'Organization'))} FROM {_J}
  UNION ALL SELECT {P.lit_row(_ORG, V.FOAF + 'name', 'o.name')} FROM {_J} AND o.name IS NOT NULL
)
"""

APPLY_CHANGES_SQL = """
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY resource_id
             ORDER BY mg_updatedOn DESC, change_id DESC) AS k FROM resource_updates) WHERE k = 1)
SELECT id, name, description, website, contactEmail, mg_updatedOn FROM catalog_rows
WHERE id NOT IN (SELECT resource_id FROM w)
UNION ALL
SELECT resource_id, name, description, website, contactEmail, mg_updatedOn FROM w WHERE change_type <> 'delete'
"""


_PUBLISHED = DCAT_GRAPH_SQL.replace("FROM resources", "FROM catalog_rows")
_REPUBLISHED = DCAT_GRAPH_SQL.replace("FROM resources", f"FROM ({APPLY_CHANGES_SQL})")
# Reference SQL: triples that only the old or only the new catalogue graph holds.
GRAPH_CHANGES_SQL = f"""
SELECT 'delete' AS change, * FROM ({_PUBLISHED} EXCEPT {_REPUBLISHED})
UNION ALL SELECT 'insert', * FROM ({_REPUBLISHED} EXCEPT {_PUBLISHED})
"""


def record_report_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study length, decade, update month, e-mail domain and description hash of each record with an id."""
    address = F.split_part(F.split_part(F.col("contactEmail"), F.lit(","), F.lit(1)), F.lit(";"), F.lit(1))
    domain = F.when(address.contains("@"), F.lower(strip_ws(F.regexp_extract(address, r"(?s)@(.*)\z", 1))))
    return read_table(spark, tables_dir, "resources").where("id is not null").select(
        "id",
        (F.col("endYear") - F.col("startYear")).alias("study_years"),
        (F.col("startYear") - F.pmod(F.col("startYear"), F.lit(10))).alias("decade"),
        F.year("mg_updatedOn").alias("updated_year"),
        F.month("mg_updatedOn").alias("updated_month"),
        domain.alias("email_domain"),
        F.sha2("description", 256).alias("description_sha256"),
    )


REPORT_COLUMNS_SQL = f"""
SELECT id, endYear - startYear AS study_years, startYear - ((startYear % 10) + 10) % 10 AS decade,
  CAST(year(timezone('UTC', mg_updatedOn)) AS INTEGER) AS updated_year,
  CAST(month(timezone('UTC', mg_updatedOn)) AS INTEGER) AS updated_month,
  CASE WHEN contains(e, '@') THEN lower({P.strip("e[strpos(e, '@') + 1:]")}) END AS email_domain,
  sha256(description) AS description_sha256
FROM (SELECT *, split_part(split_part(contactEmail, ',', 1), ';', 1) AS e FROM resources) WHERE id IS NOT NULL
"""
