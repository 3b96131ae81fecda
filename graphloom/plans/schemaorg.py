"""Publishing catalogue records as a Schema.org data catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import vocab as V
from graphloom.functions import sqlparts as P
from graphloom.functions.terms import (
    checked_iri,
    each_triple,
    emit,
    enc,
    iri,
    is_valid_iri,
    literal,
    triple,
    union_triples,
)
from graphloom.operators import entities as E
from graphloom.session import read_table

S = V.SCHEMA
CATALOG = V.BASE_URI + "catalogue"
HOME = V.BASE_URI
CATALOG_NAME = "Catalogue"
CATALOG_DESCRIPTION = "Catalogue datasets (Schema.org export)"
PUBLISHER_NS = V.BASE_URI + "publisher/"
# About the triples that a record states.
TRIPLES_PER_RECORD = 40


def _s() -> Column:
    return F.col("s")


def _items(field: str, key: str) -> Column:
    return F.transform(F.col(field), lambda x: x.getField(key))


def _uris(texts: Column) -> Column:
    """The valid IRIs among an array of texts."""
    return F.filter(texts, is_valid_iri)


def _page(paged: bool) -> tuple[Column, ...]:
    """The dataset that a row's triples are stated for, as a column beside them."""
    return (F.col("s").alias("page"),) if paged else ()


def dataset_records(records: DataFrame) -> DataFrame:
    return E.dataset_records(E.with_subject(records))


def dataset_nodes(ds: DataFrame, *, distinct: bool = True, paged: bool = False) -> DataFrame:
    """``schema:Dataset`` with name, identifier, description, url and keywords."""
    return emit(
        ds,
        [
            F.array(
                triple(_s(), V.RDF_TYPE, iri(S + "Dataset")),
                triple(_s(), S + "name", literal(F.col("name"))),
                triple(_s(), S + "identifier", literal(F.col("id"))),
                triple(_s(), S + "description", literal(F.col("description"))),
                triple(_s(), S + "url", checked_iri(F.col("website"))),
            ),
            each_triple(F.col("keywords"), lambda k: triple(_s(), S + "keywords", literal(k))),
        ],
        distinct=distinct,
        keep=_page(paged),
    )


def contact_points(ds: DataFrame, *, distinct: bool = True, paged: bool = False) -> DataFrame:
    """One contact point per (dataset, e-mail), named by the greatest contact name."""
    emails = E.values(
        ds,
        F.transform(F.array(F.col("contactEmail"), F.col("contactPoint.email")), lambda x: F.regexp_replace(x, "^mailto:", "")),
        "e",
        array=True,
    )
    names = ds.groupBy("s").agg(
        F.greatest(
            F.max("contactPoint.displayName"), F.max("contactPoint.firstName"), F.max("contactPoint.lastName")
        ).alias("n")
    )
    c = F.concat(_s(), F.lit("/contact-point/"), enc(F.col("e")))
    return emit(
        emails.join(names, "s", "left"),
        [
            F.array(
                triple(_s(), S + "contactPoint", iri(c)),
                triple(c, V.RDF_TYPE, iri(S + "ContactPoint")),
                triple(c, S + "email", literal(F.col("e"))),
                triple(c, S + "name", literal(F.col("n"))),
            )
        ],
        distinct=distinct,
        keep=_page(paged),
    )


def access_publishers(ds: DataFrame, *, distinct: bool = True, paged: bool = False) -> DataFrame:
    """Themes, access conditions, publishers and the download of each dataset.

    Conditions come from the access rights, else the access conditions, else
    the use conditions.  Only datasets with a valid website have a download.
    """
    about = emit(
        E.values(ds, _uris(_items("type", "ontologyTermURI")), "u", array=True),
        [F.array(triple(_s(), S + "about", iri(F.col("u"))))],
        distinct=False,
        keep=_page(paged),
    )
    conditions = E.first_nonempty(
        ds,
        [
            (_uris(F.array("accessRights.ontologyTermURI")), True),
            (_uris(_items("dataAccessConditions", "ontologyTermURI")), True),
            (_uris(_items("dataUseConditions", "ontologyTermURI")), True),
        ],
        "c",
    )
    names = E.values(ds, F.array("publisher.organisationName", "publisher.name", "publisher.id"), "n", array=True)
    sites = E.values(ds, _uris(F.array("publisher.website")), "w", array=True)
    org = F.concat(F.lit(PUBLISHER_NS), enc(F.col("n")))
    publishers = emit(
        names.join(sites, "s", "left"),
        [
            F.array(
                triple(_s(), S + "publisher", iri(org)),
                triple(org, V.RDF_TYPE, iri(S + "Organization")),
                triple(org, S + "name", literal(F.col("n"))),
                triple(org, S + "url", iri(F.col("w"))),
            )
        ],
        distinct=False,
        keep=_page(paged),
    )
    download = F.concat(_s(), F.lit("/distribution"))
    downloads = emit(
        E.values(ds, checked_iri(F.col("website")).value, "w").join(conditions, "s", "left"),
        [
            F.array(
                triple(_s(), S + "distribution", iri(download)),
                triple(download, V.RDF_TYPE, iri(S + "DataDownload")),
                triple(download, S + "contentUrl", iri(F.col("w"))),
                triple(download, S + "conditionsOfAccess", iri(F.col("c"))),
            )
        ],
        distinct=False,
        keep=_page(paged),
    )
    access = [F.array(triple(_s(), S + "conditionsOfAccess", iri(F.col("c"))))]
    stated = emit(conditions, access, distinct=False, keep=_page(paged))
    return union_triples(about, stated, publishers, downloads, distinct=distinct, keep=("page",) if paged else ())


def schemaorg_graph(records: DataFrame, *, catalog: str = CATALOG, home: str = HOME) -> DataFrame:
    """Catalog, datasets, publishers, downloads and contact points."""
    # Several node jobs read the dataset records.
    ds = E.kept_by_subject(dataset_records(records))
    cat = F.lit(catalog)
    head = emit(
        ds.select("s"),
        [
            F.array(
                triple(cat, V.RDF_TYPE, iri(S + "DataCatalog")),
                triple(cat, S + "name", literal(F.lit(CATALOG_NAME))),
                triple(cat, S + "description", literal(F.lit(CATALOG_DESCRIPTION))),
                triple(cat, S + "url", iri(F.lit(home))),
                triple(cat, S + "dataset", iri(_s())),
            )
        ],
        distinct=False,
    )
    # Parts may repeat triples; the one distinct over the union removes them all.
    return union_triples(head, dataset_nodes(ds, distinct=False), access_publishers(ds, distinct=False),
                         contact_points(ds, distinct=False), expected=ds.count() * TRIPLES_PER_RECORD)


def schemaorg_dataset_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue record as a Schema.org Dataset node."""
    r = read_table(spark, tables_dir, "resources").select("id", "name", "description", "website", "keywords")
    return dataset_nodes(dataset_records(r))


def schemaorg_contact_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema.org contact points per dataset and e-mail address."""
    r = read_table(spark, tables_dir, "resources").select("id", "name", "contactEmail", "contactPoint")
    return contact_points(dataset_records(r))


def schemaorg_access_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Themes, access conditions, publishers and downloads of each Schema.org dataset."""
    r = read_table(spark, tables_dir, "resources").select(
        "id", "name", "website", "type", "accessRights", "dataAccessConditions", "dataUseConditions", "publisher"
    )
    return access_publishers(E.kept_by_subject(dataset_records(r)))


def export_schemaorg_graph(spark: SparkSession, tables_dir: str, catalog: str = CATALOG) -> DataFrame:
    """The Schema.org catalog graph of ``resources``."""
    return schemaorg_graph(read_table(spark, tables_dir, "resources"), catalog=catalog)


_DS = f"""(WITH r AS (SELECT *, {P.subject('id')} AS s FROM resources WHERE id IS NOT NULL AND id <> '')
          SELECT * FROM r WHERE s IN (SELECT s FROM r WHERE name IS NOT NULL))"""

# Reference SQL: Schema.org dataset nodes.
DATASET_NODES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {P.iri_row('s', V.RDF_TYPE, f"'{S}Dataset'")} FROM {_DS}
  UNION ALL SELECT {P.lit_row('s', S + 'name', 'name')} FROM {_DS} WHERE name IS NOT NULL
  UNION ALL SELECT {P.lit_row('s', S + 'identifier', 'id')} FROM {_DS}
  UNION ALL SELECT {P.lit_row('s', S + 'description', 'description')} FROM {_DS} WHERE description IS NOT NULL
  UNION ALL SELECT {P.iri_row('s', S + 'url', 'website')} FROM {_DS} WHERE website IS NOT NULL AND {P.valid_iri('website')}
  UNION ALL SELECT {P.lit_row('s', S + 'keywords', 'k')} FROM (SELECT s, unnest(keywords) AS k FROM {_DS}) WHERE k IS NOT NULL
)
"""

_CP = "(s || '/contact-point/' || url_encode(e))"
# Reference SQL: Schema.org contact points named by the greatest name.
CONTACT_POINTS_SQL = f"""
WITH e AS (SELECT DISTINCT s, e FROM (
     SELECT s, regexp_replace(contactEmail, '^mailto:', '') AS e FROM {_DS}
     UNION ALL SELECT s, regexp_replace(contactPoint.email, '^mailto:', '') FROM {_DS}) WHERE e IS NOT NULL),
n AS (SELECT s, max(n) AS n FROM (
     SELECT s, contactPoint.displayName AS n FROM {_DS}
     UNION ALL SELECT s, contactPoint.firstName FROM {_DS}
     UNION ALL SELECT s, contactPoint.lastName FROM {_DS}) WHERE n IS NOT NULL GROUP BY s)
SELECT DISTINCT * FROM (
  SELECT {P.iri_row('s', S + 'contactPoint', _CP)} FROM e
  UNION ALL SELECT {P.iri_row(_CP, V.RDF_TYPE, f"'{S}ContactPoint'")} FROM e
  UNION ALL SELECT {P.lit_row(_CP, S + 'email', 'e')} FROM e
  UNION ALL SELECT {P.lit_row(_CP, S + 'name', 'n')} FROM e JOIN n USING (s)
)
"""

_ORG = f"('{PUBLISHER_NS}' || url_encode(n))"
_DL = "(s || '/distribution')"
# Reference SQL: themes, access conditions, publishers and downloads.
ACCESS_PUBLISHERS_SQL = f"""
WITH ds AS {_DS},
found AS (
  SELECT s, 1 AS place, accessRights.ontologyTermURI AS c FROM ds
  UNION ALL SELECT s, 2, unnest(dataAccessConditions).ontologyTermURI FROM ds
  UNION ALL SELECT s, 3, unnest(dataUseConditions).ontologyTermURI FROM ds),
valid AS (SELECT * FROM found WHERE {P.valid_iri('c')}),
cond AS (SELECT s, c FROM valid JOIN (SELECT s, min(place) AS place FROM valid GROUP BY s) USING (s, place)),
names AS (SELECT * FROM (SELECT s, unnest([publisher.organisationName, publisher.name, publisher.id]) AS n FROM ds)
          WHERE n IS NOT NULL),
sites AS (SELECT s, publisher.website AS w FROM ds WHERE {P.valid_iri('publisher.website')}),
web AS (SELECT s, website AS w FROM ds WHERE {P.valid_iri('website')})
SELECT DISTINCT * FROM (
  SELECT {P.iri_row('s', S + 'about', 'u')} FROM (SELECT s, unnest(type).ontologyTermURI AS u FROM ds)
    WHERE {P.valid_iri('u')}
  UNION ALL SELECT {P.iri_row('s', S + 'conditionsOfAccess', 'c')} FROM cond
  UNION ALL SELECT {P.iri_row('s', S + 'publisher', _ORG)} FROM names
  UNION ALL SELECT {P.iri_row(_ORG, V.RDF_TYPE, f"'{S}Organization'")} FROM names
  UNION ALL SELECT {P.lit_row(_ORG, S + 'name', 'n')} FROM names
  UNION ALL SELECT {P.iri_row(_ORG, S + 'url', 'w')} FROM names JOIN sites USING (s)
  UNION ALL SELECT {P.iri_row('s', S + 'distribution', _DL)} FROM web
  UNION ALL SELECT {P.iri_row(_DL, V.RDF_TYPE, f"'{S}DataDownload'")} FROM web
  UNION ALL SELECT {P.iri_row(_DL, S + 'contentUrl', 'w')} FROM web
  UNION ALL SELECT {P.iri_row(_DL, S + 'conditionsOfAccess', 'c')} FROM web JOIN cond USING (s)
)
"""
