"""Reports for people who map and maintain a catalogue: dangling links, graph profiles and portfolios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import vocab as V
from graphloom.functions import sqlparts as P
from graphloom.operators.closure import closure_with_self
from graphloom.operators.entities import with_subject
from graphloom.plans.graph import dump_graph
from graphloom.session import read_table, saved

TERM = ["o", "o_kind", "o_datatype", "o_lang"]


def dangling_links(tables: list[tuple[DataFrame, dict[str, Column]]], known: DataFrame) -> DataFrame:
    """``field``, ``value`` and ``n_rows`` for every reference that names nothing in ``known``.

    ``tables`` pairs each table with its reference fields: a name and an
    expression that gives an array of texts. A row counts once for a value,
    however often its array repeats it. Each table is read once. ``known``
    has the column ``value``.
    """

    def named(field: str, values: Column) -> Column:
        return F.transform(F.array_distinct(values), lambda v: F.struct(F.lit(field).alias("field"), v.alias("value")))

    found = None
    for rows, fields in tables:
        links = F.array(*[named(field, values) for field, values in fields.items()])
        # A null array holds no references; without this it would hide the row's other fields.
        own = rows.select(F.inline(F.flatten(F.filter(links, lambda a: a.isNotNull()))))
        found = own if found is None else found.unionByName(own)
    counts = found.where(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count("*").alias("n_rows"))
    return counts.join(known, "value", "left_anti").select("field", "value", "n_rows")


def check_record_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The references of all catalogue tables that name no known organisation or concept."""
    resources, flat, datasets, organisations, concepts = (
        read_table(spark, tables_dir, t) for t in ("resources", "flat_resources", "dataset_records", "organisations", "concepts")
    )
    links = dangling_links(
        [
            (resources, {"resources.publisher.id": F.array("publisher.id"), "resources.leadOrganisations[].id": F.col("leadOrganisations.id")}),
            (flat, {"flat_resources.publisher_id": F.array("publisher_id")}),
            (organisations, {"organisations.parent_id": F.array("parent_id")}),
        ],
        organisations.select(F.col("id").alias("value")),
    )
    lists = ("type", "dataAccessConditions", "dataUseConditions", "populationAgeGroups")
    terms = {f"resources.{f}[].ontologyTermURI": F.col(f"{f}.ontologyTermURI") for f in lists}
    terms["resources.accessRights.ontologyTermURI"] = F.array("accessRights.ontologyTermURI")
    themes = F.filter("theme", lambda t: t.startswith("http://") | t.startswith("https://"))
    return links.unionByName(
        dangling_links(
            [(resources, terms), (concepts, {"concepts.broader": F.array("broader")}), (datasets, {"dataset_records.theme[]": themes})],
            concepts.select(F.col("uri").alias("value")),
        )
    )


def graph_profile(triples: DataFrame) -> DataFrame:
    """Which properties the nodes of each class have, how often and with how many values.

    Nodes without a class that is an IRI are profiled under ''; a node of
    several classes counts in each. ``triples`` are distinct.
    """
    typed = triples.where((F.col("p") == V.RDF_TYPE) & (F.col("o_kind") == "iri")).select("s", F.col("o").alias("class"))
    classes = triples.select("s").distinct().join(typed, "s", "left").select("s", F.coalesce("class", F.lit("")).alias("class"))
    classes = saved(classes, "node-classes")
    sizes = classes.groupBy("class").agg(F.count("*").alias("nodes"))
    held = triples.groupBy("s", F.col("p").alias("property")).agg(F.count("*").alias("n")).join(classes, "s")
    held = held.groupBy("class", "property").agg(
        F.count("*").alias("nodes_with"), F.sum("n").alias("triples"), F.max("n").alias("max_values")
    )
    # Distinct values are spread over the tasks by value, since one class may hold most triples.
    values = triples.join(classes, "s").select("class", F.col("p").alias("property"), *TERM).distinct()
    values = values.groupBy("class", "property").agg(F.count("*").alias("distinct_values"))
    return held.join(values, ["class", "property"]).join(sizes, "class").select(
        "class", "property", "nodes", "nodes_with", "triples", "distinct_values", "max_values"
    )


def profile_dump_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classes and properties of the dump graph."""
    return graph_profile(saved(dump_graph(spark, tables_dir), "dump-graph"))


def portfolios(organisations: DataFrame, records: DataFrame) -> DataFrame:
    """How many datasets each organisation and its whole branch publish or lead.

    A branch is an organisation and all below it. A dataset counts once for a
    branch, however many of its organisations it names.
    """
    names = organisations.select("id").distinct()
    pairs = closure_with_self(names, organisations, "id", "parent_id")
    branches = saved(pairs.join(names.withColumnRenamed("id", "node"), "node", "left_semi"), "branches")
    datasets = with_subject(records.where(F.col("name").isNotNull()))
    roles = F.concat(F.array("publisher.id"), F.coalesce(F.col("leadOrganisations.id"), F.array().cast("array<string>")))
    owned = datasets.select("s", F.explode(roles).alias("node")).where(F.col("node").isNotNull()).distinct()
    owned = saved(owned, "owned-datasets")
    own = owned.groupBy("node").agg(F.count("*").alias("own_datasets"))
    sizes = branches.groupBy("ancestor").agg(F.count("*").alias("branch_size"))
    whole = owned.join(branches, "node").select("ancestor", "s").distinct().groupBy("ancestor").agg(F.count("*").alias("branch_datasets"))
    rows = names.join(sizes, F.col("id") == sizes["ancestor"]).drop("ancestor")
    rows = rows.join(own, F.col("id") == own["node"], "left").join(whole, F.col("id") == whole["ancestor"], "left")
    none = F.lit(0).cast("long")
    return rows.select(
        "id", "branch_size", F.coalesce("own_datasets", none).alias("own_datasets"), F.coalesce("branch_datasets", none).alias("branch_datasets")
    )


def organisation_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The datasets of every organisation's branch."""
    records = read_table(spark, tables_dir, "resources").select("id", "name", "publisher", "leadOrganisations")
    return portfolios(read_table(spark, tables_dir, "organisations").select("id", "parent_id"), records)


def _links(field: str, values: str, table: str, known: str) -> str:
    return (
        f"SELECT '{field}' AS field, v AS value, count(*) AS n_rows FROM "
        f"(SELECT DISTINCT r, v FROM (SELECT row_number() OVER () AS r, unnest({values}) AS v FROM {table})) "
        f"WHERE v IS NOT NULL AND v NOT IN ({known}) GROUP BY v"
    )


_ORGANISATIONS, _CONCEPTS = "SELECT id FROM organisations", "SELECT uri FROM concepts"
# Reference SQL: references that name nothing known.
RECORD_LINKS_SQL = " UNION ALL ".join(
    [
        _links("resources.publisher.id", "[publisher.id]", "resources", _ORGANISATIONS),
        _links("resources.leadOrganisations[].id", "list_transform(leadOrganisations, lambda x: x.id)", "resources", _ORGANISATIONS),
        _links("flat_resources.publisher_id", "[publisher_id]", "flat_resources", _ORGANISATIONS),
        _links("organisations.parent_id", "[parent_id]", "organisations", _ORGANISATIONS),
        *[
            _links(f"resources.{f}[].ontologyTermURI", f"list_transform({f}, lambda x: x.ontologyTermURI)", "resources", _CONCEPTS)
            for f in ("type", "dataAccessConditions", "dataUseConditions", "populationAgeGroups")
        ],
        _links("resources.accessRights.ontologyTermURI", "[accessRights.ontologyTermURI]", "resources", _CONCEPTS),
        _links("concepts.broader", "[broader]", "concepts", _CONCEPTS),
        _links("dataset_records.theme[]", "list_filter(theme, lambda x: x LIKE 'http://%' OR x LIKE 'https://%')", "dataset_records", _CONCEPTS),
    ]
)

# Reference SQL: datasets of each organisation's branch.
PORTFOLIOS_SQL = f"""
WITH RECURSIVE up AS (
  SELECT id, id AS top FROM organisations
  UNION SELECT up.id, o.parent_id FROM up JOIN organisations o ON o.id = up.top WHERE o.parent_id IS NOT NULL),
owned AS (
  SELECT DISTINCT s, unnest([publisher.id] || coalesce(list_transform(leadOrganisations, lambda x: x.id), [])) AS org
  FROM (SELECT *, {P.subject('id')} AS s FROM resources WHERE id <> '' AND name IS NOT NULL))
SELECT o.id, (SELECT count(DISTINCT up.id) FROM up WHERE up.top = o.id) AS branch_size,
  (SELECT count(DISTINCT s) FROM owned WHERE org = o.id) AS own_datasets,
  (SELECT count(DISTINCT s) FROM up JOIN owned ON org = up.id WHERE up.top = o.id) AS branch_datasets
FROM (SELECT DISTINCT id FROM organisations) o
"""
