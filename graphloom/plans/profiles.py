"""Jobs that check graphs by meaning: a catalogue profile's shapes, and studies found by typed conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import vocab as V
from graphloom.functions import literals as L
from graphloom.functions import sqlparts as P
from graphloom.functions.terms import union_triples
from graphloom.operators.inference import rdfs_closure
from graphloom.operators.patterns import SUBCLASS, narrowed
from graphloom.operators.paths import Path, path_pairs
from graphloom.operators.profiles import Rule, Target, validate_shapes
from graphloom.operators.shapes import published_report
from graphloom.plans.canonical import lift_flat_records
from graphloom.plans.graph import dump_graph
from graphloom.session import fresh_dir, saved

DATASET = V.DCAT + "Dataset"
TITLE, DESCRIPTION = V.DCT + "title", V.DCT + "description"
CONTACT, EMAIL, HOMEPAGE = V.DCAT + "contactPoint", V.VCARD + "hasEmail", V.FOAF + "homepage"

# The catalogue profile: what datasets, their contacts and the owners of homepages must look like.
PROFILE_RULES = [
    Rule("GoodContact", "MinCount", EMAIL, number=1),
    Rule("GoodContact", "MaxCount", EMAIL, number=1),
    Rule("GoodContact", "NodeKind", EMAIL, text="IRI"),
    Rule("Tagged", "Datatype", text=V.RDF_LANGSTRING),
    Rule("Untagged", "Not", members=("Tagged",)),
    Rule("TitlesTagged", "Node", TITLE, members=("Tagged",)),
    Rule("TitlesUntagged", "Node", TITLE, members=("Untagged",)),
    Rule("Described", "MinCount", DESCRIPTION, number=1),
    Rule("Reachable", "QualifiedMinCount", CONTACT, number=1, members=("GoodContact",)),
    Rule("Catalog", "Class", text=V.DCAT + "Catalog"),
    Rule("Dataset", "Closed", members=(V.RDF_TYPE, TITLE, DESCRIPTION, V.DCT + "identifier", HOMEPAGE, CONTACT)),
    Rule("Dataset", "Or", members=("Described", "Reachable")),
    Rule("Dataset", "Xone", members=("TitlesTagged", "TitlesUntagged")),
    Rule("Dataset", "Not", members=("Catalog",)),
    Rule("Dataset", "QualifiedMaxCount", TITLE, number=1, members=("Untagged",)),
    Rule("Dataset", "UniqueLang", TITLE),
    Rule("Dataset", "Disjoint", TITLE, text=DESCRIPTION),
    Rule("Contact", "Node", members=("GoodContact",)),
    Rule("HomepageOwner", "Class", text=DATASET),
]
PROFILE_TARGETS = [
    Target("Dataset", "class", DATASET),
    Target("Contact", "objects_of", CONTACT),
    Target("HomepageOwner", "subjects_of", HOMEPAGE),
]


def profile_report(triples: DataFrame, rules: list[Rule] | None = None, targets: list[Target] | None = None,
                   distinct: bool = True) -> DataFrame:
    """Failures of a profile as ``focus``, ``component``, ``path`` and ``value`` texts.

    Only constraints that name a value of their own (``Closed`` and
    ``Disjoint``) fill ``path`` and ``value``. ``distinct=False`` is for triples
    that are known to hold no repeats.
    """
    found = validate_shapes(triples, PROFILE_RULES if rules is None else rules, PROFILE_TARGETS if targets is None else targets, distinct)
    named = F.col("component").isin("Closed", "Disjoint")
    return found.select(
        F.col("focus.value").alias("focus"),
        "component",
        F.when(named, F.col("path")).alias("path"),
        F.when(named, F.col("value.value")).alias("value"),
    ).distinct()


def validate_profile_shapes(spark: SparkSession, tables_dir: str, rules: list[Rule] | None = None,
                            targets: list[Target] | None = None) -> DataFrame:
    """The dump graph and what its axioms entail, checked against the catalogue profile."""
    stated = saved(dump_graph(spark, tables_dir), "dump-graph")
    # Neither part holds repeats, and no entailed triple is a stated one.
    graph = union_triples(stated, rdfs_closure(stated), distinct=False)
    return published_report(profile_report(graph, rules, targets, distinct=False), fresh_dir(spark, "profile-report"))


def contact_dataset_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classes of the datasets that each contact answers for, broader classes included."""
    classes = ~Path(CONTACT) / (Path(V.RDF_TYPE) / Path(SUBCLASS).star())
    pairs = path_pairs(dump_graph(spark, tables_dir), classes)
    return pairs.select(F.col("a.value").alias("contact"), F.col("b.value").alias("class")).distinct()


# ---------------------------------------------------------------- studies by typed conditions

UPDATED_SINCE = "2024-01-01T00:00:00+01:00"
SAMPLE_SHARE = 0.5
SAMPLE_NAMES = r"(?i)bio-?bank"
SAMPLE_KEYWORDS = ("biobank", "blood", "urine")


def sample_studies(graph: DataFrame, since: str = UPDATED_SINCE, share: float = SAMPLE_SHARE) -> DataFrame:
    """Subjects updated at ``since`` or later that seem to hold samples.

    One of three signs is enough: a high share of participants with samples, a
    name with ``biobank``, or a keyword. A sign whose values are absent or
    cannot be read says nothing either way.
    """
    fields = ("name", "mg_updatedOn", "numberOfParticipants", "numberOfParticipantsWithSamples", "keywords")
    graph = narrowed(graph, [V.FIELD_NS + f for f in fields])

    def field(name: str, alias: str) -> DataFrame:
        value = L.typed_value(F.col("o"), F.col("o_kind"), F.col("o_datatype"), F.col("o_lang"))
        return graph.where(F.col("p") == V.FIELD_NS + name).select("s", value.alias(alias)).where(F.col(alias).isNotNull())

    counts = field("numberOfParticipantsWithSamples", "part").join(field("numberOfParticipants", "whole"), "s")
    shares = counts.groupBy("s").agg(F.max(L.quotient(F.col("part"), F.col("whole"))).alias("sample_share"))
    marked = field("keywords", "keyword").where(L.one_of(F.col("keyword"), texts=SAMPLE_KEYWORDS))
    marked = marked.select("s", F.lit(True).alias("marked")).distinct()
    rows = field("name", "title").join(field("mg_updatedOn", "updated"), "s").join(shares, "s", "left").join(marked, "s", "left")
    recent = F.col("updated.time") >= F.lit(since).cast("timestamp")
    signs = (F.col("sample_share") >= share) | L.matches(F.col("title"), SAMPLE_NAMES) | F.col("marked")
    return rows.where(recent & signs).select(
        F.col("s").alias("subject"), F.col("title.text").alias("name"), F.col("updated.time").alias("updated"), "sample_share"
    ).distinct()


def find_sample_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recently updated studies of the canonical record graph that hold samples."""
    return sample_studies(lift_flat_records(spark, tables_dir))


# Reference SQL: recently updated studies that hold samples.
SAMPLE_STUDIES_SQL = f"""
WITH r AS (SELECT *, {P.subject('id')} AS s FROM resources WHERE id IS NOT NULL AND id <> ''),
shares AS (SELECT a.s, max(a.numberOfParticipantsWithSamples::DOUBLE / b.numberOfParticipants) AS share
           FROM r a JOIN r b USING (s) WHERE b.numberOfParticipants <> 0 GROUP BY a.s),
marked AS (SELECT DISTINCT s FROM (SELECT s, unnest(keywords) AS k FROM r) WHERE k IN ('biobank', 'blood', 'urine'))
SELECT DISTINCT n.s AS subject, n.name, t.mg_updatedOn AS updated, share AS sample_share
FROM r n JOIN r t USING (s) LEFT JOIN shares ON shares.s = n.s LEFT JOIN marked ON marked.s = n.s
WHERE n.name IS NOT NULL AND t.mg_updatedOn >= TIMESTAMPTZ '2023-12-31 23:00:00+00'
  AND (share >= 0.5 OR contains(lower(n.name), 'biobank') OR contains(lower(n.name), 'bio-bank') OR marked.s IS NOT NULL)
"""
