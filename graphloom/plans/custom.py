"""Custom rules and custom export profiles.

``custom_rules`` applies a catalogue team's own rules to the dump graph
before ingest: triple rules repair and enrich it, constraint rules add
checks the shapes cannot express.  ``export_custom_profile`` runs the export
flow with a user's own mapping, graph pattern, rules and shapes: lift the
records with the mapping, close the graph under the rules, reshape it with
the pattern, validate the result (nothing is written if it does not
conform), then write every requested format.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import vocab as V
from graphloom.functions.terms import TRIPLE_COLUMNS, is_valid_iri
from graphloom.operators import shapes as SH
from graphloom.operators.lift import Mapping, lift_records
from graphloom.operators.patterns import instances, with_predicate
from graphloom.operators.rules import (
    ConstraintRule,
    TripleRule,
    added_by_rules,
    apply_triple_rules,
    check_rules,
)
from graphloom.plans.graph import dump_graph
from graphloom.session import ensure_checkpoint_dir, fresh_dir, read_table
from graphloom.sinks.rdf import write_rdf
from graphloom.sources.documents import read_rdf

DATASET = V.DCAT + "Dataset"


def _iri_triple(s, p: str, o) -> list:
    return [s.alias("s"), F.lit(p).alias("p"), o.alias("o"), F.lit("iri").alias("o_kind"),
            F.lit("").alias("o_datatype"), F.lit("").alias("o_lang")]


# ---------------------------------------------------------------- rules for dump graphs


def homepage_literals_as_iris(graph: DataFrame) -> DataFrame:
    """A homepage given as text that is a valid IRI is also stated as that IRI."""
    t = with_predicate(graph, V.FOAF + "homepage").where((F.col("o_kind") == "literal") & is_valid_iri(F.col("o")))
    return t.select(*_iri_triple(F.col("s"), V.FOAF + "homepage", F.col("o")))


def landing_pages_from_homepages(graph: DataFrame) -> DataFrame:
    """A dataset's homepage IRI is also its DCAT landing page."""
    pages = with_predicate(graph, V.FOAF + "homepage").where(F.col("o_kind") == "iri")
    pages = pages.join(instances(graph, DATASET), "s", "left_semi")
    return pages.select(*_iri_triple(F.col("s"), V.DCAT + "landingPage", F.col("o")))


def contact_points_are_kinds(graph: DataFrame) -> DataFrame:
    """Every contact point is a vCard kind."""
    cps = with_predicate(graph, V.DCAT + "contactPoint").where(F.col("o_kind") != "literal")
    return cps.select(*_iri_triple(F.col("o"), V.RDF_TYPE, F.lit(V.VCARD + "Kind")))


def linked_but_undescribed(graph: DataFrame) -> DataFrame:
    """Datasets with a landing page or homepage but no description."""
    ds = instances(graph, DATASET)
    linked = graph.where(F.col("p").isin(V.DCAT + "landingPage", V.FOAF + "homepage")).select("s")
    described = with_predicate(graph, V.DCT + "description").select("s")
    return ds.join(linked, "s", "left_semi").join(described, "s", "left_anti").select(F.col("s").alias("focus"))


def emails_without_mailto(graph: DataFrame) -> DataFrame:
    """E-mail values that are not one ``mailto:`` address."""
    mails = with_predicate(graph, V.VCARD + "hasEmail")
    ok = F.col("o").rlike(r"^mailto:[^@\s,;]+@[^@\s,;]+$")
    return mails.where(~ok).select(F.col("s").alias("focus"), F.col("o").alias("value"))


DUMP_TRIPLE_RULES = (
    TripleRule("homepage_literals_as_iris", homepage_literals_as_iris),
    TripleRule("landing_pages_from_homepages", landing_pages_from_homepages),
    TripleRule("contact_points_are_kinds", contact_points_are_kinds),
)
DUMP_CONSTRAINT_RULES = (
    ConstraintRule("linked_but_undescribed", linked_but_undescribed, path=V.DCT + "description",
                   severity="Warning", message="a dataset with a web page should have a description"),
    ConstraintRule("emails_without_mailto", emails_without_mailto, path=V.VCARD + "hasEmail",
                   message="an e-mail must be one mailto: address"),
)

RULE_REPORT_COLUMNS = ["rule", "outcome", "focus", "path", "value", "severity", "message"]


def rule_report(graph: DataFrame, triple_rules: Sequence[TripleRule],
                constraint_rules: Sequence[ConstraintRule]) -> DataFrame:
    """Triples the rules add (outcome ``added``) and what the constraint rules find, on the closed graph.

    Rules may read any predicate, so the whole graph is computed once and
    checkpointed before the rules and checks read it several times.
    """
    ensure_checkpoint_dir(graph.sparkSession)
    graph = graph.select(*TRIPLE_COLUMNS).checkpoint()
    added = added_by_rules(graph, triple_rules).checkpoint()
    closed = graph.select(*TRIPLE_COLUMNS).unionByName(added)
    # Name the rule that derives each added triple (a triple may come from several).
    named = None
    for r in triple_rules:
        hits = r.derive(closed).select(*TRIPLE_COLUMNS).join(added, TRIPLE_COLUMNS, "left_semi").select(
            F.lit(r.name).alias("rule"), F.lit("added").alias("outcome"), F.col("s").alias("focus"),
            F.col("p").alias("path"), F.col("o").alias("value"),
            F.lit(None).cast("string").alias("severity"), F.lit(None).cast("string").alias("message"),
        )
        named = hits if named is None else named.unionByName(hits)
    found = check_rules(closed, constraint_rules).select(
        "rule", F.lit("violation").alias("outcome"), "focus", "path", "value", "severity", "message"
    )
    return (named.unionByName(found) if named is not None else found).distinct()


def custom_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump graph's rule outcomes: triples added by the repair rules, and extra-constraint violations."""
    return rule_report(dump_graph(spark, tables_dir), DUMP_TRIPLE_RULES, DUMP_CONSTRAINT_RULES)


# ---------------------------------------------------------------- export profiles


@dataclass(frozen=True)
class ExportProfile:
    """A user's export flow: mapping, rules, graph pattern, shapes and output formats."""

    name: str
    mapping: Mapping
    pattern: Callable[[DataFrame], DataFrame]
    shapes: list[dict] = field(default_factory=list)
    rules: tuple[TripleRule, ...] = ()
    formats: tuple[str, ...] = ("ntriples",)


def run_export_profile(records: DataFrame, profile: ExportProfile, out_dir: str) -> dict[str, str]:
    """Lift, close under the rules, reshape, validate, then write each format; returns the folders.

    The published graph is persisted so validation and every write share it.
    If it violates the shapes, the report is written to ``<out>/report`` and
    :class:`graphloom.operators.shapes.ValidationError` is raised before any
    graph is written.
    """
    spark = records.sparkSession
    canonical = lift_records(records, profile.mapping)
    # The pattern reads the lifted graph once per branch: share one computed copy.
    closed = apply_triple_rules(canonical, profile.rules).persist(StorageLevel.MEMORY_AND_DISK)
    published = profile.pattern(closed).select(*TRIPLE_COLUMNS).dropDuplicates().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if profile.shapes:
            SH.gate(SH.validate(published, SH.constraint_table(spark, profile.shapes)), f"{out_dir}/report")
        folders = {}
        for fmt in profile.formats:
            folders[fmt] = f"{out_dir}/{fmt}"
            write_rdf(published, folders[fmt], fmt)
    finally:
        published.unpersist()
        closed.unpersist()
    return folders


def _renamed(graph: DataFrame, subjects: DataFrame, source: str, target: str) -> DataFrame:
    return with_predicate(graph, source).join(subjects, "s", "left_semi").withColumn("p", F.lit(target)).select(
        *TRIPLE_COLUMNS
    )


def schema_dataset_pattern(graph: DataFrame) -> DataFrame:
    """Canonical study records -> Schema.org datasets with name, url, identifier and keywords."""
    ns = STUDY_MAPPING.field_ns
    subjects = instances(graph, STUDY_MAPPING.entity_ns + STUDY_MAPPING.entity_name)
    typed = subjects.select(*_iri_triple(F.col("s"), V.RDF_TYPE, F.lit(V.SCHEMA + "Dataset")))
    parts = [
        typed,
        _renamed(graph, subjects, ns + "title", V.SCHEMA + "name"),
        _renamed(graph, subjects, ns + "website", V.SCHEMA + "url"),
        _renamed(graph, subjects, ns + "id", V.SCHEMA + "identifier"),
        _renamed(graph, subjects, ns + "keywords", V.SCHEMA + "keywords"),
        _renamed(graph, subjects, ns + "contact", V.SCHEMA + "email"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STUDY_MAPPING = Mapping(
    entity_name="Study",
    subject_path="study",
    field_aliases={"name": "title", "contactEmail": "contact"},
    iri_fields=("website",),
)


STUDY_PROFILE = ExportProfile(
    name="schema-org-studies",
    mapping=STUDY_MAPPING,
    pattern=schema_dataset_pattern,
    shapes=[
        {"constraint_id": 1, "shape": "StudyShape", "target_class": V.SCHEMA + "Dataset",
         "path": V.SCHEMA + "identifier", "min_count": 1, "node_kind": "Literal", "severity": "Violation"},
        {"constraint_id": 2, "shape": "StudyShape", "target_class": V.SCHEMA + "Dataset",
         "path": V.SCHEMA + "url", "node_kind": "IRI", "severity": "Violation"},
        {"constraint_id": 3, "shape": "StudyShape", "target_class": V.SCHEMA + "Dataset",
         "path": V.SCHEMA + "name", "datatype": V.XSD_STRING, "severity": "Violation"},
    ],
    formats=("ntriples", "turtle"),
)


def export_custom_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          profile: ExportProfile = STUDY_PROFILE) -> DataFrame:
    """Run a user's export profile over ``resources``; returns the published triples read back."""
    base = out_dir or fresh_dir(spark, f"profile-{profile.name}")
    folders = run_export_profile(read_table(spark, tables_dir, "resources"), profile, base)
    first = profile.formats[0]
    return read_rdf(spark, folders[first], first).select(*TRIPLE_COLUMNS)
