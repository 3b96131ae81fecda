"""Jobs over RDF dump graphs: parse, query, validate, infer and ingest into catalogue rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import vocab as V
from graphloom.operators import patterns as PT
from graphloom.operators import records as R
from graphloom.operators import shapes as SH
from graphloom.operators.canonical import canonical_lines, write_canonical
from graphloom.operators.inference import rdfs_closure
from graphloom.plans.dcat import dcat_graph
from graphloom.session import fresh_dir, read_table, saved
from graphloom.sources import ntriples as NT

DATASET = V.DCAT + "Dataset"

# The ingest shape: every dataset needs a title and a description, both plain strings.
INGEST_SHAPE = [
    {"constraint_id": 1, "shape": "DatasetShape", "target_class": DATASET, "path": V.DCT + "title",
     "min_count": 1, "datatype": V.XSD_STRING, "severity": "Violation"},
    {"constraint_id": 2, "shape": "DatasetShape", "target_class": DATASET, "path": V.DCT + "description",
     "min_count": 1, "datatype": V.XSD_STRING, "severity": "Violation"},
]

# The export shape: every dataset needs a title; titles and descriptions are plain strings.
EXPORT_SHAPE = [
    {"constraint_id": 1, "shape": "DatasetShape", "target_class": DATASET, "path": V.DCT + "title",
     "min_count": 1, "datatype": V.XSD_STRING, "severity": "Violation"},
    {"constraint_id": 2, "shape": "DatasetShape", "target_class": DATASET, "path": V.DCT + "description",
     "datatype": V.XSD_STRING, "severity": "Violation"},
]

# Value rules of the dump audit: e-mail form, title length and title languages.
EMAIL_PATTERN = r"mailto:[^@\s,;]+@[^@\s,;]+"
VALUE_RULES = [
    SH.pattern_rule(V.VCARD + "hasEmail", EMAIL_PATTERN),
    SH.max_length_rule(V.DCT + "title", 200, DATASET),
    SH.language_in_rule(V.DCT + "title", ("en", "de"), DATASET),
]

TITLE_OFFSET = 100
TITLE_LIMIT = 1000
BATCH_SIZE = 100


def dump_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The triple table of the N-Triples dump lines."""
    return NT.triples_from_lines(read_table(spark, tables_dir, "ntriples"))


def scan_ntriples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-Triples dump lines parsed into a distinct triple table; malformed lines set aside."""
    return dump_graph(spark, tables_dir)


def ntriples_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines that are neither blank, a comment nor a valid statement."""
    return NT.rejected_lines(read_table(spark, tables_dir, "ntriples")).select("file", "line_no", "line")


def validation_report_of(spark: SparkSession, triples: DataFrame, shape_rows: list[dict]) -> DataFrame:
    """Violations of a shape given as constraint rows."""
    return SH.validate(triples, SH.constraint_table(spark, shape_rows))


def ingest(triples: DataFrame, *, validate: bool = True, report_dir: str | None = None,
           id_prefix: str = "import-") -> DataFrame:
    """Cleaned catalogue rows from a DCAT graph, after the ingest shape when ``validate``.

    With validation on, a graph that does not conform writes its report and
    raises before any row is produced.
    """
    if validate:
        spark = triples.sparkSession
        report = validation_report_of(spark, triples, INGEST_SHAPE)
        SH.gate(report, report_dir or fresh_dir(spark, "ingest-report"))
    return PT.ingest_rows(PT.dataset_solutions(triples), id_prefix)


def ingest_dcat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalogue rows from the DCAT datasets of the dumps, validation off."""
    return ingest(dump_graph(spark, tables_dir), validate=False)


def ingest_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of the ingest shape in the dump graph."""
    report = validation_report_of(spark, dump_graph(spark, tables_dir), INGEST_SHAPE)
    return report.select("focus", "path", "component", "value", "severity").distinct()


def ingest_upsert_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue table after loading the dump's cleaned rows by id, written to a new folder."""
    target = read_table(spark, tables_dir, "catalog_rows").select(*PT.INGEST_COLUMNS)
    out = R.upsert_by_id(target, ingest_dcat_rows(spark, tables_dir))
    path = out_dir or fresh_dir(spark, "catalog_rows")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def mutation_batches(rows: DataFrame, batch_size: int = BATCH_SIZE, prefix: str = "batch") -> DataFrame:
    """Assign each row to exactly one batch of 1 to ``batch_size`` rows.

    Batches are cut inside each partition after a sort within it, so a
    retried task rebuilds the same batches and no row is ever moved to
    another task.  The batch id names the partition and the slice.
    """
    srt = rows.sortWithinPartitions(*rows.columns)
    mid = F.monotonically_increasing_id()
    part = F.shiftright(mid, 33)
    idx = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    out = srt.withColumn("_mid", mid)
    batch = F.concat_ws("-", F.lit(prefix), part.cast("string"), F.floor(idx / batch_size).cast("string"))
    return out.withColumn("batch", batch.alias("batch")).drop("_mid")


def mutation_payloads(batches: DataFrame, table: str = "Resource", mode: str = "upsert") -> DataFrame:
    """One mutation payload (JSON text) per batch: table, mode and the batch's rows."""
    cols = [c for c in batches.columns if c != "batch"]
    return batches.groupBy("batch").agg(
        F.to_json(F.struct(F.lit(table).alias("table"), F.lit(mode).alias("mode"),
                           F.collect_list(F.struct(*cols)).alias("rows"))).alias("payload")
    )


def mutation_batches_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert batches of the dump's cleaned rows, prepared and not sent."""
    rows = ingest_dcat_rows(spark, tables_dir)
    return mutation_batches(rows).select("batch", *PT.INGEST_COLUMNS)


def export_ingest_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records published as DCAT and ingested again; shows which fields survive."""
    return ingest(dcat_graph(read_table(spark, tables_dir, "resources")), validate=False)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the constraint rows in the dump graph, with their severity; the conforms flag is written beside them."""
    report = SH.validate(dump_graph(spark, tables_dir), read_table(spark, tables_dir, "property_shapes"))
    rows = report.select("constraint_id", "focus", "value", "severity").distinct()
    return SH.published_report(rows, fresh_dir(spark, "validation-report"))


def validation_report_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation report of the dump graph as a SHACL report graph, with its conforms flag."""
    failed = SH.failures(dump_graph(spark, tables_dir), read_table(spark, tables_dir, "property_shapes"))
    # The flag and the results both read the failures.
    return SH.report_graph(saved(failed, "failed-checks"))


def check_value_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail patterns, title lengths and title languages that fail in the dump graph."""
    return SH.check_values(dump_graph(spark, tables_dir), VALUE_RULES)


def rdfs_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples entailed by the dump's own RDFS axioms that it does not state."""
    return rdfs_closure(dump_graph(spark, tables_dir))


def ordered_titles_slice(spark: SparkSession, tables_dir: str, offset: int = TITLE_OFFSET,
                         limit: int = TITLE_LIMIT) -> DataFrame:
    """A page of the distinct (dataset, title) pairs in title order."""
    g = PT.narrowed(dump_graph(spark, tables_dir), [V.RDF_TYPE, V.DCT + "title"])
    pairs = PT.with_predicate(g, V.DCT + "title").where(F.col("o_kind") == "literal").join(
        PT.instances(g, DATASET), "s", "left_semi"
    ).select("s", F.col("o").alias("title")).distinct()
    return R.ranked_page(pairs, ["title", "s"], offset, limit).select("rank", "s", "title")


def title_or_description_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and descriptions of datasets as one table with a column per variable."""
    g = dump_graph(spark, tables_dir)
    return PT.variable_union(g, DATASET, {"title": V.DCT + "title", "description": V.DCT + "description"})


def title_term_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title literal with its language, datatype, length and upper-case form."""
    return PT.literal_facts(dump_graph(spark, tables_dir), V.DCT + "title")


def datasets_without_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets of the dump that have a title but no description."""
    return PT.datasets_without(dump_graph(spark, tables_dir))


def canonicalize_dump_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump graph in canonical form, one numbered line per triple; its text files and hash are written beside it."""
    return write_canonical(canonical_lines(dump_graph(spark, tables_dir)), fresh_dir(spark, "canonical-graph"))
