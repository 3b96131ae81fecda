"""Jobs over uploaded RDF documents: read each syntax, load mixed folders, ingest datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import vocab as V
from graphloom.functions.terms import TRIPLE_COLUMNS, iri, triple
from graphloom.operators import patterns as PT
from graphloom.operators import shapes as SH
from graphloom.plans.graph import DATASET, INGEST_SHAPE
from graphloom.session import fresh_dir, read_table, saved
from graphloom.sinks import rdf as RS
from graphloom.sources import documents as D

# Suffixes that uploaded catalogues may have, and the folder and syntax of each written copy.
CATALOG_SUFFIXES = (".ttl", ".jsonld", ".rdf")
MERGED_FORMATS = {"nt": "ntriples", "ttl": "turtle", "jsonld": "jsonld", "rdfxml": "rdfxml"}


def _uploads(spark: SparkSession, tables_dir: str, *formats: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "rdf_docs")
    if formats:
        docs = docs.where(D.format_of(F.col("doc_path")).isin(*formats))
    return docs


def scan_turtle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples of the uploaded ``.ttl`` and ``.turtle`` documents; broken documents add nothing."""
    return D.document_triples(_uploads(spark, tables_dir, "turtle"))


def scan_jsonld(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples of the uploaded ``.jsonld`` and ``.json`` documents; broken documents add nothing."""
    return D.document_triples(_uploads(spark, tables_dir, "jsonld"))


def scan_rdfxml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples of the uploaded ``.rdf`` and ``.xml`` documents; broken documents add nothing."""
    return D.document_triples(_uploads(spark, tables_dir, "rdfxml"))


def scan_rdf_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples of every readable upload, the reader chosen by the file suffix."""
    return D.document_triples(_uploads(spark, tables_dir))


def rdf_document_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads that add nothing: an unknown suffix, or a document that does not parse."""
    return D.document_rejects(_uploads(spark, tables_dir))


def ingest_dcat_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalogue rows from the DCAT datasets of all readable uploads."""
    graph = D.document_triples(_uploads(spark, tables_dir))
    return PT.ingest_rows(PT.dataset_solutions(graph))


def _apart(graphs: DataFrame, linked: Column) -> DataFrame:
    """One graph in which equal nodes of different documents differ.

    Subjects, and the ``linked`` objects that are nodes, start with their
    document's path and a line break, which no IRI holds.
    """
    own = F.concat(F.col("doc"), F.lit("\n"))
    o = F.when(linked & (F.col("o_kind") != "literal"), F.concat(own, F.col("o"))).otherwise(F.col("o"))
    return graphs.select("doc", F.concat(own, F.col("s")).alias("s"), "p", o.alias("o"), *TRIPLE_COLUMNS[3:])


def _node(c: Column) -> Column:
    return F.substring_index(c, "\n", -1)


def _document(c: Column) -> Column:
    return c.substr(F.lit(1), F.length(c) - F.length(_node(c)) - 1)


def document_violations(graphs: DataFrame, shape: list[dict]) -> DataFrame:
    """What breaks a dataset shape in each document, every document being a graph of its own.

    ``graphs`` is the result of :func:`graphloom.sources.documents.document_graphs`.
    All documents are checked in one validation.
    """
    apart = _apart(graphs, F.lit(True))
    # Each document's own dataset class is a subclass of the shape's target.
    own_class = F.concat(F.col("doc"), F.lit("\n" + DATASET))
    bridge = graphs.select("doc").distinct().select(triple(own_class, PT.SUBCLASS, iri(DATASET)).alias("t")).select("t.*")
    failed = SH.failures(
        apart.select(*TRIPLE_COLUMNS).unionByName(bridge), SH.constraint_table(graphs.sparkSession, shape)
    )
    value = F.when(F.col("value_kind") == "literal", F.col("value")).otherwise(_node(F.col("value")))
    return failed.select(
        _document(F.col("focus")).alias("doc_path"), _node(F.col("focus")).alias("focus"), "path", "component",
        value.alias("value"), "severity",
    ).distinct()


def ingest_validated(docs: DataFrame, out_dir: str) -> DataFrame:
    """Cleaned catalogue rows of the documents that conform to the ingest shape.

    One violation keeps a whole document out.  Violations are written to
    ``<out>/violations`` and unreadable documents to ``<out>/rejects``.
    """
    spark = docs.sparkSession
    graphs = saved(D.document_graphs(docs).distinct(), "document-graphs")
    document_violations(graphs, INGEST_SHAPE).write.parquet(f"{out_dir}/violations")
    D.document_rejects(docs).write.parquet(f"{out_dir}/rejects")
    broken = spark.read.parquet(f"{out_dir}/violations").select(F.col("doc_path").alias("doc")).distinct()
    sound = _apart(graphs.join(broken, "doc", "left_anti"), F.col("p") == V.DCAT + "contactPoint")
    solutions = PT.dataset_solutions(sound).withColumn("doc_path", _document(F.col("d"))).withColumn("d", _node(F.col("d")))
    return PT.ingest_rows(solutions, keep=("doc_path",))


def ingest_validated_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned catalogue rows of the uploads that conform, each with its document's path."""
    return ingest_validated(_uploads(spark, tables_dir), out_dir or fresh_dir(spark, "validated-uploads"))


def merge_uploads(docs: DataFrame, out_dir: str, suffixes: tuple[str, ...] = CATALOG_SUFFIXES) -> dict[str, str]:
    """Write the triples of all readable documents as one graph in four syntaxes.

    Each syntax gets a folder of complete documents, whose path is returned
    under the format's name.  Documents with another suffix, and those that do
    not parse, add nothing and are listed in ``<out>/rejects``.
    """
    accepted = F.coalesce(F.regexp_extract("doc_path", r"(\.[^./]*)$", 1).isin(*suffixes), F.lit(False))
    others = docs.where(~accepted).select(
        "doc_path", F.lit("unknown format").alias("reason"), F.lit(None).cast("string").alias("detail")
    )
    known = docs.where(accepted)
    parsed = saved(D.parsed_documents(known), "parsed-uploads")
    D.document_rejects(known, parsed=parsed).unionByName(others).write.parquet(f"{out_dir}/rejects")
    # Placing the triples reads the graph several times, and every syntax reads the placed triples.
    graph = saved(D.document_triples(known, parsed=parsed), "merged-uploads")
    graph = saved(RS.in_documents(graph), "placed-uploads")
    folders = {name: f"{out_dir}/{name}" for name in MERGED_FORMATS}
    for name, folder in folders.items():
        RS.write_rdf(graph, folder, MERGED_FORMATS[name])
    return folders


def merge_catalog_uploads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged graph of the uploaded catalogues, read back from each format it was written in."""
    docs = read_table(spark, tables_dir, "catalog_docs")
    folders = merge_uploads(docs, out_dir or fresh_dir(spark, "merged-catalogues"))
    copies = [
        D.read_rdf(spark, folder, MERGED_FORMATS[name]).select(F.lit(name).alias("format"), *TRIPLE_COLUMNS)
        for name, folder in folders.items()
    ]
    # The triples of each copy are distinct already.
    return reduce(DataFrame.unionByName, copies)
