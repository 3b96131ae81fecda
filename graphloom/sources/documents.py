"""Tables of RDF documents -> one triple table, with unreadable documents set aside.

A document table has a path column and a content column (a ``binaryFile``
or ``wholetext`` scan of a folder gives one, as does an uploads table).
The format comes from the path's suffix, case-sensitive:

    .ttl .turtle -> Turtle     .jsonld .json -> JSON-LD
    .rdf .xml    -> RDF/XML    .nt           -> N-Triples

Turtle, JSON-LD and RDF/XML documents cannot be split, so each is parsed
whole inside a ``mapInPandas`` task; Spark spreads the documents over the
cluster and the parsers run on the executors in Arrow batches.  N-Triples
documents never leave the JVM: a document is rejected by an ``exists`` over
its own lines (no join), and the good ones are exploded into lines and
parsed by the regular-expression reader of :mod:`graphloom.sources.ntriples`.
Bulk data should therefore travel as N-Triples.  Large documents should be
read with ``spark.sql.execution.arrow.maxBytesPerBatch`` set (see
:data:`graphloom.session.RECOMMENDED_CONF`), which bounds the documents one
Arrow batch carries to a parser.

Blank-node labels are scoped to their document by hashing (document,
label), so equal labels in two documents are different nodes and a re-read
gives the same labels.  A document that fails to parse adds no triples and
gets one reject row instead: ``parse error`` with the parser's message, or
``unknown format`` for a suffix with no reader.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.functions.terms import TRIPLE_COLUMNS, distinct_rows
from graphloom.sources import ntriples as NT
from graphloom.sources.jsonld import parse_jsonld
from graphloom.sources.rdfxml import parse_rdfxml
from graphloom.sources.turtle import RdfSyntaxError, parse_turtle

# File suffixes and the syntax each names.
SUFFIX_FORMATS = {
    ".ttl": "turtle",
    ".turtle": "turtle",
    ".jsonld": "jsonld",
    ".json": "jsonld",
    ".rdf": "rdfxml",
    ".xml": "rdfxml",
    ".nt": "ntriples",
}
PARSERS = {"turtle": parse_turtle, "jsonld": parse_jsonld, "rdfxml": parse_rdfxml}

_PARSED = T.StructType(
    [T.StructField("doc", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in TRIPLE_COLUMNS]
    + [T.StructField("error", T.StringType())]
)
# Output rows are flushed in chunks of this many triples to bound task memory.
_FLUSH_ROWS = 50_000
# About the bytes of a written triple, to tell from the size of files how many they hold.
TRIPLE_BYTES = 100


def format_of(path: Column) -> Column:
    """The syntax named by the path's suffix, or NULL when none is known."""
    suffix = F.regexp_extract(path, r"(\.[^./]*)$", 1)
    m = F.create_map(*[F.lit(x) for kv in SUFFIX_FORMATS.items() for x in kv])
    return F.when(suffix != "", m[suffix])


def _parse_documents(batches):
    cols = ["doc", *TRIPLE_COLUMNS, "error"]
    for pdf in batches:
        rows: list[tuple] = []
        for doc, fmt, text, base in zip(pdf["doc"], pdf["fmt"], pdf["content"], pdf["base"]):
            try:
                triples = PARSERS[fmt](text, base)
            except (RdfSyntaxError, ValueError, RecursionError, KeyError, IndexError, TypeError) as exc:
                rows.append((doc, None, None, None, None, None, None, f"{type(exc).__name__}: {exc}"))
                continue
            for t in triples:
                rows.append((doc, *t, None))
                if len(rows) >= _FLUSH_ROWS:
                    yield pd.DataFrame(rows, columns=cols)
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=cols)


def _scope(doc: Column, value: Column) -> Column:
    """Blank-node values become document-unique; other values stay."""
    label = value.substr(F.lit(3), F.length(value))
    return F.when(value.startswith("_:"), NT.scoped_bnode(doc, label)).otherwise(value)


def _parsed_documents(docs: DataFrame) -> DataFrame:
    """Triples and error rows of the Turtle, JSON-LD and RDF/XML documents."""
    return docs.where(F.col("fmt").isin(*PARSERS)).select("doc", "fmt", "content", "base").mapInPandas(
        _parse_documents, _PARSED
    )


def _ntriples_documents(docs: DataFrame) -> DataFrame:
    """N-Triples documents with a flag for any line that is not a statement."""
    lines = F.split(F.col("content"), r"\r\n|\n|\r")
    bad = F.exists(lines, lambda x: ~x.rlike(NT.STATEMENT) & ~x.rlike(NT.SKIPPED))
    return docs.where(F.col("fmt") == "ntriples").select("doc", lines.alias("lines"), bad.alias("bad"))


def _prepare(docs: DataFrame, path_col: str, content_col: str, fmt: str | None, base: str | None) -> DataFrame:
    fmt_col = F.lit(fmt) if fmt else format_of(F.col(path_col))
    content = F.col(content_col)
    if isinstance(docs.schema[content_col].dataType, T.BinaryType):
        content = F.decode(content, "UTF-8")
    return docs.select(
        F.col(path_col).alias("doc"),
        fmt_col.alias("fmt"),
        content.alias("content"),
        F.lit(base).cast("string").alias("base"),
    )


def parsed_documents(docs: DataFrame, path_col: str = "doc_path", content_col: str = "content",
                     fmt: str | None = None, base: str | None = None) -> DataFrame:
    """What the parsers find in Turtle, JSON-LD and RDF/XML documents: triples, or an ``error``.

    A job that needs both the triples and the rejects of its documents saves
    this, and gives it to :func:`document_triples` and :func:`document_rejects`
    as ``parsed``, so no document is parsed twice.
    """
    return _parsed_documents(_prepare(docs, path_col, content_col, fmt, base))


def document_triples(docs: DataFrame, path_col: str = "doc_path", content_col: str = "content",
                     fmt: str | None = None, base: str | None = None, parsed: DataFrame | None = None) -> DataFrame:
    """The distinct triples of all readable documents (see :func:`document_graphs`)."""
    return document_graphs(docs, path_col, content_col, fmt, base, parsed).select(*TRIPLE_COLUMNS).dropDuplicates()


def document_graphs(docs: DataFrame, path_col: str = "doc_path", content_col: str = "content",
                    fmt: str | None = None, base: str | None = None, parsed: DataFrame | None = None) -> DataFrame:
    """The triples of every readable document with the document's path, ``doc``; repeats are kept.

    ``fmt`` forces one syntax for every document; by default the suffix
    decides and documents with an unknown suffix are skipped (see
    :func:`document_rejects`).  ``base`` resolves relative IRIs in documents
    that declare no base of their own.  ``parsed`` is the saved result of
    :func:`parsed_documents`, when there is one.
    """
    prepared = _prepare(docs, path_col, content_col, fmt, base)
    parsed = (_parsed_documents(prepared) if parsed is None else parsed).where(F.col("error").isNull())
    parsed = parsed.select(
        "doc",
        _scope(F.col("doc"), F.col("s")).alias("s"),
        "p",
        _scope(F.col("doc"), F.col("o")).alias("o"),
        "o_kind",
        "o_datatype",
        "o_lang",
    )
    nt_docs = _ntriples_documents(prepared).where(~F.col("bad"))
    nt_lines = nt_docs.select("doc", F.explode("lines").alias("line"))
    nt = NT.parse_lines(nt_lines, "doc", "line").where(F.col("kind") == "triple").select("doc", *TRIPLE_COLUMNS)
    return parsed.unionByName(nt)


def document_rejects(docs: DataFrame, path_col: str = "doc_path", content_col: str = "content",
                     fmt: str | None = None, base: str | None = None, parsed: DataFrame | None = None) -> DataFrame:
    """One row per unreadable document: ``doc_path``, ``reason`` and ``detail``."""
    prepared = _prepare(docs, path_col, content_col, fmt, base)
    unknown = prepared.where(F.col("fmt").isNull()).select(
        F.col("doc").alias("doc_path"), F.lit("unknown format").alias("reason"), F.lit(None).cast("string").alias("detail")
    )
    parsed = _parsed_documents(prepared) if parsed is None else parsed
    failed = parsed.where(F.col("error").isNotNull()).select(
        F.col("doc").alias("doc_path"), F.lit("parse error").alias("reason"), F.col("error").alias("detail")
    )
    nt_failed = _ntriples_documents(prepared).where(F.col("bad")).select(
        F.col("doc").alias("doc_path"), F.lit("parse error").alias("reason"),
        F.lit("a line is not an N-Triples statement").alias("detail"),
    )
    return unknown.unionByName(failed).unionByName(nt_failed)


def read_documents(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """A folder of RDF files as a document table ``(doc_path, content)``, one row per file."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
        .select(F.col("path").alias("doc_path"), F.decode(F.col("content"), "UTF-8").alias("content"))
    )


def read_rdf(spark: SparkSession, path: str, syntax: str, base: str | None = None,
             expected: int | None = None) -> DataFrame:
    """The distinct triples of files written in one syntax under ``path`` (any depth).

    A caller that knows about how many triples there are gives them as
    ``expected``; else the files are looked through for it first.
    """
    if syntax == "ntriples":
        # The part files of one written folder are one graph: blank nodes are scoped to the folder.
        lines = spark.read.text(path).select(F.lit(path).alias("file"), F.col("value").alias("line"))
        return distinct_rows(NT.stated_triples(lines), lines.count() if expected is None else expected)
    if syntax not in PARSERS:
        raise ValueError(f"unknown RDF syntax {syntax!r}")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)
    docs = files.select(F.col("path").alias("doc_path"), F.decode(F.col("content"), "UTF-8").alias("content"))
    triples = document_graphs(docs, fmt=syntax, base=base).select(*TRIPLE_COLUMNS)
    if expected is None:
        expected = files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0] // TRIPLE_BYTES
    return distinct_rows(triples, expected)
