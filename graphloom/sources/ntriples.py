"""N-Triples lines -> triple table, with malformed lines set aside.

Lines are parsed by one regular expression in the JVM, so a dump of any
size is read as a splittable text scan with no Python at all.  Escapes are
decoded by Spark's JSON string reader (N-Triples string escapes are a subset
of JSON's once ``\\'`` is allowed); the ``\\UXXXXXXXX`` escapes, which JSON
lacks, are first rewritten as ``\\uXXXX`` escapes or surrogate pairs by
column arithmetic.  Blank nodes are scoped to their file or document: the
label becomes a hash of (document, label), so equal labels in two documents
are different nodes and a re-read gives the same labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom import vocab as V
from graphloom.functions.terms import TRIPLE_COLUMNS

# W3C N-Triples terminals.  IRIs must be absolute there, so an empty one is no IRI.
_UCHAR = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
IRIREF = rf'<((?:[^\x00-\x20<>"{{}}|^`\\]++|{_UCHAR})++)>'
_PN_CHARS_BASE = r"A-Za-zÀ-ÖØ-öø-˿Ͱ-ͽͿ-῿‌-‍⁰-↏Ⰰ-⿯、-퟿豈-﷏ﷰ-�"
_PN_CHARS_U = _PN_CHARS_BASE + "_"
_PN_CHARS = _PN_CHARS_U + r"\-0-9·̀-ͯ‿-⁀"
BLANK = rf"_:([{_PN_CHARS_U}0-9](?:[{_PN_CHARS}.]*[{_PN_CHARS}])?)"
STRING = rf'"((?:[^"\\\n\r]++|\\[tbnrf"\'\\]|{_UCHAR})*+)"'
LANGTAG = r"@([a-zA-Z]+(?:-[a-zA-Z0-9]+)*)"
_WS = r"[ \t]"

STATEMENT = (
    rf"^{_WS}*(?:{IRIREF}|{BLANK}){_WS}*{IRIREF}{_WS}*"
    rf"(?:{IRIREF}|{BLANK}|{STRING}(?:{LANGTAG}|\^\^{IRIREF})?){_WS}*\.{_WS}*(?:#.*)?$"
)
# Capture groups of STATEMENT, 1-based.
_S_IRI, _S_BNODE, _P, _O_IRI, _O_BNODE, _O_STR, _O_LANG, _O_DT = range(1, 9)
SKIPPED = r"^[ \t\r\n\f\x0b]*(#.*)?$"

# Tokens of escaped text: an escaped backslash, a long escape, a run without
# backslashes, or a lone backslash.  Together they cover the text exactly.
_TOKENS = r"\\\\|\\U[0-9A-Fa-f]{8}|[^\\]+|\\"


def _hex(x: Column) -> Column:
    return F.upper(F.conv(x.cast("string"), 10, 16))


def _long_escape_token(t: Column) -> Column:
    """``\\UXXXXXXXX`` as the equivalent ``\\uXXXX`` (or surrogate pair); other tokens unchanged."""
    cp = F.conv(F.substring(t, 3, 8), 16, 10).cast("long")
    bmp = F.concat(F.lit("\\u"), F.lpad(_hex(cp), 4, "0"))
    v = cp - F.lit(0x10000)
    pair = F.concat(
        F.lit("\\u"), _hex(F.lit(0xD800) + F.shiftright(v, 10)),
        F.lit("\\u"), _hex(F.lit(0xDC00) + v.bitwiseAND(F.lit(0x3FF))),
    )
    return F.when(t.rlike(r"^\\U[0-9A-Fa-f]{8}$"), F.when(cp < 0x10000, bmp).otherwise(pair)).otherwise(t)


def _long_escapes(c: Column) -> Column:
    """Rewrite ``\\UXXXXXXXX`` escapes as ``\\uXXXX`` ones, which the JSON reader decodes."""
    return F.array_join(F.transform(F.regexp_extract_all(c, F.lit(_TOKENS), 0), _long_escape_token), "")


def unescape(c: Column) -> Column:
    """Decode N-Triples/Turtle string escapes of already validated text."""
    pre = F.when(c.contains("\\U"), _long_escapes(c)).otherwise(c)
    decoded = F.from_json(
        F.concat(F.lit('["'), pre, F.lit('"]')),
        T.ArrayType(T.StringType()),
        {"allowBackslashEscapingAnyCharacter": "true", "allowUnquotedControlChars": "true"},
    )[0]
    return F.when(c.contains("\\"), decoded).otherwise(c)


def scoped_bnode(doc: Column, label: Column) -> Column:
    """``_:b`` + hash of (document, label); NULL when there is no label."""
    return F.when(
        label.isNotNull() & (label != ""),
        F.concat(F.lit("_:b"), F.substring(F.sha2(F.concat_ws("\u0001", doc, label), 256), 1, 32)),
    )


def spread(lines: DataFrame) -> DataFrame:
    """Lines over at least as many partitions as the cluster has cores.

    Parsing is CPU work per line; a dump stored as a few large row groups
    would otherwise be parsed by a few tasks.  Input that is already split
    finely (any large dump) is left as it is, so no shuffle is added there.
    """
    spark = lines.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def parse_lines(lines: DataFrame, doc_col: str = "file", line_col: str = "line") -> DataFrame:
    """Add the parse of each line: ``kind`` is ``triple``, ``skip`` or ``reject``.

    A valid statement is matched once more to rewrite it as its capture
    groups separated by line feeds (no group can hold one), so each line
    costs two regular-expression evaluations however many terms it has.
    """
    line = F.col(line_col)
    ok = line.rlike(STATEMENT)
    skip = line.rlike(SKIPPED)
    groups = F.split(F.regexp_replace(line, STATEMENT, "\n".join(f"${i}" for i in range(1, 9))), "\n")
    parsed = lines.withColumn("kind", F.when(ok, F.lit("triple")).when(skip, F.lit("skip")).otherwise(F.lit("reject")))
    parsed = parsed.withColumn("_g", F.when(F.col("kind") == "triple", groups))

    def g(i: int) -> Column:
        return F.col("_g")[i - 1]

    doc = F.col(doc_col)
    s = F.when(g(_S_IRI) != "", unescape(g(_S_IRI))).otherwise(scoped_bnode(doc, g(_S_BNODE)))
    o_iri = g(_O_IRI)
    o = (
        F.when(o_iri != "", unescape(o_iri))
        .when(g(_O_BNODE) != "", scoped_bnode(doc, g(_O_BNODE)))
        .otherwise(unescape(g(_O_STR)))
    )
    o_kind = F.when(o_iri != "", F.lit("iri")).when(g(_O_BNODE) != "", F.lit("bnode")).otherwise(F.lit("literal"))
    lang = g(_O_LANG)
    dt = g(_O_DT)
    o_datatype = (
        F.when(o_kind != "literal", F.lit(""))
        .when(lang != "", F.lit(V.RDF_LANGSTRING))
        .when(dt != "", unescape(dt))
        .otherwise(F.lit(V.XSD_STRING))
    )
    o_lang = F.when(o_kind == "literal", lang).otherwise(F.lit(""))
    is_triple = F.col("kind") == "triple"
    return parsed.select(
        *[c for c in lines.columns],
        "kind",
        F.when(is_triple, s).alias("s"),
        F.when(is_triple, unescape(g(_P))).alias("p"),
        F.when(is_triple, o).alias("o"),
        F.when(is_triple, o_kind).alias("o_kind"),
        F.when(is_triple, o_datatype).alias("o_datatype"),
        F.when(is_triple, o_lang).alias("o_lang"),
    )


def stated_triples(lines: DataFrame, doc_col: str = "file", line_col: str = "line") -> DataFrame:
    """The triples stated by N-Triples lines; repeats are kept."""
    parsed = parse_lines(spread(lines.select(doc_col, line_col)), doc_col, line_col)
    return parsed.where(F.col("kind") == "triple").select(*TRIPLE_COLUMNS)


def triples_from_lines(lines: DataFrame, doc_col: str = "file", line_col: str = "line") -> DataFrame:
    """The set of triples stated by N-Triples lines."""
    return stated_triples(lines, doc_col, line_col).dropDuplicates()


def rejected_lines(lines: DataFrame, doc_col: str = "file", line_col: str = "line") -> DataFrame:
    """Lines that are neither blank, a comment nor a valid statement."""
    line = F.col(line_col)
    return lines.where(~line.rlike(STATEMENT) & ~line.rlike(SKIPPED))


def read_ntriples_files(spark: SparkSession, paths) -> DataFrame:
    """Lines of N-Triples files as (file, line); the text scan splits large files."""
    return spark.read.text(paths).select(F.input_file_name().alias("file"), F.col("value").alias("line"))


def scan_ntriples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The triple table of the ``ntriples`` dump lines."""
    from graphloom.session import read_table

    return triples_from_lines(read_table(spark, tables_dir, "ntriples"))


def ntriples_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines that are not valid N-Triples statements."""
    from graphloom.session import read_table

    return rejected_lines(read_table(spark, tables_dir, "ntriples")).select("file", "line_no", "line")
