"""RDF terms and triples as Spark Column expressions.

A term is four strings: ``value``, ``kind`` (``iri``, ``bnode`` or
``literal``), ``datatype`` and ``lang``; the last two are ``''`` when they do
not apply, so term identity is plain equality.  Blank-node values start with
``_:``.  A triple table has the columns of :data:`TRIPLE_COLUMNS` and is a set.

Everything here builds JVM-side expressions: no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom import vocab

TRIPLE_COLUMNS = ["s", "p", "o", "o_kind", "o_datatype", "o_lang"]
TRIPLE_STRUCT = T.StructType([T.StructField(c, T.StringType(), True) for c in TRIPLE_COLUMNS])
TRIPLE_SCHEMA = TRIPLE_STRUCT
# Rows that one task compares to remove repeats.
ROWS_PER_PART = 300_000
TERM_STRUCT = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("value", "kind", "datatype", "lang")]
)

# Python's str.strip() white space: Unicode White_Space plus the four
# information separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
_TRIM_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

# An IRI here is a scheme followed by text without white space, control
# characters or any of <>"{}|\^`.
VALID_IRI_PATTERN = r'(?U)^[A-Za-z][A-Za-z0-9+.\-]*:[^\s\p{Cntrl}<>"{}|\\^`]*\z'


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.lit(x)
    return F.lit(x)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, as Python's ``str.strip``."""
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def strip_or_raw(c: Column) -> Column:
    """Stripped text, or the raw text when stripping leaves nothing."""
    t = strip_ws(c)
    return F.when(t == "", c).otherwise(t)


def enc(c: Column) -> Column:
    """RFC 3986 percent-encoding of UTF-8 bytes; only ``A-Za-z0-9-._~`` stay.

    ``url_encode`` is form encoding, so three differences are fixed up: a
    space becomes ``%20`` instead of ``+``, ``*`` is encoded and ``~`` is not.
    A literal ``+`` is already ``%2B`` and is not touched.
    """
    e = F.url_encode(c)
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    return F.replace(e, F.lit("%7E"), F.lit("~"))


def is_valid_iri(c: Column) -> Column:
    """True when the text is an absolute IRI; NULL for NULL input."""
    return c.rlike(VALID_IRI_PATTERN)


def xsd_datetime_text(ts: Column, session_tz: str = "UTC") -> Column:
    """``2024-03-01T10:00:00.25Z``: UTC, trailing fraction zeros dropped.

    ``session_tz`` is the session time zone, which Spark uses to turn a
    TIMESTAMP into wall-clock time.
    """
    ntz = ts.cast("timestamp_ntz")
    if session_tz.upper() not in ("UTC", "Z", "+00:00", "ETC/UTC", "GMT"):
        ntz = F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ntz)
    frac = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac_txt = F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_format(ntz, "yyyy-MM-dd'T'HH:mm:ss"),
            F.when(frac > 0, F.concat(F.lit("."), frac_txt)).otherwise(F.lit("")),
            F.lit("Z"),
        ),
    )


@dataclass(frozen=True)
class Term:
    """One RDF term as four Column expressions."""

    value: Column
    kind: Column
    datatype: Column
    lang: Column

    def struct(self) -> Column:
        return F.when(
            self.value.isNotNull(),
            F.struct(
                self.value.alias("value"),
                self.kind.alias("kind"),
                self.datatype.alias("datatype"),
                self.lang.alias("lang"),
            ),
        )


def iri(value) -> Term:
    return Term(_c(value), F.lit("iri"), F.lit(""), F.lit(""))


def checked_iri(value) -> Term:
    """An IRI when the text is a valid IRI; otherwise no term at all."""
    v = _c(value)
    return iri(F.when(is_valid_iri(v), v))


def bnode(label) -> Term:
    """A blank node; ``label`` is the text after ``_:``."""
    lab = _c(label)
    return Term(F.when(lab.isNotNull(), F.concat(F.lit("_:"), lab)), F.lit("bnode"), F.lit(""), F.lit(""))


def literal(value, datatype: str = vocab.XSD_STRING, lang: str | Column = "") -> Term:
    v = _c(value)
    if isinstance(lang, str) and lang:
        return Term(v, F.lit("literal"), F.lit(vocab.RDF_LANGSTRING), F.lit(lang))
    if isinstance(lang, Column):
        return Term(
            v,
            F.lit("literal"),
            F.when(lang != "", F.lit(vocab.RDF_LANGSTRING)).otherwise(_c(datatype)),
            F.coalesce(lang, F.lit("")),
        )
    return Term(v, F.lit("literal"), _c(datatype), F.lit(""))


def typed_literal(col: Column, dtype: T.DataType, session_tz: str = "UTC") -> Term:
    """A literal whose text and datatype follow the Spark type of ``col``."""
    if isinstance(dtype, T.StringType):
        return literal(col)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return literal(col.cast("string"), vocab.XSD_INTEGER)
    if isinstance(dtype, T.BooleanType):
        return literal(F.when(col, F.lit("true")).when(~col, F.lit("false")), vocab.XSD_BOOLEAN)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        txt = F.when(F.isnan(col), F.lit("NaN")).when(col == float("inf"), F.lit("INF")).when(
            col == float("-inf"), F.lit("-INF")
        ).otherwise(col.cast("string"))
        return literal(txt, vocab.XSD_DOUBLE)
    if isinstance(dtype, T.DecimalType):
        return literal(col.cast("string"), vocab.XSD_DECIMAL)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(dtype, T.TimestampNTZType):
            return literal(xsd_datetime_text(col.cast("timestamp"), "UTC"), vocab.XSD_DATETIME)
        return literal(xsd_datetime_text(col, session_tz), vocab.XSD_DATETIME)
    if isinstance(dtype, T.DateType):
        return literal(F.date_format(col, "yyyy-MM-dd"), vocab.XSD_DATE)
    if isinstance(dtype, T.BinaryType):
        return literal(F.upper(F.hex(col)), vocab.XSD + "hexBinary")
    return literal(F.to_json(col) if isinstance(dtype, (T.StructType, T.MapType, T.ArrayType)) else col.cast("string"))


def triple(s, p, o: Term) -> Column:
    """A triple struct, or NULL when the subject or the object is unbound."""
    sc, pc = _c(s), _c(p)
    return F.when(
        sc.isNotNull() & pc.isNotNull() & o.value.isNotNull(),
        F.struct(
            sc.alias("s"),
            pc.alias("p"),
            o.value.alias("o"),
            o.kind.alias("o_kind"),
            o.datatype.alias("o_datatype"),
            o.lang.alias("o_lang"),
        ),
    )


def no_triples() -> Column:
    """An empty array of triples."""
    return F.array().cast(T.ArrayType(TRIPLE_STRUCT))


def each_triple(arr: Column, make) -> Column:
    """``make(x)`` -> triple for each item of an array column; NULL arrays give none."""
    return F.coalesce(F.transform(arr, make), no_triples())


def emit(df: DataFrame, pieces: list[Column], distinct: bool = True, keep: tuple[Column, ...] = ()) -> DataFrame:
    """Generate the triples of every row from arrays of triple structs.

    Each piece is an array of (possibly NULL) triples; wrap a single triple
    with :func:`one`.  All become one array per row, expanded by a single
    generator, so the input is scanned once however many predicates there are.
    ``distinct`` makes the result a set (one shuffle on all six columns, which
    also spreads a subject with very many triples over many tasks).  Columns in
    ``keep`` come first, on every triple of their row.
    """
    combined = F.concat(*pieces) if len(pieces) > 1 else pieces[0]
    out = df.select(*keep, F.inline(F.filter(combined, lambda t: t.isNotNull())))
    return out.dropDuplicates() if distinct else out


def one(t: Column) -> Column:
    """Wrap a single (possibly NULL) triple as a one-element array."""
    return F.array(t)


def empty_triples(spark) -> DataFrame:
    return spark.createDataFrame([], TRIPLE_STRUCT)


def parts_of(expected: int) -> int:
    """Into how many parts to deal ``expected`` triples, so that a task's share stays the same."""
    return max(1, -(-expected // ROWS_PER_PART))


def distinct_rows(rows: DataFrame, expected: int) -> DataFrame:
    """The distinct ``rows``, compared in parts whose share does not grow with the table.

    ``expected`` is about how many rows there are.  Parts that Spark sizes by
    their compressed bytes can hold very many triples, since these compress
    well, and one task keeps all triples of its part.
    """
    return rows.repartition(parts_of(expected), *rows.columns).dropDuplicates()


def union_triples(*dfs: DataFrame, distinct: bool = True, keep: tuple[str, ...] = (), expected: int = 0) -> DataFrame:
    """Set union of triple tables; ``keep`` names further columns that all of them have.

    With the number of triples ``expected``, repeats are removed by :func:`distinct_rows`.
    """
    out = dfs[0].select(*keep, *TRIPLE_COLUMNS)
    for d in dfs[1:]:
        out = out.unionByName(d.select(*keep, *TRIPLE_COLUMNS))
    if distinct and expected:
        return distinct_rows(out, expected)
    return out.dropDuplicates() if distinct else out

