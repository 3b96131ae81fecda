"""Values of RDF literals: numbers, times, truth values and text, compared by what they mean.

A typed value is a struct whose ``type`` says which of its fields holds the
value. Operations on values of the wrong type, or on terms that cannot be read
as their datatype, give NULL: an error that makes no condition true, and that
stops no other condition of an ``or``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphloom import vocab as V

NUMERIC_TYPES = [
    V.XSD + t
    for t in (
        "integer", "decimal", "double", "float", "long", "int", "short", "byte", "nonNegativeInteger",
        "positiveInteger", "negativeInteger", "nonPositiveInteger", "unsignedLong", "unsignedInt",
        "unsignedShort", "unsignedByte",
    )
]
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_SPECIAL = {"INF": "Infinity", "+INF": "Infinity", "-INF": "-Infinity", "NaN": "NaN"}
_DATETIME = r"^\s*-?\d{4,}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\s*$"


def number(text: Column, datatype: Column) -> Column:
    """The number that a numeric literal stands for."""
    plain = F.when(text.rlike(_NUMBER), F.trim(text).try_cast("double"))
    special = F.when(datatype.isin(V.XSD + "double", V.XSD + "float"), F.create_map(*[F.lit(x) for kv in _SPECIAL.items() for x in kv])[text].try_cast("double"))
    return F.when(datatype.isin(*NUMERIC_TYPES), F.coalesce(plain, special))


def instant(text: Column, datatype: Column) -> Column:
    """The instant of a date or a time with its zone; without one, the session's zone counts."""
    return F.when(datatype == V.XSD_DATETIME, F.when(text.rlike(_DATETIME), F.trim(text).try_cast("timestamp"))).when(
        datatype == V.XSD_DATE, F.when(text.rlike(r"^\s*\d{4}-\d\d-\d\d\s*$"), F.trim(text).try_cast("timestamp"))
    )


def truth(text: Column, datatype: Column) -> Column:
    return F.when(datatype == V.XSD_BOOLEAN, F.when(text.isin("true", "1"), True).when(text.isin("false", "0"), False))


def typed_value(text: Column, kind: Column, datatype: Column, lang: Column) -> Column:
    """The value of a term, as one struct that orders within a type; NULL if its text does not fit its datatype.

    Types are ``number``, ``time``, ``truth``, ``text`` (plain strings),
    ``tagged`` (text in a language), ``node`` (IRIs and blank nodes) and, for
    all other literals, their datatype.
    """
    n, t, b = number(text, datatype), instant(text, datatype), truth(text, datatype)
    name = (
        F.when(kind != "literal", F.lit("node"))
        .when(lang != "", F.lit("tagged"))
        .when(datatype.isin(*NUMERIC_TYPES), F.when(n.isNotNull(), F.lit("number")))
        .when(datatype.isin(V.XSD_DATETIME, V.XSD_DATE), F.when(t.isNotNull(), F.lit("time")))
        .when(datatype == V.XSD_BOOLEAN, F.when(b.isNotNull(), F.lit("truth")))
        .when(datatype == V.XSD_STRING, F.lit("text"))
        .otherwise(datatype)
    )
    words = F.when(name.isin("number", "time", "truth"), F.lit("")).otherwise(text)
    return F.when(
        name.isNotNull(),
        F.struct(name.alias("type"), n.alias("number"), t.alias("time"), b.alias("truth"), words.alias("text"), F.lower(lang).alias("lang")),
    )


def same_type(a: Column, b: Column) -> Column:
    return a["type"] == b["type"]


def less(a: Column, b: Column) -> Column:
    """Whether one typed value comes before another; NULL if they have no common order."""
    ordered = same_type(a, b) & a["type"].isin("number", "time", "truth", "text")
    return F.when(ordered, F.when(a["type"] == "number", a["number"] < b["number"]).otherwise(a < b))


def equal(a: Column, b: Column) -> Column:
    """Whether two typed values are the same; text, tags and nodes never equal a number or time."""
    return F.when(a.isNotNull() & b.isNotNull(), F.when(same_type(a, b) & (a["type"] == "number"), a["number"] == b["number"]).otherwise(a == b))


def one_of(value: Column, numbers: tuple[float, ...] = (), texts: tuple[str, ...] = ()) -> Column:
    """Whether a typed value is among plain texts or numbers."""
    return F.when(value["type"] == "number", value["number"].isin(*map(float, numbers))).when(
        value["type"] == "text", value["text"].isin(*texts)
    )


def matches(value: Column, pattern: str) -> Column:
    """Whether text, tagged or not, holds a match of a regular expression; NULL for other values."""
    return F.when(value["type"].isin("text", "tagged"), value["text"].rlike(pattern))


def quotient(a: Column, b: Column) -> Column:
    """One number divided by another; NULL for other values and for a divisor of zero."""
    return F.when(b["number"] != 0, F.try_divide(a["number"], b["number"]))
