"""DuckDB expression text shared by the reference SQL of the queries.

Each query that can state its result in SQL keeps that SQL beside its code;
these helpers spell the common rules once (trimming, encoding, IRI checks,
subject minting) so the reference SQL stays readable.
"""

# Python str.strip() white space as an RE2 class.
WS_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\p{Z}]"

# An absolute IRI without white space, control characters or <>"{}|\^`.
IRI_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*:[^\t\n\x0b\x0c\r\x1c-\x1f \x85\p{Z}\x00-\x1f\x7f-\x9f<>" + '"' + r"{}|\\^`]*$"

XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def strip_or_raw(expr: str) -> str:
    return f"(CASE WHEN {strip(expr)} = '' THEN {expr} ELSE {strip(expr)} END)"


def valid_iri(expr: str) -> str:
    return f"regexp_full_match({expr}, '{IRI_RE}')"


def subject(expr: str, path: str = "resource") -> str:
    """Subject IRI from an id; NULL for a NULL or empty id."""
    return (
        f"(CASE WHEN {expr} IS NULL OR {expr} = '' THEN NULL ELSE "
        f"'https://catalogue.org/{path}/' || url_encode({strip_or_raw(expr)}) END)"
    )


def lit_row(s: str, p: str, o: str, datatype: str = XSD_STRING, lang: str = "''") -> str:
    """Select-list of one literal triple."""
    return f"{s} AS s, '{p}' AS p, {o} AS o, 'literal' AS o_kind, '{datatype}' AS o_datatype, {lang} AS o_lang"


def iri_row(s: str, p: str, o: str) -> str:
    """Select-list of one IRI triple."""
    return f"{s} AS s, '{p}' AS p, {o} AS o, 'iri' AS o_kind, '' AS o_datatype, '' AS o_lang"


def xsd_datetime(expr: str) -> str:
    """xsd:dateTime text in UTC with trailing fraction zeros dropped."""
    frac = f"(epoch_us({expr}) % 1000000)"
    return (
        f"(strftime(timezone('UTC', {expr}), '%Y-%m-%dT%H:%M:%S') || "
        f"CASE WHEN {frac} > 0 THEN '.' || rtrim(lpad(CAST({frac} AS VARCHAR), 6, '0'), '0') ELSE '' END || 'Z')"
    )
