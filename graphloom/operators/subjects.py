"""Choosing record identifiers and minting subject IRIs from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom import vocab
from graphloom.functions.terms import enc, strip_or_raw

DEFAULT_TEMPLATE = "{base}{path}/{id}"


def usable_id(c: Column) -> Column:
    """The id text when it can name a subject: not NULL and not empty."""
    s = c.cast("string")
    return F.when(s.isNotNull() & (s != ""), s)


def mint_iri(
    value: Column,
    *,
    template: str = DEFAULT_TEMPLATE,
    base: str = vocab.BASE_URI,
    path: str = "resource",
    trim: bool = True,
    lowercase: bool = False,
    encode: bool = True,
) -> Column:
    """Fill ``template`` with a normalised id: trim, lower-case, percent-encode.

    Each step is optional and they run in that order.  Trimming that would
    leave nothing keeps the raw text.  NULL in gives NULL out.
    """
    v = value.cast("string")
    if trim:
        v = strip_or_raw(v)
    if lowercase:
        v = F.lower(v)
    if encode:
        v = enc(v)
    pieces: list[Column] = []
    rest = template.replace("{base}", base).replace("{path}", path)
    before, _, after = rest.partition("{id}")
    if before:
        pieces.append(F.lit(before))
    pieces.append(v)
    if after:
        pieces.append(F.lit(after))
    return F.concat(*pieces) if len(pieces) > 1 else v


def record_subject(id_col: Column, *, base: str = vocab.BASE_URI, path: str = "resource") -> Column:
    """``<base><path>/`` + enc(trimmed id); NULL when the id is NULL or empty."""
    return mint_iri(usable_id(id_col), base=base, path=path)


def select_id(*candidates: Column) -> Column:
    """The first candidate that is neither NULL nor empty text."""
    return F.coalesce(*[usable_id(c) for c in candidates])


def mint_subjects(records: DataFrame, *, lowercase: bool = True) -> DataFrame:
    """One row per distinct usable id with the subject minted from it."""
    ids = records.select(usable_id(F.col("id")).alias("id")).where(F.col("id").isNotNull()).distinct()
    return ids.select("id", mint_iri(F.col("id"), lowercase=lowercase).alias("subject"))


def pid_subjects(records: DataFrame, pid_fields=("acronym",), fallback_fields=("id",)) -> DataFrame:
    """Per distinct (id, pid fields) row: the chosen identifier and its subject.

    The pid fields are tried first, then the fallback fields; rows where none
    is usable get a NULL ``chosen`` and ``subject`` and are the rejects.
    """
    cols = list(dict.fromkeys([*fallback_fields, *pid_fields]))
    rows = records.select(*[F.col(c).cast("string").alias(c) for c in cols]).distinct()
    chosen = select_id(*[F.col(c) for c in (*pid_fields, *fallback_fields)])
    return rows.select(
        *cols,
        chosen.alias("chosen"),
        mint_iri(chosen).alias("subject"),
    )


def pid_rejects(chosen: DataFrame) -> DataFrame:
    """Rows of :func:`pid_subjects` that have no identifier."""
    return chosen.where(F.col("chosen").isNull())
