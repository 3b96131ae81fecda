"""Template mapping: flat rows to triples by subject template and column references.

A mapping names a subject template such as ``https://catalogue.org/resource/{id}``,
an optional class and, per predicate, a column reference or an object
template.  Referenced values are percent-encoded inside IRIs and kept
exactly as literals; a NULL reference gives no triple.  A mapping that links
to another one (a parent map) becomes a join of the two row sets on the
join condition, then the same projection.  This covers what row-to-graph
mapping languages do for tables, without reading mapping text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom import vocab as V
from graphloom.functions.terms import Term, emit, enc, iri, literal, triple

_REF = re.compile(r"\{([^{}]+)\}")


def fill_template(template: str, row=F.col, encode: bool = True) -> Column:
    """The template with each ``{column}`` replaced by the column's (encoded) text.

    ``concat`` propagates NULL, so a NULL reference leaves no IRI.
    """
    parts: list[Column] = []
    pos = 0
    for m in _REF.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        v = row(m.group(1)).cast("string")
        parts.append(enc(v) if encode else v)
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


@dataclass(frozen=True)
class ObjectMap:
    """One predicate-object pair of a triples map.

    Exactly one of ``column`` (a literal, or an IRI with ``as_iri``),
    ``template`` (an IRI) or ``constant`` (an IRI) is given.
    """

    predicate: str
    column: str | None = None
    template: str | None = None
    constant: str | None = None
    datatype: str = V.XSD_STRING
    lang: str = ""
    as_iri: bool = False

    def term(self, row=F.col) -> Term:
        if self.template is not None:
            return iri(fill_template(self.template, row))
        if self.constant is not None:
            return iri(F.lit(self.constant))
        v = row(self.column).cast("string")
        if self.as_iri:
            return iri(v)
        return literal(v, self.datatype, self.lang)


@dataclass(frozen=True)
class TriplesMap:
    """Subject template, optional classes and predicate-object maps of one row source."""

    subject: str
    classes: tuple[str, ...] = ()
    objects: tuple[ObjectMap, ...] = field(default_factory=tuple)


def map_rows(rows: DataFrame, tmap: TriplesMap, row=F.col) -> list[Column]:
    """Triple expressions of one row under a triples map."""
    s = fill_template(tmap.subject, row)
    out = [triple(s, V.RDF_TYPE, iri(F.lit(c))) for c in tmap.classes]
    out += [triple(s, om.predicate, om.term(row)) for om in tmap.objects]
    return out


def template_triples(rows: DataFrame, tmap: TriplesMap) -> DataFrame:
    """The set of triples a triples map gives over a row source (one scan, one generator)."""
    return emit(rows, [F.array(*map_rows(rows, tmap))])


def template_join(child: DataFrame, parent: DataFrame, *, child_key: str, parent_key: str,
                  child_map: TriplesMap, parent_map: TriplesMap, predicate: str) -> DataFrame:
    """Link each child row's subject to the subject of every parent row it joins (an equi-join).

    Parent-map triples are emitted for the joined parents only.  The join is
    an ordinary equi-join, so Spark picks broadcast or sort-merge by the
    measured size of the parent side.
    """
    c = child.select(*[F.col(x).alias("c_" + x) for x in child.columns])
    p = parent.select(*[F.col(x).alias("p_" + x) for x in parent.columns])
    j = c.join(p, c["c_" + child_key] == p["p_" + parent_key])

    def crow(name):
        return F.col("c_" + name)

    def prow(name):
        return F.col("p_" + name)

    cs = fill_template(child_map.subject, crow)
    ps = fill_template(parent_map.subject, prow)
    pieces = [triple(cs, predicate, iri(ps)), *map_rows(j, parent_map, prow)]
    return emit(j, [F.array(*pieces)])
