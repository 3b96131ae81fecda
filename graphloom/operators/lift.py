"""Lifting nested records into the canonical record graph.

One subject per record, typed ``<entity_ns><entity_name>``, one
``<field_ns><key>`` predicate per field.  Nested values are reached by paths
(``a.b[].c``), merged into derived fields, promoted to linked nodes or
concepts, or dropped.  Every builder works from the DataFrame schema, so the
whole lift of a row is one array of triple structs expanded by one generator.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom import vocab as V
from graphloom.functions.terms import (
    Term,
    checked_iri,
    each_triple,
    emit,
    enc,
    iri,
    literal,
    no_triples,
    one,
    strip_or_raw,
    triple,
    typed_literal,
)
from graphloom.operators.subjects import mint_iri, usable_id

SCALAR_TYPES = (
    T.StringType,
    T.LongType,
    T.IntegerType,
    T.ShortType,
    T.ByteType,
    T.BooleanType,
    T.DoubleType,
    T.FloatType,
    T.DecimalType,
    T.TimestampType,
    T.TimestampNTZType,
    T.DateType,
    T.BinaryType,
)


def is_scalar(dt: T.DataType) -> bool:
    return isinstance(dt, SCALAR_TYPES)


def is_nested(dt: T.DataType) -> bool:
    """An object, or a list that holds objects (or lists)."""
    if isinstance(dt, (T.StructType, T.MapType)):
        return True
    return isinstance(dt, T.ArrayType) and not is_scalar(dt.elementType)


@dataclass(frozen=True)
class Mapping:
    """How records become the canonical graph."""

    base_uri: str = V.BASE_URI
    field_ns: str = V.FIELD_NS
    entity_ns: str = V.ENTITY_NS
    concept_ns: str = V.CONCEPT_NS
    entity_name: str = "Resource"
    subject_path: str = "resource"
    id_field: str = "id"
    iri_fields: tuple[str, ...] = ("website",)
    field_aliases: dict[str, str] = field(default_factory=dict)
    field_paths: dict[str, tuple[str, ...]] = field(default_factory=dict)
    drop_nested: bool = True
    session_tz: str = "UTC"

    def id_column(self, columns: list[str]) -> str:
        """The column that holds the id: ``id_field``, or the first one renamed to it."""
        renamed = [c for c, name in self.field_aliases.items() if name == self.id_field and c in columns]
        return renamed[0] if renamed and self.id_field not in columns else self.id_field

    def subject(self, columns: list[str] | None = None) -> Column:
        return mint_iri(usable_id(F.col(self.id_column(columns or []))), base=self.base_uri, path=self.subject_path)


SUBJECT_COLUMN = "__subject"


def with_subject(df: DataFrame, m: Mapping) -> tuple[DataFrame, Column]:
    """Records with a usable id, plus their minted subject as a column.

    The subject is computed once per row and referenced by every triple
    built from it, so its expression is not repeated inside each triple.
    """
    return df.select("*", m.subject(df.columns).alias(SUBJECT_COLUMN)).where(F.col(SUBJECT_COLUMN).isNotNull()), F.col(
        SUBJECT_COLUMN
    )


# ---------------------------------------------------------------- paths
# Spark lambdas take positional parameters only, so loop values are bound
# through these small factories.


def _or_empty(array_type):
    return lambda x: F.coalesce(x, F.array().cast(array_type))


def _get(name):
    return lambda x: x.getField(name)


def _text_triple(s, p):
    return lambda x: triple(s, p, literal(x))


def _value_triple(m, s, key, p, et):
    return lambda x: triple(s, p, _value_term(m, key, x, et))


def _parse_path(path: str) -> list[str]:
    steps: list[str] = []
    for part in path.split("."):
        while part.endswith("[]"):
            part = part[:-2]
            if part:
                steps.append(part)
            part = ""
            steps.append("[]")
        if part:
            steps.append(part)
    return steps


def path_values(schema: T.StructType, path: str) -> tuple[Column, T.DataType]:
    """All non-NULL values at ``path`` of a row, in order, and their type.

    ``[]`` fans out over a list; a step through a list without ``[]``, a
    ``[]`` on a non-list or a missing key gives no values.  The type is
    resolved from the schema, so no Python runs per row.
    """
    steps = _parse_path(path)
    first = steps[0]
    names = {f.name: f for f in schema.fields}
    if first not in names:
        return F.array().cast(T.ArrayType(T.StringType())), T.StringType()
    cur = F.array(F.col(first))
    dt = names[first].dataType
    for step in steps[1:]:
        if step == "[]":
            if not isinstance(dt, T.ArrayType):
                return F.array().cast(T.ArrayType(T.StringType())), T.StringType()
            cur = F.flatten(F.transform(cur, _or_empty(dt)))
            dt = dt.elementType
        else:
            if not isinstance(dt, T.StructType) or step not in dt.fieldNames():
                return F.array().cast(T.ArrayType(T.StringType())), T.StringType()
            cur = F.transform(cur, _get(step))
            dt = dt[step].dataType
    return F.filter(cur, lambda x: x.isNotNull()), dt


def path_first(schema: T.StructType, path: str) -> Column:
    """First value at ``path``, or NULL."""
    vals, _ = path_values(schema, path)
    return F.try_element_at(vals, F.lit(1))


def merged_field(schema: T.StructType, own: str | None, paths: tuple[str, ...]) -> Column:
    """Union of a field's own scalar values and the scalar values at all paths.

    Values that end as objects or lists are dropped; every value is text.
    """
    parts: list[Column] = []
    sources = ([own] if own and own in schema.fieldNames() else []) + list(paths)
    for p in sources:
        if p == own:
            dt = schema[own].dataType
            if is_scalar(dt):
                parts.append(F.filter(F.array(F.col(own).cast("string")), lambda x: x.isNotNull()))
            elif isinstance(dt, T.ArrayType) and is_scalar(dt.elementType):
                parts.append(
                    F.coalesce(
                        F.filter(F.transform(F.col(own), lambda x: x.cast("string")), lambda x: x.isNotNull()),
                        F.array().cast(T.ArrayType(T.StringType())),
                    )
                )
            continue
        vals, dt = path_values(schema, p)
        if is_scalar(dt):
            parts.append(F.transform(vals, lambda x: x.cast("string")))
    if not parts:
        return F.array().cast(T.ArrayType(T.StringType()))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


# ---------------------------------------------------------------- canonical lift


def _value_term(m: Mapping, key: str, c: Column, dt: T.DataType):
    if key in m.iri_fields:
        return checked_iri(c.cast("string"))
    return typed_literal(c, dt, m.session_tz)


def scalar_field_triples(df: DataFrame, m: Mapping, s: Column) -> list[Column]:
    """Triples of every top-level scalar field and list of scalars."""
    pieces = []
    for f in df.schema.fields:
        key = f.name
        if key == SUBJECT_COLUMN:
            continue
        p = m.field_ns + m.field_aliases.get(key, key)
        dt = f.dataType
        if is_scalar(dt):
            pieces.append(one(triple(s, p, _value_term(m, key, F.col(key), dt))))
        elif isinstance(dt, T.ArrayType) and is_scalar(dt.elementType):
            et = dt.elementType
            pieces.append(each_triple(F.col(key), _value_triple(m, s, key, p, et)))
    return pieces


def lift_records(df: DataFrame, m: Mapping = Mapping(), *, distinct: bool = True) -> DataFrame:
    """The canonical graph of records: type triple plus one triple per value.

    Records without a usable id are left out (see :func:`records_without_id`).
    With ``drop_nested`` (the default) objects and lists of objects add
    nothing here; :func:`auto_nodes` promotes them instead.  Derived fields
    from ``field_paths`` are added as text literals.
    """
    df, s = with_subject(df, m)
    pieces = [one(triple(s, V.RDF_TYPE, iri(m.entity_ns + m.entity_name)))]
    pieces += scalar_field_triples(df, m, s)
    if not m.drop_nested:
        for f in df.schema.fields:
            if is_nested(f.dataType):
                p = m.field_ns + m.field_aliases.get(f.name, f.name)
                pieces.append(one(triple(s, p, literal(F.to_json(F.col(f.name))))))
    for derived, paths in m.field_paths.items():
        vals = merged_field(df.schema, None, paths)
        p = m.field_ns + derived
        pieces.append(F.transform(vals, _text_triple(s, p)))
    return emit(df, pieces, distinct=distinct)


def records_without_id(df: DataFrame, m: Mapping = Mapping()) -> DataFrame:
    """Records that cannot be lifted because their id is NULL or empty."""
    return df.where(m.subject(df.columns).isNull())


def typed_literal_rows(df: DataFrame, fields: list[str], m: Mapping = Mapping()) -> DataFrame:
    """(s, field, text, datatype) for the non-NULL values of typed fields."""
    df, s = with_subject(df, m)
    rows = []
    for key in fields:
        t = typed_literal(F.col(key), df.schema[key].dataType, m.session_tz)
        rows.append(
            F.when(
                t.value.isNotNull(),
                F.struct(s.alias("s"), F.lit(key).alias("field"), t.value.alias("text"), t.datatype.alias("datatype")),
            )
        )
    out = df.select(F.inline(F.filter(F.array(*rows), lambda x: x.isNotNull())))
    return out.dropDuplicates()


def merge_field_paths(df: DataFrame, derived: dict[str, tuple[str | None, tuple[str, ...]]], m: Mapping = Mapping()) -> DataFrame:
    """Triples of derived fields, each the union of its own field and paths.

    ``derived`` maps a derived field name to (own field or None, paths).
    """
    df, s = with_subject(df, m)
    pieces = []
    for name, (own, paths) in derived.items():
        vals = merged_field(df.schema, own, paths)
        p = m.field_ns + name
        pieces.append(F.transform(vals, _text_triple(s, p)))
    return emit(df, pieces)


# ---------------------------------------------------------------- nodes


def _blank_label(s: Column, key: str, pos: Column, item: Column) -> Column:
    """Stable label for an unnamed node: a hash of parent, field, position and content."""
    return F.substring(
        F.sha2(F.concat_ws("\u0001", s, F.lit(key), pos.cast("string"), F.to_json(item)), 256), 1, 32
    )


NODE_ID_FIELDS = ("id", "code", "name", "email")


def _node_of(m: Mapping, s: Column, key: str, st: T.StructType, item: Column, pos: Column) -> Column:
    """The node an item becomes: struct(value, kind); value is NULL for a NULL item."""
    ids = [usable_id(item.getField(k)) for k in NODE_ID_FIELDS if k in st.fieldNames()]
    v = F.coalesce(*ids) if ids else F.lit(None).cast("string")
    named = F.concat(F.lit(m.base_uri + key + "/"), enc(strip_or_raw(v)))
    value = F.when(item.isNull(), F.lit(None)).when(v.isNotNull(), named).otherwise(
        F.concat(F.lit("_:"), _blank_label(s, key, pos, item))
    )
    kind = F.when(v.isNotNull(), F.lit("iri")).otherwise(F.lit("bnode"))
    return F.struct(value.alias("value"), kind.alias("kind"))


def _node_triples(m: Mapping, s: Column, key: str, st: T.StructType, item: Column, node: Column) -> Column:
    """The link from the record to the node, and one literal per property of the item."""
    node_value = node.getField("value")
    term = Term(node_value, node.getField("kind"), F.lit(""), F.lit(""))
    p = m.field_ns + m.field_aliases.get(key, key)
    props = []
    for f in st.fields:
        if is_scalar(f.dataType):
            txt = item.getField(f.name).cast("string")
        else:
            txt = F.to_json(item.getField(f.name))
        props.append(triple(node_value, m.field_ns + f.name, literal(txt)))
    return F.array(triple(s, p, term), *props)


def _with_node(m, s, key, st):
    return lambda x, i: F.struct(x.alias("item"), _node_of(m, s, key, st, x, i).alias("node"))


def _node_maker(m, s, key, st):
    return lambda y: _node_triples(m, s, key, st, y.getField("item"), y.getField("node"))


def auto_nodes(df: DataFrame, m: Mapping = Mapping()) -> DataFrame:
    """Every struct field and list-of-struct item becomes a linked node.

    The node IRI is ``<base><key>/`` + the encoded first of the item's id,
    code, name and email; without one it is a blank node whose label hashes
    (parent, field, position, content), so retries and repeats agree.  Each
    node is computed once per item (a column for an object, a first
    ``transform`` for a list) and then referenced by all of its triples.
    """
    nested = [f for f in df.schema.fields if isinstance(f.dataType, T.StructType)
              or (isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType))]
    df, s = with_subject(df, m)
    if not nested:
        return emit(df.limit(0), [no_triples()])
    df = df.select("*", *[
        _node_of(m, s, f.name, f.dataType, F.col(f.name), F.lit(0)).alias(f"__node_{f.name}")
        for f in nested if isinstance(f.dataType, T.StructType)
    ])
    pieces = []
    for f in nested:
        key, dt = f.name, f.dataType
        if isinstance(dt, T.StructType):
            pieces.append(_node_triples(m, s, key, dt, F.col(key), F.col(f"__node_{key}")))
        else:
            st = dt.elementType
            items = F.transform(F.col(key), _with_node(m, s, key, st))
            pieces.append(F.coalesce(F.flatten(F.transform(items, _node_maker(m, s, key, st))), no_triples()))
    return emit(df, pieces)


def concepts(df: DataFrame, field_name: str = "type", m: Mapping = Mapping(), predicate: str | None = None,
             uri: str = "ontologyTermURI", code: str = "code", label: str = "name") -> DataFrame:
    """Items of a list of terms become ``skos:Concept`` nodes linked from the record.

    Concept IRI: the item's URI, else ``concept_ns`` + encoded code, else +
    encoded label, else a blank node.  Empty text counts as missing.
    """
    df, s = with_subject(df, m)
    p = predicate or (m.field_ns + m.field_aliases.get(field_name, field_name))

    def make(x, i):
        u = F.when(x.getField(uri) != "", x.getField(uri))
        c = F.when(x.getField(code) != "", x.getField(code))
        n = F.when(x.getField(label) != "", x.getField(label))
        value = (
            F.when(x.isNull(), F.lit(None))
            .when(u.isNotNull(), u)
            .when(c.isNotNull(), F.concat(F.lit(m.concept_ns), enc(c)))
            .when(n.isNotNull(), F.concat(F.lit(m.concept_ns), enc(n)))
            .otherwise(F.concat(F.lit("_:"), _blank_label(s, field_name, i, x)))
        )
        kind = F.when(u.isNotNull() | c.isNotNull() | n.isNotNull(), F.lit("iri")).otherwise(F.lit("bnode"))
        node = Term(value, kind, F.lit(""), F.lit(""))
        return F.array(
            triple(s, p, node),
            triple(value, V.RDF_TYPE, iri(V.SKOS + "Concept")),
            triple(value, V.SKOS + "prefLabel", literal(n)),
            triple(value, V.SKOS + "notation", literal(c)),
        )

    arr = F.coalesce(F.flatten(F.transform(F.col(field_name), make)), no_triples())
    return emit(df, [arr])


def node_fields(df: DataFrame, field_name: str, *, predicate: str, node_ns: str, type_iri: str | None,
                properties: dict[str, str], iri_properties: tuple[str, ...] = (), id_field: str = "id",
                m: Mapping = Mapping()) -> DataFrame:
    """Configured child entities of a list field: link, type and renamed properties.

    Items without an id are skipped; the node IRI is ``node_ns`` + the
    encoded id as given.  ``properties`` maps item keys to predicates.
    """
    df, s = with_subject(df, m)

    def make(x):
        nid = x.getField(id_field)
        n = F.when(x.isNotNull() & nid.isNotNull(), F.concat(F.lit(node_ns), enc(nid)))
        ts = [triple(s, predicate, iri(n))]
        if type_iri:
            ts.append(triple(n, V.RDF_TYPE, iri(type_iri)))
        for key, pred in properties.items():
            v = x.getField(key).cast("string")
            ts.append(triple(n, pred, checked_iri(v) if key in iri_properties else literal(v)))
        return F.array(*ts)

    dt = df.schema[field_name].dataType
    if isinstance(dt, T.StructType):
        arr = make(F.col(field_name))
    else:
        arr = F.coalesce(F.flatten(F.transform(F.col(field_name), make)), no_triples())
    return emit(df, [arr])
