"""Graph patterns over a triple table: typed subjects, stars, chains and optionals.

A triple table (``s, p, o, o_kind, o_datatype, o_lang``) is matched with
ordinary DataFrame operators: a triple pattern is a filter, a shared variable
is an equi-join on the always-bound subject column, an optional group is a
left join, and a class hierarchy is a closure over ``rdfs:subClassOf``.
Every join keeps an always-bound equality key, so Spark plans hash or
sort-merge joins, never nested loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom import vocab as V
from graphloom.functions.terms import TRIPLE_COLUMNS, strip_ws
from graphloom.operators.closure import transitive_closure
from graphloom.session import ensure_checkpoint_dir, small_side

SUBCLASS = V.RDFS + "subClassOf"
SUBPROPERTY = V.RDFS + "subPropertyOf"
DOMAIN = V.RDFS + "domain"
RANGE = V.RDFS + "range"


def with_predicate(triples: DataFrame, p: str) -> DataFrame:
    """Triples of one predicate (a pushed-down equality on ``p``)."""
    return triples.where(F.col("p") == p)


def objects(triples: DataFrame, p: str, name: str = "o", s: str = "s") -> DataFrame:
    """``(s, <name>)`` and the object's term columns for one predicate."""
    t = with_predicate(triples, p)
    return t.select(
        F.col("s").alias(s),
        F.col("o").alias(name),
        F.col("o_kind").alias(name + "_kind"),
        F.col("o_datatype").alias(name + "_datatype"),
        F.col("o_lang").alias(name + "_lang"),
    )


def instances(triples: DataFrame, cls: str) -> DataFrame:
    """Distinct subjects typed exactly ``cls`` (no inference)."""
    return with_predicate(triples, V.RDF_TYPE).where(F.col("o") == cls).select("s").distinct()


def narrowed(triples: DataFrame, predicates) -> DataFrame:
    """The triples of ``predicates`` only, computed once and checkpointed.

    A pattern that reads several predicates would otherwise scan and parse
    its source once per predicate (each branch pushes its own filter down);
    this reads the source once and gives every branch the small copy.
    """
    ensure_checkpoint_dir(triples.sparkSession)
    return triples.where(F.col("p").isin(*predicates)).select(*TRIPLE_COLUMNS).checkpoint()


def subclass_pairs(triples: DataFrame) -> DataFrame:
    """Reflexive-transitive ``rdfs:subClassOf`` pairs (sub, sup) stated in the graph.

    Only classes that appear in the hierarchy or as a type get a reflexive
    pair; cycles are fine.
    """
    edges = with_predicate(triples, SUBCLASS).where(F.col("o_kind") != "literal").select(
        F.col("s").alias("sub"), F.col("o").alias("sup")
    )
    closed = transitive_closure(edges, "sub", "sup", out_src="sub", out_dst="sup").select("sub", "sup")
    classes = with_predicate(triples, V.RDF_TYPE).select(F.col("o").alias("c")).unionByName(
        edges.select(F.col("sub").alias("c"))
    ).unionByName(edges.select(F.col("sup").alias("c"))).distinct()
    return closed.unionByName(classes.select(F.col("c").alias("sub"), F.col("c").alias("sup"))).distinct()


def node_classes(triples: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """(node, cls) for every class a node is an instance of, through subclasses."""
    pairs = subclass_pairs(triples) if pairs is None else pairs
    types = with_predicate(triples, V.RDF_TYPE).select(F.col("s").alias("node"), F.col("o").alias("sub"))
    # Nearly all nodes share a few classes: a small hierarchy goes to them, not they to it.
    return types.join(small_side(pairs), "sub").select("node", F.col("sup").alias("cls")).distinct()


def instances_with_subclasses(triples: DataFrame, cls: str) -> DataFrame:
    """Distinct subjects typed ``cls`` or a class that reaches it through ``rdfs:subClassOf``."""
    pairs = subclass_pairs(triples).where(F.col("sup") == cls).select("sub")
    types = with_predicate(triples, V.RDF_TYPE).select("s", F.col("o").alias("sub"))
    return types.join(pairs, "sub", "left_semi").select("s").distinct()


def term_text(prefix: str = "o") -> Column:
    """Text of a term: an IRI's text, a literal's lexical form or a blank node's label."""
    return F.col(prefix)


# ---------------------------------------------------------------- ingest pattern

INGEST_COLUMNS = ["id", "name", "description", "website", "contactEmail"]


def dataset_solutions(triples: DataFrame, dataset_class: str = V.DCAT + "Dataset") -> DataFrame:
    """Solutions of the ingest pattern, one per combination, as (d, name, description, website, email).

    Required: ``d a dcat:Dataset ; dct:title ?name``.  Optional, each on its
    own: ``dct:description``, ``foaf:homepage`` and the group
    ``dcat:contactPoint ?c . ?c vcard:hasEmail ?e`` (which matches wholly or
    not at all, and yields one solution per contact node).  Every join is on
    the dataset subject.
    """
    triples = narrowed(triples, [V.RDF_TYPE, V.DCT + "title", V.DCT + "description", V.FOAF + "homepage",
                                 V.DCAT + "contactPoint", V.VCARD + "hasEmail"])
    ds = instances(triples, dataset_class).withColumnRenamed("s", "d")
    titles = with_predicate(triples, V.DCT + "title").select(F.col("s").alias("d"), F.col("o").alias("name"))
    descs = with_predicate(triples, V.DCT + "description").select(
        F.col("s").alias("d"), F.col("o").alias("description")
    )
    pages = with_predicate(triples, V.FOAF + "homepage").select(F.col("s").alias("d"), F.col("o").alias("website"))
    cps = with_predicate(triples, V.DCAT + "contactPoint").select(F.col("s").alias("d"), F.col("o").alias("c"))
    mails = with_predicate(triples, V.VCARD + "hasEmail").select(F.col("s").alias("c"), F.col("o").alias("email"))
    contact = cps.join(mails, "c").select("d", "email")
    return (
        ds.join(titles, "d")
        .join(descs, "d", "left")
        .join(pages, "d", "left")
        .join(contact, "d", "left")
        .select("d", "name", "description", "website", "email")
    )


def _blank_to_null(c: Column) -> Column:
    t = strip_ws(c)
    return F.when(t != "", t)


def surrogate_id(prefix: str, *cols: Column) -> Column:
    """``prefix`` + 32 lower-case hex digits, a hash of the given values.

    Equal inputs give equal ids, so re-running a load upserts the same rows
    instead of adding new ones.
    """
    return F.concat(F.lit(prefix), F.md5(F.to_json(F.array(*[c.cast("string") for c in cols]))))


def ingest_rows(solutions: DataFrame, id_prefix: str = "import-", keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean solutions into load rows: trimmed text, no blank names, optional blanks as NULL.

    One leading, case-sensitive ``mailto:`` is removed from the e-mail after
    trimming.  Each row keeps its solution's multiplicity.  Columns named in
    ``keep`` come first, unchanged.
    """
    name = strip_ws(F.col("name"))
    desc = _blank_to_null(F.col("description"))
    site = _blank_to_null(F.col("website"))
    mail = _blank_to_null(F.col("email"))
    mail = F.when(mail.startswith("mailto:"), F.substring(mail, 8, 1 << 30)).otherwise(mail)
    cleaned = solutions.select(
        *keep, "d", name.alias("name"), desc.alias("description"), site.alias("website"), mail.alias("contactEmail")
    ).where(F.col("name") != "")
    rid = surrogate_id(id_prefix, F.col("d"), F.col("name"), F.col("description"), F.col("website"),
                       F.col("contactEmail"))
    return cleaned.select(*keep, rid.alias("id"), "name", "description", "website", "contactEmail")


# ---------------------------------------------------------------- small reports


def datasets_without(triples: DataFrame, required: str = V.DCT + "title", missing: str = V.DCT + "description",
                     cls: str = V.DCAT + "Dataset") -> DataFrame:
    """Subjects typed ``cls`` with a ``required`` value and no ``missing`` value at all."""
    triples = narrowed(triples, [V.RDF_TYPE, required, missing])
    ds = instances(triples, cls)
    has_req = with_predicate(triples, required).select("s")
    has_missing = with_predicate(triples, missing).select("s")
    return ds.join(has_req, "s", "left_semi").join(has_missing, "s", "left_anti")


def variable_union(triples: DataFrame, cls: str, columns: dict[str, str]) -> DataFrame:
    """Bag union of one pattern per predicate, each binding its own column (others NULL)."""
    triples = narrowed(triples, [V.RDF_TYPE, *columns.values()])
    ds = instances(triples, cls)
    parts = []
    for name, pred in columns.items():
        t = with_predicate(triples, pred).join(ds, "s", "left_semi")
        parts.append(t.select("s", *[(F.col("o") if n == name else F.lit(None).cast("string")).alias(n)
                                     for n in columns]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def literal_facts(triples: DataFrame, pred: str) -> DataFrame:
    """Each distinct literal of a predicate with its language, datatype, length and upper-case form."""
    t = with_predicate(triples, pred).where(F.col("o_kind") == "literal").select(
        "s", F.col("o").alias("text"), F.col("o_lang").alias("lang"), F.col("o_datatype").alias("datatype")
    ).distinct()
    return t.select(
        "s", "text", "lang", "datatype", F.char_length("text").cast("int").alias("n_chars"),
        F.upper("text").alias("upper"),
    )


def triple_columns(df: DataFrame) -> DataFrame:
    return df.select(*TRIPLE_COLUMNS)


# ---------------------------------------------------------------- literal values and solution order

NUMERIC_TYPES = tuple(
    V.XSD + t
    for t in ("integer", "decimal", "double", "float", "long", "int", "short", "byte", "nonNegativeInteger",
              "positiveInteger", "negativeInteger", "nonPositiveInteger", "unsignedLong", "unsignedInt")
)


def numeric_value(value: Column, datatype: Column) -> Column:
    """The number a numeric literal stands for (a double); NULL for other terms or bad text."""
    ok = datatype.isin(*NUMERIC_TYPES) & value.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.when(ok, F.trim(value).try_cast("double"))


def date_value(value: Column, datatype: Column) -> Column:
    """The instant of an ``xsd:date`` or ``xsd:dateTime`` literal; NULL otherwise."""
    return (
        F.when(datatype == V.XSD_DATE, F.try_to_timestamp(value, F.lit("yyyy-MM-dd")))
        .when(datatype == V.XSD_DATETIME, F.try_to_timestamp(value))
    )


def order_key(prefix: str = "o", kind: str | None = None) -> list[Column]:
    """Sort columns for one variable in SPARQL order.

    Unbound first, then blank nodes, IRIs and literals; numeric literals by
    value before other literals, which sort by text, then datatype and tag.
    ``prefix`` names the term columns (``o``, ``o_kind``, ``o_datatype``,
    ``o_lang`` by default).
    """
    value = F.col(prefix)
    k = F.col(kind or f"{prefix}_kind")
    dt = F.col(f"{prefix}_datatype")
    lang = F.col(f"{prefix}_lang")
    rank = F.when(value.isNull(), 0).when(k == "bnode", 1).when(k == "iri", 2).otherwise(3)
    num = numeric_value(value, dt)
    return [rank, F.when(num.isNull(), 1).otherwise(0), num, value, dt, lang]


def ordered_slice(solutions: DataFrame, keys: list[Column], offset: int = 0, limit: int = 0,
                  distinct: bool = True) -> DataFrame:
    """``DISTINCT``, ``ORDER BY``, ``OFFSET`` and ``LIMIT`` over a solution table (``limit <= 0``: all).

    With a limit Spark keeps a bounded top-k per task; without one the sort is
    range-partitioned, so no task holds every row.
    """
    out = solutions.distinct() if distinct else solutions
    out = out.orderBy(*keys)
    if offset > 0:
        out = out.offset(offset)
    if limit and limit > 0:
        out = out.limit(limit)
    return out


def compare_literals(triples: DataFrame, pred: str, op: str, other) -> DataFrame:
    """Subjects and objects of ``pred`` whose literal compares to ``other`` by value.

    Numbers compare as numbers and dates as instants, so ``"10"^^xsd:integer
    > 9`` holds where a text comparison would fail; other literals compare as
    text.  A value that cannot be read as its datatype matches nothing.
    """
    t = with_predicate(triples, pred).where(F.col("o_kind") == "literal")
    num = numeric_value(F.col("o"), F.col("o_datatype"))
    when = date_value(F.col("o"), F.col("o_datatype"))
    if isinstance(other, (int, float)):
        left, right = num, F.lit(float(other))
    elif hasattr(other, "year"):
        left, right = when, F.lit(other).cast("timestamp")
    else:
        left, right = F.col("o"), F.lit(str(other))
    ops = {"<": left < right, "<=": left <= right, ">": left > right, ">=": left >= right,
           "=": left == right, "!=": left != right}
    if op not in ops:
        raise ValueError(f"unknown comparison {op!r}")
    return t.where(ops[op]).select("s", "o", "o_datatype")
