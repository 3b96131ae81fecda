"""General shapes: constraints that refer to other shapes, compare values and close nodes.

Shapes are rows. A :class:`Rule` states one constraint of a shape, a
:class:`Target` which nodes a shape is checked on. Shapes may refer to each
other, without cycles. Focus nodes are found from the top down (a referenced
shape is checked on the nodes that its users ask about), then shapes are
checked from the bottom up, all shapes of a level together. Each level adds to
one table of (shape, node) failures, which the next level looks results up in.

Nodes are whole terms, so literals can be checked against shapes too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom import vocab as V
from graphloom.functions.literals import less, typed_value
from graphloom.operators.paths import Path, edges, path_pairs
from graphloom.operators.shapes import well_formed
from graphloom.session import ensure_checkpoint_dir

REFERRING = ("And", "Or", "Xone", "Not", "Node", "QualifiedMinCount", "QualifiedMaxCount")
COMPONENTS = (
    "MinCount", "MaxCount", "Datatype", "NodeKind", "Class", "Pattern", "MinLength", "MaxLength", "In", "LanguageIn",
    "HasValue", "UniqueLang", "Equals", "Disjoint", "LessThan", "LessThanOrEquals", "Closed", *REFERRING,
)
TARGETS = ("class", "node", "subjects_of", "objects_of")
NODE_KINDS = {
    "IRI": ("iri",), "Literal": ("literal",), "BlankNode": ("bnode",), "BlankNodeOrIRI": ("bnode", "iri"),
    "IRIOrLiteral": ("iri", "literal"), "BlankNodeOrLiteral": ("bnode", "literal"),
}


@dataclass(frozen=True)
class Rule:
    """One constraint of a shape.

    ``path`` leads from the focus node to the checked values: a predicate, a
    :class:`~graphloom.operators.paths.Path`, or None for the node itself.
    ``number`` is a count or length; ``text`` a datatype, class, node kind,
    pattern, value or the predicate to compare with; ``members`` the shapes
    referred to, the allowed values or languages, or, for ``Closed``, the
    allowed predicates.
    """

    shape: str
    component: str
    path: str | Path | None = None
    number: int | None = None
    text: str | None = None
    members: tuple[str, ...] = ()


@dataclass(frozen=True)
class Target:
    """Nodes that a shape is checked on: instances of a class, one node, or the subjects or objects of a predicate."""

    shape: str
    kind: str
    value: str


def shape_levels(rules: Iterable[Rule]) -> dict[str, int]:
    """The level of each shape: above every shape it refers to. Cycles raise an error."""
    refers: dict[str, set[str]] = {}
    for r in rules:
        refers.setdefault(r.shape, set()).update(r.members if r.component in REFERRING else ())
    levels: dict[str, int] = {}

    def level(shape: str, above: tuple[str, ...]) -> int:
        if shape in above:
            raise ValueError(f"shapes refer to each other in a cycle: {' -> '.join((*above, shape))}")
        if shape not in refers:
            raise ValueError(f"no rules for shape {shape!r}")
        if shape not in levels:
            levels[shape] = 1 + max((level(m, (*above, shape)) for m in sorted(refers[shape])), default=-1)
        return levels[shape]

    for shape in refers:
        level(shape, ())
    return levels


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class ShapeCheck:
    """One validation run over a graph; see :func:`validate_shapes`."""

    def __init__(self, triples: DataFrame, rules: list[Rule], targets: list[Target], distinct: bool = True):
        for r in rules:
            if r.component not in COMPONENTS:
                raise ValueError(f"unknown component {r.component!r}")
            if r.component in REFERRING and not r.members:
                raise ValueError(f"{r.component} of shape {r.shape!r} refers to no shape")
        for t in targets:
            if t.kind not in TARGETS:
                raise ValueError(f"unknown target {t.kind!r}")
        self.spark = triples.sparkSession
        ensure_checkpoint_dir(self.spark)
        self.levels = shape_levels([*rules, *(Rule(t.shape, "And") for t in targets)])
        self.triples = triples
        self.graph = (edges(triples).distinct() if distinct else edges(triples)).checkpoint()
        self.targets = targets
        self.rules = [(i, r, "" if r.path is None else str(r.path)) for i, r in enumerate(rules)]

    def rows(self, wanted: Callable[[Rule], bool]) -> DataFrame | None:
        """The wanted rules as a table; its size is that of the rule list."""
        rows = [(i, r.shape, r.component, path, r.number, r.text, list(r.members)) for i, r, path in self.rules if wanted(r)]
        schema = "rule int, shape string, component string, path string, number int, text string, members array<string>"
        return F.broadcast(self.spark.createDataFrame(rows, schema)) if rows else None

    def targeted(self) -> DataFrame:
        """``shape`` and ``focus`` of all targets."""
        rows = self.spark.createDataFrame([(t.shape, t.kind, t.value) for t in self.targets], "shape string, kind string, target string")
        rows = F.broadcast(rows)
        types = self.graph.where(F.col("p") == V.RDF_TYPE)
        found = [
            types.join(rows.where("kind = 'class'"), F.col("b.value") == F.col("target")).select("shape", F.col("a").alias("focus")),
            self.graph.join(rows.where("kind = 'subjects_of'"), F.col("p") == F.col("target")).select("shape", F.col("a").alias("focus")),
            self.graph.join(rows.where("kind = 'objects_of'"), F.col("p") == F.col("target")).select("shape", F.col("b").alias("focus")),
        ]
        nodes = rows.where("kind = 'node'").select(
            "shape", F.struct(F.col("target").alias("value"), F.lit("iri").alias("kind"), F.lit("").alias("datatype"), F.lit("").alias("lang")).alias("focus")
        )
        return _union([*found, nodes]).distinct().checkpoint()

    def reached(self, focus: DataFrame, wanted: Callable[[Rule], bool]) -> DataFrame | None:
        """``shape``, ``path``, ``focus`` and ``value`` for the paths of the wanted rules, each value once."""
        paths = {(r.shape, path): r.path for _, r, path in self.rules if wanted(r)}
        pairs = {
            (r.shape, r.text): r.text
            for _, r, _ in self.rules
            if wanted(r) and r.component in ("Equals", "Disjoint", "LessThan", "LessThanOrEquals")
        }
        paths = pairs | paths
        if not paths:
            return None
        plain = [(s, name, name) for (s, name), p in paths.items() if isinstance(p, str)]
        parts = []
        if any(p is None for p in paths.values()):
            own = self.spark.createDataFrame([(s,) for (s, _), p in paths.items() if p is None], "shape string")
            parts.append(focus.join(F.broadcast(own), "shape").select("shape", F.lit("").alias("path"), "focus", F.col("focus").alias("value")))
        if plain:
            steps = F.broadcast(self.spark.createDataFrame(plain, "shape string, path string, p string"))
            used = self.graph.where(F.col("p").isin(*{p for *_, p in plain})).select(F.col("a").alias("focus"), "p", F.col("b").alias("value"))
            parts.append(focus.join(steps, "shape").join(used, ["focus", "p"]).select("shape", "path", "focus", "value"))
        for name, path in {name: p for (_, name), p in paths.items() if isinstance(p, Path)}.items():
            users = F.broadcast(self.spark.createDataFrame([(s,) for s, n in paths if n == name], "shape string"))
            ends = path_pairs(self.triples, path).select(F.col("a").alias("focus"), F.col("b").alias("value"))
            parts.append(focus.join(users, "shape").join(ends, "focus").select("shape", F.lit(name).alias("path"), "focus", "value"))
        return _union(parts)

    def run(self) -> DataFrame:
        """All failures of the targeted nodes: ``shape``, ``focus``, ``component``, ``path`` and ``value`` (terms)."""
        targeted = self.targeted()
        asked, levels = [targeted], []
        for level in range(max(self.levels.values(), default=0), -1, -1):
            shapes = {r.shape for _, r, _ in self.rules if self.levels[r.shape] == level}
            if not shapes:
                continue
            focus = _union(asked).where(F.col("shape").isin(*shapes)).distinct().checkpoint()
            values = self.reached(focus, lambda r, shapes=shapes: r.shape in shapes and r.component != "Closed")
            if values is not None:
                # The same values are asked about here and checked below.
                values = values.checkpoint()
                referring = self.rows(lambda r, shapes=shapes: r.shape in shapes and r.component in REFERRING)
                if referring is not None:
                    members = values.join(referring, ["shape", "path"]).select(F.explode("members").alias("shape"), F.col("value").alias("focus"))
                    asked.append(members)
            levels.append((shapes, focus, values))
        failed, found = None, []
        for shapes, focus, values in reversed(levels):
            # Shapes of different levels differ, so no failure is found twice.
            failures = self.failures(focus, values, lambda r, shapes=shapes: r.shape in shapes, failed).distinct().checkpoint()
            found.append(failures)
            broken = failures.select("shape", "focus").distinct()
            failed = broken if failed is None else failed.unionByName(broken)
        if not found:
            return self.spark.createDataFrame([], "shape string, focus struct<value:string,kind:string,datatype:string,lang:string>, component string, path string, value struct<value:string,kind:string,datatype:string,lang:string>")
        # A shape that no other one refers to is checked on its targets only.
        own = {t.shape for t in self.targets}
        referred = own & {m for _, r, _ in self.rules if r.component in REFERRING for m in r.members}
        everything = _union(found)
        out = everything.where(F.col("shape").isin(*(own - referred)))
        if referred:
            both = everything.where(F.col("shape").isin(*referred))
            out = out.unionByName(both.join(targeted, ["shape", "focus"], "left_semi").select(*out.columns))
        return out

    def failures(self, focus: DataFrame, values: DataFrame | None, wanted: Callable[[Rule], bool], failed: DataFrame | None) -> DataFrame:
        """What fails among the rules of one level."""
        parts = [] if values is None else self.value_failures(focus, values, wanted, failed)
        closed = self.rows(lambda r: wanted(r) and r.component == "Closed")
        if closed is not None:
            # Most triples have a predicate that every closed shape allows.
            allowed = set.intersection(*(set(r.members) for _, r, _ in self.rules if wanted(r) and r.component == "Closed"))
            graph = self.graph.where(~F.col("p").isin(*allowed)).withColumnRenamed("a", "focus")
            own = focus.join(closed, "shape").join(graph, "focus")
            more = own.where(~F.array_contains("members", F.col("p")))
            parts.append(more.select("shape", "focus", "component", F.col("p").alias("path"), F.col("b").alias("value")))
        none = focus.limit(0).select("shape", "focus", F.lit("").alias("component"), F.lit("").alias("path"), F.col("focus").alias("value"))
        return _union([none, *parts])

    def value_failures(self, focus: DataFrame, values: DataFrame, wanted: Callable[[Rule], bool], failed: DataFrame | None) -> list[DataFrame]:
        parts: list[DataFrame] = []
        nothing = F.lit(None).cast("struct<value:string,kind:string,datatype:string,lang:string>").alias("value")

        def rules(*components: str) -> DataFrame | None:
            return self.rows(lambda r: wanted(r) and r.component in components)

        def add(rows: DataFrame, value: Column = nothing) -> None:
            parts.append(rows.select("shape", "focus", "component", F.when(F.col("path") != "", F.col("path")).alias("path"), value))

        # ---- checks of one value at a time
        text, kind, datatype, lang = (F.col(f"value.{c}") for c in ("value", "kind", "datatype", "lang"))
        each = rules("Datatype", "NodeKind", "Pattern", "MinLength", "MaxLength", "In", "LanguageIn")
        if each is not None:
            kinds = F.create_map(*[x for k, v in NODE_KINDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
            ok = {
                "Datatype": (kind == "literal") & (datatype == F.col("text")) & well_formed(text, F.col("text")),
                "NodeKind": F.array_contains(kinds[F.col("text")], kind),
                "Pattern": (kind != "bnode") & F.regexp_like(text, F.col("text")),
                "MinLength": (kind != "bnode") & (F.char_length(text) >= F.col("number")),
                "MaxLength": (kind != "bnode") & (F.char_length(text) <= F.col("number")),
                "In": F.array_contains("members", text),
                "LanguageIn": F.exists("members", lambda m: (F.lower(lang) == F.lower(m)) | F.lower(lang).startswith(F.concat(F.lower(m), F.lit("-")))),
            }
            passed = F.lit(False)
            for component, condition in ok.items():
                passed = F.when(F.col("component") == component, condition).otherwise(passed)
            add(values.join(each, ["shape", "path"]).where(~F.coalesce(passed, F.lit(False))), F.col("value"))
        classes = rules("Class")
        if classes is not None:
            types = self.graph.where(F.col("p") == V.RDF_TYPE).select(F.col("a").alias("value"), F.col("b.value").alias("text"))
            add(values.join(classes, ["shape", "path"]).join(types, ["value", "text"], "left_anti"), F.col("value"))

        # ---- counts
        counted = rules("MinCount", "MaxCount")
        if counted is not None:
            n = values.groupBy("shape", "path", "focus").agg(F.count("*").alias("n"))
            size = F.coalesce("n", F.lit(0))
            wrong = F.when(F.col("component") == "MinCount", size < F.col("number")).otherwise(size > F.col("number"))
            add(focus.join(counted, "shape").join(n, ["shape", "path", "focus"], "left").where(wrong))
        needed = rules("HasValue")
        if needed is not None:
            held = values.select("shape", "path", "focus", text.alias("text"))
            add(focus.join(needed, "shape").join(held, ["shape", "path", "focus", "text"], "left_anti"))
        tagged = rules("UniqueLang")
        if tagged is not None:
            tags = values.join(tagged, ["shape", "path"]).where(lang != "").groupBy("shape", "path", "component", "focus", F.lower(lang))
            add(tags.agg(F.count("*").alias("n")).where("n > 1"))

        # ---- two paths of one node
        other = values.select("shape", F.col("path").alias("text"), "focus", F.col("value").alias("other"))
        on = ["shape", "text", "focus"]
        compared = rules("Disjoint")
        if compared is not None:
            both = values.join(compared, ["shape", "path"]).withColumn("other", F.col("value"))
            add(both.join(other, [*on, "other"], "left_semi"), F.col("value"))
        compared = rules("Equals")
        if compared is not None:
            both = values.join(compared, ["shape", "path"]).withColumn("other", F.col("value"))
            add(both.join(other, [*on, "other"], "left_anti"), F.col("value"))
            back = other.join(compared, ["shape", "text"]).withColumn("value", F.col("other"))
            add(back.join(values, ["shape", "path", "focus", "value"], "left_anti"), F.col("other").alias("value"))
        compared = rules("LessThan", "LessThanOrEquals")
        if compared is not None:

            def typed(term: str) -> Column:
                return typed_value(*(F.col(f"{term}.{x}") for x in ("value", "kind", "datatype", "lang")))

            # Only the least value of each type matters, so no pairs are made.
            least = other.withColumn("typed", typed("other")).groupBy(*on).agg(
                F.min("typed").alias("least"), F.max("typed").alias("most"), F.count_if(F.col("typed").isNull()).alias("unread")
            )
            mine = typed("value")
            ordered = F.when(F.col("component") == "LessThan", less(mine, F.col("least"))).otherwise(~less(F.col("least"), mine))
            comparable = (F.col("unread") == 0) & (F.col("least.type") == F.col("most.type"))
            add(values.join(compared, ["shape", "path"]).join(least, on).where(~F.coalesce(comparable & ordered, F.lit(False))), F.col("value"))

        # ---- results of other shapes
        referring = rules(*REFERRING)
        if referring is not None:
            asked = values.join(referring, ["shape", "path"]).withColumn("member", F.explode("members"))
            broken = failed.select(F.col("shape").alias("member"), F.col("focus").alias("value"), F.lit(1).alias("broken"))
            results = asked.join(broken, ["member", "value"], "left").groupBy("rule", "focus", "value").agg(
                F.count("*").alias("asked"), F.count("broken").alias("broken")
            )
            results = results.join(referring, "rule").withColumn("meets", F.col("asked") - F.col("broken")).checkpoint()
            wrong = (
                F.when(F.col("component").isin("And", "Node"), F.col("broken") > 0)
                .when(F.col("component") == "Or", F.col("meets") == 0)
                .when(F.col("component") == "Xone", F.col("meets") != 1)
                .when(F.col("component") == "Not", F.col("meets") > 0)
                .otherwise(F.lit(False))
            )
            add(results.where(wrong), F.col("value"))
            qualified = rules("QualifiedMinCount", "QualifiedMaxCount")
            if qualified is not None:
                n = results.where("broken = 0").groupBy("rule", "focus").agg(F.count("*").alias("n"))
                size = F.coalesce("n", F.lit(0))
                wrong = F.when(F.col("component") == "QualifiedMinCount", size < F.col("number")).otherwise(size > F.col("number"))
                add(focus.join(qualified, "shape").join(n, ["rule", "focus"], "left").where(wrong))
        return parts


def validate_shapes(triples: DataFrame, rules: list[Rule], targets: list[Target], distinct: bool = True) -> DataFrame:
    """Every constraint that a targeted node fails, as distinct rows.

    Columns are ``shape``, ``focus``, ``component``, ``path`` and ``value``.
    ``focus`` and ``value`` are terms (``value``, ``kind``, ``datatype``,
    ``lang``). ``value`` is the failing value and null for counts; ``path`` is
    null for constraints on the node itself, and the unlisted predicate for
    ``Closed``. Classes are looked up as stated: pass a graph with its inferred
    types to count subclasses. The graph conforms if there are no rows.
    ``distinct=False`` is for triples that are known to hold no repeats.
    """
    return ShapeCheck(triples, rules, targets, distinct).run().select("shape", "focus", "component", "path", "value")
