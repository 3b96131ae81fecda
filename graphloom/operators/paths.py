"""Property paths: inverse, sequence, alternative and repeated steps through a graph.

Paths are Python values built with operators and compiled to joins::

    dataset = ~Path(DCAT + "contactPoint")          # from a contact to its datasets
    classes = Path(RDF_TYPE) / Path(SUBCLASS).star()  # all classes of a node
    path_pairs(triples, dataset / classes)

The result holds each pair of ends once, both as whole terms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators.closure import transitive_closure
from graphloom.operators.patterns import narrowed

TERM = "struct<value:string,kind:string,datatype:string,lang:string>"


@dataclass(frozen=True)
class Path:
    """A predicate, or a combination of other paths named by ``kind``."""

    predicate: str | None = None
    kind: str = "step"
    parts: tuple[Path, ...] = ()

    def __invert__(self) -> Path:
        return Path(kind="inverse", parts=(self,))

    def __truediv__(self, then: Path) -> Path:
        return Path(kind="sequence", parts=(self, then))

    def __or__(self, other: Path) -> Path:
        return Path(kind="alternative", parts=(self, other))

    def plus(self) -> Path:
        """One or more steps."""
        return Path(kind="plus", parts=(self,))

    def star(self) -> Path:
        """Any number of steps, none included."""
        return Path(kind="star", parts=(self,))

    def maybe(self) -> Path:
        """One step or none."""
        return Path(kind="maybe", parts=(self,))

    def predicates(self) -> set[str]:
        return {self.predicate} if self.kind == "step" else set().union(*(p.predicates() for p in self.parts))

    def skippable(self) -> bool:
        """Whether a node can be its own end without a step."""
        inner = [p.skippable() for p in self.parts]
        return {"step": False, "star": True, "maybe": True, "sequence": all(inner)}.get(self.kind, any(inner))

    def __str__(self) -> str:
        parts = [str(p) for p in self.parts]
        if self.kind in ("sequence", "alternative"):
            return "(" + ("/" if self.kind == "sequence" else "|").join(parts) + ")"
        marks = {"inverse": "^{}", "plus": "{}+", "star": "{}*", "maybe": "{}?"}
        return f"<{self.predicate}>" if self.kind == "step" else marks[self.kind].format(parts[0])


def subject_term(s: Column) -> Column:
    """A subject as a whole term."""
    kind = F.when(s.startswith("_:"), F.lit("bnode")).otherwise(F.lit("iri"))
    return F.struct(s.alias("value"), kind.alias("kind"), F.lit("").alias("datatype"), F.lit("").alias("lang")).cast(TERM)


def object_term() -> Column:
    """A triple's object as a whole term."""
    return F.struct(
        F.col("o").alias("value"), F.col("o_kind").alias("kind"), F.col("o_datatype").alias("datatype"), F.col("o_lang").alias("lang")
    ).cast(TERM)


def edges(triples: DataFrame) -> DataFrame:
    """Triples as ``a``, ``p`` and ``b``, with whole terms at both ends."""
    return triples.select(subject_term(F.col("s")).alias("a"), "p", object_term().alias("b"))


def _pairs(graph: DataFrame, path: Path, nodes: DataFrame | None) -> DataFrame:
    if path.kind == "step":
        return graph.where(F.col("p") == path.predicate).select("a", "b").distinct()
    if path.kind == "inverse":
        return _pairs(graph, path.parts[0], nodes).select(F.col("b").alias("a"), F.col("a").alias("b"))
    first = _pairs(graph, path.parts[0], nodes)
    if path.kind == "sequence":
        then = _pairs(graph, path.parts[1], nodes).select(F.col("a").alias("b"), F.col("b").alias("c"))
        return first.join(then, "b").select("a", F.col("c").alias("b")).distinct()
    if path.kind == "alternative":
        return first.unionByName(_pairs(graph, path.parts[1], nodes)).distinct()
    if path.kind in ("plus", "star"):
        first = transitive_closure(first, "a", "b", out_src="a", out_dst="b").select("a", "b")
    if path.kind == "plus":
        return first
    return first.unionByName(nodes.select(F.col("node").alias("a"), F.col("node").alias("b"))).distinct()


def path_pairs(triples: DataFrame, path: Path) -> DataFrame:
    """``a`` and ``b`` for every two terms that ``path`` connects, each pair once.

    Only the predicates of the path are read, once. Paths that may take no
    step at all also connect every node of the graph with itself.
    """
    graph = edges(narrowed(triples, path.predicates()))
    nodes = None
    if any(p.kind in ("star", "maybe") for p in _parts(path)):
        whole = edges(triples)
        nodes = whole.select(F.col("a").alias("node")).unionByName(whole.select(F.col("b").alias("node"))).distinct()
    return _pairs(graph, path, nodes)


def _parts(path: Path) -> list[Path]:
    return [path, *(x for p in path.parts for x in _parts(p))]
