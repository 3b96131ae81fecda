"""User-supplied rules: ones that add triples, and ones that define extra constraints.

A rule is a plain DataFrame function, so users write it with the same
DataFrame and Column operators as everything else (or with Spark SQL over a
temporary view) and Spark plans it with the rest of the job.

* :class:`TripleRule` maps a graph to the triples it implies.  Rules run
  together, repeatedly, until a round adds nothing new: each round is a
  union and an anti join against the graph so far, and lineage is cut with
  ``checkpoint()`` between rounds.  A rule set that keeps adding triples
  after ``max_rounds`` raises instead of stopping part way.
* :class:`ConstraintRule` maps a graph to the nodes that break it, as
  ``(focus, value)`` rows; its name, path, severity and message complete the
  violation rows, which have the columns of the shape validator's report.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.terms import TRIPLE_COLUMNS
from graphloom.session import ensure_checkpoint_dir

RULE_VIOLATION_COLUMNS = ["rule", "focus", "path", "value", "severity", "message"]


@dataclass(frozen=True)
class TripleRule:
    """``derive(graph)`` returns the triples the rule implies (triple-table columns)."""

    name: str
    derive: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ConstraintRule:
    """``find(graph)`` returns ``focus`` (and optionally ``value``) of every node that breaks the rule."""

    name: str
    find: Callable[[DataFrame], DataFrame]
    path: str | None = None
    severity: str = "Violation"
    message: str | None = None


class RulesDidNotConverge(RuntimeError):
    """The triple rules still added triples after the allowed number of rounds."""


def apply_triple_rules(graph: DataFrame, rules: Sequence[TripleRule], max_rounds: int = 10) -> DataFrame:
    """The graph closed under the rules: the least superset that every rule adds nothing to."""
    if not rules:
        return graph
    ensure_checkpoint_dir(graph.sparkSession)
    current = graph.select(*TRIPLE_COLUMNS).dropDuplicates()
    for _ in range(max_rounds):
        derived = None
        for r in rules:
            t = r.derive(current).select(*TRIPLE_COLUMNS)
            derived = t if derived is None else derived.unionByName(t)
        new = derived.dropDuplicates().join(current, TRIPLE_COLUMNS, "left_anti").checkpoint()
        if new.isEmpty():
            return current
        current = current.unionByName(new).checkpoint()
    raise RulesDidNotConverge(f"rules still add triples after {max_rounds} rounds")


def added_by_rules(graph: DataFrame, rules: Sequence[TripleRule], max_rounds: int = 10) -> DataFrame:
    """Only the triples the rules add to ``graph``."""
    base = graph.select(*TRIPLE_COLUMNS).dropDuplicates()
    return apply_triple_rules(base, rules, max_rounds).join(base, TRIPLE_COLUMNS, "left_anti")


def check_rules(graph: DataFrame, rules: Sequence[ConstraintRule]) -> DataFrame:
    """One violation row per node (and value) that breaks a constraint rule; distinct rows."""
    out = None
    for r in rules:
        found = r.find(graph)
        value = F.col("value").cast("string") if "value" in found.columns else F.lit(None).cast("string")
        rows = found.select(
            F.lit(r.name).alias("rule"),
            F.col("focus").cast("string").alias("focus"),
            F.lit(r.path).cast("string").alias("path"),
            value.alias("value"),
            F.lit(r.severity).alias("severity"),
            F.lit(r.message).cast("string").alias("message"),
        )
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        return graph.sparkSession.createDataFrame([], ", ".join(f"{c} string" for c in RULE_VIOLATION_COLUMNS))
    return out.distinct()
