"""Canonical form of a graph: equal graphs give equal lines, whatever their blank node labels.

Labels follow the W3C standard RDF Dataset Canonicalization (RDFC-1.0) with SHA-256.
Blank nodes that their own triples tell apart are hashed, sorted and numbered
by Spark alone.  The others are told apart by the blank nodes around them.
Numbering one of them numbers its whole connected component at once, so the
components don't depend on each other and are labelled in parallel.
"""

from __future__ import annotations

import sys
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom import vocab as V
from graphloom.operators.components import connected_components
from graphloom.operators.records import ranked_page
from graphloom.session import saved, small_side
from graphloom.sinks.rdf import iri_text

# Characters with short escapes; all other control characters and U+FFFE and U+FFFF are written as \uXXXX.
SHORT = {"\\": "\\\\", '"': '\\"', "\b": "\\b", "\t": "\\t", "\n": "\\n", "\f": "\\f", "\r": "\\r"}
ESCAPED = SHORT | {chr(c): f"\\u{c:04X}" for c in [*range(0x20), 0x7F, 0xFFFE, 0xFFFF] if chr(c) not in SHORT}
NEEDS_ESCAPE = r'[\x00-\x1f\x7f"\\\x{fffe}\x{ffff}]'

# Lines of the canonical text that are packed together for its hash.
BLOCK_LINES = 10_000


class TooAlike(RuntimeError):
    """Blank nodes cannot be told apart within the allowed number of steps."""


def arrangements(kinds: dict[object, list[str]]) -> Iterator[list[str]]:
    """Every order of the nodes, but for orders that only swap nodes of one kind."""
    if len(kinds) < 2:
        yield [node for nodes in kinds.values() for node in nodes]
        return
    for kind, (first, *rest) in kinds.items():
        left = {k: nodes for k, nodes in kinds.items() if k != kind} | ({kind: rest} if rest else {})
        for tail in arrangements(left):
            yield [first, *tail]


class Component:
    """Blank nodes that are linked to each other and that their own triples don't tell apart.

    ``hashes`` has the hash of each node's own triples.  ``links`` has, for
    each node, the place (``s`` or ``o``), predicate and name of the blank
    nodes in its triples, and ``known`` the labels of those outside the component.
    """

    def __init__(self, hashes: dict[str, str], links: dict[str, list[tuple]], known: dict[str, str], most_steps: int):
        self.hashes, self.links, self.known, self.steps = hashes, links, known, most_steps

    def labelled(self) -> tuple[str, str, list[str]]:
        """The least hash of a node, the least hash of its surroundings, and all nodes in order."""
        least = min(self.hashes.values())
        starts = [node for node, digest in self.hashes.items() if digest == least]
        # Equal nodes with equal links can be swapped; one of them is enough.
        starts = {self.kind(node): node for node in starts}.values()
        digest, names = min((self.surroundings(node, {node: "b0"}) for node in starts), key=lambda found: found[0])
        return least, digest, list(names)

    def kind(self, node: str) -> tuple:
        return self.hashes[node], tuple(sorted(self.links[node]))

    def surroundings(self, node: str, names: dict[str, str]) -> tuple[str, dict[str, str]]:
        """Hash the blank nodes around ``node``, naming new ones in the order of the least path."""
        near = defaultdict(list)
        for place, predicate, other in self.links[node]:
            name = self.known.get(other) or names.get(other)
            near[digest_of(f"{place}<{predicate}>" + (f"_:{name}" if name else self.hashes[other]))].append(other)
        told = []
        for key in sorted(near):
            kinds = defaultdict(list)
            for other in near[key]:
                new = len(near[key]) > 1 and other not in self.known and other not in names
                kinds[self.kind(other) if new else other].append(other)
            least = None
            for order in arrangements(kinds):
                found = self.path(order, names if len(kinds) == 1 else dict(names))
                if least is None or found[0] < least[0]:
                    least = found
            path, names = least
            told += [key, path]
        return digest_of("".join(told)), names

    def path(self, order: list[str], names: dict[str, str]) -> tuple[str, dict[str, str]]:
        """Walk on from the nodes in the given order."""
        self.steps -= 1
        if self.steps < 0:
            raise TooAlike(f"too many blank nodes around {order[0]} are alike")
        new = [other for other in order if other not in self.known and other not in names]
        names.update({other: f"b{number}" for number, other in enumerate(new, len(names))})
        path = ["_:" + (self.known.get(other) or names[other]) for other in order]
        for other in new:
            digest, names = self.surroundings(other, names)
            path.append(f"_:{names[other]}<{digest}>")
        return "".join(path), names


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def escaped(value: Column) -> Column:
    plain = reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), ESCAPED.items(), value)
    return F.when(value.rlike(NEEDS_ESCAPE), plain).otherwise(value)


def written_terms(triples: DataFrame) -> DataFrame:
    """Terms as canonical text; blank nodes are in ``s_node`` and ``o_node``, with null text."""
    suffix = (
        F.when(F.col("o_lang") != "", F.concat(F.lit("@"), "o_lang"))
        .when(F.col("o_datatype").isin("", V.XSD_STRING), "")
        .otherwise(F.concat(F.lit("^^<"), iri_text(F.col("o_datatype")), F.lit(">")))
    )
    blank_s, blank_o = F.col("s").startswith("_:"), F.col("o_kind") == "bnode"

    def bracketed(c: str) -> Column:
        return F.concat(F.lit("<"), iri_text(F.col(c)), F.lit(">"))

    return triples.select(
        F.when(blank_s, F.col("s")).alias("s_node"),
        F.when(~blank_s, bracketed("s")).alias("s_text"),
        F.col("p"),
        F.when(blank_o, F.col("o")).alias("o_node"),
        F.when(F.col("o_kind") == "iri", bracketed("o"))
        .when(~blank_o, F.concat(F.lit('"'), escaped(F.col("o")), F.lit('"'), suffix))
        .alias("o_text"),
    )


def statement(s: Column, o: Column) -> Column:
    return F.concat(s, F.lit(" <"), iri_text(F.col("p")), F.lit("> "), o, F.lit(" ."))


def own_hashes(blank: DataFrame) -> DataFrame:
    """``node`` and the ``hash`` of its own triples, in which all other blank nodes look alike."""

    def seen(end: str) -> Column:
        mark = F.when(F.col(f"{end}_node") == F.col("node"), "_:a").otherwise("_:z")
        return F.when(F.col(f"{end}_node").isNull(), F.col(f"{end}_text")).otherwise(mark)

    nodes = F.explode(F.array_distinct(F.array_compact(F.array("s_node", "o_node"))))
    lines = blank.withColumn("node", nodes).select("node", F.concat(statement(seen("s"), seen("o")), F.lit("\n")).alias("line"))
    return lines.groupBy("node").agg(F.sha2(F.array_join(F.array_sort(F.collect_list("line")), ""), 256).alias("hash"))


def labelled_components(alike: DataFrame, blank: DataFrame, known: DataFrame, most_steps: int) -> DataFrame:
    """Order the blank nodes of ``alike`` (``node``, ``hash``) by their surroundings: ``node`` and sort keys."""
    both = blank.where("s_node <> o_node")
    links = both.select(F.col("s_node").alias("node"), F.lit("o").alias("place"), "p", F.col("o_node").alias("other")).union(
        both.select("o_node", F.lit("s"), "p", "s_node")
    )
    links = links.join(alike, "node", "left_semi").join(known.withColumnRenamed("node", "other"), "other", "left")
    links = saved(links.select("node", "place", "p", "other", "label"), "blank-links")
    groups = connected_components(links.where("label is null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    near = links.groupBy("node").agg(F.collect_list(F.struct("place", "p", "other", "label")).alias("links"))
    members = (
        alike.join(near, "node", "left")
        .join(groups, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("component"))
        .agg(F.collect_list(F.struct("node", "hash", "links")).alias("nodes"))
    )

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A walk is as deep as the longest chain of blank nodes.
        sys.setrecursionlimit(1 << 30)
        for batch in batches:
            found = []
            for component, nodes in zip(*(column.to_pylist() for column in batch.columns)):
                links = {n["node"]: [(x["place"], x["p"], x["other"]) for x in n["links"] or ()] for n in nodes}
                known = {x["other"]: x["label"] for n in nodes for x in n["links"] or () if x["label"]}
                hashes = {n["node"]: n["hash"] for n in nodes}
                found.append((component, *Component(hashes, links, known, most_steps).labelled()))
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(found, columns=["component", "hash", "around", "nodes"]), preserve_index=False
            )

    ordered = members.mapInArrow(label, "component string, hash string, around string, nodes array<string>")
    return ordered.select("hash", "around", "component", F.posexplode("nodes").alias("place", "node"))


def canonical_lines(triples: DataFrame, most_steps: int = 1_000_000) -> DataFrame:
    """The canonical N-Quads lines of a triple table, numbered from 1: ``line_no`` and ``line``.

    ``triples`` is a set.  An empty graph gives no lines.  All triples of one
    blank node are hashed in one task, and so is each connected component of
    blank nodes that their own triples don't tell apart.  Some made-up graphs
    would need endless comparisons of such nodes; beyond ``most_steps`` in
    one component the job fails with :class:`TooAlike`.
    """
    graph = saved(written_terms(triples), "written-terms")
    blank = graph.where("s_node is not null or o_node is not null")
    hashes = saved(own_hashes(blank), "blank-hashes")
    alone = hashes.groupBy("hash").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")

    def label(offset: int) -> Column:
        return F.concat(F.lit("c14n"), (F.col("rank") - 1 + offset).cast("string")).alias("label")

    labels = saved(ranked_page(alone.select("hash", "node"), ["hash"]).select("node", label(0)), "blank-labels")
    alike = hashes.join(labels, "node", "left_anti")
    if not alike.isEmpty():
        ordered = saved(labelled_components(alike, blank, labels, most_steps), "alike-nodes")
        ranked = ranked_page(ordered, ["hash", "around", "component", "place"])
        labels = labels.union(ranked.select("node", label(labels.count())))
    names = small_side(labels)
    for end in "so":
        name = names.select(F.col("node").alias(f"{end}_node"), F.concat(F.lit("_:"), "label").alias(f"{end}_name"))
        blank = blank.join(name, f"{end}_node", "left")
    blank = blank.select(statement(F.coalesce("s_text", "s_name"), F.coalesce("o_text", "o_name")).alias("line"))
    plain = graph.where("s_node is null and o_node is null").select(statement(F.col("s_text"), F.col("o_text")).alias("line"))
    return ranked_page(plain.union(blank), ["line"]).select(F.col("rank").alias("line_no"), "line")


def write_canonical(lines: DataFrame, path: str) -> DataFrame:
    """Write canonical lines in order, with the hash of the graph; return the written lines.

    ``path`` gets the table ``lines``, the text files ``graph`` and a one-line
    JSON file in ``summary`` with ``sha256``, the hash of all text in order.
    Such a hash has to see the text from start to end, so one task reads it
    all, in compressed blocks of :data:`BLOCK_LINES` lines that many tasks
    made; it unpacks one block at a time.
    """
    spark = lines.sparkSession
    lines.write.parquet(f"{path}/lines")
    written = spark.read.schema(lines.schema).parquet(f"{path}/lines")
    written.orderBy("line_no").select("line").write.text(f"{path}/graph")

    def packed(block: pd.DataFrame) -> pd.DataFrame:
        text = "".join(line + "\n" for line in block.sort_values("line_no")["line"])
        return pd.DataFrame({"block": block["block"].iloc[:1], "text": [zlib.compress(text.encode())]})

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = sha256()
        for batch in batches:
            for text in batch["text"]:
                state.update(zlib.decompress(text))
        yield pd.DataFrame({"sha256": [state.hexdigest()]})

    number = F.floor((F.col("line_no") - 1) / F.lit(BLOCK_LINES)).alias("block")
    blocks = written.select(number, "line_no", "line").groupBy("block").applyInPandas(packed, "block long, text binary")
    one = saved(blocks, "packed-lines").repartition(1).sortWithinPartitions("block").select("text")
    one.mapInPandas(digest, "sha256 string").write.json(f"{path}/summary")
    return written
