"""How far the sources of a language differ in their words.

Terms and sources span a count matrix that is mostly empty. It is kept as a
quadtree of its non-empty squares, and two sources are compared by walking
the tree for both at once: a square that is empty for both has one price per
pair, so its width alone is noted; only squares with counts are looked into.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.tokens import term_bytes, terms
from graphloom.session import read_table, saved

TERMS = term_bytes(digits=False)
# Added to every count, so that a missing term has a share too.
SMOOTHING = 5
LEAF = 8
HELD_TERMS = 400_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the number of ``docs`` that hold it.

    Each task adds up its own documents; a term may have several rows.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for (lang, source), (n, docs) in held.items():
                names = [t.decode("utf-8") for t in n]
                if names:
                    yield pd.DataFrame(
                        {"lang": lang, "source": source, "term": names, "n": list(n.values()), "docs": [docs[t] for t in n]}
                    )
            held.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                n, docs = held.setdefault((lang, source), (Counter(), Counter()))
                found = terms(text, TERMS)
                n.update(found)
                docs.update(set(found))
            if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
                yield from rows()
        yield from rows()

    return docs.select("lang", "source", "text").mapInPandas(
        count, "lang string, source string, term string, n long, docs long"
    )


def term_matrix(docs: DataFrame, min_docs: int) -> DataFrame:
    """How often each source uses the terms that ``min_docs`` documents of its language hold.

    Columns are ``lang``, ``source``, ``term``, ``n`` and ``lang_n``, the count in the whole language.
    """
    # One shuffle by term serves both sums; most terms are rare and end here.
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    counts = counts.withColumn("lang_n", F.sum("n").over(term)).withColumn("docs", F.sum("docs").over(term))
    return counts.where(F.col("docs") >= min_docs).drop("docs")


def share(count: Column, total: Column) -> Column:
    """1 + floor(10^9 * count / total), exact for counts up to 10^15: three digits at a time."""
    whole, left = F.expr("0L"), count.cast("long")
    for _ in range(3):
        left = left * F.lit(1000)
        whole, left = whole * F.lit(1000) + F.call_function("div", left, total), left % total
    return whole + 1


class Quadtree:
    """The non-empty squares of a table of shares, at every level, over ``rows`` x ``columns`` cells."""

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, empty: np.ndarray, columns: int):
        self.rows, self.columns = len(empty), columns
        self.across = -(-columns // LEAF)
        self.levels = max(0, int(max(self.across, -(-self.rows // LEAF)) - 1).bit_length())
        leaf = (row // LEAF) * self.across + column // LEAF
        self.filled = [np.unique(leaf)]
        for level in range(1, self.levels + 1):
            r, c = np.divmod(self.filled[0], self.across)
            self.filled.append(np.unique((r >> level) * self.across + (c >> level)))
        # Shares of the non-empty leaves; cells without a count hold the row's empty share.
        self.empty = np.concatenate([empty, np.zeros(-self.rows % LEAF, np.int64)])
        r, c = np.divmod(self.filled[0], self.across)
        self.cells = self.blank(r, c)
        self.cells[np.searchsorted(self.filled[0], leaf), row % LEAF, column % LEAF] = value

    def blank(self, r: np.ndarray, c: np.ndarray) -> np.ndarray:
        """Leaves without counts; columns beyond the table hold 0."""
        inside = c[:, None] * LEAF + np.arange(LEAF) < self.columns
        return self.empty.reshape(-1, LEAF)[r][:, :, None] * inside[:, None, :]

    def holds(self, level: int, r: np.ndarray, c: np.ndarray) -> np.ndarray:
        return np.isin(r * self.across + c, self.filled[level])

    def leaves(self, r: np.ndarray, c: np.ndarray) -> np.ndarray:
        key = r * self.across + c
        at = np.minimum(np.searchsorted(self.filled[0], key), len(self.filled[0]) - 1)
        known = self.filled[0][at] == key
        return np.where(known[:, None, None], self.cells[at], self.blank(r, c))

    def differences(self) -> np.ndarray:
        """The summed absolute difference of every two rows (a row against a later one)."""
        size = len(self.empty)
        total = np.zeros((size // LEAF, size // LEAF, LEAF, LEAF), np.int64)
        # Per level, how many columns two blocks of rows both lack.
        lacking = [np.zeros((-(-size // (LEAF << level)),) * 2, np.int64) for level in range(self.levels + 1)]
        stack = [(self.levels, *np.zeros((3, 1), np.int64))] if self.columns else []
        while stack:
            level, a, b, c = stack.pop()
            if len(a) > 1 << 14:
                half = len(a) // 2
                stack += [(level, a[:half], b[:half], c[:half]), (level, a[half:], b[half:], c[half:])]
                continue
            filled = self.holds(level, a, c) | self.holds(level, b, c)
            side = LEAF << level
            np.add.at(lacking[level], (a[~filled], b[~filled]), np.minimum(side, self.columns - c[~filled] * side))
            a, b, c = a[filled], b[filled], c[filled]
            if level:
                down = [(2 * a + i, 2 * b + j, 2 * c + k) for i in (0, 1) for j in (0, 1) for k in (0, 1)]
                a, b, c = (np.concatenate(x) for x in zip(*down))
                side = LEAF << (level - 1)
                inside = (a <= b) & (b * side < self.rows) & (c * side < self.columns)
                stack.append((level - 1, a[inside], b[inside], c[inside]))
            elif len(a):
                apart = np.zeros((len(a), LEAF, LEAF), np.int64)
                left, right = self.leaves(a, c), self.leaves(b, c)
                for column in range(LEAF):
                    apart += np.abs(left[:, :, None, column] - right[:, None, :, column])
                np.add.at(total, (a, b), apart)
        row = np.arange(size)
        width = sum(x[np.ix_(row // (LEAF << level), row // (LEAF << level))] for level, x in enumerate(lacking))
        priced = width * np.abs(self.empty[:, None] - self.empty[None, :])
        return (total.transpose(0, 2, 1, 3).reshape(size, size) + priced)[: self.rows, : self.rows]


def source_pairs(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``, their summed difference.

    ``cells`` has ``block``, ``term`` and ``p`` of the counted terms, ``groups``
    has ``blocks`` and ``empty``, the share of terms that the group lacks. A
    block holds some of a language's terms for all its sources; every block
    gives one row for each pair, and the rows are added up.
    """

    def compare(cells: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("source")
        names = groups["source"].to_numpy(object)
        place = {name: i for i, name in enumerate(names)}
        column, known = pd.factorize(cells["term"])
        row = cells["source"].map(place).to_numpy(np.int64)
        tree = Quadtree(row, column, cells["p"].to_numpy(np.int64), groups["empty"].to_numpy(np.int64), len(known))
        apart = tree.differences()
        a, b = np.triu_indices(len(names), 1)
        lang = groups["lang"].to_numpy(object)[a]
        return pd.DataFrame({"lang": lang, "a": names[a], "b": names[b], "value": apart[a, b]})

    spread = groups.select("lang", "source", "empty", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    parts = cells.groupBy("lang", "block").cogroup(spread.groupBy("lang", "block")).applyInPandas(
        compare, "lang string, a string, b string, value long"
    )
    pairs = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("of")
    return pairs.select("lang", both, "value").select("lang", "of.source", "of.item", "value")


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50, block_cells: int = 50_000) -> DataFrame:
    """Compare every source of a language with its other sources and with the whole language.

    A language keeps the terms that at least ``min_docs`` of its documents
    hold. Rows of part ``pair`` give the summed difference of the term shares
    to each other source; rows of part ``term`` give the ``top`` terms that a
    source uses more than its language does, with the excess. Shares are in
    billionths. Null texts, languages and sources count as ''. Sources without
    terms are compared too; a language without kept terms has differences of 0.
    Repeated rows count each; other columns are ignored.
    """
    blank = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    cells = saved(term_matrix(blank, min_docs), "term-matrix")
    langs = cells.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    own = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("filled"))
    groups = blank.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(langs, "lang", "left")
    zero, lang = F.lit(0).cast("long"), Window.partitionBy("lang")
    groups = groups.select(
        "lang",
        "source",
        *[F.coalesce(c, zero).alias(c) for c in ("total", "v", "lang_total")],
        # Every block gives a row for each pair, so blocks hold no fewer cells than there are pairs.
        (F.sum(F.coalesce("filled", zero)).over(lang) / F.greatest(F.lit(block_cells), F.pow(F.count("*").over(lang), F.lit(2))) + 1)
        .cast("int")
        .alias("blocks"),
    )
    smoothed = F.col("total") + SMOOTHING * F.col("v")
    groups = saved(groups.withColumn("empty", F.when(F.col("v") > 0, share(F.lit(SMOOTHING), smoothed)).otherwise(zero)), "groups")

    shares = cells.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"),
        share(F.col("n") + SMOOTHING, smoothed).alias("p"),
        share(F.col("lang_n") + SMOOTHING, F.col("lang_total") + SMOOTHING * F.col("v")).alias("q"),
    )
    shares = saved(shares, "term-shares")
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(shares.drop("q"), groups).withColumn("rank", F.row_number().over(first))
    more = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    more = more.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(more.withColumn("part", F.lit("term")).select(columns))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
