"""Group near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.vantage import VantageTree, link_within
from graphloom.operators.components import connected_components
from graphloom.session import read_table, saved

SEED = 42
BLOCK = 1 << 18


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Letters A-Z count as lower case.  Fewer words than a shingle form one
    shingle; a text without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = [hashed(line[a:b], SEED) for a, b in zip(starts[at : at + BLOCK], ends[at : at + BLOCK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
            yield pd.Series(values.view(np.int64))

    return simhash(text)


def linked_fingerprints(prints: DataFrame, distance: int = 3, shard_rows: int = 40_000, sample_rows: int = 20_000) -> DataFrame:
    """Pairs that connect all distinct fingerprints within ``distance`` bits.

    Two fingerprints that near each other agree up to half the distance in
    their upper or lower half.  For each half a vantage-point tree, built from
    ``sample_rows`` fingerprints, splits all of them into shards of about
    ``shard_rows``.  A fingerprint also visits the later shards that may hold
    a partner across a boundary.  Every shard returns at most one pair for
    each of its fingerprints, never all pairs of a group.
    """
    total = prints.count()
    depth = max(0, math.ceil(math.log2(max(1, total) / shard_rows)))
    some = prints.where(F.pmod(F.xxhash64("fp"), F.lit(1 << 30)) < F.lit(int(2**30 * min(1.0, sample_rows / max(1, total)))))
    sample = np.array([r.fp for r in some.select("fp").limit(2 * sample_rows).collect()], np.int64).view(np.uint64)
    reach = distance // 2
    trees = [VantageTree(sample, depth, shift, 32, seed=shift + 1) for shift in (0, 32)]

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fp"].to_numpy(np.int64).view(np.uint64)
            for half, tree in enumerate(trees):
                home = tree.home(values)
                row, leaf = tree.visits(values, reach)
                met = leaf >= home[row]
                row, leaf = row[met], leaf[met]
                yield pd.DataFrame(
                    {"half": half, "leaf": leaf, "fp": values[row].view(np.int64), "home": leaf == home[row]}
                )

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        values, home = shard["fp"].to_numpy(np.int64).view(np.uint64), shard["home"].to_numpy(bool)
        a, b = link_within(values[home], values[~home], distance, 32 * int(shard["half"].iloc[0]), 32, reach)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    spread = prints.select("fp").mapInPandas(shards, "half int, leaf long, fp long, home boolean")
    return spread.groupBy("half", "leaf").applyInPandas(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id that links reach.  Equal
    fingerprints are searched once, so copies cost no pairs.  Texts without
    words share the fingerprint 0.  A null id never names a group unless all
    its ids are null.
    """
    rows = saved(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fp")), "fingerprints")
    prints = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = connected_components(linked_fingerprints(prints, distance))
    members = saved(
        prints.join(found, prints["fp"] == found["node"], "left").select(
            "fp", "first_id", F.coalesce("component", "fp").alias("component")
        ),
        "fingerprint-components",
    )
    first = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(first, "component").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    A row is named by its id and its text, so different texts that share an id
    are judged apart, and rows without an id take part (they come last).  Only
    the names of dropped rows meet the table again, so its texts move only if
    there are many of them.  Of rows that repeat both id and text, one stays.
    """
    unnamed = F.col("doc_id").isNull()
    name = F.struct(
        unnamed.alias("unnamed"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64("text").alias("text")
    )
    groups = near_duplicate_groups(docs.select(name.alias("doc_id"), "text"), shingle, distance)
    counted = groups.groupBy(F.col("doc_id").alias("_row")).agg(F.count("*").alias("rows"), F.min("component_id").alias("first"))
    marked = saved(counted.where("rows > 1 or _row <> first"), "near-duplicates")
    repeated = marked.where("_row = first").select("_row")
    rows = docs.withColumn("_row", name)
    single = rows.join(marked.select("_row"), "_row", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return single
    row = F.struct(*[F.col(c) for c in docs.columns])
    one = rows.join(repeated, "_row", "left_semi").groupBy("_row").agg(F.first(row).alias("row"))
    return single.unionByName(one.select("row.*"))
