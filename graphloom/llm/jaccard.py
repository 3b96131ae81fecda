"""Link documents whose sets of word shingles are nearly the same.

Every set is a point: its shingles are hashed into groups, and the group counts
are the coordinates. Two sets share at most the sum of the smaller counts, so a
tree of bounding boxes over the points rules out most pairs without a look at
the shingles; the rest are compared shingle by shingle.

Points far too many for one tree are dealt out first. Shingles are also hashed
into slices, more of them than two linked sets can differ in, so linked sets
agree wholly in some slices. Sets that agree in a slice meet in one tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.components import connected_components
from graphloom.session import read_table, saved, small_side

GROUPS = 64
# Slices looked at, and how many of them may be passed over. A slice of two linked sets agrees with a
# probability of 0.4 or more, so 48 slices miss a link with a probability under 10^-10.
SLICES, PASSED_OVER = 56, 8
# A slice that more sets than this agree in is passed over where others remain.
CROWDED = 100
# Most sets of one tree that come from one slice or component; larger ones meet block by block.
BLOCK = 1000
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * ODD
    values = (values ^ (values >> np.uint64(29))) * ODD
    return values ^ (values >> np.uint64(32))


class WordHashes(dict):
    """The hash of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """The distinct hashed shingles of a text, sorted; A-Z count as lower case.

    A text with fewer words than a shingle gives one for all of them, a text without words none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    size = min(words, len(found))
    each = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    n = len(found) - size + 1 if found else 0
    line = np.full(n, size, np.uint64)
    for i in range(size):
        line = line * ODD + each[i : i + n]
    return np.unique(mixed(line))


def group_counts(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32)


def slice_keys(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each class of set sizes that a linked set may lie in: the class, slices to spare, a key for each slice.

    The larger of two linked sets names the class, and its bound the most
    shingles in which they can differ. Sets that equal each other in a slice
    have the same key there. Empty slices count as passed over, unless a set
    has too many of them.
    """
    size, below, top, number = len(shingles), 0, 8, 0
    # The larger set may have up to 100 / percent times as many shingles.
    while below * percent < size * 100:
        differ = 2 * top * (100 - percent) // (100 + percent)
        if top >= size and differ:
            count = 2 + differ + differ // 2
            at = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            sums = np.zeros(count, np.uint64)
            np.add.at(sums, at.astype(np.int64), mixed(shingles))
            spare = count - differ - 1 if count <= SLICES else PASSED_OVER
            sums = sums[:SLICES]
            keys = mixed(sums + np.arange(len(sums), dtype=np.uint64) * ODD + np.uint64(number))
            empty = int((sums == 0).sum())
            yield number, spare - empty, keys[sums > 0] if empty <= spare else keys
        below, top, number = top, top * 3 // 2, number + 1


def hashed_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """A row for each document and class: its set's size, digest, group counts and slice keys."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            out = []
            for doc, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
                found = shingle_set(text, words, hashes)
                node = np.uint64(xxhash.xxh64_intdigest(found.tobytes())).astype(np.int64)
                own = (doc, key, len(found), node)
                classes = list(slice_keys(found, percent)) or [(-1, 0, np.zeros(0, np.uint64))]
                counts = group_counts(found).tobytes()
                for i, (number, spare, keys) in enumerate(classes):
                    out.append((*own, None if i else counts, number, spare, keys.view(np.int64)))
            yield pd.DataFrame(out, columns=["doc_id", "text_key", "n", "node", "counts", "class", "spare", "keys"])

    # Ids travel as text: pandas would turn a column with nulls into floats.
    keyed = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInPandas(
        rows, "doc_id string, text_key long, n long, node long, counts binary, class int, spare int, keys array<long>"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))


class BoxTree:
    """An R-tree over group counts: each box holds the largest counts and the smallest set size below it."""

    def __init__(self, counts: np.ndarray, percent: int, fan: int = 32):
        self.size, self.percent, self.fan = counts.sum(axis=1, dtype=np.int64), percent, fan
        self.order = np.lexsort((counts[:, 0], self.size))
        self.counts = counts
        self.levels = [(counts[self.order], self.size[self.order])]
        while len(self.levels[-1][0]) > fan:
            high, low = self.levels[-1]
            starts = np.arange(0, len(high), fan)
            self.levels.append((np.maximum.reduceat(high, starts), np.minimum.reduceat(low, starts)))

    def near(self, point: int) -> np.ndarray:
        """Points that may share enough with this one, by the sum of the smaller counts."""
        own, size = self.counts[point], self.size[point]
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            high, low = self.levels[depth]
            shared = np.minimum(high[at], own).sum(axis=1, dtype=np.int64)
            at = at[(100 + self.percent) * shared >= self.percent * (size + low[at])]
            if depth:
                at = (at[:, None] * self.fan + np.arange(self.fan)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


def spanning_links(tree: BoxTree, check: Callable[[int, np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all linked points, at most one for each point.

    A point that was reached is not looked for again, so a large group of
    copies costs few searches.
    """
    waiting, left = np.ones(len(tree.size), bool), len(tree.size)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(len(waiting)):
        if not waiting[start]:
            continue
        waiting[start], left, queue = False, left - 1, [start]
        while queue and left:
            point = queue.pop()
            found = tree.near(point)
            found = found[waiting[found]]
            if check and len(found):
                found = found[check(point, found)]
            waiting[found], left = False, left - len(found)
            queue.extend(found.tolist())
            a.append(np.full(len(found), point))
            b.append(found)
    return np.concatenate(a), np.concatenate(b)


def in_blocks(rows: DataFrame, group: str, size: str) -> DataFrame:
    """Add ``shard`` and ``part``, so that any two rows of a group meet in a part of bounded size.

    A shard holds many small parts or one large one. Groups of over ``BLOCK``
    rows are cut into blocks, and every two blocks meet in a part.
    """
    shards = max(32, rows.count() // 20_000)
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.col("_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    met = rows.withColumn("_blocks", blocks).withColumn("_own", own).withColumn("_other", other)
    part = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    shard = F.when(F.col("_blocks") == 1, F.pmod("part", F.lit(shards))).otherwise(F.col("part"))
    return met.withColumn("part", part).withColumn("shard", shard).drop("_blocks", "_own", "_other", size, group)


def link_parts(rows: pd.DataFrame, percent: int, exact: bool) -> pd.DataFrame:
    """The spanning links of every part of a shard; ``data`` holds group counts, or shingles if ``exact``."""
    out = []
    node = rows["node"].to_numpy(np.int64)
    _, place = np.unique(rows["part"].to_numpy(np.int64), return_inverse=True)
    for members in np.split(np.argsort(place, kind="stable"), np.cumsum(np.bincount(place))[:-1]):
        if len(members) < 2:
            continue
        data = [rows["data"].iat[i] for i in members]
        if exact:
            sets = [np.frombuffer(x, np.uint64) for x in data]
            tree = BoxTree(np.array([group_counts(x) for x in sets]), percent)

            def check(point: int, found: np.ndarray, sets=sets) -> np.ndarray:
                own, all_others = sets[point], np.concatenate([sets[i] for i in found])
                at = np.minimum(np.searchsorted(own, all_others), len(own) - 1)
                sizes = np.array([len(sets[i]) for i in found])
                shared = np.add.reduceat((own[at] == all_others).astype(np.int64), np.cumsum(sizes) - sizes)
                return 100 * shared >= percent * (len(own) + sizes - shared)

            a, b = spanning_links(tree, check)
        else:
            a, b = spanning_links(BoxTree(np.frombuffer(b"".join(data), np.int32).reshape(-1, GROUPS), percent))
        out.append(pd.DataFrame({"a": node[members[a]], "b": node[members[b]]}))
    return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")


def candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets whose group counts let them be alike."""
    keys = sets.where("class >= 0").dropDuplicates(["node", "class"]).select("node", "class", "spare", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("held"), F.min("node").alias("lo"), F.max("node").alias("hi"))
    shared = shared.where("lo <> hi").select("key", "held")
    met = saved(keys.join(shared, "key"), "shared-slices")
    crowded = F.col("held") > CROWDED
    # Sets with too many crowded slices keep them all; so any two linked sets still share a slice.
    full = met.where(crowded).groupBy("node", "class", "spare").count().where("count > spare").select("node", "class")
    large = met.where(crowded).join(full, ["node", "class"], "left_semi").select("key", "node", "held")
    # Most slices that two sets share name the same few sets: one meeting is enough.
    lists = met.where(~crowded).groupBy("key").agg(F.array_sort(F.collect_set("node")).alias("nodes"))
    lists = lists.select("nodes").where(F.size("nodes") > 1).distinct()
    small = lists.select(F.xxhash64("nodes").alias("key"), F.explode("nodes").alias("node"), F.lit(1).cast("long").alias("held"))
    meetings = saved(small.unionByName(large), "slice-meetings")
    points = sets.where("counts is not null").select("node", F.col("counts").alias("data")).dropDuplicates(["node"])
    parts = in_blocks(meetings, "key", "held").join(points, "node")
    return parts.groupBy("shard").applyInPandas(lambda rows: link_parts(rows, percent, exact=False), "a long, b long")


def similar_groups(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when they share at least ``percent`` of all the distinct
    shingles that either has; ``component_id`` is the smallest id that links
    reach. Equal sets are one point, so copies cost nothing. Null texts and
    texts without words link with nothing. A null id never names a group
    unless all its ids are null. Rows that repeat an id are placed one by one;
    other columns are ignored.
    """
    sets = saved(hashed_sets(docs, words, percent), "shingle-sets")
    rows = sets.where("counts is not null").select("doc_id", "text_key", "n", "node")
    likely = connected_components(candidate_links(sets, percent))
    likely = likely.unionByName(likely.select(F.col("component").alias("node"), "component").distinct())
    sizes = likely.groupBy("component").agg(F.count("*").alias("held"))
    likely = saved(likely.join(sizes, "component"), "likely-groups")

    # Only sets with a likely partner are read again, each from one of its documents.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    chosen = rows.join(likely.select("node"), "node", "left_semi").groupBy("node").agg(first)
    chosen = small_side(chosen.select("node", F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    same = texts["doc_id"].eqNullSafe(chosen["_id"]) & (F.xxhash64(texts["text"]) == chosen["_key"])

    def read_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            data = [shingle_set(text, words, hashes).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "data": data})

    full = texts.join(chosen, same).select("node", "text").mapInPandas(read_sets, "node long, data binary")
    full = saved(full.dropDuplicates(["node"]), "likely-sets")
    parts = in_blocks(likely, "component", "held").join(full, "node")
    links = parts.groupBy("shard").applyInPandas(lambda rows: link_parts(rows, percent, exact=True), "a long, b long")
    found = connected_components(links)

    points = rows.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    placed = saved(points.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "set-groups")
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(named, "component").select("node", "component_id")
    alone: Column = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(named, "node", "left").select("doc_id", F.col("n").alias("n_shingles"), alone.alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document by shared 4-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
