"""Ranked lexical search: the best documents for each of many queries, by sequential reads alone.

Documents are split over the tasks. Each task keeps, for its own documents,
one posting list per query term, sorted by impact (what a posting adds to a
score). A query reads its lists from the top and keeps a lower and an upper
score for every document, until the best ones and their scores are certain.
The best of all tasks are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.tokens import term_bytes, terms
from graphloom.session import read_table, saved

TERMS = term_bytes()
POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"


@dataclass(frozen=True)
class Queries:
    """A block of queries: the number of each term, and per query its terms and their repeats."""

    numbers: dict[bytes, int]
    wanted: list[tuple[np.ndarray, np.ndarray]]


def read_queries(texts: list[str | None]) -> Queries:
    numbers: dict[bytes, int] = {}
    wanted = []
    for text in texts:
        ids = [numbers.setdefault(t, len(numbers)) for t in terms(text, TERMS)]
        wanted.append(np.unique(np.array(ids, np.int64), return_counts=True))
    return Queries(numbers, wanted)


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and how often it holds each of the numbered ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = max(1, len(numbers))
        for batch in batches:
            sizes, keys = [], [np.zeros(0, np.int64)]
            for row, text in enumerate(batch.column("text")):
                words = terms(text.as_py(), TERMS)
                ids = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
                sizes.append(len(words))
                keys.append(row * width + ids[ids >= 0])
            held, counts = np.unique(np.concatenate(keys), return_counts=True)
            offsets = np.searchsorted(held, np.arange(len(sizes) + 1) * width).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array((held % width).astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32))),
                ],
                names=["doc_id", "n", "terms", "counts"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, POSTINGS)


def best(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best of ``size``, with their exact scores.

    ``lists`` holds per term the documents' positions and impacts, largest
    impact first. Each round reads every list down to half the impact of the
    round before. A document's lower score is what it was seen to hold; its
    upper score adds the next impact of every list it was not yet seen in.
    Once no unseen document can reach the ``k``-th lower score, only documents
    whose upper score does are followed, down to the ends of the lists where
    need be. Documents that tie with the ``k``-th best are all returned.
    """
    lower, seen = np.zeros(size, np.int64), np.zeros((len(lists), size), bool)
    at, rest = [0] * len(lists), np.array([impact[0] for _, impact in lists], np.int64)
    level = int(rest.max(initial=0))
    alive = None
    while level:
        level //= 2
        for i, (where, impact) in enumerate(lists):
            end = len(impact) - int(np.searchsorted(impact[::-1], level, "right"))
            if end > at[i]:
                # A list names a document once, so plain indexing adds every impact.
                lower[where[at[i] : end]] += impact[at[i] : end]
                seen[i, where[at[i] : end]] = True
                at[i] = end
            rest[i] = impact[end] if end < len(impact) else 0
        least = max(1, int(np.partition(lower, -k)[-k])) if size >= k else 1
        if rest.sum() >= least and rest.any():
            continue
        if alive is None:
            alive = np.nonzero(lower > 0)[0]
        upper = lower[alive] + rest @ ~seen[:, alive]
        alive = alive[upper >= least]
        if (lower[alive] == lower[alive] + rest @ ~seen[:, alive]).all():
            break
    alive = np.nonzero(lower > 0)[0] if alive is None else alive
    return alive, lower[alive]


def search(docs: DataFrame, queries: list[str | None], k: int = 20, block: int = 4_000_000) -> DataFrame:
    """The ``k`` best documents for each query: ``query`` (its position), ``rank``, ``doc_id`` and ``score``.

    Rare terms weigh more, and repeats of a term in a document add less and
    less, the sooner the longer the document is. All scores are integers, so
    reruns agree; equal scores rank by id, null ids last. Only scores above 0
    count. Texts without terms match nothing; repeated rows rank one by one.
    Tasks search blocks of about ``block`` postings.
    """
    asked = read_queries(queries)
    found = saved(postings(docs, asked.numbers), "postings")
    with_terms, length = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row for each query term at most.
    holding = {r[0]: r[1] for r in found.select(F.explode("terms").alias("t")).groupBy("t").count().collect()}
    weight = np.array(
        [math.floor(1000 * math.log((2 * with_terms + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(asked.numbers))],
        np.int64,
    )

    def ranked(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        doc, n = table.column("doc_id"), table.column("n").to_numpy()
        place = doc.fill_null(np.iinfo(np.int64).max).to_numpy()
        lists = table.column("terms").combine_chunks()
        term = lists.flatten().to_numpy().astype(np.int64)
        count = table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        where = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
        damping = 75 + (25 * n * with_terms) // max(1, length)
        impact = weight[term] * ((1_000_000_000 * count) // (1000 * count + 12 * damping[where]))
        order = np.lexsort((-impact, term))
        order = order[impact[order] > 0]
        where, impact = where[order], impact[order]
        starts = np.searchsorted(term[order], np.arange(len(weight) + 1))
        rows, scores, numbers = [], [], []
        for number, (ids, repeats) in enumerate(asked.wanted):
            own = [
                (where[starts[t] : starts[t + 1]], impact[starts[t] : starts[t + 1]] * r)
                for t, r in zip(ids, repeats)
                if starts[t] < starts[t + 1]
            ]
            if own:
                at, score = best(own, len(n), k)
                first = np.lexsort((place[at], -score))[:k]
                rows.append(at[first])
                scores.append(score[first])
                numbers.append(np.full(len(first), number))
        if not rows:
            rows, scores, numbers = ([np.zeros(0, np.int64)] for _ in range(3))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate(numbers).astype(np.int32)),
                doc.take(pa.array(np.concatenate(rows))).combine_chunks().cast(pa.int64()),
                pa.array(np.concatenate(scores)),
            ],
            names=["query", "doc_id", "score"],
        )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch) + len(batch.column("terms").flatten())
            if size >= block:
                yield ranked(held)
                held, size = [], 0
        if held:
            yield ranked(held)

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    hits = found.mapInArrow(blocks, "query int, doc_id long, score long")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_items(docs: DataFrame, items: DataFrame, k: int = 20, block_queries: int = 20_000) -> DataFrame:
    """:func:`search` for a table of ``item_id`` and ``text``, in blocks of queries that a task can hold.

    Repeated rows count once; an item without terms has no rows. Items that
    share an id but not a text are ranked apart.
    """
    spark = docs.sparkSession
    asked = saved(items.select("item_id", "text").distinct(), "queries")
    blocks = max(1, math.ceil(asked.count() / block_queries))
    found = None
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        hits = search(docs, [r.text for r in rows], k).join(F.broadcast(names), "query")
        hits = hits.select("item_id", "rank", "doc_id", "score")
        found = hits if found is None else found.unionByName(hits)
    return found


def ranked_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
