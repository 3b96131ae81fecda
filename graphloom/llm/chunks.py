"""Find passages that repeat within and across documents by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.session import read_table, saved

# One fixed random number for every byte value.
GEAR = np.random.default_rng(7).integers(1 << 32, size=256, dtype=np.uint32)


def chunk_ends(data: bytes, mean_bits: int = 5, least: int = 8, most: int = 160) -> np.ndarray:
    """Where a gear rolling hash of the last 32 bytes cuts ``data``.

    A cut depends on the bytes just before it alone, so an insertion moves
    the chunks behind it but doesn't change them.  Chunks hold about
    ``2 ** mean_bits`` bytes.  A cut counts only if none came within the
    ``least`` bytes before it.  Text that repeats a few words may hold no cut
    at all; there, stretches of over ``most`` bytes are cut every 61 bytes, an
    odd length that soon meets every phase of the repetition.
    """
    gear = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        gear[width:] = gear[width:] + (gear[:-width] << np.uint32(width))
    cuts = np.nonzero(gear >> np.uint32(32 - mean_bits) == 0)[0] + 1
    cuts = cuts[np.diff(cuts, prepend=-least) >= least]
    cuts = cuts if len(cuts) and cuts[-1] == len(data) else np.append(cuts, len(data))
    starts = np.concatenate([[0], cuts[:-1]])
    long = np.nonzero(cuts - starts > most)[0]
    if len(long):
        cuts = np.unique(np.concatenate([cuts, *[np.arange(starts[i] + 61, cuts[i], 61) for i in long]]))
    return cuts


def text_chunks(docs: DataFrame) -> DataFrame:
    """The chunks of every text: ``digest``, ``doc_id``, ``row``, ``number``, ``word``, ``end_word`` and ``again``.

    ``row`` tells rows apart that share an id; it is fixed once the chunks are written.
    ``word`` is the first word that begins in the chunk, and ``end_word`` the
    first that doesn't end by its end.  ``again`` marks chunks that the same
    text holds further up.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some, parts = batch.iloc[at : at + 1000], []
                for doc_id, row, text in zip(some["doc_id"], some["row"], some["text"]):
                    data = b" ".join(text.encode("utf-8", "replace").split()) + b" "
                    ends = chunk_ends(data)
                    space = np.frombuffer(data, np.uint8) == 32
                    spaces = np.concatenate([[0], space.cumsum()[ends - 1]])
                    inside = np.concatenate([[False], ~space[ends[:-1] - 1]])
                    places = ends.tolist()
                    digests = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip([0, *places], places)], np.uint64)
                    again = np.ones(len(ends), bool)
                    again[np.unique(digests, return_index=True)[1]] = False
                    parts.append((digests.view(np.int64), doc_id, row, np.arange(len(ends)), spaces[:-1] + inside, spaces[1:], again))
                sizes = [len(p[0]) for p in parts]
                yield pd.DataFrame(
                    {
                        "digest": np.concatenate([p[0] for p in parts]),
                        "doc_id": np.repeat(np.array([p[1] for p in parts], np.int64), sizes),
                        "row": np.repeat(np.array([p[2] for p in parts], np.int64), sizes),
                        **{name: np.concatenate([p[i] for p in parts]) for i, name in enumerate(("number", "word", "end_word", "again"), 3)},
                    }
                )

    known = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.monotonically_increasing_id().alias("row"), "text"
    )
    return known.mapInPandas(cut, "digest long, doc_id long, row long, number int, word int, end_word int, again boolean")


def repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """Passages that occur more than once: ``doc_id``, ``start_word``, ``end_word``, ``first_doc_id`` and ``is_first``.

    Chunks are compared by digest.  Neighbouring chunks that occur elsewhere
    too, in other documents or in the same one, form a passage, reported from
    ``least_words`` words on.  Its ends may lie up to a chunk or two inside
    the repeated text.

    The first copy of a chunk is the one in the document with the smallest id,
    and there the one furthest up.  A passage is split where first copies meet
    later ones.  ``is_first`` marks the parts to keep; without all others,
    every repeated text is still there once.  Later copies of fewer than
    ``least_words`` words, such as common phrases, are kept with the text
    around them.  ``first_doc_id`` is the smallest id that holds a chunk of a
    later copy, and the document itself for parts to keep.

    Null and empty texts and rows without an id hold no passages.  Rows that
    share an id are texts of their own, each with its own passages; the first
    copy of a chunk is in one of them.  White space does not count.
    """
    chunks = saved(text_chunks(docs), "text-chunks")
    # Where ids are unique, they alone name the texts: comparing two columns would cost a sort.
    repeated = not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()
    owner = ["doc_id", "row"] if repeated else ["doc_id"]
    text = F.struct(*owner) if repeated else F.col("doc_id")
    shared = (
        chunks.groupBy("digest")
        .agg(F.min(text).alias("first"), F.max(text).alias("last"), F.max("again").alias("within"))
        .where("first <> last or within")
        .select("digest", "first", F.col("first.doc_id" if repeated else "first").alias("first_doc_id"))
    )
    place = Window.partitionBy(*owner).orderBy("number")
    alike = Window.partitionBy(*owner, "is_first").orderBy("number")
    ends = [F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("first_doc_id").alias("first_doc_id")]
    parts = (
        chunks.withColumnRenamed("word", "start_word")
        .join(saved(shared, "shared-chunks"), "digest")
        .withColumn("is_first", (F.col("first") == text) & ~F.col("again"))
        .withColumn("run", F.col("number") - F.dense_rank().over(place))
        .withColumn("part", F.col("number") - F.dense_rank().over(alike))
        .groupBy(*owner, "run", "is_first", "part")
        .agg(*ends)
    )
    run = Window.partitionBy(*owner, "run")
    along = run.orderBy("end_word", "start_word")
    changed = F.col("is_first") != F.lag("is_first").over(along)
    return (
        parts.withColumn("run_words", F.max("end_word").over(run) - F.min("start_word").over(run))
        .where(F.col("run_words") >= least_words)
        .withColumn("is_first", F.col("is_first") | (F.col("end_word") - F.col("start_word") < least_words))
        .withColumn("changed", F.coalesce(changed.cast("int"), F.lit(0)))
        .withColumn("part", F.sum("changed").over(along))
        .groupBy(*owner, "run", "is_first", "part")
        .agg(*ends)
        .where("end_word > start_word")
        .select(
            "doc_id",
            "start_word",
            "end_word",
            F.when(F.col("is_first"), F.col("doc_id")).otherwise(F.col("first_doc_id")).alias("first_doc_id"),
            "is_first",
        )
    )


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a document that occurs elsewhere too, in it or in others."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
