"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.session import read_table, saved

WORD = r"[^\x20\x09-\x0D]+"
# A table of rates up to this many sources (a few MB) may be broadcast.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights=(1, 2, 3)) -> DataFrame:
    """Weigh sources in code-point order, null last, by a repeating list.

    ``sources`` holds one row per source, so the one ordered window reads as
    many rows as there are sources, never the documents.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    options = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(options, (position % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Share the summed size over the sources by weight, under a cap.

    ``sources`` has ``source``, ``source_size`` and ``weight``.  No target
    exceeds ``max_repeats`` times its source's size; what a capped source
    cannot take is shared by weight among the others until none is above.
    Only sums reach the driver.  A source without words gets the target 0.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = total / weight if weight else 0.0
    while total:
        capped = cap <= F.lit(level) * F.col("weight")
        taken, free = sources.agg(
            F.coalesce(F.sum(F.when(capped, cap)), F.lit(0.0)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        higher = (total - taken) / free if free else level
        if higher <= level:
            break
        level = higher
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))


def copies(rate: Column, seed: Column) -> Column:
    """floor(rate), plus one with a probability equal to the fraction, drawn from a hash of the id."""
    draw = F.pmod(F.xxhash64(seed, F.col("doc_id")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mix_sources(docs: DataFrame, weigh=cycled_weights, max_repeats: float = 3.0, seeds: int = 16) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every document.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  A source's repetition
    rate is its target over its size.  A document gets floor(rate) copies, and
    one more with a probability equal to the fraction, drawn from a seeded
    hash of its id, so that reruns agree.  Each source uses the one of
    ``seeds`` seeds whose draws come nearest to its target.  ``weigh`` adds
    ``weight`` to a table with one row per source.

    Null sources form one source.  Documents of a source without words get no
    copies.  Rows that share an id share a draw.  Columns named as the added
    ones are replaced; others pass through.
    """
    sizes = saved(docs.select("doc_id", "source", "size"), "sizes")
    sources = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    targets = source_targets(saved(weigh(sources), "source-sizes"), max_repeats)
    rates = small_if_few(
        targets.select(
            F.col("source").alias("_mix_source"),
            F.col("source_size").alias("_mix_size"),
            F.col("target").alias("_mix_target"),
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_mix_rate"),
        )
    )
    misses = [
        F.struct(
            F.abs(F.sum(F.col("size") * copies(F.col("_mix_rate"), F.lit(seed))) - F.first("_mix_target")).alias("miss"),
            F.lit(seed).alias("seed"),
        )
        for seed in range(seeds)
    ]
    same = F.col("source").eqNullSafe(F.col("_mix_source"))
    drawn = sizes.join(rates, same).groupBy("_mix_source", "_mix_size", "_mix_target", "_mix_rate")
    rates = small_if_few(drawn.agg(F.array_min(F.array(*misses))["seed"].alias("_mix_seed")))
    kept = [F.col(c) for c in docs.columns if c not in ("source_size", "target", "copies")]
    return docs.join(rates, docs["source"].eqNullSafe(F.col("_mix_source"))).select(
        *kept,
        F.col("_mix_size").cast("long").alias("source_size"),
        F.col("_mix_target").alias("target"),
        copies(F.col("_mix_rate"), F.col("_mix_seed")).alias("copies"),
    )


def small_if_few(rates: DataFrame) -> DataFrame:
    """Write a table with one row per source; broadcast it only if it is small."""
    rates = saved(rates, "source-rates")
    return F.broadcast(rates) if rates.count() <= BROADCAST_SOURCES else rates


def repeated(mixed: DataFrame) -> DataFrame:
    """Emit each document as often as its ``copies`` say, numbered from 1 in ``copy``."""
    numbered = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.where("copies > 0").withColumn("copy", numbered).drop("copies")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a 1:2:3 mix of all sources takes."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return mix_sources(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
