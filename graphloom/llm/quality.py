"""Filter documents by rules whose thresholds adapt to each language and source."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.session import read_table, saved

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SPACES = " \t\n\r\x0b\x0c"
# What the rules compare, and how a usual value is bounded: by the quantile of a
# share of the documents, plus so many times its distance from the opposite one.
# Most texts repeat nothing, so only the far tail tells what is usual there.
RATIOS = {
    "symbols_per_char": ("n_symbols / greatest(word_chars, 1)", 0.75, 4),
    "repeats_per_word": ("n_repeat_words / greatest(n_words, 1)", 0.99, 1),
    "dup_lines_per_word": ("n_dup_lines / greatest(n_words, 1)", 0.99, 1),
    "chars_per_word": ("word_chars / greatest(n_words, 1)", 0.75, 4),
}
FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts named in ``COUNTS``; a null text has none of anything.

    Words are runs of characters other than ASCII white space.  A repeated
    line equals an earlier one and holds a word.  Repeated words lie in a run
    of three words that the text holds twice or more, the first time included.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    symbols = sum(map(text.count, "#*$%&|<>"))
    chars = len(text) - sum(map(text.count, SPACES))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    if len(words) > 3:
        number = defaultdict(count().__next__)
        ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        pairs = ids[:-1] * len(number) + ids[1:]
        if len(number) > 1 << 20:
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, which, often = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        again = np.nonzero(often[which] > 1)[0]
        covered = np.zeros(len(words), bool)
        for offset in range(3):
            covered[again + offset] = True
        repeated = int(covered.sum())
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def counted(text: Column) -> Column:
    """``text_counts`` of a text column, as a struct."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS))

    return measure(text)


def thresholds(measured: DataFrame, least_rows: int = 300) -> DataFrame:
    """The greatest usual value of every ratio for each language and source.

    Quantile sketches are built per language and source, from the texts that
    pass the fixed rules, and merged into one per language and one of
    everything.  The limits of a group of fewer than ``least_rows`` such texts
    are blended with the next wider group's, in proportion to its rows.
    """
    ratios = [F.kll_sketch_agg_double(F.when(~F.expr(FAILED), F.expr(ratio))).alias(name) for name, (ratio, *_) in RATIOS.items()]
    rows = F.count_if(~F.expr(FAILED)).alias("rows")
    sketches = saved(measured.groupBy("lang", "source").agg(rows, *ratios), "quality-sketches")
    merge = [F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(name).alias(name) for name in RATIOS]]

    def usual(sketch: str, share: float, times: int) -> Column:
        quantile = lambda at: F.kll_sketch_get_quantile_double(sketch, F.lit(at))
        return F.when(F.col("rows") > 0, quantile(share) + times * (quantile(share) - quantile(1 - share)))

    def limits(groups: DataFrame, prefix: str) -> DataFrame:
        keys = [F.col(c).alias(f"{prefix}_{c}") for c in ("lang", "source") if c in groups.columns]
        weight = F.least(F.lit(1.0), F.col("rows") / least_rows).alias(f"{prefix}_weight")
        return groups.select(*keys, weight, *[usual(n, *how).alias(f"{prefix}_{n}") for n, (_, *how) in RATIOS.items()])

    def blended(prefix: str, name: str, wider: Column) -> Column:
        own, weight = F.col(f"{prefix}_{name}"), F.col(f"{prefix}_weight")
        return F.when(own.isNull(), wider).when(weight >= 1, own).otherwise(F.coalesce(weight * own + (1 - weight) * wider, own))

    own, by_lang, everything = (
        limits(sketches, "own"),
        limits(sketches.groupBy("lang").agg(*merge), "lang"),
        limits(sketches.agg(*merge), "all"),
    )
    return own.join(by_lang, F.col("own_lang").eqNullSafe(F.col("lang_lang"))).join(F.broadcast(everything)).select(
        F.col("own_lang").alias("group_lang"),
        F.col("own_source").alias("group_source"),
        *[blended("own", n, blended("lang", n, F.col(f"all_{n}"))).alias(f"most_{n}") for n in RATIOS],
    )


def judged(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, the text counts, ``base_failed`` and ``kept`` of every document.

    A text of fewer than 50 words, or with more than half of them repeated,
    always fails.  Of the others, those are kept that stay within the usual
    values of their language and source, null being a group of its own.
    """
    measured = saved(
        docs.select("doc_id", "lang", "source", counted(F.col("text")).alias("counts")).select(
            "doc_id", "lang", "source", "counts.*"
        ),
        "text-counts",
    )
    failed = F.expr(FAILED)
    usual = F.lit(True)
    for name, (ratio, *_) in RATIOS.items():
        usual = usual & F.coalesce(F.expr(ratio) <= F.col(f"most_{name}"), F.lit(True))
    groups = saved(thresholds(measured), "quality-thresholds")
    same = measured["lang"].eqNullSafe(groups["group_lang"]) & measured["source"].eqNullSafe(groups["group_source"])
    return measured.join(groups, same).select(
        "doc_id", "lang", "source", *COUNTS, failed.alias("base_failed"), (~failed & usual).alias("kept")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    return judged(read_table(spark, tables_dir, "documents"))
