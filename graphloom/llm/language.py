"""Infer the mixture of languages in each text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.session import read_table

BUCKETS = 1 << 16
NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of three bytes of a text's letters, and how often each occurs."""
    letters = np.frombuffer((" " + NOT_LETTERS.sub(" ", text.lower()) + " ").encode("utf-8", "replace"), np.uint8)
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(0)
    wide = letters.astype(np.uint32)
    hashed = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)) >> np.uint32(16)
    often = np.bincount(hashed, minlength=BUCKETS)
    held = np.nonzero(often)[0]
    return held, often[held].astype(float)


@dataclass
class LanguageModel:
    """The probability of every n-gram in every language; one row per language."""

    languages: list[str]
    chances: np.ndarray

    def mixture(self, text: str | None, rounds: int = 12, price: float = 6.0) -> dict[str, float]:
        """The languages of a text and their proportions, greatest first.

        Expectation-maximisation estimates the proportions from the
        likelihoods of the n-grams.  Starting from the best single language,
        another one joins while the log-likelihood gains more than ``price``
        times the logarithm of the text's length.
        """
        held, often = ngrams(text or "")
        if not len(held) or not self.languages or not any(map(str.isalpha, text)):
            return {}
        chances, total = self.chances[:, held], often.sum()

        def fit(chosen: list[int]) -> tuple[float, np.ndarray]:
            some, parts = chances[chosen], np.full(len(chosen), 1 / len(chosen))
            for _ in range(rounds if len(chosen) > 1 else 0):
                joint = some * parts[:, None]
                parts = (joint / joint.sum(axis=0)) @ often / total
            return float(np.log(parts @ some) @ often), parts

        alone = np.log(chances) @ often
        chosen = [int(alone.argmax())]
        best, parts = float(alone.max()), np.ones(1)
        # What each language explains better than the chosen ones hints at the next.
        while len(chosen) < len(self.languages):
            present = np.log(parts @ chances[chosen])
            gain = np.maximum(np.log(chances) - present, 0) @ often
            gain[chosen] = -1
            extended = [*chosen, int(gain.argmax())]
            value, shares = fit(extended)
            if value - best <= price * np.log(total + 1):
                break
            chosen, best, parts = extended, value, shares
        return {self.languages[chosen[i]]: float(parts[i]) for i in np.argsort(-parts, kind="stable")}


def train_languages(texts: DataFrame, most_rows: int = 40_000) -> LanguageModel:
    """Count the n-grams of every language in about ``most_rows`` rows of ``lang`` and ``text``.

    The rows are picked by a hash of the text.  Each task sends one row of
    counts per language, so the driver receives as many numbers as there are
    languages times n-gram buckets and tasks.  Null languages teach nothing.
    """
    known = texts.where("lang is not null and text is not null").select("lang", "text")
    share = min(1.0, most_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= int(share * (1 << 30)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                held, often = ngrams(text)
                totals.setdefault(lang, np.zeros(BUCKETS))[held] += often
        for lang, often in totals.items():
            held = np.nonzero(often)[0]
            yield pd.DataFrame({"lang": lang, "bucket": held, "often": often[held]})

    sums = picked.mapInPandas(count, "lang string, bucket int, often double").groupBy("lang", "bucket").agg(F.sum("often").alias("often"))
    counts = sums.groupBy("lang").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("often").alias("often")).orderBy("lang").collect()
    table = np.full((len(counts), BUCKETS), 0.1)
    for row, r in enumerate(counts):
        table[row, r.buckets] += r.often
    return LanguageModel([r.lang for r in counts], table / table.sum(axis=1, keepdims=True))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``: ``lang_pred``, ``score`` and all ``proportions`` of each whole text.

    The score is the proportion of the main language.  Null texts and texts
    without letters are ``und`` with the score 0.  A column of that name is
    replaced.
    """

    @F.pandas_udf("lang_pred string, score double, proportions map<string,double>")
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            mixed = [model.mixture(t) for t in texts]
            main = [next(iter(m.items()), ("und", 0.0)) for m in mixed]
            yield pd.DataFrame(
                {"lang_pred": [m[0] for m in main], "score": [min(1.0, m[1]) for m in main], "proportions": mixed}
            )

    return docs.withColumn("language", infer(F.col("text")))


def held_out() -> Column:
    """Whether a document tests the model; the other three quarters may teach it."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language and the language proportions of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_languages(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "language.*")
