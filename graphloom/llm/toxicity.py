"""Score the toxicity of texts by weak supervision."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.session import read_table, saved

WORD = re.compile(r"\w+")
STEMS = range(3, 9)


def stems(text: str, heads: set[str] | None = None) -> set[str]:
    """The beginnings of 3 to 8 letters of a text's words, and whole words marked by ``=``.

    With ``heads``, only of words that begin with one of these three letters.
    """
    words = {w for w in WORD.findall(text.lower()) if len(w) >= 3 and (heads is None or w[:3] in heads)}
    found = {w[:n] for w in words for n in STEMS if len(w) >= n}
    found.update("=" + w for w in words if len(w) < 13)
    return found


def shouting(text: str) -> bool:
    letters = sum(map(str.isalpha, text))
    return letters > 20 and sum(map(str.isupper, text)) > 0.5 * letters


def exclaiming(text: str) -> bool:
    return "!!" in text or "?!" in text


def insulting(text: str) -> bool:
    return re.search(r"(?i)\byou(?:'re| are)? (?:an? )?(?:such )?(?:stupid|idiot|liar|fool|dumb)", text) is not None


PATTERNS = (shouting, exclaiming, insulting)


@dataclass
class LabelModel:
    """A generative model of voters that see one hidden label each text has.

    A voter that fires speaks for toxic or for clean; a silent one abstains.
    ``evidence`` is the log ratio of its firing rates in toxic and in clean
    texts.  Voters that fire on the same texts repeat each other, so ``share``
    divides a voter's evidence by its summed correlation with all voters.
    """

    prior: float
    evidence: np.ndarray
    share: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, belief: np.ndarray, rounds: int = 20) -> LabelModel:
        """Estimate accuracies and correlations by expectation-maximisation.

        ``belief`` holds first guesses of each text's probability to be toxic;
        every round replaces it by what the votes say together.
        """
        votes = votes.astype(np.float64)
        norm = np.sqrt((votes**2).sum(axis=0)) + 1e-9
        alike = (votes.T @ votes) / norm[:, None] / norm[None, :]
        share = 1 / np.maximum(1, np.where(alike > 0.5, alike, 0).sum(axis=0))
        prior = float(np.clip(belief.mean(), 0.001, 0.5))
        for _ in range(rounds):
            toxic = (belief @ votes + 0.01) / (belief.sum() + 1)
            clean = ((1 - belief) @ votes + 0.1) / ((1 - belief).sum() + 1)
            model = cls(prior, np.log(toxic / clean), share)
            belief = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        odds = np.log(self.prior / (1 - self.prior)) + votes @ (self.share * self.evidence)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(fired: np.ndarray, belief: np.ndarray, penalty: float = 0.3, steps: int = 12) -> np.ndarray:
    """Weights (the last is the intercept) of a logistic regression on soft labels."""
    rows = np.hstack([fired.astype(np.float64), np.ones((len(fired), 1))])
    some = rows[:, :-1].any(axis=1)
    # Texts without any vote are alike, so one weighted row stands for them all.
    quiet = belief[~some]
    rows, belief, weight = rows[some], belief[some], np.ones(some.sum())
    if len(quiet):
        rows = np.vstack([rows, np.eye(1, rows.shape[1], rows.shape[1] - 1)])
        belief, weight = np.append(belief, quiet.mean()), np.append(weight, len(quiet))
    ridge = np.full(rows.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (weight * (chance - belief)) + ridge * weights
        bend = (rows * (weight * np.maximum(chance * (1 - chance), 1e-4))[:, None]).T @ rows + np.diag(ridge)
        weights -= np.linalg.solve(bend, slope)
    return weights


@dataclass
class ToxicityModel:
    """Weights of lexicon terms and text patterns."""

    terms: dict[str, int]
    weights: np.ndarray
    heads: set[str]

    def fired(self, text: str) -> list[int]:
        """The voters that fire on a text, patterns last."""
        found = [self.terms[t] for t in stems(text, self.heads) if t in self.terms]
        return found + [len(self.terms) + i for i, pattern in enumerate(PATTERNS) if pattern(text)]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.weights[self.fired(text or "")].sum() - self.weights[-1])))


def toxic_terms(sample: DataFrame, most: int) -> list[str]:
    """The stems that mark toxic texts beyond chance, strongest first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {label: Counter() for label in (0, 1)}
            for text, label in zip(batch["text"], batch["toxic"]):
                seen[int(label)].update(stems(text or ""))
            for label, terms in seen.items():
                yield pd.DataFrame({"term": list(terms), "toxic": label, "texts": list(terms.values())})

    totals = {int(r.toxic): r["count"] for r in sample.groupBy("toxic").count().collect()}
    ill, well = totals.get(1, 0), totals.get(0, 0)
    if not ill or not well:
        return []
    of = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("texts")).otherwise(0))
    share = (F.col("a") + F.col("b")) / (ill + well)
    chance = (F.col("a") / ill - F.col("b") / well) / F.sqrt(share * (1 - share) * (1 / ill + 1 / well) + 1e-12)
    found = (
        sample.mapInPandas(count, "term string, toxic int, texts long")
        .groupBy("term")
        .agg(of(1).alias("a"), of(0).alias("b"))
        .where((F.col("a") >= max(3, ill * 0.004)) & (F.col("a") / ill > 8 * (F.col("b") + 0.5) / well))
        .withColumn("z", chance)
        .where("z > 5")
        .orderBy(F.desc("z"), F.desc(F.length("term")), "term")
        .limit(most)
    )
    return [r.term for r in found.select("term").collect()]


def train_toxicity(labelled: DataFrame, most_terms: int = 1000) -> ToxicityModel:
    """Learn from labelled texts (``text``, ``toxic`` 0 or 1).

    Stems that mark toxic texts beyond chance and text patterns vote; the
    given label is one more voter that can err.  The label model weighs them
    all, and a linear classifier learns its posterior labels from the text's
    voters alone.  ``labelled`` must be small enough for its votes, some
    numbers a text, to reach the driver.  Without labels of both kinds the
    model scores every text near 0.
    """
    terms = toxic_terms(labelled, most_terms)
    model = ToxicityModel({t: i for i, t in enumerate(terms)}, np.zeros(0), {t.strip("=")[:3] for t in terms})

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fired = pd.Series([model.fired(t or "") for t in batch["text"]], batch.index, dtype=object)
            yield pd.DataFrame({"toxic": batch["toxic"], "fired": fired})

    cast = labelled.mapInPandas(vote, "toxic int, fired array<int>").collect() if terms else []
    votes = np.zeros((len(cast), len(terms) + len(PATTERNS)), bool)
    for row, text in enumerate(cast):
        votes[row, text.fired] = True
    model.weights = np.append(np.zeros(votes.shape[1]), -5.0)
    if terms:
        given = np.array([r.toxic for r in cast])
        _, distinct = np.unique(votes, axis=1, return_index=True)
        distinct = np.sort(distinct)
        votes = votes[:, distinct]
        voters = np.column_stack([votes, ~votes.any(axis=1), given == 1, given == 0])
        posterior = LabelModel.fit(voters, np.where(given == 1, 0.9, 0.05)).posterior(voters.astype(float))
        linear = fit_linear(votes, posterior)
        slope, level = fit_linear((votes @ linear[:-1] + linear[-1])[:, None], given, penalty=0.01)
        model.weights[distinct] = linear[:-1] * slope
        model.weights[-1] = linear[-1] * slope + level
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """``text`` and ``toxic`` of at most about ``most_rows`` labelled documents, picked by a hash of the id."""
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, most_rows / max(1, labels.count()))
    draw = F.pmod(F.xxhash64(F.lit(3), F.col("doc_id")), F.lit(1 << 30))
    picked = F.broadcast(labels.where(draw <= int(share * (1 << 30))).distinct())
    return saved(docs.select("doc_id", "text").join(picked, "doc_id").select("text", "toxic"), "labelled-texts")


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The chance, from 0 to 1, that a text is toxic; null and empty texts score low."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.score).astype(float)

    return score(text)


def held_out() -> Column:
    """Whether a document tests the model; the other four fifths may teach it."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = train_toxicity(labelled_texts(docs, labels.where(~held_out())))
    return docs.select(
        "doc_id", held_out().alias("held_out"), toxicity_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
