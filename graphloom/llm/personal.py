"""Find personal data: overlapping candidates, judged by boosted trees."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.boosting import BoostedTrees
from graphloom.session import read_table, saved

KINDS = ("email", "ip", "card", "phone", "contact")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# High recall: spelled-out addresses, read from their "at" to both sides, and numbers in groups or long runs.
AT = re.compile(r" ?[\[(]?(?:\bat\b|@)[\])]? ?")
BEFORE_AT = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}\Z")
AFTER_AT = re.compile(r"[\w-]{1,64}(?: ?[\[(]?(?:\bdot\b|\.)[\])]? ?[A-Za-z0-9-]{2,30}\b){1,3}")
GROUPS = (
    re.compile(r"(?<![\w+])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,8}){1,4}(?!\w)"),
    re.compile(r"(?<!\w)[0-9]{9,19}(?!\w)"),
)
CUES = re.compile(r"(?i)\b(?:phone|tel|telefon|call|fax|mobile|mail|e-?mail|contact|card|karte|tarjeta|carte|ip|address)\b")

Span = tuple[int, int, int]  # start, place in KINDS, end


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses, leftmost first; each run before an @ is read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, 0, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def numbers(text: str) -> Iterator[tuple[Span, bool]]:
    """Matches of the number patterns, and whether each passes its check."""
    for found in IP.finditer(text):
        yield (found.start(), 1, found.end()), all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in found[0].split("."))
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        yield (found.start(), 2, found.end()), 12 <= len(digits) <= 19 and luhn(digits)
    if "+" in text:
        for found in PHONE.finditer(text):
            yield (found.start(), 3, found.end()), 9 <= sum(map(str.isdigit, found[0])) <= 15


def loose_spans(text: str) -> Iterator[tuple[int, int]]:
    """Everything that looks a little like an address or a personal number."""
    for sign in AT.finditer(text):
        left = BEFORE_AT.search(text, max(0, sign.start() - 65), sign.start())
        right = AFTER_AT.match(text, sign.end())
        if left and right:
            yield left.start(), right.end()
    for pattern in GROUPS:
        for found in pattern.finditer(text):
            yield found.span()


def disguised(span: str, kind: str) -> str | None:
    """An address, card or phone number as people write it to each other; None if it stays too plain."""
    way = zlib.crc32(span.encode())
    if kind == "email":
        user, _, host = span.partition("@")
        at, dot = ((" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "."), (" at ", "."))[way % 4]
        return user + at + host.replace(".", dot)
    if kind == "card" and span.isdigit():
        return (" ", ".", "-")[way % 3].join(span[i : i + 4] for i in range(0, len(span), 4))
    if kind == "phone":
        rest = re.sub(r"^\+[0-9]{1,3}[ .-]*", ("", "0")[way % 2 and "(" not in span], span)
        return rest if sum(map(str.isdigit, rest)) >= 7 and rest != span else None
    return None


def features(text: str, start: int, end: int) -> list[float]:
    """The format of a span and what stands around it."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    digits = [c for c in span if c.isdigit()]
    groups = re.findall(r"[0-9]+", span)
    return [
        len(span),
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        sum(map(str.isalpha, span)),
        len(set(digits)),
        span.startswith("+"),
        "@" in span,
        span.count("."),
        span.count(" ") + span.count("-"),
        len(digits) > 1 and luhn("".join(digits)) if all(d in "0123456789" for d in digits) else False,
        CUES.search(before) is not None,
        before[-1:].isalnum(),
        text[end : end + 1].isalnum(),
        re.search(r"\b(?:at|dot)\b", span) is not None,
        span.count("(") + span.count("["),
        len(groups[0]) if groups else 0,
        len(groups[-1]) if groups else 0,
    ]


@dataclass
class PersonalDataFinder:
    """Fixed rules, and trees that judge what the rules do not cover."""

    trees: BoostedTrees | None = None
    threshold: float = 2.0

    def candidates(self, text: str) -> tuple[list[Span], list[Span]]:
        """What the rules find, and other spans that may overlap them and each other."""
        tried = list(numbers(text))
        sure = sorted([*emails(text), *(span for span, right in tried if right)])
        loose = {(start, 4, end) for start, end in loose_spans(text)}
        loose.update((s, 4, e) for (s, _, e), right in tried if not right and e - s > 6)
        return sure, sorted(loose)

    def find(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """The rules' spans, and those together with the spans that the trees select."""
        sure, loose = self.candidates(text or "")
        if self.trees is None or not loose:
            return sure, sure
        chance = self.trees.chance(np.array([features(text, s, e) for s, _, e in loose], float))
        chosen: list[Span] = []
        for place in np.argsort(-chance, kind="stable"):
            start, _, end = loose[place]
            if chance[place] < self.threshold:
                break
            if all(end <= s or e <= start for s, _, e in [*sure, *chosen]):
                chosen.append(loose[place])
        return sure, sorted([*sure, *chosen])


def round_up(value: Column, places: list[float]) -> Column:
    return F.array_min(F.filter(F.lit(places), lambda place: place >= value))


def coarsened(examples: DataFrame, most_rows: int) -> DataFrame:
    """Merge equal ``examples`` (``test``, ``right``, ``features``, ``n``), their features rounded up to quantiles.

    The quantiles are as fine as ``most_rows`` different rows allow, and
    ``n`` still counts every example.
    """
    width = len(features("", 0, 0))
    for parts in (16, 8, 4, 2, 1):
        shares = [i / parts for i in range(parts + 1)]
        columns = [F.percentile(F.col("features")[i], shares, F.col("n")) for i in range(width)]
        places = examples.agg(F.array(*columns)).first()[0]
        if places[0] is None:
            return examples
        rounded = [round_up(F.col("features")[i], sorted(set(ends))) for i, ends in enumerate(places)]
        merged = examples.groupBy("test", "right", F.array(*rounded).alias("features")).agg(F.sum("n").alias("n"))
        merged = saved(merged, "personal-data-examples")
        if merged.count() <= most_rows:
            break
    return merged


def train_finder(texts: DataFrame, most_rows: int = 40_000, precision: float = 0.98) -> PersonalDataFinder:
    """Fit the trees on the candidates of all texts.

    What the fixed rules find is written back into its text as people
    disguise it: signs spelled out, country codes left off, digits grouped.
    The candidates found there are examples of personal data; candidates of
    the untouched texts that overlap no rule's span are counterexamples.  Those
    of a third of the texts calibrate the threshold: the least score from
    which on ``precision`` of the candidates are right.  Every example counts;
    alike ones are merged into at most about ``most_rows`` weighted rows.
    Without enough examples only the fixed rules apply.  Reruns give the same
    trees.
    """
    finder = PersonalDataFinder()

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[tuple[bool, bool, tuple[float, ...]]] = Counter()
            for text, test in zip(batch["text"], batch["test"]):
                sure, loose = finder.candidates(text)
                for s, kind, e in sure:
                    other = disguised(text[s:e], KINDS[kind])
                    if other:
                        near = text[max(0, s - 80) : s] + other + text[e : e + 80]
                        start = min(s, 80)
                        found = [x for x in loose_spans(near) if abs(x[0] - start) + abs(x[1] - start - len(other)) <= 2]
                        seen.update((test, True, tuple(features(near, *x))) for x in found[:1])
                apart = ((s, e) for s, _, e in loose if all(e <= a or b <= s for a, _, b in sure))
                seen.update((test, False, tuple(features(text, s, e))) for s, e in apart)
            rows = [(test, right, list(map(float, row)), n) for (test, right, row), n in seen.items()]
            yield pd.DataFrame(rows, columns=["test", "right", "features", "n"])

    parted = texts.where("text is not null").select("text", (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("test"))
    found = parted.mapInPandas(examples, "test boolean, right boolean, features array<double>, n long")
    found = saved(found.groupBy("test", "right", "features").agg(F.sum("n").alias("n")), "personal-data-candidates")
    seen = sorted(coarsened(found, most_rows).collect())
    test, right, weight = (np.array([r[c] for r in seen], float) for c in ("test", "right", "n"))
    if weight.sum() < 60 or not 20 <= weight @ right <= weight.sum() - 20:
        return finder
    rows, test = np.array([r.features for r in seen]), test == 1
    trees = BoostedTrees().fit(rows[~test], right[~test], weight[~test])
    chance = trees.chance(rows[test])
    order = np.argsort(-chance, kind="stable")
    chance, weight = chance[order], weight[test][order]
    share_right = (weight * right[test][order]).cumsum() / weight.cumsum()
    # Equal scores are selected together.
    good = np.nonzero((share_right >= precision) & (np.diff(chance, append=-1.0) < 0))[0]
    return PersonalDataFinder(trees, max(0.5, float(chance[good[-1]]))) if len(good) else finder


def span_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def with_personal_data(docs: DataFrame, finder: PersonalDataFinder) -> DataFrame:
    """Add ``personal``: counts per kind, ``base_sha256`` and all ``spans`` of each whole text.

    The hash covers what the fixed rules find.  Spans read ``kind:start:end``
    in code points, by start.  Null and empty texts hold nothing.  A column of
    that name is replaced.
    """
    counts = [f"n_{kind}" for kind in KINDS[:4]]

    @F.pandas_udf(", ".join(f"{c} long" for c in counts) + ", base_sha256 string, spans string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                sure, spans = finder.find(text)
                numbers = [sum(kind == k for _, k, _ in sure) for kind in range(4)]
                rows.append((*numbers, hashlib.sha256(span_text(sure).encode()).hexdigest(), span_text(spans)))
            yield pd.DataFrame(rows, columns=[*counts, "base_sha256", "spans"])

    return docs.withColumn("personal", search(F.col("text")))


def personal_data_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_personal_data(docs, train_finder(docs)).select("doc_id", "personal.*")
