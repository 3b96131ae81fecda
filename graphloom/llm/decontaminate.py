"""Find benchmark passages in documents, also where they were edited."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.session import read_table

TOKEN = re.compile(r"\w+")
# Scripts written without spaces (Thai to Khmer, kana, Han); each of their characters counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
UNSPACED_TOKEN = re.compile(f"[{UNSPACED}]|[^\\W{UNSPACED}]+")
# Items of fewer words must occur word for word.
SHORT = 5
PAIR = 1 << 31
# Long items are looked for in parts of at most so many words, by windows at most so many words apart.
PART, STRIDE = 40, 3
MATCHES = "array<struct<item_id:string,start:int,end:int,edits:int>>"


class WalkIndex:
    """Locality-sensitive index of word sequences under the edit distance.

    A random walk copies a sequence symbol by symbol and moves on, or stays,
    by a random function of the step and the symbol.  After an insertion or a
    deletion the walks of two similar sequences soon meet again, so a small
    edit distance becomes a small Hamming distance.  Every table then samples
    ``bits`` steps of one of ``walks`` walks as its key; a similar sequence
    shares at least one key of the ``walks * tables`` with high probability.
    """

    def __init__(self, walks: int = 4, tables: int = 10, bits: int = 3, seed: int = 5):
        self.walks, self.tables, self.bits, self.seed = walks, tables, bits, seed
        self.cells, self.filed = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """One row of table keys for every row of ``windows`` (word numbers)."""
        count, length = windows.shape
        steps = 2 * length
        rng = np.random.default_rng(self.seed)
        salt = rng.integers(1 << 62, size=(1024, self.walks), dtype=np.uint64) | np.uint64(1)
        places = (rng.random((self.walks, self.tables, self.bits)) * steps * 0.9).astype(np.int64)
        factor = rng.integers(1 << 62, size=self.bits, dtype=np.uint64) | np.uint64(1)
        at = np.zeros((count, self.walks), np.int64)
        copied = np.zeros((steps, count, self.walks), np.uint64)
        rows = np.arange(count)[:, None]
        for step in range(steps):
            symbol = np.where(at < length, windows[rows, np.minimum(at, length - 1)] + 1, 0).astype(np.uint64)
            copied[step] = symbol
            mixed = (symbol + np.uint64(step // 1024)) * salt[step % 1024]
            at += ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(63)).astype(np.int64)
        keys = np.empty((count, self.walks, self.tables), np.uint64)
        for walk in range(self.walks):
            sampled = copied[places[walk], :, walk]
            keys[:, walk] = ((sampled + np.uint64(1)) * factor[None, :, None]).sum(axis=1, dtype=np.uint64).T
        number = np.arange(self.walks * self.tables, dtype=np.uint64)
        return (keys.reshape(count, -1) * np.uint64(0xD6E8FEB86659FD93) + number) ^ np.uint64(length)

    def file(self, items: dict[int, np.ndarray]) -> None:
        """File word sequences under all their keys."""
        cells = [self.keys(words[None, :])[0] for words in items.values()]
        cells = np.concatenate(cells) if cells else self.cells
        order = cells.argsort(kind="stable")
        self.cells = cells[order]
        self.filed = np.repeat(np.array(list(items), np.int64), self.walks * self.tables)[order]

    def near(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``windows`` and the items that share a key with them."""
        keys = self.keys(windows)
        first = np.searchsorted(self.cells, keys.ravel())
        shared = np.searchsorted(self.cells, keys.ravel(), "right") - first
        row = np.repeat(np.arange(keys.size) // keys.shape[1], shared)
        offset = np.arange(len(row)) - np.repeat(shared.cumsum() - shared, shared)
        return row, self.filed[np.repeat(first, shared) + offset]


def token_pattern(text: str) -> re.Pattern:
    """The pattern that cuts this text into words."""
    return TOKEN if text.isascii() or not HAS_UNSPACED.search(text) else UNSPACED_TOKEN


def match_costs(item: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The fewest word edits that turn the item into a stretch of ``words``, for every end of one."""
    place = np.arange(len(words) + 1)
    cost = np.zeros(len(words) + 1, np.int64)
    for done, word in enumerate(item, 1):
        change = np.minimum(cost[:-1] + (words != word), cost[1:] + 1)
        cost = np.minimum.accumulate(np.concatenate([[done], change]) - place) + place
    return cost


def run_keys(words: np.ndarray, size: int) -> np.ndarray:
    """A number for every run of ``size`` words."""
    keys = np.zeros(len(words) - size + 1, np.int64)
    for at in range(size):
        keys = keys * 0x9E3779B1 + words[at : at + len(keys)]
    return keys


class Passages:
    """Benchmark items prepared for a search in whole texts.

    Items of over ``PART`` words are filed in equal parts.  If an item is
    within its allowed edits, at least one part is within its share of them,
    so long items are found at least as surely as short ones: of items with
    19 % of their words edited, at least 95 % are to be found at any length.
    The whole item is then aligned around every part that was met.
    """

    def __init__(self, items: list[tuple[str, str]], similarity: float, min_words: int):
        self.vocabulary: dict[str, int] = {}
        self.items: list[tuple[str, np.ndarray, int]] = []
        self.index = WalkIndex()
        pairs: set[int] = set()
        # The item of every part, and the place of the part in it.
        self.parts: list[tuple[int, int]] = []
        # The size of the windows that look for a part, and the fewest pairs of known words in them.
        self.needed: dict[int, int] = {}
        # Short items by their words, and the sorted keys of each length.
        self.short: dict[tuple[int, ...], list[int]] = defaultdict(list)
        heads = {}
        for item_id, text in items:
            text = (text or "").lower()
            names = token_pattern(text).findall(text)
            if len(names) < max(1, min_words):
                continue
            words = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in names], np.int64)
            if len(words) < SHORT:
                self.short[tuple(words.tolist())].append(len(self.items))
                self.items.append((item_id, words, 0))
                continue
            edits = int((1 - similarity) * len(words) + 1e-9)
            count = -(-len(words) // PART)
            step = len(words) // count
            size = step - step % 5
            for offset in range(0, count * step, step):
                heads[len(self.parts)] = words[offset : offset + size]
                self.parts.append((len(self.items), offset))
            self.items.append((item_id, words, edits))
            pairs.update((words[:-1] * PAIR + words[1:]).tolist())
            # An edit destroys at most two neighbouring pairs of words.
            self.needed[size] = min(self.needed.get(size, size), max(1, size - 1 - 2 * (edits // count)))
        self.index.file(heads)
        self.short_keys = {
            size: np.array([run_keys(np.array(run), size)[0] for run in self.short if len(run) == size])
            for size in sorted({len(run) for run in self.short})
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        # Most pairs of a text are unknown; a small table of flags rules them out.
        self.flags = np.zeros(1 << 20, bool)
        self.flags[self.slot(self.pairs)] = True

    def slot(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs * 0x9E3779B1 + (pairs >> 31) * 0x85EBCA6B) & (len(self.flags) - 1)

    def windows(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Sizes and starts of the windows that hold enough known pairs of words.

        Windows without them cannot be within the allowed edits of a part.
        Of long windows that pass side by side, every second or third is
        taken: a shift by a word or two adds no more than so many edits.
        """
        if not self.needed:
            return
        pair = words[:-1] * PAIR + words[1:]
        both = np.nonzero(self.flags[self.slot(pair)])[0]
        pair = pair[both]
        held = both[self.pairs[np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)] == pair]
        if len(held) < min(self.needed.values()):
            return
        known = np.zeros(len(words) + 1, np.int64)
        known[held + 2] = 1
        known = known.cumsum()
        for size, needed in self.needed.items():
            if len(held) < needed:
                continue
            last = max(1, len(words) - size + 1)
            starts = np.nonzero(known[-last:] - known[1 : last + 1] >= needed)[0]
            if len(starts):
                run = np.maximum.accumulate(np.where(np.diff(starts, prepend=-2) > 1, np.arange(len(starts)), 0))
                yield size, starts[(np.arange(len(starts)) - run) % min(STRIDE, max(1, size // 12)) == 0]

    def search(self, texts: list[str]) -> list[list[dict]]:
        """The items that each text holds, with their places and edits."""
        results: list[list[dict]] = [[] for _ in texts]
        if not self.items:
            return results
        number, held, waiting = self.vocabulary.get, {}, defaultdict(list)
        for row, text in enumerate(texts):
            lower = text.lower()
            names = token_pattern(lower).findall(lower)
            words = np.fromiter(map(number, names, repeat(0)), np.int64, len(names))
            results[row].extend(self.short_matches(text, words))
            for size, starts in self.windows(words) if len(words) > 1 else ():
                held[row] = words
                waiting[size].extend((row, start) for start in starts.tolist())
        near = set()
        for size, places in waiting.items():
            for at in range(0, len(places), 4096):
                some = places[at : at + 4096]
                windows = np.zeros((len(some), size), np.int64)
                for i, (row, start) in enumerate(some):
                    window = held[row][start : start + size]
                    windows[i, : len(window)] = window
                for i, part in zip(*map(np.ndarray.tolist, self.index.near(windows))):
                    item, offset = self.parts[part]
                    near.add((some[i][0], item, max(0, some[i][1] - offset)))
        met = defaultdict(list)
        for row, item, start in sorted(near):
            met[row, item].append(start)
        for (row, item), starts in met.items():
            results[row].extend(self.verified(texts[row], held[row], item, starts))
        return results

    def verified(self, text: str, words: np.ndarray, item: int, starts: list[int]) -> Iterator[dict]:
        """Align the item with each stretch of neighbouring windows that met it."""
        item_id, wanted, allowed = self.items[item]
        stretches = [[starts[0], starts[0]]]
        for start in starts[1:]:
            if start - stretches[-1][1] > len(wanted):
                stretches.append([start, start])
            stretches[-1][1] = start
        places, free = None, 0
        for first, last in stretches:
            low, high = max(free, first - allowed - STRIDE), last + len(wanted) + allowed + STRIDE
            for end in match_ends(match_costs(wanted, words[low:high]), allowed, len(wanted) - allowed):
                begin = max(free, low + end - len(wanted) - allowed)
                back = match_costs(wanted[::-1], words[begin : low + end][::-1])
                edits, size = int(back.min()), int(back.argmin())
                if edits > allowed:
                    continue
                free = low + end
                places = places or word_places(text)
                yield {"item_id": item_id, "start": places[free - size][0], "end": places[free - 1][1], "edits": edits}

    def short_matches(self, text: str, words: np.ndarray) -> Iterator[dict]:
        """Short items that occur word for word, from the left and without overlaps of one item."""
        places = None
        for size, keys in self.short_keys.items():
            if len(words) < size:
                continue
            free: dict[int, int] = {}
            for start in np.nonzero(np.isin(run_keys(words, size), keys))[0].tolist():
                for item in self.short.get(tuple(words[start : start + size].tolist()), ()):
                    if start >= free.get(item, 0):
                        free[item] = start + size
                        places = places or word_places(text)
                        yield {"item_id": self.items[item][0], "start": places[start][0], "end": places[start + size - 1][1], "edits": 0}


def word_places(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in token_pattern(text).finditer(text)]


def match_ends(costs: np.ndarray, allowed: int, apart: int) -> list[int]:
    """Ends of the best matches that lie at least ``apart`` words from each other, in order."""
    ends, costs = [], costs.copy()
    while costs[end := int(costs.argmin())] <= allowed:
        ends.append(end)
        costs[max(0, end - apart + 1) : end + apart] = allowed + 1
    return sorted(ends)


def with_benchmark_matches(docs: DataFrame, items: DataFrame, similarity: float = 0.8, min_words: int = 1, block_items: int = 20_000) -> DataFrame:
    """Add ``benchmark_matches``: the items that each whole text holds.

    ``items`` has ``item_id`` and ``text``.  An item is found where a stretch
    of the text becomes the item by changing at most a fifth of its words
    (for a ``similarity`` of 0.8); case and punctuation do not count.  Items of
    fewer than five words must occur word for word.  In scripts without
    spaces every character is a word.  Items are searched in blocks of
    ``block_items``, each sent to the tasks whole.

    Null and empty texts hold nothing, and null items and those without a word
    are never found.  ``min_words`` leaves out items too short to tell a leak
    from common speech.  Repeated items are all reported, and so is every
    occurrence of an item.  A column of the added name is replaced.
    """
    blocks: list[list[tuple[str, str]]] = [[]]
    for item in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if len(blocks[-1]) == block_items:
            blocks.append([])
        blocks[-1].append((item.item_id, item.text))
    found = [benchmark_search(block, similarity, min_words)(F.col("text")) for block in blocks]
    return docs.withColumn("benchmark_matches", F.concat(*found) if len(found) > 1 else found[0])


def benchmark_search(items: list[tuple[str, str]], similarity: float, min_words: int):
    """A column function that finds a block of items."""

    @F.pandas_udf(MATCHES)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        passages = Passages(items, similarity, min_words)
        for texts in batches:
            yield pd.Series(passages.search([t or "" for t in texts]), dtype=object)

    return search


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and word edits."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    matched = with_benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
    return matched.select("doc_id", F.inline("benchmark_matches")).select(
        "doc_id", F.col("item_id").cast("long").alias("item_id"), "start", "end", "edits"
    )
