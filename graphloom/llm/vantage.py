"""Vantage-point trees over bit strings under the Hamming distance."""

from __future__ import annotations

import numpy as np


class VantageTree:
    """A complete binary tree that splits bit strings by their distance to vantage points.

    Built from a sample: each node takes one of its strings as vantage point
    and the median distance as radius.  Strings within the radius go left.
    ``shift`` and ``width`` name the bits of a string that the tree compares.
    """

    def __init__(self, sample: np.ndarray, depth: int, shift: int = 0, width: int = 64, seed: int = 1):
        self.depth, self.shift, self.mask = depth, np.uint64(shift), np.uint64((1 << width) - 1)
        rng = np.random.default_rng(seed)
        nodes = 2**depth - 1
        self.vantage, self.radius = np.zeros(nodes, np.uint64), np.zeros(nodes, np.int16)
        held = {0: self.part(np.unique(sample))}
        for node in range(nodes):
            part = held.pop(node)
            self.vantage[node] = part[rng.integers(len(part))] if len(part) else rng.integers(1 << width, dtype=np.uint64)
            far = np.bitwise_count(part ^ self.vantage[node])
            self.radius[node] = np.median(far) - 0.5 if len(part) else width // 2
            held[2 * node + 1], held[2 * node + 2] = part[far <= self.radius[node]], part[far > self.radius[node]]

    def part(self, values: np.ndarray) -> np.ndarray:
        return (values >> self.shift) & self.mask

    def home(self, values: np.ndarray) -> np.ndarray:
        """The leaf that holds each string."""
        part, node = self.part(values), np.zeros(len(values), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (np.bitwise_count(part ^ self.vantage[node]) > self.radius[node])
        return node - (2**self.depth - 1)

    def visits(self, values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of strings and the leaves that may hold others within ``reach``.

        By the triangle inequality a branch is skipped when the string lies
        more than ``reach`` beyond the node's radius on the other side.
        """
        part = self.part(values)
        row, node = np.arange(len(values)), np.zeros(len(values), np.int64)
        for _ in range(self.depth):
            far = np.bitwise_count(part[row] ^ self.vantage[node]).astype(np.int16)
            left, right = far - reach <= self.radius[node], far + reach > self.radius[node]
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
        return row, node - (2**self.depth - 1)


class Forest:
    """Connected sets of positions, merged from arrays of pairs."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
            np.minimum.at(self.root, a, b)
            while (self.root != (up := self.root[self.root])).any():
                self.root = up


def link_within(home: np.ndarray, visiting: np.ndarray, distance: int, shift: int, width: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Link strings of ``home`` to each other and to ``visiting`` ones within ``distance`` bits.

    Returns pairs that connect what is linked, at most one per string.  The
    strings are split by further vantage points until few are left, then
    compared in blocks, so no list of all pairs is ever held.
    """
    values = np.concatenate([home, visiting])
    forest, waiting, held = Forest(len(values)), [], 0
    rng = np.random.default_rng(len(values))
    part = (values >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    stack = [(np.arange(len(home)), np.arange(len(home), len(values)))]
    while stack:
        inner, outer = stack.pop()
        if not len(inner):
            continue
        if len(inner) > 512:
            vantage = part[inner[rng.integers(len(inner))]]
            far = np.bitwise_count(part[inner] ^ vantage).astype(np.int16)
            radius = np.median(far) - 0.5
            near = far <= radius
            if 0.1 < near.mean() < 0.9:
                guest = np.bitwise_count(part[outer] ^ vantage).astype(np.int16)
                crossing = inner[near & (far + reach > radius)]
                stack.append((inner[near], outer[guest - reach <= radius]))
                stack.append((inner[~near], np.concatenate([outer[guest + reach > radius], crossing])))
                continue
        both = np.concatenate([inner, outer])
        for at in range(0, len(both), block := max(1, (1 << 21) // len(inner))):
            rows = both[at : at + block]
            a, b = np.nonzero(np.bitwise_count(values[rows][:, None] ^ values[inner][None, :]) <= distance)
            a, b = rows[a], inner[b]
            apart = forest.root[a] != forest.root[b]
            waiting.append((a[apart], b[apart]))
            held += int(apart.sum())
            if held > 1 << 20:
                forest.join(*map(np.concatenate, zip(*waiting)))
                waiting, held = [], 0
    if waiting:
        forest.join(*map(np.concatenate, zip(*waiting)))
    linked = np.nonzero(forest.root != np.arange(len(values)))[0]
    return values[linked], values[forest.root[linked]]
