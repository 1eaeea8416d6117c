"""A hierarchical navigable small-world graph over the vectors of one shard."""

from __future__ import annotations

import heapq

import numpy as np

#: Links of a vector on the upper layers; the lowest has twice as many.
LINKS = 12
BUILD_BEAM = 40


class SmallWorld:
    """Approximate nearest neighbours of unit vectors by cosine.

    Each vector is on layer 0 and, with falling probability, on higher ones.
    A search goes down greedily from the top, then widens to a beam on layer 0.
    """

    def __init__(self, unit: np.ndarray, seed: int = 7):
        self.unit = unit
        self.seen = np.zeros(len(unit), np.int64)
        self.search_no = 0
        heights = (-np.log(1 - np.random.default_rng(seed).random(len(unit))) / np.log(LINKS)).astype(int)
        self.layers: list[dict[int, np.ndarray]] = [{}]
        self.entry = 0
        for node in range(len(unit)):
            self._insert(node, int(heights[node]))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "seen"}

    def __setstate__(self, state):
        self.__dict__ |= state
        self.seen = np.full(len(self.unit), -1, np.int64)

    def beam(self, query: np.ndarray, entries: list[int], width: int, layer: int) -> list[tuple[float, int]]:
        """The ``width`` most similar vectors found from ``entries``, as (cosine, vector), least first."""
        self.search_no += 1
        links, seen = self.layers[layer], self.seen
        seen[entries] = self.search_no
        best = [(float(s), e) for s, e in zip(self.unit[entries] @ query, entries)]
        heapq.heapify(best)
        waiting = [(-s, e) for s, e in best]
        heapq.heapify(waiting)
        while waiting:
            near, node = heapq.heappop(waiting)
            if len(best) >= width and -near < best[0][0]:
                break
            around = links[node]
            around = around[seen[around] != self.search_no]
            if not len(around):
                continue
            seen[around] = self.search_no
            for s, other in zip((self.unit[around] @ query).tolist(), around.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (s, other))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, other))
                else:
                    continue
                heapq.heappush(waiting, (-s, other))
        return best

    def _spread(self, node: int, around: np.ndarray, most: int) -> np.ndarray:
        """At most ``most`` of the vectors around a node: those nearer to it than to each other, then the nearest."""
        around = around[np.argsort(-(self.unit[around] @ self.unit[node]), kind="stable")]
        vectors = self.unit[around]
        between, own = vectors @ vectors.T, vectors @ self.unit[node]
        closest = np.full(len(around), -2.0)
        kept, rest = [], []
        for i in range(len(around)):
            if len(kept) < most and own[i] > closest[i]:
                kept.append(i)
                np.maximum(closest, between[i], out=closest)
            else:
                rest.append(i)
        return around[kept + rest[: most - len(kept)]]

    def _insert(self, node: int, height: int) -> None:
        top = len(self.layers) - 1
        while len(self.layers) <= height:
            self.layers.append({})
        for layer in range(top + 1, height + 1):
            self.layers[layer][node] = np.zeros(0, np.int64)
        if node == 0:
            for layer in self.layers:
                layer[node] = np.zeros(0, np.int64)
            return
        entries = [self.entry]
        for layer in range(top, -1, -1):
            found = self.beam(self.unit[node], entries, BUILD_BEAM if layer <= height else 1, layer)
            entries = [e for _, e in found]
            if layer > height:
                continue
            most = LINKS if layer else 2 * LINKS
            links = self.layers[layer]
            links[node] = self._spread(node, np.array(entries), LINKS)
            for other in links[node].tolist():
                grown = np.append(links[other], node)
                links[other] = grown if len(grown) <= most else self._spread(other, grown, most)
        if height > top:
            self.entry = node

    def within(self, query: np.ndarray, least: float, width: int) -> np.ndarray:
        """Vectors with a cosine of ``least`` or more; the beam widens until it holds one that is farther."""
        entries = [self.entry]
        for layer in range(len(self.layers) - 1, 0, -1):
            entries = [max(self.beam(query, entries, 1, layer))[1]]
        while True:
            found = self.beam(query, entries, width, 0)
            if found[0][0] < least or len(found) < width:
                return np.array([e for s, e in found if s >= least], np.int64)
            width, entries = 2 * width, [e for _, e in found]
