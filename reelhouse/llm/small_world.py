"""Hierarchical navigable small-world graphs, built and searched for many vectors at a time."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

DEGREE = 16
BUILD_BEAM = 32
LAYER_RATIO = 16
BATCH = 512


@dataclass
class SmallWorld:
    """Unit ``vectors`` in random order with neighbour lists by layer; layer i holds the first ``sizes[i]``.

    Layers go from the whole set up to the smallest.  Missing neighbours are -1.
    """

    vectors: np.ndarray
    layers: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def build(cls, vectors: np.ndarray) -> "SmallWorld":
        graph, sizes = cls(vectors), [len(vectors)]
        while sizes[-1] > 4 * LAYER_RATIO:
            sizes.append(sizes[-1] // LAYER_RATIO)
        for size in reversed(sizes):
            graph.layers.insert(0, np.full((size, 2 * DEGREE), -1, np.int32))
            at = 1
            while at < size:
                end = min(size, 2 * at, at + BATCH)
                graph._insert(np.arange(at, end))
                at = end
        return graph

    def _insert(self, new: np.ndarray) -> None:
        """Link new vectors of the lowest layer so far to their neighbours among those before them, and back."""
        lists = self.layers[0]
        found, like = self.search(self.vectors[new], BUILD_BEAM, int(new[0]))
        lists[new, :DEGREE] = self._diverse(found, like, DEGREE)
        source = np.repeat(new, DEGREE)
        target = lists[new, :DEGREE].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-(self.vectors[source] * self.vectors[target]).sum(1), target))
        source, target = source[order], target[order]
        touched, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        added = np.full((len(touched), DEGREE), -1, np.int32)
        near = place < DEGREE
        added[np.searchsorted(touched, target[near]), place[near]] = source[near]
        every = np.concatenate([lists[touched], added], 1)
        like = np.einsum("ijk,ik->ij", self.vectors[every], self.vectors[touched])
        like[every < 0] = -np.inf
        order = np.argsort(-like, 1)
        lists[touched] = self._diverse(np.take_along_axis(every, order, 1), np.take_along_axis(like, order, 1), 2 * DEGREE)

    def _diverse(self, found: np.ndarray, like: np.ndarray, most: int) -> np.ndarray:
        """Of each row's candidates, nearest first, those nearer to the row's vector than to any one taken before.

        Places left over go to the nearest of the others.
        """
        own = self.vectors[found]
        between = np.einsum("ijk,ilk->ijl", own, own)
        taken = np.zeros(found.shape, bool)
        for j in range(found.shape[1]):
            nearest = np.where(taken, between[:, j], -np.inf).max(1)
            taken[:, j] = (found[:, j] >= 0) & (like[:, j] > nearest)
        order = np.argsort(np.where(found < 0, 2, ~taken), 1, kind="stable")[:, :most]
        out = np.take_along_axis(found, order, 1)
        return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, beam: int, known: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each query and their cosines, nearest first; -1 where there are fewer.

        With ``known``, only the first so many vectors of the lowest layer are linked yet.
        """
        start = np.zeros((len(queries), 1), np.int32)
        for lists in reversed(self.layers[1:]):
            start = self._walk(lists, queries, start, 4, len(lists))[0]
        return self._walk(self.layers[0], queries, start, beam, known or len(self.vectors))

    def _walk(self, lists: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int, known: int):
        n = len(queries)
        start = np.where(start < known, start, -1)
        start[:, 0] = np.where((start < 0).all(1), 0, start[:, 0])
        ids = np.full((n, beam), -1, np.int32)
        like = np.full((n, beam), -np.inf, np.float32)
        width = min(beam, start.shape[1])
        ids[:, :width] = start[:, :width]
        like[:, :width] = np.where(ids[:, :width] >= 0, np.einsum("ijk,ik->ij", self.vectors[ids[:, :width]], queries), -np.inf)
        open_ = ids >= 0
        seen = np.zeros((n, len(lists) + 1), bool)
        np.put_along_axis(seen, ids, True, 1)
        seen[:, -1] = True
        active = np.arange(n)
        while len(active):
            best = np.where(open_[active], like[active], -np.inf).argmax(1)
            going = open_[active, best]
            active, best = active[going], best[going]
            if not len(active):
                break
            open_[active, best] = False
            near = lists[ids[active, best]]
            fresh = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            some = np.flatnonzero(fresh.any(1))
            rows, near, fresh = active[some], near[some], fresh[some]
            score = np.full(near.shape, -np.inf, np.float32)
            r, c = np.nonzero(fresh)
            score[r, c] = np.einsum("ij,ij->i", self.vectors[near[r, c]], queries[rows[r]])
            all_like = np.concatenate([like[rows], score], 1)
            keep = np.argpartition(-all_like, beam - 1, 1)[:, :beam]
            like[rows] = np.take_along_axis(all_like, keep, 1)
            ids[rows] = np.take_along_axis(np.concatenate([ids[rows], np.where(fresh, near, -1)], 1), keep, 1)
            open_[rows] = np.take_along_axis(np.concatenate([open_[rows], fresh], 1), keep, 1)
        order = np.argsort(-like, 1)
        return np.take_along_axis(ids, order, 1), np.take_along_axis(like, order, 1)
