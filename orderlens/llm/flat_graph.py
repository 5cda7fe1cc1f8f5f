"""A flat neighbour graph over unit vectors: robust pruning to build it, range search to use it.

Works on the vectors of one shard. All searches of a batch move in step, so the work is
done in numpy operations on whole batches.
"""

from __future__ import annotations

import numpy as np

ALPHA = 1.2  # how much nearer to a kept neighbour a candidate must be to be pruned


def _best(ids: np.ndarray, near: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest of each row, nearest first."""
    order = np.argsort(-near, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


class FlatGraph:
    """Adjacency lists, one after the other: built here with at most ``degree`` neighbours, or given.

    While the graph is built, -1 fills the rest of a list.
    """

    def __init__(self, vectors: np.ndarray, beam: int, degree: int = 0, given: list[np.ndarray] | None = None):
        self.vectors, self.degree, self.beam = vectors, degree, beam
        self.lists = np.full((len(vectors), degree), -1)
        self.lengths = np.full(len(vectors), degree) if given is None else np.array(list(map(len, given)), int)
        self.flat = self.lists.reshape(-1) if given is None else np.concatenate([*given, np.empty(0, int)]).astype(int)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.medoid = int((vectors @ vectors.mean(0)).argmax()) if len(vectors) else 0

    def build(self) -> FlatGraph:
        """Inserts the vectors in growing batches, each searched for in the graph so far."""
        order = np.random.default_rng(0).permutation(len(self.vectors))
        order = np.concatenate([[self.medoid], order[order != self.medoid]])
        at = 1
        while at < len(order):
            batch = order[at:at + min(at, 256)]
            at += len(batch)
            ids, near, *_ = self.search(self.vectors[batch])
            # Vectors of one batch do not find each other in the graph, so they are candidates too.
            mates = np.broadcast_to(batch, (len(batch), len(batch)))
            to_mates = self.vectors[batch] @ self.vectors[batch].T
            np.fill_diagonal(to_mates, -np.inf)
            ids, near = _best(np.hstack([ids, mates]), np.hstack([near, to_mates]), self.beam)
            self.lists[batch] = self.pruned(ids, near)
            self._link_back(batch)
        return self

    def pruned(self, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Per row the nearest candidates, without those that a kept one is much nearer to."""
        vectors = self.vectors[ids]
        apart = 1 - vectors @ vectors.transpose(0, 2, 1)
        away, left = 1 - near, np.isfinite(near) & (ids >= 0)
        kept = np.full((len(ids), self.degree), -1)
        rows = np.arange(len(ids))
        for k in range(self.degree):
            pick = left.argmax(1)
            some = left[rows, pick]
            if not some.any():
                break
            kept[some, k] = ids[rows, pick][some]
            left &= ~(ALPHA * apart[rows, pick] <= away)
            left[rows, pick] = False
        return kept

    def _link_back(self, batch: np.ndarray) -> None:
        """Adds each new vector to the lists of its neighbours, pruning lists that overflow."""
        source, target = np.repeat(batch, self.degree), self.lists[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        nodes, starts = np.unique(target[order], return_index=True)
        for node, new in zip(nodes, np.split(source[order], starts[1:])):
            old = self.lists[node]
            all_ids = np.union1d(old[old >= 0], new)
            if len(all_ids) > self.degree:
                near = self.vectors[all_ids] @ self.vectors[node]
                all_ids, near = _best(all_ids[None], near[None], self.beam)
                all_ids = self.pruned(all_ids, near)[0]
            self.lists[node] = -1
            self.lists[node, :len(all_ids)] = all_ids

    def _look(self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray, seen: np.ndarray):
        """The neighbours of each row's node that the row has not seen yet, with their nearness."""
        lengths = self.lengths[nodes]
        rows = np.repeat(rows, lengths)
        ids = self.flat[np.arange(len(rows)) + np.repeat(self.starts[nodes] - np.cumsum(lengths) + lengths, lengths)]
        new = ids >= 0
        rows, ids = rows[new], ids[new]
        pairs = np.unique(rows * len(self.vectors) + ids)
        rows, ids = np.divmod(pairs, len(self.vectors))
        new = ~seen[rows, ids]
        rows, ids = rows[new], ids[new]
        seen[rows, ids] = True
        return rows, ids, np.einsum("ij,ij->i", queries[rows], self.vectors[ids])

    def search(self, queries: np.ndarray, least: float = np.inf):
        """Greedy search from the medoid.

        Returns the ids and the nearness of each query's beam, what the queries have seen, and
        the (query, id) pairs seen with a nearness of ``least`` or more, also those that left the beam.
        """
        n, rows = len(queries), np.arange(len(queries))
        seen = np.zeros((n, len(self.vectors)), bool)
        seen[:, self.medoid] = True
        ids, near = np.full((n, self.beam), -1), np.full((n, self.beam), -np.inf)
        ids[:, 0], near[:, 0] = self.medoid, queries @ self.vectors[self.medoid]
        done = np.zeros((n, len(self.vectors)), bool)
        start = np.flatnonzero(near[:, 0] >= least)
        inside = [(start, ids[start, 0])]
        while True:
            waiting = (ids >= 0) & ~done[rows[:, None], ids]
            active = np.flatnonzero(waiting.any(1))
            if not len(active):
                return ids, near, seen, tuple(np.concatenate(x) for x in zip(*inside))
            nodes = ids[active, waiting[active].argmax(1)]
            done[active, nodes] = True
            r, i, s = self._look(queries, active, nodes, seen)
            inside.append((r[s >= least], i[s >= least]))
            place = np.arange(len(r)) - np.searchsorted(r, r)
            width = place.max(initial=0) + 1
            more_ids, more = np.full((n, width), -1), np.full((n, width), -np.inf)
            more_ids[r, place], more[r, place] = i, s
            ids[active], near[active] = _best(np.hstack([ids[active], more_ids[active]]),
                                              np.hstack([near[active], more[active]]), self.beam)

    def within(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """All (query, id) pairs found with a nearness of ``least`` or more.

        After the greedy search the range grows: neighbours of every vector in range are looked
        at until no new one lies in range.
        """
        *_, seen, inside = self.search(queries, least)
        found = [inside]
        while len(found[-1][0]):
            rows, inside = found[-1]
            r, i, s = self._look(queries, rows, inside, seen)
            found.append((r[s >= least], i[s >= least]))
        rows, inside = (np.concatenate(x) for x in zip(*found))
        pairs = np.unique(rows * len(self.vectors) + inside)
        return np.divmod(pairs, len(self.vectors))
