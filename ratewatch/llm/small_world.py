"""A hierarchical navigable small-world graph over the vectors of one shard, in flat arrays.

Vectors are shuffled; the first ``n`` of them form the bottom layer, the first
``n / FANOUT`` the layer above, and so on, so each layer is a plain array of
neighbours. A search starts from the whole top layer and goes down, following
neighbours that come closer. Many searches advance together, each step on all
of them at once. Nearness is the inner product; a further component, which
gives all stored vectors the same length, makes it agree with distance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FANOUT = 16
# Neighbours of a vector per layer, candidates kept while searching for them, and searches that advance together.
DEGREE = 32
BREADTH = 64
TOGETHER = 256
# Best candidates whose neighbours are looked up in one step.
STEP = 4


class Graph(NamedTuple):
    """Vectors with their further component, and per layer, top first, the neighbours of its vectors (-1: none)."""

    vectors: np.ndarray
    layers: list[np.ndarray]


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Single-precision vectors with the component that brings them to the length ``longest``."""
    rest = np.sqrt(np.maximum(longest ** 2 - np.einsum("nd,nd->n", vectors, vectors), 0))
    return np.c_[vectors, rest].astype(np.float32)


def _best(ids: np.ndarray, near: np.ndarray, most: int, *more: np.ndarray) -> list[np.ndarray]:
    """The ``most`` nearest of each row, nearest first."""
    if near.shape[1] > most:
        some = np.argpartition(-near, most - 1, axis=1)[:, :most]
        ids, near, *more = (np.take_along_axis(a, some, 1) for a in (ids, near, *more))
    order = np.argsort(-near, axis=1, kind="stable")
    return [np.take_along_axis(a, order, 1) for a in (ids, near, *more)]


def _descend(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, ids: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """Nearest vectors of one layer per query, and how near, searched from the vectors ``ids``."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), bool)  # The last column stands for "none".
    seen[:, -1] = True
    seen[rows, ids] = True
    near = (vectors[ids] @ queries[:, :, None])[:, :, 0]
    ids, near, done = _best(ids, near, breadth, np.zeros(ids.shape, bool))
    while True:
        rank = np.argsort(done, axis=1, kind="stable")[:, :STEP]
        fresh = ~np.take_along_axis(done, rank, 1)
        active = fresh.any(axis=1)
        if not active.any():
            return ids, near
        new = np.where(fresh[:, :, None], links[np.take_along_axis(ids, rank, 1)], -1).reshape(len(queries), -1)
        np.put_along_axis(done, rank, True, 1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        found = new >= 0
        seen[rows, new] = True
        query, place = np.nonzero(found)
        closer = np.full(new.shape, -np.inf, np.float32)
        closer[query, place] = np.einsum("kd,kd->k", vectors[new[query, place]], queries[query])
        ids, near, done = _best(np.c_[ids, np.maximum(new, 0)], np.c_[near, closer], breadth, np.c_[done, ~found])


def _spread(vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours per vector, nearest first, leaving out those nearer to a chosen one than to the vector.

    Places left over go to the nearest of those left out.
    """
    ids, near = _best(ids, near, min(2 * DEGREE, ids.shape[1]))
    usable = np.isfinite(near) & (ids != own[:, None])
    points = vectors[ids]
    between = points @ points.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for c in range(ids.shape[1]):
        covered = (chosen & (between[:, c] > near[:, c, None])).any(axis=1)
        chosen[:, c] = usable[:, c] & ~covered
    order = np.argsort(np.where(chosen, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :DEGREE]
    links = np.where(np.take_along_axis(usable, order, 1), np.take_along_axis(ids, order, 1), -1)
    return np.pad(links, ((0, 0), (0, DEGREE - links.shape[1])), constant_values=-1)


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Make each new vector a neighbour of its neighbours, which keep the best spread ones."""
    source = np.repeat(new, DEGREE)
    target = links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    touched, first, count = np.unique(target, return_index=True, return_counts=True)
    for i in range(0, len(touched), TOGETHER):
        own, begin, size = touched[i:i + TOGETHER], first[i:i + TOGETHER], count[i:i + TOGETHER]
        place = np.arange(size.max())
        added = np.where(place < size[:, None], source[np.minimum(begin[:, None] + place, len(source) - 1)], -1)
        ids = np.c_[links[own], added]
        near = np.where(ids >= 0, (vectors[ids] @ vectors[own][:, :, None])[:, :, 0], -np.inf)
        links[own] = _spread(vectors, own, ids, near)


def build(vectors: np.ndarray) -> Graph:
    """The graph of ``vectors``, which are in random order and of equal length."""
    sizes = [len(vectors)]
    while sizes[-1] > 2 * DEGREE:
        sizes.append(sizes[-1] // FANOUT)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, DEGREE), -1, np.int32)
        known = len(layers[-1]) if layers else size
        # Vectors of the layer above find each other by comparing all of them, in blocks.
        for i in range(0, known, TOGETHER):
            own = np.arange(i, min(i + TOGETHER, known))
            near = vectors[own] @ vectors[:known].T
            near[np.arange(len(own)), own] = -np.inf
            links[own] = _spread(vectors, own, np.broadcast_to(np.arange(known), near.shape), near)
        while known < size:
            new = np.arange(known, min(known + TOGETHER, size))
            ids, near = search(Graph(vectors, [*layers, links[:known]]), vectors[new], BREADTH)
            among = vectors[new] @ vectors[new].T
            np.fill_diagonal(among, -np.inf)
            links[new] = _spread(vectors, new, np.c_[ids, np.broadcast_to(new, among.shape)], np.c_[near, among])
            _link_back(vectors, links, new)
            known = new[-1] + 1
        layers.append(links)
    return Graph(vectors, layers)


def search(graph: Graph, queries: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest stored vectors found for each query, and their inner products, nearest first."""
    found = []
    # Without queries one empty round gives the shape of the result.
    for i in range(0, max(1, len(queries)), TOGETHER):
        own = queries[i:i + TOGETHER]
        ids = np.broadcast_to(np.arange(len(graph.layers[0])), (len(own), len(graph.layers[0])))
        for layer, links in enumerate(graph.layers):
            last = layer == len(graph.layers) - 1
            ids, near = _descend(graph.vectors, links, own, ids, breadth if last else STEP * 2)
        found.append((ids, near))
    width = min(ids.shape[1] for ids, _ in found)
    return np.concatenate([ids[:, :width] for ids, _ in found]), np.concatenate([near[:, :width] for _, near in found])
