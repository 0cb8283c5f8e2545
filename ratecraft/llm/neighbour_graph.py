"""A directed neighbour graph over vectors, pruned for diverse edges, and beam search on it.

All steps work on many vectors at once.  Distances are squared Euclidean.
"""

from __future__ import annotations

import numpy as np

DEGREE = 32
BUILD_BEAM = 40
#: An edge is dropped if a kept neighbour is this many times closer to its end than the vector itself.
RELAXED = 1.2
BATCH = 512
EXPANDED = 4


def squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each point to each row of its own list of others."""
    return np.maximum(
        (points**2).sum(1)[:, None] + (others**2).sum(2) - 2 * np.einsum("bd,bcd->bc", points, others), 0
    )


def beam_search(points: np.ndarray, vectors: np.ndarray, graph: np.ndarray, start: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest vectors that greedy search finds for each point, nearest first, and their distances.

    Missing places hold -1 and infinity.
    """
    n = len(points)
    ids = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    ids[:, 0] = start
    far[:, 0] = ((points - vectors[start]) ** 2).sum(1)
    done = ids < 0
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[:, [start, -1]] = True
    active = np.arange(n)
    while len(active):
        waiting = np.where(done[active], np.inf, far[active])
        pick = np.argsort(waiting, axis=1)[:, :EXPANDED]
        useful = np.isfinite(np.take_along_axis(waiting, pick, 1))
        going = useful[:, 0]
        active, pick, useful = active[going], pick[going], useful[going]
        if not len(active):
            break
        own = active[:, None]
        done[own, pick] = True
        near = np.where(useful[:, :, None], graph[ids[own, pick]], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[own, near]] = -1
        seen[own, near] = True
        distance = np.where(near < 0, np.inf, squared(points[active], vectors[near])).astype(np.float32)
        all_far = np.concatenate([far[active], distance], 1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        ids[active] = np.take_along_axis(np.concatenate([ids[active], near], 1), best, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], near < 0], 1), best, 1)
        far[active] = np.take_along_axis(all_far, best, 1)
    return ids, far


def prune(own: np.ndarray, candidates: np.ndarray, vectors: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """The edges to keep for each vector of ``own``: the nearest candidate again and again,
    each time dropping the candidates that it is much closer to than the vector is."""
    candidates = np.where(candidates == own[:, None], -1, candidates)
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    points = vectors[candidates]
    distance = np.where(candidates < 0, np.inf, squared(vectors[own], points))
    norms = (points**2).sum(2)
    between = norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    kept = np.full((len(own), degree), -1)
    each = np.arange(len(own))
    for place in range(degree):
        nearest = distance.argmin(1)
        some = np.isfinite(distance[each, nearest])
        if not some.any():
            break
        kept[some, place] = candidates[each, nearest][some]
        distance[(relaxed**2 * between[each, nearest] <= distance) | (np.arange(distance.shape[1]) == nearest[:, None])] = np.inf
    return kept


def build(vectors: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> tuple[np.ndarray, int]:
    """The graph, one row of neighbours per vector (-1: none), and the vector where searches start."""
    n = len(vectors)
    random = np.random.default_rng(1)
    graph = random.integers(0, n, (n, degree))
    start = int(((vectors - vectors.mean(0)) ** 2).sum(1).argmin())
    for relaxed in (1.0, RELAXED):
        for own in np.array_split(random.permutation(n), -(-n // BATCH)):
            found, _ = beam_search(vectors[own], vectors, graph, start, beam)
            graph[own] = prune(own, np.concatenate([found, graph[own]], 1), vectors, degree, relaxed)
            # Each new edge also offers its reverse; vectors with several offers weigh up to ``degree`` of them.
            source, target = np.repeat(own, degree), graph[own].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            ends, first, count = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(first, count)
            offers = np.full((len(ends), degree), -1)
            fits = place < degree
            offers[np.repeat(np.arange(len(ends)), count)[fits], place[fits]] = source[fits]
            for some in np.array_split(np.arange(len(ends)), -(-len(ends) // BATCH)):
                graph[ends[some]] = prune(ends[some], np.concatenate([graph[ends[some]], offers[some]], 1), vectors, degree, relaxed)
    return graph, start
