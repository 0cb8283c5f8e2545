"""Suffix arrays of byte strings in numpy."""

from __future__ import annotations

import numpy as np


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = out << np.uint64(8) | padded[i : i + len(text)]
    return out


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, compared to ``depth`` bytes at least.

    Larsson-Sadakane refinement: suffixes that agree on h bytes are ordered by
    the rank of what follows these h bytes, so each round doubles h, and only
    groups that still hold several suffixes are sorted again.
    """
    n = len(text)
    first = eight_bytes(text)
    order = np.argsort(first, kind="stable")
    new = np.concatenate([[True], first[order[1:]] != first[order[:-1]]])[:n]
    rank = np.empty(n, np.int64)
    start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = start
    h = 8
    open_ = np.flatnonzero(~new | np.concatenate([~new[1:], [False]])[:n])
    while h < depth and len(open_):
        at = order[open_]
        follow = np.where(at + h < n, rank[np.minimum(at + h, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + follow
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[open_] = at
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[at] = open_[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        open_ = open_[~new | np.concatenate([~new[1:], [False]])]
        h *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Bytes that each position's suffix shares with the one before it in ``order``.

    Kasai's observation: one position on, a suffix shares one byte less with
    the same neighbour's successor.  So lengths are counted (up to ``limit``)
    only where the neighbour changes, and carried back from there.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    place = np.arange(n)
    same = (before >= 0) & (text == text[before])
    ends = np.flatnonzero(same & np.concatenate([before[1:] != before[:-1] + 1, [True]])[:n])
    words = eight_bytes(text)
    length, going = np.zeros(n, np.int64), ends
    for _ in range(0, limit, 8):
        a, b = going + length[going], before[going] + length[going]
        fits = np.maximum(a, b) + 8 <= n
        alike = fits.copy()
        alike[fits] = words[a[fits]] == words[b[fits]]
        length[going[alike]] += 8
        going = going[alike]
    going = ends[length[ends] < limit]
    for _ in range(8):
        a, b = going + length[going], before[going] + length[going]
        fits = np.maximum(a, b) < n
        alike = fits.copy()
        alike[fits] = text[a[fits]] == text[b[fits]]
        length[going[alike]] += 1
        going = going[alike]
    stops = ~same
    stops[ends] = True
    following = np.minimum.accumulate(np.where(stops, place, n)[::-1])[::-1]
    return following + length[following] - place
