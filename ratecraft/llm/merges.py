"""Byte-pair merges of many words at once.

A tokenizer library merges one word at a time.  Text with a large vocabulary
has so many new words that this dominates; here all words of one length are
merged together, one merge per word and step, as numpy columns.
"""

from __future__ import annotations

import json

import numpy as np

NONE = np.iinfo(np.int32).max
EMPTY = np.uint32(0xFFFFFFFF)
#: An odd factor near 2**32 divided by the golden ratio, which spreads similar keys.
SPREAD = np.uint32(2654435769)


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    A printable byte stands for itself; the others take the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordMerges:
    """The merge rules of a byte-level BPE tokenizer file, for single words."""

    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        vocab, ending = model["vocab"], model.get("end_of_word_suffix") or ""
        if max(vocab.values()) >= 1 << 16:
            raise ValueError("ids must fit 16 bits")
        letters = byte_letters()
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.uint32)
        self.last = np.array([vocab[letters[b] + ending] for b in range(256)], np.uint32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 16 | vocab[b] for a, b in pairs], np.uint32)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.uint32)
        # A hash table, mostly empty; a pair whose slot is taken goes to the next free one.
        bits = len(keys).bit_length() + 2
        self.shift, self.last_slot = np.uint32(32 - bits), np.uint32((1 << bits) - 1)
        self.keys = np.full(1 << bits, EMPTY, np.uint32)
        self.ranks = np.full(1 << bits, NONE, np.int32)
        left, slots = np.arange(len(keys)), self._slots(keys)
        while len(left):
            free = np.flatnonzero(self.ranks[slots] == NONE)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.ranks[slots[placed]] = keys[left[placed]], left[placed]
            left, slots = np.delete(left, placed), np.delete(slots, placed) + np.uint32(1) & self.last_slot

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys * SPREAD >> self.shift

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair in the list of merges, or NONE."""
        wanted = left << np.uint32(16) | right
        slots = self._slots(wanted)
        found, ranks = self.keys[slots], self.ranks[slots]
        other = np.nonzero((found != wanted) & (ranks != NONE))
        slots = slots[other]
        while len(slots):
            slots = slots + np.uint32(1) & self.last_slot
            ranks[other] = self.ranks[slots]
            going = (self.keys[slots] != wanted[other]) & (ranks[other] != NONE)
            other, slots = tuple(x[going] for x in other), slots[going]
        return ranks

    def merge(self, text: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at ``begins`` in the bytes ``text``, end to end, and their counts."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for n in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == n)
            letters = text[begins[rows][:, None] + np.arange(n)]
            ids = self.inner[letters]
            ids[:, -1] = self.last[letters[:, -1]]
            rank = self._rank(ids[:, :-1], ids[:, 1:])
            for width in range(n, 0, -1):
                if width == 1:
                    found.append((rows, ids))
                    break
                place = rank.argmin(1)
                best = rank[np.arange(len(rows)), place]
                done = best == NONE
                if done.any():
                    found.append((rows[done], ids[done]))
                    left = ~done
                    rows, ids, rank, place, best = rows[left], ids[left], rank[left], place[left], best[left]
                    if not len(rows):
                        break
                ids[np.arange(len(rows)), place] = self.made[best]
                ids = ids[np.arange(width) != place[:, None] + 1].reshape(len(rows), width - 1)
                rank = rank[np.arange(width - 1) != place[:, None]].reshape(len(rows), width - 2)
                for shift in (-1, 0):  # the pairs that end and begin with the new symbol
                    here = np.flatnonzero((place + shift >= 0) & (place + shift < width - 2))
                    at = place[here] + shift
                    rank[here, at] = self._rank(ids[here, at], ids[here, at + 1])
        counts = np.zeros(len(lengths), np.int64)
        for rows, ids in found:
            counts[rows] = ids.shape[1]
        starts = np.cumsum(counts) - counts
        flat = np.empty(int(counts.sum()), np.uint32)
        for rows, ids in found:
            flat[starts[rows][:, None] + np.arange(ids.shape[1])] = ids
        return flat, counts

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as 32-bit numbers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        flat, counts = self.merge(np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, lengths)
        raw, ends = flat.tobytes(), (4 * np.cumsum(counts)).tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]
