"""Ascending integers in little more than the fewest bits, searchable in place, and a two-level trie made of them."""

from __future__ import annotations

import tempfile

import numpy as np


def mapped(values: np.ndarray) -> np.ndarray:
    """The array in a temporary file that is mapped into memory and goes when the array does."""
    if not values.nbytes:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r")


class EliasFano:
    """Ascending 64-bit values: low bits side by side, high bits in unary."""

    def __init__(self, values: np.ndarray):
        self.size = n = len(values)
        top = int(values[-1]) if n else 0
        # At most 56 low bits, so that the eight bytes from any bit on hold all of them.
        self.low = low = min(56, max(0, (top // max(1, n)).bit_length() - 1))
        parts = [np.unpackbits(values[k : k + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - low :] for k in range(0, n, 65_536)]
        self.lows = mapped(np.concatenate([*(np.packbits(p) for p in parts), np.zeros(16, np.uint8)]))
        highs = (values >> np.uint64(low)).astype(np.int64)
        unary = np.zeros(n + (top >> low) + 1, np.uint8)
        unary[highs + np.arange(n)] = 1
        self.highs = mapped(np.packbits(unary))
        # Where each high part's values end; found again from the zeros of the unary bits.
        zeros = np.flatnonzero(np.unpackbits(self.highs, count=len(unary)) == 0)
        self.ends = (zeros - np.arange(len(zeros))).astype(np.int32)

    def low_parts(self, at: np.ndarray) -> np.ndarray:
        """Low bits of the values at some places."""
        if not self.low:
            return np.zeros(len(at), np.uint64)
        bit = at * self.low
        eight = np.ndarray(len(self.lows) - 7, ">u8", self.lows, strides=(1,))[bit >> 3].astype(np.uint64)
        return eight << (bit & 7).astype(np.uint64) >> np.uint64(64 - self.low)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, at, "right").astype(np.uint64) << np.uint64(self.low) | self.low_parts(at)

    def find(self, values: np.ndarray, first: np.ndarray | int = 0, end: np.ndarray | None = None) -> np.ndarray:
        """Place of each value between ``first`` and ``end``, or -1 where it is missing."""
        if not self.size:
            return np.full(len(values), -1)
        high = (values >> np.uint64(self.low)).astype(np.int64)
        inside = high < len(self.ends)
        high = np.minimum(high, len(self.ends) - 1)
        a = np.maximum(np.where(high > 0, self.ends[high - 1], 0), first).astype(np.int64)
        b = np.minimum(self.ends[high], self.size if end is None else end).astype(np.int64)
        b, stop = np.maximum(a, b), b
        wanted = values & np.uint64((1 << self.low) - 1)
        while (open_ := np.flatnonzero(a < b)).size:
            middle = (a[open_] + b[open_]) >> 1
            less = self.low_parts(middle) < wanted[open_]
            a[open_[less]] = middle[less] + 1
            b[open_[~less]] = middle[~less]
        hit = np.flatnonzero(inside & (a < stop))
        hit = hit[self.low_parts(a[hit]) == wanted[hit]]
        out = np.full(len(values), -1)
        out[hit] = a[hit]
        return out


class SuccessorTrie:
    """Words by the context before them: contexts, pointers to their successors, the successors, and a code for each."""

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, codes: np.ndarray):
        """From pairs in ascending order of a 64-bit context and a 32-bit successor."""
        known, first = np.unique(contexts, return_index=True)
        self.contexts = EliasFano(known)
        self.pointers = EliasFano(np.append(first, len(contexts)).astype(np.uint64))
        # A successor is stored above all of the contexts before, which keeps the level ascending.
        place = np.repeat(np.arange(len(known), dtype=np.uint64), np.diff(np.append(first, len(contexts))))
        self.successors = EliasFano(place << np.uint64(32) | successors.astype(np.uint64))
        self.codes = mapped(codes)

    def find(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Codes of some pairs; 0 for those that the trie lacks."""
        out = np.zeros(len(contexts), self.codes.dtype)
        at = self.contexts.find(contexts)
        known = np.flatnonzero(at >= 0)
        first, end = (self.pointers[at[known] + k].astype(np.int64) for k in (0, 1))
        place = self.successors.find(at[known].astype(np.uint64) << np.uint64(32) | successors[known].astype(np.uint64), first, end)
        out[known[place >= 0]] = self.codes[place[place >= 0]]
        return out
