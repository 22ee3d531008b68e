"""Hashing of words and word groups for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

#: White space: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(1, 8)] + [2**64 - 1], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all bits before."""
    h = (h ^ h >> np.uint64(33)) * _M1
    h = (h ^ h >> np.uint64(33)) * _M2
    return h ^ h >> np.uint64(33)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts, A-Z in lower case, and where each text's words end.

    The second array starts with 0, so text ``i`` has the words ``ends[i]:ends[i + 1]``.
    """
    joined = b" ".join([*texts, b" " * 8]).lower()
    raw = np.frombuffer(joined, np.uint8)
    space = np.concatenate([[True], IS_SPACE[raw]])
    bounds = np.flatnonzero(space[1:] != space[:-1])
    starts, sizes = bounds[::2], bounds[1::2] - bounds[::2]
    eights = np.ndarray(len(raw) - 7, np.uint64, joined, strides=(1,))
    hashes = sizes.astype(np.uint64)
    left = np.arange(len(starts))
    at = 0
    while len(left):
        rest = sizes[left] - at
        part = eights[starts[left] + at] & _MASKS[np.minimum(rest, 8) - 1]
        hashes[left] = mix(hashes[left] * _M2 + part)
        at += 8
        left = left[rest > 8]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, offsets)


def groups_of(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive words; of all of them if there are fewer; none without words."""
    size = min(n, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = mix(total + words[k : len(words) - size + 1 + k]) * _M1
    return mix(total + np.uint64(size))


def in_parts(texts: list[bytes], size: int = 2_000_000) -> list[slice]:
    """Runs of texts of about ``size`` bytes each, so that work on a run stays small; a longer text is a run of its own."""
    total = np.cumsum([0, *map(len, texts)])
    cuts = np.flatnonzero(np.diff(total[:-1] // size, prepend=-1)).tolist() if texts else []
    return [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(texts)], strict=True)]
