"""Hashing the words and five-word shingles of many texts at once.

A word is a run of characters other than a blank, tab, line feed, vertical tab, form feed or carriage
return, with A-Z in lower case. Hashes have 64 bits and depend on nothing but the words.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
BASE = 0x9E3779B97F4A7C15  # 5 modulo 8, so that its powers repeat as late as they can

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BYTE[[9, 10, 11, 12, 13, 32]] = 0
_IS_WORD = _BYTE > 0
_NTH = _random.integers(1, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones((2, 1), np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all 64."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, for ``n`` positions at least."""
    global _powers
    while _powers.shape[1] < n:
        have = _powers.shape[1]
        step = np.array([[pow(BASE, have, 2**64)], [pow(BASE, -have, 2**64)]], np.uint64)
        _powers = np.concatenate([_powers, _powers * step], axis=1)
    return _powers


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word, the position in bytes where each starts, and the number of words of each text."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    inside = _IS_WORD[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    ends = np.cumsum([len(r) + 1 for r in raw])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, counts
    power, inverse = _powers_to(len(data))
    hashes = np.add.reduceat(_BYTE[data] * power[: len(data)], starts) * inverse[starts]
    return mixed(hashes), starts, counts


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each text, as ascending hashes: every five words in a row, or all words if
    there are fewer. Empty for a text without words."""
    words, _, counts = word_hashes(texts)
    if not len(words):
        return [words] * len(texts)
    five = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        five[: len(words) - k] += words[k:] * _NTH[k]
    five = mixed(five)
    sets, at = [], 0
    for n in counts.tolist():
        if n >= WORDS:
            found = np.sort(five[at : at + n - WORDS + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif n:
            sets.append(mixed((words[at : at + n] * _NTH[:n]).sum(keepdims=True) + np.uint64(n)))
        else:
            sets.append(words[:0])
        at += n
    return sets
