"""How likely a word is spelled as it is: bit predictors mixed in the logistic domain.

A word is written byte by byte, each byte bit by bit, and ends with a blank; a text ends with an empty
word. For every bit, several predictors look up how often it was 1 after the same context: one, two,
three and four bytes back, and the whole word so far. Their votes are added up with weights that a gate
picks by how much the predictors have seen. A last table corrects what the sum still gets wrong.

The counts come from all training words. So do weights and corrections: several models learn from a part of the words
each, every word judged by the counts without itself, and are then joined into one.
"""

from __future__ import annotations

import numpy as np

from catalink.llm.shingles import mixed

END = 32
BACK = (1, 2, 3, 4, 0)  # bytes back; 0: the whole word so far
SLOTS = tuple(1 << n for n in (16, 19, 19, 19, 21))
LEVELS = 8
STEPS = 33  # of the correction table
UNSEEN = 0.05  # sightings granted to a bit never seen
GROUP = 2000  # words learnt from at once
PART = 50_000  # words that one model learns from, about
PASSES = 6  # over fewer words, at most
_NODE = mixed(np.arange(256, dtype=np.uint64) + np.uint64(77))


def _written(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All bytes of the words, the place where each word starts, and the hashed contexts of every byte."""
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    before, contexts = np.zeros(len(data), np.uint64), []
    for k in range(1, 5):
        earlier = np.full(len(data), END, np.uint64)
        earlier[k:] = np.where(place[k:] >= k, data[:-k], END)
        before = before * np.uint64(256) + earlier
        contexts.append(mixed(before + np.uint64(k << 40)))
    whole = np.zeros(len(data), np.uint64)
    for k in range(int(place.max(initial=0))):
        at = np.flatnonzero(place == k + 1) if k < 24 else None
        if at is None:  # a very long word goes on with the hash of its last bytes
            whole[place > 24] = contexts[3][place > 24]
            break
        whole[at] = mixed(whole[at - 1] * np.uint64(31) + data[at - 1] + np.uint64(1))
    return data.astype(np.int64), starts, [*contexts, whole]


def _bits(data: np.ndarray, contexts: list[np.ndarray]):
    """For each of the eight bits: its value, and the slot that each predictor looks up."""
    for j in range(8):
        node = _NODE[(1 << j) | (data >> (8 - j))]
        yield (data >> (7 - j)) & 1, [((c ^ node) & np.uint64(n - 1)).astype(np.int64) for c, n in zip(contexts, SLOTS)]


class BitCounts:
    """How often each slot was looked up, and how often the bit was then 1."""

    def __init__(self) -> None:
        self.seen = [np.zeros(n, np.float32) for n in SLOTS]
        self.ones = [np.zeros(n, np.float32) for n in SLOTS]

    def add(self, words: list[bytes], times: np.ndarray, common: np.ndarray) -> None:
        """Count ``words``, each seen so many ``times``. Whole words are only remembered where ``common``."""
        data, starts, contexts = _written(words)
        lengths = np.diff(np.append(starts, len(data)))
        weight, whole = np.repeat(times.astype(np.float64), lengths), np.repeat(np.where(common, times, 0).astype(np.float64), lengths)
        for bit, slots in _bits(data, contexts):
            for i, slot in enumerate(slots):
                w = whole if BACK[i] == 0 else weight
                self.seen[i] += np.bincount(slot, w, SLOTS[i]).astype(np.float32)
                self.ones[i] += np.bincount(slot, w * bit, SLOTS[i]).astype(np.float32)


def _level(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(seen, 0) + 1) / 1.5, LEVELS - 1).astype(np.uint8)


def _vote(seen: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((np.maximum(ones, 0) + UNSEEN) / (np.maximum(seen - ones, 0) + UNSEEN)).astype(np.float32)


class SpellingModel:
    def __init__(self, counts: BitCounts) -> None:
        self.votes = [_vote(n, k) for n, k in zip(counts.seen, counts.ones)]
        self.levels = [_level(n) for n in counts.seen]
        # By the gate, what the whole word's predictor has seen; then by what each predictor has seen. At first, who
        # knows the longest context well decides almost alone.
        self.weights = np.full((LEVELS, len(SLOTS), LEVELS), 0.05)
        self.weights[:2, :4] = np.array([0.1, 0.2, 0.3, 0.4])[:, None]
        self.weights[2:, 4] = 0.85
        self.corrected = np.tile(np.linspace(-8, 8, STEPS), (LEVELS, 1))
        self.known = np.zeros_like(self.weights)
        self.sums, self.hits = np.zeros((LEVELS, STEPS)), np.zeros((LEVELS, STEPS))

    def _mix(self, votes: list[np.ndarray], levels: list[np.ndarray]) -> np.ndarray:
        return np.clip(sum(self.weights[levels[-1], i, n] * v for i, (v, n) in enumerate(zip(votes, levels))), -12, 12)

    def _correct(self, total: np.ndarray, gate: np.ndarray) -> np.ndarray:
        at = np.clip(total, -7.99, 7.99) * 2 + 16
        low = at.astype(np.int64)
        table = self.corrected[gate, low] * (1 - at + low) + self.corrected[gate, low + 1] * (at - low)
        return (total + table) / 2

    def learn(self, counts: BitCounts, words: list[bytes], common: np.ndarray, rate: float = 0.1) -> None:
        """Refine the weights by training words, in small groups, and note in the last pass how often each sum was right. Each
        distinct word counts once, since frequent ones are told by their frequency. Few words are gone through several times."""
        passes = min(max(PART // max(len(words), 1), 1), PASSES)
        order = np.random.Generator(np.random.PCG64(1)).permutation(len(words))
        for turn in range(passes):
            for start in range(0, len(words), GROUP):
                group = order[start : start + GROUP]
                data, starts, contexts = _written([words[i] for i in group])
                lengths = np.diff(np.append(starts, len(data)))
                whole = np.repeat(common[group].astype(np.float32), lengths)
                for bit, slots in _bits(data, contexts):
                    left = [(n[s] - (own := whole if b == 0 else 1), k[s] - own * bit) for n, k, s, b in zip(counts.seen, counts.ones, slots, BACK)]
                    votes, levels = [_vote(*x) for x in left], [_level(x[0]) for x in left]
                    total, gate = self._mix(votes, levels), levels[-1].astype(np.int64)
                    if turn == passes - 1:
                        cell = gate * STEPS + np.rint(np.clip(total, -8, 8) * 2 + 16).astype(np.int64)
                        self.sums += np.bincount(cell, minlength=LEVELS * STEPS).reshape(LEVELS, STEPS)
                        self.hits += np.bincount(cell, bit, LEVELS * STEPS).reshape(LEVELS, STEPS)
                    likely = 1 / (1 + np.exp(-total))
                    error, bend = bit - likely, np.maximum(likely * (1 - likely), 0.01)
                    for i, (v, n) in enumerate(zip(votes, levels)):
                        cell = gate * LEVELS + n
                        known = np.bincount(cell, bend * v * v, LEVELS * LEVELS)
                        step = np.bincount(cell, error * v, LEVELS * LEVELS) / (known + 20)
                        self.weights[:, i, :] += rate * step.reshape(LEVELS, LEVELS)
                        self.known[:, i, :] += known.reshape(LEVELS, LEVELS)

    def learnt(self) -> np.ndarray:
        """What :meth:`learn` has found, as numbers that add up over models that learnt from different words."""
        return np.concatenate([x.ravel() for x in (self.known, self.known * self.weights, self.sums, self.hits)])

    def take(self, learnt: np.ndarray) -> None:
        """Mix as all models did whose :meth:`learnt` were added up: each weight is their mean, by how much they knew of it."""
        size = self.weights.size
        known, weighed = (x.reshape(self.weights.shape) for x in np.split(learnt[: 2 * size], 2))
        self.sums, self.hits = (x.reshape(LEVELS, STEPS) for x in np.split(learnt[2 * size :], 2))
        self.weights = np.where(known > 0, weighed / np.where(known > 0, known, 1), self.weights)
        prior = 1 / (1 + np.exp(-np.linspace(-8, 8, STEPS)))
        rate_of = (self.hits + 20 * prior) / (self.sums + 20)
        self.corrected = np.log(rate_of / (1 - rate_of))

    def log10(self, words: list[bytes]) -> np.ndarray:
        """The logarithm of each word's probability, its ending blank included."""
        out = [np.zeros(0)]
        for k in range(0, len(words), 100_000):
            data, starts, contexts = _written(words[k : k + 100_000])
            total = np.zeros(len(data))
            for bit, slots in _bits(data, contexts):
                levels = [n[s] for n, s in zip(self.levels, slots)]
                sum_ = self._correct(self._mix([v[s] for v, s in zip(self.votes, slots)], levels), levels[-1])
                total -= np.logaddexp(0, np.where(bit == 1, -sum_, sum_))
            out.append(np.add.reduceat(total, starts) / np.log(10))
        return np.concatenate(out)
