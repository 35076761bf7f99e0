"""BagMinHash signatures of word-shingle multisets.

Every shingle owns Poisson processes of points over time and over the
signature's places, one for each range of weights [0, 1), [1, 2), [2, 4), ...;
a shingle that occurs n times takes part with the points whose weight is below
n. A place holds the earliest point that falls on it, so two texts agree at a
place with a probability equal to their weighted Jaccard similarity. Points are
drawn in order of time and only until all places are filled, which takes about
as many points as there are places, times their logarithm, however long a text is.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORD = re.compile(r"\w+")

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
ROLL = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)
CACHED_WORDS = 200_000


class _WordHashes(dict):
    """Hashes of words, remembered up to a bounded number."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_WORDS = _WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing function (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of a text's runs of five words, in lower case.

    A text of one to four words is a single run; one without words has none.
    """
    words = WORD.findall((text or "").lower())
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    if not len(hashes):
        return hashes, np.zeros(0, np.int64)
    size = min(len(ROLL), len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        runs += hashes[i:i + len(runs)] * ROLL[i]
    return np.unique(mix(runs), return_counts=True)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two shingle multisets; 0 if one is empty."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at_a], b[1][at_b]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 0.0


def signatures(texts: list[tuple[np.ndarray, np.ndarray]], places: int) -> np.ndarray:
    """One row of ``places`` point ids per shingle multiset; none may be empty."""
    counts = np.concatenate([c for _, c in texts])
    hashes = np.concatenate([h for h, _ in texts])
    owner = np.repeat(np.arange(len(texts)), [len(h) for h, _ in texts])
    weight = np.bincount(owner, counts, len(texts))

    # One stream of points per shingle and weight range that its count reaches.
    streams = []
    low, high = 0, 1
    left = np.arange(len(hashes))
    while len(left):
        seed = mix(hashes[left] + np.array([high], np.uint64) * GOLDEN)
        streams.append((seed, owner[left], counts[left], np.full(len(left), low),
                        np.full(len(left), high)))
        low, high = high, 2 * high
        left = left[counts[left] > low]
    seed, owner, count, low, high = (np.concatenate(part) for part in zip(*streams))

    time = np.zeros(len(seed))
    drawn = np.zeros(len(seed), np.uint64)
    pending = np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.uint64)  # beyond the horizon
    best = np.full(len(texts) * places, np.inf)
    winner = np.zeros(len(texts) * places, np.uint64)
    horizon = places * np.log(places) / weight
    unfilled = np.ones(len(texts), bool)
    while unfilled.any():
        late = [pending]
        active, block = np.flatnonzero(unfilled[owner] & (time <= horizon[owner])), 1
        while len(active):
            step = drawn[active, None] + np.arange(1, block + 1, dtype=np.uint64)
            point = mix(seed[active, None] + step * GOLDEN)
            gap = -np.log(((point >> np.uint64(32)).astype(np.float64) + 0.5) * 2.0 ** -32)
            when = time[active, None] + np.cumsum(gap, axis=1) / (high - low)[active, None]
            place = ((point & np.uint64(0xFFFFFFFF)) * np.uint64(places)) >> np.uint64(32)
            slot = owner[active, None] * places + place.astype(np.int64)
            taken = np.ones(when.shape, bool)
            inside = np.flatnonzero(count[active] < high[active])
            if len(inside):  # the count ends within this range: keep the points below it
                rows = active[inside]
                share = (mix(point[inside] ^ GOLDEN) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
                taken[inside] = share * (high - low)[rows, None] < (count - low)[rows, None]
            late.append((when[taken], slot[taken], point[taken]))
            time[active] = when[:, -1]
            drawn[active] += np.uint64(block)
            active = active[when[:, -1] <= horizon[owner[active]]]
            block = min(4 * block, 256)
        when, slot, point = (np.concatenate(part) for part in zip(*late))
        now = when <= horizon[slot // places]
        pending = when[~now], slot[~now], point[~now]
        when, slot, point = when[now], slot[now], point[now]
        np.minimum.at(best, slot, when)
        first = when == best[slot]
        winner[slot[first]] = point[first]
        unfilled = np.isinf(best.reshape(len(texts), places)).any(axis=1)
        horizon[unfilled] *= 1.5
    return winner.reshape(len(texts), places)
