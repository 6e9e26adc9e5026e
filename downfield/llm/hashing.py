"""Vectorised hashing of words and word pairs, shared by the text operators.

Texts of a batch are laid end to end as UTF-8 bytes and every word is hashed in one pass, so
the cost is a few array operations per batch and not a Python call per word. The hashes depend
on the bytes alone: every executor, retry and run gives the same values.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_PAIR = np.uint64(0xD6E8FEB86659FD93)

# Bytes of a long text that are hashed at a time.
BLOCK = 1 << 18

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# 0 white space, 1 letters, digits and non-ASCII bytes, 2 other marks.
KINDS = np.full(256, 2, dtype=np.int8)
KINDS[128:] = KINDS[48:58] = KINDS[65:91] = KINDS[97:123] = 1
KINDS[SPACE] = 0

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Powers of the base, grown to the longest block seen.
_POWERS = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least `n` powers of the base and of its inverse modulo 2**64."""
    global _POWERS
    if len(_POWERS[0]) < n:
        size = max(n, 2 * len(_POWERS[0]), 1 << 12)
        _POWERS = tuple(np.multiply.accumulate(np.concatenate(
            (np.ones(1, dtype=np.uint64), np.full(size, b, dtype=np.uint64)))) for b in (_BASE, _INVERSE))
    return _POWERS


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values of an array."""
    ordered = np.sort(values)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))] if len(ordered) else ordered


def _run_hashes(raw: np.ndarray, kinds: np.ndarray, heads: tuple[int, ...] = ()) -> np.ndarray:
    """Hashes of the runs of equal `kinds`, in order; runs of kind 0 are left out.

    For each length in `heads`, hashes of the first bytes of the longer runs follow.

    A run's hash is a difference of running sums, moved back to the start of its block; long
    texts are taken in blocks of whole runs, which bounds the memory.
    """
    cuts = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    starts = np.concatenate(([0], cuts))
    ends = np.concatenate((cuts, [len(raw)]))
    out = []
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK)))
        begin, end = starts[at], ends[to - 1]
        up, down = _powers(int(end - begin))
        sums = np.zeros(end - begin + 1, dtype=np.uint64)
        np.cumsum((raw[begin:end].astype(np.uint64) + np.uint64(1)) * up[:end - begin], out=sums[1:])
        real = kinds[starts[at:to]] > 0
        first, last = starts[at:to][real] - begin, ends[at:to][real] - begin
        out.append((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))
        for n in heads:
            long = first[last - first > n]
            out.append((sums[long + n] - sums[long]) * down[long] + np.uint64(n << 32))
        at = to
    return mix(np.concatenate(out))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of one text, in order; A-Z counts as a-z.

    Words are runs of anything but spaces, tabs and line breaks (bytes 0x20 and 0x09-0x0D). Null
    and empty texts have none. A word's hash does not depend on what stands around it.
    """
    raw = LOWER[_bytes(text)]
    return _run_hashes(raw, (~SPACE[raw]).astype(np.int8)) if len(raw) else raw.astype(np.uint64)


def token_hashes(text: str | None, heads: tuple[int, ...] = ()) -> np.ndarray:
    """Hashes of the words and the runs of other marks of one text, in order, case kept.

    `heads` adds, unordered, the hashes of the first so many bytes of longer words.
    """
    raw = _bytes(text)
    return _run_hashes(raw, KINDS[raw], heads) if len(raw) else raw.astype(np.uint64)


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of the consecutive word pairs; a single word counts as one sequence."""
    if len(words) < 2:
        return mix(words * _PAIR)
    return mix(words[:-1] * _PAIR + words[1:])


def pair_set(text: str | None) -> np.ndarray:
    """The sorted distinct word pairs of a text, as 64-bit hashes."""
    return distinct(pair_hashes(word_hashes(text)))


def stable_seed(parts: Iterable[int]) -> np.ndarray:
    """Well-spread 64-bit constants from small integers."""
    return mix(np.fromiter(parts, dtype=np.uint64) * _BASE + _PAIR)
