"""Hashing of symbol windows: which windows of ``length`` symbols could repeat, and where they lie.

A text is an array of 64-bit symbol codes (bytes or words). Each window of ``length`` symbols is
given the smallest hash of the shorter grams inside it. That value depends on nothing but the
window's own symbols, so equal windows always have equal values. Neighbouring windows mostly share
theirs, which cuts a text into a few runs of windows that can be compared and routed as one piece.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_SHIFT = np.uint64(32)
_MULTIPLIERS = np.random.default_rng(20240229).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Window starts handled at a time, so that the hash arrays of a very long text stay small.
_SLICE = 1 << 19
#: Windows in a run at most. Periodic text gives long runs; cut alike everywhere, their parts still meet.
_LONGEST = 64


class Runs(NamedTuple):
    """Maximal runs of consecutive windows with the same key, within one document each."""

    doc: np.ndarray  # index of the document
    first: np.ndarray  # position of the first window's first symbol
    end: np.ndarray  # position after the last window's last symbol
    key: np.ndarray  # the windows' common key


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> _SHIFT
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> _SHIFT
    return x


def gram_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """The hash of ``codes[i:i + k]`` for every i; built from grams of 1, 2, 4, ... symbols."""
    out, covered, power, size, level = None, 0, codes, 1, 0
    while True:
        if k & size:
            if out is None:
                out = power
            else:
                n = min(len(out), len(power) - covered)
                out = out[:n] * _MULTIPLIERS[15 - level] + power[covered : covered + n]
                out ^= out >> _SHIFT
            covered += size
        if covered == k:
            return mix(out)
        power = power[:-size] * _MULTIPLIERS[level] + power[size:]
        power ^= power >> _SHIFT
        size, level = size * 2, level + 1


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``x[i:i + width]`` for every i."""
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :]) if size < width else x


def window_runs(codes: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> Runs:
    """Runs of the windows of ``length`` symbols in each document ``codes[offsets[i]:offsets[i + 1]]``.

    ``codes`` may be a smaller integer type (bytes); codes are widened and mixed slice by slice.
    Documents shorter than ``length`` have no window.
    """
    parts = []
    ends = offsets[1:]
    for a in range(0, max(0, len(codes) - length + 1), _SLICE):
        piece = codes[a : a + _SLICE + length - 1]
        keys = sliding_min(gram_hashes(mix(piece.astype(np.uint64) + np.uint64(1)), gram), length - gram + 1)
        starts = np.arange(a, a + len(keys))
        doc = np.searchsorted(ends, starts[[0, -1]], side="right")
        bounds = np.clip(ends[doc[0] : doc[1] + 1], a, a + len(keys))
        owner = np.repeat(np.arange(doc[0], doc[1] + 1), np.diff(np.concatenate([[a], bounds])))
        fits = starts + length <= ends[owner]
        fresh = np.empty(len(keys), bool)
        fresh[0] = True
        fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(fresh & fits)
        after = np.flatnonzero(np.concatenate([fits[:-1] & (fresh[1:] | ~fits[1:]), fits[-1:]]))
        times = (after - first) // _LONGEST + 1
        run = np.repeat(np.arange(len(first)), times)
        begin = first[run] + _LONGEST * (np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times))
        last = np.minimum(begin + _LONGEST - 1, after[run])
        parts.append(Runs(owner[begin], starts[begin], starts[last] + length, keys[begin]))
    if not parts:
        none = np.empty(0, np.int64)
        return Runs(none, none, none, none.astype(np.uint64))
    return Runs(*(np.concatenate(x) for x in zip(*parts, strict=True)))
