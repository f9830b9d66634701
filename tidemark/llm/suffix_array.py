"""Removal of repeated byte strings through enhanced suffix arrays.

The suffixes of all segments of a bucket (see ``repeats``) are sorted, and neighbours compared for
the length of their common prefix. A scan over these lengths with a stack yields the tree of
intervals whose suffixes share a prefix: each interval is a repeated string with all its
occurrences. Intervals whose occurrences all follow the same byte are left out, as the string one
byte longer to the left has the same occurrences and covers them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tidemark.llm.repeats import Bytes, Stretches, remove_repeats, repeat_groups
from tidemark.llm.windows import gram_hashes, mix

GRAM = 16


def suffix_array(codes: np.ndarray, ends: np.ndarray, starts: np.ndarray, heads: np.ndarray, head: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes ``codes[starts[i]:ends[i]]``, and each one's common prefix with the one before.

    Suffixes are sorted by the 64-bit hash of their first ``head`` bytes, given in ``heads``, and then by
    the bytes after these. That brings common prefixes together as alphabetical order would, with fewer
    comparisons. The common prefix is 0 where even the first ``head`` bytes differ.
    """
    rest = ends - starts - head
    width = int(rest.max()) if len(starts) else 0
    eight = np.lib.stride_tricks.sliding_window_view(np.concatenate([codes, np.zeros(width + 8, np.uint8)]), 8)
    columns = []
    for at in range(0, width, 8):
        value = eight[np.minimum(starts + (head + at), len(codes))].view(">u8").ravel().astype(np.uint64)
        beyond = np.clip(8 - rest + at, 0, 8).astype(np.uint64) * np.uint64(8)  # bits past the end count as zero
        columns.append(np.where(beyond < 64, value >> (beyond & np.uint64(63)) << (beyond & np.uint64(63)), np.uint64(0)))
    order = np.lexsort((*reversed(columns), heads))
    heads, rest = heads[order], rest[order]
    going = heads[1:] == heads[:-1]
    together, common = going.copy(), np.zeros(len(going), np.int64)
    for value in columns:
        value = value[order]
        differ = value[1:] ^ value[:-1]
        same = np.full(len(differ), 8)
        some = np.flatnonzero(differ)
        # The number of leading zero bytes; the exponent of a float may round up, but never past a byte of ones.
        same[some] = 7 - (np.frexp((differ[some] & ~(differ[some] >> np.uint64(1))).astype(np.float64))[1] - 1) // 8
        common += np.where(going, same, 0)
        going &= same == 8
    common = np.where(together, head + np.minimum(common, np.minimum(rest[1:], rest[:-1])), 0)
    return order, np.concatenate([[0], common])[: len(order)]


def prefix_intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """The intervals (length, first, end) of the prefix tree with a common length of ``least`` or more."""
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common[1:], 0], 1):
        first = i - 1
        while stack and stack[-1][0] > length:
            deep, first = stack.pop()
            yield deep, first, i
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def least_within(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first[i]:end[i]]`` for each i; the work doesn't grow with their overlap."""
    least = np.empty(len(first), values.dtype)
    power = np.frexp((end - first).astype(np.float64))[1] - 1
    for k in range(power.max(initial=-1) + 1):  # values[i] is now the smallest of the 2^k from i on
        at = np.flatnonzero(power == k)
        least[at] = np.minimum(values[first[at]], values[end[at] - (1 << k)])
        values = np.minimum(values[: -(1 << k)], values[1 << k :])
    return least


def longest_with_earlier(first: np.ndarray, end: np.ndarray, least: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each sorted suffix the innermost interval that holds it and a smaller document's suffix; else -1.

    ``least`` has each interval's smallest document. Intervals come with the inner ones first, as
    ``prefix_intervals`` gives them. Going outwards, an interval's smallest document can only fall, so
    steps of halving width find the place, and the work hardly grows with the tree's depth.
    """
    root = len(first)
    first, end, least = np.append(first, 0), np.append(end, len(docs)), np.append(least, np.iinfo(np.int64).min)
    outer, inside = np.full(root + 1, root), []
    begins = first.tolist()
    for node, begin in enumerate(begins):
        while inside and begins[inside[-1]] >= begin:
            outer[inside.pop()] = node
        inside.append(node)
    steps = [outer]
    while (steps[-1] != root).any():
        steps.append(steps[-1][steps[-1]])
    at = np.arange(len(docs))
    node = np.searchsorted(end, at, side="right")
    too_far_in = lambda node: (first[node] > at) | (least[node] >= docs)
    for step in reversed(steps):
        node = np.where(too_far_in(step[node]), step[node], node)
    node = np.where(too_far_in(node), outer[node], node)
    return np.where(node == root, -1, node)


def match_by_suffix_array(length: int, all_groups: bool):
    """A function that finds the repeated stretches of a bucket's distinct segments.

    It takes the segments' bytes and offsets, the smallest document that holds each, and whether
    several documents do; such a segment is a repeat as a whole. Without ``all_groups`` it gives each
    suffix only with the longest of its repeats that a smaller document has.
    """

    def match(codes: np.ndarray, offsets: np.ndarray, first_doc: np.ndarray, several: np.ndarray) -> Stretches:
        heads = gram_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), length)
        sizes = np.diff(offsets)
        segment = np.repeat(np.arange(len(sizes)), sizes)[: len(heads)]
        starts = np.flatnonzero(np.arange(len(heads)) + length <= offsets[segment + 1])
        heads, segment = heads[starts], segment[starts]
        whole = np.searchsorted(starts, offsets[:-1])
        string = lambda head, size: mix(head ^ np.asarray(size).astype(np.uint64))
        copied = np.stack([np.arange(len(sizes)), np.zeros(len(sizes), np.int64), sizes, string(heads[whole], sizes).view(np.int64), first_doc])
        out = [copied[:, several]]
        # Only suffixes that share their first bytes after different bytes can start a maximal repeat.
        order = np.argsort(heads, kind="stable")
        starts, heads, segment = starts[order], heads[order], segment[order]
        left = np.where(starts > offsets[segment], codes[starts - 1].astype(np.int64), -1 - starts)
        tops = np.flatnonzero(np.concatenate([[True], heads[1:] != heads[:-1]]))
        diverse = np.minimum.reduceat(left, tops) != np.maximum.reduceat(left, tops)
        keep = np.repeat(diverse, np.diff(np.append(tops, len(starts))))
        starts, heads, segment, left = starts[keep], heads[keep], segment[keep], left[keep]
        if len(starts):
            order, common = suffix_array(codes, offsets[segment + 1], starts, heads, length)
            starts, heads, segment, left = starts[order], heads[order], segment[order], left[order]
            docs = first_doc[segment]
            size, first, end = np.array(list(prefix_intervals(common.tolist(), length)), np.int64).reshape(-1, 3).T
            maximal = least_within(left, first, end) != -least_within(-left, first, end)
            size, first, end = size[maximal], first[maximal], end[maximal]
            least = least_within(docs, first, end)
            if all_groups:
                times = end - first
                node = np.repeat(np.arange(len(size)), times)
                at = np.arange(len(node)) - np.repeat(np.cumsum(times) - times, times) + first[node]
            else:
                node = longest_with_earlier(first, end, least, docs)
                at = np.flatnonzero(node >= 0)
                node = node[at]
            start = starts[at] - offsets[segment[at]]
            out.append(np.stack([segment[at], start, start + size[node], string(heads[at], size[node]).view(np.int64), least[node]]))
        found = np.concatenate(out, axis=1)
        return Stretches(found[0], found[1], found[2], found[3].view(np.uint64), found[4])

    return match


def remove_repeated_bytes(docs: DataFrame, length: int = 50, **columns: str) -> DataFrame:
    """Cut every string of ``length`` bytes that also starts in a document with a smaller id.

    The text column comes back as binary, since a cut may fall inside a character. See
    ``remove_repeats`` for the other columns and for nulls and repeated ids.
    """
    return remove_repeats(docs, Bytes, match_by_suffix_array(length, False), length, GRAM, **columns)


def maximal_repeats(docs: DataFrame, length: int = 50, **columns: str) -> DataFrame:
    """All occurrences of all repeated strings of ``length`` bytes or more; see ``repeat_groups``."""
    return repeat_groups(docs, Bytes, match_by_suffix_array(length, True), length, GRAM, **columns)
