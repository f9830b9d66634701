"""Removal of repeated word passages through suffix automata of reference shards.

The reference for a document is all the documents with smaller ids, which grows with the corpus and
so can't be broadcast. It is sharded by content instead (see ``repeats``): the segments that could
repeat each other meet in one bucket. There a suffix automaton holds the segments of the documents
seen so far, and each next document is streamed through it for its matching statistics: at each word,
the length of the longest reference string that ends there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tidemark.llm.repeats import Stretches, Words, remove_repeats
from tidemark.llm.windows import gram_hashes, mix

GRAM = 8


class SuffixAutomaton:
    """All substrings of the sequences added to it."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, sequence: list[int]) -> None:
        """Add a sequence; what it shares with earlier ones is stored once."""
        after, link, length = self.next, self.link, self.length
        last = 0
        for symbol in sequence:
            known = after[last].get(symbol)
            if known is not None:
                last = known if length[known] == length[last] + 1 else self._split(last, symbol, known)
                continue
            new = len(after)
            after.append({})
            link.append(0)
            length.append(length[last] + 1)
            at = last
            while at >= 0 and symbol not in after[at]:
                after[at][symbol] = new
                at = link[at]
            if at >= 0:
                known = after[at][symbol]
                link[new] = known if length[known] == length[at] + 1 else self._split(at, symbol, known)
            last = new

    def _split(self, at: int, symbol: int, known: int) -> int:
        """Give the string that ends in ``known`` through ``at`` a state of its own."""
        after, link = self.next, self.link
        copy = len(after)
        after.append(dict(after[known]))
        link.append(link[known])
        self.length.append(self.length[at] + 1)
        link[known] = copy
        while at >= 0 and after[at].get(symbol) == known:
            after[at][symbol] = copy
            at = link[at]
        return copy

    def matching_statistics(self, sequence: list[int]) -> Iterator[int]:
        """For each position, the length of the longest known string that ends there."""
        after, link, length = self.next, self.link, self.length
        state = matched = 0
        for symbol in sequence:
            while state and symbol not in after[state]:
                state = link[state]
                matched = length[state]
            if symbol in after[state]:
                state = after[state][symbol]
                matched += 1
            yield matched


def match_by_automaton(length: int):
    """A function that finds what segments of a bucket share with those of smaller documents."""

    def match(codes: np.ndarray, offsets: np.ndarray, first_doc: np.ndarray, _: np.ndarray) -> Stretches:
        found: list[tuple[int, int, int]] = []
        # Only stretches whose windows occur in two segments can match; the rest needs no automaton.
        heads = gram_hashes(mix(codes + np.uint64(1)), length)
        sizes = np.diff(offsets)
        segment = np.repeat(np.arange(len(sizes)), sizes)[: len(heads)]
        starts = np.flatnonzero(np.arange(len(heads)) + length <= offsets[segment + 1])
        _, group, times = np.unique(heads[starts], return_inverse=True, return_counts=True)
        starts = starts[times[group] > 1]
        fresh = np.flatnonzero(np.concatenate([[True], (np.diff(starts) > 1) | (np.diff(segment[starts]) > 0)])[: len(starts)])
        ends = starts[np.append(fresh[1:], len(starts)) - 1] + length if len(starts) else starts
        starts = starts[fresh]
        segment = segment[starts]
        automaton = SuffixAutomaton()
        waiting: list[list[int]] = []
        doc = None
        for n, a, z in zip(segment.tolist(), starts.tolist(), ends.tolist(), strict=True):
            if first_doc[n] != doc:  # a document is not compared with itself
                for sequence in waiting:
                    automaton.add(sequence)
                waiting, doc = [], first_doc[n]
            sequence = codes[a:z].tolist()
            waiting.append(sequence)
            base, begin, end = a - int(offsets[n]), -1, -1
            for at, matched in enumerate(automaton.matching_statistics(sequence), 1):
                if matched >= length:
                    if begin < 0 or at - matched > end:
                        if begin >= 0:
                            found.append((n, base + begin, base + end))
                        begin = at - matched
                    begin, end = min(begin, at - matched), at
            if begin >= 0:
                found.append((n, base + begin, base + end))
        rows = np.array(found, np.int64).reshape(-1, 3)
        none = np.zeros(len(rows), np.uint64)
        return Stretches(rows[:, 0], rows[:, 1], rows[:, 2], none, np.full(len(rows), np.iinfo(np.int64).min))

    return match


def remove_repeated_passages(docs: DataFrame, length: int = 50, **columns: str) -> DataFrame:
    """Cut every passage of ``length`` words that also starts in a document with a smaller id.

    Words are parted by ASCII white space and compared unchanged. The white space after a removed word
    goes with it, the rest of the text stays as it is. See ``remove_repeats`` for the other columns and
    for nulls and repeated ids.
    """
    return remove_repeats(docs, Words, match_by_automaton(length), length, GRAM, **columns)
