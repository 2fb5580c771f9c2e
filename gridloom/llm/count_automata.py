"""Weighted acyclic automata over words: how often each phrase occurs, with shared beginnings stored once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Words of the longest phrase that is counted.
DEPTH = 4


@dataclass
class CountAutomaton:
    """An automaton without cycles, its states in the order of the sorted phrases that lead to them.

    A state is reached from the nearest earlier one that is a level higher,
    over its ``label`` (a place in ``words``).  ``weight`` is the number of
    occurrences of the phrase read on the way there.
    """

    words: pa.BinaryArray
    depth: np.ndarray  # 1 to DEPTH
    label: np.ndarray
    weight: np.ndarray

    def phrases(self) -> np.ndarray:
        """A row for each state: the labels on the way there plus 1, then zeros."""
        rows, at = np.zeros((len(self.depth), DEPTH), np.int64), np.arange(len(self.depth))
        for d in range(DEPTH):
            last = np.maximum.accumulate(np.where(self.depth == d + 1, at, 0))
            rows[:, d] = np.where(self.depth > d, self.label[last] + 1, 0)
        return rows


def _sorted_order(phrases: np.ndarray, n_words: int) -> np.ndarray:
    base = n_words + 1
    return np.lexsort((phrases[:, 2] * base + phrases[:, 3], phrases[:, 0] * base + phrases[:, 1]))


def _new_states(phrases: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
    """For sorted phrases: at which levels each one leaves the way of the one before it."""
    fresh = np.ones(phrases.shape, bool)
    fresh[1:] = phrases[1:] != phrases[:-1]
    if group is not None:
        fresh[1:, 0] |= group[1:] != group[:-1]
    return np.logical_or.accumulate(fresh, axis=1)


def shard_automata(codes: np.ndarray, joined: np.ndarray, words: pa.BinaryArray, ranges: int) -> Iterator[tuple[int, CountAutomaton]]:
    """One automaton for each prefix range that occurs in a shard, over all phrases of 1 to ``DEPTH`` words.

    ``codes`` are the words in order, ``joined`` tells whether a word and the
    next may stand in one phrase.  A phrase belongs to the range of its first
    two words, a single word to its own.  Phrases are sorted and added one
    after another, each with only the states in which it leaves the one before.
    """
    n = len(codes)
    if not n:
        return
    ways, go = np.zeros((n, DEPTH), np.int64), np.ones(n, bool)
    ways[:, 0] = codes + 1
    for d in range(1, DEPTH):
        go = go[: n - d] & joined[d - 1 : n - 1]
        ways[: n - d, d] = np.where(go, codes[d:] + 1, 0)
    counts = np.bincount(codes, minlength=len(words))
    single = np.zeros((len(words), DEPTH), np.int64)
    single[:, 0] = np.arange(len(words)) + 1
    ways = np.concatenate((single, ways[ways[:, 1] > 0]))
    ways = ways[_sorted_order(ways, len(words))]

    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))
    with np.errstate(over="ignore"):
        mixed = hashes[ways[:, 0] - 1] + np.where(ways[:, 1] > 0, hashes[ways[:, 1] - 1], 0) * np.uint64(0x9E3779B97F4A7C15)
    part = ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(ranges)).astype(np.uint16 if ranges <= 1 << 16 else np.int64)
    order = np.argsort(part, kind="stable")
    ways, part = ways[order], part[order]

    fresh = _new_states(ways, part)
    weights = np.zeros(ways.shape, np.int64)
    weights[:, 0] = np.where(ways[:, 1] == 0, counts[ways[:, 0] - 1], 0)
    for d in range(1, DEPTH):
        begins = np.flatnonzero(fresh[:, d])
        weights[begins, d] = np.diff(begins, append=len(ways))
    row, level = np.nonzero(fresh & (ways > 0))
    label, weight, part = ways[row, level] - 1, weights[row, level], part[row]
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        used, own = np.unique(label[a:b], return_inverse=True)
        yield int(part[a]), CountAutomaton(words.take(pa.array(used)), level[a:b] + 1, own, weight[a:b])


def union(parts: Sequence[CountAutomaton]) -> CountAutomaton:
    """One automaton that holds every phrase of ``parts``, its weights added up."""
    coded = pa.chunked_array([p.words for p in parts], pa.binary()).combine_chunks().dictionary_encode()
    codes, words = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
    offset = np.cumsum([0, *(len(p.words) for p in parts)])
    renamed = [CountAutomaton(words, p.depth, codes[o + p.label], p.weight) for p, o in zip(parts, offset[:-1], strict=True)]
    phrases, weight = np.concatenate([p.phrases() for p in renamed]), np.concatenate([p.weight for p in parts])
    order = _sorted_order(phrases, len(words))
    phrases = phrases[order]
    begins = np.flatnonzero(_new_states(phrases)[:, -1])
    phrases = phrases[begins]
    depth = np.count_nonzero(phrases, axis=1)
    return CountAutomaton(words, depth, phrases[np.arange(len(phrases)), depth - 1] - 1, np.add.reduceat(weight[order], begins) if len(begins) else weight[:0])


def spelled(automaton: CountAutomaton, states: np.ndarray) -> pa.Array:
    """The phrases of some states, their words joined by spaces."""
    ways = automaton.phrases()[states]
    columns = [automaton.words.take(pa.array(ways[:, d] - 1, mask=ways[:, d] == 0)).cast(pa.string()) for d in range(DEPTH)]
    return pc.binary_join_element_wise(*columns, " ", null_handling="skip")


def _shortest(values: np.ndarray) -> np.ndarray:
    """``values`` in the narrowest whole numbers that hold them."""
    return values.astype(next(kind for kind in _KINDS.values() if values.max(initial=0) <= np.iinfo(kind).max))


_KINDS = {1: "<u1", 2: "<u2", 4: "<u4", 8: "<i8"}


def packed(automaton: CountAutomaton) -> bytes:
    """The automaton as one byte string."""
    words = pa.concat_arrays([automaton.words])
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    columns = [automaton.depth.astype(np.uint8), _shortest(automaton.label), _shortest(automaton.weight), _shortest(np.diff(ends))]
    head = np.array([len(automaton.depth), len(words), *(c.itemsize for c in columns[1:])], "<i8")
    return head.tobytes() + b"".join(c.tobytes() for c in columns) + bytes(memoryview(words.buffers()[2])[ends[0] : ends[-1]])


def unpacked(data: bytes) -> CountAutomaton:
    """An automaton from what :func:`packed` made of it."""
    states, n_words, *widths = np.frombuffer(data, "<i8", 5).tolist()
    at, columns = 40, []
    for width, n in zip((1, *widths), (states, states, states, n_words), strict=True):
        columns.append(np.frombuffer(data, _KINDS[width], n, at).astype(np.int64))
        at += width * n
    ends = np.concatenate(([0], np.cumsum(columns.pop()))).astype(np.int32)
    return CountAutomaton(pa.Array.from_buffers(pa.binary(), n_words, [None, pa.py_buffer(ends), pa.py_buffer(data[at:])]), *columns)
