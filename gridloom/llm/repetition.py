"""Stretches of words that repeat with a fixed period, found through a dictionary of basic factors.

Every stretch of 1, 2, 4, 8, ... words gets a name, made from the names of
its two halves, so that equal stretches share a name.  Where a text repeats
itself with period q, a stretch of the largest power of two up to q comes
again q words later, which is less than twice its own length.  Occurrences
that near to each other form a few arithmetic progressions; the steps
within one and between two of them are the only periods worth trying.
Each is extended as far as it holds, and runs found by several stretches
or by a multiple of their period are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridloom.llm.texts import blocks, filled
from gridloom.llm.word_bytes import WHITE_SPACE, WordBlock, cut_words

#: Words that a run has at least; it also spans two periods.
LEAST_WORDS = 12


@dataclass
class Runs:
    """Maximal runs: places of the first word and after the last one, and the smallest period."""

    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray


def _agreement(words: np.ndarray, a: int, b: int, most: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, up to ``most``; ``words`` may be a reversed view."""
    n, step = 0, 16
    while n < most:
        step = min(step, most - n)
        differ = words[a + n : a + n + step] != words[b + n : b + n + step]
        first = int(differ.argmax())
        if differ[first]:
            return n + first
        n, step = n + step, step * 4
    return most


def _proposals(places: np.ndarray, alike: np.ndarray, owner: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) to try, from the occurrences of all stretches of ``length`` words.

    ``places`` are sorted by name, then place; ``alike`` tells whether the next
    one is another occurrence in the same text.
    """
    step = np.where(alike, np.diff(places, append=0), -1)
    turns = np.append(step[1:] != step[:-1], True)  # the last step of each progression
    ends = np.flatnonzero(turns)
    reach = np.minimum(ends[np.searchsorted(ends, np.arange(len(places)))] + 1, len(places) - 1)
    named = np.zeros(len(owner), np.int64)
    here, at = np.arange(len(places)), np.arange(len(places))
    while True:
        go = alike[at]
        here, at = here[go], at[go]
        period = places[at + 1] - places[here]
        near = period <= 2 * length
        here, at, period = here[near], at[near], period[near]
        if not len(here):
            return
        # Neighbouring places that propose the same period lie in one run: the first is enough.
        place = places[here]
        named[place] = period
        before = np.maximum(place - 1, 0)
        fresh = (named[before] != period) | (owner[before] != owner[place]) | (place == 0)
        yield place[fresh], period[fresh]
        named[place] = 0
        at = reach[at]


def find_runs(words: np.ndarray, owner: np.ndarray, least: int = LEAST_WORDS) -> Runs:
    """All runs of at least ``least`` words and two periods in texts laid end to end, in order.

    ``words`` are word numbers, ``owner`` the (rising) number of the text of each.
    """
    if least < 7:  # shorter ones hold no stretch of four words twice
        raise ValueError("runs of fewer than 7 words can't be searched")
    total = len(words)
    bounds = np.append(np.flatnonzero(np.diff(owner, prepend=-1)), total)
    proposed = []
    names, places, length = words, np.arange(total), 1
    while len(places):
        # Names of stretches twice as long: both halves need a name, in the same text.
        second = places + length
        fits = second < total
        places, second = places[fits], second[fits]
        fits = (names[second] >= 0) & (owner[second] == owner[places])
        places, second = places[fits], second[fits]
        if not len(places):
            break
        pair = names[places] * (total + 1) + names[second]
        order = np.argsort(pair, kind="stable")
        places, pair, length = places[order], pair[order], 2 * length
        same_name = pair[1:] == pair[:-1]
        alike = np.append(same_name & (owner[places[1:]] == owner[places[:-1]]), False)
        kept = alike | np.append(False, alike[:-1])  # stretches that come once in their text lead nowhere
        number = np.cumsum(np.append(True, ~same_name)) - 1
        names = np.full(total, -1, np.int64)
        places, alike = places[kept], alike[kept]
        names[places] = number[kept]
        if length >= 4:
            proposed += _proposals(places, alike, owner, length)
        places = np.sort(places)

    found: dict[tuple[int, int], int] = {}
    if proposed:
        place, period = (np.concatenate(column) for column in zip(*proposed, strict=True))
        order = np.lexsort((place, owner[place], period))
        reverse, known = words[::-1], (0, 0, 0)
        for at, q in zip(place[order].tolist(), period[order].tolist(), strict=True):
            if known[2] == q and known[0] <= at and at + q < known[1]:
                continue
            text = int(np.searchsorted(bounds, at, side="right")) - 1
            low, high = int(bounds[text]), int(bounds[text + 1])
            stop = at + q + _agreement(words, at, at + q, high - at - q)
            start = at - _agreement(reverse, total - at, total - at - q, at - low)
            known = (start, stop, q)
            if stop - start >= max(least, 2 * q):
                found[start, stop] = min(q, found.get((start, stop), q))
    rows = np.array([(a, b, q) for (a, b), q in found.items()], np.int64).reshape(-1, 3)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    return Runs(*rows.T)


def _collapsed(block: WordBlock, runs: Runs, texts: int) -> list[bytes]:
    """Words of each text without those that a run repeats, joined by single spaces."""
    steps = np.zeros(len(block.codes) + 1, np.int64)
    np.add.at(steps, runs.start + runs.period, 1)
    np.subtract.at(steps, runs.stop, 1)
    kept = np.cumsum(steps[:-1]) == 0
    marks = np.zeros(len(block.data) + 1, np.int8)
    marks[block.starts[kept]] += 1
    marks[block.stops[kept]] -= 1
    size = np.where(kept, block.stops - block.starts + 1, 0)
    ends = np.cumsum(size)
    joined = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint8)
    letters = np.ones(len(joined), bool)
    letters[ends[kept] - 1] = False
    joined[letters] = block.data[np.cumsum(marks[:-1], dtype=np.int8) > 0]
    joined = joined.tobytes()
    ends = np.concatenate(([0], np.cumsum(np.bincount(block.owner, size, minlength=texts).astype(np.int64)))).tolist()
    return [joined[a : b - 1] if b > a else b"" for a, b in zip(ends[:-1], ends[1:], strict=True)]


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_words, ``runs`` and ``collapsed``.

    ``runs`` lists (start, length, period) of every stretch of at least
    ``least`` words and two periods that no neighbouring word extends, with
    its smallest period, by start, then period; words lie between ASCII white
    space and count from 0.  ``collapsed`` is the text without the words that
    a run has after its first period, single-spaced.  A null text has no
    words.  Rows are judged one by one, so repeated ones give equal results.
    """
    run = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
    doc_id = docs.schema["doc_id"]
    schema = T.StructType([doc_id, T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            cut = cut_words(filled(block.column("text")), ~WHITE_SPACE)
            runs = find_runs(cut.codes, cut.owner, least)
            counts = np.bincount(cut.owner, minlength=block.num_rows)
            first = np.concatenate(([0], np.cumsum(counts)))
            owner = cut.owner[runs.start]
            listed = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=block.num_rows)))).astype(np.int32)
            values = pa.StructArray.from_arrays([pa.array(runs.start - first[owner]), pa.array(runs.stop - runs.start), pa.array(runs.period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(listed), values),
                 pa.array(_collapsed(cut, runs, block.num_rows), pa.binary()).cast(pa.string())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(search, schema)
