"""Cutting a block of texts into words with array operations on their bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass
class WordBlock:
    """The words of a block of texts, in order."""

    codes: np.ndarray  # each word's place among the distinct words
    distinct: pa.BinaryArray
    owner: np.ndarray  # number of the text that each word is from
    starts: np.ndarray  # where each word's bytes lie in the block
    stops: np.ndarray
    data: np.ndarray  # bytes of all texts
    bounds: np.ndarray  # where each text starts in the block, then the end


def cut_words(texts: pa.StringArray, is_word: np.ndarray, changed: np.ndarray | None = None) -> WordBlock:
    """Words of ``texts`` (no nulls): the longest runs of bytes for which ``is_word`` (256 booleans) holds.

    ``changed`` gives the byte that stands for each byte (256 values), such as
    small letters for capitals.  Words never span two texts.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    buffer = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer is not None else np.zeros(0, np.uint8)
    bounds = offsets.astype(np.int64) - int(offsets[0])
    if changed is not None:
        data = changed[data]
    inside = is_word[data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return WordBlock(none, pa.array([], pa.binary()), none, none, none, data, bounds)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    ends = np.concatenate(([0], np.cumsum(stops - starts))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    owner = np.searchsorted(bounds, starts, side="right") - 1
    return WordBlock(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary, owner, starts, stops, data, bounds)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """256 booleans: true for bytes in one of the ``ranges`` (first and last byte)."""
    found = np.zeros(256, bool)
    for low, high in ranges:
        found[low : high + 1] = True
    return found


#: Bytes of white space between words: space, and tab to carriage return.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
