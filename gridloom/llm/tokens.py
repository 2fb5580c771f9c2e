"""Hashed words of many texts at once, straight from their UTF-8 bytes.

A word is a run of letters (all non-ASCII characters count as letters),
of digits, or of other marks.  Words are hashed without regard to case;
what their case looked like is kept as a shape.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Shapes of words.
LOWER, CAPITAL, CAPS, DIGITS, MARKS = range(5)
#: Bytes looked at together; a longer text is cut at a space.
RANGE_BYTES = 1 << 20

#: Neighbouring bytes inside a word that make a letter group, and lengths of a word's beginnings that are groups too.
GRAM, BEGINNINGS = 4, (4, 5, 6)

_SPACE, _LETTER, _DIGIT, _MARK = range(4)
_KIND = np.full(256, _MARK, np.uint8)
_KIND[:33] = _SPACE
_KIND[ord("0") : ord("9") + 1] = _DIGIT
_KIND[ord("a") : ord("z") + 1] = _KIND[ord("A") : ord("Z") + 1] = _KIND[128:] = _LETTER
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
#: Weights of the bytes of a word, repeating for very long words.
with np.errstate(over="ignore"):
    _POWERS = np.multiply.accumulate(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


class Words(NamedTuple):
    """One entry for each word: its hash, shape and text number; and hashes of letter groups, the first of a word marked, with their word's number."""

    hashes: np.ndarray
    shapes: np.ndarray
    texts: np.ndarray
    grams: np.ndarray
    gram_words: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that any of them can be cut out."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return values ^ (values >> np.uint64(32))


def _range_words(data: np.ndarray, first_text: int, text_starts: np.ndarray, with_grams: bool) -> Words:
    kind = _KIND[data]
    new = np.empty(len(data), bool)
    new[0] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    new[text_starts] = True
    starts = np.flatnonzero(new)
    kinds = kind[starts]
    lengths = np.diff(np.append(starts, len(data)))
    owner = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
    place = np.arange(len(data), dtype=np.int32) - starts.astype(np.int32)[owner]
    folded = _FOLD[data].astype(np.uint64)
    with np.errstate(over="ignore"):
        hashes = np.add.reduceat((folded + np.uint64(1)) * _POWERS[place & 255], starts)
    upper = np.add.reduceat((data >= 65) & (data <= 90), starts, dtype=np.int32)
    shapes = np.where(kinds == _DIGIT, DIGITS, np.where(kinds == _MARK, MARKS, np.where(
        (upper > 1) & (2 * upper > lengths), CAPS, np.where(upper > 0, CAPITAL, LOWER)))).astype(np.uint8)
    is_word = kinds != _SPACE
    text = first_text + np.searchsorted(text_starts, starts, side="right")
    grams = gram_words = np.empty(0, np.int32)
    if with_grams:
        number = np.cumsum(is_word, dtype=np.int32) - 1
        # Every run of GRAM letters, and the word's beginnings of these lengths with a mark.
        inner = np.flatnonzero((kind == _LETTER) & (place > 0) & (lengths[owner] - place >= GRAM))
        first, length = starts[kinds == _LETTER], lengths[kinds == _LETTER]
        padded = np.concatenate([folded, np.zeros(max(BEGINNINGS), np.uint64)])
        values, words = [sum(folded[inner + i] * _POWERS[i] for i in range(GRAM))], [number[owner[inner]]]
        for size in BEGINNINGS:
            use = (length >= size) | (size == BEGINNINGS[0])
            at, inside = first[use], length[use]
            values.append(sum(padded[at + i] * (inside > i) * _POWERS[i] for i in range(size)) + _POWERS[9 + size])
            words.append(number[owner[at]])
        gram_words = np.concatenate(words)
        order = np.argsort(gram_words, kind="stable")
        grams, gram_words = (mixed(np.concatenate(values)[order]) >> np.uint64(40)).astype(np.int32), gram_words[order]
    return Words(mixed(hashes[is_word]), shapes[is_word], text[is_word].astype(np.int64), grams, gram_words)


def hashed_words(texts: pa.Array, with_grams: bool = False) -> Words:
    """All words of an Arrow array of strings without nulls."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    parts, at, end, n_words = [], int(offsets[0]), int(offsets[-1]), 0
    while at < end:
        stop = min(at + RANGE_BYTES, end)
        if stop < end:  # back to a space, if the range has one
            spaces = np.flatnonzero(whole[at:stop] <= 32)
            stop = at + int(spaces[-1]) + 1 if len(spaces) else stop
        inside = np.unique(offsets[(offsets > at) & (offsets < stop)])
        part = _range_words(whole[at:stop], 0, inside - at, with_grams)
        # Text number: how many texts have begun by then, empty ones included.
        begun = np.searchsorted(offsets, np.concatenate(([at], inside)), side="right") - 1
        parts.append(part._replace(texts=begun[part.texts], gram_words=part.gram_words + n_words))
        n_words += len(part.hashes)
        at = stop
    if not parts:
        nothing = np.empty(0, np.int64)
        return Words(nothing.astype(np.uint64), nothing.astype(np.uint8), nothing, nothing.astype(np.int32), nothing.astype(np.int32))
    return Words(*(np.concatenate(column) for column in zip(*parts, strict=True)))
