"""Rules on how well a public tokenizer's vocabulary fits a text.

Natural text in a language takes a steady number of characters for each
token, rarely falls back to bytes, and spreads over many tokens.  Junk
doesn't: marks glued to words shorten the tokens, foreign bytes fall back,
repetition lowers the entropy.  Each measure has a band for each language
and length class, taken from the middle half of all its documents, and texts
far outside are rejected.  Simple counts of words, marks and repeats come first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.texts import blocks, filled, read_texts, split_words
from gridloom.session import scratch_path

#: Words in a window that counts as repeated when it comes again.
REPEAT_WORDS = 5
#: Tokens from which the next length class begins: short texts vary more and have less entropy, so each class has its own bands.
LENGTH_CLASSES = (50, 100, 200)
#: Distance from the median, in distances between the median and the quartile on that side, beyond which a text is rejected.
BAND_WIDTH = 5.0
#: Least distances that are rejected, whatever the quartiles: characters per token, byte share, bits of entropy.
LEAST_WIDTH = {"chars_per_token": 0.15, "byte_share": 0.02, "token_entropy": 1.0}

_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[list(b"#*$%&|<>")] = 1


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of ``counts`` values."""
    whole = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(counts)
    return whole[ends] - whole[ends - counts]


def _symbols(texts: pa.Array) -> np.ndarray:
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return _sums(_SYMBOL[data], np.diff(offsets))


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _repeated_words(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window of words found twice or more in it."""
    texts = np.repeat(np.arange(len(counts)), counts)
    if len(ids) < REPEAT_WORDS:
        return np.zeros(len(counts), np.int64)
    n = len(ids) - REPEAT_WORDS + 1
    key = texts[:n].astype(np.uint64)
    with np.errstate(over="ignore"):
        for i in range(REPEAT_WORDS):
            key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + ids[i : i + n].astype(np.uint64)
    inside = np.flatnonzero(texts[:n] == texts[REPEAT_WORDS - 1 :])
    order = inside[np.argsort(key[inside], kind="stable")]
    same = key[order][1:] == key[order][:-1]
    again = np.concatenate([order[1:][same], order[:-1][same]])
    steps = np.zeros(len(ids) + 1, np.int64)
    again = np.unique(again)
    steps[again] += 1
    np.subtract.at(steps, again + REPEAT_WORDS, 1)
    return np.bincount(texts, weights=np.cumsum(steps[:-1]) > 0, minlength=len(counts)).astype(np.int64)


def _token_measures(words: pa.Array, ids: np.ndarray, counts: np.ndarray, model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, byte tokens and token entropy in bits of each text; every distinct word is encoded once."""
    encoded = model.encode(words.to_pylist(), num_threads=1)
    size = np.fromiter(map(len, encoded), np.int64, len(encoded))
    tokens = np.fromiter((t for word in encoded for t in word), np.int64, int(size.sum()))
    in_text = np.repeat(np.arange(len(counts)), counts)
    per_word = size[ids]
    place = np.arange(int(per_word.sum())) - np.repeat(np.cumsum(per_word) - per_word, per_word)
    all_tokens = tokens[np.repeat((np.cumsum(size) - size)[ids], per_word) + place]
    text = np.repeat(in_text, per_word)
    n = np.bincount(text, minlength=len(counts))
    is_byte = np.fromiter(map(model.is_byte, range(model.get_piece_size())), bool, model.get_piece_size())
    n_bytes = np.bincount(text[is_byte[all_tokens]], minlength=len(counts))
    key = np.sort(text * len(is_byte) + all_tokens)
    begins = np.flatnonzero(np.concatenate((np.ones(min(1, len(key)), bool), key[1:] != key[:-1])))
    times = np.diff(np.append(begins, len(key)))
    # Entropy: log2 n - sum(c log2 c) / n over the counts c of its tokens.
    weighted = np.bincount(key[begins] // len(is_byte), weights=times * np.log2(times), minlength=len(counts))
    entropy = np.log2(np.maximum(n, 1)) - weighted / np.maximum(n, 1)
    return n, n_bytes, entropy


def measure_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Counts and token measures for each row of ``docs`` (doc_id, text, lang).

    ``vocabulary`` is a SentencePiece model file with byte fallback, read
    here and sent to the workers.  Words lie between ASCII white space; null
    texts have none.  ``kind`` is the language, or the script where it is null.
    """
    with open(vocabulary, "rb") as file:
        proto = file.read()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        for block in blocks(batches):
            texts = filled(block.column("text"))
            ids, words, counts = split_words(texts)
            chars = _sums(pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)[ids], counts)
            tokens, byte_tokens, entropy = _token_measures(words, ids, counts, model)
            columns = {
                "doc_id": block.column("doc_id"), "kind": block.column("kind"), "n_words": pa.array(counts),
                "word_chars": pa.array(chars), "n_symbols": pa.array(_symbols(texts).astype(np.int64)),
                "n_dup_lines": pa.array([_repeated_lines(t) for t in texts.to_pylist()], pa.int64()),
                "n_repeat_words": pa.array(_repeated_words(ids, counts)), "n_tokens": pa.array(tokens.astype(np.int64)),
                "chars_per_token": pa.array(chars / np.maximum(tokens, 1)),
                "byte_share": pa.array(byte_tokens / np.maximum(tokens, 1)), "token_entropy": pa.array(entropy)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.select("doc_id", "text", F.coalesce("lang", script_of()).alias("kind")).mapInArrow(
        measure, "doc_id long, kind string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "n_tokens long, chars_per_token double, byte_share double, token_entropy double")


def script_of(text: str = "text") -> Column:
    """The first script of these that the text has letters of, for texts of unknown language."""
    scripts = {"Han": "han", "Hiragana": "kana", "Hangul": "hangul", "Cyrillic": "cyrillic", "Arabic": "arabic", "Devanagari": "devanagari"}
    found = None
    for name, label in scripts.items():
        test = F.col(text).rlike(rf"\p{{Is{name}}}")
        found = F.when(test, label) if found is None else found.when(test, label)
    return found.otherwise("latin")


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def with_bands(measured: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """Add ``in_band``: whether all measures lie in the bands of the text's language or script.

    Bands come from all texts of the same language and length class that pass
    the simple rules, however few.  A text is in band if none there passes them.
    """
    length = sum((F.col("n_tokens") >= least).cast("int") for least in LENGTH_CLASSES)
    measured, columns = measured.withColumn("_length", length), measured.columns
    # A row for each length class of each language.
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(f"_{m}") for m in LEAST_WIDTH]
    bands = measured.filter(~base_failed()).groupBy("kind", "_length").agg(*quartiles)
    banded = measured.join(F.broadcast(bands), ["kind", "_length"], "left")
    inside = F.lit(True)
    for m, least in LEAST_WIDTH.items():
        low, mid, high = (F.col(f"_{m}")[i] for i in range(3))
        inside &= F.col(m).between(mid - F.greatest(width * (mid - low), F.lit(least)), mid + F.greatest(width * (high - mid), F.lit(least)))
    return banded.withColumn("in_band", F.coalesce(inside, F.lit(True))).select(*columns, "in_band")


def document_fertility(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts, token measures and verdict of every document."""
    path = scratch_path(spark, "measures")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    measure_texts(read_texts(spark, root), os.path.join(folder, "piece_bpe_32k.model")).write.parquet(path)
    judged = with_bands(spark.read.parquet(path))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed().alias("base_failed"),
        (~base_failed() & F.col("in_band")).alias("kept"), "chars_per_token", "byte_share", "token_entropy")
