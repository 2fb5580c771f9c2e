"""Token ids of documents in shard files with constant-time access by key.

A shard is one record of a Parquet data set: the raw ids of its documents,
one after another (two bytes each, four for a vocabulary over 65,536), their
keys and the ends of their ids in order, and an index.  The index is a
minimal perfect hash from keys to numbers, under which the document's row in
the shard is stored.  Shards hold ascending ranges of keys.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridloom.llm.perfect_hash import PerfectHash
from gridloom.llm.texts import blocks, filled, read_texts, split_words
from gridloom.session import scratch_path

#: Ids in a shard, but for a longer document; a shard is handled in one piece.
SHARD_IDS = 1 << 20
SHARD_SCHEMA = "part int, number int, first_key long, last_key long, n_ids long, width int, keys binary, missing int, ends binary, index binary, rows binary, ids binary"


class WordEncoder:
    """Ids of single words, each distinct one encoded once.

    The tokenizer must not join across white space.  With ``plain_letters``
    it also lower-cases and splits words into letters and marks, as the
    vocabulary with word ends does: words of ASCII letters then go straight to its
    model, which saves most of the time and gives the same ids.
    """

    KNOWN = 400_000
    PLAIN = re.compile(r"([A-Za-z]+)([.,]?)")

    def __init__(self, definition: str, plain_letters: bool):
        self.tokenizer, self.plain = Tokenizer.from_str(definition), plain_letters
        self.known: dict[str, list[int]] = {}

    def _piece(self, piece: str) -> list[int]:
        ids = self.known.get(piece)
        if ids is None:
            if len(self.known) >= self.KNOWN:
                self.known.clear()
            ids = self.known[piece] = [t.id for t in self.tokenizer.model.tokenize(piece)]
        return ids

    def words(self, words: list[str]) -> list[list[int]]:
        out: list[list[int] | None] = [None] * len(words)
        if self.plain:
            for i, word in enumerate(words):
                if match := self.PLAIN.fullmatch(word):
                    letters, mark = match.groups()
                    out[i] = self._piece(letters.lower()) + self._piece(mark) if mark else self._piece(letters.lower())
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, encoding in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False), strict=True):
            out[i] = encoding.ids
        return out

    def texts(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, the end id behind each text, and the number of ids of each."""
        numbers, distinct, counts = split_words(texts)
        encoded = [*self.words(distinct.to_pylist()), [end_id]]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        pool = np.fromiter((t for ids in encoded for t in ids), np.uint32, int(size.sum()))
        numbers = np.insert(numbers.astype(np.int64), np.cumsum(counts), len(encoded) - 1)
        per_word = size[numbers]
        ends = np.cumsum(per_word)
        ids = pool[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat((np.cumsum(size) - size)[numbers] - (ends - per_word), per_word)]
        last = ends[np.cumsum(counts + 1) - 1]
        return ids, np.diff(last, prepend=0)


def _shard(part: int, number: int, keys: pa.Array, ids: np.ndarray, counts: np.ndarray, width: int) -> dict:
    """One record.  A key that comes again is indexed at its first place; rows without a key come first and are not indexed."""
    missing = keys.null_count
    present = keys.slice(missing).to_numpy(zero_copy_only=False).astype("<i8")
    distinct, first = np.unique(present, return_index=True)
    index, rows = PerfectHash.of(distinct), np.zeros(len(distinct), "<u4")
    rows[index.find(distinct)] = missing + first
    return {"part": part, "number": number, "first_key": int(present[0]) if len(present) else None,
            "last_key": int(present[-1]) if len(present) else None, "n_ids": int(counts.sum()), "width": width, "keys": present.tobytes(),
            "missing": missing, "ends": np.cumsum(counts).astype("<i8").tobytes(), "index": index.to_bytes(), "rows": rows.tobytes(),
            "ids": ids.astype(f"<u{width}").tobytes()}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, plain_letters: bool = False) -> None:
    """Encode ``docs`` (doc_id, text) with a tokenizer file and write the shards to ``path``.

    ``end_id`` closes every document; null and empty texts hold nothing else.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    width = 2 if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else 4
    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("first_key", pa.int64()), ("last_key", pa.int64()), ("n_ids", pa.int64()),
                        ("width", pa.int32()), ("keys", pa.binary()), ("missing", pa.int32()), ("ends", pa.binary()), ("index", pa.binary()),
                        ("rows", pa.binary()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, number = WordEncoder(definition, plain_letters), 0
        for block in blocks(batches):
            ids, counts = encoder.texts(filled(block.column("text")), end_id)
            ends = np.cumsum(counts)
            cuts = [0, *(np.flatnonzero(np.diff(ends // SHARD_IDS)) + 1).tolist(), len(counts)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                own = ids[ends[a] - counts[a] : ends[b - 1]]
                shard = _shard(block.column("part")[a].as_py(), number, block.column("doc_id").slice(a, b - a), own, counts[a:b], width)
                yield pa.RecordBatch.from_pylist([shard], schema=schema)
                number += 1

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.col("doc_id").asc_nulls_first()
    ordered = docs.select("doc_id", "text").repartitionByRange(ranges, key).sortWithinPartitions(key, "text")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


class Shard:
    """A shard as it was written."""

    def __init__(self, record: dict):
        self.missing, self.keys = record["missing"], np.frombuffer(record["keys"], "<i8")
        self.ends, self.ids = np.frombuffer(record["ends"], "<i8"), np.frombuffer(record["ids"], f"<u{record['width']}")
        self.index, self.rows = PerfectHash.from_bytes(record["index"]), np.frombuffer(record["rows"], "<u4")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, in constant time; -1 if the shard doesn't hold it."""
        number = self.index.find(keys)
        return np.where(number >= 0, self.rows[number].astype(np.int64), -1) if len(self.rows) else number

    def span(self, row: int) -> tuple[int, int]:
        """Where the ids of a row begin and end."""
        return int(self.ends[row - 1]) if row else 0, int(self.ends[row])


def read_documents(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """doc_id and ids of the given keys that are present; only shards whose range can hold one are read."""
    wanted = np.unique(np.asarray(keys, np.int64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch.to_pylist():
                shard, inside = Shard(record), wanted[(wanted >= record["first_key"]) & (wanted <= record["last_key"])]
                found = [(int(key), shard.ids[slice(*shard.span(row))].tolist()) for key, row in zip(inside, shard.find(inside).tolist(), strict=True) if row >= 0]
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()), pa.array([v for _, v in found], pa.list_(pa.int64()))], names=["doc_id", "ids"])

    low, high = (int(wanted[0]), int(wanted[-1])) if len(wanted) else (1, 0)
    shards = spark.read.parquet(path).filter((F.col("last_key") >= low) & (F.col("first_key") <= high))
    return shards.mapInArrow(find, "doc_id long, ids array<long>")


def token_ranges(spark: SparkSession, path: str) -> DataFrame:
    """For each document in the files: doc_id, start (ids of all before it), n_tokens, and the CRC-32 of its ids as 32-bit numbers."""
    shards = spark.read.parquet(path)
    # One small row for each shard.
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    begins = shards.select("part", "number", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("begin"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                record = batch.slice(i, 1).to_pylist()[0]
                shard = Shard(record)
                again = np.concatenate((np.zeros(min(1, len(shard.keys)), bool), shard.keys[1:] == shard.keys[:-1]))
                # The index leads to the first row of a key; what repeats one, or has none, is read in order.
                rows = [*range(shard.missing), *np.where(again, shard.missing + np.arange(len(again)), shard.find(shard.keys)).tolist()]
                spans = [shard.span(row) for row in rows]
                yield pa.RecordBatch.from_arrays([
                    pa.array([None] * shard.missing + shard.keys.tolist(), pa.int64()),
                    pa.array([record["begin"] + a for a, _ in spans], pa.int64()), pa.array([b - a for a, b in spans], pa.int64()),
                    pa.array([zlib.crc32(shard.ids[a:b].astype("<u4").tobytes()) for a, b in spans], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.join(F.broadcast(begins), ["part", "number"]).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all documents as token files, in doc_id order, and tell from the files where each one's ids are."""
    path = scratch_path(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_texts(spark, root), path, tokenizer, end_id, plain_letters=True)
    return token_ranges(spark, path)
