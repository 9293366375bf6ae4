"""Token-id files: documents as token ids, entropy coded and decoded in parallel.

A token file is a folder with two Parquet tables. ``frequencies`` holds how
often each id occurs; ``blocks`` holds the ids, coded by the rANS coder of
``rans`` under those shared frequencies. A block has whole documents, a
checksum, and its place in the order of documents, so every block is a
checkpoint from which decoding can start.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm import rans
from stockflow.llm.tables import read_documents
from stockflow.llm.textbytes import TextSlice, find_words, text_slices
from stockflow.session import fresh_path, materialize

END_ID = 1
BLOCK_TOKENS = 1 << 19
CACHED_WORDS = 1 << 20
# Where a block stands and which documents it holds.
_PLACE = "part int, block int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>"


def _kinds() -> np.ndarray:
    """ASCII letters 1, digits 2, punctuation 3; 0 for the apostrophe (of
    contractions), controls and non-ASCII bytes."""
    kinds = np.zeros(256, np.uint8)
    for value in range(33, 127):
        char = chr(value)
        kinds[value] = 0 if char == "'" else 1 if char.isalpha() else 2 if char.isdigit() else 3
    return kinds


class WordTokenizer:
    """Token ids of whole texts by a vocabulary that never joins words.

    Fits tokenizers that ignore case and white space and split letters,
    digits and punctuation before merging: each distinct piece is encoded
    once and then looked up. Texts that may hold special tokens are encoded
    whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.kinds = _kinds()
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found = self._encode(texts)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum()))])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.lengths = np.insert(self.lengths, at, lengths)

    def encode(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a slice's documents, each with END_ID after it, and how
        many ids each has."""
        words = find_words(piece, kinds=self.kinds)
        each, example, where = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_WORDS:
            self._clear()
        new = np.flatnonzero(~np.isin(each, self.hashes, assume_unique=True))
        data = piece.data.tobytes()
        if len(new):
            spans = zip(words.starts[example[new]].tolist(), words.ends[example[new]].tolist())
            self._learn(each[new], [data[a:b].decode() for a, b in spans])
        at = np.searchsorted(self.hashes, each)[where]
        lengths = self.lengths[at]
        owner = np.repeat(words.documents, lengths)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        ids = self.ids[np.repeat(self.starts[at], lengths) + inner]
        counts = np.bincount(owner, minlength=len(piece)) + 1
        out = np.full(len(ids) + len(piece), END_ID, np.int32)
        out[np.arange(len(ids)) + owner] = ids
        if b"<|" not in data:
            return out, counts
        parts = np.split(out, np.cumsum(counts)[:-1])
        for number, (a, b) in enumerate(zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist())):
            if b"<|" in data[a:b]:
                parts[number] = np.array([*self._encode([data[a:b].decode()])[0], END_ID], np.int32)
        return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept by each Python worker with its cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def number_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """All texts as plain token ids, in blocks of whole documents.

    Blocks are numbered in ascending order of ``doc_id`` within a partition,
    and partitions hold ascending ranges of it.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(tokenizer)
        part, block, first = TaskContext.get().partitionId(), 0, 0
        ids, doc_ids, lengths = [], [], []

        def flush() -> pa.RecordBatch:
            nonlocal block, first, ids, doc_ids, lengths
            tokens = np.concatenate(ids)
            row = {"part": part, "block": block, "first_token": first, "n_tokens": len(tokens),
                   "doc_ids": doc_ids, "doc_tokens": lengths, "ids": tokens.astype("<u4").tobytes()}
            block, first = block + 1, first + len(tokens)
            ids, doc_ids, lengths = [], [], []
            return pa.RecordBatch.from_pylist([row], schema=kind)

        longs = pa.list_(pa.int64())
        kind = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
                          ("doc_ids", longs), ("doc_tokens", longs), ("ids", pa.binary())])
        for batch in batches:
            names = batch["doc_id"].to_pylist()
            for piece in text_slices(batch["text"]):
                tokens, counts = own.encode(piece)
                ids.append(tokens)
                doc_ids += names[piece.first_row:piece.first_row + len(piece)]
                lengths += counts.tolist()
                if sum(map(len, ids)) >= BLOCK_TOKENS:
                    yield flush()
        if ids:
            yield flush()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    return ordered.mapInArrow(blocks, f"{_PLACE}, ids binary")


def count_ids(numbered: DataFrame) -> DataFrame:
    """How often each id occurs in all blocks, end ids included: id, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                found[:len(total)] += total
                total = found
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(found, pa.int32()), "n": pa.array(total[found])})

    return numbered.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _frequency_table(spark: SparkSession, path: str) -> rans.FrequencyTable:
    """Built on the driver: one count per id of the vocabulary."""
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    counts = np.zeros(max((row["id"] for row in rows), default=END_ID) + 1, np.int64)
    for row in rows:
        counts[row["id"]] = row["n"]
    return rans.FrequencyTable.from_counts(counts)


def write_token_file(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Write all texts as token ids, in ascending order of ``doc_id``.

    Needs ``doc_id`` and ``text``. A null text is empty and has the end id
    only. Null ids come first; equal ids are ordered by their text. The texts
    are read once: their ids are kept in the work folder until all are counted.
    """
    spark = documents.sparkSession
    numbered = materialize(number_texts(documents, tokenizer), "token-ids")
    count_ids(numbered).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(_frequency_table(spark, path).scaled)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.FrequencyTable(shared.value)
        for batch in batches:
            for row in range(len(batch)):
                payload = rans.encode(np.frombuffer(batch["ids"][row].as_buffer(), "<u4"), table)
                place = batch.slice(row, 1).drop_columns("ids")
                yield place.append_column("checksum", pa.array([zlib.crc32(payload)], pa.int64())).append_column("payload", pa.array([payload], pa.binary()))

    numbered.mapInArrow(code, f"{_PLACE}, checksum long, payload binary").write.parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a token file back: doc_id, start, n_tokens and the ids as
    little-endian unsigned 32-bit integers. Fails on a damaged block."""
    shared = spark.sparkContext.broadcast(_frequency_table(spark, path).scaled)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.FrequencyTable(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                if zlib.crc32(row["payload"]) != row["checksum"]:
                    raise ValueError(f"block {row['part']}/{row['block']} of a token file is damaged")
                tokens = rans.decode(row["payload"], table).astype("<u4")
                lengths = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["part_start"] + row["first_token"] + ends - lengths),
                    "n_tokens": pa.array(lengths),
                    "ids": pa.array([tokens[a:b].tobytes() for a, b in zip(ends - lengths, ends)], pa.binary())})

    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per written partition, summed up in order.
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    return blocks.join(F.broadcast(starts), "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document to a token file in the work folder, read it back
    and return each document's place, length and checksum. The tokenizer file
    defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    path = fresh_path(spark, "token-file")
    write_token_file(read_documents(spark, tables), path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
