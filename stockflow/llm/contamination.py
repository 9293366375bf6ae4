"""Finding benchmark passages in documents by SimHash windows.

A document is compared with a benchmark item through windows of the item's
length. Windows are fingerprinted by SimHash over five-word shingles. A
multi-index finds every item within a Hamming radius: fingerprints are cut
into blocks, and two that differ in at most ``RADIUS`` bits differ in at most
``RADIUS // BLOCKS`` bits of some block. Candidates are then compared exactly,
shingles weighted by how often they occur.

Only windows that share a shingle with an item are fingerprinted; all others
have similarity 0.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tables import read_benchmark, read_documents
from stockflow.llm.textbytes import byte_class, find_words, shingle_hashes, text_slices

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
RADIUS = 20
BLOCKS = 7
# Items compared in one pass; a longer benchmark takes several passes.
ITEMS_AT_ONCE = 2000
_NOT_WORD = byte_class(bytes(value for value in range(128) if not chr(value).isalnum()))
_KIND = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())]))


def simhash(shingles: np.ndarray) -> np.ndarray:
    """64 bits: each is the majority vote of the shingles' hash bits."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    return bits.sum(axis=0, dtype=np.int64) * 2 > len(shingles)


def weighted_similarity(left: Counter, right: Counter) -> float:
    """Sum of the lesser over the sum of the greater shingle counts."""
    return sum((left & right).values()) / max(sum((left | right).values()), 1)


class HammingIndex:
    """Fingerprints found by blocks of bits, complete within RADIUS."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        self.blocks = np.array_split(np.arange(64), BLOCKS)
        self.near = []
        for block in self.blocks:
            values = (np.arange(1 << len(block))[:, None] >> np.arange(len(block))) & 1
            own = fingerprints[:, block].astype(np.int64)
            distance = values.sum(axis=1)[:, None] + own.sum(axis=1) - 2 * values @ own.T
            self.near.append(distance <= RADIUS // BLOCKS)

    def search(self, fingerprint: np.ndarray) -> np.ndarray:
        """Numbers of all fingerprints within RADIUS bits."""
        candidates = np.zeros(len(self.fingerprints), bool)
        for block, near in zip(self.blocks, self.near):
            candidates |= near[int((fingerprint[block].astype(np.int64) << np.arange(len(block))).sum())]
        found = np.flatnonzero(candidates)
        return found[(self.fingerprints[found] != fingerprint).sum(axis=1) <= RADIUS]


class BenchmarkItems:
    """The shingles, lengths and fingerprints of some benchmark items."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        self.ids, self.sizes, self.weights, prints = [], [], [], []
        owners, places, hashes = [], [], []
        for piece in text_slices(pa.array(texts, pa.string())):
            words = find_words(piece, _NOT_WORD)
            shingles, first = shingle_hashes(words, SHINGLE_WORDS)
            document = words.documents[first]
            for number in range(len(piece)):
                own = shingles[document == number]
                n_words = int((words.documents == number).sum())
                if n_words < SHINGLE_WORDS:
                    continue
                owners += [len(self.ids)] * len(own)
                places += range(len(own))
                hashes.append(own)
                self.ids.append(item_ids[piece.first_row + number])
                self.sizes.append(n_words)
                self.weights.append(Counter(own.tolist()))
                prints.append(simhash(own))
        order = np.argsort(np.concatenate(hashes), kind="stable") if hashes else np.zeros(0, np.int64)
        self.hashes = np.concatenate(hashes)[order] if hashes else np.zeros(0, np.uint64)
        self.owners, self.places = np.array(owners, np.int64)[order], np.array(places, np.int64)[order]
        self.index = HammingIndex(np.array(prints)) if prints else None

    def matches(self, shingles: np.ndarray) -> list[dict]:
        """The best matching window of one document for each item it holds."""
        low, high = np.searchsorted(self.hashes, shingles), np.searchsorted(self.hashes, shingles, side="right")
        windows = set()
        for at in np.flatnonzero(high > low):
            for entry in range(low[at], high[at]):
                size = self.sizes[self.owners[entry]] - SHINGLE_WORDS + 1
                windows.add((max(0, min(int(at - self.places[entry]), len(shingles) - size)), size))
        best: dict[int, dict] = {}
        for start, size in sorted(windows):
            window = shingles[start:start + size]
            weights = Counter(window.tolist())
            for number in self.index.search(simhash(window)):
                similarity = weighted_similarity(weights, self.weights[number])
                item = self.ids[number]
                if similarity >= LEAST_SIMILARITY and similarity > best.get(item, {"similarity": 0})["similarity"]:
                    best[item] = {"item_id": item, "first_word": start, "n_words": len(window) + SHINGLE_WORDS - 1, "similarity": similarity}
        return [best[item] for item in sorted(best)]


def benchmark_matches(text: Column, items: BenchmarkItems) -> Column:
    """An array of the benchmark items that a text holds, with their places."""

    @F.arrow_udf("array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>")
    def match(texts: pa.Array) -> pa.Array:
        found: list[list] = [[] for _ in range(len(texts))]
        if items.index is None:
            return pa.array(found, _KIND)
        for piece in text_slices(texts):
            words = find_words(piece, _NOT_WORD)
            shingles, first = shingle_hashes(words, SHINGLE_WORDS)
            document = words.documents[first]
            at = np.minimum(np.searchsorted(items.hashes, shingles), len(items.hashes) - 1)
            cuts = np.searchsorted(document, np.arange(len(piece) + 1))
            for number in np.unique(document[items.hashes[at] == shingles]):
                found[piece.first_row + number] = items.matches(shingles[cuts[number]:cuts[number + 1]])
        return pa.array(found, _KIND)

    return match(text)


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``benchmark_items``: the items (item_id, text) in each whole text.

    Case and punctuation are ignored. Items of fewer than five words are
    too short to tell from ordinary text and match nothing, as do null texts.
    An existing column of that name is replaced.
    """
    rows = documents.drop("benchmark_items")
    found, block, ids, texts = F.array().cast("array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"), [], [], []
    items = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).where("item_id is not null and text is not null")
    for row in items.orderBy("item_id", "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == ITEMS_AT_ONCE:
            block.append(BenchmarkItems(ids, texts))
            ids, texts = [], []
    for some in [*block, *([BenchmarkItems(ids, texts)] if ids else [])]:
        found = F.concat(found, benchmark_matches(F.lower("text"), some))
    return rows.withColumn("benchmark_items", found)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that hold no benchmark item; columns stay as they are."""
    marked = documents.select(F.struct("*").alias("row"), "text")
    return find_benchmark_items(marked, benchmark).where(F.size("benchmark_items") == 0).select("row.*")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document: where and how similar."""
    documents = read_documents(spark, tables).select("doc_id", "text")
    found = find_benchmark_items(documents, read_benchmark(spark, tables))
    return found.select("doc_id", F.explode("benchmark_items").alias("item")).select("doc_id", "item.*")
