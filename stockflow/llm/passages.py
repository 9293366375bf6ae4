"""Removing byte passages that occur more than once in a corpus.

Candidates are found through anchors: positions that equal passages choose
alike (``anchors``). Only anchors whose bytes recur are looked at further,
each with its surroundings, in which every passage that it stands for lies.
Hashes decide surroundings and runs of passages that recur whole. Only for the
rest are suffixes put in order: those that agree on a passage's length and are
neighbours there match. All copies are removed, the first included. A null text
counts as empty.

Tasks learn which anchors recur through bit tables of a fixed size. They may
let some others through, which costs time but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.anchors import find_anchors
from stockflow.llm.tables import read_documents
from stockflow.llm.textbytes import EXACT, TextSlice, gram_hashes, mix, text_slices
from stockflow.session import materialize

PASSAGE = 200
GRAM = 60
FILTER_BITS = 27
ORDERED_BYTES = 1 << 21
# Passage starts around an anchor are judged in runs of this many.
RUN = 18


def _bit_table(values: DataFrame, column: str) -> np.ndarray:
    """A table of 2**FILTER_BITS bits with one set for each value."""
    place = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    words = values.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint64)
    return table


def _in_table(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values >> np.uint64(64 - FILTER_BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch["text"]):
            grams, counts = np.unique(find_anchors(piece, PASSAGE, GRAM)[1], return_counts=True)
            yield pa.RecordBatch.from_pydict({"gram": pa.array(grams.astype(np.int64)), "n": pa.array(counts)})


class _Surroundings:
    """Recurring anchors of a slice and the bytes around each, which hold all
    passages that contain the anchor's gram."""

    def __init__(self, piece, recurring: np.ndarray):
        at, grams, running = find_anchors(piece, PASSAGE, GRAM)
        kept = _in_table(recurring, grams)
        self.at, self.grams = at[kept], grams[kept]
        self.document = np.searchsorted(piece.offsets, self.at, side="right") - 1
        self.low = np.maximum(self.at - (PASSAGE - GRAM), piece.offsets[self.document])
        self.high = np.minimum(self.at + PASSAGE, piece.offsets[self.document + 1])
        around = gram_hashes(running, self.low, self.high)
        self.around = mix(around + (self.at - self.low).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.place = self.at - piece.offsets[self.document]

    def occurrence(self, texts: np.ndarray) -> np.ndarray:
        return mix(texts[self.document].astype(np.uint64) + self.place.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9))


def _list_anchors(recurring):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text_id"].to_numpy()
            for piece in text_slices(batch["text"]):
                found = _Surroundings(piece, recurring.value)
                own = texts[piece.first_row:piece.first_row + len(piece)]
                yield pa.RecordBatch.from_pydict({
                    "gram": pa.array(found.grams.astype(np.int64)), "around": pa.array(found.around.astype(np.int64)),
                    "text_id": pa.array(own[found.document]), "place": pa.array(found.place),
                    "low": pa.array((found.low - found.at).astype(np.int32)), "high": pa.array((found.high - found.at).astype(np.int32)),
                    "occurrence": pa.array(found.occurrence(own).astype(np.int64))})

    return anchors


def _cut_surroundings(recurring, examples):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text_id"].to_numpy()
            for piece in text_slices(batch["text"]):
                found = _Surroundings(piece, recurring.value)
                chosen = np.flatnonzero(_in_table(examples.value, found.occurrence(texts[piece.first_row:piece.first_row + len(piece)])))
                data = piece.data.tobytes()
                spans = zip(found.low[chosen].tolist(), found.high[chosen].tolist())
                yield pa.RecordBatch.from_pydict({
                    "gram": pa.array(found.grams[chosen].astype(np.int64)), "around": pa.array(found.around[chosen].astype(np.int64)),
                    "low": pa.array((found.low - found.at)[chosen].astype(np.int32)), "bytes": pa.array([data[a:b] for a, b in spans], pa.binary())})

    return cut


def suffix_matches(data: np.ndarray, at: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which of the suffixes that begin at ``at`` share PASSAGE bytes with
    another one of their group.

    The suffixes are put in order of group and first PASSAGE bytes; one that
    matches any other then also matches a neighbour.
    """
    keys = np.empty((len(at), PASSAGE + 8), np.uint8)
    keys[:, :8] = group.astype(">u8").view(np.uint8).reshape(-1, 8)
    keys[:, 8:] = np.lib.stride_tricks.sliding_window_view(data, PASSAGE)[at]
    order = np.argsort(keys.view(f"S{PASSAGE + 8}").ravel())
    as_before = (keys[order[1:]] == keys[order[:-1]]).all(axis=1)
    matched = np.zeros(len(at), bool)
    matched[order[1:][as_before]] = matched[order[:-1][as_before]] = True
    return matched


def repeated_starts(grams: np.ndarray, lows: np.ndarray, around: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages that stand in the surroundings of several anchors of a gram:
    number of the surroundings, first and last start relative to the anchor.

    Matches are sought at equal distance from the anchor. There they are
    different passages even if the surroundings of two anchors overlap.
    Starts are taken in runs. The bytes that all passages of a run share must
    recur, or none of them does; if all bytes of the run recur, they all do.
    Suffixes are ordered only for the runs in between.
    """
    lengths = np.fromiter(map(len, around), np.int64, len(around))
    data = np.frombuffer(b"".join(around), np.uint8)
    anchor = np.cumsum(lengths) - lengths - lows
    running = TextSlice(0, data, np.array([0, len(data)])).prefix_hashes(EXACT)
    group = np.unique(grams, return_inverse=True)[1]
    found, unsure = [], []
    for first in range(GRAM - PASSAGE, 1, RUN):
        last = min(first + RUN - 1, 0)
        low, high = np.maximum(first, lows), np.minimum(last, lows + lengths - PASSAGE)
        own = np.flatnonzero(low <= high)
        shared = _number(group[own], gram_hashes(running, anchor[own] + last, anchor[own] + first + PASSAGE))
        own, shared = own[_recurs(shared)], shared[_recurs(shared)]
        full = np.flatnonzero((low[own] == first) & (high[own] == last))
        whole = _number(group[own[full]], gram_hashes(running, anchor[own[full]] + first, anchor[own[full]] + last + PASSAGE))
        sure = np.zeros(len(own), bool)
        sure[full] = _recurs(whole)
        found.append(np.stack([own[sure], low[own[sure]], high[own[sure]]]))
        # One of each set of equal runs stays as a partner for the unsure ones.
        partner = np.zeros(len(own), bool)
        partner[full[np.unique(whole, return_index=True)[1]]] = True
        compared = own[~sure | partner & np.isin(shared, shared[~sure])]
        unsure.append(np.stack([compared, low[compared], high[compared]]))
    owner, low, high = np.concatenate(unsure, axis=1)
    for start in range(GRAM - PASSAGE, 1):
        own = owner[(low <= start) & (start <= high)]
        if len(own) > 1:
            own = own[suffix_matches(data, anchor[own] + start, group[own])]
            found.append(np.stack([own, np.full(len(own), start), np.full(len(own), start)]))
    return tuple(np.concatenate(found, axis=1))


def _number(group: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Numbers that are equal for equal hashes of one group."""
    return np.unique(mix(hashes + group.astype(np.uint64)), return_inverse=True)[1]


def _recurs(numbers: np.ndarray) -> np.ndarray:
    """Which of the numbers occur more than once."""
    return np.bincount(numbers)[numbers] > 1 if len(numbers) else np.zeros(0, bool)


def _match_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order of gram; whole grams are ordered together."""

    def matched(table: pa.Table) -> pa.RecordBatch:
        grams, around = table["gram"].to_numpy(), table["around"].to_numpy()
        owner, first, last = repeated_starts(grams, table["low"].to_numpy().astype(np.int64), table["bytes"].to_pylist())
        order = np.lexsort((first, owner))
        owner, first, last = owner[order], first[order], last[order]
        fresh = np.ones(len(owner), bool)
        fresh[1:] = (owner[1:] != owner[:-1]) | (first[1:] != last[:-1] + 1)
        begin = np.flatnonzero(fresh)
        end = np.concatenate([begin[1:], [len(owner)]])[:len(begin)] - 1
        return pa.RecordBatch.from_pydict({"gram": pa.array(grams[owner[begin]]), "around": pa.array(around[owner[begin]]),
                                           "first": pa.array(first[begin].astype(np.int32)), "last": pa.array(last[end].astype(np.int32))})

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= ORDERED_BYTES:
            table = pa.Table.from_batches(held)
            grams = table["gram"].to_numpy()
            cut = int(np.searchsorted(grams, grams[-1]))
            if cut:
                yield matched(table.slice(0, cut))
            held = table.slice(cut).to_batches()
            size = sum(part.nbytes for part in held) if cut else 0
    if held:
        yield matched(pa.Table.from_batches(held))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Where repeated passages start: text_id (hash of the text) and ``starts``,
    an array of (first, last) byte positions. Texts without any have no row."""
    context = documents.sparkSession.sparkContext
    rows = documents.select("text", F.xxhash64("text").alias("text_id")).where(F.octet_length("text") >= PASSAGE)
    counted = rows.select("text").mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    recurring = context.broadcast(_bit_table(counted.where("n > 1"), "gram"))
    anchors = materialize(rows.mapInArrow(_list_anchors(recurring), "gram long, around long, text_id long, place long, low int, high int, occurrence long"), "anchors")

    alike = anchors.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min("occurrence").alias("occurrence"))
    alike = materialize(alike, "surroundings")
    mixed = alike.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram")
    examples = context.broadcast(_bit_table(alike.join(mixed, "gram"), "occurrence"))
    cut = rows.mapInArrow(_cut_surroundings(recurring, examples), "gram long, around long, low int, bytes binary")
    ordered = cut.dropDuplicates(["gram", "around"]).repartition("gram").sortWithinPartitions("gram")
    matched = ordered.mapInArrow(_match_surroundings, "gram long, around long, first int, last int")
    # Surroundings that recur as a whole need no comparison: all their passages do.
    whole = alike.where("n > 1").select("gram", "around", F.lit(-PASSAGE).alias("first"), F.lit(PASSAGE).alias("last"))
    decided = materialize(whole.union(matched), "matches")
    spans = anchors.join(decided, ["gram", "around"]).select(
        "text_id", (F.col("place") + F.greatest("first", "low")).alias("first"),
        (F.col("place") + F.least("last", F.col("high") - PASSAGE)).alias("last")).where("first <= last").distinct()
    return spans.groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("starts"))


def _without(text: Column, starts: Column) -> Column:
    """Removed byte spans (start, stop) and the remaining bytes of a text."""
    kind = [("removed", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("kept", pa.binary())]

    @F.arrow_udf("removed array<struct<start: long, stop: long>>, kept binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed, kept = [], []
        for value, own in zip(texts, spans):
            data, runs, left, at = (value.as_py() or "").encode(), [], [], 0
            for span in sorted(own.as_py() or [], key=lambda span: (span["first"], span["last"])):
                stop = span["last"] + PASSAGE
                if runs and span["first"] <= runs[-1]["stop"]:
                    runs[-1]["stop"] = max(runs[-1]["stop"], stop)
                else:
                    runs.append({"start": span["first"], "stop": stop})
            for run in runs:
                left.append(data[at:run["start"]])
                at = run["stop"]
            removed.append(runs)
            kept.append(b"".join([*left, data[at:]]))
        return pa.StructArray.from_arrays([pa.array(removed, kind[0][1]), pa.array(kept, pa.binary())], names=["removed", "kept"])

    return cut(text, starts)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove every byte of a passage of 200 bytes that occurs elsewhere too.

    Needs ``doc_id`` and ``text``. Texts are taken as UTF-8 bytes; matches lie
    within one document, but the other occurrence may be anywhere, the same
    document included, and all occurrences are removed. Returns doc_id, text,
    ``removed`` (start and stop of each removed run) and ``kept`` (bytes).
    """
    found = repeated_passages(documents)
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_id")).join(found, "text_id", "left")
    return rows.withColumn("cut", _without(F.col("text"), F.col("starts"))).select("doc_id", "text", "cut.removed", "cut.kept")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and runs removed from every document, and a digest of the rest."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["stop"] - run["start"])
    return remove_repeated_passages(read_documents(spark, tables)).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
