"""Periodic runs: stretches of words that repeat with a fixed period.

Suffixes of a text form classes that agree on their first words. Going down
from the longest common prefix, classes are united as in Kruskal's algorithm,
each an ordered set of positions. Two positions that become neighbours in a
united set agree on exactly the current prefix length; where their distance
is small against it, the text between them repeats and they seed a run.

A run has a least length and a least number of periods, which gives a least
prefix length that its seed shares. Only texts in which so many words recur
are put in suffix order at all.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.textbytes import EXACT, find_words, gram_hashes, mix, running_hashes, text_slices

RUNS = "array<struct<start: long, length: long, period: long>>"


@dataclass(frozen=True)
class RunRule:
    """The shortest run that counts: in words, and in periods (at least 2)."""

    words: int = 24
    periods: int = 3

    @property
    def least_shared(self) -> int:
        """Words that the first two periods' suffixes of any run share."""
        return -(-self.words * (self.periods - 1) // self.periods)


def suffix_order(words: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in order of their suffixes, and the number of words that each
    shares with the one before it. Suffixes end with their document, and
    those of different documents share nothing."""
    count = len(words)
    ends = np.searchsorted(documents, documents, side="right")
    rank = np.unique(words, return_inverse=True)[1].astype(np.uint64)
    rank = np.unique(documents.astype(np.uint64) << np.uint64(32) | rank, return_inverse=True)[1].astype(np.uint64) + np.uint64(1)
    levels = [rank]
    while int(rank.max()) < count:
        ahead = np.arange(count) + (1 << (len(levels) - 1))
        later = np.where(ahead < ends, rank[np.minimum(ahead, count - 1)], np.uint64(0))
        rank = np.unique(rank << np.uint64(32) | later, return_inverse=True)[1].astype(np.uint64) + np.uint64(1)
        levels.append(rank)
    order = np.argsort(rank)
    shared = np.zeros(count, np.int64)
    left, right = order[:-1], order[1:]
    for step in range(len(levels) - 1, -1, -1):
        ranks = np.append(levels[step], np.uint64(0))
        shared[1:] += np.where(ranks[left + shared[1:]] == ranks[right + shared[1:]], 1 << step, 0)
    return order, shared


def _unite(into: list[int], moved: list[int], owner: list[list[int]]) -> list[tuple[int, int]]:
    """Move positions into a larger ordered set; pairs (earlier, later) of one
    of each that are now neighbours."""
    if len(moved) * 8 > len(into):
        into += moved
        into.sort()
    else:
        for position in moved:
            into.insert(bisect_left(into, position), position)
    met = []
    for position in moved:
        at = bisect_left(into, position)
        if at and owner[into[at - 1]] is not moved:
            met.append((into[at - 1], position))
        if at + 1 < len(into) and owner[into[at + 1]] is not moved:
            met.append((position, into[at + 1]))
    for position in moved:
        owner[position] = into
    return met


def find_runs(words: np.ndarray, documents: np.ndarray, rule: RunRule) -> np.ndarray:
    """Runs as rows (start, end, period), in this order, of position numbers.

    ``words`` are numbers that are equal for equal words, ``documents`` the
    ascending document number of each.
    """
    order, shared = suffix_order(words, documents)
    edges = np.flatnonzero(shared >= rule.least_shared)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    owner: list[list[int]] = [[position] for position in range(len(words))]
    seeds = []
    for left, right, common in zip(order[edges - 1].tolist(), order[edges].tolist(), shared[edges].tolist()):
        into, moved = owner[left], owner[right]
        if len(into) < len(moved):
            into, moved = moved, into
        for first, second in _unite(into, moved, owner):
            if (second - first) * (rule.periods - 1) <= common:
                seeds.append((first, second, common))
    if not seeds:
        return np.zeros((0, 3), np.int64)
    first, second, common = np.array(seeds).T
    # A seed further right in a run has an equal word before both positions.
    inside = (first > 0) & (documents[first - 1] == documents[first]) & (words[first - 1] == words[second - 1])
    kept = ~inside & (second - first + common >= rule.words)
    runs = np.stack([first, second + common, second - first], axis=1)[kept]
    runs = runs[np.lexsort(runs.T[::-1])]
    # Multiples of the smallest period span the same words.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[smallest]


def _runs_of_texts(texts: pa.Array, rule: RunRule) -> dict[int, np.ndarray]:
    """Per row number with runs: rows (start, length, period) in words."""
    found = {}
    for piece in text_slices(texts):
        words = find_words(piece, byte_values=EXACT)
        size = rule.least_shared
        at = np.arange(max(len(words.hashes) - size + 1, 0))
        at = at[words.documents[at] == words.documents[at + size - 1]]
        grams = gram_hashes(running_hashes(words.hashes), at, at + size)
        grams = mix(grams + words.documents[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(grams)
        again = order[1:][grams[order[1:]] == grams[order[:-1]]]
        kept = np.flatnonzero(np.isin(words.documents, words.documents[at[again]]))
        if not len(kept):
            continue
        documents = words.documents[kept]
        runs = find_runs(words.hashes[kept], documents, rule)
        owner = documents[runs[:, 0]]
        runs = np.stack([runs[:, 0] - np.searchsorted(documents, owner), runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0], owner))]
        for row in np.unique(owner).tolist():
            found[piece.first_row + row] = runs[np.searchsorted(owner, row):np.searchsorted(owner, row, side="right")]
    return found


def periodic_runs(text: Column, rule: RunRule = RunRule()) -> Column:
    """A struct of a text's ``runs`` and its ``collapsed`` text.

    Words are stretches without ASCII white space and compared exactly. A run
    is a stretch of words whose smallest period is ``period`` and that no
    neighbouring word extends; runs are in order of start and period, start
    counted in words from 0. The collapsed text keeps of each run the first
    period only; the words left are joined by one blank. A text that is null
    or has no words has no runs and collapses to an empty text.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    @F.arrow_udf(f"runs {RUNS}, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        found = _runs_of_texts(texts, rule)
        collapsed = []
        for row, value in enumerate(texts):
            words = (value.as_py() or "").encode().split()
            if row in found:
                kept = np.ones(len(words), bool)
                for start, length, period in found[row].tolist():
                    kept[start + period:start + length] = False
                words = [words[place] for place in np.flatnonzero(kept).tolist()]
            collapsed.append(b" ".join(words).decode())
        ends = np.cumsum([0, *(len(found.get(row, ())) for row in range(len(texts)))])
        rows = np.concatenate([np.zeros((0, 3), np.int64), *(found[row] for row in sorted(found))])
        runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(column) for column in rows.T], fields=list(kind.value_type)))
        return pa.StructArray.from_arrays([runs, pa.array(collapsed, pa.string())], names=["runs", "collapsed"])

    return find(text)


def collapse_runs(documents: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add ``runs`` and ``collapsed`` (see ``periodic_runs``) to documents,
    replacing columns of these names. Needs ``text``; every row is kept."""
    rest = [name for name in documents.columns if name not in ("runs", "collapsed")]
    both = documents.select(F.struct(*rest).alias("row"), periodic_runs(F.col("text"), rule).alias("found"))
    return both.select("row.*", "found.runs", "found.collapsed")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods (of
    equal ones the first, then the one of the smallest period; null without
    runs) and digests of all runs and of the collapsed text."""
    found = collapse_runs(documents.select("doc_id", "text"))
    best = F.reduce(
        "runs", F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    found = found.withColumn("best", F.when(F.size("runs") > 0, best))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
