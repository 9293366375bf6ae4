"""Near duplicates by an exact Jaccard join over word shingles.

A document is the set of its shingles (hashed runs of words). Hashing the
shingles into groups and counting each group makes it a point; the sum of two
points' coordinate minima bounds how many shingles the documents can share.
Points are searched in an R-tree whose nodes keep the largest counts below
them, so whole branches fall to the bound, and surviving pairs are verified on
the full sets.

Points meet only where the documents could reach the threshold at all: in a
common order of all shingles, two sets that similar share one of their first
few (prefix filtering), and fewer still are needed of the smaller one. Frequent
shingles come last in that order, so a passage that many documents quote
brings none of them together. Equal sets are one point. Large groups of copies are first tied together through a few
hubs; the tree then searches only for links between what is still apart.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.llm.tables import read_documents
from stockflow.llm.textbytes import TextSlice, find_words, mix, shingle_hashes, text_slices
from stockflow.session import materialize

GROUPS = 256
LEAF = 32
HUBS = 4
# Shingles in at least this many documents are ordered by frequency; the list
# is cut at MOST_COMMON, which only affects the order, never the result.
COMMON = 32
MOST_COMMON = 200_000
COUNTED_SHINGLES = 1 << 22
_BITS = np.uint64(52)
_MASK = np.uint64((1 << 52) - 1)


@dataclass(frozen=True)
class Rule:
    """Shingles of ``words`` words; linked from ``percent`` % Jaccard similarity."""

    words: int = 5
    percent: int = 80

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Shared shingles needed for two sets of this total size to link."""
        return -(-self.percent * sizes // (100 + self.percent))

    @property
    def finds_larger(self) -> Column:
        """Whether a set's shingle at ``place`` is among those that it shares
        with every linked set of its size or larger."""
        share = 100 + self.percent
        return F.expr(f"place <= n_shingles - ({2 * self.percent} * n_shingles + {share - 1}) div {share}")


def shingle_sets(piece: TextSlice, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every document of a slice: document number and
    52-bit hash, in order of both."""
    hashes, first = shingle_hashes(found := find_words(piece), words)
    keys = np.unique(found.documents[first].astype(np.uint64) << _BITS | hashes >> np.uint64(12))
    return (keys >> _BITS).astype(np.int64), keys & _MASK


def count_points(counts: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Points from their stored counts, one byte per group, of which 255 may
    stand for more. What is missing in total is a further coordinate; that
    keeps the sum of minima an upper bound."""
    points = np.frombuffer(b"".join(counts.to_pylist()), np.uint8).reshape(-1, GROUPS)
    return np.column_stack([points, sizes - points.sum(axis=1, dtype=np.int64)]).astype(np.uint32)


def common_shingles(documents: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and in how many documents each is.

    Every document counts. Tasks drop shingles that are rare among a few
    million, so only frequent ones travel.
    """

    def frequent(parts: list[np.ndarray]) -> pa.RecordBatch:
        each, counts = np.unique(np.concatenate(parts), return_counts=True)
        kept = counts >= 3
        return pa.RecordBatch.from_pydict({"shingle": pa.array(each[kept].astype(np.int64)), "n": pa.array(counts[kept])})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for piece in text_slices(batch["text"]):
                parts.append(shingle_sets(piece, words)[1])
                held += len(parts[-1])
                if held >= COUNTED_SHINGLES:
                    yield frequent(parts)
                    parts, held = [], 0
        if parts:
            yield frequent(parts)

    counted = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") >= COMMON).orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toArrow()
    shingles, counts = found["shingle"].to_numpy().astype(np.uint64), found["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], counts[order]


def sketch_documents(documents: DataFrame, rule: Rule) -> DataFrame:
    """Per document: doc_id, n_shingles, set_id (equal for equal sets, null for
    an empty one), counts (its point) and prefix (its first few shingles)."""
    shared = documents.sparkSession.sparkContext.broadcast(common_shingles(documents, rule.words))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, frequency = shared.value
        for batch in batches:
            for piece in text_slices(batch["text"]):
                owner, shingles = shingle_sets(piece, rule.words)
                sizes = np.bincount(owner, minlength=len(piece))
                set_ids = np.zeros(len(piece), np.uint64)
                np.add.at(set_ids, owner, mix(shingles + np.uint64(1)))
                points = np.bincount(owner * GROUPS + (shingles % np.uint64(GROUPS)).astype(np.int64), minlength=len(piece) * GROUPS)
                points = np.minimum(points.reshape(len(piece), GROUPS), 255).astype(np.uint8)
                level = np.zeros(len(shingles), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                    level = np.where(common[at] == shingles, np.log2(frequency[at]).astype(np.int64), 0)
                order = np.lexsort((shingles, level, owner))
                place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
                # A partner shares percent % of this set at least.
                first = sizes - -(-rule.percent * sizes // 100) + 1
                kept = place < first[owner]
                lengths = np.bincount(owner[kept], minlength=len(piece))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(piece.first_row, len(piece)),
                    "n_shingles": pa.array(sizes.astype(np.int64)),
                    "set_id": pa.array(set_ids.astype(np.int64), mask=sizes == 0),
                    "counts": pa.array([point.tobytes() for point in points], pa.binary()),
                    "prefix": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                                                       pa.array(shingles[order][kept].astype(np.int64)))})

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(sketch, "doc_id long, n_shingles long, set_id long, counts binary, prefix array<long>")


class CountTree:
    """A packed R-tree over count vectors that keeps each node's largest
    counts and smallest set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points.argmax(axis=1), sizes))  # neighbours have like sizes
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.levels = [(self.points, self.sizes)]
        while len(self.levels[-1][0]) > LEAF:
            points, sizes = self.levels[-1]
            cuts = np.arange(0, len(points), LEAF)
            self.levels.append((np.maximum.reduceat(points, cuts), np.minimum.reduceat(sizes, cuts)))

    def search(self, point: np.ndarray, size: int, rule: Rule) -> np.ndarray:
        """Numbers of the points whose overlap bound allows a link."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            points, sizes = self.levels[depth]
            bound = np.minimum(points[nodes], point).sum(axis=1, dtype=np.int64)
            nodes = nodes[bound >= rule.least_shared(sizes[nodes] + size)]
            if depth:
                nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def _search_groups(rule: Rule):
    """Pairs of different components within each run of rows of one shingle.

    Two sets meet at a shingle that is early in the smaller one. A pair that
    meets at several is reported at the least one only.
    """

    def pairs(ids: np.ndarray, parts: np.ndarray, sizes: np.ndarray, early: np.ndarray, points: np.ndarray, before: list[np.ndarray]) -> np.ndarray:
        found = [np.zeros((0, 2), np.int64)]
        tree = CountTree(points, sizes)
        # The largest component needs no search of its own: its partners search.
        names, counts = np.unique(parts, return_counts=True)
        for number in np.flatnonzero(parts != names[counts.argmax()]):
            near = tree.search(points[number], int(sizes[number]), rule)
            meets = early[near] & (sizes[near] <= sizes[number]) | early[number] & (sizes[near] >= sizes[number])
            near = near[(parts[near] != parts[number]) & meets].tolist()
            near = np.array([other for other in near if not met_before(before, sizes, number, other)], np.int64)
            found.append(np.stack([np.maximum(ids[near], ids[number]), np.minimum(ids[near], ids[number])], axis=1))
        return np.concatenate(found)

    def met_before(before: list[np.ndarray], sizes: np.ndarray, one: int, other: int) -> bool:
        """Whether two sets meet at a lesser shingle; those listed are doubled,
        plus one where they are early."""
        if sizes[one] > sizes[other]:
            one, other = other, one
        shared = [(before[small][before[small] % 2 == 1] // 2, before[large] // 2) for small, large in ((one, other), (other, one))]
        return any(len(np.intersect1d(*both, assume_unique=True)) for both in shared[:1 + (sizes[one] == sizes[other])])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in itertools.chain(batches, [None]):
            table = rest if batch is None else pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            if table is None or not len(table):
                continue
            shingles = table["shingle"].to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(shingles)) + 1, [len(shingles)]])
            ends = cuts[1:] if batch is None else cuts[1:-1]
            columns = [table[name].to_numpy() for name in ("set_id", "component", "n_shingles", "early")]
            columns.append(count_points(table["counts"], columns[2]))
            lists = table["before"].combine_chunks()
            list_at, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            columns.append([values[a:b] for a, b in zip(list_at[:-1].tolist(), list_at[1:].tolist())])
            found = [pairs(*(column[a:b] for column in columns)) for a, b in zip(cuts, ends) if b - a > 1]
            rest = table.slice(int(ends[-1])) if len(ends) else table
            if found:
                each = np.unique(np.concatenate(found), axis=0)
                yield pa.RecordBatch.from_pydict({"a": pa.array(each[:, 0]), "b": pa.array(each[:, 1])})

    return search


def _bounded(pairs: DataFrame, points: DataFrame, rule: Rule) -> DataFrame:
    """Pairs whose count vectors allow a link."""

    @F.arrow_udf("boolean")
    def possible(left: pa.Array, right: pa.Array, left_sizes: pa.Array, right_sizes: pa.Array) -> pa.Array:
        a, b = left_sizes.to_numpy(), right_sizes.to_numpy()
        bound = np.minimum(count_points(left, a), count_points(right, b)).sum(axis=1, dtype=np.int64)
        return pa.array(bound >= rule.least_shared(a + b))

    left, right = (points.select(F.col("set_id").alias(side), F.col("counts").alias(f"counts_{side}"), F.col("n_shingles").alias(f"size_{side}")) for side in "ab")
    return pairs.join(left, "a").join(right, "b").where(possible("counts_a", "counts_b", "size_a", "size_b")).select("a", "b")


def _verified(pairs: DataFrame, documents: DataFrame, examples: DataFrame, rule: Rule) -> DataFrame:
    """Pairs (a, b) of set ids whose full sets reach the similarity."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch["text"]):
                owner, shingles = shingle_sets(piece, rule.words)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(piece)))])
                yield pa.RecordBatch.from_pydict({"set_id": batch["set_id"].slice(piece.first_row, len(piece)),
                                                  "shingles": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles.astype(np.int64)))})

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(examples.join(wanted, "set_id"), "doc_id")
    full = materialize(texts.select("set_id", "text").mapInArrow(sets, "set_id long, shingles array<long>"), "shingle-sets")
    left, right = (full.select(F.col("set_id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return both.where(F.col("shared") * 100 >= rule.percent * (F.col("total") - F.col("shared"))).select("a", "b").distinct()


def group_near_duplicates(documents: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Needs ``doc_id`` and ``text``. Words are runs without ASCII white space,
    compared without regard to ASCII case. A text of fewer words than a
    shingle has one shingle of all its words; one without words has none and
    is linked with nothing. Returns a row per document: doc_id, n_shingles,
    component_id (the least doc_id of its group, itself included).
    """
    sketches = materialize(sketch_documents(documents, rule), "sketches")
    nodes = materialize(sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("counts").alias("counts"), F.first("prefix").alias("prefix")), "sets")
    postings = nodes.select("set_id", "n_shingles", F.posexplode("prefix").alias("place", "shingle")).select("set_id", "shingle", rule.finds_larger.alias("early"))
    groups = postings.groupBy("shingle").agg(F.count("*").alias("n"), F.max("early").alias("any_early")).where("n > 1")
    met = materialize(postings.join(groups, "shingle"), "postings")
    # Hubs are picked among the few shingles that are left.
    hubs = met.groupBy("shingle").agg(*[F.min_by("set_id", F.xxhash64(F.lit(seed), "set_id")).alias(f"hub_{seed}") for seed in range(HUBS)])
    spokes = met.join(hubs, "shingle").select("set_id", F.explode(F.array(*[f"hub_{seed}" for seed in range(HUBS)])).alias("hub")).where("set_id <> hub")
    spokes = spokes.select(F.greatest("set_id", "hub").alias("a"), F.least("set_id", "hub").alias("b")).distinct()
    examples = nodes.select("set_id", "doc_id")
    tried = materialize(_bounded(spokes, nodes, rule), "pairs")
    near = materialize(_verified(tried, documents, examples, rule), "near")
    parts = connected_components(near)

    # A pair that met alone has been tried already, and without an early shingle
    # there is no link to find.
    placed = met.where("n > 2 and any_early").select("shingle", "set_id", "early").join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "set_id"))
    apart = placed.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most").select("shingle")
    meetings = materialize(placed.join(apart, "shingle").select("shingle", "set_id", "early", "component"), "meetings")
    # A set takes along only the lesser shingles at which it is searched as well.
    places = meetings.groupBy("set_id").agg(F.collect_set(F.col("shingle") * 2 + F.col("early").cast("long")).alias("places"))
    searched = meetings.join(places, "set_id").join(nodes.select("set_id", "n_shingles", "counts"), "set_id")
    searched = searched.withColumn("before", F.filter("places", lambda place: place < F.col("shingle") * 2)).drop("places")
    searched = searched.repartition("shingle").sortWithinPartitions("shingle")
    more = materialize(searched.mapInArrow(_search_groups(rule), "a long, b long").distinct().join(tried, ["a", "b"], "left_anti"), "pairs")
    links = near.union(_verified(more, documents, examples, rule))

    members = connected_components(links).withColumnRenamed("node", "set_id").join(examples, "set_id")
    least = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = examples.join(members.select("set_id", "component").join(least, "component"), "set_id", "left")
    named = named.select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    # Documents without shingles have no set; give each a key of its own.
    found = sketches.where("set_id is not null").select("doc_id", "n_shingles", "set_id").join(named, "set_id").drop("set_id")
    return found.union(sketches.where("set_id is null").select("doc_id", "n_shingles", "doc_id"))


def drop_near_duplicates(documents: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Keep one document of each group, the one with the least doc_id.

    The columns stay as they are. Rows that share a doc_id are kept or
    dropped together.
    """
    kept = group_near_duplicates(documents, rule).where("doc_id = component_id or component_id is null").select("doc_id").distinct()
    return documents.join(kept.withColumnRenamed("doc_id", "_kept"), F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, 85 % Jaccard."""
    return group_near_duplicates(read_documents(spark, tables), Rule(words=4, percent=85))
