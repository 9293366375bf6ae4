"""A Merkle manifest of a dataset, and octopus multiproofs against it.

Every row is a leaf. The leaves of a source, in order of ``doc_id``, form a
tree in which each node is the digest of up to 16 consecutive nodes below it;
the sources' roots form the top tree in the same way. Digests are lower-case
hexadecimal SHA-256 of the concatenated inputs.

To prove many rows at once, leaves are taken in runs of neighbours. A run's
proofs have most nodes in common, and most of those follow from its own
leaves. So a run computes the smallest set of node coordinates that it lacks,
fetches these once, derives the shared nodes from below, and writes out each
row's proof by itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import materialize

FANOUT = 16
# Leaves that are proven together; their digests are held in memory.
RUN_LEAVES = 1 << 14
TOP = -1
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROOFS = "row long, subroot string, proof_sha256 string, folded_root string"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, ``:`` and itself,
    a null as ``-``."""
    fields = [F.coalesce(F.concat(F.octet_length(text := value.cast("string")), F.lit(":"), text), F.lit("-")) for value in values]
    return F.sha2(F.concat(*fields), 256)


def number_rows(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``number``: the gapless place of each row in the given order, which
    must leave no ties. The result is a written table."""
    key = F.monotonically_increasing_id()
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", key), name)
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")  # one row per partition of the sort
    sizes = sizes.select("part", (before - F.col("first")).alias("shift"))
    return placed.withColumn("part", part).join(F.broadcast(sizes), "part").withColumn("number", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _levels(nodes: DataFrame, most: int) -> list[DataFrame]:
    """All nodes above (tree, index, width, digest), level by level; width is
    the number of nodes on the tree's level."""
    found = []
    while most > 1:
        parent = F.floor(F.col("index") / FANOUT).cast("long")
        below = F.array_sort(F.collect_list(F.struct("index", "digest")))
        nodes = nodes.where("width > 1").groupBy("tree", parent.alias("parent"), F.ceil(F.col("width") / FANOUT).cast("long").alias("width")).agg(
            F.sha2(F.array_join(F.transform(below, lambda node: node["digest"]), ""), 256).alias("digest"))
        nodes = materialize(nodes.select("tree", F.col("parent").alias("index"), "width", "digest"), "manifest-level")
        found.append(nodes)
        most = -(-most // FANOUT)
    return found


@dataclass(frozen=True)
class Manifest:
    """``leaves``: the rows' columns kept, source number (``tree``), ``index``
    in the source, ``width`` (leaves of the source) and ``digest``.
    ``nodes``: every node as tree, level, index and digest; the tree of source
    roots has the number -1. ``root``: the digest of everything, null for an
    empty dataset. ``sources``: how many there are."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    sources: int


def build_manifest(rows: DataFrame, digest: Column, source: str = "source", order: str = "doc_id") -> Manifest:
    """Build the manifest of ``rows``; every row is a leaf, nulls come first
    and rows of equal ``order`` are put in order of their digest."""
    ties = F.monotonically_increasing_id()
    leaves = materialize(rows.withColumn("digest", digest), "leaves").withColumn("tie", ties)
    leaves = number_rows(leaves, [source, order, "digest", "tie"], "ordered-leaves").drop("tie")
    sizes = leaves.groupBy(source).agg(F.min("number").alias("first"), F.count("*").alias("width"))
    sizes = materialize(number_rows(sizes, [source], "ordered-sources").withColumnRenamed("number", "tree"), "sources")
    sources, most = sizes.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(0))).first()
    found = sizes.withColumnRenamed(source, "of")
    leaves = materialize(leaves.join(found, F.col(source).eqNullSafe(F.col("of"))).withColumn("index", F.col("number") - F.col("first")).drop("of", "first"), "manifest-leaves")

    trees = [leaves.select("tree", "index", "width", "digest")]
    trees += _levels(trees[0], most)
    roots = reduce(DataFrame.union, [level.where("width = 1") for level in trees])
    roots = roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("index"), F.lit(sources).cast("long").alias("width"), "digest")
    tops = [materialize(roots, "source-roots")]
    tops += _levels(tops[0], sources)
    nodes = [level.select("tree", F.lit(depth).alias("level"), "index", "digest") for part in (trees, tops) for depth, level in enumerate(part)]
    root = tops[-1].select("digest").first()
    return Manifest(leaves, reduce(DataFrame.union, nodes), root and root["digest"], sources)


def _missing_nodes(tree: np.ndarray, index: np.ndarray, width: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Coordinates (tree, level, index) that the known nodes need beside
    themselves to derive all nodes above them. Nodes come sorted and distinct."""
    missing, level = [], 0
    while (width > 1).any():
        above = width > 1
        tree, index, width = tree[above], index[above], width[above]
        parent = index // FANOUT
        first = np.ones(len(tree), bool)
        first[1:] = (tree[1:] != tree[:-1]) | (parent[1:] != parent[:-1])
        run = np.cumsum(first) - 1
        tree, parent, width = tree[first], parent[first], width[first]
        have = np.zeros((len(tree), FANOUT), bool)
        have[run, index % FANOUT] = True
        have |= parent[:, None] * FANOUT + np.arange(FANOUT) >= width[:, None]
        run, place = np.nonzero(~have)
        missing.append((tree[run], np.full(len(run), level), parent[run] * FANOUT + place))
        index, width, level = parent, -(-width // FANOUT), level + 1
    return missing


def _list_missing(sources: int):
    """Per run of leaves the node coordinates to fetch, in both trees."""

    def missing(table: pa.Table) -> pa.Table:
        order = np.lexsort((table["index"].to_numpy(), table["tree"].to_numpy()))
        tree, index, width = (table[name].to_numpy()[order] for name in ("tree", "index", "width"))
        own = np.unique(tree)
        found = _missing_nodes(tree, index, width) + _missing_nodes(np.full(len(own), TOP), own, np.full(len(own), sources))
        columns = [np.concatenate([part[k] for part in found] or [np.zeros(0, np.int64)]) for k in range(3)]
        return pa.table({"run": pa.array(np.full(len(columns[0]), table["run"][0].as_py())), "tree": pa.array(columns[0]),
                         "level": pa.array(columns[1].astype(np.int32)), "index": pa.array(columns[2])})

    return missing


class _Tree:
    """The known nodes of one tree; derives the nodes above known ones."""

    def __init__(self, width: int, fetched: dict[tuple[int, int], str]):
        self.widths = [width]
        while self.widths[-1] > 1:
            self.widths.append(-(-self.widths[-1] // FANOUT))
        self.fetched, self.runs = fetched, []

    def derive(self, known: dict[int, str]) -> str:
        """Fill in all levels above the nodes known at the bottom; the root."""
        for level, width in enumerate(self.widths[:-1]):
            runs, above = {}, {}
            for parent in {index // FANOUT for index in known}:
                places = range(parent * FANOUT, min((parent + 1) * FANOUT, width))
                runs[parent] = [known[place] if place in known else self.fetched[level, place] for place in places]
                above[parent] = _digest("".join(runs[parent]))
            self.runs.append(runs)
            known = above
        return known[0]

    def siblings(self, level: int, index: int) -> str:
        """All siblings on the way from a node to the root, lower levels first."""
        found = []
        for runs in self.runs[level:]:
            run, place = runs[index // FANOUT], index % FANOUT
            found += run[:place] + run[place + 1:]
            index //= FANOUT
        return "".join(found)

    def fold(self, index: int, digest: str) -> str:
        """The root that follows from another digest at the bottom."""
        for runs in self.runs:
            run = runs[index // FANOUT].copy()
            run[index % FANOUT] = digest
            digest, index = _digest("".join(run)), index // FANOUT
        return digest


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _expand(sources: int):
    """Proofs of the leaves of a run from its fetched nodes."""

    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        nodes: dict[int, dict] = {}
        for tree, level, index, digest in zip(*(fetched[name].to_pylist() for name in ("tree", "level", "index", "digest"))):
            nodes.setdefault(tree, {})[level, index] = digest
        by_tree: dict[int, list] = {}
        for row in zip(*(leaves[name].to_pylist() for name in ("tree", "index", "width", "digest", "claimed", "row"))):
            by_tree.setdefault(row[0], []).append(row[1:])
        trees = {tree: _Tree(rows[0][1], nodes.get(tree, {})) for tree, rows in by_tree.items()}
        roots = {tree: trees[tree].derive({row[0]: row[2] for row in rows}) for tree, rows in by_tree.items()}
        top = _Tree(sources, nodes.get(TOP, {}))
        root = top.derive(roots)
        found = []
        for tree, rows in by_tree.items():
            own, beyond = trees[tree], top.siblings(0, tree)
            above: dict[int, str] = {}
            for index, width, digest, claimed, row in rows:
                parent = index // FANOUT
                if parent not in above:
                    above[parent] = own.siblings(1, parent) + beyond
                run = own.runs[0][parent] if width > 1 else [digest]
                place = index % FANOUT
                proof = _digest("".join(run[:place] + run[place + 1:]) + above[parent])
                folded = root if claimed == digest else top.fold(tree, own.fold(index, claimed))
                found.append((row, roots[tree], proof, folded))
        columns = list(zip(*found))
        return pa.table({"row": pa.array(columns[0], pa.int64()), **{name: pa.array(column, pa.string()) for name, column in zip(("subroot", "proof_sha256", "folded_root"), columns[1:])}})

    return expand


def prove_rows(manifest: Manifest, claimed: str = "digest") -> DataFrame:
    """Check every leaf of the manifest against its root.

    ``claimed`` names the column with the digest of the row as found now.
    Adds to the leaves: ``subroot`` (the source's root), ``root``,
    ``proof_sha256`` (digest of all siblings from the leaf to the root, by
    level, left to right), ``folded_root`` (the root that follows from the
    claimed digest and the siblings) and ``verified`` (both roots agree).
    """
    rows = manifest.leaves
    run = F.floor(F.col("number") / RUN_LEAVES).cast("long").alias("run")
    parts = rows.select(run, "tree", "index", "width", "digest", F.col(claimed).alias("claimed"), F.col("number").alias("row"))
    missing = parts.select("run", "tree", "index", "width").groupBy("run").applyInArrow(
        _list_missing(manifest.sources), "run long, tree long, level int, index long")
    fetched = missing.join(manifest.nodes, ["tree", "level", "index"]).select("run", "tree", "level", "index", "digest")
    proofs = parts.groupBy("run").cogroup(fetched.groupBy("run")).applyInArrow(_expand(manifest.sources), PROOFS)
    proven = rows.join(proofs.withColumnRenamed("row", "number"), "number")
    root = F.lit(manifest.root).cast("string")
    return proven.withColumn("root", root).withColumn("verified", F.col("folded_root") == F.col("root"))


def audit_copy(documents: DataFrame, copied_text: Column) -> DataFrame:
    """Verify a later copy of documents against the manifest of the originals.

    Rows have doc_id, source, lang, n_chars and text; ``copied_text`` is the
    text as the copy has it. Returns per document its leaf, the source's root,
    the root, the digest of its proof, the root that its copy leads to, and
    whether that is the true one. Rows may repeat and hold nulls anywhere.
    """
    copy = [copied_text if name == "text" else F.col(name) for name in LEAF_COLUMNS]
    original = leaf_digest(*map(F.col, LEAF_COLUMNS))
    # Only changed texts are digested twice.
    changed = F.when(~F.col("text").eqNullSafe(copied_text), leaf_digest(*copy))
    rows = documents.select("doc_id", "source", original.alias("digest"), changed.alias("changed"))
    manifest = build_manifest(rows, F.col("digest"))
    claims = Manifest(manifest.leaves.withColumn("claimed", F.coalesce("changed", "digest")), manifest.nodes, manifest.root, manifest.sources)
    return prove_rows(claims, "claimed").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root", "verified")
