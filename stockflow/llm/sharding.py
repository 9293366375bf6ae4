"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring is a circle of equal cells. Every shard owns many virtual nodes on
it, and a row goes to the shard of the first node clockwise from its key's
cell. A shard takes no more than its quota: rows that would overflow it
continue clockwise to the next node of a shard with room. The quotas add up to
the number of rows, so shard sizes differ by one row at most, and only
overflowing rows leave the shard that their key points to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.tables import read_documents
from stockflow.session import materialize

RING_CELLS = 1 << 14
VIRTUAL_NODES = 128
_OWN_COLUMNS = ("shard", "slot", "home_shard")


@dataclass
class _Piece:
    """Rows up to rank ``upto`` of a cell: their shard, and slot minus rank."""

    cell: int
    upto: int
    shard: int
    shift: int


def ring_owners(spark: SparkSession, shards: int, virtual_nodes: int, cells: int) -> list[int]:
    """For every cell the shard of the first virtual node clockwise from it."""
    # A node's place depends on its shard and copy number alone, so that one
    # more shard leaves all other nodes where they are.
    nodes = spark.range(shards * virtual_nodes).select(F.floor(F.col("id") / virtual_nodes).alias("shard"), (F.col("id") % virtual_nodes).alias("copy"))
    nodes = nodes.withColumn("cell", F.pmod(F.xxhash64(F.lit("node"), "shard", "copy"), F.lit(cells)))
    # At equal positions the lowest shard number owns the cell.
    owner_at = {row["cell"]: row["shard"] for row in nodes.groupBy("cell").agg(F.min("shard").alias("shard")).collect()}
    owners, last = [0] * cells, owner_at[min(owner_at)]
    for cell in reversed(range(cells)):
        last = owners[cell] = owner_at.get(cell, last)
    return owners


def deal_cells(counts: dict[int, int], owners: list[int], shards: int) -> list[_Piece]:
    """Share out the rows of each cell clockwise under equal quotas.

    ``counts`` has one number per cell, so this plan's size is that of the
    ring, whatever the number of rows.
    """
    total, cells = sum(counts.values()), len(owners)
    quota = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    onward = list(range(cells))  # leads from a cell to the next one whose owner has room

    def with_room(cell: int) -> int:
        passed = []
        while used[owners[cell]] >= quota[owners[cell]]:
            passed.append(cell)
            cell = onward[cell] if onward[cell] != cell else (cell + 1) % cells
            if len(passed) > cells:  # no node of a shard with room is left on the ring
                return -1
        for each in passed:
            onward[each] = cell
        return cell

    pieces = []
    for cell in sorted(counts):
        rank, left, at = 0, counts[cell], cell
        while left:
            at = with_room(at)
            shard = owners[at] if at >= 0 else next(s for s in range(shards) if used[s] < quota[s])
            taken = min(left, quota[shard] - used[shard])
            pieces.append(_Piece(cell, rank + taken, shard, used[shard] - rank))
            used[shard] += taken
            rank += taken
            left -= taken
            at = max(at, 0)
    return pieces


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id",
                  virtual_nodes: int = VIRTUAL_NODES, cells: int = RING_CELLS) -> DataFrame:
    """Add ``home_shard`` (where the key points), ``shard`` and ``slot``.

    Slots number the rows of a shard from 0 without gaps. Shard sizes differ
    by one row at most. Rows with equal or null keys share a home; they
    overflow like any others, and are numbered per input partition, so even a
    key of most rows is never gathered in one task. Columns with the names of
    the results are replaced. An empty input gives an empty result.
    """
    spark = rows.sparkSession
    kept = [name for name in rows.columns if name not in _OWN_COLUMNS]
    cell = F.pmod(F.xxhash64(F.lit("key"), F.col(key)), F.lit(cells)).cast("int")
    # Written once: the later passes must see the same partition numbers.
    dealt = materialize(rows.select(F.struct(*kept).alias("row"), cell.alias("cell"), F.spark_partition_id().alias("part"),
                                    F.xxhash64(*[F.col(name) for name in kept]).alias("tie")), "ring")
    tallies = dealt.groupBy("cell", "part").agg(F.count("*").alias("n"))
    counts = {row["cell"]: row["n"] for row in tallies.groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    owners = ring_owners(spark, shards, virtual_nodes, cells)
    pieces: dict[int, list] = {}
    for piece in deal_cells(counts, owners, shards):
        pieces.setdefault(piece.cell, []).append((piece.upto, piece.shard, piece.shift))
    plan = spark.createDataFrame([(cell, owners[cell], own) for cell, own in pieces.items()],
                                 "cell int, home_shard int, pieces array<struct<upto: long, shard: int, shift: long>>")
    before = Window.partitionBy("cell").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tallies.select("cell", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = dealt.withColumn("place", F.row_number().over(Window.partitionBy("cell", "part").orderBy("tie")) - 1)
    ranked = numbered.join(offsets, ["cell", "part"]).withColumn("rank", F.col("offset") + F.col("place"))
    # The plan has one row per ring cell at most, so it is small enough to send to every task.
    placed = ranked.join(F.broadcast(plan), "cell").withColumn(
        "piece", F.filter("pieces", lambda piece: F.col("rank") < piece["upto"])[0])
    return placed.select("row.*", F.col("piece.shard").alias("shard"),
                         (F.col("rank") + F.col("piece.shift")).alias("slot"), "home_shard")


def document_shards(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot among 40 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_documents(spark, tables).select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                                                 F.crc32(text).alias("text_crc32"))
    return assign_shards(sized, shards).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                                               "slot", F.lit(None).cast("int").alias("grown_shard"), "home_shard")
