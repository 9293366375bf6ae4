"""Document fingerprints by winnowing.

A text's words are hashed in overlapping groups (k-grams). Of every window of
consecutive k-gram hashes the smallest is selected, the rightmost one among
equals, together with its position. Two texts that share a run of
``GRAM_WORDS + WINDOW - 1`` words therefore share a selected hash, wherever
the run stands. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.tables import read_documents

GRAM_WORDS = 3
WINDOW = 4
# Longer runs without white space are cut, so that texts written without
# blanks have several words too.
LONGEST_WORD = 32
RANGE_DOCUMENTS = 2000
MOST_RANGES = 4096
_LOW = (1 << 31) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def winnow(text: Column) -> Column:
    """The selected k-grams of a text: an array of longs without repeats.

    The upper 32 bits of each are the hash, ``gram_position`` gives the number
    of the k-gram's first word. A text of fewer words than a k-gram has one
    hash for all of them; null and blank texts have an empty array.
    """
    words = F.regexp_extract_all(text, F.lit(r"\S{1,%d}" % LONGEST_WORD), F.lit(0))
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def grams(h: Column) -> Column:
        together = F.transform(F.sequence(F.lit(0), F.size(h) - GRAM_WORDS),
                               lambda i: F.xxhash64(*[F.get(h, i + step) for step in range(GRAM_WORDS)]))
        return F.when(F.size(h) >= GRAM_WORDS, together).otherwise(F.array(F.xxhash64(h)))

    # Later positions get lower values, so the least of equal hashes is the rightmost.
    placed = F.transform(_let(hashes, grams), lambda gram, i: gram.bitwiseAND(F.lit(~((1 << 32) - 1))).bitwiseOR((F.lit(_LOW) - i).cast("long")))

    def minima(p: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(p) - WINDOW, F.lit(0))),
                           lambda i: F.least(*[F.get(p, i + step) for step in range(WINDOW)]))

    return F.when(text.rlike(r"\S"), F.array_distinct(_let(placed, minima))).otherwise(F.array().cast("array<long>"))


def gram_position(selected: Column) -> Column:
    """The number of the first word of a selected k-gram, from 0."""
    return F.lit(_LOW) - selected.bitwiseAND(F.lit(_LOW))


def likeness(left: Column, right: Column) -> Column:
    """The share of selected hashes that two fingerprints have in common
    (Jaccard), whatever their positions; 1 for two empty fingerprints."""

    def share(both: Column) -> Column:
        a, b, shared = both["a"], both["b"], F.size(F.array_intersect(both["a"], both["b"]))
        total = F.size(a) + F.size(b) - shared
        return F.when(total == 0, F.lit(1.0)).otherwise(shared / total)

    hashes = [F.array_distinct(F.transform(side, lambda x: F.shiftright(x, 32))) for side in (left, right)]
    return _let(F.struct(hashes[0].alias("a"), hashes[1].alias("b")), share)


def fingerprint_digest(selected: Column) -> Column:
    """A short text for a whole fingerprint: equal for equal fingerprints."""
    return F.sha2(F.array_join(selected.cast("array<string>"), ","), 256)


def with_next_document(documents: DataFrame, columns: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, Window]:
    """Bring each document together with the next one by descending doc_id.

    Documents are dealt into ranges of doc_id; the first document of each
    range also goes to the range before it as a guest (and the very first one
    to the last range), so every neighbour is found inside one range and no
    task orders the whole table. ``columns`` may reduce the rows first.
    Returns the rows, with guests marked by ``_guest``, and the order.
    """
    rows = columns(documents).withColumn("_id", F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))))
    count = documents.count()
    ranges = max(1, min(MOST_RANGES, -(-count // RANGE_DOCUMENTS)))
    ids = documents.select(F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).alias("id"))
    shares = [(number + 1) / ranges for number in range(ranges)]
    found = ids.agg(F.percentile_approx("id", shares, 20 * MOST_RANGES), F.max("id")).first()
    firsts = sorted({*(found[0] or []), *([found[1]] if count else [])}, reverse=True)
    if not firsts:
        firsts = [0]
    known = F.lit(firsts)
    own = F.size(F.filter(known, lambda first: first > F.col("_id")))
    own = F.greatest(own - F.when(F.array_contains(known, F.col("_id")), 0).otherwise(1), F.lit(0))
    before = F.pmod(own - 1, F.lit(len(firsts)))
    guest = F.array_contains(known, F.col("_id"))
    homes = F.when(guest, F.array(F.struct(own.alias("range"), F.lit(0).alias("guest")), F.struct(before.alias("range"), F.lit(1).alias("guest"))))
    dealt = rows.withColumn("_home", F.explode(homes.otherwise(F.array(F.struct(own.alias("range"), F.lit(0).alias("guest"))))))
    dealt = dealt.select("*", F.col("_home.range").alias("_range"), F.col("_home.guest").alias("_guest")).drop("_home")
    return dealt, Window.partitionBy("_range").orderBy("_guest", F.desc("_id"), "text")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited text.

    The edited text has its last third of characters replaced by as many from
    the start of the next document (by descending doc_id; the first follows
    the last). Needs ``doc_id`` and ``text`` and returns them with
    ``edited_text``, the two fingerprints, and the likeness of the text's
    fingerprint to the edited text's and to the next document's.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    dealt, order = with_next_document(documents, lambda rows: rows.select("doc_id", text.alias("text")))
    replaced = F.floor(F.char_length("text") / 3).cast("int")
    joined = dealt.withColumn("selected", winnow(F.col("text")))
    joined = joined.withColumns({"next_text": F.lead("text").over(order), "next_selected": F.lead("selected").over(order)})
    edited = joined.where("_guest = 0").withColumn(
        "edited_text", F.concat(F.left("text", F.char_length("text") - replaced), F.left("next_text", replaced)))
    edited = edited.withColumn("edited_selected", winnow(F.col("edited_text")))
    return edited.select("doc_id", "text", "edited_text", "selected", "edited_selected",
                         likeness(F.col("selected"), F.col("edited_selected")).alias("near_edited"),
                         likeness(F.col("selected"), F.col("next_selected")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's fingerprints, and how near the edited and
    the next text come."""
    return fingerprint_documents(read_documents(spark, tables)).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprint_digest(F.col("selected")).alias("fingerprint"),
        fingerprint_digest(F.col("edited_selected")).alias("edited_fingerprint"), "near_edited", "near_next")
