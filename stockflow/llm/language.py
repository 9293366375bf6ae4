"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams in order of
frequency. A document gets the language whose profile its own ranking
disagrees with least: for each of the document's top n-grams the distance is
the number of places between the two ranks, or the profile's length where the
profile lacks the n-gram (the "out-of-place" distance).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.tables import read_documents
from stockflow.llm.textbytes import SLICE_DOCUMENTS, mix

UNDETERMINED = "und"
PROFILE_LENGTH = 400
GRAM_SIZES = (2, 3)
# A bound on the labelled documents that profiles are learnt from, per language.
TRAINING_DOCUMENTS = 3000
SLICE_CHARACTERS = 1 << 20

_folded: np.ndarray | None = None


def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    global _folded
    if _folded is None:
        table = np.zeros(0x110000, np.uint32)
        for point in range(0x110000):
            char = chr(point)
            if char.isalpha():
                lower = char.lower()
                table[point] = ord(lower) if len(lower) == 1 else point
        _folded = table
    return _folded


def _ranked_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of at most 4096 texts, each text's most frequent first:
    text number, gram hash, count and rank. Words are padded with one blank
    on each side; ties in frequency are ordered by hash."""
    points = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    letters = _letters()[points]
    kept = letters > 0
    kept[1:] |= kept[:-1].copy()  # one blank after each word
    where = np.flatnonzero(kept)
    letters = letters[where].astype(np.uint64)
    text_of = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(np.searchsorted(where, starts)))
    keys = []
    for size in GRAM_SIZES:
        count = len(letters) - size + 1
        if count <= 0:
            continue
        gram = np.zeros(count, np.uint64)
        for step in range(size):
            gram |= letters[step:count + step] << np.uint64(21 * step)
        same = text_of[:count] == text_of[size - 1:]
        keys.append((text_of[:count] << np.uint64(32) | mix(gram) >> np.uint64(32))[same])
    if not keys:
        keys = [np.zeros(0, np.uint64)]
    grams, counts = np.unique(np.concatenate(keys), return_counts=True)
    low = np.uint64(0xFFFFFFFF)
    frequency = np.minimum(counts, (1 << 20) - 1).astype(np.uint64)
    ranked = np.sort((grams >> np.uint64(32)) << np.uint64(52) | (np.uint64((1 << 20) - 1) - frequency) << np.uint64(32) | grams & low)
    owner = (ranked >> np.uint64(52)).astype(np.int64)
    first = np.searchsorted(owner, np.arange(len(texts)))
    count_of = (1 << 20) - 1 - (ranked >> np.uint64(32) & np.uint64((1 << 20) - 1)).astype(np.int64)
    return owner, ranked & low, count_of, np.arange(len(ranked)) - first[owner]


def _slices(texts: list[str]):
    """Lists of whole texts of about SLICE_CHARACTERS characters."""
    piece, size = [], 0
    for text in texts:
        piece.append(text)
        size += len(text)
        if size >= SLICE_CHARACTERS or len(piece) == SLICE_DOCUMENTS - 1:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


@dataclass
class LanguageProfiles:
    """Profiles of all languages: for each known n-gram its rank in each."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    length: int

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Language number (-1: no letter) and score of each text of a slice."""
        owner, grams, _, ranks = _ranked_grams(texts)
        top = ranks < self.length
        owner, grams, ranks = owner[top], grams[top], ranks[top]
        total = np.bincount(owner, minlength=len(texts))
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts))
        found = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[found] == grams
        distance = np.empty((len(self.languages), len(texts)))
        for number in range(len(self.languages)):
            theirs = self.ranks[number, found]
            places = np.where(known & (theirs < self.length), np.abs(theirs - ranks), self.length)
            distance[number] = np.bincount(owner, places, len(texts))
        best = np.where(total > 0, distance.argmin(axis=0), -1)
        score = 1 - distance.min(axis=0) / np.maximum(total * self.length, 1)
        return best, np.where(total > 0, score, 0.0)


def _count_grams(batches):
    for batch in batches:
        languages, texts = batch["lang"].to_pylist(), batch["text"].to_pylist()
        for language in sorted(set(languages)):
            own = [text for text, of in zip(texts, languages) if of == language]
            for piece in _slices(own):
                _, grams, counts, _ = _ranked_grams(piece)
                each, where = np.unique(grams, return_inverse=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([language] * len(each), pa.string()),
                    "gram": pa.array(each.astype(np.int64)),
                    "n": pa.array(np.bincount(where, counts).astype(np.int64)),
                })


def learn_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH,
                   documents_per_language: int = TRAINING_DOCUMENTS) -> LanguageProfiles:
    """Learn profiles from the columns ``text`` and ``lang``.

    Rows lacking either are ignored. Of each language about
    ``documents_per_language`` documents are used, picked by a hash of the
    text, so the work does not grow with the corpus. Without labelled rows
    there are no languages and every prediction is undetermined.
    """
    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    shares = {row["lang"]: documents_per_language / row["n"] for row in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return LanguageProfiles([], np.zeros(0, np.uint64), np.zeros((0, 0), np.int64), length)
    share = F.element_at(F.create_map(*[F.lit(x) for pair in sorted(shares.items()) for x in pair]), F.col("lang"))
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counted = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counted.withColumn("place", place - 1).where(F.col("place") < length).collect()
    languages = sorted({row["lang"] for row in rows})
    grams = np.array(sorted({row["gram"] for row in rows}), np.uint64)
    ranks = np.full((len(languages), len(grams)), length, np.int64)
    number = {language: k for k, language in enumerate(languages)}
    for row in rows:
        ranks[number[row["lang"]], np.searchsorted(grams, np.uint64(row["gram"]))] = row["place"]
    return LanguageProfiles(languages, grams, ranks, length)


def predicted_language(text: Column, profiles: LanguageProfiles) -> Column:
    """A struct (lang_pred, score) for a text column.

    The whole text is used. ``score`` is 1 minus the distance as a share of
    the largest possible distance. A text that is null or has no letter is
    ``und`` with score 0.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names = np.array([*profiles.languages, UNDETERMINED], object)
        best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for piece in _slices([text or "" for text in texts.to_pylist()]):
            found = profiles.predict(piece)
            best.append(found[0])
            scores.append(found[1])
        return pa.StructArray.from_arrays([pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(scores))], fields=list(kind))

    return predict(text)


def held_out() -> Column:
    """True for the third of the documents that profiles are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, replacing columns of these names."""
    found = documents.drop("lang_pred", "score", "_found").withColumn("_found", predicted_language(F.col("text"), profiles))
    return found.select("*", "_found.lang_pred", "_found.score").drop("_found")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, with the held-out third marked."""
    documents = read_documents(spark, tables)
    profiles = learn_profiles(documents.where(F.coalesce(~held_out(), F.lit(True))))
    columns = documents.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text")
    return identify_languages(columns, profiles).drop("text")


def keep_identified(documents: DataFrame, labelled: DataFrame, least_score: float = 0.12) -> DataFrame:
    """Keep the documents written in a language the labelled rows teach.

    Dropped are texts without letters and texts whose best score is below
    ``least_score``: they resemble no profile. The columns stay as they are.
    """
    found = documents.withColumn("_found", predicted_language(F.col("text"), learn_profiles(labelled)))
    return found.where((F.col("_found.lang_pred") != UNDETERMINED) & (F.col("_found.score") >= least_score)).drop("_found")
