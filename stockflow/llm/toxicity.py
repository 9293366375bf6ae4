"""Toxicity scores from a linear classifier over character n-grams.

A text is the set of its n-grams. Each n-gram is scaled by its naive Bayes
log-count ratio, that is how much more often it stands in toxic texts than in
others, and a linear classifier is trained on the scaled sets. Margins of
texts that a classifier was not trained on then calibrate the scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.language import held_out
from stockflow.llm.tables import read_documents, read_labels
from stockflow.llm.textbytes import FOLDED, TextSlice, gram_hashes, text_slices

GRAM_SIZES = (3, 5)
BUCKET_BITS = 20
# A bound on the labelled documents that are learnt from, for each label.
TRAINING_DOCUMENTS = 1500
TOXIC_SCORE = 0.7
# Weight of errors against the size of the weights, and passes over the texts.
ERROR_WEIGHT = 0.01
PASSES = 12


def _blanked_bytes() -> np.ndarray:
    """Byte values that treat A-Z as a-z and all ASCII signs as a blank."""
    values = FOLDED.copy()
    signs = [byte for byte in range(128) if not chr(byte).isalnum()]
    values[signs] = values[32]
    return values


_BLANKED = _blanked_bytes()


def gram_sets(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of every text of a slice: text number and bucket."""
    running = piece.prefix_hashes(_BLANKED)
    starts = np.append(np.flatnonzero((piece.data & 0xC0) != 0x80), len(piece.data))
    owner = np.searchsorted(piece.offsets, starts, side="right") - 1
    keys = [np.zeros(0, np.uint64)]
    for size in GRAM_SIZES:
        count = max(len(starts) - size, 0)
        within = np.flatnonzero(owner[:count] == owner[size - 1:size - 1 + count])
        hashes = gram_hashes(running, starts[within], starts[within + size])
        keys.append(owner[within].astype(np.uint64) << np.uint64(BUCKET_BITS) | hashes >> np.uint64(64 - BUCKET_BITS))
    each = np.unique(np.concatenate(keys))
    return (each >> np.uint64(BUCKET_BITS)).astype(np.int64), (each & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


@dataclass
class ToxicityModel:
    """A weight per n-gram bucket, and the line from margins to log odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = np.zeros(len(texts))
        for piece in text_slices(texts):
            owner, buckets = gram_sets(piece)
            margins[piece.first_row:piece.first_row + len(piece)] = np.bincount(owner, self.weights[buckets], len(piece))
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -50, 50)))


def _train(sets: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Weights of a support vector machine over ratio-scaled n-gram sets, by
    coordinate descent over the texts."""
    counts = np.ones((2, 1 << BUCKET_BITS))
    for own, label in zip(sets, toxic.tolist()):
        counts[label, own] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights = np.zeros(1 << BUCKET_BITS)
    scaled = [ratio[own] for own in sets]
    signs = toxic * 2.0 - 1
    pull = np.zeros(len(sets))
    slack = 1 / (2 * ERROR_WEIGHT)
    norms = np.array([values @ values for values in scaled]) + slack
    draw = np.random.default_rng(0)
    for _ in range(PASSES):
        for at in draw.permutation(len(sets)).tolist():
            gap = signs[at] * (weights[sets[at]] @ scaled[at]) - 1 + slack * pull[at]
            moved = max(pull[at] - gap / norms[at], 0.0) - pull[at]
            if moved:
                weights[sets[at]] += moved * signs[at] * scaled[at]
                pull[at] += moved
    return weights * ratio


def _calibrate(margins: np.ndarray, toxic: np.ndarray, share: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log odds of toxicity in a margin, by Newton's
    method; ``share`` weighs the texts. Starts from the share of toxic texts."""
    line = np.array([0.0, np.log((share @ toxic + 1) / (share @ (1 - toxic) + 1))])
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -50, 50)))
        slope = inputs.T @ (share * (chance - toxic)) + 1e-3 * line
        bend = (inputs * (share * chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        line -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return float(line[0]), float(line[1])


def fit_model(sets: list[np.ndarray], toxic: np.ndarray, half: np.ndarray, share: np.ndarray) -> ToxicityModel:
    """Fit a model to n-gram sets. ``half`` (0 or 1) splits the texts: each
    half is scored by weights learnt from the other to calibrate the scores."""
    margins = np.zeros(len(sets))
    for part in (0, 1):
        others = np.flatnonzero(half != part)
        weights = _train([sets[at] for at in others], toxic[others])
        for at in np.flatnonzero(half == part).tolist():
            margins[at] = weights[sets[at]].sum()
    return ToxicityModel(_train(sets, toxic).astype(np.float32), *_calibrate(margins, toxic, share))


def _list_grams(batches):
    for batch in batches:
        for piece in text_slices(batch["text"]):
            owner, buckets = gram_sets(piece)
            ends = np.searchsorted(owner, np.arange(len(piece) + 1))
            yield pa.RecordBatch.from_pydict({
                "toxic": batch["toxic"].slice(piece.first_row, len(piece)), "key": batch["key"].slice(piece.first_row, len(piece)),
                "grams": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(buckets.astype(np.int32)))})


def learn_toxicity(documents: DataFrame, labels: DataFrame, documents_per_label: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from the documents (doc_id, text) that ``labels`` (doc_id, toxic)
    marks 0 or 1.

    Null texts and labels are ignored and equal texts count once. Of each
    label about ``documents_per_label`` texts are used, picked by a hash of
    the text, so the work does not grow with the corpus. Without texts of
    both labels every text gets the same score.
    """
    marked = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("key")).join(
        labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")
    counts = dict(marked.groupBy("toxic").count().collect())
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("toxic") == label, F.lit(documents_per_label / count)).otherwise(share)
    chosen = marked.where(F.pmod("key", F.lit(1_000_000)) < share * 1_000_000).groupBy("key", "toxic").agg(F.min("doc_id").alias("doc_id"))
    # The choice is bounded by documents_per_label, so every task can hold it.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.xxhash64("text") == F.col("key"))
    found = texts.select("text", "toxic", "key").mapInArrow(_list_grams, "toxic int, key long, grams array<int>").orderBy("key", "toxic").toArrow()
    toxic, keys = found["toxic"].to_numpy(), found["key"].to_numpy()
    lists = found["grams"].combine_chunks()
    ends = lists.offsets.to_numpy()
    sets = np.split(lists.values.to_numpy(), ends[1:-1]) if len(toxic) else []
    used = np.maximum(np.bincount(toxic, minlength=2), 1)
    share_of = np.array([counts.get(label, 0) for label in (0, 1)]) / used
    return fit_model(sets, toxic, keys >> 32 & 1, share_of[toxic])


def toxicity_score(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """The chance (0 to 1) that a text is toxic; a null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return score(text)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt without the held-out third."""
    documents = read_documents(spark, tables)
    model = learn_toxicity(documents.where(~held_out()), read_labels(spark, tables))
    scored = documents.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), toxicity_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
