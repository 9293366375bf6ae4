"""Sampling documents so that sources, languages and topics get target weights.

Token counts per cell (source, language, topic) are raked by iterative
proportional fitting: the cells are scaled to the target shares of each
attribute in turn until all of them hold. A document is then kept with the
probability that its cell's scaling implies, decided by a hash, so a rerun
keeps the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tables import read_documents
from stockflow.session import materialize

UNKNOWN = "(none)"
ATTRIBUTES = ("mix_source", "mix_lang", "mix_topic")


def document_topic(text: Column) -> Column:
    """A coarse topic by content: licensed, web, tabular or prose."""
    return (F.when(text.rlike("(?i)licen[sc]ed? "), "licensed").when(text.rlike("https?://|www[.]"), "web")
            .when(text.contains(" | "), "tabular").otherwise("prose"))


def tempered_shares(cells: DataFrame, attribute: str, exponent: float) -> DataFrame:
    """Target ``share`` of every value of an attribute, in proportion to a power
    of its token count; an exponent below 1 raises rare values, 0 makes all equal."""
    raised = cells.groupBy(attribute).agg(F.sum("tokens").alias("tokens")).where("tokens > 0").select(attribute, F.pow("tokens", F.lit(exponent)).alias("raised"))
    return raised.crossJoin(F.broadcast(raised.agg(F.sum("raised").alias("total")))).select(attribute, (F.col("raised") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 200, tolerance: float = 1e-6) -> DataFrame:
    """Scale cells until each attribute's shares meet its targets.

    ``cells`` has a column per attribute and ``tokens``; a target has a ``share``
    per value of its attribute. Returns the cells that have tokens and a target,
    with their ``fitted`` share. Stops when no scaling differs from 1 by more
    than ``tolerance``, or after ``rounds``.
    """
    fitted = cells.where("tokens > 0").withColumn("fitted", F.col("tokens").cast("double"))
    for _ in range(rounds):
        scaled = fitted.withColumn("change", F.lit(0.0))
        for attribute, target in targets.items():
            sums = scaled.groupBy(attribute).agg(F.sum("fitted").alias("weight"))
            scale = sums.join(target, attribute).select(attribute, (F.col("share") / F.col("weight")).alias("scale"))
            scaled = scaled.join(scale, attribute).withColumns({
                "fitted": F.col("fitted") * F.col("scale"), "change": F.greatest("change", F.abs(F.col("scale") - 1))}).drop("scale")
        # Written once a round, so that plans do not grow with the rounds.
        fitted = materialize(scaled, "raked-cells")
        if (fitted.agg(F.max("change")).first()[0] or 0.0) < tolerance:
            break
    return fitted.drop("change")


def keep_probabilities(cells: DataFrame, fitted: DataFrame, kept_share: float) -> DataFrame:
    """Per cell the ``keep_probability`` of a document, so that ``kept_share``
    of all tokens is expected to stay. Cells that are short of their target
    weight are kept whole."""
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    names = [name for name in cells.columns if name != "tokens"]
    ratio = F.when(F.col("tokens") > 0, F.coalesce("fitted", F.lit(0.0)) * float(total) / F.col("tokens")).otherwise(1.0)
    rated = materialize(cells.join(fitted.drop("tokens"), names, "left").withColumn("ratio", ratio).drop("fitted"), "rated-cells")
    scale, whole = 0.0, -1
    while total:
        full = F.col("ratio") * scale >= 1
        row = rated.where("tokens > 0").agg(F.count_if(full), F.sum(F.when(full, F.col("tokens")).otherwise(0)),
                                            F.sum(F.when(full, 0.0).otherwise(F.col("ratio") * F.col("tokens")))).first()
        # Each step raises the scale, until no further cell is kept whole.
        if row[0] <= whole or not row[2]:
            break
        whole, scale = row[0], max(scale, (kept_share * total - row[1]) / row[2])
    return rated.select(*names, F.least(F.lit(1.0), F.col("ratio") * scale).alias("keep_probability"))


def mix_documents(documents: DataFrame, exponents: tuple[float, float, float] = (0.7, 0.7, 0.9),
                  kept_share: float = 0.6, seed: int = 1) -> DataFrame:
    """Add ``mix_source``, ``mix_lang``, ``mix_topic``, ``tokens``,
    ``keep_probability`` and ``selected``.

    Needs doc_id, text, source and lang. Tokens are words between white space.
    The targets are the attribute's own token shares, tempered by its
    exponent. A null source or language is a value of its own; an empty text
    has no tokens and goes with its cell. Columns with the names of the
    results are replaced.
    """
    results = (*ATTRIBUTES, "tokens", "keep_probability", "selected")
    text = F.coalesce(F.col("text"), F.lit(""))
    labelled = documents.drop(*results).withColumns({
        "mix_source": F.coalesce(F.col("source").cast("string"), F.lit(UNKNOWN)), "mix_lang": F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)),
        "mix_topic": document_topic(text), "tokens": F.regexp_count(text, F.lit(r"\S+")).cast("long")})
    cells = materialize(labelled.groupBy(*ATTRIBUTES).agg(F.sum("tokens").alias("tokens")), "cells")
    targets = {name: materialize(tempered_shares(cells, name, exponent), "target-shares") for name, exponent in zip(ATTRIBUTES, exponents)}
    plan = keep_probabilities(cells, rake(cells, targets), kept_share)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), text), F.lit(1 << 30)) / float(1 << 30)
    return labelled.join(plan, list(ATTRIBUTES)).withColumn("selected", draw < F.col("keep_probability"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's cell, token count, keep probability and selection."""
    return mix_documents(read_documents(spark, tables)).select("doc_id", *ATTRIBUTES, "tokens", "keep_probability", "selected")
