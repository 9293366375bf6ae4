"""Licence scans with a positional index of licence words.

Licence notices are short templates. The index lists, for each template word,
the templates and positions where it stands (postings). A document is looked up by
all licence words it holds, so that no notice hides another; postings that agree
on where the template would begin in the document are candidates, and a
candidate counts only if the template's key phrase stands there word for word.
Rare words, judged by their document frequency in the whole corpus, weigh more
in its score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tables import read_documents
from stockflow.session import materialize


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice in lower-case words; the key phrase is a run of its words."""

    label: str
    words: str
    key_phrase: str


# Public licence notices, shortened to their telling part.
TEMPLATES = (
    LicenseTemplate("agpl", "gnu affero general public license version 3", "gnu affero general public license"),
    LicenseTemplate("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    LicenseTemplate("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
                    "redistribution and use in source and binary forms"),
    LicenseTemplate("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    LicenseTemplate("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    LicenseTemplate("copyright", "all rights reserved", "all rights reserved"),
    LicenseTemplate("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    LicenseTemplate("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    LicenseTemplate("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    LicenseTemplate("mit", "released under the mit license", "mit license"),
    LicenseTemplate("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
                    "permission is hereby granted free of charge"),
    LicenseTemplate("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
# Phrases that name a licence wherever they stand, with their labels.
NAMED_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def license_words(text: Column) -> Column:
    """Words of digits, ASCII letters (in lower case) and non-ASCII characters."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(_WORD), F.lit(0))


def _telling_pattern(templates: tuple[LicenseTemplate, ...], phrases: dict[str, str]) -> str:
    """A pattern that every text with a key phrase or named phrase matches:
    the longest word of each phrase, or all its words if they are short."""
    parts = set()
    for phrase in [*(template.key_phrase for template in templates), *phrases]:
        longest = max(phrase.split(), key=len)
        parts.add(longest if len(longest) > 4 else r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+".join(phrase.split()))
    return "(?i)" + "|".join(sorted(parts))


def word_rarity(present: DataFrame, documents: int) -> dict[str, float]:
    """Inverse document frequency of each licence word found in the corpus.

    ``present`` lists the distinct licence words of every document.
    """
    each = present.select(F.explode("present").alias("word"))
    # One row per word of the templates at most.
    return {row["word"]: math.log((documents + 1) / (row["n"] + 0.5)) for row in each.groupBy("word").agg(F.count("*").alias("n")).collect()}


def _phrase_places(words: Column, phrase: str) -> Column:
    """Numbers of the words at which a phrase starts."""
    parts = phrase.split()
    firsts = F.filter(F.transform(words, lambda word, i: F.when(word == parts[0], i)), lambda i: i.isNotNull())

    def stands(i: Column) -> Column:
        found = F.lit(True)
        for step, part in enumerate(parts[1:], 1):
            found = found & F.coalesce(F.get(words, i + step) == part, F.lit(False))
        return found

    return F.filter(firsts, stands)


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda i: F.struct(i.alias("place"), F.lit(label).alias("label")))


def _indexed_words(documents: DataFrame, templates: tuple[LicenseTemplate, ...], phrases: dict[str, str]) -> DataFrame:
    """Per document its word count and the template words it holds. Texts that
    can hold a phrase also get the places of the named phrases and the
    positions of all template words."""
    vocabulary = sorted({word for template in templates for word in template.words.split()})
    text = F.coalesce(F.col("text"), F.lit(""))
    telling = text.rlike(_telling_pattern(templates, phrases))

    def found(words: Column) -> Column:
        places = [_labelled(_phrase_places(words, phrase), label) for phrase, label in sorted(phrases.items())]
        hits = F.filter(F.transform(words, lambda word, i: F.struct(i.alias("place"), word.alias("word"))), lambda hit: hit["word"].isin(vocabulary))
        return F.struct(F.concat(*places).alias("phrases"), hits.alias("hits"))

    def listed(words: Column) -> Column:
        held = F.array_intersect(F.array(*map(F.lit, vocabulary)), words)
        return F.struct(F.size(words).cast("long").alias("n_words"), held.alias("present"), F.when(telling, found(words)).alias("found"))

    read = documents.select("doc_id", F.transform(F.array(license_words(text)), listed)[0].alias("read"))
    return read.select(F.monotonically_increasing_id().alias("row"), "doc_id", "read.n_words", "read.present", "read.found.phrases", "read.found.hits")


def template_matches(hits: DataFrame, rarity: dict[str, float], templates: tuple[LicenseTemplate, ...] = TEMPLATES) -> DataFrame:
    """Templates found in each row of ``hits`` (row, hits): row, label, start, score.

    ``score`` is the share of the template's words, weighted by rarity, that
    stand at their places. A match needs the whole key phrase.
    """
    spark = hits.sparkSession
    postings, phrase_sizes = [], []
    for number, template in enumerate(templates):
        words, key = template.words.split(), template.key_phrase.split()
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        weight = sum(rarity.get(word, 0.0) for word in words) or 1.0
        phrase_sizes.append((number, template.label, len(key)))
        postings += [(word, number, i, at <= i < at + len(key), rarity.get(word, 0.0) / weight) for i, word in enumerate(words)]
    # Both tables are as small as the templates.
    index = F.broadcast(spark.createDataFrame(postings, "word string, template int, at int, is_key boolean, weight double"))
    sizes = F.broadcast(spark.createDataFrame(phrase_sizes, "template int, label string, key_size int"))
    votes = hits.select("row", F.inline("hits")).join(index, "word").withColumn("start", F.col("place") - F.col("at"))
    aligned = votes.groupBy("row", "template", "start").agg(F.sum("weight").alias("score"), F.sum(F.col("is_key").cast("int")).alias("key_words"))
    verified = aligned.join(sizes, "template").where("key_words = key_size")
    return verified.select("row", "label", "start", F.least("score", F.lit(1.0)).alias("score"))


def scan_licenses(documents: DataFrame, templates: tuple[LicenseTemplate, ...] = TEMPLATES,
                  phrases: dict[str, str] = NAMED_PHRASES) -> DataFrame:
    """Scan whole texts for licence notices.

    Needs ``doc_id`` and ``text``; a null text is empty. Returns per row:
    doc_id, n_words, phrases (place and label of every named phrase), labels
    (of phrases and templates) and score (of the best template, 0 without one;
    a named phrase alone scores 0.5).
    """
    scanned = materialize(_indexed_words(documents, templates, phrases), "licence-words")
    hits = scanned.where(F.size("hits") > 0).select("row", "hits")
    rarity = word_rarity(scanned, scanned.count())
    found = template_matches(hits, rarity, templates).groupBy("row").agg(F.collect_set("label").alias("matched"), F.max("score").alias("best"))
    named = F.coalesce(F.transform("phrases", lambda phrase: phrase["label"]), F.array().cast("array<string>"))
    labels = F.array_sort(F.array_union(named, F.coalesce("matched", F.array().cast("array<string>"))))
    score = F.greatest(F.coalesce("best", F.lit(0.0)), F.when(F.size(named) > 0, 0.5).otherwise(0.0))
    return scanned.join(found, "row", "left").select("doc_id", "n_words", "phrases", labels.alias("labels"), score.alias("score"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    places = F.transform(F.coalesce("phrases", F.array().cast("array<struct<place: int, label: string>>")), lambda phrase: phrase["place"])
    named = F.coalesce(F.array_sort(F.array_distinct(F.transform("phrases", lambda phrase: phrase["label"]))), F.array().cast("array<string>"))
    return scan_licenses(read_documents(spark, tables)).select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"), F.array_join(named, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
