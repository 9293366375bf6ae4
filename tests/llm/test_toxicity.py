"""Toxicity scores on made-up texts with made-up insults."""

import random

import pytest
from pyspark.sql import functions as F

from stockflow.llm import toxicity

INSULTS = ["grobbin", "snarfel", "zwackig"]  # invented for the test


def made_up_rows(seed, count):
    draw = random.Random(seed)
    rows = []
    for number in range(count):
        words = ["".join(draw.choice("abdegilmnoprstu") for _ in range(draw.randint(2, 8))) for _ in range(draw.randint(5, 200))]
        toxic = number % 5 == 0
        for _ in range(1 + len(words) // 50 if toxic else 0):
            words.insert(draw.randint(0, len(words)), draw.choice(INSULTS))
        text = " ".join(words)
        rows.append((seed * 10_000 + number, text.upper() if number % 3 == 0 else text, int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = made_up_rows(1, 500) + [(1, None, 1), (2, "", 0), (3, "x", None), (4, "same text " * 5, 0)] + [(n, "copied", 0) for n in range(100, 150)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), 300)


def test_unseen_insulting_texts_are_found(spark, model):
    rows = made_up_rows(2, 300)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = table.select("toxic", toxicity.toxicity_score(F.col("text"), model, spark).alias("score")).collect()
    assert all(0 <= row["score"] <= 1 for row in found)
    caught = [row["score"] >= toxicity.TOXIC_SCORE for row in found if row["toxic"]]
    spared = [row["score"] < toxicity.TOXIC_SCORE for row in found if not row["toxic"]]
    assert sum(caught) / len(caught) >= 0.9 and sum(spared) / len(spared) >= 0.98


def test_odd_texts_have_scores(spark, model):
    texts = [None, "", " ", "é", "ab", "日本語 " * 3, "x" * 3_000_000, "word " * 50, "word " * 50]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = {row["doc_id"]: row["score"] for row in rows.select("doc_id", toxicity.toxicity_score(F.col("text"), model, spark).alias("score")).collect()}
    assert all(0 <= score <= 1 for score in found.values())
    assert found[0] == found[1] and found[7] == found[8]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (2, 1)], [(1, None)]])
def test_labels_of_one_kind_teach_one_score(spark, labels):
    documents = spark.createDataFrame([(1, "one text"), (2, "another")], "doc_id long, text string")
    model = toxicity.learn_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = [row[0] for row in documents.select(toxicity.toxicity_score(F.col("text"), model, spark)).collect()]
    assert scores[0] == pytest.approx(scores[1]) and 0 < scores[0] < 1
