"""Periodic runs of words, against a brute-force search."""

import random

import pytest
from pyspark.sql import functions as F

from stockflow.llm import repetitions


def brute_force_runs(words, rule):
    """(start, length, period) of every run, from the definition."""
    runs = {}
    for period in range(1, len(words) // rule.periods + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(rule.words, rule.periods * period):
                    runs.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def made_up_texts():
    """Random texts of few words, so that they hold many runs."""
    draw = random.Random(11)
    texts = []
    for number in range(300):
        words = [draw.choice("ab" if number % 2 else "abcd") for _ in range(draw.randint(0, 60))]
        for _ in range(number % 4):
            at, period = draw.randint(0, len(words)), draw.randint(1, 9)
            words[at:at] = [draw.choice("abc") for _ in range(period)] * draw.randint(2, 12)
        texts.append(draw.choice([" ", "  ", "\n", "\t "]).join(words))
    return [*texts, None, "", "  \n", "a", "no run in here", "A a " * 40, "é x " * 30, "one two three " * 9000, "w " * 100_000]


@pytest.mark.parametrize("rule", [repetitions.RunRule(), repetitions.RunRule(6, 2), repetitions.RunRule(4, 4)])
def test_runs_match_brute_force(spark, rule):
    texts = made_up_texts()
    rows = spark.createDataFrame([(n, text, "clash") for n, text in enumerate(texts)], "doc_id long, text string, runs string")
    found = repetitions.collapse_runs(rows.union(rows.limit(3)).repartition(2), rule).collect()
    assert len(found) == len(texts) + 3
    for row in found:
        words = (row["text"] or "").encode().split()
        if len(words) > 10_000:
            period = 3 if words[0] == b"one" else 1
            expected = [(0, len(words), period)]
        else:
            expected = brute_force_runs(words, rule)
        assert [tuple(run) for run in row["runs"]] == expected
        dropped = {at for start, length, period in expected for at in range(start + period, start + length)}
        assert row["collapsed"] == b" ".join(word for at, word in enumerate(words) if at not in dropped).decode()


def test_report_names_the_run_with_the_most_periods(spark):
    text = " ".join(["a b"] * 12 + ["x"] + ["c d e"] * 12 + ["y"] + ["f"] * 24 + ["z"] + ["g"] * 24)
    rows = spark.createDataFrame([(1, text), (2, None), (None, "plain")], "doc_id long, text string")
    found = {row["doc_id"]: row for row in repetitions.run_report(rows).collect()}
    assert tuple(found[1])[1:6] == (4, 62, 24, 1, 24000)
    assert tuple(found[2])[1:6] == tuple(found[None])[1:6] == (0, None, None, None, None)
    assert repetitions.run_report(rows.where(F.lit(False))).count() == 0
