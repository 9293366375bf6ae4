"""Merkle manifests and proofs, against a plain recomputation of each path."""

import hashlib

import pytest
from pyspark.sql import functions as F

from stockflow.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))


def climb(nodes, place):
    """Siblings of a node up to the root, and the root."""
    siblings = []
    while len(nodes) > 1:
        run = place // 16 * 16
        siblings += nodes[run:place] + nodes[place + 1:run + 16]
        nodes = [digest("".join(nodes[at:at + 16])) for at in range(0, len(nodes), 16)]
        place //= 16
    return siblings, nodes[0]


def refold(nodes, place, changed):
    return climb([*nodes[:place], changed, *nodes[place + 1:]], place)[1]


def made_up_rows():
    sizes = {None: 3, "": 1, "a": 700, "b": 16, "B": 17, "é": 1, "z": 300, **{f"s{n}": 1 + n % 3 for n in range(30)}}
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += 1
            text = None if number % 50 == 0 else "" if number % 51 == 0 else f"Text É {number}" * (number % 7)
            rows.append((number * 7919 % 100_003, text, None if number % 9 == 0 else "xx", source, None if number % 8 == 0 else number, "clash"))
    return [*rows, rows[5], rows[5], (None, "No id", None, "a", None, None)]


@pytest.mark.parametrize("together", [50, 1 << 14])
def test_proofs_match_a_plain_recomputation(spark, monkeypatch, together):
    monkeypatch.setattr(manifest, "RUN_LEAVES", together)
    rows = made_up_rows()
    lowered = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    found = manifest.audit_copy(spark.createDataFrame(rows, SCHEMA).repartition(5), lowered).collect()

    sources = sorted({row[3] for row in rows}, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for source in sources:
        own = [(row[0] is not None, row[0] or 0, leaf(row, row[1]), row) for row in rows if row[3] == source]
        trees[source] = sorted(own, key=lambda item: item[:3])
    subroots = [climb([item[2] for item in trees[source]], 0)[1] for source in sources]
    root = climb(subroots, 0)[1]
    expected = []
    for at, source in enumerate(sources):
        leaves = [item[2] for item in trees[source]]
        for place, (_, _, own, row) in enumerate(trees[source]):
            text = row[1].lower() if row[1] and row[0] is not None and row[0] % 5 == 0 else row[1]
            folded = refold(subroots, at, refold(leaves, place, leaf(row, text)))
            proof = digest("".join(climb(leaves, place)[0] + climb(subroots, at)[0]))
            expected.append((row[0], own, subroots[at], root, proof, folded, folded == root))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {row["verified"] for row in found} == {True, False}


def test_one_row_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "only", None, None, 4, None)], SCHEMA)
    (row,) = manifest.audit_copy(rows, F.col("text")).collect()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof_sha256"] == digest("") and row["verified"]
    assert manifest.audit_copy(rows.where("false"), F.col("text")).count() == 0


def test_only_missing_nodes_are_listed(spark):
    import numpy as np

    # 40 leaves of which 0 to 17 are known: 18 to 31, then the third node above.
    missing = manifest._missing_nodes(np.zeros(18, np.int64), np.arange(18), np.full(18, 40))
    assert [(part[1].tolist(), part[2].tolist()) for part in missing] == [([0] * 14, list(range(18, 32))), ([1], [2])]
