"""Corpus operators on small made-up texts, against brute-force versions."""

import math
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm import contamination, fingerprints, language, licenses, mixing, neardup, passages, personal, rans, sharding, tokenfile

SCHEMA = "doc_id long, text string, lang string, source string, score string, shard string"


def made_up_texts():
    """Invented words; copies, near copies, shared passages and odd values."""
    draw = random.Random(7)
    words = ["".join(draw.choice("abcdefgilmnoprstu") for _ in range(draw.randint(2, 8))) for _ in range(400)]

    def prose(count):
        return " ".join(draw.choice(words) for _ in range(count))

    passage = prose(60)
    texts = [prose(draw.randint(5, 300)) for _ in range(40)]
    texts += [texts[3], texts[3].upper(), texts[4] + " end", passage + " " + prose(20), prose(9) + " " + passage, passage]
    near = texts[10].split()
    near[len(near) // 2] = "changed"
    return [*texts, " ".join(near), None, "", "   ", "é", "12 34", "ab " * 300, "ab " * 300, "x" * 5000, "one two three"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, text, "xx" if n % 2 else None, "s", "clash", None) for n, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(documents):
    return [(row["doc_id"], row["text"] or "") for row in documents.collect()]


def test_languages_are_told_apart(spark, documents, empty):
    draw = random.Random(1)
    # Two made-up languages with letters of their own, and some in common.
    alphabets = {"aa": "aeioubdgl", "bb": "aeiskrtzv"}
    rows = [(n, " ".join("".join(draw.choice(alphabets[lang]) for _ in range(5)) for _ in range(30)), lang, "s", None, None)
            for n, lang in enumerate(["aa", "bb"] * 60)]
    profiles = language.learn_profiles(spark.createDataFrame(rows[:80], SCHEMA))
    found = language.identify_languages(spark.createDataFrame(rows[80:], SCHEMA), profiles).collect()
    assert all(row["lang_pred"] == row["lang"] and 0 <= row["score"] <= 1 for row in found)
    odd = {row["doc_id"]: row for row in language.identify_languages(documents.where("text is null or text in ('', '12 34')"), profiles).collect()}
    assert {row["lang_pred"] for row in odd.values()} == {"und"}
    nothing = language.learn_profiles(empty)
    assert {row["lang_pred"] for row in language.identify_languages(documents, nothing).collect()} == {"und"}
    assert language.identify_languages(empty, profiles).count() == 0


def test_shards_are_even_and_slots_gapless(documents, empty):
    rows = sharding.assign_shards(documents, 7).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert len(rows) == documents.count()
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(empty, 7).count() == 0


def test_one_key_of_all_rows_is_spread(spark):
    rows = spark.range(100).select(F.lit(5).alias("doc_id"), "id")
    counts = sharding.assign_shards(rows, 4).groupBy("shard").count().collect()
    assert sorted(row["count"] for row in counts) == [25, 25, 25, 25]


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"))
    before = {row["doc_id"]: row["shard"] for row in sharding.assign_shards(rows, 40).collect()}
    after = {row["doc_id"]: row["shard"] for row in sharding.assign_shards(rows, 41).collect()}
    moved = sum(before[key] != after[key] for key in before) / len(before)
    assert moved < 0.1


def test_benchmark_passages_are_found(spark, documents, empty):
    item = " ".join(made_up_texts()[43].split()[:30])
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, " ".join(f"w{n}" for n in range(20)))], "item_id long, text string")
    found = contamination.find_benchmark_items(documents, benchmark).where("size(benchmark_items) > 0").collect()
    assert {row["doc_id"] for row in found} == {row for row, text in texts_of(documents) if item in text}
    kept = contamination.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and kept.count() == documents.count() - len(found)
    assert contamination.drop_contaminated(documents, benchmark.where("false")).count() == documents.count()
    assert contamination.drop_contaminated(empty, benchmark).count() == 0


def test_hamming_index_is_complete():
    draw = np.random.default_rng(3)
    prints = draw.random((200, 64)) < 0.5
    index = contamination.HammingIndex(prints)
    for number in range(50):
        near = prints[number].copy()
        near[draw.choice(64, 20, replace=False)] ^= True
        assert index.search(near).tolist() == np.flatnonzero((prints != near).sum(axis=1) <= contamination.RADIUS).tolist()


def test_repeated_passages_match_brute_force(documents, empty):
    texts = [(doc_id, text.encode()) for doc_id, text in texts_of(documents)]
    size, places = passages.PASSAGE, defaultdict(int)
    for _, data in texts:
        for at in range(len(data) - size + 1):
            places[data[at:at + size]] += 1
    expected = []
    for doc_id, data in texts:
        gone = set()
        for at in range(len(data) - size + 1):
            if places[data[at:at + size]] > 1:
                gone.update(range(at, at + size))
        expected.append((doc_id, bytes(x for at, x in enumerate(data) if at not in gone)))
    found = [(row["doc_id"], bytes(row["kept"])) for row in passages.remove_repeated_passages(documents).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert passages.remove_repeated_passages(empty).count() == 0


def test_range_coder_round_trip():
    draw = np.random.default_rng(5)
    for tokens in (np.zeros(0, np.int64), np.array([7]), np.full(3000, 2), (draw.exponential(30, 70_000)).astype(np.int64)):
        table = rans.FrequencyTable.from_counts(np.bincount(tokens, minlength=8))
        assert np.array_equal(rans.decode(rans.encode(tokens, table), table), tokens)


def test_token_file_round_trip(spark, documents, empty, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    extra = spark.createDataFrame([(900, "it's I'LL 'tis a.'s <|endoftext|> É5x ½"), (901, "日本語。テスト!?")], "doc_id long, text string")
    rows = documents.select("doc_id", "text").union(extra)
    tokenfile.write_token_file(rows, str(tmp_path / "ids"), path)
    found = sorted(tokenfile.read_token_file(spark, str(tmp_path / "ids")).collect(), key=lambda row: row["start"])
    expected = sorted((-1 if doc_id is None else doc_id, zlib.crc32(np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4").tobytes()))
                      for doc_id, text in texts_of(rows))
    assert [(-1 if row["doc_id"] is None else row["doc_id"], zlib.crc32(row["ids"])) for row in found] == expected
    assert [row["start"] for row in found] == [0, *np.cumsum([row["n_tokens"] for row in found])[:-1]]
    tokenfile.write_token_file(empty, str(tmp_path / "none"), path)
    assert tokenfile.read_token_file(spark, str(tmp_path / "none")).count() == 0


# Invented addresses and numbers; the card numbers are the usual test numbers.
@pytest.mark.parametrize("text, spans", [
    ("a@b.c_x@y.z", "email:0:5,email:5:11"), ("a@b@c.d @a.b x@ y@z", "email:2:7"), ("1.2.3.4.5.6.7.8 999.1.1.1", "ip:0:7,ip:8:15"),
    ("4111 1111 1111 1111", "card:0:19"), ("4111111111111112", ""), ("+1 (407) 555-7710 now", "phone:0:17"), ("é a@b.co 0001.2.3.4", "email:2:8,ip:9:19")])
def test_fixed_formats(text, spans):
    found = [f"{personal.KINDS[kind]}:{a}:{b}" for kind, a, b, passed in personal.fixed_format_spans(text) if passed]
    assert ",".join(found) == spans


def test_personal_data_handles_all_rows(documents, empty):
    assert personal.find_personal_data(documents).count() == documents.count()
    assert personal.find_personal_data(empty).count() == 0


def test_every_example_counts_when_spans_are_learnt(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(personal, "materialize", lambda df, name: kept.append(df) or df)
    spans = spark.range(30_000).selectExpr("id row", "0 kind", "0 start", "CAST(id % 2 AS INT) base", "array(CAST(id % 4 AS DOUBLE)) features")
    assert personal.learn_spans(spans) is not None
    assert kept[0].selectExpr("sum(weight)").first()[0] == 30_000


def test_personal_data_in_other_formats_is_added(spark):
    # All addresses and numbers are made up for the test.
    known = [f"user{n}@example.org, +49 30 {5550000 + n}, 4000 0000 0000 {1000 + 10 * n + (n % 3)}" for n in range(200)]
    texts = ["write to mary at example dot org", "ring 555-123-4567 today", "host 192.168.100.200 is up", "net 192.168.100.x", "+1 (555) 123-4567"]
    rows = spark.createDataFrame(list(enumerate([*texts, *known])), "doc_id long, text string")
    found = {row["doc_id"]: [tuple(span) for span in row["spans"]] for row in personal.find_personal_data(rows).where("doc_id < 5").collect()}
    assert found == {0: [(0, 9, 32)], 1: [(3, 5, 17)], 2: [(1, 5, 20)], 3: [], 4: [(3, 0, 17)]}


@pytest.mark.parametrize("rule", [neardup.Rule(4, 85), neardup.Rule()])
def test_near_duplicates_match_brute_force(documents, empty, rule):
    texts, sets = texts_of(documents), []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets.append({tuple(words[at:at + rule.words]) for at in range(max(1, len(words) - rule.words + 1))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:  # spread the least number over all links
        for a, left in enumerate(sets):
            for b, right in enumerate(sets):
                if left and 100 * len(left & right) >= rule.percent * len(left | right):
                    group[a] = group[b] = min(group[a], group[b])
    members = defaultdict(list)
    for number, (doc_id, _) in enumerate(texts):
        members[group[number]].append(doc_id)
    expected = [(doc_id, len(sets[n]), min((x for x in members[group[n]] if x is not None), default=None)) for n, (doc_id, _) in enumerate(texts)]
    found = [tuple(row) for row in neardup.group_near_duplicates(documents, rule).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert neardup.group_near_duplicates(empty, rule).count() == 0


def test_raking_meets_its_targets(spark, documents, empty):
    cells = spark.createDataFrame([("a", "x", 10), ("a", "y", 30), ("b", "x", 40), ("b", "y", 20)], "first string, second string, tokens long")
    targets = {"first": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "first string, share double"),
               "second": spark.createDataFrame([("x", 0.2), ("y", 0.8)], "second string, share double")}
    fitted = {(row["first"], row["second"]): row["fitted"] for row in mixing.rake(cells, targets).collect()}
    total = sum(fitted.values())
    assert sum(weight for (first, _), weight in fitted.items() if first == "a") / total == pytest.approx(0.5, abs=1e-4)
    assert sum(weight for (_, second), weight in fitted.items() if second == "x") / total == pytest.approx(0.2, abs=1e-4)
    assert mixing.mix_documents(documents).count() == documents.count()
    assert mixing.mix_documents(empty).count() == 0


def test_every_source_has_a_target_of_its_own(spark):
    rows = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.concat(F.lit("site"), F.col("id") % 300).alias("source"), F.lit("xx").alias("lang"))
    mixed = mixing.mix_documents(rows).collect()
    assert len(mixed) == 600 and {row["mix_source"] for row in mixed} == {f"site{n}" for n in range(300)}
    assert all(row["keep_probability"] == pytest.approx(0.6) for row in mixed)


def test_fingerprints_and_edits(documents, empty):
    texts = sorted(texts_of(documents), key=lambda row: (-(1 << 63) if row[0] is None else row[0]), reverse=True)
    edited = defaultdict(set)
    for at, (doc_id, text) in enumerate(texts):
        size, after = len(text) // 3, texts[(at + 1) % len(texts)][1]
        edited[doc_id].add(text[:len(text) - size] + after[:size])
    rows = fingerprints.fingerprint_documents(documents).collect()
    assert len(rows) == len(texts) and all(row["edited_text"] in edited[row["doc_id"]] for row in rows)
    assert all(0 <= row[name] <= 1 for row in rows for name in ("near_edited", "near_next"))
    by_text = defaultdict(set)
    for row in rows:
        by_text[row["text"]].add(tuple(row["selected"]))
    assert all(len(found) == 1 for found in by_text.values())
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_license_notices(spark, empty):
    texts = ["Licensed under the Apache License, Version 2.0.", "see the GNU General Public License (version 3) cc-by", "license mit", None,
             "the mit-license", "gnu general public"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row for row in licenses.scan_licenses(rows).collect()}
    assert found[0]["labels"] == ["apache", "apache-2.0"] and [tuple(p) for p in found[0]["phrases"]] == [(3, "apache")]
    assert {"gpl", "gpl-3.0", "cc-by"} <= set(found[1]["labels"]) and found[1]["n_words"] == 10
    assert not found[2]["labels"] and not found[3]["labels"] and found[3]["n_words"] == 0 and not found[5]["labels"]
    assert "mit" in found[4]["labels"]
    assert licenses.scan_licenses(empty).count() == 0


def test_every_notice_of_a_text_is_found(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [f"{grant}. All rights reserved. Subject to the terms of the Mozilla Public License, v. 2.0", *["All rights reserved, Mozilla Public License"] * 5]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["labels"] for row in licenses.scan_licenses(rows).collect()}
    assert found[0] == ["copyright", "mit", "mpl-2.0"]


def test_rarity_counts_texts_without_notices(spark):
    texts = ["subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License", *["to the sea"] * 8]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["score"] for row in licenses.scan_licenses(rows).collect()}
    # 11 / 2.5 for the words of the key phrase, 11 / 1.5 for 'subject', 'terms', 'of', 'v', '2' and '0', 11 / 9.5 for 'to' and twice 'the'.
    key, once, common = (math.log(11 / (n + 0.5)) for n in (2, 1, 9))
    assert found[1] == pytest.approx(3 * key / (3 * key + 6 * once + 3 * common))


def test_pipeline_keeps_the_columns(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder)
    assert kept.columns[:len(documents.columns)] == documents.columns
    assert 0 < kept.count() <= documents.count()
