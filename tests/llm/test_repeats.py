"""Removal of repeated passages against a direct count of every string of the minimum length."""

from __future__ import annotations

import random

import pytest

from tallyspark.llm.repeats import cut_texts, without_repeats

N = 100


def remaining(texts: dict[int, bytes]) -> dict[int, tuple[bytes, int, int]]:
    """(bytes that stay, removed bytes, runs) by looking up each string of N bytes in order."""
    seen, out = set(), {}
    for doc in sorted(texts):
        data, gone = texts[doc], set()
        for i in range(len(data) - N + 1):
            if data[i : i + N] in seen:
                gone.update(range(i, i + N))
            seen.add(data[i : i + N])
        runs = sum(i - 1 not in gone for i in gone)
        out[doc] = (bytes(b for i, b in enumerate(data) if i not in gone), len(gone), runs)
    return out


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["the", "of", "été", "naïve", "on", "tion", "ère", "and", "blue"]) for _ in range(n))


def cases() -> dict[str, dict[int, str | None]]:
    rng = random.Random(5)
    common = words(rng, 60)
    long = words(rng, 3000)
    edited = long.split()
    for at in range(50, 3000, 170):
        edited[at] = "edit"
    varied = {i: words(rng, rng.randrange(0, 60)) + common + words(rng, rng.randrange(0, 60)) for i in range(60)}
    return {
        "common passage": varied,
        "copies and edits": {3: long, 1: " ".join(edited), 2: long[500:9000], 9: long, 4: long[:99], 5: long[:100], 6: long[17:117]},
        "runs of one letter": {1: "a" * 450, 2: "a" * 99, 3: "b" + "a" * 130 + "b", 4: "ab" * 200},
        "empty": {1: None, 2: "", 3: "short", 4: common, 5: common},
    }


@pytest.mark.parametrize("name", list(cases()))
def test_equals_direct_lookup(spark, name):
    texts = cases()[name]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, start string").repartition(4)
    got = {r.doc_id: (bytes(r.remaining), r.n_removed, r.n_spans) for r in without_repeats(docs).collect()}
    assert got == remaining({i: (t or "").encode() for i, t in texts.items()})


def test_repeated_rows_and_missing_ids(spark):
    text = words(random.Random(1), 80)
    rows = [(1, text), (1, text), (None, text), (2, text)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed > 0) for r in got) == [(0, False), (1, False), (1, False), (2, True)]


def test_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_busy_minimizers_change_nothing(spark, monkeypatch):
    monkeypatch.setattr("tallyspark.llm.repeats.SAMPLE", 1)
    monkeypatch.setattr("tallyspark.llm.repeats.BUSY", 2)
    texts = cases()["common passage"]
    got = {r.doc_id: (bytes(r.remaining), r.n_removed, r.n_spans) for r in without_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == remaining({i: t.encode() for i, t in texts.items()})


def test_texts_are_shuffled_once_to_find_and_cut_repeats(spark):
    text = words(random.Random(1), 80)
    rows = [("a", text, 1), ("b", text, 1), ("c", "é" + text, None), ("d", None, 3), ("e", text + "é", 2)]
    docs = spark.createDataFrame(rows, "source string, text string, doc_id int")
    cut = cut_texts(docs)
    assert cut.columns == docs.columns and [f.dataType for f in cut.schema] == [f.dataType for f in docs.schema]
    assert sorted(map(tuple, cut.collect())) == [*rows[:4], ("e", "é", 2)]
    assert "ReusedExchange" in cut._jdf.queryExecution().executedPlan().toString()
