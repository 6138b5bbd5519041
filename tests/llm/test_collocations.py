"""Collocations equal counts over all words of all texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tallyspark.llm import collocations as module
from tallyspark.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, n int, rank int"


def plain(rows: list[tuple], least: int, absorbed: int, top: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        count = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            count.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in found.items():
            if any(100 * b >= absorbed * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in found.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def texts(n: int) -> list[tuple]:
    rng = random.Random(11)
    words = ["the", "of", "Sea", "sea", "é", "ÉA", "a-b", "a", "b", "a\x01b", "x\x00y", "\x01", "\x00", "ß", "new", "york"]
    rows = [(1, None, "en", 0, 0), (2, "", None, 0, 0), (3, " .,\n", "en", 0, 0), (4, "new york", "xx", 0, 0)]
    for i in range(n):
        text = "".join(rng.choice(words) + rng.choice([" "] * 12 + ["\t ", ". ", "\n", ", "]) for _ in range(rng.randrange(60)))
        rows.append((i + 10, text + "new york city hall" * (i % 3), rng.choice(["en", "de", None]), 0, 0))
    return rows


def test_collocations_equal_plain_counts(spark):
    rows = texts(400)
    docs = spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(4)
    for least, absorbed, top in ((10, 100, 2000), (5, 60, 25)):
        found = sorted(tuple(r) for r in collocations(spark, docs, least=least, absorbed=absorbed, top=top).collect())
        assert found == plain(rows, least, absorbed, top)
        assert len(found) > 30


def test_full_tables_change_nothing(spark, monkeypatch):
    rows = texts(200)
    docs = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(module, "PLACES", 7)
    assert sorted(tuple(r) for r in collocations(spark, docs, least=8).collect()) == plain(rows, 8, 100, 2000)


def test_empty_table_gives_no_rows(spark):
    assert collocations(spark, spark.createDataFrame([], SCHEMA)).collect() == []
