"""SimHash fingerprints and their classes equal a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tallyspark.llm import anchored_simhash
from tallyspark.llm.anchored_simhash import anchors, fingerprint_classes, linked

SCHEMA = "doc_id long, text string, fingerprint int, component_id int"


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots(prints: dict[int, int], bits: int) -> dict[int, int]:
    """The smallest id that each id reaches, from all pairs."""
    found = {i: i for i in prints}
    while True:
        new = {i: min(found[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= bits) for i in prints}
        if new == found:
            return found
        found = new


def texts() -> list[tuple]:
    rng = random.Random(5)
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "One"), (904, "one"), (905, "one two"), (906, "one  TWO three"), (907, "É é ÉÉ x\x0by")]
    for i in range(60):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([4, 40, 400]))]
        rows.append((10 * i, " ".join(words)))
        for copy in range(1, 4):
            changed = list(words)
            changed[rng.randrange(len(words))] = f"new{copy}"
            rows.append((10 * i + copy, " ".join(changed)))
    return rows


def test_classes_equal_all_pairs(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in [*rows, rows[3]]] + [(None, "no id", 0, 0)], SCHEMA)
    found = fingerprint_classes(spark, docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = roots(prints, 3)
    assert len(found) == len(rows) + 1
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) < len(rows) - 30


def test_links_survive_slices_and_dense_groups(spark, monkeypatch):
    monkeypatch.setattr(anchored_simhash, "HOMES", 8)
    monkeypatch.setattr(anchored_simhash, "SENT", 16)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**62, 4)
    prints = {int(c) ^ sum({1 << int(b) for b in rng.integers(0, 62, n % 7)}) for c in centres for n in range(120)}
    links = anchored_simhash.print_links(spark, spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    assert all((r.a ^ r.b).bit_count() <= 64 for r in links)
    expected = roots({p: p for p in prints}, 3)
    group = {p: p for p in prints}
    while True:
        new = dict(group)
        for r in links:
            new[r.a] = new[r.b] = min(new[r.a], new[r.b])
        if new == group:
            break
        group = new
    assert group == expected


def test_links_grow_with_fingerprints_not_with_pairs():
    close = np.array([1 << i | 1 << j for i in range(40) for j in range(i)], dtype=np.uint64)
    a, _ = linked(close, close, 3)
    assert len(a) < 4 * len(close)


def test_anchors_have_even_weights_and_are_far_apart():
    weights = np.bitwise_count(anchors())
    assert len(weights) == 65536 and not (weights % 2).any() and np.sort(weights)[1] == 24


def test_empty_table_gives_no_rows(spark):
    assert fingerprint_classes(spark, spark.createDataFrame([], SCHEMA)).collect() == []
