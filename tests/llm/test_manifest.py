"""The manifest's digests and proofs equal a direct computation."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tallyspark.llm.manifest import folded, proof_digest, row_digest, with_proofs

SCHEMA = "doc_id long, source string, text string, steps_note string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def encoded(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a list of digests, and each one's siblings on the way up."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 16 * 16 : place // 16 * 16 + 16]
            steps[i].append(("".join(run[: place % 16]), "".join(run[place % 16 + 1 :])))
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], steps


def expected(rows: list[tuple]) -> dict:
    trees: dict = {}
    for doc_id, source, text, _ in rows:
        trees.setdefault(source, []).append((doc_id is not None, doc_id or 0, sha(encoded(doc_id), encoded(source), encoded(text))))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = {name: climb([leaf for *_, leaf in sorted(trees[name])]) for name in names}
    root, above = climb([tops[name][0] for name in names])
    out = {}
    for i, name in enumerate(names):
        top, steps = tops[name]
        for (there, doc_id, leaf), own in zip(sorted(trees[name]), steps, strict=True):
            out[(name, doc_id if there else None, leaf)] = (top, root, [*own, *above[i]])
    return out


def check(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = docs.select("doc_id", "source", "steps_note", row_digest("doc_id", "source", "text").alias("leaf"))
    proven = with_proofs(spark, leaves, "leaf", "source", "doc_id")
    found = proven.withColumn("again", folded("leaf")).withColumn("wrong", folded(F.sha2(F.lit("x"), 256))).withColumn("proof", proof_digest()).collect()
    want = expected(rows)
    assert len(found) == len(rows)
    for r in found:
        subroot, root, steps = want[(r.source, r.doc_id, r.leaf)]
        assert (r.subroot, r.root, r.again) == (subroot, root, root)
        assert r.wrong != root
        assert r.proof == sha(*(left + right for left, right in steps))


def test_proofs_equal_a_direct_computation(spark):
    rows = [(i, "big", f"text {i}", None) for i in range(273)] + [(i, "é" * (i % 3), "", "n") for i in range(40)]
    rows += [(7, None, None, None), (None, "single", "x", None)] + [(1000 + i, f"s{i}", "ß", None) for i in range(20)]
    check(spark, rows)


def test_one_row_is_its_own_root(spark):
    check(spark, [(1, None, "only", None)])


def test_repeated_rows_are_leaves_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a", "x", None)] * 3, SCHEMA)
    found = with_proofs(spark, docs.select("doc_id", "source", row_digest("text").alias("leaf")), "leaf", "source", "doc_id")
    leaf = sha("1:x")
    assert [r.root for r in found.collect()] == [sha(leaf, leaf, leaf)] * 3


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA).select("doc_id", "source", row_digest("text").alias("leaf"))
    assert with_proofs(spark, docs, "leaf", "source", "doc_id").collect() == []
