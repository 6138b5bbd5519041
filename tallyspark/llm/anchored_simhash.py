"""Near duplicates by SimHash fingerprints that are compared around the anchors of a covering code.

Fingerprints of 64 bits are linked when they differ in few bits. The 65,536 words of
a linear code serve as anchors, and each fingerprint is at home with the nearest one.
Of two linked fingerprints, take the one that is nearer to its home: the other lies at
most the threshold farther from that anchor than from its own. So every fingerprint is
also sent to all anchors within its own distance to the code plus the threshold, and
each anchor compares those at home with all that were sent. No linked pair is missed.
All words of the code have an even number of ones, so distances to anchors differ by
even numbers, which leaves out a ring of anchors for odd thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.components import components
from tallyspark.session import stored

SHINGLE = 3
SEED = 42
BITS = 3
# The generator polynomial of the binary BCH code of length 63 and dimension 16, written in octal. A parity bit makes 64.
GENERATOR = 0o6331141367235453
DIMENSION = 16
# One task compares at most so many fingerprints at home with so many sent ones.
HOMES, SENT = 4096, 65536
CELLS = 1 << 22


def anchors() -> np.ndarray:
    """All words of the code."""
    words = np.zeros(1, np.uint64)
    for shift in range(DIMENSION):
        row = GENERATOR << shift
        row |= (row.bit_count() & 1) << 63
        words = np.concatenate([words, words ^ np.uint64(row)])
    return words


def fingerprint(text: bytes) -> int:
    """Bits that are set in over half of the hashes of a text's lower-cased three-word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE)))) if len(words) > SHINGLE else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    total, ones = 0, np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, 1 << 16), np.dtype("<u8"))):
        total += len(part)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py() or b"") for text in batch.column(1)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc", "print"])


def _sent(bits: int):
    """Sends each fingerprint to its home and to all anchors near enough for a link."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = anchors()
        for batch in batches:
            prints = batch.column(0).to_numpy()
            to, of, home = [], [], []
            for i, value in enumerate(prints.view(np.uint64)):
                apart = np.bitwise_count(code ^ value)
                nearest = int(apart.argmin())
                near = np.flatnonzero(apart <= int(apart[nearest]) + bits)
                to += [[nearest], near]
                of.append(np.full(len(near) + 1, i))
                home.append(np.arange(len(near) + 1) == 0)
            if to:
                arrays = [np.concatenate(to).astype(np.int32), prints[np.concatenate(of)], np.concatenate(home)]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["anchor", "print", "home"])

    return rows


def linked(homes: np.ndarray, others: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs of ``homes`` and ``others`` at most ``bits`` apart do.

    There are about as many links as fingerprints, however many pairs there are: each
    group is tied to the first of its homes instead of pair by pair.
    """
    group = np.arange(len(homes))
    a, b = [], []
    step = max(1, CELLS // max(1, len(homes)))
    for at in range(0, len(others), step):
        part = others[at : at + step]
        home, other = np.nonzero(np.bitwise_count(homes[:, None] ^ part[None, :]) <= bits)
        if not len(home):
            continue
        while True:
            least = np.full(len(part), len(homes))
            np.minimum.at(least, other, group[home])
            moved = group.copy()
            np.minimum.at(moved, home, least[other])
            changed = np.flatnonzero(moved != group)
            if not len(changed):
                break
            a.append(homes[group[changed]])
            b.append(homes[moved[changed]])
            group = moved
        there = np.flatnonzero(least < len(homes))
        a.append(part[there])
        b.append(homes[least[there]])
    if not a:
        return homes[:0], homes[:0]
    a, b = np.concatenate(a), np.concatenate(b)
    return a[a != b], b[a != b]


def _compared(bits: int):
    """Links within each slice of an anchor; rows come sorted by slice, those at home first."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, kept = None, []

        def close() -> pa.RecordBatch:
            prints, home = (np.concatenate([x[i] for x in kept]) for i in (0, 1))
            a, b = linked(np.unique(prints[home]), prints[~home], bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
            prints, home = batch.column(3).to_numpy().view(np.uint64), batch.column(4).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(batch)]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if start == stop:
                    continue
                if key != (now := tuple(keys[:, start])) and kept:
                    found = close()
                    if len(found):
                        yield found
                    kept = []
                key = now
                kept.append((prints[start:stop], home[start:stop]))
        if kept:
            yield close()

    return links


def print_links(spark: SparkSession, prints: DataFrame, bits: int = BITS) -> DataFrame:
    """(a, b): links that connect all fingerprints of the long column ``print`` that differ in at most ``bits`` bits.

    An anchor with very many fingerprints is dealt out in slices, each small enough for one task.
    """
    sent = stored(spark, prints.mapInArrow(_sent(bits), "anchor int, print long, home boolean"), "anchors")
    # One row per anchor at most.
    sizes = sent.groupBy("anchor").agg(F.ceil(F.count_if("home") / HOMES).alias("rows"), F.ceil(F.count_if(~F.col("home")) / SENT).alias("columns"))
    dealt = sent.join(F.broadcast(sizes.where("rows > 0")), "anchor")
    own = lambda n: F.array(F.pmod(F.xxhash64("print"), F.col(n)))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    dealt = dealt.withColumn("row", F.explode(F.when(F.col("home"), own("rows")).otherwise(every("rows"))))
    dealt = dealt.withColumn("column", F.explode(F.when(F.col("home"), every("columns")).otherwise(own("columns"))))
    slices = dealt.select("anchor", "row", "column", "print", "home").repartition("anchor", "row", "column").sortWithinPartitions("anchor", "row", "column")
    return slices.mapInArrow(_compared(bits), "a long, b long")


def fingerprint_classes(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = BITS) -> DataFrame:
    """Each document with its ``fingerprint`` (a long) and ``component_id``, the smallest id that links of at most ``bits`` bits reach.

    A null text counts as empty. Texts without words have fingerprint 0, which is
    linked like any other. Rows without an id are left out, repeated rows are kept, an
    empty table gives no rows, and other columns are not read.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc"), docs[text_col].cast("binary").alias("body")).where("doc is not null")
    printed = stored(spark, texts.mapInArrow(_fingerprints, "doc long, print long"), "fingerprints")
    firsts = stored(spark, printed.groupBy("print").agg(F.min("doc").alias("first"), F.count("*").alias("n")), "distinct-fingerprints")
    # Few rows carry much work, so they are dealt over all tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = print_links(spark, firsts.select("print").repartition(tasks, "print"), bits)
    named = links.join(firsts.select(F.col("print").alias("a"), F.col("first").alias("x")), "a").join(firsts.select(F.col("print").alias("b"), F.col("first").alias("y")), "b")
    roots = components(spark, named.select("x", "y"))
    # Fingerprints of one document without links need no look-up.
    classes = firsts.join(roots, firsts["first"] == roots["node"], "left").where("n > 1 or root is not null").select("print", F.coalesce("root", "first").alias("root"))
    found = printed.join(classes, "print", "left")
    return found.select(F.col("doc").alias(id_col), F.col("print").alias("fingerprint"), F.coalesce("root", "doc").alias("component_id"))
