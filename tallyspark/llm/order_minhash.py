"""Near duplicates by order min-hash sketches and banded alignment.

Two-word shingles are labelled with how often they have occurred in the text so
far. Each of several hash functions picks the labelled shingles with the
smallest hashes, and keeps them in text order. Two texts agree on such a sketch
when they hold the same shingles in the same order, so sketches follow edit
similarity, where plain min-hashes would also match reordered text. Short texts have
too few shingles for that. They also meet by what is left when as many words are taken
out as may change, which finds all similar pairs among them.

Equal texts are grouped first. Texts with a sketch in common form a bucket. The text of
each bucket with the smallest id is compared with the others, by word alignment within a
band that is as wide as the threshold allows. Verified links are closed to classes,
which joins most copies of one text. What is left are buckets of several classes, such
as texts that share a passage. Within those, word counts of all texts of different
classes are compared, and only pairs that can be similar go on to alignment. First by
bins, which is fast, then word by word: long texts fill every bin alike, so bins alone
would send nearly all pairs of a group with a long common passage to alignment. So every
pair of a bucket is either in one class or compared, and classes do not depend on the
order of ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.byte_arrays import PIECE, Hasher, flat, mix
from tallyspark.operators.components import components
from tallyspark.session import stored

# So many sketches that texts with a fifth of their words changed have one in common in 97% of cases or more.
# Three shingles in each keep texts apart that only share a passage.
SHINGLE = 2
KEPT = 3
TABLES = 48
# Texts of up to so many words are also compared by what is left of them.
SHORT = 14
SIMILARITY = 0.8
BLANK = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
LAST = np.uint64(2**64 - 1)
# Word counts are compared in so many bins before texts are aligned.
BINS = 128
# Each first, second or later occurrence of a word has one of so many marks, a multiple of ``BINS``.
MARKS = 1 << 16
# So many texts of a bucket are compared with as many others at once.
SLICE = 1024


def _word_hashes(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of joined texts, and how many words end before each offset."""
    solid = ~BLANK[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate([[False], solid])
    after = np.concatenate([solid, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    words = hasher.spans(hasher.prefix(LOWER[data]), starts, ends - starts)
    return words, np.searchsorted(starts, offsets)


def _labelled(shingles: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Shingle hashes that also tell apart a text's first, second and later occurrences of a shingle."""
    own = mix(shingles ^ mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    new = np.concatenate([[True], np.diff(own[order]) != 0])
    first = np.flatnonzero(new)
    count = np.empty(len(own), dtype=np.uint64)
    count[order] = np.arange(len(own)) - np.repeat(first, np.diff(np.concatenate([first, [len(own)]])))
    return mix(shingles + mix(count))


def remainders(words: Sequence[int], threshold: float = SIMILARITY) -> set[int]:
    """Hashes of what is left of a text's words after taking out any words that may change.

    Two texts are similar enough only if they have a remainder in common: taking the
    changed words out of both leaves the same.
    """
    most = int((1 - threshold) * len(words) + 1e-9)
    return {hash(left) for n in range(most + 1) for left in combinations(words, len(words) - n)}


def sketch(words: np.ndarray, at: np.ndarray, tables: int = TABLES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(one row of ``tables`` sketches per text, number of words, marks of all words) of the hashed words of texts; texts without words have zeros.

    The words of a text end before its place in ``at``.
    """
    counts = np.diff(at)
    out = np.zeros((len(counts), tables), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out, counts, np.zeros(0, dtype=np.uint16)
    marks = (_labelled(words, np.repeat(np.arange(len(counts)), counts)) % np.uint64(MARKS)).astype(np.uint16)
    sizes = np.maximum(counts[full] - SHINGLE + 1, 1)
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    row = np.repeat(np.arange(len(full)), sizes)
    place = np.repeat(at[:-1][full] - begins, sizes) + np.arange(sizes.sum())
    stop = at[1:][full][row]
    shingles = np.zeros(len(place), dtype=np.uint64)
    for step in range(SHINGLE):
        here = np.minimum(place + step, len(words) - 1)
        shingles = shingles * np.uint64(0x100000001B3) + np.where(place + step < stop, words[here], np.uint64(0))
    shingles = _labelled(mix(shingles), row)
    bits = np.uint64(max(1, int(len(place)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    index = np.arange(len(place), dtype=np.uint64)
    for table in range(tables):
        ranks = (mix(shingles ^ mix(np.uint64([table + 1]))) & ~low) | index
        chosen = np.empty((KEPT, len(full)), dtype=np.uint64)
        for k in range(KEPT):
            chosen[k] = np.minimum.reduceat(ranks, begins)
            taken = chosen[k][chosen[k] != LAST]
            ranks[(taken & low).astype(np.int64)] = LAST
        none = chosen == LAST
        ordered = np.sort(np.where(none, LAST, chosen & low), axis=0)
        value = np.full(len(full), table + 1, dtype=np.uint64)
        for k in range(KEPT):
            there = ordered[k] != LAST
            value = mix(value * np.uint64(0x100000001B3) + np.where(there, shingles[np.where(there, ordered[k], 0).astype(np.int64)], np.uint64(k)))
        out[full, table] = value
    return out, counts, marks


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = None
    for batch in batches:
        data, offsets = flat(batch.column(1))
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE, side="right")) - 1)
            part = data[offsets[at] : offsets[stop]]
            if hasher is None or len(hasher.up) <= len(part):
                hasher = Hasher(max(PIECE, len(part)))
            words, ends = _word_hashes(part, offsets[at : stop + 1] - offsets[at], hasher)
            values, counts, marks = sketch(words, ends)
            keys = list(values.view(np.int64))
            for i in np.flatnonzero((counts > 0) & (counts <= SHORT)):
                keys[i] = np.concatenate([keys[i], np.fromiter(remainders(words[ends[i] : ends[i + 1]].tolist()), np.int64)])
            sizes = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(sizes, pa.array(np.concatenate(keys)))
            rest = [batch.column(i).slice(at, stop - at) for i in (0, 2, 3)]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(counts), lists, pa.array([marks[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:], strict=True)], pa.binary())], names=["doc", "h1", "h2", "n_words", "sketch", "marks"])
            at = stop


def banded_distance(a: Sequence, b: Sequence, limit: int) -> int:
    """The edit distance of two sequences, or ``limit + 1`` if it is larger.

    Only cells within ``limit`` of the diagonal are computed: the vertical
    differences of one column of that band are the bits of two integers.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit:
        return limit + 1
    most, limit = limit, min(limit, len(a))
    where: dict = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    width = 2 * limit + 2
    mask, top = (1 << width) - 1, 1 << width - 1
    up, down = mask ^ ((1 << width - limit - 1) - 1), 0
    distance, at = limit, limit + 1 - width
    side = top >> 1
    for j, x in enumerate(b):
        equal = where.get(x, 0)
        equal = (equal >> at if at >= 0 else equal << -at) & mask
        zero = (((equal & up) + up) ^ up) & mask | equal | down
        right, left = down | mask & ~(zero | up), zero & up
        if j < len(a) - limit:
            distance += not zero & top
        else:
            distance += bool(right & side) - bool(left & side)
            side >>= 1
        up, down = left | mask & ~(zero >> 1 | right), zero >> 1 & right
        at += 1
    return min(distance, most + 1)


def similar(a: bytes, b: bytes, threshold: float = SIMILARITY) -> bool:
    """Whether at most ``1 - threshold`` of the words of the longer text have to change to turn one into the other."""
    x, y = a.lower().split(), b.lower().split()
    limit = int((1 - threshold) * max(len(x), len(y)) + 1e-9)
    return banded_distance(x, y, limit) <= limit


def _verified(threshold: float):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = [similar(a.as_py(), b.as_py(), threshold) for a, b in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(ok, pa.bool_()))

    return links


def _apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The fewest edits that turn texts with words by bin ``x`` into those with ``y``: one edit moves one word of the longer text at most.

    A full bin may hide further words that both texts have.
    """
    more, less = (np.zeros(np.broadcast_shapes(x.shape, y.shape)[:-1], dtype=np.int16) for _ in range(2))
    for at in range(BINS):
        change = x[..., at] - y[..., at]
        more += np.maximum(change, 0)
        less += np.maximum(-change, 0)
    return np.maximum(more, less)


def _marks(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The marks of all texts, joined, and the places at which texts begin and end."""
    data, offsets = flat(column)
    return np.frombuffer(data.tobytes(), np.uint16).astype(np.int64), offsets // 2


def _bins(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each text's words by bin. A bin counts up to 255 words."""
    places = np.repeat(np.arange(len(ends) - 1), np.diff(ends)) * BINS + marks % BINS
    return np.minimum(np.bincount(places, minlength=(len(ends) - 1) * BINS), 255).astype(np.int16).reshape(-1, BINS)


def _in_common(marks: np.ndarray, ends: np.ndarray, some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each text of ``some``, the most words that it can have in common with each of ``others``, repeats included. Every text has words."""
    sizes = ends[others + 1] - ends[others]
    begins = np.cumsum(sizes) - sizes
    theirs = marks[np.repeat(ends[others] - begins, sizes) + np.arange(sizes.sum())]
    common = np.empty((len(some), len(others)), dtype=np.int64)
    for i, one in enumerate(some):
        own = np.zeros(MARKS, dtype=np.int32)
        own[marks[ends[one] : ends[one + 1]]] = 1
        common[i] = np.add.reduceat(own[theirs], begins)
    return common


def _possible(threshold: float):
    """Drops pairs whose word counts differ too much for ``threshold``."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            longer = np.maximum(batch.column(2).to_numpy(), batch.column(3).to_numpy())
            apart = _apart(_bins(*_marks(batch.column(4))), _bins(*_marks(batch.column(5))))
            yield batch.select([0, 1]).filter(pa.array(apart <= (1 - threshold) * longer + 1e-9))

    return pairs


def _possible_in_slices(threshold: float):
    """Pairs (a, b) of different classes within each slice whose word counts allow for ``threshold``."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        first, n_words, kind = (rows.column(c).to_numpy() for c in ("first", "n_words", "class"))
        side, (marks, ends) = rows.column("side").to_numpy(), _marks(rows.column("marks").cast(pa.large_binary()).combine_chunks())
        bins = _bins(marks, ends)
        a, b, step = [], [], 64
        others = np.flatnonzero(side != 0)
        for at in range(0, int((side != 1).sum()), step):
            some = np.flatnonzero(side != 1)[at : at + step]
            longer = np.maximum(n_words[some][:, None], n_words[others][None])
            most = (1 - threshold) * longer + 1e-9
            near = (_apart(bins[some][:, None], bins[others][None]) <= most) & (kind[some][:, None] != kind[others][None])
            if not near.any():
                continue
            left = np.ix_(near.any(axis=1), near.any(axis=0))
            some, met = some[near.any(axis=1)], others[near.any(axis=0)]
            x, y = np.nonzero(near[left] & (longer[left] - _in_common(marks, ends, some, met) <= most[left]))
            a.append(first[some[x]])
            b.append(first[met[y]])
        a, b = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (a, b))
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, kept = None, []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(batch)]
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                if start < stop:
                    if key != (now := tuple(keys[:, start])) and kept:
                        yield compared(pa.Table.from_batches(kept))
                        kept = []
                    key = now
                    kept.append(batch.slice(start, stop - start))
        if kept:
            yield compared(pa.Table.from_batches(kept))

    return pairs


def _sliced(members: DataFrame, counts: DataFrame) -> DataFrame:
    """The texts of each bucket in slices that each pair of them shares once. ``side`` tells the two halves of a slice apart; 2 stands for both."""
    deals = members.groupBy("value").agg(F.ceil(F.count("*") / SLICE).alias("deals"))
    own = F.pmod(F.xxhash64("first"), F.col("deals"))
    dealt = members.join(deals, "value").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("deals") - 1)))
    side = F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int"))
    placed = dealt.select("value", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"), "first", "class", side.alias("side"))
    return placed.join(counts, "first").select("value", "row", "column", "first", "class", "side", "n_words", "marks").repartition("value", "row", "column").sortWithinPartitions("value", "row", "column")


def _aligned(spark: SparkSession, possible: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose texts are similar. Only texts with a possible partner are sent along with pairs."""
    asked = possible.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    bodies = stored(spark, texts.select("doc", "body").join(asked.hint("merge"), "doc", "left_semi"), "compared-texts")
    both = possible.join(bodies.toDF("b", "body_b"), "b").join(bodies.toDF("a", "body_a"), "a").select("a", "b", "body_a", "body_b")
    return stored(spark, both.mapInArrow(_verified(threshold), "a long, b long"), "links")


def _links(spark: SparkSession, firsts: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) of similar texts that connect every class of the texts ``firsts``."""
    buckets = firsts.select("first", "n_words", F.explode("sketch").alias("value"))
    shared = buckets.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    members = stored(spark, buckets.join(shared, "value"), "buckets")
    counts = firsts.select("first", "n_words", "marks")
    hubs = members.groupBy("value").agg(F.min(F.struct(F.col("first").alias("a"), F.col("n_words").alias("n"))).alias("hub")).select("value", "hub.*")
    met = members.join(hubs, "value").where((F.col("first") != F.col("a")) & (F.least("n_words", "n") >= threshold * F.greatest("n_words", "n") - 1e-9))
    counted = met.select("a", F.col("first").alias("b")).distinct().join(counts.toDF("a", "n_a", "marks_a"), "a").join(counts.toDF("b", "n_b", "marks_b"), "b")
    possible = counted.select("a", "b", "n_a", "n_b", "marks_a", "marks_b").mapInArrow(_possible(threshold), "a long, b long")
    links = _aligned(spark, stored(spark, possible, "pairs"), texts, threshold)
    roots = components(spark, links).toDF("first", "root")
    members = stored(spark, members.join(roots, "first", "left").select("value", "first", F.coalesce("root", "first").alias("class")), "buckets")
    unsettled = members.groupBy("value").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    rest = _sliced(members.join(unsettled.select("value"), "value", "left_semi"), counts).mapInArrow(_possible_in_slices(threshold), "a long, b long").distinct()
    return links.union(_aligned(spark, stored(spark, rest, "pairs"), texts, threshold))


def duplicate_classes(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """Each document with the class of its near duplicates: the id, ``class_id`` (smallest id in the class) and ``n_words``.

    Texts are in one class when links of ``threshold`` similarity or more connect
    them. A text without words, or null, is alone. Repeated rows are one document
    and give one row; rows without an id are left out. An empty table gives no
    rows, and other columns are not read.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc"), docs[text_col].cast("binary").alias("body")).where("doc is not null")
    hashed = texts.select("doc", "body", F.xxhash64("body").alias("h1"), F.xxhash64(F.lit(1), "body").alias("h2"))
    sketched = stored(spark, hashed.mapInArrow(_sketches, "doc long, h1 long, h2 long, n_words long, sketch array<long>, marks binary"), "sketches")
    kept = [F.min_by(c, "doc").alias(c) for c in ("sketch", "marks", "n_words")]
    firsts = stored(spark, sketched.where("n_words > 0").groupBy("h1", "h2").agg(F.min("doc").alias("first"), *kept), "texts")
    roots = components(spark, _links(spark, firsts, texts, threshold))
    copies = sketched.where("n_words > 0").select("doc", "h1", "h2", "n_words").join(firsts.select("h1", "h2", "first"), ["h1", "h2"])
    classes = copies.join(roots, copies["first"] == roots["node"], "left").select("doc", F.coalesce("root", "first").alias("class_id"), "n_words")
    alone = sketched.where("n_words = 0").select("doc", F.col("doc").alias("class_id"), "n_words")
    return classes.unionByName(alone).distinct().withColumnRenamed("doc", id_col)
