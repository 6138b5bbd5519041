"""Phrases whose parts stand together more often than their own counts explain.

Phrases are counted by a weighted acyclic automaton: each state is a run of words and
weighs as much as the places where that run begins. Every shard of texts sorts its runs
of up to five words and sums equal ones. The shards' runs are then dealt by prefix
range and sorted again, so each task builds its part of the automaton from sorted
paths, adding weights where paths of several shards meet. A state is complete, and can
be dropped if it is rare, once a path has left it. Weights of states that two ranges
share are added last. The counts of a phrase's parts are looked up in the same automaton.

A run goes no further than its words can matter: a frequent phrase holds only frequent
words and frequent pairs. Which hashes of words and pairs are frequent is kept in bit
tables of a fixed size. On very large corpora they fill up and let more rare runs
through, which costs time but never changes a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.byte_arrays import Hasher, flat, mix
from tallyspark.session import stored

LONGEST = 5
LEAST = 100
TOP = 2000
# A candidate goes if a longer one is found in so many percent of its places.
ABSORBED = 100
# Bytes of text that are taken apart at once: some 30 times as much memory.
SHARD = 1 << 21
# Bits of the hashes that pick a place in a table of frequent words or pairs: 8 MB.
PLACES = 26
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
SOLID = ~(BREAK | np.isin(np.arange(256), list(b" \t")))
# Parts words within a path: it sorts before all other bytes, so paths with a common beginning stay together.
JOINT = b"\x00"
ESCAPES = ((b"\x01", b"\x01\x02"), (b"\x00", b"\x01\x01"))


class Words(NamedTuple):
    """The words of some texts: ids in a dictionary, a code of the language, and whether the next word follows in the same piece."""

    ids: np.ndarray
    lang: np.ndarray
    follows: np.ndarray
    dictionary: pa.Array
    langs: list[str]


def _words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, langs: list[str]) -> Words:
    data = LOWER[data]
    solid = SOLID[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.concatenate([[False], solid]), np.concatenate([solid, [False]])
    starts, ends = np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))
    pieces = np.cumsum(np.concatenate([BREAK[data], [False]]) | edge)[starts]
    places = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(data[solid])]).dictionary_encode()
    docs = np.searchsorted(offsets, starts, side="right") - 1
    follows = np.concatenate([pieces[1:] == pieces[:-1], [False]]) if len(starts) else np.zeros(0, bool)
    return Words(words.indices.to_numpy().astype(np.int64), codes[docs], follows, words.dictionary, langs)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        data, offsets = flat(batch.column(1))
        langs = batch.column(0).dictionary_encode()
        codes, names, at = langs.indices.to_numpy(), langs.dictionary.to_pylist(), 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SHARD, side="right")) - 1)
            words = _words(data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at], codes[at:stop], names)
            if len(words.ids):
                yield words
            at = stop


def _hashes(words: pa.Array, langs: list[str]) -> np.ndarray:
    """A hash of each word in each language, by language and word."""
    data, offsets = flat(words)
    hasher = Hasher(len(data) + 1)
    own = hasher.spans(hasher.prefix(data), offsets[:-1], np.diff(offsets))
    return np.stack([mix(own ^ np.uint64(xxhash.xxh64_intdigest(lang))) for lang in langs])


def _in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - (64 * len(table) - 1).bit_length())
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _table(hashes: DataFrame) -> np.ndarray:
    """A table of ``2**PLACES`` bits with those set that the long column ``hash`` picks. The driver receives 8 MB of bits at most."""
    places = hashes.select(F.shiftrightunsigned("hash", 64 - PLACES).alias("place"))
    rows = places.groupBy(F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toArrow()
    table = np.zeros(1 << (PLACES - 6), dtype=np.uint64)
    table[rows.column(0).to_numpy()] = rows.column(1).to_numpy().view(np.uint64)
    return table


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) of each shard, and each language's number of words without a word."""
    for words in _shards(batches):
        size, names = len(words.dictionary), pa.array(words.langs, pa.string())
        keys, n = np.unique(words.lang * size + words.ids, return_counts=True)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(keys // size)), words.dictionary.take(pa.array(keys % size)), pa.array(n)], names=["lang", "word", "n"])
        codes, n = np.unique(words.lang, return_counts=True)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(codes)), pa.nulls(len(codes), pa.binary()), pa.array(n)], names=["lang", "word", "n"])


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        if len(batch):
            hashes = _hashes(batch.column(1), langs.dictionary.to_pylist())[langs.indices.to_numpy(), np.arange(len(batch))]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], names=["hash"])


def _pairs(words: Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where two frequent words follow each other, and a hash of each such pair."""
    hashes = _hashes(words.dictionary, words.langs)[words.lang, words.ids]
    known = _in(frequent, hashes)
    at = np.flatnonzero(words.follows[:-1] & known[:-1] & known[1:])
    return at, mix(hashes[at] * np.uint64(0x100000001B3) + hashes[at + 1])


def _counted_pairs(frequent):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _shards(batches):
            hashes, n = np.unique(_pairs(words, frequent.value)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["hash", "n"])

    return pairs


def _shard_paths(frequent, pairs):
    """The sorted runs of two to ``LONGEST`` words of each shard with their numbers: (lang, path, n)."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _shards(batches):
            at, hashes = _pairs(words, frequent.value)
            tied = np.zeros(len(words.ids) + LONGEST, dtype=bool)
            tied[at[_in(pairs.value, hashes)]] = True
            at = np.flatnonzero(tied)
            if not len(at):
                continue
            ids = np.concatenate([words.ids, np.zeros(LONGEST, np.int64)])
            columns, runs = [words.lang[at], ids[at]], np.ones(len(at), dtype=bool)
            for step in range(1, LONGEST):
                runs = runs & tied[at + step - 1]
                columns.append(np.where(runs, ids[at + step], -1))
            order = np.lexsort(columns[::-1])
            rows = np.stack(columns)[:, order]
            new = np.flatnonzero(np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)]))
            rows, n = rows[:, new], np.diff(np.concatenate([new, [len(order)]]))
            dictionary = words.dictionary
            for byte, escaped in ESCAPES:
                dictionary = pc.replace_substring(dictionary, byte, escaped)
            parts = [dictionary.take(pa.array(ids, mask=ids < 0)) for ids in rows[1:]]
            joined = pc.binary_join_element_wise(*parts, JOINT, null_handling="skip")
            yield pa.RecordBatch.from_arrays([pa.array(words.langs, pa.string()).take(pa.array(rows[0])), joined, pa.array(n)], names=["lang", "path", "n"])

    return paths


class Automaton:
    """Builds an acyclic automaton from sorted paths with weights, and gives out each state when no path can reach it any more."""

    def __init__(self, least: int):
        self.least, self.words, self.weights, self.first = least, [], [], None

    def add(self, path: list[bytes], weight: int) -> Iterator[tuple[bytes, int, int]]:
        """Adds a path; yields (words joined, number of words, weight) of the states that are complete."""
        if self.first is None:
            self.first = path
        shared, most = 0, min(len(path), len(self.words))
        while shared < most and path[shared] == self.words[shared]:
            shared += 1
        yield from self.close(shared)
        self.words += path[shared:]
        self.weights += [0] * (len(path) - shared)
        self.weights[-1] += weight

    def close(self, depth: int = 0, last: bool = False) -> Iterator[tuple[bytes, int, int]]:
        """Ends all states beyond ``depth``. States on the first or last path may go on in another task, so they are never dropped."""
        while len(self.words) > depth:
            weight, n = self.weights.pop(), len(self.words)
            if n > 1 and (weight >= self.least or last or self.words == self.first[:n]):
                yield JOINT.join(self.words), n, weight
            self.words.pop()
            if self.weights:
                self.weights[-1] += weight


def _united(least: int):
    """Sums the sorted paths of a prefix range to the weights of its states."""

    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, automaton = None, Automaton(least)
        for batch in batches:
            found = []
            for now, path, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if now != lang:
                    found += [(lang, *state) for state in automaton.close(last=True)]
                    lang, automaton = now, Automaton(least)
                found += [(lang, *state) for state in automaton.add(path.split(JOINT), n)]
            yield _states(found)
        yield _states([(lang, *state) for state in automaton.close(last=True)])

    return states


def _states(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"lang": pa.string(), "path": pa.binary(), "words": pa.int64(), "n": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def phrase_counts(spark: SparkSession, docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, n) of all phrases of one to five words found ``least`` times or more, and (lang, total) of all words."""
    texts = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"), docs[text_col].cast("binary").alias("body"))
    counted = texts.mapInArrow(_counted_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = stored(spark, counted.where(F.col("word").isNull() | (F.col("n") >= least)), "words")
    known = words.where("word is not null")
    share = spark.sparkContext.broadcast
    frequent = share(_table(known.select("lang", "word").mapInArrow(_word_hashes, "hash long")))
    pairs = texts.mapInArrow(_counted_pairs(frequent), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    tied = share(_table(pairs.where(F.col("n") >= least)))
    paths = stored(spark, texts.mapInArrow(_shard_paths(frequent, tied), "lang string, path binary, n long"), "paths")
    ranges = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    states = ranges.mapInArrow(_united(least), "lang string, path binary, words long, n long")
    summed = states.groupBy("lang", "path", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    phrases = summed.select("lang", _readable("path").alias("phrase"), "words", "n")
    single = known.select("lang", F.col("word").cast("string").alias("phrase"), F.lit(1).cast("long").alias("words"), "n")
    return stored(spark, phrases.unionByName(single), "phrases"), words.where("word is null").select("lang", F.col("n").alias("total"))


def _readable(path: str) -> Column:
    text = F.replace(F.col(path).cast("string"), F.lit("\x00"), F.lit(" "))
    return F.replace(F.replace(text, F.lit("\x01\x01"), F.lit("\x00")), F.lit("\x01\x02"), F.lit("\x01"))


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("split", first, length), " ")


def collocations(spark: SparkSession, docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, absorbed: int = ABSORBED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase of two to five words stands within one piece of a text between punctuation
    marks and line ends, ``least`` times or more (``a``). Each cut in two parts, found
    ``l`` and ``r`` times among the language's ``n`` words, has the score
    ``floor(1000 * a * n / (l * r))``; the lowest counts, on ties that with the shortest
    first part. Phrases go if a longer one takes up ``absorbed`` percent of their places.
    A null text counts as empty, a null language as ``und``, and repeated rows count
    each time. An empty table gives no rows. Other columns are not read.
    """
    phrases, totals = phrase_counts(spark, docs, text_col, lang_col, least)
    long = phrases.where("words > 1").withColumn("split", F.split("phrase", " "))
    length = F.size("split")
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), length - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, length - F.col("k")).alias("right"))
    parts = phrases.select("lang", "phrase", "n")
    found = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
    # Products of counts can pass 64 bits.
    score = F.expr("(1000 * (cast(a as decimal(17,0)) * cast(total as decimal(17,0)))) div (cast(l as decimal(17,0)) * cast(r as decimal(17,0)))")
    lowest = found.withColumn("score", score).groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), length - 1), lambda size: F.transform(F.sequence(F.lit(1), length - size + 1), lambda at: F.array_join(F.slice("split", at, size), " ")))))
    within = long.where("words > 2").select("lang", inner.alias("phrase"), F.col("n").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(within, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
