"""Removal of benchmark passages from training documents, as DataFrame operations throughout.

The normalised word windows of all benchmark items form a hash set that is
broadcast when it is small, and joined by a shuffle when it is not. Each window
of a document's words is looked up in it, and a hit is confirmed word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
BROADCAST_WINDOWS = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What separates words: all of ASCII but digits and lower-case letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words before lower-casing, each with the gap before it; and the gap at the end.
GAP_AND_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LAST_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*\z"


def word_list(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; an empty list for null."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, UPPER, LOWER), GAP), ""), F.array().cast("array<string>"))


def _windows(texts: DataFrame, length: int) -> DataFrame:
    """(doc, at, run, hash) of each run of ``length`` words, ``at`` its first word's position from 0.

    Positions are exploded before words are read, so that runs are cut and hashed in generated code.
    """
    last = F.size("words") - length
    starts = texts.select("doc", "words", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    return starts.select("doc", "at", F.slice("words", F.col("at") + 1, length).alias("run")).withColumn("hash", F.xxhash64("run"))


def benchmark_windows(items: DataFrame, item_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """(item, length, hash, gram) of all windows of ``window`` words of each item; an item with fewer is one window."""
    words = items.select(items[item_col].alias("item"), word_list(items[text_col]).alias("words")).where(F.size("words") > 0)
    sized = words.withColumn("length", F.least(F.size("words"), F.lit(window)))
    starts = sized.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    grams = starts.select("item", "length", F.slice("words", F.col("start"), F.col("length")).alias("gram"))
    return grams.distinct().withColumn("hash", F.xxhash64("gram"))


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """(doc, hit word positions from 0, items hit) of the documents that hold a benchmark window."""
    grams = benchmark_windows(items, window=window)
    sizes = {r.length: r.n for r in grams.groupBy("length").agg(F.count("*").alias("n")).collect()}
    small = sum(sizes.values()) <= BROADCAST_WINDOWS
    words = docs.select(docs[id_col].alias("doc"), word_list(docs[text_col]).alias("words"))
    found = None
    for length in sorted(sizes) or [window]:
        same = grams.where(F.col("length") == length).select("hash", "gram", "item")
        hits = _windows(words, length).join(F.broadcast(same) if small else same, "hash")
        hits = hits.where("run = gram").select("doc", "item", "at", F.lit(length).alias("length"))
        found = hits if found is None else found.union(hits)
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1))))
    by_doc = found.groupBy("doc").agg(F.collect_set(F.struct("at", "length")).alias("spans"), F.collect_set("item").alias("items"))
    return by_doc.select("doc", covered.alias("hit"), "items")


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: the id, ``n_words``, ``n_hit`` words inside benchmark windows, and ``items``, the sorted ids of the items found.

    A null text has no words. Rows that share an id, null included, are taken as
    one text repeated. Without items nothing is hit, and an empty table gives no rows.
    """
    sizes = docs.select(docs[id_col].alias("doc"), F.coalesce(F.size(word_list(docs[text_col])), F.lit(0)).cast("long").alias("n_words"))
    hits = benchmark_hits(docs, items, id_col, text_col, window).toDF("found", "hit", "items")
    return sizes.join(hits, sizes["doc"].eqNullSafe(hits["found"]), "left").select(
        F.col("doc").alias(id_col),
        "n_words",
        F.coalesce(F.size("hit"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.transform("items", lambda i: i.cast("string"))), F.array().cast("array<string>")).alias("items"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    hits = benchmark_hits(docs, items, id_col, text_col, window).select(F.col("doc").alias("__hit"))
    return docs.join(hits, docs[id_col].eqNullSafe(hits["__hit"]), "left_anti")


def without_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """All documents, with each word inside a benchmark window cut from the text together with the gap before it."""
    hits = benchmark_hits(docs, items, id_col, text_col, window).select(F.col("doc").alias("__doc"), F.col("hit").alias("__hit"))
    joined = docs.join(hits, docs[id_col].eqNullSafe(hits["__doc"]), "left")
    text = docs[text_col]
    joined = joined.withColumn("__parts", F.when(F.col("__hit").isNotNull(), F.regexp_extract_all(text, F.lit(GAP_AND_WORD), F.lit(0))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("__parts") - 1), F.col("__hit"))
    rest = F.concat(F.array_join(F.transform(kept, lambda i: F.get("__parts", i)), ""), F.regexp_extract(text, LAST_GAP, 0))
    return joined.withColumn(text_col, F.when(F.col("__parts").isNotNull(), rest).otherwise(text)).drop("__doc", "__hit", "__parts")
