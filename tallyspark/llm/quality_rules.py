"""Text quality rules whose cutoffs are proven, on labelled documents, to reject few good ones.

Each rule compares one measure of a text with a cutoff that depends on the
stratum, such as the language. A cutoff is taken only if labelled good documents
show, by an exact binomial bound, that it rejects no more than the allowed share
of the stratum's good documents. Cutoffs are tried from lenient to strict and
the first that cannot be proven ends the search, so trying many costs no
confidence. All rules of a stratum are tightened together and the documents that any
of them rejects are counted, so only strata share the error level. Everything runs as
DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.skew import join_hot
from tallyspark.session import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05
STEPS = 40
# Measure of a text -> its largest value; cutoffs divide that range into equal steps.
RULES = {"symbols_per_char": 0.4, "capitals_per_char": 0.8, "duplicate_line_share": 1.0, "repeated_word_share": 0.5}


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Counts per document: words, their characters, symbols, capitals, lines, repeated lines, and words in repeated three-word windows."""
    text = F.coalesce(docs[text_col], F.lit(""))
    chars = F.regexp_replace(text, SPACE, "")
    read = docs.select(
        docs[id_col].alias("doc"),
        F.coalesce(docs[stratum_col], F.lit("")).alias("stratum"),
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(chars).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))).cast("long").alias("n_capitals"),
    )
    counted = read.select(
        "doc",
        "stratum",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windows = F.transform("hashes", lambda h, i: F.struct(F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)).alias("hash"), i.alias("at")))
    sorted_windows = F.when(F.size("hashes") > 3, F.sort_array(F.slice(windows, 1, F.size("hashes") - 2)))
    ranked = counted.withColumn("windows", sorted_windows).drop("hashes")
    twice = F.filter("windows", lambda w, i: F.get("windows", i - 1)["hash"].eqNullSafe(w["hash"]) | F.get("windows", i + 1)["hash"].eqNullSafe(w["hash"]))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))))
    return ranked.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long")).drop("windows")


def _rates() -> dict[str, Column]:
    return {
        "symbols_per_char": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "capitals_per_char": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    }


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term in logarithms; 1 where k is n * p or more and the bound is of no use."""
    first = n * F.log1p(F.lit(-p))
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(total: Column, i: Column) -> Column:
        term = total["term"] + F.log((n - i) / (i + 1) * (p / (1 - p)))
        high, low = F.greatest(term, total["total"]), F.least(term, total["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(0).cast("long"), k - 1)).otherwise(F.array().cast("array<long>"))
    return F.when(k >= n * p, 1.0).otherwise(F.exp(F.aggregate(steps, start, add)["total"]))


def proven_cutoffs(measures: DataFrame, good: DataFrame, false_rejection: float = FALSE_REJECTION, error_level: float = ERROR_LEVEL) -> DataFrame:
    """(stratum, rule, cutoff): the strictest cutoffs that are proven together; strata with too few good documents have none.

    ``good`` has the ids of documents labelled as good. With probability ``1 -
    error_level``, in no stratum do all rules together reject more than
    ``false_rejection`` of the good documents.
    """
    labelled = measures.where(~base_failed()).join(good.toDF("doc").distinct(), "doc")
    bins = [F.ceil(F.least(_rates()[rule] / top, F.lit(1.0)) * STEPS).cast("int") for rule, top in RULES.items()]
    counts = labelled.select("stratum", F.greatest(*bins).alias("bin")).groupBy("stratum", "bin").count()
    per_stratum = counts.groupBy("stratum").agg(F.sum("count").alias("n"), F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("bins"))
    tests = per_stratum.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))))
    above = F.aggregate(F.map_entries("bins"), F.lit(0).cast("long"), lambda s, e: s + F.when(e["key"] > F.col("step"), e["value"]).otherwise(F.lit(0)))
    tests = tests.withColumn("rejected", above)
    families = max(1, per_stratum.count())
    judged = tests.withColumn("proven", binomial_tail(F.col("rejected"), F.col("n"), false_rejection) <= error_level / families)
    best = judged.groupBy("stratum").agg(F.coalesce(F.max(F.when(~F.col("proven"), F.col("step"))), F.lit(-1)).alias("failed"))
    cutoffs = [F.struct(F.lit(rule).alias("rule"), ((F.col("failed") + 1) / STEPS * top).alias("cutoff")) for rule, top in RULES.items()]
    return best.where(F.col("failed") < STEPS - 1).select("stratum", F.inline(F.array(*cutoffs)))


def base_failed() -> Column:
    """Too few words, or mostly repeated ones."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Per document: the id, its measures, ``base_failed`` and ``kept``.

    ``labels`` has the id and ``quality``, 1 for good. A null text counts as
    empty and fails; a null stratum is a stratum of its own. Without labels only
    the base rules apply. Repeated rows are judged alike, and an empty table gives no rows.
    """
    measures = stored(spark, text_measures(docs, id_col, text_col, stratum_col), "measures")
    cutoffs = proven_cutoffs(measures, labels.where("quality = 1").select(id_col))
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    joined = join_hot(measures, stored(spark, by_stratum, "cutoffs"), "stratum", ["doc"])
    passed = reduce(lambda a, b: a & b, (F.coalesce(rate <= F.col("cutoffs")[rule], F.lit(True)) for rule, rate in _rates().items()))
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & passed).drop("cutoffs").withColumnRenamed("doc", id_col)
