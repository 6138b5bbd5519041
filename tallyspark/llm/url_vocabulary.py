"""URL filter by rules for sites and by a weighted vocabulary.

A rule names a host, with its subdomains, and the start of a path; the longest
rule that fits decides. Other URLs are searched for the words of a vocabulary in
one pass, however long it is. A word counts where no letter or digit touches it.
One strict word blocks a URL, and so do several different soft words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOFT_NEEDED = 2
# Words that mark a page as unwanted alone, and words that do so together.
STRICT = ("adult", "casino", "escort", "gambling", "porn", "sex", "spam", "viagra", "xxx")
SOFT = ("ads", "bet", "bets", "bonus", "cheap", "click", "deal", "deals", "earn", "farm", "free", "loan", "loans", "money", "pills", "poker", "prize", "track", "win")
# (verdict, host and path)
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, AFTER_SCHEME, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


@lru_cache(maxsize=4)
def _searcher(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for kind, group in (("soft", soft), ("strict", strict)):
        for word in group:
            words.add_word(word, (kind, word))
    words.make_automaton()
    return words


def vocabulary_hits(url: str, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT) -> tuple[set[str], set[str]]:
    """The different strict and soft words of a URL."""
    text, found = url.lower(), {"strict": set(), "soft": set()}
    for end, (kind, word) in _searcher(strict, soft).iter(text):
        start = end - len(word) + 1
        if not (start and text[start - 1].isalnum() or text[end + 1 : end + 2].isalnum()):
            found[kind].add(word)
    return found["strict"], found["soft"]


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: Iterable[tuple[str, str]] = RULES,
    strict: tuple[str, ...] = STRICT,
    soft: tuple[str, ...] = SOFT,
    soft_needed: int = SOFT_NEEDED,
) -> DataFrame:
    """Each page with its ``host``, ``path``, the ``rule`` that fits or null, the words found, and the ``verdict``, allow or block.

    A null URL, and one without ``://``, has an empty host and path, so no rule fits;
    its words are searched all the same. Every input row gives one row.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [vocabulary_hits(url or "", strict, soft) for url in batch.column(1).to_pylist()]
            words = [pa.array([sorted(hit[i]) for hit in hits], pa.list_(pa.string())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *words], names=["id", "url", "strict", "soft"])

    urls = pages.select(pages[id_col].alias("id"), pages[url_col].cast("string").alias("url"))
    found = urls.mapInArrow(searched, f"id {dict(urls.dtypes)['id']}, url string, strict array<string>, soft array<string>")
    parts = found.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = parts.withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules))
    worded = F.when((F.size("strict") > 0) | (F.size("soft") >= soft_needed), "block").otherwise("allow")
    return ruled.select(F.col("id").alias(id_col), "host", "path", "ruled.rule", "strict", "soft", F.coalesce("ruled.verdict", worded).alias("verdict"))
