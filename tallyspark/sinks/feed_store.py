"""Stored tallies of counting feeds, replaced when a feed's current download changes.

A feed's downloads are cumulative, so only its current one counts. Each refresh
parses the sheets of the feeds that changed into a new batch folder, then appends
to a log which download and batch each of those feeds now has. Readers take what
the log names. A refresh that stops halfway has named nothing, so the next one
starts from the same place; repeated, bad and older downloads change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.downloads import FEED, current_downloads, decode_payloads
from tallyspark.session import path_exists, stored
from tallyspark.sources import sheets


def stored_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, the download whose tallies are stored, its time and its batch."""
    latest = spark.read.parquet(f"{root}/feeds").groupBy(*FEED).agg(F.max(F.struct("as_of", "download_id", "landed", "batch")).alias("_now"))
    return latest.select(*FEED, "_now.download_id", "_now.as_of", "_now.landed", "_now.batch")


def changed_feeds(spark: SparkSession, root: str, downloads: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Feeds of which ``downloads`` has a good download that is newer than the stored one, and feeds whose missing sheets have landed.

    ``landed`` tells whether the download has sheet rows.
    """
    new = current_downloads(decode_payloads(downloads)).select(*FEED, "download_id", "as_of")
    waiting = None
    if path_exists(spark, f"{root}/feeds"):
        before = stored_feeds(spark, root)
        known = before.select(*FEED, F.struct("as_of", "download_id").alias("_before"))
        new = new.join(known, FEED, "left").where(F.col("_before").isNull() | (F.struct("as_of", "download_id") > F.col("_before"))).drop("_before")
        new = stored(spark, new, "new-downloads")
        waiting = before.where("not landed").select(new.columns).join(new.select(FEED), FEED, "left_anti")
    asked = new if waiting is None else new.unionByName(waiting)
    there = sheet_rows.join(asked.select("download_id"), "download_id", "left_semi").select("download_id").distinct().withColumn("landed", F.lit(True))
    found = new.join(there, "download_id", "left").withColumn("landed", F.coalesce("landed", F.lit(False)))
    return found if waiting is None else found.unionByName(waiting.join(there, "download_id"))


def refresh(spark: SparkSession, root: str, downloads: DataFrame, sheet_rows: DataFrame, contests: DataFrame) -> None:
    """Stores the tallies of every feed whose current download changed or has got its sheets: ``votes``, ``turnout`` and ``quarantine``."""
    changed = stored(spark, changed_feeds(spark, root, downloads, sheet_rows), "changed-feeds")
    if changed.isEmpty() and path_exists(spark, f"{root}/feeds"):
        return
    batch = f"b{uuid.uuid4().hex}"
    rows = sheet_rows.join(changed.select("download_id"), "download_id", "left_semi")
    parsed = stored(spark, sheets.parse_sheets(rows, contests), "parsed-sheets")
    tables = sheets.ingest_tally_sheets(rows, changed, contests, parsed=parsed)
    feeds = changed.select("download_id", "feed_id")
    for name in ("votes", "turnout", "quarantine"):
        tables[name].join(feeds, "download_id").write.parquet(f"{root}/{name}/batch={batch}")
    changed.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{root}/feeds")


def stored_table(spark: SparkSession, root: str, name: str = "votes") -> DataFrame:
    """The stored rows of all feeds' current downloads; ``name`` is one of the tables that ``refresh`` writes."""
    now = stored_feeds(spark, root).select("batch", "download_id")
    return spark.read.parquet(f"{root}/{name}").join(now, ["batch", "download_id"], "left_semi").drop("batch")
