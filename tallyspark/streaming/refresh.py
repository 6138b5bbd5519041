"""Structured Streaming refresh: keep each counting feed's current download as envelopes land.

Landed envelopes are read with ``readStream`` in any order and batching. Each
micro-batch is handled by ``foreachBatch``:

* the feed's current download is a ``max`` over ``(as_of, download_id)``, so a
  late envelope with an older time, or an envelope landed twice, never rolls a
  feed back and replays change nothing;
* the tallies of feeds whose current download changed are parsed and replaced in
  the feed store; for live progress the batch's candidates are appended to a
  pointer log, which readers reduce with the same ``max``;
* sheet rows are stored in their download's own partition, and readers take
  only the partitions the pointers name, so a superseded download contributes
  nothing. A sheet can land before, with or after its download.

Progress lives in the checkpoint folder, so a restarted query resumes from the
files not yet processed, without loss or double counting.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.functions import ratio
from tallyspark.operators.downloads import FEED, STREAM_TALLY_REFRESH_SQL, current_downloads, decode_payloads
from tallyspark.session import path_exists
from tallyspark.sinks import feed_store
from tallyspark.sources.sheets import SPLIT_TURNOUT_VOTES_SQL, split_turnout_votes

GOVERNOR_SHEET = "Gobernador(a)"


@dataclass
class RefreshStore:
    """Folders of one refresh: pointer log, stored tallies and stream checkpoints."""

    root: str

    @property
    def pointers(self) -> str:
        return f"{self.root}/pointers"

    @property
    def sheets(self) -> str:
        return f"{self.root}/sheets"

    @property
    def live(self) -> str:
        return f"{self.root}/live"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def current_pointers(spark: SparkSession, store: RefreshStore) -> DataFrame:
    """The current good download of every feed, reduced from the pointer log."""
    log = spark.read.parquet(store.pointers)
    agg = log.groupBy(*FEED).agg(F.max(F.struct("as_of", "download_id")).alias("_c"))
    return agg.select(*FEED, F.col("_c.download_id").alias("download_id"), F.col("_c.as_of").alias("as_of"))


def _append_pointers(store: RefreshStore, batch: DataFrame) -> DataFrame:
    """Appends the batch's per-feed candidates to the pointer log and returns the departments it touched.

    Appending again after a restart only repeats candidates, which the ``max``
    in :func:`current_pointers` absorbs.
    """
    candidates = current_downloads(decode_payloads(batch)).select(*FEED, "download_id", "as_of")
    candidates.write.mode("append").parquet(store.pointers)
    return batch.select("round", "dept").distinct()


def stream_tally_refresh(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    sheet_rows: DataFrame,
    contests: DataFrame,
    store: RefreshStore,
    glob: str | None = None,
) -> DataFrame:
    """Replaces the stored tallies of every feed with a newer download, and returns each feed's current download.

    ``landing`` is the folder where envelopes land as Parquet files; ``glob``
    optionally restricts the files read. ``sheet_rows`` has their sheets.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(landing)

    def handle(batch: DataFrame, epoch: int) -> None:
        feed_store.refresh(spark, store.root, batch, sheet_rows, contests)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", store.checkpoint("downloads"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return feed_store.stored_feeds(spark, store.root).drop("batch", "landed")


def governor_sheet_turnout(sheet_rows: DataFrame, current: DataFrame, contests: DataFrame) -> DataFrame:
    """Counted polling tables and turnout per round and department from current governor sheets."""
    sheets = sheet_rows.filter(F.col("sheet") == GOVERNOR_SHEET).join(
        current.select("download_id"), "download_id", "left_semi"
    )
    turnout, _ = split_turnout_votes(sheets, contests)
    df = turnout.join(current.select("download_id", "round", "dept"), "download_id", "inner")
    agg = df.groupBy("round", "dept").agg(
        F.countDistinct("table_id").alias("counted_tables"),
        F.coalesce(F.sum("registered"), F.lit(0)).cast("long").alias("registered"),
        F.coalesce(F.sum("cast_votes"), F.lit(0)).cast("long").alias("cast_votes"),
        F.coalesce(F.sum("valid_reported"), F.lit(0)).cast("long").alias("valid_reported"),
    )
    return agg.withColumn("participation", ratio("cast_votes", "registered"))


def stream_live_turnout(
    spark: SparkSession,
    landing_downloads: str,
    downloads_schema: StructType,
    landing_sheets: str,
    sheets_schema: StructType,
    contests: DataFrame,
    store: RefreshStore,
    downloads_glob: str | None = None,
    sheets_glob: str | None = None,
) -> DataFrame:
    """Live counting progress per round and department, updated as downloads and their sheets land.

    Sheet rows stream into the store partitioned by download; each downloads
    batch moves the feed pointers and recomputes the departments it touches. If
    sheets landed too, all departments are recomputed at the end, since their
    downloads may have landed earlier. A superseded download contributes nothing.
    """
    sheet_reader = spark.readStream.schema(sheets_schema)
    if sheets_glob:
        sheet_reader = sheet_reader.option("pathGlobFilter", sheets_glob)
    sheets_q = (
        sheet_reader.parquet(landing_sheets)
        .writeStream.format("parquet")
        .partitionBy("download_id")
        .option("path", store.sheets)
        .option("checkpointLocation", store.checkpoint("sheets"))
        .trigger(availableNow=True)
        .start()
    )
    sheets_q.awaitTermination()

    dl_reader = spark.readStream.schema(downloads_schema)
    if downloads_glob:
        dl_reader = dl_reader.option("pathGlobFilter", downloads_glob)

    def recompute(depts: DataFrame) -> None:
        current = current_pointers(spark, store).join(depts, ["round", "dept"], "left_semi")
        landed = spark.read.parquet(store.sheets) if path_exists(spark, store.sheets) else spark.createDataFrame([], sheets_schema)
        progress = governor_sheet_turnout(landed, current, contests)
        live = depts.join(progress, ["round", "dept"], "left").withColumn("computed_at", F.lit(time.time_ns()))
        live.write.mode("append").parquet(store.live)

    def handle(batch: DataFrame, epoch: int) -> None:
        recompute(_append_pointers(store, batch))

    dl_q = (
        dl_reader.parquet(landing_downloads)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", store.checkpoint("downloads"))
        .trigger(availableNow=True)
        .start()
    )
    dl_q.awaitTermination()
    if any(p["numInputRows"] for p in sheets_q.recentProgress) and path_exists(spark, store.pointers):
        recompute(current_pointers(spark, store).select("round", "dept").distinct())
    return latest_live_turnout(spark, store)


def latest_live_turnout(spark: SparkSession, store: RefreshStore) -> DataFrame:
    """The latest recomputed progress of each round and department; a department whose current
    downloads carry no governor sheet has no row."""
    live = spark.read.parquet(store.live)
    agg = live.groupBy("round", "dept").agg(
        F.max(
            F.struct("computed_at", "counted_tables", "registered", "cast_votes", "valid_reported", "participation")
        ).alias("_l")
    )
    return agg.filter(F.col("_l.counted_tables").isNotNull()).select(
        "round",
        "dept",
        "_l.counted_tables",
        "_l.registered",
        "_l.cast_votes",
        "_l.valid_reported",
        "_l.participation",
    )


def _live_turnout_sql() -> str:
    return f"""
SELECT c.round, c.dept, CAST(count(DISTINCT s.table_id) AS BIGINT) AS counted_tables,
       CAST(coalesce(sum(s.registered), 0) AS BIGINT) AS registered,
       CAST(coalesce(sum(s.cast_votes), 0) AS BIGINT) AS cast_votes,
       CAST(coalesce(sum(s.valid_reported), 0) AS BIGINT) AS valid_reported,
       CASE WHEN coalesce(sum(s.registered), 0) = 0 THEN 0.0 ELSE coalesce(sum(s.cast_votes), 0) / sum(s.registered) END
         AS participation
FROM ({SPLIT_TURNOUT_VOTES_SQL}) s JOIN ({STREAM_TALLY_REFRESH_SQL}) c USING (download_id)
WHERE s.contest = 'gobernador-a'
GROUP BY c.round, c.dept
"""


# Reference SQL (DuckDB) of the live turnout once every envelope has landed.
STREAM_LIVE_TURNOUT_SQL = _live_turnout_sql()
