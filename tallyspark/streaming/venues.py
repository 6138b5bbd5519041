"""Venue results kept up to date while workbooks land.

Envelopes and sheet rows land as streams, in any order and batching. Once both have
been taken in, only feeds with a new current download, or with new rows of it, are
counted again: each feed's sheets become sums per venue, and the results of the
departments it touches are built from the stored sums of all their feeds.

A log names the batch that holds each feed's sums, and is written last. A run that stops
earlier has named nothing, so the next one counts the same feeds again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.functions import muni_id, non_negative, venue_id, whole_number
from tallyspark.functions.numbers import WHOLE_NUMBER
from tallyspark.operators.clean import K, REPORTED, registered_only
from tallyspark.operators.downloads import FEED
from tallyspark.plans import results
from tallyspark.session import path_exists, stored
from tallyspark.sources import sheets
from tallyspark.streaming.refresh import RefreshStore, _append_pointers, current_pointers

PLACE = ["round", "dept"]
CODES = ["table_id", "prov", "sec", "loc", "venue"]
RESULTS = (
    "round int, dept int, contest string, venue_id string, muni_id string, venue_name string, registered long, cast_votes long, "
    "valid_votes long, blank_votes long, null_votes long, valid_rate double, scope_winner_share double, x double, y double"
)


def checked_rows(parsed: DataFrame) -> DataFrame:
    """Parsed data rows with their turnout fields, their party cells, and why they don't count (``reason``, else NULL)."""
    fields = {out: whole_number(sheets.named_cell(src)).try_cast(kind) for out, src, kind in sheets.TURNOUT_FIELDS}
    named = F.transform("header", lambda name, i: F.struct(name.alias("name"), F.get("cells", i).alias("value"), (i + 1).alias("ballot_pos")))
    rows = parsed.withColumns({**fields, "venue_name": sheets.named_cell("NombreRecinto"), "_cells": named})
    filled = F.filter("_cells", lambda c: c["name"].isNotNull() & c["value"].isNotNull())
    text = [c for c in sheets.FIXED_COLUMNS if c not in sheets.NUMERIC_COLUMNS]
    unreadable = F.exists(filled, lambda c: ~c["name"].isin(text) & ~c["value"].rlike(WHOLE_NUMBER))
    missing = F.array_contains(F.array(*[F.col(c).isNull() for c in CODES]), True)
    reason = F.when(unreadable, "unreadable_number").when(missing, "missing_code")
    parties = F.filter(filled, lambda c: ~c["name"].isin(sheets.FIXED_COLUMNS))
    return rows.withColumns({"reason": reason, "parties": parties}).drop("_cells", "header", "layout")


def feed_sums(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turnout and party votes of each download per venue. Equal rows of a download count once."""
    placed = rows.withColumns({"venue_id": venue_id(), "muni_id": muni_id()})
    at = ["download_id", *K, "venue_id", "muni_id"]
    tables = placed.select(*at, "table_id", "table_no", "venue_name", *[non_negative(c).alias(c) for c in REPORTED]).distinct()
    turnout = tables.groupBy(*at).agg(F.min("venue_name").alias("venue_name"), *[F.sum(c).alias(c) for c in REPORTED])
    cells = placed.select(*at, "table_id", F.inline("parties")).withColumn("votes", whole_number("value")).where("votes >= 0")
    lines = cells.select(*at, "table_id", F.col("name").alias("party"), "ballot_pos", "votes").distinct()
    return turnout, lines.groupBy(*at, "party").agg(F.sum("votes").alias("votes"), F.min("ballot_pos").alias("ballot_pos"))


def counted_feeds(spark: SparkSession, store: RefreshStore) -> DataFrame:
    """Per feed, the download whose sums are stored, how many rows of it had landed, and the batch."""
    log = spark.read.parquet(f"{store.root}/counted").groupBy(*FEED).agg(F.max(F.struct("batch", "download_id", "landed")).alias("_now"))
    return log.select(*FEED, "_now.*")


def recount(spark: SparkSession, store: RefreshStore, sheet_schema: StructType, points: DataFrame, contests: DataFrame) -> None:
    """Counts the feeds that changed since the last run, and stores the venue results of their departments."""
    landed = spark.read.schema(sheet_schema).parquet(store.sheets) if path_exists(spark, store.sheets) else spark.createDataFrame([], sheet_schema)
    amounts = landed.groupBy("download_id").agg(F.count("*").alias("landed"))
    now = current_pointers(spark, store).drop("as_of").join(amounts, "download_id", "left").withColumn("landed", F.coalesce("landed", F.lit(0)))
    known = path_exists(spark, f"{store.root}/counted")
    if known:
        before = counted_feeds(spark, store)
        now = now.join(before.select(*FEED, "download_id", "landed"), [*FEED, "download_id", "landed"], "left_anti")
    batch = time.time_ns()
    changed = stored(spark, now.select(*FEED, F.lit(batch).alias("batch"), "download_id", "landed"), "changed-feeds")
    if changed.isEmpty():
        return
    # Rows can land twice.
    rows = landed.join(changed.select("download_id"), "download_id", "left_semi").dropDuplicates(["download_id", "sheet", "row_no"])
    checked = checked_rows(sheets.with_contest(sheets.data_rows(rows), contests)).join(changed.select("download_id", *PLACE), "download_id")
    checked = stored(spark, checked, "checked-rows")
    bad = checked.where("reason is not null")
    bad.select("download_id", *K, "sheet", "row_no", "cells", "reason").write.parquet(f"{store.root}/quarantine/batch={batch}")
    turnout, tally = feed_sums(registered_only(checked.where("reason is null"), contests))
    turnout.write.parquet(f"{store.root}/turnout/batch={batch}")
    tally.write.parquet(f"{store.root}/tally/batch={batch}")

    feeds = changed
    if known:
        same = before.join(changed.select(*PLACE).distinct(), PLACE, "left_semi").join(changed, FEED, "left_anti")
        feeds = changed.unionByName(same)
    chosen = feeds.select("batch", "download_id")
    sums = [spark.read.parquet(f"{store.root}/{name}").join(chosen, ["batch", "download_id"], "left_semi") for name in ("turnout", "tally")]
    found = results.venue_results(*sums, points, contests, file_positions=False)
    found.select(*results.VENUE_RESULT_COLUMNS).write.parquet(f"{store.root}/results/batch={batch}")
    changed.coalesce(1).write.mode("append").parquet(f"{store.root}/counted")


def current_results(spark: SparkSession, store: RefreshStore) -> DataFrame:
    """The stored venue results: those of each department's last recount. No rows before the first."""
    if not path_exists(spark, f"{store.root}/counted"):
        return spark.createDataFrame([], RESULTS)
    last = counted_feeds(spark, store).groupBy(*PLACE).agg(F.max("batch").alias("batch"))
    return spark.read.parquet(f"{store.root}/results").join(last, [*PLACE, "batch"], "left_semi").select(*results.VENUE_RESULT_COLUMNS)


def maintain_venue_results(
    spark: SparkSession,
    envelopes: str,
    envelope_schema: StructType,
    sheet_folder: str,
    sheet_schema: StructType,
    points: DataFrame,
    contests: DataFrame,
    store: RefreshStore,
    envelope_glob: str = "*",
    sheet_glob: str = "*",
) -> DataFrame:
    """Takes in all envelopes and sheet rows that landed since the last run, and returns the venue results.

    The result equals a full computation from the current download of every feed,
    however the files landed. Rows with an unreadable number or a missing code are set
    aside in ``quarantine``.
    """

    def landing(folder: str, schema: StructType, glob: str) -> DataFrame:
        return spark.readStream.schema(schema).option("pathGlobFilter", glob).parquet(folder)

    rows = landing(sheet_folder, sheet_schema, sheet_glob).writeStream.format("parquet").partitionBy("download_id").option("path", store.sheets)
    rows.option("checkpointLocation", store.checkpoint("sheets")).trigger(availableNow=True).start().awaitTermination()

    def point(batch: DataFrame, epoch: int) -> None:
        _append_pointers(store, batch)

    log = landing(envelopes, envelope_schema, envelope_glob).writeStream.foreachBatch(point)
    log.option("checkpointLocation", store.checkpoint("downloads")).trigger(availableNow=True).start().awaitTermination()
    if path_exists(spark, store.pointers):
        recount(spark, store, sheet_schema, points, contests)
    return current_results(spark, store)
