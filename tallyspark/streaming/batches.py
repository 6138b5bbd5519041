"""A log of what each day's downloads changed, kept while envelope files land day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.downloads import DECODED_DOWNLOADS_SQL, FEED, current_downloads, decode_payloads
from tallyspark.session import path_exists

CHANGE = ["batch", "landed_on", *FEED, "download_id", "as_of", "replaced_id"]
CHANGE_SCHEMA = (
    "batch int, landed_on date, round int, dept int, feed_id long, download_id long, as_of timestamp_ntz, replaced_id long"
)


def land_by_day(downloads: DataFrame, landing: str) -> None:
    """Writes the envelopes of each calendar day as one file into ``landing``, oldest day first.

    The loop runs once per day of the count. Envelopes hold no workbooks, so a
    day of them fits in a file.
    """
    day = F.to_date("landed_at")
    for row in downloads.select(day.alias("day")).distinct().orderBy("day").collect():
        downloads.where(day == F.lit(row.day)).coalesce(1).write.mode("append").parquet(landing)


def logged_changes(spark: SparkSession, root: str) -> DataFrame:
    """The changes logged so far, once each: a batch that ran again after a stop has logged the same rows twice."""
    if not path_exists(spark, f"{root}/changes"):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{root}/changes").distinct()


def batch_changes(spark: SparkSession, root: str, envelopes: DataFrame, number: int) -> DataFrame:
    """Feeds whose current download is another one after the envelopes of batch ``number``.

    Only earlier batches count as known, so running a batch again gives the same rows.
    """
    known = logged_changes(spark, root).where(F.col("batch") < number)
    known = known.groupBy(*FEED).agg(F.max(F.struct("as_of", "download_id")).alias("_known"))
    new = current_downloads(decode_payloads(envelopes)).select(*FEED, "download_id", "as_of")
    newer = F.col("_known").isNull() | (F.struct("as_of", "download_id") > F.col("_known"))
    day = envelopes.agg(F.min(F.to_date("landed_at"))).first()[0]
    return (
        new.join(known, FEED, "left")
        .where(newer)
        .withColumns({"batch": F.lit(number), "landed_on": F.lit(day), "replaced_id": F.col("_known.download_id")})
        .select(*CHANGE)
    )


def stream_refresh_batches(spark: SparkSession, landing: str, downloads: DataFrame, root: str) -> DataFrame:
    """Reads the files in ``landing`` as a stream, one file per batch in the order they landed, and returns all logged changes.

    Progress and the log are kept below ``root``, so a later call goes on with
    the files that landed since. ``downloads`` gives the columns of the files.
    """

    def handle(envelopes: DataFrame, epoch: int) -> None:
        batch_changes(spark, root, envelopes, epoch + 1).write.mode("append").parquet(f"{root}/changes")

    query = (
        spark.readStream.schema(downloads.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(landing)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoints/batches")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return logged_changes(spark, root)


# Reference SQL (DuckDB) of the log once every day has landed.
STREAM_TALLY_REFRESH_BATCHES_SQL = DECODED_DOWNLOADS_SQL + """
, days AS (
  SELECT landed_on, CAST(row_number() OVER (ORDER BY landed_on) AS INTEGER) AS batch
  FROM (SELECT DISTINCT CAST(landed_at AS DATE) AS landed_on FROM tally_downloads)),
best AS (
  SELECT round, dept, feed_id, CAST(landed_at AS DATE) AS landed_on,
         max({'as_of': coalesce(stamped, landed_at - INTERVAL 4 HOUR), 'download_id': download_id}) AS new
  FROM p WHERE error IS NULL AND (archivo_len IS NOT NULL OR data_archivo_len IS NOT NULL) GROUP BY ALL),
known AS (
  SELECT *, max(new) OVER (PARTITION BY round, dept, feed_id ORDER BY landed_on
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old
  FROM best)
SELECT batch, landed_on, round, dept, feed_id, new.download_id AS download_id, new.as_of AS as_of,
       old.download_id AS replaced_id
FROM known JOIN days USING (landed_on) WHERE old IS NULL OR new > old
"""
