"""Landed download envelopes: classification, current download per feed, freshness.

A counting feed is downloaded repeatedly; each download is cumulative and the
one with the latest as-of time is current. Picking it is a ``max`` over
``(as_of, download_id)`` per feed, which is order-free and idempotent: landing
the same envelopes again, late or in another order, picks the same download.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.time import fecha_as_of, landed_as_local

FEED = ["round", "dept", "feed_id"]


def decode_payloads(downloads: DataFrame) -> DataFrame:
    """One row per download: status (``ok``, ``error``, ``no_workbook``), workbook location and as-of time."""
    df = downloads.dropDuplicates(["download_id"])
    status = (
        F.when(F.col("error").isNotNull(), F.lit("error"))
        .when(F.col("archivo_len").isNull() & F.col("data_archivo_len").isNull(), F.lit("no_workbook"))
        .otherwise(F.lit("ok"))
    )
    at = F.when(F.col("archivo_len").isNotNull(), F.lit("archivo")).when(
        F.col("data_archivo_len").isNotNull(), F.lit("data.archivo")
    )
    stamped = fecha_as_of("fecha")
    return df.select(
        "download_id",
        "round",
        "dept",
        "feed_id",
        status.alias("status"),
        at.alias("workbook_at"),
        F.coalesce(stamped, landed_as_local("landed_at")).alias("as_of"),
        F.when(stamped.isNotNull(), F.lit("fecha")).otherwise(F.lit("landed")).alias("as_of_source"),
    )


def current_downloads(decoded: DataFrame) -> DataFrame:
    """The current good download of every feed, with counts of superseded and failed downloads."""
    good = F.col("status") == "ok"
    agg = decoded.groupBy(*FEED).agg(
        F.max(F.when(good, F.struct("as_of", "download_id"))).alias("_cur"),
        F.sum(F.when(good, 1).otherwise(0)).alias("_good"),
        F.sum(F.when(good, 0).otherwise(1)).alias("_bad"),
    )
    return agg.filter(F.col("_cur").isNotNull()).select(
        *FEED,
        F.col("_cur.download_id").alias("download_id"),
        F.col("_cur.as_of").alias("as_of"),
        (F.col("_good") - 1).cast("long").alias("superseded"),
        F.col("_bad").cast("long").alias("failed"),
    )


def refresh_tally_snapshots(downloads: DataFrame) -> DataFrame:
    """Current good download per ``(round, dept, feed_id)``; a failed or older download never replaces it."""
    return current_downloads(decode_payloads(downloads))


def results_as_of(current: DataFrame) -> DataFrame:
    """Freshness of each round: the latest as-of time over current downloads, as display date and time."""
    agg = current.groupBy("round").agg(F.max("as_of").alias("as_of"), F.countDistinct("dept").alias("departments"))
    return agg.select(
        "round",
        "as_of",
        F.date_format("as_of", "dd/MM/yyyy").alias("date_text"),
        F.date_format("as_of", "HH:mm").alias("time_text"),
        "departments",
    )


def good_downloads(downloads: DataFrame) -> DataFrame:
    """Downloads with no transport error and a workbook at either location, with round and department."""
    return decode_payloads(downloads).filter(F.col("status") == "ok").select(
        "download_id", "round", "dept", "feed_id", "as_of"
    )


# Reference SQL (DuckDB) of the download queries; the session time zone plays no part.
DECODED_DOWNLOADS_SQL = """
WITH d AS (SELECT DISTINCT * FROM tally_downloads),
p AS (
  SELECT *,
    CASE WHEN regexp_matches(fecha, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
         THEN TRY_CAST(fecha AS TIMESTAMP)
         WHEN regexp_matches(fecha, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:?\\d{2})$')
         THEN TRY_CAST(fecha AS TIMESTAMPTZ) AT TIME ZONE 'UTC' - INTERVAL 4 HOUR
    END AS stamped
  FROM d)
"""

DECODE_PAYLOADS_SQL = DECODED_DOWNLOADS_SQL + """
SELECT download_id, round, dept, feed_id,
       CASE WHEN error IS NOT NULL THEN 'error'
            WHEN archivo_len IS NULL AND data_archivo_len IS NULL THEN 'no_workbook' ELSE 'ok' END AS status,
       CASE WHEN archivo_len IS NOT NULL THEN 'archivo' WHEN data_archivo_len IS NOT NULL THEN 'data.archivo' END
         AS workbook_at,
       coalesce(stamped, landed_at - INTERVAL 4 HOUR) AS as_of,
       CASE WHEN stamped IS NOT NULL THEN 'fecha' ELSE 'landed' END AS as_of_source
FROM p
"""

REFRESH_TALLY_SNAPSHOTS_SQL = DECODED_DOWNLOADS_SQL + """
, g AS (
  SELECT *, coalesce(stamped, landed_at - INTERVAL 4 HOUR) AS as_of,
         error IS NULL AND (archivo_len IS NOT NULL OR data_archivo_len IS NOT NULL) AS good
  FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY round, dept, feed_id ORDER BY as_of DESC, download_id DESC) AS rn
      FROM g WHERE good),
c AS (SELECT round, dept, feed_id, count(*) FILTER (WHERE good) AS n_good, count(*) FILTER (WHERE NOT good) AS n_bad
      FROM g GROUP BY ALL)
SELECT r.round, r.dept, r.feed_id, r.download_id, r.as_of,
       CAST(c.n_good - 1 AS BIGINT) AS superseded, CAST(c.n_bad AS BIGINT) AS failed
FROM r JOIN c USING (round, dept, feed_id) WHERE rn = 1
"""

RESULTS_AS_OF_SQL = REFRESH_TALLY_SNAPSHOTS_SQL.replace(
    "\nSELECT r.round, r.dept, r.feed_id, r.download_id, r.as_of,", "\n, current AS (\nSELECT r.round, r.dept, r.feed_id, r.download_id, r.as_of,", 1
) + """)
SELECT round, max(as_of) AS as_of, strftime(max(as_of), '%d/%m/%Y') AS date_text,
       strftime(max(as_of), '%H:%M') AS time_text, CAST(count(DISTINCT dept) AS BIGINT) AS departments
FROM current GROUP BY round
"""

STREAM_TALLY_REFRESH_SQL = REFRESH_TALLY_SNAPSHOTS_SQL.replace(
    """SELECT r.round, r.dept, r.feed_id, r.download_id, r.as_of,
       CAST(c.n_good - 1 AS BIGINT) AS superseded, CAST(c.n_bad AS BIGINT) AS failed
FROM r JOIN c USING (round, dept, feed_id) WHERE rn = 1""",
    "SELECT r.round, r.dept, r.feed_id, r.download_id, r.as_of FROM r WHERE rn = 1",
)
