"""The log of daily refreshes: late, failed and repeated downloads, and stops between and within batches."""

from __future__ import annotations

from datetime import datetime

from tallyspark.streaming import batches

DOWNLOADS = "download_id long, round int, dept int, feed_id long, landed_at timestamp_ntz, fecha string, archivo_len long, data_archivo_len long, error string"


def envelope(download: int, day: int, feed: int = 5, as_of: str | None = None, error: str | None = None) -> tuple:
    return (download, 1, 1, feed, datetime(2026, 3, day, 12), as_of, 10, None, error)


DAYS = [
    [envelope(1, 2), envelope(2, 2, feed=6)],
    [envelope(3, 3), envelope(4, 3), envelope(5, 3, feed=6, error="timeout")],
    [envelope(6, 5, as_of="2026-03-02 10:00:00")],
    [envelope(7, 6), envelope(7, 6), envelope(8, 6, feed=6)],
]
EXPECTED = [(1, 2, 5, 1, None), (1, 2, 6, 2, None), (2, 3, 5, 4, 1), (4, 6, 5, 7, 4), (4, 6, 6, 8, 2)]


def logged(df) -> list[tuple]:
    return sorted((r.batch, r.landed_on.day, r.feed_id, r.download_id, r.replaced_id) for r in df.collect())


def test_each_day_logs_what_it_changed(spark, scratch_dir):
    downloads = spark.createDataFrame([row for day in DAYS[::-1] for row in day], DOWNLOADS)
    batches.land_by_day(downloads, f"{scratch_dir}/landing")
    assert logged(batches.stream_refresh_batches(spark, f"{scratch_dir}/landing", downloads, scratch_dir)) == EXPECTED


def test_stops_neither_lose_nor_repeat_changes(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    for number, day in enumerate(DAYS, start=1):
        envelopes = spark.createDataFrame(day, DOWNLOADS)
        if number == 2:
            # A batch that logged its changes and stopped before the stream noted its end runs again.
            batches.batch_changes(spark, scratch_dir, envelopes, number).write.mode("append").parquet(f"{scratch_dir}/changes")
        batches.land_by_day(envelopes, landing)
        found = batches.stream_refresh_batches(spark, landing, envelopes, scratch_dir)
    assert logged(found) == EXPECTED
    assert logged(batches.stream_refresh_batches(spark, landing, envelopes, scratch_dir)) == EXPECTED
