"""Stored tallies are the same whether sheets land before, with or after their envelopes."""

from __future__ import annotations

from datetime import datetime

import pytest

from tallyspark.sinks import feed_store

DOWNLOADS = "download_id long, round int, dept int, feed_id long, landed_at timestamp_ntz, fecha string, archivo_len long, data_archivo_len long, error string"
SHEETS = "download_id long, sheet string, row_no int, cells array<string>"
CONTESTS = [("gobernador", "gobernador-a", "departamento", "Gobernador(a)", 4)]


def envelope(download: int, day: int, error: str | None = None) -> tuple:
    return (download, 1, 1, 5, datetime(2026, 3, day), None, 10, None, error)


def sheet(download: int, votes: int) -> list[tuple]:
    return [(download, "Gobernador(a)", 0, ["CodigoMesa", "A"]), (download, "Gobernador(a)", 1, ["77", str(votes)])]


@pytest.mark.parametrize(
    "landings",
    [
        [([1, 2], [1, 2])],
        [([], [1, 2]), ([1], []), ([2], [])],
        [([1], []), ([2], [1]), ([], [2])],
        [([2], []), ([1], [1]), ([3], []), ([2], [2]), ([1], [])],
    ],
)
def test_sheets_may_land_before_with_or_after_their_envelopes(spark, scratch_dir, landings):
    envelopes = {1: envelope(1, 1), 2: envelope(2, 2), 3: envelope(3, 3, "timeout")}
    rows = {1: sheet(1, 10), 2: sheet(2, 25)}
    contests = spark.createDataFrame(CONTESTS, "contest string, slug string, scope_level string, sheet_title string, contest_order int")
    landed: list[tuple] = []
    for new, sheets in landings:
        landed += [row for i in sheets for row in rows[i]]
        feed_store.refresh(spark, f"{scratch_dir}/store", spark.createDataFrame([envelopes[i] for i in new], DOWNLOADS), spark.createDataFrame(landed, SHEETS), contests)
    found = feed_store.stored_table(spark, f"{scratch_dir}/store").collect()
    assert [(r.download_id, r.table_id, r.party, r.votes) for r in found] == [(2, 77, "A", 25)]
