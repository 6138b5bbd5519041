"""Maintained venue results equal those of full tables, however envelopes and sheet rows land."""

from __future__ import annotations

from datetime import datetime

import duckdb
from pyspark.sql import functions as F

from tallyspark import streaming
from tallyspark.operators import geo
from tallyspark.operators.downloads import REFRESH_TALLY_SNAPSHOTS_SQL
from tallyspark.oracles import ORACLE_SQL
from tallyspark.sources.sheets import INGEST_TALLY_SHEETS_SQL, SPLIT_TURNOUT_VOTES_SQL, SHEET_BLOCKS_SQL
from tallyspark.streaming.venues import maintain_venue_results

from conftest import data_dir
from helpers import frame_rows, rows_of

SHEETS = "download_id long, sheet string, row_no int, cells array<string>"
DOWNLOADS = "download_id long, round int, dept int, feed_id long, landed_at timestamp_ntz, fecha string, archivo_len long, data_archivo_len long, error string"

# Tally tables made of the data rows of each feed's current download.
TALLIES = f"""
CREATE TABLE current AS {REFRESH_TALLY_SNAPSHOTS_SQL};
CREATE TABLE names AS {SHEET_BLOCKS_SQL}
SELECT DISTINCT download_id, contest, CAST(cells[1] AS DOUBLE)::BIGINT AS table_id, cells[list_position(header, 'NombreRecinto')] AS venue_name FROM named;
CREATE TABLE mesa_turnout AS
SELECT c.round, c.dept, t.*, n.venue_name, '' AS prov_name, '' AS muni_name, '' AS loc_name
FROM ({SPLIT_TURNOUT_VOTES_SQL}) t JOIN current c USING (download_id) JOIN names n USING (download_id, contest, table_id);
CREATE TABLE mesa_votes AS
SELECT i.*, t.prov, t.sec, t.loc, t.venue, p.ballot_pos
FROM ({INGEST_TALLY_SHEETS_SQL}) i JOIN mesa_turnout t USING (download_id, contest, table_id)
JOIN (SELECT download_id, contest, party, min(pos) AS ballot_pos FROM
      ({SHEET_BLOCKS_SQL} SELECT download_id, contest, unnest(header) AS party, unnest(range(1, len(header) + 1)) AS pos FROM named)
      GROUP BY ALL) p USING (download_id, contest, party);
"""


def expected_rows(folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("tally_downloads", "sheet_rows", "contest_registry", "venue_layer"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.execute(TALLIES)
    return frame_rows(con.execute(ORACLE_SQL["venue_results"]).fetchdf())


def test_results_do_not_depend_on_how_files_land(spark, scratch_dir):
    folder = data_dir("sf0.001")
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    downloads, rows, contests, points = read("tally_downloads"), read("sheet_rows"), read("contest_registry"), geo.venue_points(read("venue_layer"))
    store = streaming.RefreshStore(f"{scratch_dir}/store")
    envelopes, sheets = f"{scratch_dir}/envelopes", f"{scratch_dir}/sheets"
    # The rows of one download land in three files, and the last envelopes land twice.
    part = F.pmod(F.xxhash64("download_id", "row_no"), F.lit(3))
    steps = [(downloads.where("download_id % 2 = 0"), rows.where(part == 0)), (downloads, rows.where(part == 1)), (downloads.limit(3), rows.where(part != 1))]
    for envelope_rows, sheet_rows in steps:
        envelope_rows.write.mode("append").parquet(envelopes)
        sheet_rows.write.mode("append").parquet(sheets)
        result = maintain_venue_results(spark, envelopes, downloads.schema, sheets, rows.schema, points, contests, store)
        found = rows_of(result)
    assert found == expected_rows(folder) and found
    batches = spark.read.parquet(f"{store.root}/counted").count()
    again = maintain_venue_results(spark, envelopes, downloads.schema, sheets, rows.schema, points, contests, store)
    assert rows_of(again) == found and spark.read.parquet(f"{store.root}/counted").count() == batches


def test_unreadable_rows_are_set_aside(spark, scratch_dir):
    head = ["CodigoMesa", "CodigoProvincia", "CodigoSeccion", "CodigoLocalidad", "CodigoRecinto", "NombreRecinto", "InscritosHabilitados", "VotoEmitido", "A", "B"]
    # Made-up rows, some of them broken on purpose.
    data = [["1", "1", "1", "7", "1", "Sur", "50", "10.0", "4", "4"], ["1", "1", "1", "7", "1", "Sur", "50", "10.0", "4", "4"], ["2", "1", "1", "7", "1", "Norte", None, "10", "1", None]]
    data += [["3", "1", "1", "7", None, "Sur", "9", "9", "9", "9"], ["4", "1", "1", "7", "1", "Sur", "9", "9", "9", "x"], ["5", "1", "1", "7", "1", "Sur", "nine", "9", "9", "9"]]
    rows = spark.createDataFrame([(1, "Gobernador(a)", i, cells) for i, cells in enumerate([head, *data])], SHEETS)
    downloads = spark.createDataFrame([(1, 1, 3, 5, datetime(2026, 3, 1), None, 1, None, None)], DOWNLOADS)
    contests = spark.createDataFrame([("gobernador", "gobernador-a", "departamento", "Gobernador(a)", 4)], "contest string, slug string, scope_level string, sheet_title string, contest_order int")
    points = spark.createDataFrame([("7.1", 1.0, 2.0)], "venue_id string, x double, y double")
    store = streaming.RefreshStore(f"{scratch_dir}/store")
    envelopes, sheets = f"{scratch_dir}/envelopes", f"{scratch_dir}/sheets"
    maintain = lambda: [tuple(r) for r in maintain_venue_results(spark, envelopes, downloads.schema, sheets, rows.schema, points, contests, store).collect()]
    downloads.limit(0).write.parquet(envelopes)
    rows.write.parquet(sheets)
    assert maintain() == []
    downloads.write.mode("append").parquet(envelopes)
    assert maintain() == [(1, 3, "gobernador-a", "7.1", "30101", "Norte", 50, 20, 9, 0, 0, 0.45, 5 / 9, 1.0, 2.0)]
    reasons = {r.row_no: r.reason for r in spark.read.parquet(f"{store.root}/quarantine").collect()}
    assert reasons == {4: "missing_code", 5: "unreadable_number", 6: "unreadable_number"}
    # A newer download without data rows takes its feed's results away.
    spark.createDataFrame([(2, 1, 3, 5, datetime(2026, 3, 2), None, 1, None, None)], DOWNLOADS).write.mode("append").parquet(envelopes)
    assert maintain() == []
