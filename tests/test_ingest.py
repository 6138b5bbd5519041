"""Sheet parsing, downloads, history files, round trips and streaming refresh."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.operators import downloads, history
from tallyspark.sinks import feed_store, keyed_json, tallies
from tallyspark.sources import sheets
from tallyspark.streaming import RefreshStore, stream_live_turnout, stream_tally_refresh

from conftest import data_dir
from helpers import rows_of, turnout_row, vote_row, write_case

SHEET_SCHEMA = "download_id long, sheet string, row_no int, cells array<string>"
CONTESTS = [("gobernador", "gobernador-a", "departamento", "Gobernador(a)", 4)]
CONTEST_SCHEMA = "contest string, slug string, scope_level string, sheet_title string, contest_order int"

FIXED = sheets.FIXED_COLUMNS


def _row(table, parties):
    cells = [str(table), "1", "32", "P", "1", "D", "1", "Prov", "1", "Muni", "7", "Loc", "1", "Ven", "x",
             "100", "80", "10", "10", "100", "80", "100"]
    return cells + parties


def test_header_change_names_each_count_by_its_own_block(spark):
    rows = [
        (1, "Gobernador(a)", 0, ["Title", None]),
        (1, "Gobernador(a)", 1, []),
        (1, "Gobernador(a)", 2, FIXED + ["A", "B"]),
        (1, "Gobernador(a)", 3, _row(11, ["5", "6"])),
        (1, "Gobernador(a)", 4, FIXED + ["B", None, "C"]),
        (1, "Gobernador(a)", 5, _row(12, ["7", "99", "12.0"])),
        (1, "Gobernador(a)", 6, [None, "x"]),
    ]
    df = spark.createDataFrame(rows, SHEET_SCHEMA)
    contests = spark.createDataFrame(CONTESTS, CONTEST_SCHEMA)
    _, votes = sheets.split_turnout_votes(df, contests)
    got = rows_of(votes.select("table_id", "party", "votes"))
    assert got == [(11, "A", 5), (11, "B", 6), (12, "B", 7), (12, "C", 12)]
    blocks = sheets.split_header_blocks(df)
    assert blocks.filter("row_no = 5 AND column_name = 'C'").collect()[0]["value"] == "12.0"


def test_nearest_header_holds_across_row_buckets(spark, monkeypatch):
    monkeypatch.setattr(sheets, "BUCKET_ROWS", 2)
    rows = [(1, "S", 0, FIXED + ["A"])] + [(1, "S", i, _row(i, [str(i)])) for i in range(1, 7)]
    rows += [(1, "S", 7, FIXED + ["B"])] + [(1, "S", i, _row(i, [str(i)])) for i in range(8, 12)]
    df = spark.createDataFrame(rows, SHEET_SCHEMA)
    _, votes = sheets.split_turnout_votes(df, spark.createDataFrame(CONTESTS, CONTEST_SCHEMA))
    got = {r["table_id"]: r["party"] for r in votes.collect()}
    assert all(got[i] == "A" for i in range(1, 7)) and all(got[i] == "B" for i in range(8, 12))


def _downloads(spark, rows):
    return spark.createDataFrame(
        rows,
        "download_id long, round int, dept int, feed_id long, landed_at timestamp_ntz, fecha string, "
        "archivo_len long, data_archivo_len long, error string",
    )


def test_as_of_reads_local_iso_and_landing_times(spark):
    t = dt.datetime(2026, 4, 1, 12, 0, 0)
    d = _downloads(
        spark,
        [
            (1, 1, 1, 10, t, "2026-04-01 08:00:00", 5, None, None),
            (2, 1, 1, 10, t, "2026-04-01T12:30:00.000000+00:00", None, 5, None),
            (3, 1, 1, 10, t, None, 5, None, None),
            (4, 1, 1, 10, t, "garbage", None, None, None),
        ],
    )
    got = {r["download_id"]: (r["as_of"], r["as_of_source"], r["status"]) for r in downloads.decode_payloads(d).collect()}
    assert got[1] == (dt.datetime(2026, 4, 1, 8, 0), "fecha", "ok")
    assert got[2] == (dt.datetime(2026, 4, 1, 8, 30), "fecha", "ok")
    assert got[3] == (dt.datetime(2026, 4, 1, 8, 0), "landed", "ok")
    assert got[4][2] == "no_workbook"


def test_failed_or_older_download_never_replaces_the_current_one(spark):
    t = dt.datetime(2026, 4, 1, 12, 0, 0)
    good = (1, 1, 1, 10, t, "2026-04-02 08:00:00", 5, None, None)
    older_late = (2, 1, 1, 10, dt.datetime(2026, 4, 9), "2026-04-01 08:00:00", 5, None, None)
    bad = (3, 1, 1, 10, dt.datetime(2026, 4, 10), "2026-04-10 08:00:00", None, None, "timeout")
    cur = downloads.refresh_tally_snapshots(_downloads(spark, [good, older_late, bad, good])).collect()
    assert [(r["download_id"], r["superseded"], r["failed"]) for r in cur] == [(1, 1, 1)]


def test_streaming_refresh_equals_batch_refresh_in_any_landing_order(spark, scratch_dir):
    source = downloads.refresh_tally_snapshots(spark.read.parquet(os.path.join(data_dir("sf0.01"), "tally_downloads.parquet")))
    expected = rows_of(source.select("round", "dept", "feed_id", "download_id", "as_of"))
    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "tally_downloads.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    parts = table.orderBy("landed_at", ascending=False).collect()
    store = RefreshStore(os.path.join(scratch_dir, "store"))
    sheet_rows = spark.read.parquet(os.path.join(data_dir("sf0.01"), "sheet_rows.parquet"))
    contests = spark.read.parquet(os.path.join(data_dir("sf0.01"), "contest_registry.parquet"))
    step = len(parts) // 3 + 1
    for i in range(0, len(parts), step):
        spark.createDataFrame(parts[i : i + step], table.schema).coalesce(1).write.mode("append").parquet(landing)
        got = stream_tally_refresh(spark, landing, table.schema, sheet_rows, contests, store)
    spark.createDataFrame(parts[:5], table.schema).coalesce(1).write.mode("append").parquet(landing)
    got = stream_tally_refresh(spark, landing, table.schema, sheet_rows, contests, store)
    assert rows_of(got) == expected
    current = {r[3] for r in expected}
    stored = feed_store.stored_table(spark, store.root)
    landed = jobs.ingest_tally_sheets(spark, data_dir("sf0.01")).filter(F.col("download_id").isin(current))
    columns = ["download_id", "contest", "table_id", "party", "votes"]
    assert rows_of(stored.select(columns)) == rows_of(landed.select(columns))


def _made_up_sheet(download, tables, votes="5", registered="100"):
    rows = [(download, "Gobernador(a)", 0, FIXED + ["A"])]
    cells = [_row(t, [votes]) for t in tables]
    for c in cells:
        c[FIXED.index("InscritosHabilitados")] = registered
    return rows + [(download, "Gobernador(a)", i + 1, c) for i, c in enumerate(cells)]


def test_a_newer_good_download_replaces_only_its_feed(spark, scratch_dir):
    t = dt.datetime(2026, 4, 1, 12, 0, 0)
    contests = spark.createDataFrame(CONTESTS, CONTEST_SCHEMA)
    sheet_rows = spark.createDataFrame(
        [r for d, tables in ((1, [11, 12]), (2, [21]), (3, [11]), (4, [99])) for r in _made_up_sheet(d, tables, str(d))], SHEET_SCHEMA
    )
    first = [(1, 1, 1, 10, t, "2026-04-02 08:00:00", 5, None, None), (2, 1, 1, 20, t, "2026-04-02 08:00:00", 5, None, None)]
    newer, bad = (3, 1, 1, 10, t, "2026-04-03 08:00:00", 5, None, None), (4, 1, 1, 20, t, "2026-04-04 08:00:00", None, None, "timeout")
    tallies_now = []
    for landed in (first, [*first, newer, bad], [newer, *first]):
        feed_store.refresh(spark, scratch_dir, _downloads(spark, landed), sheet_rows, contests)
        tallies_now.append(rows_of(feed_store.stored_table(spark, scratch_dir).select("feed_id", "table_id", "votes")))
    assert tallies_now == [[(10, 11, 1), (10, 12, 1), (20, 21, 2)], [(10, 11, 3), (20, 21, 2)], [(10, 11, 3), (20, 21, 2)]]


def test_sheets_count_whether_they_land_with_or_after_their_download(spark, scratch_dir):
    t = dt.datetime(2026, 4, 1, 12, 0, 0)
    contests = spark.createDataFrame(CONTESTS, CONTEST_SCHEMA)
    down = _downloads(spark, [(i, 1, i, 10, t, None, 5, None, None) for i in (1, 2)])
    down.write.parquet(f"{scratch_dir}/downloads")
    landed = spark.createDataFrame([], SHEET_SCHEMA)
    store = RefreshStore(f"{scratch_dir}/store")
    seen = []
    for rows in (_made_up_sheet(1, [11, 12]), _made_up_sheet(2, [21])):
        spark.createDataFrame(rows, SHEET_SCHEMA).write.mode("append").parquet(f"{scratch_dir}/sheets")
        got = stream_live_turnout(spark, f"{scratch_dir}/downloads", down.schema, f"{scratch_dir}/sheets", landed.schema, contests, store)
        seen.append(rows_of(got.select("dept", "counted_tables", "registered")))
    assert seen == [[(1, 2, 200)], [(1, 2, 200), (2, 1, 100)]]


def _landed_tables(spark, folder):
    """One made-up download and its sheet, each table as a folder of part files."""
    down = _downloads(spark, [(1, 1, 1, 10, dt.datetime(2026, 4, 1, 12), None, 5, None, None)])
    down.write.parquet(f"{folder}/tally_downloads.parquet")
    spark.createDataFrame(_made_up_sheet(1, [11, 12]), SHEET_SCHEMA).repartition(2).write.parquet(f"{folder}/sheet_rows.parquet")
    return write_case(spark, folder)


def test_live_results_read_tables_of_several_files(spark, scratch_dir):
    folder = _landed_tables(spark, scratch_dir)
    assert rows_of(jobs.stream_live_turnout(spark, folder).select("dept", "counted_tables", "registered")) == [(1, 2, 200)]
    assert rows_of(jobs.maintain_venue_results(spark, folder).select("dept", "venue_id", "registered")) == [(1, "7.1", 200)]


def test_stored_tallies_read_tables_of_several_files(spark, scratch_dir):
    folder = _landed_tables(spark, scratch_dir)
    got = jobs.stream_tally_refresh(spark, folder, f"{scratch_dir}/store")
    assert rows_of(got.select("feed_id", "download_id")) == [(10, 1)]
    assert rows_of(feed_store.stored_table(spark, f"{scratch_dir}/store").select("table_id", "votes")) == [(11, 5), (12, 5)]


def test_unreadable_codes_and_counts_are_quarantined(spark):
    # Made-up cells: a code that is no number, a count that is none, and one beyond an int.
    rows = _made_up_sheet(1, ["x1", 12]) + _made_up_sheet(2, [13], registered="many") + _made_up_sheet(3, ["3000000000", " "])
    contests = spark.createDataFrame(CONTESTS, CONTEST_SCHEMA)
    good = spark.createDataFrame([(i, 1, 1, None) for i in (1, 2, 3)], "download_id long, round int, dept int, as_of timestamp_ntz")
    tables = sheets.ingest_tally_sheets(spark.createDataFrame(rows, SHEET_SCHEMA), good, contests)
    assert rows_of(tables["turnout"].select("CodigoMesa")) == [(12,), (3000000000,)]
    assert rows_of(tables["votes"].select("table_id")) == [(12,), (13,), (3000000000,)]
    bad = rows_of(tables["quarantine"].filter("party != 'A'").select("download_id", "party", "value", "reason"))
    assert bad == [(1, "CodigoMesa", "x1", "bad_code"), (2, "InscritosHabilitados", "many", "bad_count"), (3, "CodigoMesa", " ", "bad_code")]


def test_publishing_twice_leaves_no_stale_document(spark, scratch_dir):
    root, out = data_dir("sf0.001"), os.path.join(scratch_dir, "view")
    jobs.publish_governor_view(spark, root, out)
    first = keyed_json.latest_version(spark, out)
    jobs.publish_governor_view(spark, root, out)
    assert keyed_json.latest_version(spark, out) > first
    jobs.publish_round_results(spark, root, f"{out}-1")
    lines = spark.read.text(f"{keyed_json.latest_version(spark, f'{out}-1')}/departamentos")
    keys = lines.select("contest", F.regexp_extract("value", r'^\{"([^"]+)"', 1).alias("key"))
    assert keys.count() == keys.distinct().count() > 0


def test_history_files_are_read_by_their_own_header(spark):
    # Made-up past-results files: one with admin columns, one that is an error page.
    lines = spark.createDataFrame(
        [
            (1, 5, 0, "Codigo DEPARTAMENTO|Nombre DEPARTAMENTO|Codigo MUNICIPIO |A|B\r"),
            (1, 5, 1, "8|X|80101|3|12.0\r"),
            (1, 5, 2, "8|X|80101||0"),
            (2, 5, 0, "<html>error</html>"),
            (2, 5, 1, "nothing"),
        ],
        "file_id long, subprocess_id long, line_no int, line string",
    )
    status = {r["file_id"]: (r["status"], r["levels"], r["options"]) for r in history.read_historical(lines).collect()}
    assert status == {1: ("ok", ["DEPARTAMENTO", "MUNICIPIO"], 2), 2: ("failed", [], 0)}
    long = rows_of(history.unpivot_options(lines).select("line_no", "option", "votes", "muni_code"))
    assert long == [(1, "A", 3, "80101"), (1, "B", 12, "80101"), (2, "B", 0, "80101")]
    winners = rows_of(history.history_winners(history.unpivot_options(lines)).select("level", "unit_id", "winner"))
    assert winners == [("line", "1", "B"), ("municipality", "80101", "B")]


def test_vote_files_round_trip_to_the_same_long_rows(spark, scratch_dir):
    root = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "tallies")
    jobs.write_tallies(spark, root, out)
    back = tallies.read_vote_files(spark, out).select("contest", "table_id", "party", "votes")
    votes = spark.read.parquet(os.path.join(root, "mesa_votes.parquet")).dropDuplicates(
        ["round", "dept", "contest", "table_id", "ballot_pos"]
    )
    expected = votes.filter("votes IS NOT NULL").groupBy("contest", "table_id", "party").agg({"votes": "sum"})
    assert rows_of(back.groupBy("contest", "table_id", "party").agg({"votes": "sum"})) == rows_of(expected)


def test_polling_tables_are_sorted_into_vote_files_as_one_row_each(spark, scratch_dir):
    """Vote rows repeat their polling table's names, so moving each of them would take many times the size of the files."""
    root = data_dir("sf0.001")
    votes = spark.read.parquet(os.path.join(root, "mesa_votes.parquet"))
    assert tallies.ballots(votes).count() == votes.select("round", "dept", "contest", "table_id").distinct().count()
    jobs.write_tallies(spark, root, f"{scratch_dir}/out")
    for kind in ("participacion", "validos"):
        parts = glob.glob(f"{scratch_dir}/out/{kind}/*/*/*/*.txt")
        assert parts
        for part in parts:
            with open(part, newline="", encoding="utf-8") as lines:
                header, *rows = list(csv.reader(lines))
            provinces = [int(row[0]) for row in rows]
            assert header[0] == "CodigoProvincia" and provinces == sorted(provinces)


def test_vote_files_keep_repeated_parties_and_line_breaks(spark, scratch_dir):
    # Made-up ballots: party A stands on two lines of table 1, and a party's name has a line break.
    rows = [vote_row(1, "A", 5, 1), vote_row(1, "B\nC, \"D\"", 6, 2), vote_row(1, "A", 7, 3), vote_row(2, "A", 8, 1), vote_row(2, "E", None, 4)]
    rows = [(*r[:10], "Escuela\nNorte", *r[11:]) for r in rows]
    root = write_case(spark, f"{scratch_dir}/tables", [turnout_row(1), turnout_row(2)], rows)
    written = jobs.write_tallies(spark, root, f"{scratch_dir}/out").collect()
    assert [(r.header[10:], r.data_rows) for r in written] == [(["A", "B\nC, \"D\"", "E"], 2)]
    back = tallies.read_vote_files(spark, f"{scratch_dir}/out").select("table_id", "party", "votes")
    assert rows_of(back) == rows_of(spark.createDataFrame([(r[11], r[13], r[15]) for r in rows if r[15] is not None], back.schema))


def test_keyed_json_round_trip_prefers_the_first_source(spark, scratch_dir):
    df = spark.createDataFrame(
        [("a", "k1", 1, None), ("a", "k2", 2, "x"), ("b", "k3", 3, "y")], "doc string, key string, n long, s string"
    )
    first = os.path.join(scratch_dir, "first")
    second = os.path.join(scratch_dir, "second")
    keyed_json.write_keyed_json(df.filter("doc = 'a'").withColumn("n", df.n * 10), first, "key", ["n", "s"], ["doc"])
    keyed_json.write_keyed_json(df, second, "key", ["n", "s"], ["doc"])
    schema = keyed_json.record_schema(df, ["n", "s"])
    back = keyed_json.read_keyed_json(spark, [os.path.join(scratch_dir, "missing"), first, second], schema)
    assert rows_of(back.select("key", "n", "s")) == [("k1", 10, None), ("k2", 20, "x"), ("k3", 3, "y")]
    text = spark.read.text(first).collect()[0]["value"]
    assert '"s":null' in text or '"s":"x"' in text


def test_csv_lines_with_quoted_commas_split_back_to_their_cells(spark):
    # Made-up place names holding commas and quotes.
    values = ["Escuela Norte, Anexo", 'Colegio "San Luis"', "7"]
    line = spark.range(1).select(F.concat_ws(",", *[tallies._csv_cell(F.lit(v)) for v in values]).alias("value"))
    cells = line.select(tallies.csv_cells("value").alias("c")).collect()[0]["c"]
    assert cells == values
