"""Turnout and wide vote tallies as CSV files per round, department and contest.

The vote file of each ``(round, dept, contest)`` has its own party columns, in
ballot order. Rows are range-partitioned on the file and admin columns, so a
large file is spread over many tasks; each task writes its part of a file
with that file's header line first, and the parts of a folder read back as one
CSV. Empty cells mean "not on this ballot".

Vote rows repeat their polling table's names, so they are brought together as one
row per polling table first. Lines and headers are made where they are written,
so that no text is moved between tasks that can be made there.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import slugify
from tallyspark.operators.clean import ADMIN, K, TURNOUT_KEY, dealt_out, ranged_out
from tallyspark.session import stored

# Source names of the 10 admin columns, in file order, with our column names.
ADMIN_COLUMNS = [
    ("CodigoProvincia", "prov"),
    ("NombreProvincia", "prov_name"),
    ("CodigoSeccion", "sec"),
    ("NombreMunicipio", "muni_name"),
    ("CodigoLocalidad", "loc"),
    ("NombreLocalidad", "loc_name"),
    ("CodigoRecinto", "venue"),
    ("NombreRecinto", "venue_name"),
    ("CodigoMesa", "table_id"),
    ("NumeroMesa", "table_no"),
]

# Source names of the 7 turnout counts, in file order, with our column names.
COUNT_COLUMNS = [
    ("InscritosHabilitados", "registered"),
    ("VotoValido", "valid_reported"),
    ("VotoBlanco", "blank_votes"),
    ("VotoNulo", "null_votes"),
    ("VotoEmitido", "cast_votes"),
    ("VotoValidoReal", "valid_real"),
    ("VotoEmitidoReal", "cast_real"),
]

FILE = ["round", "dept_slug", "contest"]

# Lines end as CSV prescribes, so that a plain line break can stand in a quoted name.
LINE_END = "\r\n"

# Header lines are placed by a Python step; ship this module by value to the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _csv_cell(c) -> F.Column:
    """A value as a CSV cell: empty for NULL, quoted when it holds a comma, quote or line break.

    A line break of two characters is written as one, as the two end a line.
    """
    text = F.replace((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(LINE_END), F.lit("\n"))
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike('[",\\r\\n]'), quoted).otherwise(text)


def dept_slugs(departments: DataFrame) -> DataFrame:
    return F.broadcast(departments.select("dept", slugify("dept_name").alias("dept_slug")).dropDuplicates(["dept"]))


def ballots(votes: DataFrame) -> DataFrame:
    """The vote rows of each polling table as one row: its admin columns and ``cells``, by party and ballot position. Copies count once."""
    cells = F.array_sort(F.collect_set(F.struct("party", "ballot_pos", "votes")))
    return dealt_out(votes.select(*K, *ADMIN, "party", "ballot_pos", "votes"), *TURNOUT_KEY).groupBy(*K, *ADMIN).agg(cells.alias("cells"))


def vote_files(tables: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per vote file: its department slug, header, number of polling tables and vote columns.

    ``tables`` are the polling tables of :func:`ballots`. ``header`` names each
    party once. ``columns`` has a party as often as it stands on one table's
    ballot, which is nearly always once.
    """
    own = F.col("cells.party")
    nth = F.transform("cells", lambda c, i: F.struct(c["party"].alias("party"), c["ballot_pos"].alias("pos"), (i + 2 - F.array_position("_own", c["party"])).alias("nth")))
    lines = tables.withColumn("_own", own).select(*K, F.inline(nth))
    parties = lines.groupBy(*K, "party").agg(F.min("pos").alias("_pos"), F.max("nth").cast("int").alias("_lines"))
    ordered = parties.groupBy(*K).agg(F.array_sort(F.collect_list(F.struct("_pos", "party", "_lines"))).alias("_p"))
    counted = tables.select(*TURNOUT_KEY).distinct().groupBy(*K).agg(F.count(F.lit(1)).alias("data_rows"))
    admin = F.array(*[F.lit(src) for src, _ in ADMIN_COLUMNS])
    return (
        ordered.join(counted, K, "inner")
        .join(dept_slugs(departments), "dept", "left")
        .select(
            *K[:2],
            "dept_slug",
            "contest",
            F.concat(admin, F.transform("_p", lambda e: e["party"])).alias("header"),
            "data_rows",
            F.flatten(F.transform("_p", lambda e: F.array_repeat(e["party"], e["_lines"]))).alias("columns"),
        )
    )


def _with_headers(batches: Iterator[pa.RecordBatch], header_of: Callable[[tuple], str]) -> Iterator[pa.RecordBatch]:
    """Puts each file's header line before its first line in this task and numbers the lines in their sorted order."""
    last = None
    seq = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        same = np.ones(batch.num_rows - 1, bool)
        for name in FILE:
            codes = batch.column(name).dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
            same &= codes[1:] == codes[:-1]
        starts = [0, *(np.flatnonzero(~same) + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            part = batch.slice(start, end - start)
            file = tuple(part.column(name)[0].as_py() for name in FILE)
            if file != last:
                header = pa.array([header_of(file)], part.column("value").type)
                yield pa.record_batch([*[part.column(name).slice(0, 1) for name in FILE], pa.array([seq], pa.int64()), header], [*FILE, "seq", "value"])
                seq += 1
                last = file
            numbers = pa.array(np.arange(seq, seq + part.num_rows))
            yield pa.record_batch([*[part.column(name) for name in FILE], numbers, part.column("value")], [*FILE, "seq", "value"])
            seq += part.num_rows


def write_csv_lines(lines: DataFrame, path: str, header_of: Callable[[tuple], str]) -> None:
    """Writes CSV lines partitioned by file, sorted by the admin columns within each task, headers first."""
    # Nothing may come between the sort and the headers: Spark drops a sort below a join.
    ordered = lines.sortWithinPartitions(*FILE, *ADMIN).select(*FILE, "value")
    with_headers = ordered.mapInArrow(
        lambda batches: _with_headers(batches, header_of), "round int, dept_slug string, contest string, seq long, value string"
    )
    out = with_headers.sortWithinPartitions(*FILE, "seq").select(*FILE, "value")
    out.write.mode("errorifexists").partitionBy(*FILE).option("lineSep", LINE_END).text(path)


def turnout_lines(turnout: DataFrame, departments: DataFrame) -> DataFrame:
    """Each turnout row as a CSV line of the 10 admin columns and the 7 counts, in ranges of file and admin columns. Copies count once."""
    cols = [ours for _, ours in ADMIN_COLUMNS + COUNT_COLUMNS]
    rows = turnout.join(dept_slugs(departments), "dept", "left").select(*FILE, "dept", *cols)
    rows = ranged_out(rows, *FILE, *ADMIN).distinct()
    return rows.select(*FILE, *ADMIN, F.concat_ws(",", *[_csv_cell(c) for c in cols]).alias("value"))


def wide_vote_lines(tables: DataFrame, files: DataFrame) -> DataFrame:
    """Each polling table of :func:`ballots` as a CSV line in its file's column order, in ranges of file and admin columns."""
    rows = ranged_out(tables.join(F.broadcast(files.select(*K, "dept_slug")), K), *FILE, *ADMIN)
    df = rows.join(F.broadcast(files.select(*K, "columns")), K).withColumn("_own", F.col("cells.party"))

    # A party's nth line on a ballot stands in its nth column. Each count follows as many commas as it is columns after the one before.
    placed = F.transform(
        "cells",
        lambda c, i: F.struct(
            (F.array_position("columns", c["party"]) + i + 1 - F.array_position("_own", c["party"])).cast("int").alias("at"), c["votes"].alias("votes")
        ),
    )
    df = df.withColumn("_placed", F.array_sort(placed))
    before = lambda i: F.coalesce(F.get("_placed", i - 1)["at"], F.lit(0))
    counts = F.transform("_placed", lambda c, i: F.concat(F.repeat(F.lit(","), c["at"] - before(i)), F.coalesce(c["votes"].cast("string"), F.lit(""))))
    rest = F.repeat(F.lit(","), F.size("columns") - F.element_at("_placed", -1)["at"])
    line = F.concat(F.concat_ws(",", *[_csv_cell(c) for c in ADMIN]), F.array_join(counts, ""), rest)
    return df.select(*FILE, *ADMIN, line.alias("value"))


def vote_headers(files: DataFrame) -> dict[tuple, str]:
    """The header line of each vote file: one per round, department and contest, so they are few."""
    names = F.concat(F.array(*[F.lit(src) for src, _ in ADMIN_COLUMNS]), "columns")
    lines = files.select(*FILE, F.array_join(F.transform(names, lambda name: _csv_cell(name)), ",").alias("line"))
    return {tuple(row[:3]): row.line for row in lines.collect()}


def write_tallies(turnout: DataFrame, votes: DataFrame, departments: DataFrame, path: str) -> DataFrame:
    """Writes ``participacion`` and ``validos`` CSVs under ``path`` and returns the vote files written. Copies of a row count once."""
    spark = votes.sparkSession
    tables = stored(spark, ballots(votes), "ballots")
    files = stored(spark, vote_files(tables, departments), "vote-files")
    turnout_header = ",".join(src for src, _ in ADMIN_COLUMNS + COUNT_COLUMNS)
    write_csv_lines(turnout_lines(turnout, departments), f"{path}/participacion", lambda file: turnout_header)
    write_csv_lines(wide_vote_lines(tables, files), f"{path}/validos", vote_headers(files).__getitem__)
    return files.drop("columns")


# A comma outside double quotes: the CSV field separator.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def csv_cells(line: str) -> F.Column:
    """The fields of a CSV line written by :func:`write_csv_lines`: quoted fields unquoted, ``""`` as ``"``."""
    fields = F.split(F.col(line), FIELD_SEPARATOR, -1)
    return F.transform(
        fields,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def read_vote_files(spark, path: str) -> DataFrame:
    """Reads written vote files back as long rows ``(round, dept_slug, contest, table_id, party, votes)``.

    Each line is paired with its part file's header; empty cells give no row.
    """
    df = spark.read.option("lineSep", LINE_END).text(f"{path}/validos").withColumn("_file", F.input_file_name())
    df = df.withColumn("_cells", csv_cells("value"))
    is_header = F.try_element_at(F.col("_cells"), F.lit(1)) == F.lit(ADMIN_COLUMNS[0][0])
    headers = df.filter(is_header).select("_file", F.col("_cells").alias("_header"))
    data = df.filter(~is_header).join(headers, "_file", "inner")
    named = data.select(
        "round",
        "dept_slug",
        "contest",
        F.try_element_at(F.col("_cells"), F.lit(9)).try_cast("long").alias("table_id"),
        F.posexplode("_header").alias("_pos", "party"),
        "_cells",
    ).filter(F.col("_pos") >= len(ADMIN_COLUMNS))
    value = F.try_element_at(F.col("_cells"), F.col("_pos") + 1)
    return named.filter(value != "").select(
        "round", "dept_slug", "contest", "table_id", "party", value.try_cast("long").alias("votes")
    )


# Reference SQL (DuckDB) of the vote files written.
WRITE_TALLIES_SQL = """
WITH v AS (SELECT DISTINCT * FROM mesa_votes),
p AS (SELECT round, dept, contest, party, min(ballot_pos) AS pos FROM v GROUP BY ALL),
h AS (SELECT round, dept, contest, list(party ORDER BY pos, party) AS parties FROM p GROUP BY ALL),
n AS (SELECT round, dept, contest, count(DISTINCT table_id) AS data_rows FROM v GROUP BY ALL)
SELECT h.round, h.dept, trim(regexp_replace(lower(strip_accents(d.dept_name)), '[^a-z0-9]+', '-', 'g'), '-') AS dept_slug,
       h.contest,
       ['CodigoProvincia', 'NombreProvincia', 'CodigoSeccion', 'NombreMunicipio', 'CodigoLocalidad', 'NombreLocalidad',
        'CodigoRecinto', 'NombreRecinto', 'CodigoMesa', 'NumeroMesa'] || h.parties AS header,
       CAST(n.data_rows AS BIGINT) AS data_rows
FROM h JOIN n USING (round, dept, contest) LEFT JOIN departments d USING (dept)
"""
