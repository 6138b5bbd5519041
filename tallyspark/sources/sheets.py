"""Workbook grids to polling-table tallies.

A sheet is a headerless grid: title and blank rows, then blocks, each starting
at a header row whose first cell is ``CodigoMesa``. Headers repeat with
different parties, so every data row is named by the nearest header above it,
cell by cell, by position.

Finding the nearest header is an interval join. Header intervals
``[row_no, next header)`` are expanded into fixed-size row buckets and joined
to data rows on ``(download_id, sheet, bucket)``, so a sheet of any size is
spread over many tasks and each data row meets only the one or two headers
whose interval touches its bucket.

Where a header has each column is worked out once per header, as its ``layout``,
and not again for each of its data rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tallyspark.functions import slugify, whole_number
from tallyspark.functions.numbers import WHOLE_NUMBER
from tallyspark.operators.clean import registry

HEADER_MARK = "CodigoMesa"
BUCKET_ROWS = 4096

# The 22 fixed columns of a tally sheet, in sheet order; any other named column is a party.
FIXED_COLUMNS = [
    "CodigoMesa",
    "NumeroMesa",
    "CodigoPais",
    "NombrePais",
    "CodigoDepartamento",
    "NombreDepartamento",
    "CodigoProvincia",
    "NombreProvincia",
    "CodigoSeccion",
    "NombreMunicipio",
    "CodigoLocalidad",
    "NombreLocalidad",
    "CodigoRecinto",
    "NombreRecinto",
    "Descripcion",
    "InscritosHabilitados",
    "VotoValido",
    "VotoBlanco",
    "VotoNulo",
    "VotoEmitido",
    "VotoValidoReal",
    "VotoEmitidoReal",
]

NUMERIC_COLUMNS = [c for c in FIXED_COLUMNS if not c.startswith(("Nombre", "Descripcion"))]
TEXT_COLUMNS = [c for c in FIXED_COLUMNS if c not in NUMERIC_COLUMNS]

# Turnout fields read from a data row: (output column, sheet column, type).
TURNOUT_FIELDS = [
    ("table_id", "CodigoMesa", "long"),
    ("table_no", "NumeroMesa", "int"),
    ("prov", "CodigoProvincia", "int"),
    ("sec", "CodigoSeccion", "int"),
    ("loc", "CodigoLocalidad", "long"),
    ("venue", "CodigoRecinto", "int"),
    ("registered", "InscritosHabilitados", "long"),
    ("valid_reported", "VotoValido", "long"),
    ("blank_votes", "VotoBlanco", "long"),
    ("null_votes", "VotoNulo", "long"),
    ("cast_votes", "VotoEmitido", "long"),
]

SHEET = ["download_id", "sheet"]


def _first_cell() -> Column:
    return F.try_element_at(F.col("cells"), F.lit(1))


def _layout() -> Column:
    """Where a header has its columns, counted from 0.

    ``numbers`` and ``texts`` give the first place of each fixed column, or NULL;
    ``numeric`` lists every place that must hold a number, and ``parties`` those of parties.
    """

    def places(names: list[str]) -> Column:
        return F.array(*[(F.nullif(F.array_position("header", F.lit(name)), F.lit(0)) - 1).cast("int") for name in names])

    named = F.transform("header", lambda name, i: F.struct(name.alias("party"), i.alias("pos")))
    return F.struct(
        places(NUMERIC_COLUMNS).alias("numbers"),
        places(TEXT_COLUMNS).alias("texts"),
        F.filter(named, lambda c: c["party"].isin(NUMERIC_COLUMNS)).alias("numeric"),
        F.filter(named, lambda c: ~c["party"].isin(FIXED_COLUMNS)).alias("parties"),
    )


def data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Each data row with the header of its block: ``(download_id, sheet, row_no, cells, header, layout)``.

    Rows before the first header, header rows, rows with no cells and rows whose
    first cell is NULL or empty are not data.
    """
    rows = sheet_rows
    first = _first_cell()
    headers = rows.filter(first == HEADER_MARK).select(
        *SHEET, F.col("row_no").alias("h_row"), F.col("cells").alias("header")
    ).withColumn("layout", _layout())
    w = Window.partitionBy(*SHEET).orderBy("h_row")
    last_row = rows.groupBy(*SHEET).agg(F.max("row_no").alias("_last"))
    intervals = headers.withColumn("h_end", F.lead("h_row").over(w)).join(last_row, SHEET, "inner")
    top = F.coalesce(F.col("h_end") - 1, F.col("_last"))
    buckets = intervals.withColumn(
        "bucket",
        F.explode(F.sequence(F.floor(F.col("h_row") / BUCKET_ROWS), F.floor(F.greatest(top, F.col("h_row")) / BUCKET_ROWS))),
    ).drop("_last")
    data = rows.filter(
        (F.size("cells") > 0) & first.isNotNull() & (first != "") & (first != HEADER_MARK)
    ).withColumn("bucket", F.floor(F.col("row_no") / BUCKET_ROWS))
    joined = data.join(buckets, [*SHEET, "bucket"], "inner").filter(
        (F.col("row_no") > F.col("h_row")) & (F.col("h_end").isNull() | (F.col("row_no") < F.col("h_end")))
    )
    return joined.select(*SHEET, "row_no", "cells", "header", "layout")


def split_header_blocks(sheet_rows: DataFrame) -> DataFrame:
    """Names every data cell by its block's header, by position; unnamed positions give no row."""
    rows = data_rows(sheet_rows)
    named = rows.select(*SHEET, "row_no", "cells", F.posexplode("header").alias("pos", "column_name"))
    return named.filter(F.col("column_name").isNotNull()).select(
        *SHEET,
        "row_no",
        "column_name",
        F.try_element_at(F.col("cells"), F.col("pos") + 1).alias("value"),
    )


def named_cell(name: str) -> Column:
    """The data row's cell under the first header cell called ``name``, a fixed column (NULL when there is none)."""
    kind, names = ("numbers", NUMERIC_COLUMNS) if name in NUMERIC_COLUMNS else ("texts", TEXT_COLUMNS)
    return F.get("cells", F.get(f"layout.{kind}", F.lit(names.index(name))))


def cells_at(places: str) -> Column:
    """The data row's filled cells at ``places`` of its layout, with their column names in ``party``."""
    found = F.transform(places, lambda c: F.struct(c["party"].alias("party"), c["pos"].alias("pos"), F.get("cells", c["pos"]).alias("value")))
    return F.filter(found, lambda c: c["value"].isNotNull())


def with_contest(df: DataFrame, contests: DataFrame) -> DataFrame:
    """Adds ``contest``: the registry slug of the sheet's title, else the title slugged."""
    return df.withColumn("contest", F.coalesce(registry(contests).slug_of_sheet("sheet"), slugify("sheet")))


def split_turnout_votes(sheet_rows: DataFrame, contests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fixed-schema turnout rows and long party-vote rows from the sheets.

    Numbers are whole numbers (``12.0`` is 12); a missing or unreadable cell is NULL.
    Returns ``(turnout, votes)``.
    """
    rows = parse_sheets(sheet_rows, contests)
    return turnout_fields(rows), party_cells(rows)


def _number(name: str) -> Column:
    """A parsed row's number under the fixed column ``name``."""
    return F.get("numbers", F.lit(NUMERIC_COLUMNS.index(name)))


def turnout_fields(parsed: DataFrame) -> DataFrame:
    """The fixed-schema turnout row of each parsed data row; a missing or unreadable number is NULL."""
    return parsed.select(
        "download_id",
        "contest",
        "sheet",
        "row_no",
        *[_number(src).try_cast(kind).alias(out) for out, src, kind in TURNOUT_FIELDS],
    )


def party_cells(parsed: DataFrame) -> DataFrame:
    """One row per parsed data row and non-NULL party cell: party = header name, votes as a whole number."""
    cells = parsed.select("download_id", "contest", "sheet", "row_no", _number("CodigoMesa").alias("table_id"), F.inline("parties"))
    return cells.withColumn("column_pos", (F.col("pos") + 1).cast("int")).select(
        "download_id", "contest", "sheet", "row_no", "table_id", "party", "column_pos", "value", "votes"
    )


def parse_sheets(sheet_rows: DataFrame, contests: DataFrame) -> DataFrame:
    """Data rows with their contest and the cells every tally table is cut from, so that several tables need each cell read once.

    ``numbers`` and ``texts`` hold the cells under ``NUMERIC_COLUMNS`` and ``TEXT_COLUMNS``,
    ``unreadable`` those that should be whole numbers but are not, and ``parties`` the party cells.
    """
    rows = with_contest(data_rows(sheet_rows), contests)
    return rows.select(
        *SHEET,
        "row_no",
        "contest",
        F.transform("layout.numbers", lambda place: whole_number(F.get("cells", place))).alias("numbers"),
        F.transform("layout.texts", lambda place: F.get("cells", place)).alias("texts"),
        F.filter(cells_at("layout.numeric"), lambda c: ~c["value"].rlike(WHOLE_NUMBER)).alias("unreadable"),
        F.transform(cells_at("layout.parties"), lambda c: c.withField("votes", whole_number(c["value"]))).alias("parties"),
    )


def ingest_tally_sheets(
    sheet_rows: DataFrame, good: DataFrame, contests: DataFrame, parsed: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Parses the sheets of good downloads into turnout, vote and quarantine tables.

    ``good`` holds ``(download_id, round, dept, as_of)`` of usable downloads.
    Rows with a code or count that is not a whole number are quarantined with a
    reason instead of failing the job: one row per unreadable cell, with the
    column in ``party``. ``parsed`` may hold
    :func:`parse_sheets` of those rows already, stored once for several writers.
    """
    if parsed is None:
        rows = sheet_rows.join(good.select("download_id"), "download_id", "left_semi")
        parsed = parse_sheets(rows, contests)
    meta = good.select("download_id", "round", "dept", "as_of")
    cells = party_cells(parsed).join(meta, "download_id", "inner")
    reason = F.when(F.col("table_id").isNull(), F.lit("bad_table_code")).when(
        F.col("votes").isNull(), F.lit("bad_count")
    )
    cells = cells.withColumn("reason", reason)
    votes = cells.filter(F.col("reason").isNull()).select(
        "download_id", "round", "dept", "contest", "table_id", "party", "column_pos", "votes"
    )
    quarantine = cells.filter(F.col("reason").isNotNull()).select(
        "download_id", "round", "dept", "contest", "sheet", "row_no", "party", "value", "reason"
    )
    place = ["download_id", "round", "dept", "contest"]
    fixed = parsed.join(meta, "download_id", "inner")
    turnout = fixed.filter(F.size("unreadable") == 0).select(
        *place,
        "as_of",
        *[(_number(c) if c in NUMERIC_COLUMNS else F.get("texts", F.lit(TEXT_COLUMNS.index(c)))).alias(c) for c in FIXED_COLUMNS],
    )
    bad_turnout = fixed.select(*place, "sheet", "row_no", F.inline("unreadable")).drop("pos").withColumn(
        "reason", F.when(F.col("party").startswith("Codigo"), F.lit("bad_code")).otherwise(F.lit("bad_count"))
    )
    return {"turnout": turnout, "votes": votes, "quarantine": quarantine.unionByName(bad_turnout)}


# Reference SQL (DuckDB) of the sheet parsing: each data row meets the nearest
# header above it with an as-of join.
SHEET_BLOCKS_SQL = """
WITH r AS (SELECT DISTINCT download_id, sheet, row_no, cells FROM sheet_rows),
h AS (SELECT download_id, sheet, row_no AS h_row, cells AS header FROM r WHERE cells[1] = 'CodigoMesa'),
d AS (SELECT * FROM r WHERE len(cells) > 0 AND cells[1] IS NOT NULL AND cells[1] <> ''
                        AND cells[1] <> 'CodigoMesa'),
dh AS (SELECT d.download_id, d.sheet, d.row_no, d.cells, h.header
       FROM d ASOF JOIN h ON d.download_id = h.download_id AND d.sheet = h.sheet AND d.row_no > h.h_row),
reg AS (SELECT sheet_title, min(slug) AS slug FROM contest_registry GROUP BY sheet_title),
named AS (
  SELECT dh.*, coalesce(reg.slug, trim(regexp_replace(lower(strip_accents(dh.sheet)), '[^a-z0-9]+', '-', 'g'), '-'))
           AS contest
  FROM dh LEFT JOIN reg ON reg.sheet_title = dh.sheet)
"""

SPLIT_HEADER_BLOCKS_SQL = SHEET_BLOCKS_SQL + """
, cells AS (SELECT download_id, sheet, row_no, header, cells, unnest(range(1, len(header) + 1)) AS pos FROM dh)
SELECT download_id, sheet, row_no, header[pos] AS column_name, cells[pos] AS value
FROM cells WHERE header[pos] IS NOT NULL
"""


def _whole(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({expr}), '^[+-]?[0-9]+(\\.0*)?$') "
        f"THEN TRY_CAST(regexp_extract(trim({expr}), '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def _field(name: str) -> str:
    return f"CASE WHEN list_position(header, '{name}') > 0 THEN cells[list_position(header, '{name}')] END"


SPLIT_TURNOUT_VOTES_SQL = SHEET_BLOCKS_SQL + """
SELECT download_id, contest, """ + ",\n       ".join(
    f"TRY_CAST({_whole(_field(src))} AS {'BIGINT' if kind == 'long' else 'INTEGER'}) AS {out}" for out, src, kind in TURNOUT_FIELDS
) + """
FROM named
"""

INGEST_TALLY_SHEETS_SQL = SHEET_BLOCKS_SQL + """
, good AS (SELECT DISTINCT download_id, round, dept FROM tally_downloads
           WHERE error IS NULL AND (archivo_len IS NOT NULL OR data_archivo_len IS NOT NULL)),
cells AS (SELECT named.*, unnest(range(1, len(header) + 1)) AS pos FROM named
          WHERE download_id IN (SELECT download_id FROM good)),
party AS (
  SELECT c.download_id, g.round, g.dept, c.contest, """ + _whole(_field("CodigoMesa")) + """ AS table_id,
         c.header[c.pos] AS party, """ + _whole("c.cells[c.pos]") + """ AS votes
  FROM cells c JOIN good g USING (download_id)
  WHERE c.header[c.pos] IS NOT NULL AND c.cells[c.pos] IS NOT NULL
    AND c.header[c.pos] NOT IN (""" + ", ".join(f"'{c}'" for c in FIXED_COLUMNS) + """))
SELECT download_id, round, dept, contest, table_id, party, votes FROM party
WHERE table_id IS NOT NULL AND votes IS NOT NULL
"""
