"""Past elections: the process catalogue and pipe-separated results files.

Files differ in which administrative columns they carry, so each line is
paired with its own file's header by position: the header is split once per
file and joined to that file's lines on ``file_id`` (one header per file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import clean_line, whole_number

# Administrative levels a results file may carry, in reporting order.
LEVELS = ["PAIS", "DEPARTAMENTO", "PROVINCIA", "MUNICIPIO", "CIRCUNSCRIPCION", "RECINTO", "MESA"]
ADMIN_NAMES = [f"{kind} {lvl}" for lvl in LEVELS for kind in ("Codigo", "Nombre")]


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """One row per subprocess with its category's and process's fields; childless parents give no row."""
    procs = catalog.select(
        "id_agrupacion_proceso", "nom_agrupacion_proceso", F.explode("proceso_electorals").alias("p")
    )
    subs = procs.select(
        "id_agrupacion_proceso",
        "nom_agrupacion_proceso",
        F.col("p.id_proceso_electoral").alias("id_proceso_electoral"),
        F.col("p.nombre_proceso_electoral").alias("nombre_proceso_electoral"),
        F.explode("p.sub_procesos").alias("s"),
    )
    return subs.select(
        "id_agrupacion_proceso",
        "nom_agrupacion_proceso",
        "id_proceso_electoral",
        "nombre_proceso_electoral",
        F.col("s.id_sub_proceso").alias("id_sub_proceso"),
        F.col("s.nom_sub_proceso").alias("nom_sub_proceso"),
    )


def filter_catalog(flat: DataFrame, category: int) -> DataFrame:
    """One category's subprocesses, projected to id, name and process name."""
    return flat.filter(F.col("id_agrupacion_proceso") == category).select(
        "id_sub_proceso", "nom_sub_proceso", "nombre_proceso_electoral"
    )


def catalog_counts(flat: DataFrame) -> DataFrame:
    """Exact distinct numbers of categories, processes and subprocesses."""
    return flat.agg(
        F.countDistinct("id_agrupacion_proceso").alias("categories"),
        F.countDistinct("id_proceso_electoral").alias("processes"),
        F.countDistinct("id_sub_proceso").alias("subprocesses"),
    )


def subprocess_labels(flat: DataFrame) -> DataFrame:
    """Year (last word of the process name) and store name of each subprocess."""
    one = flat.groupBy("id_sub_proceso").agg(
        F.min(F.struct("id_proceso_electoral", "nombre_proceso_electoral", "nom_sub_proceso")).alias("_s")
    )
    year = F.element_at(F.split(F.trim(F.col("_s.nombre_proceso_electoral")), r"\s+"), -1).try_cast("int")
    name = F.regexp_replace(F.lower(F.col("_s.nom_sub_proceso")), " ", "_")
    return one.select(F.col("id_sub_proceso").alias("subprocess_id"), year.alias("year"), name.alias("subprocess"))


def _fields(line: Column) -> Column:
    return F.split(clean_line(line), r"\|", -1)


def file_headers(lines: DataFrame) -> DataFrame:
    """Each file's trimmed header fields and what they say about the file."""
    head = lines.filter(F.col("line_no") == 0).dropDuplicates(["file_id"])
    head = head.select("file_id", "subprocess_id", F.transform(_fields(F.col("line")), lambda c: F.trim(c)).alias("header"))
    admin = F.array(*[F.lit(n) for n in ADMIN_NAMES])
    has_admin = F.exists("header", lambda c: F.array_contains(admin, c))
    levels = F.filter(
        F.array(*[F.lit(lvl) for lvl in LEVELS]), lambda lvl: F.array_contains(F.col("header"), F.concat(F.lit("Codigo "), lvl))
    )
    options = F.size(F.filter("header", lambda c: ~F.array_contains(admin, c)))
    return head.select(
        "file_id",
        "subprocess_id",
        "header",
        F.when(has_admin, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        levels.alias("levels"),
        options.alias("options"),
    )


def read_historical(lines: DataFrame) -> DataFrame:
    """Per file: ``ok`` or ``failed``, the levels it carries, its option columns and data lines."""
    heads = file_headers(lines)
    counts = lines.filter(F.col("line_no") > 0).groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"))
    ok = F.col("status") == "ok"
    return heads.join(counts, "file_id", "left").select(
        "file_id",
        "subprocess_id",
        "status",
        F.when(ok, F.col("levels")).otherwise(F.array().cast("array<string>")).alias("levels"),
        F.when(ok, F.col("options")).otherwise(F.lit(0)).cast("long").alias("options"),
        F.when(ok, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("data_lines"),
    )


def unpivot_options(lines: DataFrame, require_code: bool = False) -> DataFrame:
    """Wide past-results lines to long rows: one per line and non-empty option field.

    Files without an administrative header are skipped; with ``require_code``
    also files with no ``Codigo`` column. ``option_pos`` is the option's column.
    """
    heads = file_headers(lines).filter(F.col("status") == "ok")
    if require_code:
        heads = heads.filter(F.size("levels") > 0)
    data = lines.filter(F.col("line_no") > 0).select("file_id", "line_no", _fields(F.col("line")).alias("fields"))
    df = data.join(heads.select("file_id", "header"), "file_id", "inner")

    def code_of(name: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name))
        return F.when(pos > 0, F.trim(F.try_element_at(F.col("fields"), pos.cast("int"))))

    admin = F.array(*[F.lit(n) for n in ADMIN_NAMES])
    df = df.select(
        "file_id",
        "line_no",
        "fields",
        code_of("Codigo DEPARTAMENTO").alias("dept_code"),
        code_of("Codigo MUNICIPIO").alias("muni_code"),
        F.posexplode("header").alias("pos", "option"),
    ).filter(~F.array_contains(admin, F.col("option")))
    value = F.trim(F.try_element_at(F.col("fields"), F.col("pos") + 1))
    df = df.withColumn("_v", value).filter(F.col("_v").isNotNull() & (F.col("_v") != ""))
    return df.select(
        "file_id",
        "line_no",
        "option",
        whole_number("_v").alias("votes"),
        "dept_code",
        "muni_code",
        (F.col("pos") + 1).cast("int").alias("option_pos"),
    )


def history_winners(long: DataFrame) -> DataFrame:
    """Winner and winning share of every line and every municipality of each file with a positive total."""
    units = F.array(
        F.struct(F.lit("line").alias("level"), F.col("line_no").cast("string").alias("unit_id")),
        F.struct(F.lit("municipality").alias("level"), F.col("muni_code").alias("unit_id")),
    )
    df = long.filter(F.col("votes").isNotNull()).withColumn("_u", F.explode(units))
    df = df.select("file_id", "_u.level", "_u.unit_id", "option", "option_pos", "votes").filter(
        F.col("unit_id").isNotNull() & (F.col("unit_id") != "")
    )
    per_option = df.groupBy("file_id", "level", "unit_id", "option").agg(
        F.sum("votes").alias("votes"), F.min("option_pos").alias("option_pos")
    )
    agg = per_option.groupBy("file_id", "level", "unit_id").agg(
        F.sum("votes").cast("long").alias("total"),
        F.min(F.struct((-F.col("votes")).alias("neg"), "option_pos", "option")).alias("_b"),
    )
    return agg.filter(F.col("total") > 0).select(
        "file_id",
        "level",
        "unit_id",
        F.col("_b.option").alias("winner"),
        (-F.col("_b.neg")).cast("long").alias("winner_votes"),
        "total",
        (-F.col("_b.neg") / F.col("total")).alias("winner_share"),
    )


def past_results(lines: DataFrame, flat_catalog: DataFrame) -> DataFrame:
    """Long past results with the year and subprocess name of their catalogue entry."""
    long = unpivot_options(lines, require_code=True)
    files = lines.select("file_id", "subprocess_id").dropDuplicates(["file_id"])
    labels = subprocess_labels(flat_catalog)
    return long.join(files, "file_id", "left").join(labels, "subprocess_id", "left").select(
        "file_id", "line_no", "option", "votes", "dept_code", "muni_code", "year", "subprocess"
    )


def partition_report(long: DataFrame) -> DataFrame:
    """What each ``(year, subprocess)`` partition holds: rows, files, options and votes."""
    return long.groupBy("year", "subprocess").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("file_id").alias("files"),
        F.countDistinct("option").alias("options"),
        F.sum("votes").cast("long").alias("votes"),
    )


# Reference SQL (DuckDB) of the catalogue and past-results queries.
FLATTEN_CATALOG_SQL = """
WITH p AS (SELECT id_agrupacion_proceso, nom_agrupacion_proceso, unnest(proceso_electorals) AS p FROM process_catalog),
s AS (SELECT id_agrupacion_proceso, nom_agrupacion_proceso, p.id_proceso_electoral AS id_proceso_electoral,
             p.nombre_proceso_electoral AS nombre_proceso_electoral, unnest(p.sub_procesos) AS s FROM p)
SELECT id_agrupacion_proceso, nom_agrupacion_proceso, id_proceso_electoral, nombre_proceso_electoral,
       s.id_sub_proceso AS id_sub_proceso, s.nom_sub_proceso AS nom_sub_proceso
FROM s
"""

FILTER_CATALOG_SQL = f"""
SELECT id_sub_proceso, nom_sub_proceso, nombre_proceso_electoral FROM ({FLATTEN_CATALOG_SQL})
WHERE id_agrupacion_proceso = 1
"""

CATALOG_COUNTS_SQL = f"""
SELECT CAST(count(DISTINCT id_agrupacion_proceso) AS BIGINT) AS categories,
       CAST(count(DISTINCT id_proceso_electoral) AS BIGINT) AS processes,
       CAST(count(DISTINCT id_sub_proceso) AS BIGINT) AS subprocesses
FROM ({FLATTEN_CATALOG_SQL})
"""

HISTORY_FILES_SQL = """
WITH l AS (SELECT DISTINCT file_id, subprocess_id, line_no, regexp_replace(line, '\\r+$', '') AS line FROM history_lines),
h AS (SELECT file_id, subprocess_id, list_transform(string_split(line, '|'), lambda x: trim(x)) AS header
      FROM l WHERE line_no = 0),
admin AS (SELECT unnest(['PAIS', 'DEPARTAMENTO', 'PROVINCIA', 'MUNICIPIO', 'CIRCUNSCRIPCION', 'RECINTO', 'MESA']) AS lvl,
                 unnest([1, 2, 3, 4, 5, 6, 7]) AS ord),
names AS (SELECT 'Codigo ' || lvl AS name FROM admin UNION ALL SELECT 'Nombre ' || lvl FROM admin),
nl AS (SELECT list(name) AS name_list FROM names),
hs AS (
  SELECT h.*,
         len(list_filter(header, lambda x: list_contains(name_list, x))) > 0 AS ok,
         len(list_filter(header, lambda x: NOT list_contains(name_list, x))) AS n_options
  FROM h, nl)
"""

READ_HISTORICAL_SQL = HISTORY_FILES_SQL + """
, lv AS (
  SELECT file_id, list(lvl ORDER BY ord) AS levels FROM hs, admin
  WHERE list_contains(header, 'Codigo ' || lvl) GROUP BY file_id),
dl AS (SELECT file_id, count(*) AS n FROM l WHERE line_no > 0 GROUP BY file_id)
SELECT hs.file_id, hs.subprocess_id, CASE WHEN ok THEN 'ok' ELSE 'failed' END AS status,
       CASE WHEN ok THEN coalesce(lv.levels, []) ELSE [] END AS levels,
       CAST(CASE WHEN ok THEN n_options ELSE 0 END AS BIGINT) AS options,
       CAST(CASE WHEN ok THEN coalesce(dl.n, 0) ELSE 0 END AS BIGINT) AS data_lines
FROM hs LEFT JOIN lv USING (file_id) LEFT JOIN dl USING (file_id)
"""

UNPIVOT_OPTIONS_SQL = HISTORY_FILES_SQL + """
, d AS (SELECT l.file_id, l.line_no, string_split(l.line, '|') AS fields, hs.header
        FROM l JOIN hs USING (file_id) WHERE hs.ok AND l.line_no > 0),
cells AS (
  SELECT file_id, line_no, header, fields, unnest(range(1, len(header) + 1)) AS pos FROM d),
named AS (
  SELECT file_id, line_no, header[pos] AS option, trim(fields[pos]) AS v,
         CASE WHEN list_position(header, 'Codigo DEPARTAMENTO') > 0
              THEN trim(fields[list_position(header, 'Codigo DEPARTAMENTO')]) END AS dept_code,
         CASE WHEN list_position(header, 'Codigo MUNICIPIO') > 0
              THEN trim(fields[list_position(header, 'Codigo MUNICIPIO')]) END AS muni_code,
         pos
  FROM cells)
SELECT file_id, line_no, option,
       CASE WHEN regexp_matches(v, '^[+-]?[0-9]+(\\.0*)?$') THEN CAST(regexp_extract(v, '^([+-]?[0-9]+)', 1) AS BIGINT) END
         AS votes,
       dept_code, muni_code
FROM named WHERE option NOT IN (SELECT name FROM names) AND v IS NOT NULL AND v <> ''
"""

HISTORY_WINNERS_SQL = HISTORY_FILES_SQL + """
, d AS (SELECT l.file_id, l.line_no, string_split(l.line, '|') AS fields, hs.header
        FROM l JOIN hs USING (file_id) WHERE hs.ok AND l.line_no > 0),
cells AS (SELECT file_id, line_no, header, fields, unnest(range(1, len(header) + 1)) AS pos FROM d),
named AS (
  SELECT file_id, line_no, header[pos] AS option, pos, trim(fields[pos]) AS v,
         CASE WHEN list_position(header, 'Codigo MUNICIPIO') > 0
              THEN trim(fields[list_position(header, 'Codigo MUNICIPIO')]) END AS muni_code
  FROM cells),
long AS (
  SELECT file_id, line_no, option, pos, muni_code,
         CASE WHEN regexp_matches(v, '^[+-]?[0-9]+(\\.0*)?$') THEN CAST(regexp_extract(v, '^([+-]?[0-9]+)', 1) AS BIGINT) END
           AS votes
  FROM named WHERE option NOT IN (SELECT name FROM names) AND v IS NOT NULL AND v <> ''),
units AS (
  SELECT file_id, 'line' AS level, CAST(line_no AS VARCHAR) AS unit_id, option, pos, votes FROM long WHERE votes IS NOT NULL
  UNION ALL
  SELECT file_id, 'municipality', muni_code, option, pos, votes FROM long
  WHERE votes IS NOT NULL AND muni_code IS NOT NULL AND muni_code <> ''),
per AS (SELECT file_id, level, unit_id, option, min(pos) AS pos, sum(votes) AS votes FROM units GROUP BY ALL),
ranked AS (
  SELECT *, sum(votes) OVER (PARTITION BY file_id, level, unit_id) AS total,
         row_number() OVER (PARTITION BY file_id, level, unit_id ORDER BY votes DESC, pos, option) AS rn FROM per)
SELECT file_id, level, unit_id, option AS winner, CAST(votes AS BIGINT) AS winner_votes, CAST(total AS BIGINT) AS total,
       votes / total AS winner_share
FROM ranked WHERE rn = 1 AND total > 0
"""

PAST_RESULTS_SQL = HISTORY_FILES_SQL + """
, coded AS (SELECT file_id FROM hs, nl WHERE ok AND len(list_filter(header, lambda x: starts_with(x, 'Codigo ')
            AND list_contains(name_list, x))) > 0),
d AS (SELECT l.file_id, l.line_no, string_split(l.line, '|') AS fields, hs.header, hs.subprocess_id
      FROM l JOIN hs USING (file_id) WHERE l.file_id IN (SELECT file_id FROM coded) AND l.line_no > 0),
cells AS (SELECT *, unnest(range(1, len(header) + 1)) AS pos FROM d),
named AS (
  SELECT file_id, line_no, subprocess_id, header[pos] AS option, trim(fields[pos]) AS v,
         CASE WHEN list_position(header, 'Codigo DEPARTAMENTO') > 0
              THEN trim(fields[list_position(header, 'Codigo DEPARTAMENTO')]) END AS dept_code,
         CASE WHEN list_position(header, 'Codigo MUNICIPIO') > 0
              THEN trim(fields[list_position(header, 'Codigo MUNICIPIO')]) END AS muni_code
  FROM cells),
flat AS (""" + FLATTEN_CATALOG_SQL + """),
labels AS (
  SELECT id_sub_proceso AS subprocess_id,
         TRY_CAST(list_last(string_split_regex(trim(arg_min(nombre_proceso_electoral, id_proceso_electoral)), '\\s+'))
                  AS INTEGER) AS year,
         replace(lower(arg_min(nom_sub_proceso, id_proceso_electoral)), ' ', '_') AS subprocess
  FROM flat GROUP BY id_sub_proceso),
past AS (
  SELECT n.file_id, n.line_no, n.option,
         CASE WHEN regexp_matches(n.v, '^[+-]?[0-9]+(\\.0*)?$') THEN CAST(regexp_extract(n.v, '^([+-]?[0-9]+)', 1) AS BIGINT) END
           AS votes,
         n.dept_code, n.muni_code, labels.year, labels.subprocess
  FROM named n LEFT JOIN labels USING (subprocess_id)
  WHERE n.option NOT IN (SELECT name FROM names) AND n.v IS NOT NULL AND n.v <> '')
"""

LOAD_PAST_RESULTS_SQL = PAST_RESULTS_SQL + """
SELECT file_id, line_no, option, votes, dept_code, muni_code, year, subprocess FROM past
"""

WRITE_PARQUET_SQL = PAST_RESULTS_SQL + """
SELECT year, subprocess, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT file_id) AS BIGINT) AS files,
       CAST(count(DISTINCT option) AS BIGINT) AS options, CAST(sum(votes) AS BIGINT) AS votes
FROM past GROUP BY year, subprocess
"""
