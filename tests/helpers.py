"""Builders of small election tables for hand-computed test cases, and a result comparer."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

TURNOUT_SCHEMA = (
    "round int, dept int, contest string, prov int, prov_name string, sec int, muni_name string, loc long, "
    "loc_name string, venue int, venue_name string, table_id long, table_no int, registered long, "
    "valid_reported long, blank_votes long, null_votes long, cast_votes long, valid_real long, cast_real long"
)
VOTES_SCHEMA = (
    "round int, dept int, contest string, prov int, prov_name string, sec int, muni_name string, loc long, "
    "loc_name string, venue int, venue_name string, table_id long, table_no int, party string, ballot_pos int, "
    "votes long"
)
CONTESTS = [
    ("alcalde", "alcaldesaalcalde", "municipio", "AlcaldesaAlcalde", 1),
    ("gobernador", "gobernador-a", "departamento", "Gobernador(a)", 4),
]


def turnout_row(table_id, *, round=1, dept=1, contest="gobernador-a", prov=1, sec=1, loc=7, venue=1,
                registered=100, valid=80, blank=10, null=10, cast=100, muni_name="Muni", venue_name="Venue"):
    return (round, dept, contest, prov, "Prov", sec, muni_name, loc, "Loc", venue, venue_name, table_id, 1,
            registered, valid, blank, null, cast, valid, cast)


def vote_row(table_id, party, votes, pos, *, round=1, dept=1, contest="gobernador-a", prov=1, sec=1, loc=7, venue=1):
    return (round, dept, contest, prov, "Prov", sec, "Muni", loc, "Loc", venue, "Venue", table_id, 1, party, pos, votes)


def write_case(spark: SparkSession, folder: str, turnout=(), votes=(), departments=None, venue_layer=None) -> str:
    """Writes a small set of election tables as Parquet into ``folder`` and returns it."""
    spark.createDataFrame(list(turnout), TURNOUT_SCHEMA).write.parquet(os.path.join(folder, "mesa_turnout.parquet"))
    spark.createDataFrame(list(votes), VOTES_SCHEMA).write.parquet(os.path.join(folder, "mesa_votes.parquet"))
    spark.createDataFrame(CONTESTS, "contest string, slug string, scope_level string, sheet_title string, contest_order int").write.parquet(
        os.path.join(folder, "contest_registry.parquet")
    )
    depts = departments or [(1, "Alto Sumaj", None, None, None)]
    spark.createDataFrame(
        depts, "dept int, dept_name string, top_n int, finalist_first string, finalist_second string"
    ).write.parquet(os.path.join(folder, "departments.parquet"))
    layer = venue_layer or [(1, 7, 1, "Venue", '{"type":"Point","coordinates":[1.0,2.0]}')]
    spark.createDataFrame(layer, "feature_id long, id_loc long, reci int, nom_reci string, geometry string").write.parquet(
        os.path.join(folder, "venue_layer.parquet")
    )
    return folder


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (getattr(v, "ndim", 0) > 0 and hasattr(v, "tolist")):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        v = v.item()
    if type(v) is date:
        return datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def frame_rows(pdf) -> list[tuple]:
    out = []
    for r in pdf.itertuples(index=False):
        vals = []
        for x in r:
            if x is None or (getattr(x, "ndim", 0) == 0 and not isinstance(x, (str, bool, list, dict)) and _is_missing(x)):
                vals.append(None)
            elif hasattr(x, "to_pydatetime"):
                vals.append(x.to_pydatetime())
            else:
                vals.append(_norm(x))
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _is_missing(x) -> bool:
    try:
        import pandas as pd

        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False
