"""Turnout roll-ups: polling tables to venues and scopes, and the rates derived from them.

All roll-ups are ``groupBy`` aggregations, so Spark combines partial sums on the
map side; a municipality holding a large share of all polling tables costs
one partial row per map task, not one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import ratio
from tallyspark.operators.clean import K, with_scope

SUMMED = ["registered", "valid_reported", "blank_votes", "null_votes", "cast_votes"]


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)


def venue_turnout(turnout: DataFrame) -> DataFrame:
    """Venue rows from cleaned turnout: summed counts, polling tables, first names and municipality.

    Names are the smallest non-null value by code point; the municipality the
    smallest key when a venue's rows disagree. Names that the turnout lacks are left out.
    """
    return turnout.groupBy(*K, "venue_id").agg(
        F.min("muni_id").alias("muni_id"),
        *[F.min(name).alias(name) for name in ("venue_name", "loc_name") if name in turnout.columns],
        *[_sum0(c) for c in SUMMED],
        F.count(F.lit(1)).alias("polling_tables"),
    )


def venue_valid(votes: DataFrame) -> DataFrame:
    """Each venue's valid votes: the sum of its counted party votes."""
    return votes.groupBy(*K, "venue_id").agg(F.sum("votes").cast("long").alias("valid_votes"))


def with_valid(venues: DataFrame, votes: DataFrame) -> DataFrame:
    """Venue turnout with ``valid_votes`` from the party votes, 0 when there are none."""
    return venues.join(venue_valid(votes), [*K, "venue_id"], "left").withColumn(
        "valid_votes", F.coalesce("valid_votes", F.lit(0)).cast("long")
    )


def attach_scope(venues: DataFrame, contests: DataFrame) -> DataFrame:
    """Each venue's contest scope: its municipality (from turnout) or its department."""
    return with_scope(venues, contests)


def reconcile_valid(venues: DataFrame, votes: DataFrame) -> DataFrame:
    """Valid votes replaced by the party sum, the valid rate recomputed, and mismatches flagged."""
    df = with_valid(venues, votes)
    return df.select(
        *K,
        "venue_id",
        "valid_reported",
        "valid_votes",
        "cast_votes",
        ratio("valid_votes", "cast_votes").alias("valid_rate"),
        (F.col("valid_votes") != F.col("valid_reported")).alias("mismatch"),
    )


def scope_turnout(venues: DataFrame, votes: DataFrame, contests: DataFrame) -> DataFrame:
    """Five counts per contest scope; the valid rate is a ratio of sums, not a mean of rates."""
    df = attach_scope(with_valid(venues, votes), contests)
    agg = df.groupBy(*K, "scope_id").agg(
        *[_sum0(c) for c in ["registered", "valid_votes", "blank_votes", "null_votes", "cast_votes"]]
    )
    return agg.withColumn("valid_rate", ratio("valid_votes", "cast_votes"))


def ballot_rates(venues: DataFrame, votes: DataFrame) -> DataFrame:
    """Blank, null and invalid rates per venue; the base falls back to valid + blank + null when cast is 0."""
    df = with_valid(venues, votes)
    base = F.when(F.col("cast_votes") == 0, F.col("valid_votes") + F.col("blank_votes") + F.col("null_votes")).otherwise(
        F.col("cast_votes")
    )
    df = df.withColumn("_base", base)
    return df.select(
        *K,
        "venue_id",
        ratio("blank_votes", "_base").alias("blank_rate"),
        ratio("null_votes", "_base").alias("null_rate"),
        F.when(F.col("_base") == 0, F.lit(0.0))
        .otherwise(F.lit(1.0) - ratio("valid_votes", "_base"))
        .alias("invalid_rate"),
    )


LEVELS = ("venue", "municipality", "province", "department")


def level_units(df: DataFrame) -> DataFrame:
    """Expands each row to one row per level of the hierarchy with its ``unit_id``."""
    units = F.array(
        F.struct(F.lit("venue").alias("level"), F.col("venue_id").alias("unit_id")),
        F.struct(F.lit("municipality").alias("level"), F.col("muni_id").alias("unit_id")),
        F.struct(
            F.lit("province").alias("level"),
            (F.col("dept").cast("long") * 100 + F.col("prov")).cast("string").alias("unit_id"),
        ),
        F.struct(F.lit("department").alias("level"), F.col("dept").cast("string").alias("unit_id")),
    )
    return df.withColumn("_unit", F.explode(units)).select("*", "_unit.level", "_unit.unit_id").drop("_unit")


def turnout_by_level(turnout: DataFrame, votes: DataFrame) -> DataFrame:
    """Registered, cast and valid votes at venue, municipality, province and department level in one pass.

    Valid votes count only polling tables that have a turnout row, so every level
    has the same totals.
    """
    table_valid = votes.groupBy(*K, "table_id").agg(F.sum("votes").alias("table_valid"))
    tables = turnout.select(*K, "table_id", "venue_id", "muni_id", "prov", "registered", "cast_votes").join(
        table_valid, [*K, "table_id"], "left"
    )
    agg = level_units(tables).groupBy(*K, "level", "unit_id").agg(
        _sum0("registered"), _sum0("cast_votes"), F.coalesce(F.sum("table_valid"), F.lit(0)).cast("long").alias("valid_votes")
    )
    return agg.withColumn("participation", ratio("cast_votes", "registered"))


# Reference SQL (DuckDB) of the turnout queries, after the cleaned-table prefix.
VENUE_TURNOUT_SQL = """
SELECT round, dept, contest, venue_id, muni_id, venue_name, loc_name, registered, valid_reported,
       blank_votes, null_votes, cast_votes, polling_tables
FROM vt
"""

RECONCILE_VALID_SQL = """
SELECT round, dept, contest, venue_id, valid_reported, coalesce(vv.valid_votes, 0) AS valid_votes, cast_votes,
       CASE WHEN cast_votes = 0 THEN 0.0 ELSE coalesce(vv.valid_votes, 0) / cast_votes END AS valid_rate,
       coalesce(vv.valid_votes, 0) <> valid_reported AS mismatch
FROM vt LEFT JOIN vv USING (round, dept, contest, venue_id)
"""

ATTACH_SCOPE_SQL = """
SELECT round, dept, contest, venue_id, reg.scope_level,
       CASE WHEN reg.scope_level = 'municipio' THEN muni_id ELSE CAST(dept AS VARCHAR) END AS scope_id
FROM vt JOIN reg ON vt.contest = reg.slug
"""

SCOPE_TURNOUT_SQL = """
SELECT round, dept, contest, scope_id,
       CAST(sum(registered) AS BIGINT) AS registered, CAST(sum(valid_votes) AS BIGINT) AS valid_votes,
       CAST(sum(blank_votes) AS BIGINT) AS blank_votes, CAST(sum(null_votes) AS BIGINT) AS null_votes,
       CAST(sum(cast_votes) AS BIGINT) AS cast_votes,
       CASE WHEN sum(cast_votes) = 0 THEN 0.0 ELSE sum(valid_votes) / sum(cast_votes) END AS valid_rate
FROM (
  SELECT vt.*, coalesce(vv.valid_votes, 0) AS valid_votes,
         CASE WHEN reg.scope_level = 'municipio' THEN vt.muni_id ELSE CAST(vt.dept AS VARCHAR) END AS scope_id
  FROM vt LEFT JOIN vv USING (round, dept, contest, venue_id) JOIN reg ON vt.contest = reg.slug)
GROUP BY ALL
"""

BALLOT_RATES_SQL = """
SELECT round, dept, contest, venue_id,
       CASE WHEN base = 0 THEN 0.0 ELSE blank_votes / base END AS blank_rate,
       CASE WHEN base = 0 THEN 0.0 ELSE null_votes / base END AS null_rate,
       CASE WHEN base = 0 THEN 0.0 ELSE 1 - valid_votes / base END AS invalid_rate
FROM (
  SELECT vt.*, coalesce(vv.valid_votes, 0) AS valid_votes,
         CASE WHEN cast_votes = 0 THEN coalesce(vv.valid_votes, 0) + blank_votes + null_votes ELSE cast_votes END AS base
  FROM vt LEFT JOIN vv USING (round, dept, contest, venue_id))
"""

TURNOUT_BY_LEVEL_SQL = """
, tv AS (SELECT round, dept, contest, table_id, sum(votes) AS tvalid FROM vc GROUP BY ALL),
tt AS (SELECT tc.*, tv.tvalid FROM tc LEFT JOIN tv USING (round, dept, contest, table_id)),
units AS (
  SELECT round, dept, contest, 'venue' AS level, venue_id AS unit_id, registered, cast_votes, tvalid FROM tt
  UNION ALL SELECT round, dept, contest, 'municipality', muni_id, registered, cast_votes, tvalid FROM tt
  UNION ALL SELECT round, dept, contest, 'province', CAST(CAST(dept AS BIGINT) * 100 + prov AS VARCHAR),
                   registered, cast_votes, tvalid FROM tt
  UNION ALL SELECT round, dept, contest, 'department', CAST(dept AS VARCHAR), registered, cast_votes, tvalid FROM tt)
SELECT round, dept, contest, level, unit_id,
       CAST(coalesce(sum(registered), 0) AS BIGINT) AS registered,
       CAST(coalesce(sum(cast_votes), 0) AS BIGINT) AS cast_votes,
       CAST(coalesce(sum(tvalid), 0) AS BIGINT) AS valid_votes,
       CASE WHEN coalesce(sum(registered), 0) = 0 THEN 0.0 ELSE coalesce(sum(cast_votes), 0) / sum(registered) END
         AS participation
FROM units GROUP BY ALL
"""
