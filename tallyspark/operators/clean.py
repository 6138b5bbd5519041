"""Cleaning of landed tallies: registered contests, repeated rows, invalid counts, keys.

Every published figure starts from these tables. Nearly all rows differ, so looking
for copies where the rows are read would only hold them all in memory. They are
dealt out first, into more tasks the more rows there are, and each task removes
the copies among its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import muni_id, non_negative, venue_id

K = ["round", "dept", "contest"]
ADMIN = ["prov", "prov_name", "sec", "muni_name", "loc", "loc_name", "venue", "venue_name", "table_id", "table_no"]
COUNTS = ["registered", "valid_reported", "blank_votes", "null_votes", "cast_votes", "valid_real", "cast_real"]
REPORTED = COUNTS[:5]
TURNOUT_KEY = K + ["table_id"]
VOTES_KEY = K + ["table_id", "ballot_pos"]
NAMES = ("venue_name", "muni_name")
ROWS_PER_TASK = 500_000


class ContestRegistry:
    """The contest registry inlined as literal expressions.

    The registry is a fixed-size dimension (a handful of contests), so it is
    read once and turned into ``contest IN (...)`` filters, which Spark pushes
    into the Parquet scans, and literal maps for scope level and order, which
    need no join at all.
    """

    def __init__(self, contests: DataFrame):
        self.rows = contests.select("contest", "slug", "scope_level", "sheet_title", "contest_order").collect()
        self.slugs = sorted({r["slug"] for r in self.rows if r["slug"] is not None})

    def _lookup(self, field: str, col: str | Column, cast: str) -> Column:
        pairs = [(r["slug"], r[field]) for r in self.rows if r["slug"] is not None and r[field] is not None]
        if not pairs:
            return F.lit(None).cast(cast)
        mapping = F.create_map(*[F.lit(v) for kv in pairs for v in kv])
        key = F.col(col) if isinstance(col, str) else col
        return F.try_element_at(mapping, key).cast(cast)

    def registered(self, col: str = "contest") -> Column:
        return F.col(col).isin(self.slugs) if self.slugs else F.lit(False)

    def scope_level(self, col: str | Column = "contest") -> Column:
        return self._lookup("scope_level", col, "string")

    def contest_order(self, col: str | Column = "contest") -> Column:
        return self._lookup("contest_order", col, "int")

    def contest_name(self, col: str | Column = "contest") -> Column:
        return self._lookup("contest", col, "string")

    def slug_of_sheet(self, col: str | Column = "sheet") -> Column:
        pairs = [(r["sheet_title"], r["slug"]) for r in self.rows if r["sheet_title"] is not None and r["slug"]]
        if not pairs:
            return F.lit(None).cast("string")
        seen: dict = {}
        for title, slug in pairs:
            seen.setdefault(title, slug)
        mapping = F.create_map(*[F.lit(v) for kv in seen.items() for v in kv])
        return F.try_element_at(mapping, F.col(col) if isinstance(col, str) else col)


_REGISTRIES: WeakKeyDictionary[DataFrame, ContestRegistry] = WeakKeyDictionary()


def registry(contests: DataFrame | ContestRegistry) -> ContestRegistry:
    """The inlined registry of a contest table, read once per DataFrame."""
    if isinstance(contests, ContestRegistry):
        return contests
    if contests not in _REGISTRIES:
        _REGISTRIES[contests] = ContestRegistry(contests)
    return _REGISTRIES[contests]


def registered_only(df: DataFrame, contests: DataFrame | ContestRegistry) -> DataFrame:
    """Rows whose ``contest`` is a registered slug; the filter reaches the scan as ``contest IN (...)``."""
    return df.filter(registry(contests).registered())


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows in partitions by ``keys`` of about ``ROWS_PER_TASK`` each, so that a task's memory doesn't grow with the table.

    Later groupings whose columns include ``keys`` need no further shuffle.
    """
    return rows.repartition(_tasks(rows), *keys)


def ranged_out(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows in ranges of ``keys``, of about ``ROWS_PER_TASK`` each."""
    return rows.repartitionByRange(_tasks(rows), *keys)


def _tasks(rows: DataFrame) -> int:
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)


def distinct_turnout(turnout: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Identical repeated turnout rows once, over ``columns`` and the natural key, or whole rows.

    A ``distinct`` is a keys-only hash aggregation, so nothing is sorted. Every
    column it covers is read and shuffled.
    """
    if columns is not None:
        turnout = turnout.select(*TURNOUT_KEY, *[c for c in columns if c not in TURNOUT_KEY])
    return dealt_out(turnout, *TURNOUT_KEY).distinct()


def distinct_votes(votes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Identical repeated vote rows once, over ``columns`` (which must include the natural key) or whole rows."""
    if columns is not None:
        votes = votes.select(*columns, *[c for c in VOTES_KEY if c not in columns])
    return dealt_out(votes, *TURNOUT_KEY).distinct()


def clean_turnout(turnout: DataFrame, contests: DataFrame | None = None, names: Sequence[str] = NAMES) -> DataFrame:
    """Turnout of registered contests, once per polling table, negative counts as NULL, with keys.

    ``names`` are the name columns to keep. Text is most of a turnout row, so
    callers that need fewer names read and shuffle much less.
    """
    df = registered_only(turnout, contests) if contests is not None else turnout
    df = df.select(*TURNOUT_KEY, "prov", "sec", "loc", "venue", *names, *REPORTED, venue_id().alias("venue_id"))
    return dealt_out(df, *K, "venue_id").distinct().select(
        *TURNOUT_KEY,
        "prov",
        *names,
        *[non_negative(c).alias(c) for c in REPORTED],
        "venue_id",
        muni_id().alias("muni_id"),
    )


def counted_votes(votes: DataFrame, contests: DataFrame | None = None) -> DataFrame:
    """Vote rows of registered contests, once each, without NULL or negative counts, with keys.

    Only the columns the roll-ups need are kept, so the scan reads no names.
    """
    df = registered_only(votes, contests) if contests is not None else votes
    cols = [*K, "prov", "sec", "loc", "venue", "table_id", "party", "ballot_pos", "votes"]
    df = df.filter(F.col("votes") >= 0).select(*cols, venue_id().alias("venue_id"))
    return dealt_out(df, *K, "venue_id").distinct().select(
        *K, "prov", "sec", "table_id", "party", "ballot_pos", "votes", "venue_id", muni_id().alias("muni_id")
    )


def with_scope(df: DataFrame, contests: DataFrame | ContestRegistry, muni_col: str = "muni_id") -> DataFrame:
    """Adds ``scope_level`` and ``scope_id``: the municipality for municipal contests, else the department."""
    level = registry(contests).scope_level()
    scope = F.when(level == "municipio", F.col(muni_col)).otherwise(F.col("dept").cast("string"))
    return df.withColumns({"scope_level": level, "scope_id": scope})


def sanitize_counts(turnout: DataFrame) -> DataFrame:
    """Clean counts per polling table: negatives NULL, missing valid 0, missing cast rebuilt.

    ``cast_rebuilt`` flags tables whose cast count was rebuilt as valid + blank + null.
    """
    df = distinct_turnout(turnout, REPORTED)
    reg, valid, blank, null, cast = (non_negative(c) for c in REPORTED)
    valid0 = F.coalesce(valid, F.lit(0))
    rebuilt = valid0 + F.coalesce(blank, F.lit(0)) + F.coalesce(null, F.lit(0))
    return df.select(
        *TURNOUT_KEY,
        reg.alias("registered"),
        valid0.alias("valid_votes"),
        blank.alias("blank_votes"),
        null.alias("null_votes"),
        F.coalesce(cast, rebuilt).alias("cast_votes"),
        cast.isNull().alias("cast_rebuilt"),
    )


# Reference SQL (DuckDB) of the cleaned tables, the common prefix of the
# tally queries' reference SQL: registered contests, copies once, negative
# counts NULL, NULL or negative votes dropped, text keys added.
CLEAN_TALLIES_SQL = """
WITH reg AS (SELECT slug, contest AS contest_name, scope_level, contest_order FROM contest_registry),
t0 AS (SELECT DISTINCT * FROM mesa_turnout WHERE contest IN (SELECT slug FROM reg)),
tc AS (
  SELECT round, dept, contest, prov, sec, loc, venue, table_id, prov_name, muni_name, loc_name, venue_name,
         CAST(loc AS VARCHAR) || '.' || CAST(venue AS VARCHAR) AS venue_id,
         CAST(CAST(dept AS BIGINT) * 10000 + prov * 100 + sec AS VARCHAR) AS muni_id,
         CASE WHEN registered >= 0 THEN registered END AS registered,
         CASE WHEN valid_reported >= 0 THEN valid_reported END AS valid_reported,
         CASE WHEN blank_votes >= 0 THEN blank_votes END AS blank_votes,
         CASE WHEN null_votes >= 0 THEN null_votes END AS null_votes,
         CASE WHEN cast_votes >= 0 THEN cast_votes END AS cast_votes
  FROM t0),
v0 AS (SELECT DISTINCT * FROM mesa_votes WHERE contest IN (SELECT slug FROM reg)),
vc AS (
  SELECT round, dept, contest, table_id, party, ballot_pos, votes,
         CAST(loc AS VARCHAR) || '.' || CAST(venue AS VARCHAR) AS venue_id,
         CAST(CAST(dept AS BIGINT) * 10000 + prov * 100 + sec AS VARCHAR) AS muni_id
  FROM v0 WHERE votes >= 0),
pos AS (SELECT round, dept, contest, party, min(ballot_pos) AS ballot_pos FROM vc GROUP BY ALL),
vt AS (
  SELECT round, dept, contest, venue_id, min(muni_id) AS muni_id, min(venue_name) AS venue_name,
         min(loc_name) AS loc_name, min(muni_name) AS muni_name,
         CAST(coalesce(sum(registered), 0) AS BIGINT) AS registered,
         CAST(coalesce(sum(valid_reported), 0) AS BIGINT) AS valid_reported,
         CAST(coalesce(sum(blank_votes), 0) AS BIGINT) AS blank_votes,
         CAST(coalesce(sum(null_votes), 0) AS BIGINT) AS null_votes,
         CAST(coalesce(sum(cast_votes), 0) AS BIGINT) AS cast_votes,
         CAST(count(*) AS BIGINT) AS polling_tables
  FROM tc GROUP BY ALL),
vv AS (SELECT round, dept, contest, venue_id, CAST(sum(votes) AS BIGINT) AS valid_votes FROM vc GROUP BY ALL),
vp AS (SELECT round, dept, contest, venue_id, party, CAST(sum(votes) AS BIGINT) AS votes FROM vc GROUP BY ALL),
sv AS (
  SELECT vc.*, CASE WHEN reg.scope_level = 'municipio' THEN muni_id ELSE CAST(dept AS VARCHAR) END AS scope_id
  FROM vc JOIN reg ON vc.contest = reg.slug),
sp AS (SELECT round, dept, contest, scope_id, party, CAST(sum(votes) AS BIGINT) AS votes FROM sv GROUP BY ALL),
sw AS (
  SELECT round, dept, contest, scope_id, winner, winner_votes, valid_votes,
         winner_votes / valid_votes AS winner_share
  FROM (
    SELECT sp.*, sum(sp.votes) OVER (PARTITION BY sp.round, sp.dept, sp.contest, sp.scope_id) AS valid_votes,
           sp.party AS winner, sp.votes AS winner_votes,
           row_number() OVER (PARTITION BY sp.round, sp.dept, sp.contest, sp.scope_id
                              ORDER BY sp.votes DESC, pos.ballot_pos, sp.party) AS rn
    FROM sp JOIN pos USING (round, dept, contest, party))
  WHERE rn = 1 AND valid_votes > 0)
"""

SANITIZE_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM mesa_turnout),
c AS (SELECT round, dept, contest, table_id,
             CASE WHEN registered >= 0 THEN registered END AS registered,
             coalesce(CASE WHEN valid_reported >= 0 THEN valid_reported END, 0) AS valid_votes,
             CASE WHEN blank_votes >= 0 THEN blank_votes END AS blank_votes,
             CASE WHEN null_votes >= 0 THEN null_votes END AS null_votes,
             CASE WHEN cast_votes >= 0 THEN cast_votes END AS cast_clean FROM t)
SELECT round, dept, contest, table_id, registered, valid_votes, blank_votes, null_votes,
       coalesce(cast_clean, valid_votes + coalesce(blank_votes, 0) + coalesce(null_votes, 0)) AS cast_votes,
       cast_clean IS NULL AS cast_rebuilt
FROM c
"""
