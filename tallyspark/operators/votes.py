"""Party votes, shares and winners at venue, municipality, scope and department level.

Fact rows are aggregated once to the finest unit (venue and municipality per
party); every coarser level is rolled up from that small result. Winners are
picked with a ``min`` over ``(-votes, ballot_pos, party)`` structs, an
aggregation with map-side combine, so a hot scope never lands in one window task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tallyspark.functions import party_key, ratio, round_ratio
from tallyspark.operators.clean import K, with_scope
from tallyspark.session import sized


def party_tally(votes: DataFrame) -> DataFrame:
    """Votes and ballot position per venue, municipality and party: the finest grain of every roll-up.

    Counted vote rows are aggregated once into this table; every venue, scope,
    department, winner and share computation reads it instead of the fact rows.
    """
    return votes.groupBy(*K, "venue_id", "muni_id", "party").agg(
        F.sum("votes").cast("long").alias("votes"), F.min("ballot_pos").alias("ballot_pos")
    )


def best(votes: str = "votes", pos: str = "ballot_pos", party: str = "party") -> Column:
    """Aggregate picking the plurality party: most votes, then smaller ballot position, then smaller label."""
    return F.min(F.struct((-F.col(votes)).alias("neg_votes"), F.col(pos).alias("pos"), F.col(party).alias("party")))


def unit_party_votes(fine: DataFrame, levels: dict[str, str | Column]) -> DataFrame:
    """Rolls the fine grain up to the given levels, ``{level name: unit_id expression}``, in one pass."""
    units = F.array(
        *[
            F.struct(F.lit(name).alias("level"), (F.col(c) if isinstance(c, str) else c).cast("string").alias("unit_id"))
            for name, c in levels.items()
        ]
    )
    exploded = fine.withColumn("_u", F.explode(units)).select(*K, "_u.level", "_u.unit_id", "party", "votes")
    return exploded.groupBy(*K, "level", "unit_id", "party").agg(F.sum("votes").cast("long").alias("votes"))


def with_unit_total(df: DataFrame, name: str) -> DataFrame:
    """Adds the unit's total over parties (a window over the small per-party rows of each unit)."""
    w = Window.partitionBy(*K, "level", "unit_id")
    return df.withColumn(name, F.sum("votes").over(w).cast("long"))


def party_votes(tally: DataFrame) -> DataFrame:
    """Votes per party at venue, municipality and department level, with each unit's valid total."""
    fine = tally
    levels = {"venue": "venue_id", "municipality": "muni_id", "department": F.col("dept")}
    return with_unit_total(unit_party_votes(fine, levels), "unit_valid")


def scoped_tally(tally: DataFrame, contests: DataFrame) -> DataFrame:
    """The party tally with each row's contest scope: its municipality, or its department."""
    return with_scope(tally, contests)


def vote_shares(tally: DataFrame, contests: DataFrame) -> DataFrame:
    """Each party's share of the party votes of its venue and of its contest scope."""
    fine = scoped_tally(tally, contests)
    df = with_unit_total(unit_party_votes(fine, {"venue": "venue_id", "scope": "scope_id"}), "_total")
    return df.filter(F.col("_total") > 0).select(
        *K, "level", "unit_id", "party", "votes", ratio("votes", "_total").alias("share")
    )


def sparse_shares(tally: DataFrame, contests: DataFrame) -> DataFrame:
    """Publishable shares: positive counts only, then rounded half up to 4 places (a tiny share stays as 0.0)."""
    fine = scoped_tally(tally, contests)
    df = with_unit_total(unit_party_votes(fine, {"venue": "venue_id", "scope": "scope_id"}), "_total")
    return df.filter((F.col("votes") > 0) & (F.col("_total") > 0)).select(
        *K, "level", "unit_id", "party", round_ratio("votes", "_total").alias("share")
    )


def with_file_positions(df: DataFrame) -> DataFrame:
    """Replaces ``ballot_pos`` by the party's smallest position in its ``(round, dept, contest)`` file.

    A window over the per-party rows of a file, so no join back is needed.
    """
    return df.withColumn("ballot_pos", F.min("ballot_pos").over(Window.partitionBy(*K, "party")))


def scope_party_votes(tally: DataFrame, contests: DataFrame, file_positions: bool = True) -> DataFrame:
    """Votes per contest scope and party, with the party's ballot position in its file, or in the scope alone."""
    fine = scoped_tally(tally, contests)
    sp = fine.groupBy(*K, "scope_id", "party").agg(
        F.sum("votes").cast("long").alias("votes"), F.min("ballot_pos").alias("ballot_pos")
    )
    return with_file_positions(sp) if file_positions else sp


def scope_winners(tally: DataFrame, contests: DataFrame, file_positions: bool = True) -> DataFrame:
    """The plurality winner of each contest scope with a positive total, and its share."""
    sp = scope_party_votes(tally, contests, file_positions)
    agg = sp.groupBy(*K, "scope_id").agg(F.sum("votes").cast("long").alias("valid_votes"), best().alias("_best"))
    return agg.filter(F.col("valid_votes") > 0).select(
        *K,
        "scope_id",
        F.col("_best.party").alias("winner"),
        (-F.col("_best.neg_votes")).cast("long").alias("winner_votes"),
        "valid_votes",
        ratio(-F.col("_best.neg_votes"), "valid_votes").alias("winner_share"),
    )


def venue_winners(tally: DataFrame) -> DataFrame:
    """Each venue's own winner among all its parties; no winner when its party total is 0."""
    vp = tally.groupBy(*K, "venue_id", "party").agg(F.sum("votes").cast("long").alias("votes"))
    # One row per ballot line: a window over venues would put a party's venues in one task.
    lines = tally.groupBy(*K, "party").agg(F.min("ballot_pos").alias("ballot_pos")).toDF(*(f"_{c}" for c in [*K, "party"]), "ballot_pos")
    lines = sized(lines, "ballot-lines")
    vp = vp.join(lines, reduce(and_, (vp[c].eqNullSafe(lines[f"_{c}"]) for c in [*K, "party"])), "left")
    agg = vp.groupBy(*K, "venue_id").agg(F.sum("votes").cast("long").alias("valid_votes"), best().alias("_best"))
    has = F.col("valid_votes") > 0
    return agg.select(
        *K,
        "venue_id",
        F.when(has, F.col("_best.party")).alias("winner"),
        F.when(has, -F.col("_best.neg_votes")).cast("long").alias("winner_votes"),
        "valid_votes",
    )


def venue_summary(tally: DataFrame, contests: DataFrame) -> DataFrame:
    """Per venue: party total, contest scope and the list of its party votes (bounded by the ballot).

    It reads the same tally columns as the scope roll-up, so Spark shares one
    scan and shuffle of the tally between the two.
    """
    fine = scoped_tally(tally, contests)
    return fine.groupBy(*K, "venue_id").agg(
        F.sum("votes").cast("long").alias("valid_votes"),
        F.min("scope_id").alias("scope_id"),
        F.collect_list(F.struct("party", "votes", "ballot_pos")).alias("_parties"),
    )


def votes_of(parties: Column, party: Column) -> Column:
    """Sum of a party's votes in a list of ``(party, votes)`` structs, 0 when it has none."""
    picked = F.filter(parties, lambda p: p["party"] == party)
    return F.aggregate(picked, F.lit(0).cast("long"), lambda acc, p: acc + p["votes"])


def winner_share_by_venue(tally: DataFrame, contests: DataFrame, file_positions: bool = True) -> DataFrame:
    """The share that the scope's winner got at each venue, whether or not it won there."""
    venues = venue_summary(tally, contests).filter(F.col("valid_votes") > 0)
    winners = scope_winners(tally, contests, file_positions).select(*K, "scope_id", F.col("winner").alias("scope_winner"))
    df = venues.join(sized(winners, "scope-winners"), [*K, "scope_id"], "inner")
    wv = votes_of(F.col("_parties"), F.col("scope_winner"))
    return df.select(
        *K,
        "venue_id",
        "scope_id",
        "scope_winner",
        ratio(wv, "valid_votes").alias("scope_winner_share"),
        wv.alias("scope_winner_votes"),
        "valid_votes",
    )


def party_share(tally: DataFrame, party: str, contest: str) -> DataFrame:
    """One party's share in every venue of a contest with a positive total, 0 where it has no votes."""
    df = tally.filter(F.col("contest") == contest)
    agg = df.groupBy("round", "dept", "venue_id").agg(
        F.sum("votes").alias("_total"),
        F.coalesce(F.sum(F.when(F.col("party") == party, F.col("votes"))), F.lit(0)).alias("_p"),
    )
    return agg.filter(F.col("_total") > 0).select("round", "dept", "venue_id", ratio("_p", "_total").alias("share"))


def canonical_party_votes(votes: DataFrame) -> DataFrame:
    """Merges a polling table's counts whose labels match after folding accents, case and spacing."""
    df = votes.withColumn("party_key", party_key("party")).filter(F.col("party_key") != "")
    return df.groupBy(*K, "table_id", "party_key").agg(
        F.sum("votes").cast("long").alias("votes"), F.countDistinct("party").alias("labels")
    )


# Reference SQL (DuckDB) of the vote queries, after the cleaned-table prefix.
PARTY_VOTES_SQL = """
, units AS (
  SELECT round, dept, contest, 'venue' AS level, venue_id AS unit_id, party, votes FROM vc
  UNION ALL SELECT round, dept, contest, 'municipality', muni_id, party, votes FROM vc
  UNION ALL SELECT round, dept, contest, 'department', CAST(dept AS VARCHAR), party, votes FROM vc),
up AS (SELECT round, dept, contest, level, unit_id, party, sum(votes) AS votes FROM units GROUP BY ALL)
SELECT round, dept, contest, level, unit_id, party, CAST(votes AS BIGINT) AS votes,
       CAST(sum(votes) OVER (PARTITION BY round, dept, contest, level, unit_id) AS BIGINT) AS unit_valid
FROM up
"""

VOTE_SHARES_SQL = """
, units AS (
  SELECT round, dept, contest, 'venue' AS level, venue_id AS unit_id, party, votes FROM sv
  UNION ALL SELECT round, dept, contest, 'scope', scope_id, party, votes FROM sv),
up AS (SELECT round, dept, contest, level, unit_id, party, sum(votes) AS votes FROM units GROUP BY ALL),
ut AS (SELECT *, sum(votes) OVER (PARTITION BY round, dept, contest, level, unit_id) AS total FROM up)
SELECT round, dept, contest, level, unit_id, party, CAST(votes AS BIGINT) AS votes, votes / total AS share
FROM ut WHERE total > 0
"""

SPARSE_SHARES_SQL = """
, units AS (
  SELECT round, dept, contest, 'venue' AS level, venue_id AS unit_id, party, votes FROM sv
  UNION ALL SELECT round, dept, contest, 'scope', scope_id, party, votes FROM sv),
up AS (SELECT round, dept, contest, level, unit_id, party, sum(votes) AS votes FROM units GROUP BY ALL),
ut AS (SELECT *, sum(votes) OVER (PARTITION BY round, dept, contest, level, unit_id) AS total FROM up)
SELECT round, dept, contest, level, unit_id, party,
       CAST((20000 * votes + total) // (2 * total) AS DOUBLE) / 10000 AS share
FROM ut WHERE total > 0 AND votes > 0
"""

SCOPE_WINNERS_SQL = """
SELECT round, dept, contest, scope_id, winner, CAST(winner_votes AS BIGINT) AS winner_votes,
       CAST(valid_votes AS BIGINT) AS valid_votes, winner_share
FROM sw
"""

VENUE_WINNERS_SQL = """
, ranked AS (
  SELECT vp.*, sum(vp.votes) OVER (PARTITION BY vp.round, vp.dept, vp.contest, vp.venue_id) AS total,
         row_number() OVER (PARTITION BY vp.round, vp.dept, vp.contest, vp.venue_id
                            ORDER BY vp.votes DESC, pos.ballot_pos, vp.party) AS rn
  FROM vp JOIN pos USING (round, dept, contest, party))
SELECT round, dept, contest, venue_id,
       CASE WHEN total > 0 THEN party END AS winner,
       CASE WHEN total > 0 THEN votes END AS winner_votes,
       CAST(total AS BIGINT) AS valid_votes
FROM ranked WHERE rn = 1
"""

WINNER_SHARE_BY_VENUE_SQL = """
, venues AS (SELECT round, dept, contest, venue_id, min(scope_id) AS scope_id, sum(votes) AS total FROM sv GROUP BY ALL)
SELECT venues.round, venues.dept, venues.contest, venues.venue_id, venues.scope_id, sw.winner AS scope_winner,
       coalesce(vp.votes, 0) / venues.total AS scope_winner_share
FROM venues JOIN sw USING (round, dept, contest, scope_id)
LEFT JOIN vp ON vp.round = venues.round AND vp.dept = venues.dept AND vp.contest = venues.contest
           AND vp.venue_id = venues.venue_id AND vp.party = sw.winner
WHERE venues.total > 0
"""

CANONICAL_PARTY_VOTES_SQL = """
, v1 AS (SELECT DISTINCT * FROM mesa_votes),
keyed AS (
  SELECT round, dept, contest, table_id, party, votes,
         upper(trim(regexp_replace(strip_accents(party), '\\s+', ' ', 'g'))) AS party_key
  FROM v1 WHERE votes >= 0)
SELECT round, dept, contest, table_id, party_key, CAST(sum(votes) AS BIGINT) AS votes,
       CAST(count(DISTINCT party) AS BIGINT) AS labels
FROM keyed WHERE party_key <> '' GROUP BY ALL
"""

# The sparse shares as a CTE named ``shares``, for queries built on them.
SHARES_CTE_SQL = """
, s_units AS (
  SELECT round, dept, contest, 'venue' AS level, venue_id AS unit_id, party, votes FROM sv
  UNION ALL SELECT round, dept, contest, 'scope', scope_id, party, votes FROM sv),
s_up AS (SELECT round, dept, contest, level, unit_id, party, sum(votes) AS votes FROM s_units GROUP BY ALL),
s_ut AS (SELECT *, sum(votes) OVER (PARTITION BY round, dept, contest, level, unit_id) AS total FROM s_up),
shares AS (
  SELECT round, dept, contest, level, unit_id, party,
         CAST((20000 * votes + total) // (2 * total) AS DOUBLE) / 10000 AS share
  FROM s_ut WHERE total > 0 AND votes > 0)
"""
