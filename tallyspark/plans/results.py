"""Published results: venue results, scope summaries, municipality names and share tables.

These compose the operators into the datasets the map pages read. Each side of
a join is aggregated before it meets the other, so turnout counts are never
repeated once per party.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import ratio, round_ratio
from tallyspark.operators.clean import CLEAN_TALLIES_SQL, K, registry
from tallyspark.operators.ranking import party_ranking
from tallyspark.operators.turnout import scope_turnout, venue_turnout
from tallyspark.operators.votes import SHARES_CTE_SQL, scope_winners, sparse_shares, winner_share_by_venue
from tallyspark.session import sized

VENUE_RESULT_COLUMNS = [
    "round",
    "dept",
    "contest",
    "venue_id",
    "muni_id",
    "venue_name",
    "registered",
    "cast_votes",
    "valid_votes",
    "blank_votes",
    "null_votes",
    "valid_rate",
    "scope_winner_share",
    "x",
    "y",
]


def venue_results(
    turnout: DataFrame,
    votes: DataFrame,
    points: DataFrame,
    contests: DataFrame,
    *,
    keep_empty: bool = False,
    keep_unplaced: bool = False,
    file_positions: bool = True,
) -> DataFrame:
    """Per venue and contest: five counts, valid rate, the scope winner's local share and coordinates.

    By default venues with no valid vote or no usable point are left out (they
    still count toward the scope winner). ``keep_empty`` keeps the former with
    rates 0 and ``keep_unplaced`` the latter with NULL coordinates. The counts
    behind each ratio (``scope_winner_votes``) are kept for exact rounding. A tie for
    winner goes to the party that stands first in the whole file, or in the scope alone.
    """
    venues = venue_turnout(turnout)
    share = winner_share_by_venue(votes, contests, file_positions).select(
        *K, "venue_id", "valid_votes", "scope_winner_share", "scope_winner_votes"
    )
    df = venues.join(share, [*K, "venue_id"], "left").withColumn(
        "valid_votes", F.coalesce("valid_votes", F.lit(0)).cast("long")
    )
    if not keep_empty:
        df = df.filter(F.col("valid_votes") > 0)
    df = df.join(points, "venue_id", "left" if keep_unplaced else "inner")
    return df.select(
        *K,
        "venue_id",
        "muni_id",
        "venue_name",
        "registered",
        "cast_votes",
        "valid_votes",
        "blank_votes",
        "null_votes",
        ratio("valid_votes", "cast_votes").alias("valid_rate"),
        F.coalesce("scope_winner_share", F.lit(0.0)).alias("scope_winner_share"),
        "x",
        "y",
        F.coalesce("scope_winner_votes", F.lit(0)).cast("long").alias("scope_winner_votes"),
    )


def rounded_venue_results(results: DataFrame) -> DataFrame:
    """Venue results with both ratios rounded half up to 4 places of their exact fractions."""
    return results.withColumn("valid_rate", round_ratio("valid_votes", "cast_votes")).withColumn(
        "scope_winner_share", round_ratio("scope_winner_votes", "valid_votes")
    )


def municipality_dim(turnout: DataFrame, votes: DataFrame, contests: DataFrame) -> DataFrame:
    """One name per municipality, from the earliest contest that names it; municipalities without results stay.

    ``has_results`` marks municipalities with a positive vote count in the round.
    """
    named = turnout.withColumn("contest_order", registry(contests).contest_order())
    first = F.min(F.when(F.col("muni_name").isNotNull(), F.struct("contest_order", "muni_name")))
    dim = named.groupBy("round", "dept", "muni_id").agg(first.alias("_first"))
    voted = votes.filter(F.col("votes") > 0).select("round", "dept", "muni_id").distinct()
    voted = voted.withColumn("has_results", F.lit(True))
    return dim.join(voted, ["round", "dept", "muni_id"], "left").select(
        "round",
        "dept",
        "muni_id",
        F.col("_first.muni_name").alias("muni_name"),
        F.coalesce("has_results", F.lit(False)).alias("has_results"),
    )


def scope_summary(
    turnout: DataFrame, votes: DataFrame, contests: DataFrame, departments: DataFrame, *, rounded: bool = False
) -> DataFrame:
    """Per department or municipality and contest: name, winner and its share, five counts and valid rate.

    ``rounded`` gives both ratios rounded half up to 4 places of their exact fractions.
    """
    venues = venue_turnout(turnout)
    counts = scope_turnout(venues, votes, contests)
    winners = scope_winners(votes, contests)
    if rounded:
        counts = counts.withColumn("valid_rate", round_ratio("valid_votes", "cast_votes"))
        winners = winners.withColumn("winner_share", round_ratio("winner_votes", "valid_votes"))
    winners = winners.select(*K, "scope_id", "winner", "winner_share")
    dept_names = F.broadcast(
        departments.select(F.col("dept").cast("string").alias("scope_id"), F.col("dept_name").alias("_dept_name"))
    )
    munis = municipality_dim(turnout, votes, contests).select(
        "round", "dept", F.col("muni_id").alias("scope_id"), F.col("muni_name").alias("_muni_name")
    )
    df = (
        counts.join(winners, [*K, "scope_id"], "left")
        .withColumn("scope_level", registry(contests).scope_level())
        .join(dept_names, "scope_id", "left")
        .join(munis, ["round", "dept", "scope_id"], "left")
    )
    name = F.when(F.col("scope_level") == "municipio", F.col("_muni_name")).otherwise(F.col("_dept_name"))
    return df.select(
        *K,
        "scope_id",
        name.alias("name"),
        "winner",
        "winner_share",
        "registered",
        "valid_votes",
        "blank_votes",
        "null_votes",
        "cast_votes",
        "valid_rate",
    )


def party_share_table(votes: DataFrame, contests: DataFrame) -> DataFrame:
    """Sparse rounded shares with the contest's scope level and each party's contest rank.

    Round 1 ranks by the sum of venue shares, the runoff by total votes.
    """
    shares = sparse_shares(votes, contests)
    ranking = party_ranking(votes).filter(
        ((F.col("round") == 1) & (F.col("mode") == "share_sum")) | ((F.col("round") != 1) & (F.col("mode") == "votes"))
    )
    return (
        shares.withColumn("scope_level", registry(contests).scope_level())
        .join(sized(ranking.select("round", "contest", "party", F.col("rank").alias("party_rank")), "ranking"), ["round", "contest", "party"], "left")
        .select(*K, "scope_level", "level", "unit_id", "party", "share", "party_rank")
    )


def combine_departments(results: DataFrame) -> DataFrame:
    """One table per contest keyed by venue alone; on a repeated venue key the largest department wins."""
    agg = results.groupBy("contest", "venue_id").agg(
        F.max(F.struct("dept", "valid_votes", "scope_winner_share")).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        "contest",
        "venue_id",
        "_last.dept",
        "_last.valid_votes",
        "_last.scope_winner_share",
        (F.col("_n") - 1).cast("long").alias("other_depts"),
    )


def carry_coordinates(runoff_venues: DataFrame, round1_results: DataFrame) -> DataFrame:
    """Runoff venues with the coordinates of round 1's published results; unmatched venues keep NULL."""
    published = round1_results.select("dept", "venue_id", "x", "y", F.lit(True).alias("matched"))
    return runoff_venues.select("dept", "venue_id").distinct().join(published, ["dept", "venue_id"], "left").select(
        "dept", "venue_id", "x", "y", F.coalesce("matched", F.lit(False)).alias("matched")
    )


# Reference SQL (DuckDB) of the published results, after the cleaned-table prefix.
VENUE_RESULTS_CTES = """
, pts AS (
  SELECT venue_id, arg_min(x, feature_id) AS x, arg_min(y, feature_id) AS y FROM (
    SELECT feature_id, CAST(id_loc AS VARCHAR) || '.' || CAST(reci AS VARCHAR) AS venue_id,
           TRY_CAST(json_extract(geometry, '$.coordinates[0]') AS DOUBLE) AS x,
           TRY_CAST(json_extract(geometry, '$.coordinates[1]') AS DOUBLE) AS y,
           json_extract_string(geometry, '$.type') AS kind
    FROM venue_layer)
  WHERE kind = 'Point' AND isfinite(x) AND isfinite(y) GROUP BY venue_id),
venues AS (SELECT round, dept, contest, venue_id, min(scope_id) AS scope_id FROM sv GROUP BY ALL),
ws AS (
  SELECT venues.round, venues.dept, venues.contest, venues.venue_id, coalesce(vp.votes, 0) AS wv
  FROM venues JOIN sw USING (round, dept, contest, scope_id)
  LEFT JOIN vp ON vp.round = venues.round AND vp.dept = venues.dept AND vp.contest = venues.contest
             AND vp.venue_id = venues.venue_id AND vp.party = sw.winner)
"""

VENUE_RESULTS_SELECT = """
SELECT vt.round, vt.dept, vt.contest, vt.venue_id, vt.muni_id, vt.venue_name, vt.registered, vt.cast_votes,
       vv.valid_votes, vt.blank_votes, vt.null_votes,
       CASE WHEN vt.cast_votes = 0 THEN 0.0 ELSE vv.valid_votes / vt.cast_votes END AS valid_rate,
       coalesce(ws.wv, 0) / vv.valid_votes AS scope_winner_share, pts.x, pts.y
FROM vt JOIN vv USING (round, dept, contest, venue_id)
JOIN pts USING (venue_id)
LEFT JOIN ws USING (round, dept, contest, venue_id)
WHERE vv.valid_votes > 0
"""

VENUE_RESULTS_SQL = VENUE_RESULTS_CTES + VENUE_RESULTS_SELECT

# The venue results as a CTE named ``venue_results``, for queries built on them.
WITH_VENUE_RESULTS_SQL = VENUE_RESULTS_CTES + ", venue_results AS (" + VENUE_RESULTS_SELECT + ")\n"

MUNICIPALITY_DIM_SQL = """
, named AS (
  SELECT round, dept, muni_id, arg_min(muni_name, (contest_order, muni_name)) AS muni_name
  FROM tc JOIN reg ON tc.contest = reg.slug WHERE muni_name IS NOT NULL GROUP BY ALL),
munis AS (SELECT DISTINCT round, dept, muni_id FROM tc),
voted AS (SELECT DISTINCT round, dept, muni_id FROM vc WHERE votes > 0)
SELECT munis.round, munis.dept, munis.muni_id, named.muni_name, voted.muni_id IS NOT NULL AS has_results
FROM munis LEFT JOIN named USING (round, dept, muni_id) LEFT JOIN voted USING (round, dept, muni_id)
"""

SCOPE_SUMMARY_SQL = """
, vscope AS (
  SELECT vt.*, coalesce(vv.valid_votes, 0) AS valid_votes,
         CASE WHEN reg.scope_level = 'municipio' THEN vt.muni_id ELSE CAST(vt.dept AS VARCHAR) END AS scope_id,
         reg.scope_level
  FROM vt LEFT JOIN vv USING (round, dept, contest, venue_id) JOIN reg ON vt.contest = reg.slug),
st AS (
  SELECT round, dept, contest, scope_id, any_value(scope_level) AS scope_level,
         sum(registered) AS registered, sum(valid_votes) AS valid_votes, sum(blank_votes) AS blank_votes,
         sum(null_votes) AS null_votes, sum(cast_votes) AS cast_votes
  FROM vscope GROUP BY ALL),
mnames AS (
  SELECT round, dept, muni_id, arg_min(muni_name, (contest_order, muni_name)) AS muni_name
  FROM tc JOIN reg ON tc.contest = reg.slug WHERE muni_name IS NOT NULL GROUP BY ALL)
SELECT st.round, st.dept, st.contest, st.scope_id,
       CASE WHEN st.scope_level = 'municipio' THEN mnames.muni_name ELSE d.dept_name END AS name,
       sw.winner, sw.winner_share,
       CAST(st.registered AS BIGINT) AS registered, CAST(st.valid_votes AS BIGINT) AS valid_votes,
       CAST(st.blank_votes AS BIGINT) AS blank_votes, CAST(st.null_votes AS BIGINT) AS null_votes,
       CAST(st.cast_votes AS BIGINT) AS cast_votes,
       CASE WHEN st.cast_votes = 0 THEN 0.0 ELSE st.valid_votes / st.cast_votes END AS valid_rate
FROM st LEFT JOIN sw USING (round, dept, contest, scope_id)
LEFT JOIN departments d ON CAST(d.dept AS VARCHAR) = st.scope_id
LEFT JOIN mnames ON mnames.round = st.round AND mnames.dept = st.dept AND mnames.muni_id = st.scope_id
"""

PARTY_RANKING_SQL = """
, vps AS (SELECT vp.*, sum(votes) OVER (PARTITION BY round, dept, contest, venue_id) AS total FROM vp),
score AS (
  SELECT round, contest, party, sum(CASE WHEN total > 0 THEN votes / total END) AS share_sum,
         sum(votes) AS votes
  FROM vps GROUP BY ALL),
firsts AS (
  SELECT round, contest, party, min(dept) AS first_dept FROM pos GROUP BY ALL),
firstpos AS (
  SELECT f.round, f.contest, f.party, f.first_dept, min(p.ballot_pos) AS first_pos
  FROM firsts f JOIN pos p ON p.round = f.round AND p.contest = f.contest AND p.party = f.party AND p.dept = f.first_dept
  GROUP BY ALL),
modes AS (
  SELECT round, contest, 'share_sum' AS mode, party, coalesce(share_sum, 0) AS score FROM score
  UNION ALL SELECT round, contest, 'votes', party, CAST(votes AS DOUBLE) FROM score)
SELECT m.round, m.contest, m.mode, m.party, m.score,
       CAST(row_number() OVER (PARTITION BY m.round, m.contest, m.mode
                               ORDER BY m.score DESC, f.first_dept, f.first_pos, m.party) AS INTEGER) AS rank
FROM modes m JOIN firstpos f USING (round, contest, party)
"""

COMBINE_DEPARTMENTS_SQL = WITH_VENUE_RESULTS_SQL + """
SELECT contest, venue_id, arg_max(dept, dept) AS dept, arg_max(valid_votes, dept) AS valid_votes,
       arg_max(scope_winner_share, dept) AS scope_winner_share, CAST(count(*) - 1 AS BIGINT) AS other_depts
FROM venue_results WHERE round = 1 GROUP BY contest, venue_id
"""

CARRY_COORDINATES_SQL = WITH_VENUE_RESULTS_SQL + """
SELECT r2.dept, r2.venue_id, r1.x, r1.y, r1.venue_id IS NOT NULL AS matched
FROM (SELECT DISTINCT dept, CAST(loc AS VARCHAR) || '.' || CAST(venue AS VARCHAR) AS venue_id
      FROM mesa_turnout WHERE round = 2 AND contest = 'gobernador-a') r2
LEFT JOIN (SELECT * FROM venue_results WHERE round = 1 AND contest = 'gobernador-a') r1 USING (dept, venue_id)
"""

PUBLISH_ROUND_RESULTS_SQL = VENUE_RESULTS_CTES + """
SELECT vt.round, vt.dept, vt.contest, vt.venue_id, vt.muni_id, vt.venue_name, vt.registered, vt.cast_votes,
       vv.valid_votes, vt.blank_votes, vt.null_votes,
       CASE WHEN vt.cast_votes = 0 THEN 0.0
            ELSE CAST((20000 * vv.valid_votes + vt.cast_votes) // (2 * vt.cast_votes) AS DOUBLE) / 10000 END AS valid_rate,
       CAST((20000 * coalesce(ws.wv, 0) + vv.valid_votes) // (2 * vv.valid_votes) AS DOUBLE) / 10000 AS scope_winner_share,
       pts.x, pts.y
FROM vt JOIN vv USING (round, dept, contest, venue_id)
JOIN pts USING (venue_id)
LEFT JOIN ws USING (round, dept, contest, venue_id)
WHERE vv.valid_votes > 0 AND vt.round = 1
"""

PUBLISH_RUNOFF_RESULTS_SQL = VENUE_RESULTS_CTES + """
SELECT vt.dept, vt.venue_id, vt.muni_id, vt.venue_name, vt.registered, vt.cast_votes,
       CAST(coalesce(vv.valid_votes, 0) AS BIGINT) AS valid_votes, vt.blank_votes, vt.null_votes,
       CASE WHEN vt.cast_votes = 0 THEN 0.0 ELSE coalesce(vv.valid_votes, 0) / vt.cast_votes END AS valid_rate,
       CASE WHEN coalesce(vv.valid_votes, 0) = 0 THEN 0.0 ELSE coalesce(ws.wv, 0) / vv.valid_votes END
         AS scope_winner_share,
       pts.x, pts.y
FROM vt LEFT JOIN vv USING (round, dept, contest, venue_id)
LEFT JOIN pts USING (venue_id)
LEFT JOIN ws USING (round, dept, contest, venue_id)
WHERE vt.round = 2 AND vt.contest = 'gobernador-a'
"""

PARTY_SHARE_TABLE_SQL = """
, units AS (
  SELECT round, dept, contest, 'venue' AS level, venue_id AS unit_id, party, votes FROM sv
  UNION ALL SELECT round, dept, contest, 'scope', scope_id, party, votes FROM sv),
up AS (SELECT round, dept, contest, level, unit_id, party, sum(votes) AS votes FROM units GROUP BY ALL),
ut AS (SELECT *, sum(votes) OVER (PARTITION BY round, dept, contest, level, unit_id) AS total FROM up),
shares AS (
  SELECT round, dept, contest, level, unit_id, party,
         CAST((20000 * votes + total) // (2 * total) AS DOUBLE) / 10000 AS share
  FROM ut WHERE total > 0 AND votes > 0)
""" + PARTY_RANKING_SQL.replace("\nSELECT m.round, m.contest, m.mode, m.party, m.score,", ", ranked AS (\nSELECT m.round, m.contest, m.mode, m.party, m.score,", 1) + """)
SELECT s.round, s.dept, s.contest, reg.scope_level, s.level, s.unit_id, s.party, s.share, r.rank AS party_rank
FROM shares s JOIN reg ON reg.slug = s.contest
LEFT JOIN ranked r ON r.round = s.round AND r.contest = s.contest AND r.party = s.party
                   AND r.mode = CASE WHEN s.round = 1 THEN 'share_sum' ELSE 'votes' END
"""

PARTY_SHARE_SQL = """
, v AS (SELECT round, dept, venue_id, sum(votes) AS total,
               coalesce(sum(CASE WHEN party = 'UTVL - ANDINO' THEN votes END), 0) AS p
        FROM vc WHERE contest = 'gobernador-a' GROUP BY ALL)
SELECT round, dept, venue_id, p / total AS share FROM v WHERE total > 0
"""

# Cleaned tables, venue results and rounded shares: the published inputs of the map roll-ups.
PUBLISHED_SQL = CLEAN_TALLIES_SQL + WITH_VENUE_RESULTS_SQL + SHARES_CTE_SQL
