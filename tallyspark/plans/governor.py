"""Governor view: round-1 governor results over geolocated venues, folded to top-N plus others.

The venue set is the governor venues with turnout rows, at least one counted
vote row and a usable point. Top-N tables are bounded by the fixed department
table times N, so they are broadcast; venue-level tables are left to AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.clean import K
from tallyspark.operators.geo import bounding_box, hull_centroid
from tallyspark.operators.ranking import (
    OTHERS,
    dept_party_totals,
    fold_units,
    ordered_results,
    ranked_dept_parties,
    top_parties,
)
from tallyspark.operators.turnout import venue_turnout, venue_valid
from tallyspark.operators.votes import venue_winners

GOVERNOR = "gobernador-a"
DEFAULT_COLOR = "#b8b8b8"


def governor_rows(df: DataFrame, round_no: int = 1, contest: str = GOVERNOR) -> DataFrame:
    """Rows of one round and contest."""
    return df.filter((F.col("round") == round_no) & (F.col("contest") == contest))


def attach_coordinates(turnout: DataFrame, votes: DataFrame, points: DataFrame) -> DataFrame:
    """Venues present in turnout, in the counted votes and in the point layer, with counts and coordinates.

    The inputs are already restricted to one round and contest.
    """
    venues = venue_turnout(turnout)
    valid = venue_valid(votes)
    df = venues.join(valid, [*K, "venue_id"], "inner").join(points, "venue_id", "inner")
    return df.select(
        "dept",
        "venue_id",
        "registered",
        "valid_reported",
        "valid_votes",
        "x",
        "y",
        "venue_name",
        "muni_id",
    )


def geolocated_votes(votes: DataFrame, venues: DataFrame) -> DataFrame:
    """The counted votes of the geolocated venues."""
    return votes.join(venues.select("dept", "venue_id"), ["dept", "venue_id"], "left_semi")


def governor_top(votes: DataFrame, departments: DataFrame) -> DataFrame:
    """Top-N parties per department over the given vote rows."""
    return top_parties(dept_party_totals(votes), departments)


def fold_others(votes: DataFrame, venues: DataFrame, departments: DataFrame) -> DataFrame:
    """Top-N parties plus ``otros`` at every geolocated venue and at department level."""
    gv = geolocated_votes(votes, venues)
    top = governor_top(gv, departments)
    at_venue = gv.groupBy("dept", F.col("venue_id").alias("unit_id"), "party").agg(
        F.sum("votes").cast("long").alias("votes")
    )
    venue_units = venues.select("dept", F.col("venue_id").alias("unit_id"))
    venue_rows = fold_units(at_venue, venue_units, top).withColumn("level", F.lit("venue"))
    dept_rows = (
        venue_rows.groupBy("dept", "party")
        .agg(F.sum("votes").cast("long").alias("votes"))
        .withColumn("unit_id", F.col("dept").cast("string"))
        .withColumn("level", F.lit("department"))
    )
    cols = ["dept", "level", "unit_id", "party", "votes"]
    return venue_rows.select(*cols).unionByName(dept_rows.select(*cols))


def governor_ordered_results(votes: DataFrame, venues: DataFrame, departments: DataFrame) -> DataFrame:
    """Department totals of the folded results with shares, ranked with ``otros`` last."""
    folded = fold_others(votes, venues, departments).filter(F.col("level") == "department")
    positions = votes.groupBy("dept", "party").agg(F.min("ballot_pos").alias("ballot_pos"))
    return ordered_results(folded.select("dept", "party", "votes"), positions)


def compact_venue_results(
    turnout: DataFrame, votes: DataFrame, venues: DataFrame, departments: DataFrame
) -> DataFrame:
    """Per geolocated venue: registered voters, own winner, names, coordinates and folded votes."""
    folded = fold_others(votes, venues, departments).filter(F.col("level") == "venue")
    names = turnout.groupBy("dept", "venue_id").agg(
        F.min("venue_name").alias("venue_name"), F.min("muni_name").alias("muni_name")
    )
    winners = venue_winners(votes).select("dept", "venue_id", "winner")
    base = venues.select("dept", "venue_id", "registered", "x", "y")
    df = (
        base.join(winners, ["dept", "venue_id"], "left")
        .join(names, ["dept", "venue_id"], "left")
        .join(folded.select("dept", F.col("unit_id").alias("venue_id"), "party", "votes"), ["dept", "venue_id"], "inner")
    )
    return df.select("dept", "venue_id", "registered", "winner", "venue_name", "muni_name", "x", "y", "party", "votes")


def department_manifest(votes: DataFrame, venues: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department: name, hull centre, folded totals in rank order and the winner among all parties."""
    gv = geolocated_votes(votes, venues)
    ordered = governor_ordered_results(votes, venues, departments)
    parties = ordered.groupBy("dept").agg(
        F.array_sort(F.collect_list(F.struct("rank", "party", "votes"))).alias("_p")
    )
    parties = parties.select(
        "dept", F.transform("_p", lambda e: F.struct(e["party"].alias("party"), e["votes"].alias("votes"))).alias("parties")
    )
    winner = ranked_dept_parties(dept_party_totals(gv)).filter(F.col("rank") == 1).select(
        "dept", F.col("party").alias("winner")
    )
    centre = hull_centroid(venues.select("dept", "x", "y"))
    names = F.broadcast(departments.select("dept", "dept_name").dropDuplicates(["dept"]))
    return (
        venues.select("dept")
        .distinct()
        .join(names, "dept", "left")
        .join(centre, "dept", "left")
        .join(parties, "dept", "left")
        .join(winner, "dept", "left")
        .select("dept", "dept_name", "cx", "cy", "parties", "winner")
    )


def governor_page_results(
    votes: DataFrame, points: DataFrame, departments: DataFrame, party_registry: DataFrame
) -> DataFrame:
    """Governor page totals: top-N plus ``otros`` over venues with a usable point, with display metadata."""
    placed = votes.join(points.select("venue_id"), "venue_id", "left_semi")
    totals = dept_party_totals(placed)
    top = top_parties(totals, departments).select("dept", "party", F.lit(True).alias("_top"))
    tagged = totals.join(top, ["dept", "party"], "left")
    folded = tagged.groupBy("dept", F.when(F.col("_top"), F.col("party")).otherwise(F.lit(OTHERS)).alias("party")).agg(
        F.sum("votes").cast("long").alias("votes")
    )
    others = totals.select("dept").distinct().withColumn("party", F.lit(OTHERS))
    slots = top.select("dept", "party").unionByName(others)
    rows = slots.join(folded, ["dept", "party"], "left").withColumn("votes", F.coalesce("votes", F.lit(0)).cast("long"))
    positions = totals.select("dept", "party", "ballot_pos")
    ordered = ordered_results(rows, positions)
    meta = F.broadcast(party_registry.dropDuplicates(["dept", "party"]).select("dept", "party", "party_name", "color"))
    return ordered.join(meta, ["dept", "party"], "left").select(
        "dept",
        "rank",
        "party",
        "votes",
        "share",
        F.when(F.col("party") != OTHERS, F.col("party_name")).alias("party_name"),
        F.when(F.col("party") != OTHERS, F.col("color")).alias("color"),
    )


def attach_party_metadata(votes: DataFrame, party_registry: DataFrame) -> DataFrame:
    """Display name, candidate, colour and photo per department party, defaults for unknown ones and ``otros``."""
    parties = votes.select("dept", "party").distinct()
    meta = F.broadcast(
        party_registry.dropDuplicates(["dept", "party"])
        .select("dept", "party", "party_name", "candidate", "color", "photo")
        .withColumn("known", F.lit(True))
    )
    known = parties.join(meta, ["dept", "party"], "left").select(
        "dept",
        "party",
        F.when(F.col("known"), F.col("party_name")).otherwise(F.col("party")).alias("party_name"),
        F.when(F.col("known"), F.col("candidate")).otherwise(F.lit("")).alias("candidate"),
        F.when(F.col("known"), F.col("color")).otherwise(F.lit(DEFAULT_COLOR)).alias("color"),
        F.when(F.col("known"), F.col("photo")).alias("photo"),
        F.coalesce("known", F.lit(False)).alias("known"),
    )
    others = parties.select("dept").distinct().select(
        "dept",
        F.lit(OTHERS).alias("party"),
        F.lit("Otros partidos").alias("party_name"),
        F.lit("Otros").alias("candidate"),
        F.lit(DEFAULT_COLOR).alias("color"),
        F.lit(None).cast("string").alias("photo"),
        F.lit(False).alias("known"),
    )
    return known.unionByName(others)


def venue_extent(venues: DataFrame) -> DataFrame:
    """Bounding box of each department's geolocated venues."""
    return bounding_box(venues.select("dept", "x", "y"))


# Reference SQL (DuckDB) of the governor view, after the cleaned-table prefix:
# geolocated round-1 governor venues, their votes and each department's top N.
GOVERNOR_VIEW_SQL = """
, pts AS (
  SELECT venue_id, arg_min(x, feature_id) AS x, arg_min(y, feature_id) AS y FROM (
    SELECT feature_id, CAST(id_loc AS VARCHAR) || '.' || CAST(reci AS VARCHAR) AS venue_id,
           TRY_CAST(json_extract(geometry, '$.coordinates[0]') AS DOUBLE) AS x,
           TRY_CAST(json_extract(geometry, '$.coordinates[1]') AS DOUBLE) AS y,
           json_extract_string(geometry, '$.type') AS kind
    FROM venue_layer)
  WHERE kind = 'Point' AND isfinite(x) AND isfinite(y) GROUP BY venue_id),
gt AS (SELECT * FROM vt WHERE round = 1 AND contest = 'gobernador-a'),
gvv AS (SELECT * FROM vv WHERE round = 1 AND contest = 'gobernador-a'),
geo AS (
  SELECT gt.dept, gt.venue_id, gt.registered, gt.valid_reported, gvv.valid_votes, pts.x, pts.y,
         gt.venue_name, gt.muni_name
  FROM gt JOIN gvv USING (round, dept, contest, venue_id) JOIN pts USING (venue_id)),
gvotes AS (SELECT vc.* FROM vc JOIN geo USING (dept, venue_id) WHERE vc.round = 1 AND vc.contest = 'gobernador-a'),
gpos AS (SELECT dept, party, ballot_pos FROM pos WHERE round = 1 AND contest = 'gobernador-a'),
dtot AS (SELECT dept, party, sum(votes) AS votes FROM gvotes GROUP BY ALL),
ranked AS (
  SELECT dtot.*, row_number() OVER (PARTITION BY dtot.dept ORDER BY votes DESC, gpos.ballot_pos, dtot.party) AS rk
  FROM dtot JOIN gpos USING (dept, party)),
topn AS (
  SELECT ranked.* FROM ranked LEFT JOIN departments d USING (dept) WHERE rk <= coalesce(d.top_n, 3)),
venue_party AS (SELECT dept, venue_id, party, sum(votes) AS votes FROM gvotes GROUP BY ALL),
slots AS (SELECT dept, party FROM topn UNION ALL SELECT DISTINCT dept, 'otros' FROM geo),
folded AS (
  SELECT vp.dept, vp.venue_id, CASE WHEN t.party IS NULL THEN 'otros' ELSE vp.party END AS party, sum(vp.votes) AS votes
  FROM venue_party vp LEFT JOIN topn t USING (dept, party) GROUP BY ALL),
vrows AS (
  SELECT geo.dept, geo.venue_id, slots.party, coalesce(f.votes, 0) AS votes
  FROM geo JOIN slots USING (dept) LEFT JOIN folded f USING (dept, venue_id, party)),
drows AS (SELECT dept, party, sum(votes) AS votes FROM vrows GROUP BY ALL)
"""

TOP_PARTIES_SQL = GOVERNOR_VIEW_SQL + """
SELECT dept, CAST(rk AS INTEGER) AS rank, party, CAST(votes AS BIGINT) AS votes FROM topn
"""

FOLD_OTHERS_SQL = GOVERNOR_VIEW_SQL + """
SELECT dept, 'venue' AS level, venue_id AS unit_id, party, CAST(votes AS BIGINT) AS votes FROM vrows
UNION ALL
SELECT dept, 'department', CAST(dept AS VARCHAR), party, CAST(votes AS BIGINT) FROM drows
"""

ORDERED_RESULTS_SQL = GOVERNOR_VIEW_SQL + """
SELECT drows.dept, drows.party, CAST(drows.votes AS BIGINT) AS votes,
       CASE WHEN sum(drows.votes) OVER (PARTITION BY drows.dept) = 0 THEN 0.0
            ELSE drows.votes / sum(drows.votes) OVER (PARTITION BY drows.dept) END AS share,
       CAST(row_number() OVER (PARTITION BY drows.dept
                               ORDER BY drows.party = 'otros', drows.votes DESC, gpos.ballot_pos, drows.party)
            AS INTEGER) AS rank
FROM drows LEFT JOIN gpos USING (dept, party)
"""

ATTACH_COORDINATES_SQL = GOVERNOR_VIEW_SQL + """
SELECT dept, venue_id, registered, valid_reported, valid_votes, x, y FROM geo
"""

BOUNDING_BOX_SQL = GOVERNOR_VIEW_SQL + """
SELECT dept, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y, CAST(count(*) AS BIGINT) AS venues
FROM geo GROUP BY dept
"""

COMPACT_VENUE_RESULTS_SQL = GOVERNOR_VIEW_SQL + """
, vwin AS (
  SELECT dept, venue_id, CASE WHEN total > 0 THEN party END AS winner FROM (
    SELECT vp.dept, vp.venue_id, vp.party,
           sum(vp.votes) OVER (PARTITION BY vp.dept, vp.venue_id) AS total,
           row_number() OVER (PARTITION BY vp.dept, vp.venue_id ORDER BY vp.votes DESC, gpos.ballot_pos, vp.party) AS rn
    FROM venue_party vp JOIN gpos USING (dept, party))
  WHERE rn = 1)
SELECT geo.dept, geo.venue_id, geo.registered, vwin.winner, geo.venue_name, geo.muni_name, geo.x, geo.y,
       vrows.party, CAST(vrows.votes AS BIGINT) AS votes
FROM geo JOIN vrows USING (dept, venue_id) LEFT JOIN vwin USING (dept, venue_id)
"""

GOVERNOR_PAGE_RESULTS_SQL = GOVERNOR_VIEW_SQL + """
, placed AS (SELECT vc.* FROM vc JOIN pts USING (venue_id) WHERE vc.round = 1 AND vc.contest = 'gobernador-a'),
ptot AS (SELECT dept, party, sum(votes) AS votes, min(ballot_pos) AS ballot_pos FROM placed GROUP BY ALL),
pranked AS (SELECT *, row_number() OVER (PARTITION BY dept ORDER BY votes DESC, ballot_pos, party) AS rk FROM ptot),
ptop AS (SELECT pranked.* FROM pranked LEFT JOIN departments d USING (dept) WHERE rk <= coalesce(d.top_n, 3)),
pslots AS (SELECT dept, party FROM ptop UNION ALL SELECT DISTINCT dept, 'otros' FROM ptot),
pfold AS (
  SELECT t.dept, CASE WHEN k.party IS NULL THEN 'otros' ELSE t.party END AS party, sum(t.votes) AS votes
  FROM ptot t LEFT JOIN ptop k USING (dept, party) GROUP BY ALL),
prows AS (
  SELECT s.dept, s.party, coalesce(f.votes, 0) AS votes, p.ballot_pos
  FROM pslots s LEFT JOIN pfold f USING (dept, party) LEFT JOIN ptot p USING (dept, party)),
meta AS (SELECT DISTINCT dept, party, party_name, color FROM party_registry)
SELECT prows.dept,
       CAST(row_number() OVER (PARTITION BY prows.dept ORDER BY prows.party = 'otros', prows.votes DESC,
                                prows.ballot_pos, prows.party) AS INTEGER) AS rank,
       prows.party, CAST(prows.votes AS BIGINT) AS votes,
       CASE WHEN sum(prows.votes) OVER (PARTITION BY prows.dept) = 0 THEN 0.0
            ELSE prows.votes / sum(prows.votes) OVER (PARTITION BY prows.dept) END AS share,
       CASE WHEN prows.party <> 'otros' THEN meta.party_name END AS party_name,
       CASE WHEN prows.party <> 'otros' THEN meta.color END AS color
FROM prows LEFT JOIN meta USING (dept, party)
"""

ATTACH_PARTY_METADATA_SQL = """
WITH parties AS (SELECT DISTINCT dept, party FROM mesa_votes WHERE round = 1 AND contest = 'gobernador-a'),
meta AS (SELECT DISTINCT dept, party, party_name, candidate, color, photo FROM party_registry)
SELECT p.dept, p.party,
       CASE WHEN m.party IS NOT NULL THEN m.party_name ELSE p.party END AS party_name,
       CASE WHEN m.party IS NOT NULL THEN m.candidate ELSE '' END AS candidate,
       CASE WHEN m.party IS NOT NULL THEN m.color ELSE '#b8b8b8' END AS color,
       CASE WHEN m.party IS NOT NULL THEN m.photo END AS photo,
       m.party IS NOT NULL AS known
FROM parties p LEFT JOIN meta m USING (dept, party)
UNION ALL
SELECT DISTINCT dept, 'otros', 'Otros partidos', 'Otros', '#b8b8b8', NULL, false FROM parties
"""
