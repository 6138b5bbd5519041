"""Strongholds: groups of neighbouring venues where the same party won.

Venues are points on a sphere, in cubes so small that any two venues of one cube are
neighbours. Cubes, not venues, are then linked, so a dense city gives few pairs.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import party_key
from tallyspark.operators.clean import CLEAN_TALLIES_SQL
from tallyspark.operators.components import components
from tallyspark.operators.geo import VENUE_POINTS_SQL
from tallyspark.operators.votes import VENUE_WINNERS_SQL
from tallyspark.session import stored

EARTH_KM = 6371.0088
NEAR_KM = 2.0
AXES = ("px", "py", "pz")
CUBE = ["dept", "party", "cx", "cy", "cz"]


def _squared(parts: list[Column]) -> Column:
    return reduce(add, [p * p for p in parts])


def _box_gap(low: Column, high: Column, other_low: Column, other_high: Column) -> Column:
    """How far two boxes (or a point, as both its corners) are apart, squared."""
    return _squared([F.greatest(low[a] - other_high[a], other_low[a] - high[a], F.lit(0.0)) for a in AXES])


def _linked_cubes(spark: SparkSession, venues: DataFrame, reach: float) -> DataFrame:
    """Pairs of cubes that hold venues within ``reach`` of each other; at least as many as connect them."""
    spot = F.struct(*AXES)
    corner = lambda pick: F.struct(*[pick(a).alias(a) for a in AXES]).alias("low" if pick is F.min else "high")
    ends = F.array(*[pick(spot, F.col(a)) for a in AXES for pick in (F.min_by, F.max_by)]).alias("ends")
    cubes = stored(spark, venues.groupBy(*CUBE).agg(F.min("node").alias("node"), corner(F.min), corner(F.max), ends), "cubes")
    # Venues within reach are at most two cubes apart on each axis; each pair is made once.
    around = F.array(*[F.struct(*[F.lit(d).alias(n) for d, n in zip(step, "xyz")]) for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)])
    moved = cubes.withColumn("_step", F.explode(around))
    moved = moved.select("dept", "party", *[(F.col(f"c{a}") + F.col(f"_step.{a}")).alias(f"c{a}") for a in "xyz"], *[F.col(c).alias(f"a_{c}") for c in ("node", "low", "high", "ends")])
    pairs = moved.join(cubes, CUBE).where(_box_gap(F.col("a_low"), F.col("a_high"), F.col("low"), F.col("high")) <= reach**2)
    # The outermost venues of dense cubes settle most pairs.
    met = F.exists("a_ends", lambda p: F.exists("ends", lambda q: _squared([p[a] - q[a] for a in AXES]) <= reach**2))
    pairs = stored(spark, pairs.withColumn("met", met).drop("a_ends", "ends"), "cube-pairs")
    sure = pairs.where("met").select("a_node", "node")
    roots = components(spark, sure)
    root_of = lambda side: roots.toDF(side, f"{side}_root")
    placed = pairs.where("not met").join(root_of("a_node"), "a_node", "left").join(root_of("node"), "node", "left")
    open_pairs = placed.where(F.coalesce("a_node_root", "a_node") != F.coalesce("node_root", "node"))
    # For the others, only venues near the other cube's box are compared.
    members = venues.join(cubes.select(*CUBE, F.col("node").alias("cube")), CUBE).select("cube", spot.alias("spot")).distinct()
    near = lambda low, high: _box_gap(F.col("spot"), F.col("spot"), F.col(low), F.col(high)) <= reach**2
    first = open_pairs.join(members, F.col("a_node") == F.col("cube")).where(near("low", "high")).withColumnRenamed("spot", "p").drop("cube")
    both = first.join(members, F.col("node") == F.col("cube")).where(near("a_low", "a_high"))
    found = both.where(_squared([F.col("p")[a] - F.col("spot")[a] for a in AXES]) <= reach**2).select("a_node", "node").distinct()
    return sure.unionByName(found)


def party_strongholds(spark: SparkSession, winners: DataFrame, points: DataFrame, near_km: float = NEAR_KM) -> DataFrame:
    """The stronghold of each venue that has a winner and a point.

    ``winners`` are venue winners of one contest. Venues of one department and party that
    lie at most ``near_km`` apart are neighbours, and a stronghold is all venues that
    neighbours link. It is named after its smallest venue key.
    """
    # A distance over the ground as a straight line through the sphere.
    reach = 2 * EARTH_KM * math.sin(near_km / (2 * EARTH_KM))
    side = reach / math.sqrt(3) * (1 - 1e-9)
    lon, lat = F.radians("x"), F.radians("y")
    spot = {"px": EARTH_KM * F.cos(lat) * F.cos(lon), "py": EARTH_KM * F.cos(lat) * F.sin(lon), "pz": EARTH_KM * F.sin(lat)}
    venues = winners.where("winner is not null").join(points, "venue_id").withColumns(spot)
    cube = [F.floor(F.col(f"p{a}") / side).alias(f"c{a}") for a in "xyz"]
    node = F.concat_ws("/", "dept", "venue_id").alias("node")
    venues = stored(spark, venues.select("dept", party_key("winner").alias("party"), *cube, node, "venue_id", "winner_votes", "valid_votes", *AXES), "won-venues")
    roots = components(spark, _linked_cubes(spark, venues, reach))
    own = venues.groupBy(*CUBE).agg(F.min("node").alias("node")).join(roots, "node", "left")
    grouped = venues.drop("node").join(own.select(*CUBE, F.coalesce("root", "node").alias("root")), CUBE)
    sums = grouped.groupBy("root").agg(F.count("*").alias("venues"), F.sum("winner_votes").alias("party_votes"), F.sum("valid_votes").alias("all_votes"))
    named = grouped.select("dept", "venue_id", "party", "root").join(sums, "root")
    return named.select("dept", "venue_id", "party", F.substring_index("root", "/", -1).alias("stronghold_id"), "venues", "party_votes", F.col("all_votes").alias("valid_votes"))


# Reference SQL (DuckDB): all pairs of venues, followed link by link.
PARTY_STRONGHOLDS_SQL = f"""
WITH RECURSIVE w AS ({CLEAN_TALLIES_SQL + VENUE_WINNERS_SQL}), p AS ({VENUE_POINTS_SQL}),
v AS (SELECT w.dept, w.venue_id, upper(trim(regexp_replace(strip_accents(winner), '\\s+', ' ', 'g'))) AS party, winner_votes, valid_votes,
             radians(x) AS lon, radians(y) AS lat
      FROM w JOIN p USING (venue_id) WHERE round = 1 AND contest = 'gobernador-a' AND winner IS NOT NULL),
n AS (SELECT a.dept, a.venue_id AS a, b.venue_id AS b FROM v a JOIN v b ON a.dept = b.dept AND a.party = b.party
      WHERE 2 * {EARTH_KM} * asin(sqrt(pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) <= {NEAR_KM}),
r AS (SELECT dept, a, b FROM n UNION SELECT r.dept, r.a, n.b FROM r JOIN n ON r.dept = n.dept AND r.b = n.a)
SELECT r.dept, r.a AS venue_id, any_value(m.party) AS party, min(r.b) AS stronghold_id, count(*) AS venues,
       CAST(sum(m.winner_votes) AS BIGINT) AS party_votes, CAST(sum(m.valid_votes) AS BIGINT) AS valid_votes
FROM r JOIN v m ON m.dept = r.dept AND m.venue_id = r.b GROUP BY r.dept, r.a
"""
