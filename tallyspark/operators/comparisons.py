"""Comparisons of vote distributions: between contests, and between a polling table and the rest of its venue."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import ratio, strip_zeros
from tallyspark.functions.text import party_key
from tallyspark.operators.clean import K
from tallyspark.operators.history import PAST_RESULTS_SQL

GOVERNOR, MAYOR = "gobernador-a", "alcaldesaalcalde"
UNLIKELY = 0.001
# Coefficients of a rational approximation of the complementary error function, exact to 1.2e-7 of its value.
ERFC = (-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806, 0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277)


def label_key(party: str = "party") -> Column:
    """A party label in upper case without accents and white space."""
    return F.regexp_replace(party_key(party), " ", "")


def split_tickets(votes: DataFrame) -> DataFrame:
    """Each party's governor and mayor shares per municipality, and the least share of voters who split their vote.

    ``votes`` are counted vote rows. Municipalities without votes in one of the contests have no rows.
    """
    chosen = votes.where((F.col("round") == 1) & F.col("contest").isin(GOVERNOR, MAYOR))
    in_contest = lambda name: F.coalesce(F.sum(F.when(F.col("contest") == name, F.col("votes"))), F.lit(0))
    parties = chosen.groupBy("dept", "muni_id", label_key().alias("party")).agg(in_contest(GOVERNOR).alias("g"), in_contest(MAYOR).alias("m"))
    municipality = Window.partitionBy("dept", "muni_id")
    totals = parties.withColumns({"all_g": F.sum("g").over(municipality), "all_m": F.sum("m").over(municipality)}).where("all_g > 0 and all_m > 0")
    # The distance is summed in whole numbers, so it doesn't depend on the order of parties.
    apart = F.sum(F.abs(F.col("g").cast("decimal(18,0)") * F.col("all_m") - F.col("m").cast("decimal(18,0)") * F.col("all_g"))).over(municipality)
    split = apart.cast("double") / (2.0 * F.col("all_g") * F.col("all_m"))
    return totals.select("dept", "muni_id", "party", ratio("g", "all_g").alias("governor_share"), ratio("m", "all_m").alias("mayor_share"), split.alias("split_share"))


def _erfc(z: Column) -> Column:
    t = 1 / (1 + z / 2)
    series = F.lit(0.0)
    for c in reversed(ERFC):
        series = series * t + c
    return t * F.exp(series - z * z)


def chi_square_tail(x: Column, freedom: Column) -> Column:
    """The probability that a chi-square variable with so many degrees of freedom exceeds ``x``."""
    half = x / 2
    odd = freedom % 2 == 1
    # Each further pair of degrees of freedom adds one term, made from the term before it.
    first = F.when(odd, 2 * F.sqrt(half / math.pi) * F.exp(-half)).otherwise(F.exp(-half))
    offset = F.when(odd, 0.5).otherwise(0.0)
    start = F.struct(F.lit(0.0).alias("sum"), first.alias("term"))
    steps = F.when(freedom >= 2, F.sequence(F.lit(1), F.floor(freedom / 2).cast("int"))).otherwise(F.array().cast("array<int>"))
    terms = F.aggregate(steps, start, lambda at, i: F.struct((at["sum"] + at["term"]).alias("sum"), (at["term"] * half / (i + offset)).alias("term")), lambda at: at["sum"])
    return terms + F.when(odd, _erfc(F.sqrt(half))).otherwise(0.0)


def unusual_tables(votes: DataFrame, unlikely: float = UNLIKELY) -> DataFrame:
    """Polling tables whose party votes differ from those of all others in their venue by more than chance explains.

    ``votes`` are counted vote rows. ``chi2`` compares a polling table with the rest of its
    venue; it is unusual if chance exceeds that with a probability below ``unlikely``.
    Venues with a single polling table have no rows.
    """
    venue = [*K, "venue_id"]
    cells = votes.groupBy(*venue, "table_id", label_key().alias("party")).agg(F.sum("votes").alias("v"))
    filled = cells.where("v > 0")
    tables = filled.groupBy(*venue, "table_id").agg(F.sum("v").alias("n"), F.map_from_entries(F.collect_list(F.struct("party", "v"))).alias("own"))
    parties = filled.groupBy(*venue, "party").agg(F.sum("v").alias("v")).groupBy(*venue).agg(F.sum("v").alias("total"), F.array_sort(F.collect_list(F.struct("party", "v"))).alias("all"))
    both = tables.join(parties, venue).where("n < total")
    # For two rows the statistic is a sum over parties of (votes here - expected)^2 by total^2 / (n * rest * party's votes).
    off = lambda p: F.coalesce(F.try_element_at("own", p["party"]), F.lit(0)) - F.col("n") * p["v"] / F.col("total")
    sums = F.aggregate("all", F.lit(0.0), lambda at, p: at + off(p) * off(p) / p["v"])
    chi2 = F.when(F.size("all") < 2, 0.0).otherwise(sums * F.col("total") * F.col("total") / (F.col("n").cast("double") * (F.col("total") - F.col("n"))))
    judged = both.select(*venue, "table_id", F.col("n").alias("votes"), F.size("all").cast("long").alias("parties"), chi2.alias("chi2"))
    unusual = (F.col("parties") > 1) & (chi_square_tail(F.col("chi2"), F.col("parties") - 1) < unlikely)
    return judged.withColumn("unusual", unusual)


def past_election_swing(past: DataFrame, votes: DataFrame, contests: DataFrame) -> DataFrame:
    """Each party's share in a municipality in every past election to the same office, and its share today.

    ``past`` are long past results with the name of their subprocess, ``votes`` counted
    vote rows. A municipality needs votes on both sides, and a party votes on either.
    ``volatility`` is half the sum of all changes of share in the municipality.
    """
    offices = contests.select(F.col("contest").alias("subprocess"), F.col("slug").alias("contest"))
    place = ["file_id", "contest", "year", "muni_id"]
    before = past.where("votes >= 0 and muni_code is not null").join(F.broadcast(offices), "subprocess")
    before = before.select("file_id", "contest", "year", strip_zeros("muni_code").alias("muni_id"), party_key("option").alias("party"), "votes")
    before = before.where("party != ''").groupBy(*place, "party").agg(F.sum("votes").alias("before"))
    today = votes.where("round = 1").select("contest", "muni_id", party_key("party").alias("party"), "votes")
    today = today.where("party != ''").groupBy("contest", "muni_id", "party").agg(F.sum("votes").alias("now"))
    here = before.select(*place).distinct().join(today, ["contest", "muni_id"])
    sides = before.withColumn("now", F.lit(0).cast("long")).unionByName(here.withColumn("before", F.lit(0).cast("long")))
    parties = sides.groupBy(*place, "party").agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    municipality = Window.partitionBy("file_id", "contest", "muni_id")
    totals = parties.withColumns({"all_before": F.sum("before").over(municipality), "all_now": F.sum("now").over(municipality)}).where("all_before > 0 and all_now > 0")
    # Summed in whole numbers, as in split_tickets.
    apart = F.sum(F.abs(F.col("before").cast("decimal(18,0)") * F.col("all_now") - F.col("now").cast("decimal(18,0)") * F.col("all_before"))).over(municipality)
    volatility = apart.cast("double") / (2.0 * F.col("all_before") * F.col("all_now"))
    shares = totals.select(*place, "party", ratio("before", "all_before").alias("past_share"), ratio("now", "all_now").alias("share"), volatility.alias("volatility"))
    return shares.where("past_share > 0 or share > 0")


# Reference SQL (DuckDB), after the cleaned-table prefix.
SPLIT_TICKETS_SQL = """
, l AS (SELECT dept, muni_id, contest, regexp_replace(upper(strip_accents(party)), '\\s+', '', 'g') AS party, votes
        FROM vc WHERE round = 1 AND contest IN ('gobernador-a', 'alcaldesaalcalde')),
p AS (SELECT dept, muni_id, party, coalesce(sum(votes) FILTER (contest = 'gobernador-a'), 0) AS g,
             coalesce(sum(votes) FILTER (contest = 'alcaldesaalcalde'), 0) AS m FROM l GROUP BY ALL),
t AS (SELECT *, sum(g) OVER w AS tg, sum(m) OVER w AS tm FROM p WINDOW w AS (PARTITION BY dept, muni_id))
SELECT dept, muni_id, party, g / tg AS governor_share, m / tm AS mayor_share,
       sum(abs(g / tg - m / tm)) OVER (PARTITION BY dept, muni_id) / 2 AS split_share
FROM t WHERE tg > 0 AND tm > 0
"""

PAST_ELECTION_SWING_SQL = PAST_RESULTS_SQL + """
, b AS (SELECT p.file_id, r.slug AS contest, p.year, ltrim(p.muni_code, '0') AS muni_id,
               upper(trim(regexp_replace(strip_accents(p.option), '\\s+', ' ', 'g'))) AS party, sum(p.votes) AS v
        FROM past p JOIN contest_registry r ON r.contest = p.subprocess WHERE p.votes >= 0 AND p.muni_code IS NOT NULL GROUP BY ALL),
n AS (SELECT contest, CAST(dept * 10000 + prov * 100 + sec AS VARCHAR) AS muni_id,
             upper(trim(regexp_replace(strip_accents(party), '\\s+', ' ', 'g'))) AS party, sum(votes) AS v
      FROM (SELECT DISTINCT * FROM mesa_votes) WHERE round = 1 AND votes >= 0 GROUP BY ALL),
bt AS (SELECT file_id, contest, year, muni_id, sum(v) AS total FROM b GROUP BY ALL HAVING sum(v) > 0),
nt AS (SELECT contest, muni_id, sum(v) AS total FROM n GROUP BY ALL HAVING sum(v) > 0),
u AS (SELECT bt.file_id, bt.contest, bt.year, bt.muni_id, bt.total AS tb, nt.total AS tn FROM bt JOIN nt USING (contest, muni_id)),
k AS (SELECT u.*, b.party FROM u JOIN b USING (file_id, muni_id) UNION SELECT u.*, n.party FROM u JOIN n USING (contest, muni_id)),
s AS (SELECT k.file_id, k.contest, k.year, k.muni_id, k.party, coalesce(b.v, 0) / tb AS past_share, coalesce(n.v, 0) / tn AS share
      FROM k LEFT JOIN b USING (file_id, muni_id, party) LEFT JOIN n ON n.contest = k.contest AND n.muni_id = k.muni_id AND n.party = k.party)
SELECT *, sum(abs(past_share - share)) OVER (PARTITION BY file_id, muni_id) / 2 AS volatility FROM s
WHERE past_share > 0 OR share > 0
"""
