"""Party rankings, top-N per department, folding into others and ranked breakdowns.

Rankings run as windows over per-party aggregates (a few dozen rows per
contest or department), never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tallyspark.functions import ratio
from tallyspark.operators.clean import K
from tallyspark.session import sized

OTHERS = "otros"
DEFAULT_TOP_N = 3


def party_ranking(votes: DataFrame) -> DataFrame:
    """Orders each contest's parties by the sum of venue shares and by total votes.

    ``share_sum`` adds each venue's unrounded share, so every venue counts equally;
    shares are summed as decimals, exactly and in any order. Ties go to the
    party whose smallest ``(dept, ballot_pos)`` is smaller, then to the label.
    """
    vp = votes.groupBy(*K, "venue_id", "party").agg(F.sum("votes").alias("votes"))
    w_venue = Window.partitionBy(*K, "venue_id")
    vp = vp.withColumn("_total", F.sum("votes").over(w_venue))
    share = F.when(
        F.col("_total") > 0, F.col("votes").cast("decimal(18,0)") / F.col("_total").cast("decimal(18,0)")
    )
    per_party = vp.groupBy("round", "contest", "party").agg(
        F.coalesce(F.sum(share), F.lit(0)).alias("share_sum"),
        F.sum("votes").cast("decimal(38,0)").alias("votes"),
    )
    first_pos = votes.groupBy("round", "contest", "party").agg(
        F.min(F.struct("dept", "ballot_pos")).alias("_first")
    )
    df = per_party.join(first_pos, ["round", "contest", "party"], "left")
    modes = F.array(
        F.struct(F.lit("share_sum").alias("mode"), F.col("share_sum").cast("decimal(38,18)").alias("score")),
        F.struct(F.lit("votes").alias("mode"), F.col("votes").cast("decimal(38,18)").alias("score")),
    )
    df = df.withColumn("_m", F.explode(modes)).select("round", "contest", "party", "_first", "_m.mode", "_m.score")
    w = Window.partitionBy("round", "contest", "mode").orderBy(F.desc("score"), "_first", "party")
    return df.select(
        "round",
        "contest",
        "mode",
        "party",
        F.col("score").cast("double").alias("score"),
        F.row_number().over(w).alias("rank"),
    )


def dept_party_totals(votes: DataFrame) -> DataFrame:
    """Votes per department and party with the party's ballot position (one contest, one round)."""
    return votes.groupBy("dept", "party").agg(
        F.sum("votes").cast("long").alias("votes"), F.min("ballot_pos").alias("ballot_pos")
    )


def ranked_dept_parties(totals: DataFrame) -> DataFrame:
    """Ranks each department's parties: most votes, then ballot position, then label."""
    w = Window.partitionBy("dept").orderBy(F.desc("votes"), "ballot_pos", "party")
    return totals.withColumn("rank", F.row_number().over(w).cast("int"))


def top_parties(totals: DataFrame, departments: DataFrame) -> DataFrame:
    """The first N parties of each department, N from ``departments.top_n`` (3 when NULL)."""
    n = F.broadcast(
        departments.select("dept", F.coalesce("top_n", F.lit(DEFAULT_TOP_N)).alias("_n")).dropDuplicates(["dept"])
    )
    ranked = ranked_dept_parties(totals).join(n, "dept", "left")
    keep = F.col("rank") <= F.coalesce("_n", F.lit(DEFAULT_TOP_N))
    return ranked.filter(keep).select("dept", "rank", "party", "votes", "ballot_pos")


def fold_units(unit_votes: DataFrame, units: DataFrame, top: DataFrame) -> DataFrame:
    """Keeps the department's top parties in every unit, 0 when absent, and sums the rest into ``otros``.

    ``unit_votes`` has ``(dept, unit_id, party, votes)``; ``units`` lists every
    unit ``(dept, unit_id)``; ``top`` is the output of :func:`top_parties`.
    Each unit gets exactly its department's top-N rows plus one ``otros`` row.
    """
    others = units.select("dept").distinct().select("dept", F.lit(OTHERS).alias("party"), F.lit(False).alias("_top"))
    slots = sized(top.select("dept", "party", F.lit(True).alias("_top")).unionByName(others), "top-parties")
    tagged = unit_votes.join(slots.where("_top"), ["dept", "party"], "left")
    folded_party = F.when(F.col("_top"), F.col("party")).otherwise(F.lit(OTHERS))
    folded = tagged.groupBy("dept", "unit_id", folded_party.alias("party")).agg(
        F.sum("votes").cast("long").alias("votes")
    )
    grid = units.select("dept", "unit_id").distinct().join(slots.drop("_top"), "dept", "inner")
    return grid.join(folded, ["dept", "unit_id", "party"], "left").select(
        "dept", "unit_id", "party", F.coalesce("votes", F.lit(0)).cast("long").alias("votes")
    )


def ordered_results(dept_rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Totals folded department rows, adds shares and ranks by votes with ``otros`` always last."""
    w_total = Window.partitionBy("dept")
    df = dept_rows.join(positions, ["dept", "party"], "left")
    df = df.withColumn("share", ratio("votes", F.sum("votes").over(w_total)))
    w = Window.partitionBy("dept").orderBy((F.col("party") == OTHERS).asc(), F.desc("votes"), "ballot_pos", "party")
    return df.select("dept", "party", "votes", "share", F.row_number().over(w).cast("int").alias("rank"))


def ranked_breakdown(venues: DataFrame, shares: DataFrame) -> DataFrame:
    """A venue's published shares as a ranked list of party, share and rebuilt votes (positive shares only).

    Votes are ``valid_votes * share`` rounded half up, computed on basis points so
    that a product ending in exactly .5 rounds up.
    """
    s = shares.filter((F.col("level") == "venue") & (F.col("share") > 0)).withColumnRenamed("unit_id", "venue_id")
    df = s.join(venues.select(*K, "venue_id", "valid_votes"), [*K, "venue_id"], "inner")
    w = Window.partitionBy("dept", "contest", "venue_id").orderBy(F.desc("share"), "party")
    bp = F.round(F.col("share") * 10000).cast("long")
    votes = F.greatest(F.floor((F.col("valid_votes") * bp + 5000) / 10000), F.lit(0)).cast("long")
    return df.select(
        "dept",
        "contest",
        "venue_id",
        F.row_number().over(w).cast("int").alias("rank"),
        "party",
        "share",
        votes.alias("votes"),
    )
