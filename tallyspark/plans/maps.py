"""Map page features: venue points and municipality polygons for a department, contest and view.

Everything is derived from the published round-1 venue results and rounded
venue shares, the same inputs the map page loads, and emitted as GeoJSON
feature text with ``to_json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import prov_unit_of_code
from tallyspark.operators import ranking, territory
from tallyspark.operators.clean import registry
from tallyspark.sinks.keyed_json import JSON_OPTIONS


BALLOT_FIGURES = ["blank_votes", "null_votes", "cast_votes", "invalid_rate"]


def _scope_level(contests: DataFrame, contest: str):
    return registry(contests).scope_level(F.lit(contest))


def municipality_names(turnout: DataFrame, departments: DataFrame, dept: int) -> DataFrame:
    """(muni_id, muni_name, prov_name, dept_name) of a department; a province without a name gets a generated label."""
    munis = turnout.filter(F.col("dept") == dept).groupBy("dept", "prov", "muni_id").agg(F.min("muni_name").alias("muni_name"), F.min("prov_name").alias("_prov"))
    prov_name = F.coalesce(F.min("_prov").over(Window.partitionBy("prov")), F.format_string("Provincia %02d", "prov"))
    depts = departments.filter(F.col("dept") == dept).groupBy("dept").agg(F.min("dept_name").alias("dept_name"))
    return munis.withColumn("prov_name", prov_name).join(depts, "dept", "left").select("muni_id", "muni_name", "prov_name", "dept_name")


def venue_features(
    venues: DataFrame,
    names: DataFrame,
    shares: DataFrame,
    local_winners: DataFrame,
    scope_winners: DataFrame,
    contests: DataFrame,
    dept: int = 8,
    contest: str = "gobernador-a",
    view: str = "municipality",
) -> DataFrame:
    """One point feature per venue: names, counts, ranked breakdown, local winner and scope winner.

    The scope winner is the municipality's in a municipal contest; otherwise the
    weighted winner of the venue's province or municipality (by ``view``), and
    the department's winner where that has none.
    """
    v = venues.filter((F.col("dept") == dept) & (F.col("contest") == contest))
    s = shares.filter((F.col("dept") == dept) & (F.col("contest") == contest))
    breakdown = ranking.ranked_breakdown(v, s).groupBy("dept", "contest", "venue_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "party", "share", "votes"))).alias("breakdown")
    )
    weighted = territory.weighted_scope_winner(v, s, view).select("venue_id", F.col("unit_winner").alias("_weighted"))
    local = local_winners.select("round", "dept", "contest", "venue_id", F.col("winner").alias("local_winner"))
    muni_w = scope_winners.select(
        "round", "dept", "contest", F.col("scope_id").alias("muni_id"), F.col("winner").alias("_muni_winner")
    )
    dept_w = scope_winners.filter(F.col("scope_id") == F.col("dept").cast("string")).select(
        "round", "dept", "contest", F.col("winner").alias("_dept_winner")
    )
    df = (
        v.withColumn("scope_level", _scope_level(contests, contest))
        .join(names, "muni_id", "left")
        .join(breakdown, ["dept", "contest", "venue_id"], "left")
        .join(local, ["round", "dept", "contest", "venue_id"], "left")
        .join(weighted, "venue_id", "left")
        .join(muni_w, ["round", "dept", "contest", "muni_id"], "left")
        .join(dept_w, ["round", "dept", "contest"], "left")
    )
    scope_winner = F.when(F.col("scope_level") == "municipio", F.col("_muni_winner")).otherwise(
        F.coalesce("_weighted", "_dept_winner")
    )
    props = F.struct(
        "venue_id",
        "venue_name",
        "muni_id",
        "muni_name",
        "prov_name",
        "dept_name",
        "registered",
        "cast_votes",
        "valid_votes",
        "blank_votes",
        "null_votes",
        "valid_rate",
        "scope_winner_share",
        "local_winner",
        scope_winner.alias("scope_winner"),
        F.coalesce("breakdown", F.array()).alias("breakdown"),
    )
    geometry = F.struct(F.lit("Point").alias("type"), F.array("x", "y").alias("coordinates"))
    feature = F.to_json(F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"), props.alias("properties")), JSON_OPTIONS)
    return df.select(
        "dept",
        "contest",
        "venue_id",
        "muni_id",
        "venue_name",
        "local_winner",
        scope_winner.alias("scope_winner"),
        "x",
        "y",
        feature.alias("feature"),
    )


def territory_features(
    polygons: DataFrame,
    names: DataFrame,
    summaries: DataFrame,
    scope_shares: DataFrame,
    rollup: DataFrame,
    breakdown: DataFrame,
    contests: DataFrame,
    dept: int = 8,
    contest: str = "gobernador-a",
    view: str = "municipality",
) -> DataFrame:
    """One feature per named municipality polygon of the department.

    A municipal contest carries the municipality's summary and shares; a
    departmental one the province or municipality roll-up of ``view``, with its
    ballot figures and ranked parties from ``breakdown``.
    Polygons are not dissolved; polygons without a name are dropped.
    """
    polys = territory.department_polygons(polygons, dept).join(
        names.select("feature_id", "muni_name", "prov_label"), "feature_id", "left"
    )
    polys = polys.withColumn("name", F.coalesce("muni_name", "nombre")).filter(F.col("name").isNotNull())
    polys = polys.withColumn("scope_level", _scope_level(contests, contest))
    summ = summaries.filter((F.col("round") == 1) & (F.col("dept") == dept) & (F.col("contest") == contest))
    summ = summ.select(
        F.col("scope_id").alias("muni_id"),
        F.col("winner").alias("m_winner"),
        F.col("winner_share").alias("m_share"),
        F.col("valid_votes").alias("m_valid"),
        F.col("registered").alias("m_registered"),
        F.col("valid_rate").alias("m_rate"),
    )
    sh = scope_shares.filter(
        (F.col("round") == 1) & (F.col("dept") == dept) & (F.col("contest") == contest) & (F.col("level") == "scope")
    )
    sh = sh.groupBy(F.col("unit_id").alias("muni_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("party", "share"))).alias("m_shares")
    )
    roll = rollup.filter((F.col("dept") == dept) & (F.col("contest") == contest) & (F.col("level") == view))
    roll = roll.select(
        F.col("unit_id").alias("_roll_unit"),
        F.col("winner").alias("r_winner"),
        F.col("winner_share").alias("r_share"),
        F.col("valid_votes").alias("r_valid"),
        F.col("registered").alias("r_registered"),
        F.col("valid_per_registered").alias("r_rate"),
    )
    parties = breakdown.filter((F.col("dept") == dept) & (F.col("contest") == contest) & (F.col("level") == view))
    parties = parties.groupBy(F.col("unit_id").alias("_roll_unit")).agg(
        *[F.first(c).alias(c) for c in BALLOT_FIGURES],
        F.array_sort(F.collect_list(F.struct("rank", "party", "share", "votes"))).alias("breakdown"),
    )
    municipal = F.col("scope_level") == "municipio"
    df = (
        polys.withColumn("_roll_unit", territory.unit_of(view))
        .join(summ, "muni_id", "left")
        .join(sh, "muni_id", "left")
        .join(roll, "_roll_unit", "left")
        .join(parties, "_roll_unit", "left")
    )

    def pick(m: str, r: str) -> F.Column:
        return F.when(municipal, F.col(m)).otherwise(F.col(r))

    df = df.select(
        "feature_id",
        "muni_id",
        F.when(municipal, F.col("muni_id")).otherwise(F.col("_roll_unit")).alias("unit_id"),
        "name",
        "prov_label",
        "geometry",
        pick("m_winner", "r_winner").alias("winner"),
        pick("m_share", "r_share").alias("winner_share"),
        pick("m_valid", "r_valid").alias("valid_votes"),
        pick("m_registered", "r_registered").alias("registered"),
        pick("m_rate", "r_rate").alias("valid_rate"),
        F.when(municipal, F.col("m_shares")).alias("shares"),
        *BALLOT_FIGURES,
        "breakdown",
    )
    props = F.struct("muni_id", "unit_id", "name", "prov_label", "winner", "winner_share", "valid_votes", "registered", "valid_rate", "shares", *BALLOT_FIGURES, "breakdown")
    feature = F.concat(
        F.lit('{"type":"Feature","geometry":'),
        F.col("geometry"),
        F.lit(',"properties":'),
        F.to_json(props, JSON_OPTIONS),
        F.lit("}"),
    )
    return df.select("feature_id", "muni_id", "unit_id", "name", "winner", "valid_votes", "registered", feature.alias("feature"))


def department_view(venue_feats: DataFrame, territory_feats: DataFrame, prov: int | None = None, muni: str | None = None) -> DataFrame:
    """Both layers of a map view as ``(layer, id, feature)`` rows, drilled down to a province or municipality if given."""
    inside = F.lit(True)
    if prov is not None:
        inside &= prov_unit_of_code("muni_id").endswith(f"{prov:02d}")
    if muni is not None:
        inside &= F.col("muni_id") == muni
    venue_feats, territory_feats = venue_feats.filter(inside), territory_feats.filter(inside)
    points = venue_feats.select(F.lit("venues").alias("layer"), F.col("venue_id").alias("id"), "feature")
    polys = territory_feats.select(F.lit("territories").alias("layer"), F.col("feature_id").cast("string").alias("id"), "feature")
    return points.unionByName(polys)
