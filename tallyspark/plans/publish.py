"""Publications: the documents the map pages load, written as keyed JSON Lines.

Each publication is a new version below its folder, and readers take the latest,
so documents of a department or contest that no longer has results never linger
from an earlier run. The
venue-level table of a publication is written once as Parquet in that folder
and every document is derived from it, so the fact tables are scanned once
however many documents are produced.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import downloads as dl
from tallyspark.operators.clean import registry
from tallyspark.operators.ranking import party_ranking
from tallyspark.operators.votes import sparse_shares
from tallyspark.plans import governor, results
from tallyspark.sinks.keyed_json import largest_department, latest_version, new_version, read_values, write_keyed_json

COUNT_FIELDS = ["valid_votes", "blank_votes", "null_votes", "cast_votes", "registered"]
SUMMARY_FIELDS = ["name", "winner", "winner_share", *COUNT_FIELDS, "valid_rate"]

# Folders of a round-1 publication, what their documents hold and which fields are text.
ROUND_DOCUMENTS = [
    ("resultados", "results", ["muni_id", "venue_name"]),
    ("departamentos", "summaries", ["name", "winner"]),
    ("municipios", "summaries", ["name", "winner"]),
    ("partidos", "parties", []),
    ("porcentajes_recintos", "venue_shares", []),
    ("porcentajes_ambitos", "scope_shares", []),
    ("timestamp", "as_of", ["as_of"]),
]


@dataclass
class Publication:
    """Where a publication was written and its main table."""

    path: str
    rows: DataFrame


def _materialized(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def publish_round_results(
    spark: SparkSession,
    out: str,
    turnout: DataFrame,
    tally: DataFrame,
    points: DataFrame,
    contests: DataFrame,
    departments: DataFrame,
    downloads: DataFrame,
    round_no: int = 1,
) -> Publication:
    """Round-1 documents per contest: venue results, scope summaries, party order and party shares; and the as-of time.

    Ratios are published rounded half up to 4 places of their exact fractions.
    Where departments share a key, its record is that of the largest one; the
    returned rows keep all of them.
    """
    out = new_version(out)
    t1 = turnout.filter(F.col("round") == round_no)
    v1 = tally.filter(F.col("round") == round_no)
    venues = results.rounded_venue_results(results.venue_results(t1, v1, points, contests))
    venues = _materialized(spark, venues.select(*results.VENUE_RESULT_COLUMNS, "scope_winner_votes"), f"{out}/_venues")
    placed = largest_department(venues, ["contest", "venue_id"])
    write_keyed_json(placed, f"{out}/resultados", "venue_id", results.VENUE_RESULT_COLUMNS[4:], ["contest"])

    summary = results.scope_summary(t1, v1, contests, departments, rounded=True)
    summary = _materialized(spark, largest_department(summary, ["contest", "scope_id"]), f"{out}/_ambitos")
    of_municipality = registry(contests).scope_level() == "municipio"
    for folder, in_level in (("departamentos", ~of_municipality), ("municipios", of_municipality)):
        write_keyed_json(summary.filter(in_level), f"{out}/{folder}", "scope_id", SUMMARY_FIELDS, ["contest"])

    order = party_ranking(v1).filter(F.col("mode") == ("share_sum" if round_no == 1 else "votes"))
    write_keyed_json(order, f"{out}/partidos", "party", ["rank"], ["contest"])
    shares = largest_department(sparse_shares(v1, contests), ["contest", "level", "unit_id"])
    shares = shares.groupBy("contest", "level", "unit_id").agg(F.map_from_entries(F.collect_list(F.struct("party", "share"))).alias("shares"))
    shares = _materialized(spark, shares, f"{out}/_porcentajes")
    for folder, level in (("porcentajes_recintos", "venue"), ("porcentajes_ambitos", "scope")):
        write_keyed_json(shares.filter(F.col("level") == level), f"{out}/{folder}", "unit_id", F.col("shares"), ["contest"])

    as_of = dl.results_as_of(dl.refresh_tally_snapshots(downloads)).filter(F.col("round") == round_no)
    as_of = as_of.withColumn("as_of", F.date_format("as_of", "yyyy-MM-dd HH:mm:ss"))
    write_keyed_json(as_of, f"{out}/timestamp", "round", ["as_of"])
    return Publication(out, venues.select(*results.VENUE_RESULT_COLUMNS))


def published_values(spark: SparkSession, out: str) -> DataFrame:
    """Every value of the last round-1 publication below ``out``, read back from its documents."""
    latest = latest_version(spark, out)
    found = [
        read_values(spark, f"{latest}/{folder}", text).select(F.lit(document).alias("document"), "*")
        for folder, document, text in ROUND_DOCUMENTS
    ]
    return reduce(DataFrame.unionByName, found)


def publish_governor_view(
    spark: SparkSession,
    out: str,
    turnout: DataFrame,
    tally: DataFrame,
    points: DataFrame,
    departments: DataFrame,
) -> Publication:
    """Governor documents: one per department keyed by venue, and the manifest of all departments.

    ``turnout`` and ``tally`` are round-1 governor rows.
    """
    out = new_version(out)
    venues = governor.attach_coordinates(turnout, tally, points)
    venues = _materialized(spark, venues, f"{out}/_venues")
    compact = governor.compact_venue_results(turnout, tally, venues, departments)
    compact = _materialized(spark, compact, f"{out}/_compact")
    per_venue = compact.groupBy("dept", "venue_id").agg(
        F.first("registered").alias("registered"),
        F.first("winner").alias("winner"),
        F.first("venue_name").alias("venue_name"),
        F.first("muni_name").alias("muni_name"),
        F.first("x").alias("x"),
        F.first("y").alias("y"),
        F.map_from_entries(F.collect_list(F.struct("party", "votes"))).alias("resultados"),
    )
    record = ["registered", "winner", "venue_name", "muni_name", "x", "y", "resultados"]
    write_keyed_json(per_venue, f"{out}/departamentos", "venue_id", record, ["dept"])
    manifest = governor.department_manifest(tally, venues, departments)
    write_keyed_json(manifest, f"{out}/manifiesto", "dept", ["dept_name", "cx", "cy", "parties", "winner"])
    return Publication(out, compact)


def runoff_venue_results(turnout: DataFrame, tally: DataFrame, points: DataFrame, contests: DataFrame) -> DataFrame:
    """Round-2 governor venue results: venues without votes or points stay, with 0 rates or NULL coordinates."""
    r2t = governor.governor_rows(turnout, round_no=2)
    r2v = governor.governor_rows(tally, round_no=2)
    df = results.venue_results(r2t, r2v, points, contests, keep_empty=True, keep_unplaced=True)
    return df.select("dept", *[c for c in results.VENUE_RESULT_COLUMNS if c not in ("round", "dept", "contest")])


def publish_runoff_results(
    spark: SparkSession,
    out: str,
    turnout: DataFrame,
    tally: DataFrame,
    points: DataFrame,
    contests: DataFrame,
    departments: DataFrame,
    downloads: DataFrame,
) -> Publication:
    """Runoff documents: venue results, municipality and department summaries, party shares and the as-of time."""
    out = new_version(out)
    venues = _materialized(spark, runoff_venue_results(turnout, tally, points, contests), f"{out}/_venues")
    record = ["muni_id", "venue_name", *COUNT_FIELDS, "valid_rate", "scope_winner_share", "x", "y"]
    write_keyed_json(venues, f"{out}/resultados", "venue_id", record, ["dept"])
    r2t = governor.governor_rows(turnout, round_no=2)
    r2v = governor.governor_rows(tally, round_no=2)
    dept_summary = results.scope_summary(r2t, r2v, contests, departments)
    write_keyed_json(dept_summary, f"{out}/departamentos", "scope_id", SUMMARY_FIELDS)
    munis = results.municipality_dim(r2t, r2v, contests).filter(F.col("round") == 2)
    write_keyed_json(munis, f"{out}/municipios", "muni_id", ["dept", "muni_name", "has_results"])
    shares = results.party_share_table(r2v, contests).withColumn("_key", F.concat_ws("|", "level", "unit_id", "party"))
    write_keyed_json(shares, f"{out}/partidos", "_key", ["level", "unit_id", "party", "share", "party_rank"])
    as_of = dl.results_as_of(dl.refresh_tally_snapshots(downloads)).filter(F.col("round") == 2)
    as_of.write.mode("errorifexists").json(f"{out}/timestamp")
    return Publication(out, venues)
