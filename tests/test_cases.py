"""Hand-computed cases: keys, winners, ties, rankings, rounding, folding, reallocation and geometry."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.functions import padded_muni_id, party_key, round_ratio, slugify, strip_zeros, venue_id
from tallyspark.operators import geo, ranking
from tallyspark.operators.geo import hull_center

from helpers import rows_of, turnout_row, vote_row, write_case


def test_look_alike_venue_keys_stay_distinct(spark):
    df = spark.createDataFrame([(7, 1), (7, 10)], "loc long, venue int")
    assert sorted(r[0] for r in df.select(venue_id()).collect()) == ["7.1", "7.10"]


def test_padded_code_and_reverse_parse(spark):
    df = spark.createDataFrame([(8, 3, 2, "080302"), (8, 123, 2, "8123002")], "dept int, prov int, sec int, c string")
    out = df.select(padded_muni_id().alias("m"), strip_zeros("c").alias("s")).collect()
    assert out[0]["m"] == "80302" and out[0]["s"] == "80302"
    assert out[1]["m"] == "812302"


def test_rounding_is_half_up_on_exact_fractions(spark):
    df = spark.createDataFrame([(1, 32), (1, 30000), (2, 3), (0, 0)], "n long, d long")
    assert [r[0] for r in df.select(round_ratio("n", "d")).collect()] == [0.0313, 0.0, 0.6667, 0.0]


def test_labels_fold_accents_case_and_spacing(spark):
    # Made-up party labels written two ways.
    df = spark.createDataFrame([(" apb-súmate ",), ("APB-SUMATE",), ("A - B",), ("Valle Ñancahua",)], "p string")
    keys = [r[0] for r in df.select(party_key("p")).collect()]
    assert keys[:3] == ["APB-SUMATE", "APB-SUMATE", "A - B"]
    assert df.select(slugify("p")).collect()[3][0] == "valle-nancahua"


def test_winner_can_lose_locally(spark, scratch_dir):
    votes = [
        vote_row(1, "A", 90, 1, venue=1),
        vote_row(1, "B", 10, 2, venue=1),
        vote_row(2, "A", 20, 1, venue=2),
        vote_row(2, "B", 30, 2, venue=2),
    ]
    folder = write_case(spark, scratch_dir, turnout=[turnout_row(1, venue=1), turnout_row(2, venue=2)], votes=votes)
    w = jobs.scope_winners(spark, folder).collect()[0]
    assert w["winner"] == "A" and abs(w["winner_share"] - 110 / 150) < 1e-12
    share = {r["venue_id"]: r["scope_winner_share"] for r in jobs.winner_share_by_venue(spark, folder).collect()}
    assert share["7.2"] == 0.4
    local = {r["venue_id"]: r["winner"] for r in jobs.venue_winners(spark, folder).collect()}
    assert local == {"7.1": "A", "7.2": "B"}


def test_tie_goes_to_the_earlier_ballot_position(spark, scratch_dir):
    votes = [vote_row(1, "B", 5, 1), vote_row(1, "A", 5, 2)]
    folder = write_case(spark, scratch_dir, turnout=[turnout_row(1)], votes=votes)
    assert jobs.venue_winners(spark, folder).collect()[0]["winner"] == "B"
    assert jobs.scope_winners(spark, folder).collect()[0]["winner"] == "B"


def test_repeated_rows_count_once_and_negative_votes_are_ignored(spark, scratch_dir):
    votes = [vote_row(1, "A", 5, 1), vote_row(1, "A", 5, 1), vote_row(1, "B", -3, 2)]
    turnout = [turnout_row(1), turnout_row(1)]
    folder = write_case(spark, scratch_dir, turnout=turnout, votes=votes)
    r = jobs.reconcile_valid(spark, folder).collect()[0]
    assert (r["valid_votes"], r["cast_votes"]) == (5, 100)


def test_two_rankings_differ(spark, scratch_dir):
    votes = [
        vote_row(1, "A", 900, 1, venue=1),
        vote_row(1, "B", 100, 2, venue=1),
        vote_row(2, "A", 1, 1, venue=2),
        vote_row(2, "B", 9, 2, venue=2),
        vote_row(3, "A", 1, 1, venue=3),
        vote_row(3, "B", 9, 2, venue=3),
    ]
    folder = write_case(spark, scratch_dir, votes=votes, turnout=[turnout_row(1)])
    ranks = {(r["mode"], r["party"]): (r["rank"], r["score"]) for r in jobs.party_ranking(spark, folder).collect()}
    assert ranks[("votes", "A")][0] == 1 and ranks[("share_sum", "B")][0] == 1
    assert abs(ranks[("share_sum", "B")][1] - 1.9) < 1e-12


def test_misreported_valid_total_is_replaced(spark, scratch_dir):
    votes = [vote_row(1, "A", 60, 1), vote_row(1, "B", 38, 2)]
    folder = write_case(spark, scratch_dir, turnout=[turnout_row(1, valid=100, cast=120)], votes=votes)
    r = jobs.reconcile_valid(spark, folder).collect()[0]
    assert r["valid_votes"] == 98 and abs(r["valid_rate"] - 98 / 120) < 1e-12 and r["mismatch"]


def test_venue_without_votes_is_dropped_but_counted_in_scope(spark, scratch_dir):
    turnout = [turnout_row(1, venue=1), turnout_row(2, venue=2, blank=5, valid=0)]
    votes = [vote_row(1, "A", 80, 1, venue=1), vote_row(2, "A", 0, 1, venue=2)]
    layer = [
        (1, 7, 1, "V1", '{"type":"Point","coordinates":[1.0,2.0]}'),
        (2, 7, 2, "V2", '{"type":"Point","coordinates":[1.0,2.0]}'),
    ]
    folder = write_case(spark, scratch_dir, turnout=turnout, votes=votes, venue_layer=layer)
    assert [r["venue_id"] for r in jobs.venue_results(spark, folder).collect()] == ["7.1"]
    scope = jobs.scope_turnout(spark, folder).collect()[0]
    assert scope["blank_votes"] == 15


def test_points_take_the_smallest_usable_feature(spark):
    layer = spark.createDataFrame(
        [
            (3, 7, 1, "a", '{"type":"Point","coordinates":[5.0,6.0,100.0]}'),
            (1, 7, 1, "b", '{"type":"Point","coordinates":[]}'),
            (2, 7, 1, "c", None),
            (4, 7, 1, "d", '{"type":"Point","coordinates":[1.0,2.0]}'),
        ],
        "feature_id long, id_loc long, reci int, nom_reci string, geometry string",
    )
    assert rows_of(geo.venue_points(layer)) == [("7.1", 5.0, 6.0)]


def test_others_can_be_the_largest(spark):
    votes = spark.createDataFrame(
        [(1, "7.1", "A", 30, 1), (1, "7.1", "B", 25, 2), (1, "7.1", "C", 24, 3), (1, "7.1", "D", 21, 4)],
        "dept int, venue_id string, party string, votes long, ballot_pos int",
    )
    depts = spark.createDataFrame([(1, 1)], "dept int, top_n int")
    top = ranking.top_parties(ranking.dept_party_totals(votes), depts)
    unit_votes = votes.select("dept", F.col("venue_id").alias("unit_id"), "party", "votes")
    folded = ranking.fold_units(unit_votes, votes.select("dept", F.col("venue_id").alias("unit_id")), top)
    assert rows_of(folded.select("party", "votes")) == [("A", 30), ("otros", 70)]
    ordered = ranking.ordered_results(folded.select("dept", "party", "votes"), votes.select("dept", "party", "ballot_pos"))
    assert rows_of(ordered.select("party", "rank")) == [("A", 1), ("otros", 2)]


def test_hull_centre_is_the_area_centroid():
    import numpy as np

    assert hull_center(np.array([[0, 0], [4, 0], [4, 4], [0, 4], [1, 1]], dtype=float)) == (2.0, 2.0)
    assert hull_center(np.array([[0, 0], [1, 0], [4, 0]], dtype=float)) == (2.0, 0.0)
    assert hull_center(np.array([[3, 5]], dtype=float)) == (3.0, 5.0)


def test_hull_centroid_matches_single_task_computation(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    pts = rng.normal(size=(500, 2))
    df = spark.createDataFrame([(1, float(x), float(y)) for x, y in pts], "dept int, x double, y double").repartition(6)
    got = geo.hull_centroid(df).collect()[0]
    cx, cy = hull_center(pts)
    assert (got["cx"], got["cy"]) == (round(cx, 5), round(cy, 5))


def test_department_manifest_obeys_its_laws(spark):
    import numpy as np

    from conftest import data_dir

    root = data_dir("sf0.01")
    manifest = {r["dept"]: r for r in jobs.department_manifest(spark, root).collect()}
    venues = jobs.attach_coordinates(spark, root).collect()
    top1 = {r["dept"]: r["party"] for r in jobs.top_parties(spark, root).filter("rank = 1").collect()}
    assert set(manifest) == {r["dept"] for r in venues}
    for dept, row in manifest.items():
        mine = [v for v in venues if v["dept"] == dept]
        assert sum(p["votes"] for p in row["parties"]) == sum(v["valid_votes"] for v in mine)
        assert row["parties"][-1]["party"] == "otros"
        assert row["winner"] == top1[dept]
        cx, cy = hull_center(np.array([[v["x"], v["y"]] for v in mine], dtype=float))
        assert (row["cx"], row["cy"]) == (round(cx, 5), round(cy, 5))


def test_letters_beyond_latin_extended_lose_their_accents(spark):
    assert spark.range(1).select(party_key(F.lit("  tẽtã  ỹvy "))).first()[0] == "TETA YVY"
