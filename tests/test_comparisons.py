"""Chance probabilities, unusual polling tables and venues within polygons, against direct computations."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import clean, comparisons, integrity, placement

from helpers import VOTES_SCHEMA, vote_row


def plain_tail(x: float, freedom: int) -> float:
    """The chi-square tail from its recurrence over degrees of freedom."""
    value, at = (math.erfc(math.sqrt(x / 2)), 1) if freedom % 2 else (math.exp(-x / 2), 2)
    while at < freedom:
        value += (x / 2) ** (at / 2) * math.exp(-x / 2) / math.gamma(at / 2 + 1)
        at += 2
    return value


def test_chance_probabilities(spark):
    cases = [(x, k) for x in (0.0, 0.5, 3.84, 10.83, 30.0, 80.0) for k in (1, 2, 3, 4, 9, 10, 25)]
    rows = spark.createDataFrame(cases, "x double, k long").withColumn("p", comparisons.chi_square_tail(F.col("x"), F.col("k")))
    for r in rows.collect():
        assert r.p == pytest.approx(plain_tail(r.x, r.k), rel=1e-6)


def test_tables_are_compared_with_the_rest_of_their_venue(spark):
    rows = [vote_row(1, "Á b", 30, 1), vote_row(1, "B", 10, 2), vote_row(2, "ab", 10, 1), vote_row(2, "B", 30, 2), vote_row(2, "C", 0, 3)]
    rows += [vote_row(3, "A", 5, 1, venue=2), vote_row(4, "A", 5, 1, venue=3), vote_row(5, "a", 9, 1, venue=3), vote_row(6, "A", 0, 1, venue=3)]
    found = comparisons.unusual_tables(clean.counted_votes(spark.createDataFrame(rows, VOTES_SCHEMA))).collect()
    got = {r.table_id: (r.votes, r.parties, round(r.chi2, 9), r.unusual) for r in found}
    assert got == {1: (40, 2, 20.0, True), 2: (40, 2, 20.0, True), 4: (5, 1, 0.0, False), 5: (9, 1, 0.0, False)}


def square(x: float, y: float, size: float) -> list:
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def test_points_in_polygons_with_holes_edges_and_overlaps(spark):
    shapes = {"010101": [square(0, 0, 4), square(1, 1, 1)], "10102": [square(3, 3, 4)], "010103": [[[-5, 0], [-1, 0], [-3, 3], [-5, 0]]]}
    layer = [(i, code, json.dumps({"type": "Polygon", "coordinates": rings})) for i, (code, rings) in enumerate(shapes.items())]
    layer += [(8, "10109", '{"type":"Point","coordinates":[1,1]}'), (9, "10109", "no json")]
    polygons = spark.createDataFrame(layer, "feature_id long, c_ut string, geometry string")
    cases = {
        (0.5, 0.5): ["10101"], (1.5, 1.5): [], (1.0, 1.5): ["10101"], (0.0, 2.0): ["10101"], (4.0, 4.0): ["10101", "10102"],
        (3.5, 3.5): ["10101", "10102"], (6.9, 6.9): ["10102"], (-3.0, 1.0): ["10103"], (-1.2, 2.0): [], (90.0, 1.0): [],
    }
    turnout = spark.createDataFrame([(1, i, 1, 1, 1) for i in range(len(cases))] + [(1, 99, 1, 1, 1)], "dept int, loc long, venue int, prov int, sec int")
    points = spark.createDataFrame([(f"{i}.1", *xy) for i, xy in enumerate(cases)], "venue_id string, x double, y double")
    found = {r.venue_id: (r.status, r.found_in) for r in placement.venue_territory_check(turnout, points, polygons).collect()}
    want = {f"{i}.1": ("inside" if "10101" in held else "elsewhere" if held else "nowhere", held) for i, held in enumerate(cases.values())}
    assert found == want


def test_cells_change_nothing(spark):
    rng = random.Random(2)
    layer = spark.createDataFrame([(i, str(i + 1), json.dumps({"type": "Polygon", "coordinates": [square(rng.random() * 3, rng.random() * 3, 1)]})) for i in range(30)], "feature_id long, c_ut string, geometry string")
    points = spark.createDataFrame([(f"{i}.1", rng.random() * 4, rng.random() * 4) for i in range(100)], "venue_id string, x double, y double")
    turnout = spark.createDataFrame([(1, i, 1, 1, 1) for i in range(100)], "dept int, loc long, venue int, prov int, sec int")
    small, large = (sorted(map(str, placement.venue_territory_check(turnout, points, layer, cell).collect())) for cell in (0.1, 100.0))
    assert small == large


def test_shares_of_past_elections_and_today(spark):
    past = [(1, "A b", 30, "010101", 2015, "gobernador"), (1, "B", 10, "010101", 2015, "gobernador"), (1, "á  B", 10, "10101", 2015, "gobernador"), (1, "B", 5, "10102", 2015, "gobernador")]
    past += [(2, "A B", 5, None, 2010, "gobernador"), (2, "A B", -5, "10101", 2010, "gobernador"), (2, "Z", 5, "10101", None, "gobernador"), (3, "A B", 5, "10101", 2010, "senadores")]
    long = spark.createDataFrame(past, "file_id long, option string, votes long, muni_code string, year int, subprocess string")
    offices = spark.createDataFrame([("gobernador", "gobernador-a")], "contest string, slug string")
    today = [vote_row(1, "A B", 10, 1), vote_row(2, "C", 30, 2), vote_row(3, "D", 0, 3), vote_row(4, "C", 90, 2, round=2)]
    rows = comparisons.past_election_swing(long, clean.counted_votes(spark.createDataFrame(today, VOTES_SCHEMA)), offices).collect()
    found = {(r.file_id, r.muni_id, r.party): (r.contest, r.year, r.past_share, r.share, r.volatility) for r in rows}
    old, older = ("gobernador-a", 2015), ("gobernador-a", None)
    assert found == {
        (1, "10101", "A B"): (*old, 0.8, 0.25, 0.75), (1, "10101", "B"): (*old, 0.2, 0.0, 0.75), (1, "10101", "C"): (*old, 0.0, 0.75, 0.75),
        (2, "10101", "A B"): (*older, 0.0, 0.25, 1.0), (2, "10101", "C"): (*older, 0.0, 0.75, 1.0), (2, "10101", "Z"): (*older, 1.0, 0.0, 1.0),
    }


def test_published_votes_against_workbooks(spark):
    schema = "round int, dept int, contest string, table_id long, party string, votes long"
    side = lambda rows: spark.createDataFrame([(1, 1, "x", *r) for r in rows], schema)
    published = side([(1, "A", 5), (1, "B", 3), (2, "Á ", 2), (2, "a", 3), (3, "A", 0), (5, "A", 1), (5, "B", 0)])
    workbook = side([(1, "A", 3), (1, "B", 5), (2, "A", 5), (4, "A", 7), (5, "A", 1)])
    found = {r.table_id: tuple(r)[4:] for r in integrity.published_tally_check(published, workbook).collect()}
    assert found == {1: ("different", 8, 8, 4), 2: ("same", 5, 5, 0), 3: ("only_published", 0, 0, 0), 4: ("only_workbook", 0, 7, 7), 5: ("same", 1, 1, 0)}
