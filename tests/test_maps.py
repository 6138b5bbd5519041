"""Map features of a small department, computed by hand."""

from __future__ import annotations

import json
import os

from tallyspark import jobs

from helpers import turnout_row, vote_row, write_case


def test_departmental_features_carry_parties_and_drill_down(spark, scratch_dir):
    turnout = [turnout_row(1, sec=1, venue=1), turnout_row(2, sec=2, venue=2)]
    votes = [vote_row(1, "A", 60, 1), vote_row(1, "B", 20, 2), vote_row(2, "A", 20, 1, sec=2, venue=2), vote_row(2, "B", 60, 2, sec=2, venue=2)]
    point = '{"type":"Point","coordinates":[1.0,2.0]}'
    folder = write_case(spark, f"{scratch_dir}/map", turnout, votes, venue_layer=[(1, 7, 1, "V1", point), (2, 7, 2, "V2", point)])
    area = '{"type":"Polygon","coordinates":[[[0,0],[3,0],[3,3],[0,0]]]}'
    polygons = [(1, "010101", "1", "One", area), (2, "010102", "1", "Two", area)]
    spark.createDataFrame(polygons, "feature_id long, c_ut string, departamento string, nombre string, geometry string").write.parquet(
        os.path.join(folder, "muni_layer.parquet")
    )
    rows = jobs.map_department_view(spark, folder, dept=1, muni="10102").collect()
    found = {r.layer: json.loads(r.feature)["properties"] for r in rows}
    assert sorted(r.layer for r in rows) == ["territories", "venues"]
    assert [found["venues"][f"{unit}_name"] for unit in ("muni", "prov", "dept")] == ["Muni", "Prov", "Alto Sumaj"]
    assert found["venues"]["local_winner"] == found["territories"]["winner"] == "B"
    assert [(p["rank"], p["party"], p["share"], p["votes"]) for p in found["territories"]["breakdown"]] == [(1, "B", 0.75, 60), (2, "A", 0.25, 20)]
    assert (found["territories"]["blank_votes"], found["territories"]["null_votes"], found["territories"]["cast_votes"]) == (10, 10, 100)
