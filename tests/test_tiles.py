"""Published map tiles hold every venue once per zoom, under the tile that the web map asks for."""

from __future__ import annotations

import json

from tallyspark.plans import tiles
from tallyspark.plans.results import VENUE_RESULT_COLUMNS
from tallyspark.sinks.keyed_json import latest_version

VENUES = "round int, dept int, contest string, venue_id string, muni_id string, venue_name string, registered long, cast_votes long, valid_votes long, blank_votes long, null_votes long, valid_rate double, scope_winner_share double, x double, y double"


def venue(dept: int, key: str, x: float, y: float, name: str | None = "Escuela Ñ") -> tuple:
    return (1, dept, "gobernador-a", key, "10101", name, 100, 90, 80, 5, 5, 0.5, 0.25, x, y)


def test_documents_hold_their_tiles_venues(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tiles, "LINE_VENUES", 2)
    rows = [venue(1, f"7.{i}", -68.1, -16.5) for i in range(5)]
    rows += [venue(2, "7.1", -68.1, -16.5, None), venue(1, "8.1", 180.0, 0.0), venue(1, "8.2", 0.0, -90.0), venue(1, "8.3", 0.0, 89.9), venue(1, "8.4", -180.0, 0.0)]
    published = spark.createDataFrame(rows, VENUES)
    found = {(r.zoom, r.tile_x, r.tile_y): (r.venues, r.valid_votes) for r in tiles.publish_map_tiles(spark, scratch_dir, published).collect()}
    assert found[(9, 159, 279)] == (6, 480) and found[(9, 0, 256)] == (1, 80)
    assert all(sum(n for (zoom, _, _), (n, _) in found.items() if zoom == z) == 7 for z in range(9, 16))
    documents: dict[tuple, dict] = {}
    for r in spark.read.text(f"{latest_version(spark, scratch_dir)}/teselas").collect():
        for tile, held in json.loads(r.value).items():
            documents.setdefault((r.zoom, *map(int, tile.split("/"))), {}).update(held)
    assert {k: len(v) for k, v in documents.items()} == {k: n for k, (n, _) in found.items()}
    assert documents[(9, 159, 279)]["2/7.1"] == dict(zip(VENUE_RESULT_COLUMNS, rows[5]))
    # A later publication without a venue has no document for its tile.
    assert tiles.publish_map_tiles(spark, scratch_dir, published.where("venue_id = '8.4'")).count() == 7
    assert spark.read.text(f"{latest_version(spark, scratch_dir)}/teselas").count() == 7
