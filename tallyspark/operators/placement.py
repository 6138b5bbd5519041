"""Which municipality polygons hold a venue's point.

Polygons are laid on a grid of square cells, and a point is tested only against the
polygons that reach its cell, so venues and polygons meet in an ordinary equality join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import muni_id, strip_zeros, venue_id

POLYGON = "type string, coordinates array<array<array<double>>>"
# Degrees: about half the width of a municipality.
CELL = 0.25


def polygon_edges(muni_layer: DataFrame) -> DataFrame:
    """(muni_id, rings) of every GeoJSON polygon; ``rings`` holds the edges of the outer ring, then of each hole."""
    parsed = muni_layer.select(strip_zeros("c_ut").alias("muni_id"), F.from_json("geometry", POLYGON).alias("g")).where("g.type = 'Polygon' and size(g.coordinates) > 0")
    corner = lambda p: F.struct(F.get(p, F.lit(0)).alias("x"), F.get(p, F.lit(1)).alias("y"))
    edges = lambda ring: F.zip_with(ring, F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1)), lambda a, b: F.struct(corner(a).alias("a"), corner(b).alias("b")))
    return parsed.select("muni_id", F.transform("g.coordinates", edges).alias("rings"))


def _on_edge(e: Column, x: Column, y: Column) -> Column:
    a, b = e["a"], e["b"]
    flat = (b["x"] - a["x"]) * (y - a["y"]) == (b["y"] - a["y"]) * (x - a["x"])
    return flat & x.between(F.least(a["x"], b["x"]), F.greatest(a["x"], b["x"])) & y.between(F.least(a["y"], b["y"]), F.greatest(a["y"], b["y"]))


def _inside(ring: Column, x: Column, y: Column) -> Column:
    """Whether a ray from the point crosses the ring an odd number of times."""
    crossed = lambda e: ((e["a"]["y"] > y) != (e["b"]["y"] > y)) & (x < (e["b"]["x"] - e["a"]["x"]) * (y - e["a"]["y"]) / (e["b"]["y"] - e["a"]["y"]) + e["a"]["x"])
    return F.size(F.filter(ring, crossed)) % 2 == 1


def contains(rings: Column, x: Column, y: Column) -> Column:
    """Whether a point lies in the outer ring or on its edge, and not within a hole. The edge of a hole belongs to the polygon."""
    on = lambda ring: F.exists(ring, lambda e: _on_edge(e, x, y))
    outer, holes = F.get(rings, F.lit(0)), F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
    return (on(outer) | _inside(outer, x, y)) & ~F.exists(holes, lambda hole: ~on(hole) & _inside(hole, x, y))


def venue_territory_check(turnout: DataFrame, points: DataFrame, muni_layer: DataFrame, cell: float = CELL) -> DataFrame:
    """Whether each venue with a point lies in the municipality that its tallies name (``inside``), in another (``elsewhere``) or in none (``nowhere``)."""
    venues = turnout.select("dept", venue_id().alias("venue_id"), muni_id().alias("muni_id")).groupBy("dept", "venue_id").agg(F.min("muni_id").alias("muni_id")).join(points, "venue_id")
    at = lambda c: F.floor(c / F.lit(cell))
    polygons = polygon_edges(muni_layer)
    corners = F.transform(F.get("rings", F.lit(0)), lambda e: e["a"])
    xs, ys = F.transform(corners, lambda p: p["x"]), F.transform(corners, lambda p: p["y"])
    cells = polygons.withColumn("cx", F.explode(F.sequence(at(F.array_min(xs)), at(F.array_max(xs))))).withColumn("cy", F.explode(F.sequence(at(F.array_min(ys)), at(F.array_max(ys)))))
    placed = venues.select("dept", "venue_id", "x", "y", at(F.col("x")).alias("cx"), at(F.col("y")).alias("cy"))
    found = placed.join(cells.withColumnRenamed("muni_id", "held_by"), ["cx", "cy"]).where(contains(F.col("rings"), F.col("x"), F.col("y")))
    held = found.groupBy("dept", "venue_id").agg(F.array_sort(F.collect_set("held_by")).alias("found_in"))
    joined = venues.join(held, ["dept", "venue_id"], "left").withColumn("found_in", F.coalesce("found_in", F.array().cast("array<string>")))
    status = F.when(F.array_contains("found_in", F.col("muni_id")), "inside").when(F.size("found_in") > 0, "elsewhere").otherwise("nowhere")
    return joined.select("dept", "venue_id", "muni_id", status.alias("status"), "found_in")
