"""Venue results as map tiles, so that a map page loads only the venues in view.

A tile holds the venues of one square of the usual web map. Every zoom has its own
tiles; a venue stands in one tile of each.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.results import VENUE_RESULT_COLUMNS, WITH_VENUE_RESULTS_SQL
from tallyspark.session import stored
from tallyspark.sinks.keyed_json import new_version, write_keyed_json

# The map shows single venues from the first zoom on; the last is its closest view.
ZOOMS = range(9, 16)
TILE = ["contest", "zoom", "tile_x", "tile_y"]
# Venues that a line of a document holds on average, at most.
LINE_VENUES = 1000


def venue_tiles(venues: DataFrame, zooms: range = ZOOMS) -> DataFrame:
    """Each venue with its tile at every zoom. Venues beyond the edge of the web map have none."""
    y = F.radians("y")
    across = (F.col("x") + 180) / 360
    down = (1 - F.ln(F.tan(y) + 1 / F.cos(y)) / math.pi) / 2
    inside = venues.where("abs(y) < 90").withColumns({"_across": across, "_down": down}).where("_across >= 0 and _across < 1 and _down >= 0 and _down < 1")
    levels = inside.withColumn("zoom", F.explode(F.array(*[F.lit(z) for z in zooms])))
    tile = lambda c: F.floor(F.col(c) * F.pow(F.lit(2.0), "zoom")).cast("int")
    return levels.withColumns({"tile_x": tile("_across"), "tile_y": tile("_down")}).drop("_across", "_down")


def publish_map_tiles(spark: SparkSession, out: str, venues: DataFrame) -> DataFrame:
    """Writes one keyed document per contest and tile with its venues' results, and returns what each tile holds.

    Documents stand in one folder per contest and zoom, as lines keyed by tile
    (``159/279``); their venues are keyed by department and venue (``8/7.1``), since
    departments may share a venue key. A tile with very many venues takes several lines.
    Each publication is a new version below ``out``, so a tile that no longer has a venue
    is not in the version that readers take.
    """
    version = new_version(out)
    venues.write.parquet(f"{version}/_venues")
    tiles = venue_tiles(spark.read.parquet(f"{version}/_venues"))
    sums = [F.sum(c).alias(c) for c in ("registered", "cast_votes", "valid_votes")]
    held = stored(spark, tiles.groupBy(*TILE).agg(F.count("*").alias("venues"), *sums), "tiles")
    entry = F.struct(F.concat_ws("/", "dept", "venue_id").alias("key"), F.struct(*VENUE_RESULT_COLUMNS).alias("value"))
    entries = tiles.select(*TILE, entry.alias("entry")).join(held.select(*TILE, "venues"), TILE)
    part = F.pmod(F.xxhash64("entry.key"), F.ceil(F.col("venues") / LINE_VENUES))
    lines = entries.groupBy(*TILE, part.alias("part")).agg(F.map_from_entries(F.collect_list("entry")).alias("record"))
    keyed = lines.withColumn("tile", F.concat_ws("/", "tile_x", "tile_y")).hint("rebalance", "contest", "zoom")
    write_keyed_json(keyed, f"{version}/teselas", "tile", F.col("record"), ["contest", "zoom"])
    return held


# Reference SQL (DuckDB), after the cleaned-table prefix.
PUBLISH_MAP_TILES_SQL = WITH_VENUE_RESULTS_SQL + """
, t AS (SELECT v.*, z.zoom, floor(pow(2, zoom) * (x + 180) / 360) AS tile_x,
               floor(pow(2, zoom) * (1 - ln(tan(radians(y)) + 1 / cos(radians(y))) / pi()) / 2) AS tile_y
        FROM venue_results v, (SELECT unnest(range(9, 16)) AS zoom) z WHERE round = 1 AND abs(y) < 89)
SELECT contest, CAST(zoom AS INTEGER) AS zoom, CAST(tile_x AS INTEGER) AS tile_x, CAST(tile_y AS INTEGER) AS tile_y,
       count(*) AS venues, CAST(sum(registered) AS BIGINT) AS registered, CAST(sum(cast_votes) AS BIGINT) AS cast_votes,
       CAST(sum(valid_votes) AS BIGINT) AS valid_votes
FROM t WHERE tile_x BETWEEN 0 AND pow(2, zoom) - 1 AND tile_y BETWEEN 0 AND pow(2, zoom) - 1 GROUP BY ALL
"""
