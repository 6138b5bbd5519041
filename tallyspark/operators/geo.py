"""Venue points, map layers, extents and map centres.

The convex hull is the one computation Spark's built-in functions cannot
express. It runs in two Arrow-batched steps: every partition reduces its
points to per-department partial hulls (``mapInPandas``), and only those hull
vertices are shuffled and merged per department (``applyInPandas``), since the
hull of a union is the hull of the partial hulls.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import strip_zeros, venue_id
from tallyspark.functions.geo import parsed_point, point_xy, usable_parsed_point

# The hull runs in Python workers; shipping this module by value means the
# executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def layer_points(layer: DataFrame) -> DataFrame:
    """Every venue feature with its key, name and first two coordinates (NULL when absent)."""
    parsed = layer.select("feature_id", "id_loc", "reci", "nom_reci", parsed_point("geometry").alias("_g"))
    x, y = point_xy(F.col("_g"))
    return parsed.select(
        "feature_id",
        venue_id("id_loc", "reci").alias("venue_id"),
        F.col("nom_reci").alias("name"),
        x.alias("x"),
        y.alias("y"),
    )


def venue_points(layer: DataFrame) -> DataFrame:
    """One usable coordinate pair per venue: the usable Point feature with the smallest ``feature_id``.

    Each geometry text is parsed once; type, coordinates and usability are read from the parsed struct.
    """
    parsed = layer.select("feature_id", "id_loc", "reci", parsed_point("geometry").alias("_g"))
    x, y = point_xy(F.col("_g"))
    usable = parsed.filter(usable_parsed_point(F.col("_g"))).select(
        venue_id("id_loc", "reci").alias("venue_id"),
        F.struct("feature_id", x.alias("x"), y.alias("y")).alias("_p"),
    )
    return usable.groupBy("venue_id").agg(F.min("_p").alias("_p")).select("venue_id", "_p.x", "_p.y")


def mappable_venues(venues: DataFrame, layer: DataFrame) -> DataFrame:
    """Whether each ``(dept, loc, venue)`` can be placed on the map, and why not.

    ``reason`` is ``ok``, ``no_feature`` or ``no_coordinates``; ``features`` counts
    the matching features.
    """
    parsed = layer.select("id_loc", "reci", parsed_point("geometry").alias("_g"))
    stats = parsed.groupBy(F.col("id_loc").alias("loc"), F.col("reci").alias("venue")).agg(
        F.count(F.lit(1)).alias("features"),
        F.sum(F.when(usable_parsed_point(F.col("_g")), 1).otherwise(0)).alias("_usable"),
    )
    df = venues.select("dept", "loc", "venue").distinct().join(stats, ["loc", "venue"], "left")
    reason = (
        F.when(F.coalesce("_usable", F.lit(0)) > 0, F.lit("ok"))
        .when(F.coalesce("features", F.lit(0)) == 0, F.lit("no_feature"))
        .otherwise(F.lit("no_coordinates"))
    )
    return df.select(
        "dept",
        venue_id().alias("venue_id"),
        (reason == "ok").alias("mappable"),
        reason.alias("reason"),
        F.coalesce("features", F.lit(0)).cast("long").alias("features"),
    )


def bounding_box(points: DataFrame) -> DataFrame:
    """Extent of each department's points and the number of venues."""
    return points.groupBy("dept").agg(
        F.min("x").alias("min_x"),
        F.min("y").alias("min_y"),
        F.max("x").alias("max_x"),
        F.max("y").alias("max_y"),
        F.count(F.lit(1)).alias("venues"),
    )


def convex_hull(xy: np.ndarray) -> np.ndarray:
    """Monotone-chain convex hull (Andrew, 1979), counter-clockwise, without collinear vertices."""
    pts = np.unique(xy, axis=0)
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower: list = []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    upper: list = []
    for p in pts[::-1]:
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return np.array(lower[:-1] + upper[:-1])


def hull_center(xy: np.ndarray) -> tuple[float, float]:
    """Area centroid of the convex hull; one point gives itself, collinear points the midpoint of the ends."""
    hull = convex_hull(xy)
    if len(hull) == 1:
        return float(hull[0][0]), float(hull[0][1])
    if len(hull) == 2:
        return float((hull[0][0] + hull[1][0]) / 2), float((hull[0][1] + hull[1][1]) / 2)
    origin = hull[0]
    rel = hull - origin
    x0, y0 = rel[:, 0], rel[:, 1]
    x1, y1 = np.roll(x0, -1), np.roll(y0, -1)
    cross = x0 * y1 - x1 * y0
    area = cross.sum() / 2.0
    if area == 0:
        ends = hull[np.lexsort((hull[:, 1], hull[:, 0]))]
        return float((ends[0][0] + ends[-1][0]) / 2), float((ends[0][1] + ends[-1][1]) / 2)
    cx = ((x0 + x1) * cross).sum() / (6.0 * area)
    cy = ((y0 + y1) * cross).sum() / (6.0 * area)
    return float(cx + origin[0]), float(cy + origin[1])


HULL_SCHEMA = "dept int, x double, y double"


def _partial_hulls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    pdf = pd.concat(frames, ignore_index=True)
    out = []
    for dept, g in pdf.groupby("dept", sort=False):
        hull = convex_hull(g[["x", "y"]].to_numpy(dtype=float))
        out.append(pd.DataFrame({"dept": dept, "x": hull[:, 0], "y": hull[:, 1]}))
    yield pd.concat(out, ignore_index=True).astype({"dept": "int32"})


def _merged_center(pdf: pd.DataFrame) -> pd.DataFrame:
    cx, cy = hull_center(pdf[["x", "y"]].to_numpy(dtype=float))
    return pd.DataFrame({"dept": [int(pdf["dept"].iloc[0])], "cx": [cx], "cy": [cy]}).astype({"dept": "int32"})


def hull_centroid(points: DataFrame) -> DataFrame:
    """Per department, the planar area centroid of the convex hull of its points, to 5 places."""
    partial = points.select("dept", "x", "y").mapInPandas(_partial_hulls, HULL_SCHEMA)
    merged = partial.groupBy("dept").applyInPandas(_merged_center, "dept int, cx double, cy double")
    return merged.select("dept", F.round("cx", 5).alias("cx"), F.round("cy", 5).alias("cy"))


def read_geo_features(muni_layer: DataFrame) -> DataFrame:
    """Municipality polygons as territories: unpadded code, department, name, geometry passed through."""
    code = strip_zeros("c_ut")
    dept = F.coalesce(F.col("departamento").try_cast("int"), F.substring(code, 1, 1).try_cast("int"))
    return muni_layer.select(
        "feature_id",
        code.alias("muni_id"),
        dept.alias("dept"),
        F.col("nombre").alias("name"),
        "geometry",
    )


def filter_department(muni_layer: DataFrame, dept: int = 8) -> DataFrame:
    """Polygons of one department, passing on their department field or on their code prefix."""
    code = strip_zeros("c_ut")
    by_field = F.coalesce(F.trim(F.col("departamento")) == F.lit(str(dept)), F.lit(False))
    by_code = F.coalesce(code.startswith(F.lit(str(dept))), F.lit(False))
    matched = (
        F.when(by_field & by_code, F.lit("both"))
        .when(by_field, F.lit("departamento"))
        .when(by_code, F.lit("code"))
    )
    return muni_layer.filter(by_field | by_code).select("feature_id", code.alias("muni_id"), matched.alias("matched_by"))


# Reference SQL (DuckDB) of the point queries.
VENUE_POINTS_SQL = """
SELECT venue_id, arg_min(x, feature_id) AS x, arg_min(y, feature_id) AS y FROM (
  SELECT feature_id, CAST(id_loc AS VARCHAR) || '.' || CAST(reci AS VARCHAR) AS venue_id,
         TRY_CAST(json_extract(geometry, '$.coordinates[0]') AS DOUBLE) AS x,
         TRY_CAST(json_extract(geometry, '$.coordinates[1]') AS DOUBLE) AS y,
         json_extract_string(geometry, '$.type') AS kind
  FROM venue_layer)
WHERE kind = 'Point' AND isfinite(x) AND isfinite(y) GROUP BY venue_id
"""

MAPPABLE_VENUES_SQL = """
WITH f AS (
  SELECT id_loc, reci, count(*) AS features,
         count(*) FILTER (WHERE json_extract_string(geometry, '$.type') = 'Point'
                          AND isfinite(TRY_CAST(json_extract(geometry, '$.coordinates[0]') AS DOUBLE))
                          AND isfinite(TRY_CAST(json_extract(geometry, '$.coordinates[1]') AS DOUBLE))) AS usable
  FROM venue_layer GROUP BY ALL),
v AS (SELECT DISTINCT dept, loc, venue FROM mesa_turnout)
SELECT dept, CAST(loc AS VARCHAR) || '.' || CAST(venue AS VARCHAR) AS venue_id,
       coalesce(usable, 0) > 0 AS mappable,
       CASE WHEN coalesce(usable, 0) > 0 THEN 'ok' WHEN coalesce(features, 0) = 0 THEN 'no_feature'
            ELSE 'no_coordinates' END AS reason,
       CAST(coalesce(features, 0) AS BIGINT) AS features
FROM v LEFT JOIN f ON f.id_loc = v.loc AND f.reci = v.venue
"""

LOAD_GEO_LAYERS_SQL = """
SELECT feature_id, CAST(id_loc AS VARCHAR) || '.' || CAST(reci AS VARCHAR) AS venue_id, nom_reci AS name,
       CASE WHEN json_array_length(json_extract(geometry, '$.coordinates')) >= 2
            THEN TRY_CAST(json_extract(geometry, '$.coordinates[0]') AS DOUBLE) END AS x,
       CASE WHEN json_array_length(json_extract(geometry, '$.coordinates')) >= 2
            THEN TRY_CAST(json_extract(geometry, '$.coordinates[1]') AS DOUBLE) END AS y
FROM venue_layer
"""
