"""GeoJSON point parsing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_SCHEMA = "struct<type:string,coordinates:array<double>>"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_point(geometry: str | Column) -> Column:
    """The geometry text parsed as ``struct<type, coordinates array<double>>`` (NULL when unreadable)."""
    return F.from_json(_col(geometry), POINT_SCHEMA)


def _coordinate(geometry: str | Column, i: int) -> Column:
    coords = parsed_point(geometry).getField("coordinates")
    return F.when(F.size(coords) >= 2, F.try_element_at(coords, F.lit(i)))


def first_x(geometry: str | Column) -> Column:
    """First coordinate when the geometry has at least two, else NULL."""
    return _coordinate(geometry, 1)


def first_y(geometry: str | Column) -> Column:
    """Second coordinate when the geometry has at least two, else NULL."""
    return _coordinate(geometry, 2)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def usable_point(geometry: str | Column) -> Column:
    """True when the geometry is a Point whose first two coordinates are finite numbers."""
    kind = parsed_point(geometry).getField("type")
    x, y = first_x(geometry), first_y(geometry)
    return F.coalesce((kind == "Point") & is_finite(x) & is_finite(y), F.lit(False))


def point_xy(parsed: Column) -> tuple[Column, Column]:
    """First and second coordinates of an already parsed point, NULL unless it has at least two."""
    coords = parsed.getField("coordinates")
    two = F.size(coords) >= 2
    return F.when(two, F.try_element_at(coords, F.lit(1))), F.when(two, F.try_element_at(coords, F.lit(2)))


def usable_parsed_point(parsed: Column) -> Column:
    """True when an already parsed geometry is a Point with two finite first coordinates."""
    x, y = point_xy(parsed)
    return F.coalesce((parsed.getField("type") == "Point") & is_finite(x) & is_finite(y), F.lit(False))
