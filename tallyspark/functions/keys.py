"""Hierarchy keys of polling tables, venues, municipalities and provinces.

Codes are integers in the tallies but keys are text: venue ``7.1`` and venue
``7.10`` are different venues, so a venue key is never parsed back as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def venue_id(loc: str | Column = "loc", venue: str | Column = "venue") -> Column:
    """``loc.venue`` as decimal text: locality 7 with venues 1 and 10 gives ``7.1`` and ``7.10``."""
    return F.concat(_col(loc).cast("string"), F.lit("."), _col(venue).cast("string"))


def muni_id(dept: str | Column = "dept", prov: str | Column = "prov", sec: str | Column = "sec") -> Column:
    """Municipality key: the text of ``dept*10000 + prov*100 + sec``."""
    return (_col(dept).cast("long") * 10000 + _col(prov).cast("long") * 100 + _col(sec).cast("long")).cast("string")


def padded_muni_id(dept: str | Column = "dept", prov: str | Column = "prov", sec: str | Column = "sec") -> Column:
    """Department, then province and section as at least two digits each.

    ``format_string`` pads but never truncates, unlike ``lpad``: a three-digit
    province stays three digits.
    """
    return F.format_string("%d%02d%02d", _col(dept), _col(prov), _col(sec))


def prov_key(dept: str | Column = "dept", prov: str | Column = "prov") -> Column:
    """Province key: department, then the province as two digits (``803``)."""
    return F.format_string("%d%02d", _col(dept), _col(prov))


def strip_zeros(code: str | Column) -> Column:
    """Municipality code without leading zeros (``080302`` gives ``80302``)."""
    return F.regexp_replace(F.trim(_col(code)), r"^0+", "")


def dept_of_code(code: str | Column) -> Column:
    """Department of an unpadded municipality code: its first character."""
    return F.substring(_col(code), 1, 1).try_cast("int")


def prov_of_code(code: str | Column) -> Column:
    """Province of an unpadded municipality code: characters 2 and 3."""
    return F.substring(_col(code), 2, 2).try_cast("int")


def prov_unit_of_code(code: str | Column) -> Column:
    """Province unit of an unpadded municipality code: its first three characters."""
    return F.substring(_col(code), 1, 3)
