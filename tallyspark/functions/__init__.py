"""Column expressions used inside the operators: keys, text, numbers, time and geometry."""

from tallyspark.functions.geo import first_x, first_y, usable_point
from tallyspark.functions.keys import (
    dept_of_code,
    muni_id,
    padded_muni_id,
    prov_key,
    prov_of_code,
    prov_unit_of_code,
    strip_zeros,
    venue_id,
)
from tallyspark.functions.numbers import (
    non_negative,
    ratio,
    ratio_or_null,
    rint_half_even,
    round_half_up,
    round_ratio,
    whole_number,
)
from tallyspark.functions.text import clean_line, fold_accents, party_key, slugify
from tallyspark.functions.time import as_of, fecha_as_of, landed_as_local

__all__ = [
    "as_of",
    "clean_line",
    "dept_of_code",
    "fecha_as_of",
    "first_x",
    "first_y",
    "fold_accents",
    "landed_as_local",
    "muni_id",
    "non_negative",
    "padded_muni_id",
    "party_key",
    "prov_key",
    "prov_of_code",
    "prov_unit_of_code",
    "ratio",
    "ratio_or_null",
    "rint_half_even",
    "round_half_up",
    "round_ratio",
    "slugify",
    "strip_zeros",
    "usable_point",
    "venue_id",
    "whole_number",
]
