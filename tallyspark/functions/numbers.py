"""Counts, guarded ratios and rounding.

Spark 4 runs in ANSI mode: a bad cast or a division by zero throws. Every
helper here is total, returning NULL or 0 instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^\s*([+-]?\d+)(\.0*)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: str | Column) -> Column:
    """A text cell as a whole number: ``12`` and ``12.0`` give 12; anything else gives NULL."""
    return F.regexp_extract(_col(c).cast("string"), WHOLE_NUMBER, 1).try_cast("long")


def non_negative(c: str | Column) -> Column:
    """The count, or NULL when it is negative or missing."""
    col = _col(c)
    return F.when(col >= 0, col)


def ratio(n: str | Column, d: str | Column) -> Column:
    """``n / d`` as a double, 0 when ``d`` is 0 or NULL."""
    return F.coalesce(F.try_divide(_col(n).cast("double"), F.nullif(_col(d), F.lit(0)).cast("double")), F.lit(0.0))


def ratio_or_null(n: str | Column, d: str | Column) -> Column:
    """``n / d`` as a double, NULL when ``d`` is 0 or NULL."""
    return F.try_divide(_col(n).cast("double"), F.nullif(_col(d), F.lit(0)).cast("double"))


def round_ratio(n: str | Column, d: str | Column, places: int = 4) -> Column:
    """``n / d`` rounded half up to ``places`` decimals, computed exactly on integers.

    ``floor((2 * 10^p * n + d) / (2 * d)) / 10^p`` for ``n >= 0, d > 0``: 1/32 gives
    0.0313, where rounding the double 0.03125 may give 0.0312. 0 when ``d`` is 0.
    """
    scale = 10**places
    num = _col(n).cast("long") * (2 * scale) + _col(d).cast("long")
    den = _col(d).cast("long") * 2
    q = F.floor(F.try_divide(num.cast("decimal(38,0)"), den.cast("decimal(38,0)")))
    return F.coalesce(F.try_divide(q.cast("double"), F.lit(float(scale))), F.lit(0.0))


def round_half_up(x: str | Column, places: int = 0) -> Column:
    """Rounds a non-negative double half up, as the map pages do (``floor(x + 0.5)``)."""
    scale = float(10**places)
    return F.floor(_col(x) * scale + 0.5) / scale if places else F.floor(_col(x) + 0.5)


def rint_half_even(x: str | Column) -> Column:
    """Rounds half to even, as Python's ``round`` does for the runoff split."""
    return F.rint(_col(x))
