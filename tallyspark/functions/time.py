"""As-of times of downloads.

Sources stamp a download either as a local wall time ``yyyy-MM-dd HH:mm:ss``
(UTC-4) or as ISO 8601 with an offset. Both become a local wall time
(``timestamp_ntz``); the arithmetic never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_SECONDS = -4 * 3600

LOCAL_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_SHAPE = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|([+-])(\d{2}):?(\d{2}))$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_fecha(fecha: str | Column) -> Column:
    """A local ``yyyy-MM-dd HH:mm:ss`` stamp as a wall time, else NULL."""
    f = _col(fecha)
    return F.when(f.rlike(LOCAL_SHAPE), f.try_cast("timestamp_ntz"))


def iso_fecha_as_local(fecha: str | Column) -> Column:
    """An ISO 8601 stamp with offset converted to the local (UTC-4) wall time, else NULL."""
    f = _col(fecha)
    wall = F.concat_ws(" ", F.regexp_extract(f, ISO_SHAPE, 1), F.regexp_extract(f, ISO_SHAPE, 2)).try_cast(
        "timestamp_ntz"
    )
    zone = F.regexp_extract(f, ISO_SHAPE, 4)
    sign = F.when(F.regexp_extract(f, ISO_SHAPE, 5) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(f, ISO_SHAPE, 6).try_cast("int")
    minutes = F.regexp_extract(f, ISO_SHAPE, 7).try_cast("int")
    offset = F.when(zone == "Z", F.lit(0)).otherwise(sign * (hours * 3600 + minutes * 60))
    shift = F.lit(LOCAL_OFFSET_SECONDS) - offset
    return F.when(f.rlike(ISO_SHAPE), F.timestamp_add("SECOND", shift, wall))


def fecha_as_of(fecha: str | Column) -> Column:
    """The source's own stamp as a local wall time; NULL when absent or unreadable."""
    return F.coalesce(local_fecha(fecha), iso_fecha_as_local(fecha))


def landed_as_local(landed_at: str | Column) -> Column:
    """A UTC landing time as local (UTC-4) wall time."""
    return F.timestamp_add("SECOND", F.lit(LOCAL_OFFSET_SECONDS), _col(landed_at).cast("timestamp_ntz"))


def as_of(fecha: str | Column = "fecha", landed_at: str | Column = "landed_at") -> Column:
    """As-of time of a download: its stamp, else its landing time in local time."""
    return F.coalesce(fecha_as_of(fecha), landed_as_local(landed_at))
