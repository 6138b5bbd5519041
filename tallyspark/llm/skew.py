"""Joins of large tables to one row per key, where one key may hold much of the large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000
SALTS = 16


def join_hot(rows: DataFrame, keyed: DataFrame, key: str, spread_by: list[str]) -> DataFrame:
    """``rows`` left-joined to ``keyed``, a stored table with one row per ``key``.

    ``keyed`` is broadcast if it has at most ``BROADCAST_ROWS`` rows. Beyond that, the
    rows of each key are dealt over ``SALTS`` tasks by the columns ``spread_by``.
    """
    if keyed.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(keyed), key, "left")
    salted = keyed.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    spread = rows.withColumn("__salt", F.pmod(F.xxhash64(*spread_by), F.lit(SALTS)).cast("int"))
    return spread.join(salted, [key, "__salt"], "left").drop("__salt")
