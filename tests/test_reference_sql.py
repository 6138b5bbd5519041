"""Each query with reference SQL gives the same rows as DuckDB running that SQL over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from tallyspark import jobs
from tallyspark.oracles import ORACLE_SQL
from tallyspark.sources.tables import TABLE_NAMES

from conftest import data_dir
from helpers import frame_rows, rows_of


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    result = getattr(jobs, name)(spark, folder)
    expected = duck(folder).execute(ORACLE_SQL[name]).fetchdf()
    assert list(expected.columns) == result.columns
    assert rows_of(result) == frame_rows(expected)
