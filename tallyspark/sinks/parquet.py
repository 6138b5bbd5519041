"""Partitioned Parquet stores for long past results and map layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], spread_by: Sequence[str] = ()
) -> None:
    """Writes ``df`` partitioned by ``partition_by``, replacing only the partitions present in ``df``.

    Rows are range-partitioned on the partition columns and then ``spread_by``,
    so each task writes a contiguous run of partition folders (few files) and a
    single large partition value is still split across tasks. Spark's dynamic
    partition overwrite keeps other partitions already stored at ``path``; NULL
    partition values form their own partition.
    """
    (
        df.repartitionByRange(*partition_by, *spread_by)
        .sortWithinPartitions(*partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Writes ``df`` as a new Parquet table at ``path`` (the folder must not exist)."""
    df.write.mode("errorifexists").parquet(path)
