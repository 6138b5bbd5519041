"""Key-to-record JSON documents, written and read back as sharded JSON Lines.

A published document maps keys (venue, municipality, department) to records.
One document per contest or department can outgrow a single task, so each is
written as a folder of JSON Lines files, one ``{"key": {record}}`` object per
line, partitioned by the document's columns. Nulls are written explicitly and
text is UTF-8. Reading merges the lines of a document back into rows.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from tallyspark.session import path_exists

JSON_OPTIONS = {"ignoreNullFields": "false"}


def largest_department(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Where departments share a key, only the rows of the one with the largest code, so that a document holds each key once."""
    largest = F.max("dept").over(Window.partitionBy(*key))
    return df.withColumn("_largest", largest).where(F.col("dept") == F.col("_largest")).drop("_largest")


def keyed_lines(df: DataFrame, key: str, record: Sequence[str] | Column, documents: Sequence[str] = ()) -> DataFrame:
    """One JSON line per row, ``{"<key>": {record}}``, beside the document columns.

    ``record`` names the columns of the record, or is a struct or map itself.
    """
    rec = record if isinstance(record, Column) else F.struct(*[F.col(c) for c in record])
    line = F.to_json(F.create_map(F.col(key).cast("string"), rec), JSON_OPTIONS)
    return df.select(*documents, line.alias("value"))


def new_version(out: str) -> str:
    """A new folder below ``out`` for one publication; later ones sort after it."""
    return f"{out}/version={time.time_ns()}"


def latest_version(spark: SparkSession, out: str) -> str:
    """The folder of the last publication below ``out``, which readers take; earlier ones stay as they are."""
    parent = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out)
    listed = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(parent)
    return f"{out}/{max(f.getPath().getName() for f in listed if f.getPath().getName().startswith('version='))}"


def write_keyed_json(
    df: DataFrame, path: str, key: str, record: Sequence[str] | Column, documents: Sequence[str] = ()
) -> None:
    """Writes ``df`` as keyed JSON Lines documents under ``path``, one folder per document.

    ``path`` must be a new folder: each publication gets its own folder, so a
    department that disappears leaves no stale document behind.
    """
    lines = keyed_lines(df, key, record, documents)
    writer = lines.write.mode("errorifexists").option("encoding", "UTF-8")
    if documents:
        writer = writer.partitionBy(*documents)
    writer.text(path)


def record_schema(df: DataFrame, record: Sequence[str]) -> StructType:
    """The struct schema of the record columns of ``df``."""
    return StructType([df.schema[c] for c in record])


def read_keyed_json(
    spark: SparkSession, sources: Sequence[str], schema: StructType, key: str = "key"
) -> DataFrame:
    """Reads keyed documents back into rows, each document from the first source that has it.

    ``sources`` are folders written by :func:`write_keyed_json`, in priority
    order; a source that does not exist is skipped. A document is a partition
    folder below its source (for example ``contest=gobernador-a``).
    """
    frames = []
    for rank, src in enumerate(sources):
        if not path_exists(spark, src):
            continue
        df = spark.read.option("recursiveFileLookup", "false").text(src)
        doc = F.regexp_replace(
            F.regexp_extract(F.input_file_name(), r"^(.*)/[^/]+$", 1), F.lit("^" + _uri_prefix(src)), ""
        )
        frames.append(df.select(F.lit(rank).alias("_rank"), F.lit(src).alias("source"), doc.alias("document"), "value"))
    if not frames:
        raise FileNotFoundError(f"none of the sources exists: {list(sources)}")
    lines = frames[0]
    for f in frames[1:]:
        lines = lines.unionByName(f)
    first = lines.groupBy("document").agg(F.min("_rank").alias("_rank"))
    chosen = lines.join(first, ["document", "_rank"], "left_semi")
    parsed = chosen.select("source", "document", F.explode(F.from_json("value", MapType(StringType(), schema))))
    return parsed.select("source", "document", F.col("key").alias(key), "value.*")


def read_values(spark: SparkSession, path: str, text_fields: Sequence[str] = ()) -> DataFrame:
    """Every value of the documents in ``path`` as a row: ``contest``, ``key``, ``field`` and the value as ``text`` or ``number``.

    Values of ``text_fields`` are text and all others numbers; an explicit null
    gives a row with both NULL. ``contest`` is empty for documents of no contest.
    """
    lines = spark.read.text(path)
    contest = F.col("contest").cast("string") if "contest" in lines.columns else F.lit("")
    records = F.from_json("value", MapType(StringType(), MapType(StringType(), StringType())))
    values = lines.select(contest.alias("contest"), F.explode(records).alias("key", "record"))
    values = values.select("contest", "key", F.explode("record").alias("field", "value"))
    is_text = F.col("field").isin(*text_fields) if text_fields else F.lit(False)
    return values.select(
        "contest",
        "key",
        "field",
        F.when(is_text, F.col("value")).alias("text"),
        F.when(~is_text, F.col("value").try_cast("double")).alias("number"),
    )


def _uri_prefix(src: str) -> str:
    """A regex matching the source folder at the start of a file URI, with or without a scheme."""
    import re

    bare = src.rstrip("/")
    if "://" in bare:
        bare = bare.split("://", 1)[1]
    return r"(file:|[a-z0-9]+://[^/]*)?" + re.escape(bare) + "/?"
