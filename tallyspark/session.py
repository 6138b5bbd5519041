"""Session settings and shared output folders.

Jobs that write several documents, or cut lineage, write into a shared folder:
``tallyspark.output.dir`` when set, else the cluster's ``spark.checkpoint.dir``.
Only a local master may fall back to a fresh temporary folder, since a
machine-local folder is not visible to the executors of a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "tallyspark.output.dir"

# Generated methods above this many bytes of bytecode are not JIT-compiled by
# the JVM; with this limit Spark falls back from whole-stage code generation for
# such wide stages (many parsed sheet cells per row) instead of interpreting them.
JIT_METHOD_LIMIT = 8000


def build_session(master: str = "local[*]", app: str = "tallyspark", shuffle_partitions: int = 8) -> SparkSession:
    """A session with adaptive execution and skew-join splitting on, the UI off, and wide stages kept JIT-compiled."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.codegen.hugeMethodLimit", str(JIT_METHOD_LIMIT))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and lineage cuts of this session."""
    conf = spark.conf.get(OUTPUT_DIR_KEY, None)
    if conf:
        return conf.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="tallyspark-")
        spark.conf.set(OUTPUT_DIR_KEY, local)
        return local
    raise RuntimeError(f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder, unique to one run of the job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any store that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet in a new folder under the shared folder and reads it back.

    Used for intermediate tables that a job reads several times: the plan
    below is computed once and its lineage is cut.
    """
    path = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def sized(df: DataFrame, name: str) -> DataFrame:
    """A summary table stored before it is joined, so that its size is known when the join is planned.

    Spark then broadcasts it if it is small enough (``spark.sql.autoBroadcastJoinThreshold``),
    and the larger table needs no shuffle; a summary that outgrows this is shuffled as usual.
    """
    return stored(df.sparkSession, df, name)
