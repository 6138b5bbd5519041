"""Access to the canonical election tables stored as Parquet under one root folder.

Each table is ``<root>/<name>.parquet``. Reads are lazy, so Catalyst prunes
columns and pushes filters into every scan that a job makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "departments",
    "contest_registry",
    "party_registry",
    "muni_layer",
    "process_catalog",
    "mesa_turnout",
    "mesa_votes",
    "venue_layer",
    "tally_downloads",
    "sheet_rows",
    "history_lines",
)


class Tables:
    """Lazily opened election tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The table ``name``; the same DataFrame on every access, so plans share its scan."""
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def landing(self, name: str) -> tuple[str, str]:
        """Folder and file name pattern from which a stream reads the table: a folder of part files, or one file beside others."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return (self.path(name), "*") if files.getFileStatus(path).isDirectory() else (self.root, f"{name}.parquet")

    @property
    def departments(self) -> DataFrame:
        return self.read("departments")

    @property
    def contests(self) -> DataFrame:
        return self.read("contest_registry")

    @property
    def party_registry(self) -> DataFrame:
        return self.read("party_registry")

    @property
    def muni_layer(self) -> DataFrame:
        return self.read("muni_layer")

    @property
    def catalog(self) -> DataFrame:
        return self.read("process_catalog")

    @property
    def turnout(self) -> DataFrame:
        return self.read("mesa_turnout")

    @property
    def votes(self) -> DataFrame:
        return self.read("mesa_votes")

    @property
    def venue_layer(self) -> DataFrame:
        return self.read("venue_layer")

    @property
    def downloads(self) -> DataFrame:
        return self.read("tally_downloads")

    @property
    def sheet_rows(self) -> DataFrame:
        return self.read("sheet_rows")

    @property
    def history_lines(self) -> DataFrame:
        return self.read("history_lines")
