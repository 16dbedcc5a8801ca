"""Landed tables, read from one folder of Parquet files.

Only the columns an operator touches are read: Catalyst prunes the scan to the
projection and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatline.session import prepare


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_landed_stream(spark: SparkSession, path: str, schema: str | StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files as they land at ``path``, which is a folder of them or a single one."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())
    return reader.parquet(path)


def landed_version(spark: SparkSession, base: str) -> tuple[int, int, int]:
    """Files, bytes and latest change under ``base``; it differs once a loader has added or replaced rows."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(base)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = files.getContentSummary(folder)
    changed = max((s.getModificationTime() for s in files.listStatus(folder)), default=0)
    return size.getFileCount(), size.getLength(), changed


class Tables:
    """Access to the landed tables under ``base`` (one ``<name>.parquet`` per table)."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = prepare(spark)
        self.base = base
        self._scans: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.base, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """The table's scan; one DataFrame per table, so file listing happens once."""
        if name not in self._scans:
            self._scans[name] = self.spark.read.parquet(self.path(name))
        return self._scans[name]

    def replace(self, name: str, rows: DataFrame) -> None:
        """Let every later reader of a table have ``rows`` instead."""
        self._scans[name] = rows

    def raw_log(self) -> DataFrame:
        return self.read("raw_log")

    def metro_log(self) -> DataFrame:
        return self.read("metro_log")

    def change_logs(self) -> DataFrame:
        """Both change logs in one envelope; metro rows are shop ``metros``."""
        raw = self.raw_log().select(
            "source", "entity", "key", "updated_at", "payload", "_loaded_at", "_run_id"
        )
        metros = self.metro_log().select(
            F.lit("shop").alias("source"),
            F.lit("metros").alias("entity"),
            "key", "updated_at", "payload", "_loaded_at", "_run_id",
        )
        return raw.unionByName(metros)

    def entity_log(self, source: str, entity: str) -> DataFrame:
        """Raw rows of one entity (filter pushed to the scan)."""
        if source == "shop" and entity == "metros":
            return self.change_logs().where(
                (F.col("source") == source) & (F.col("entity") == entity)
            )
        return self.raw_log().where((F.col("source") == source) & (F.col("entity") == entity))
