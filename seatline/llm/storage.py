"""Intermediate tables and binary files in the folder that all machines share."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatline.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor never costs the work before them
    and a table used twice is computed once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_order(rows: DataFrame, *by: Column | str) -> DataFrame:
    """``rows``, stored, with their ``position`` in the order of ``by``, from 0; every partition holds a range."""
    numbered = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id()), "ordered")
    part = F.shiftrightunsigned("_row", 33)  # where Spark keeps the number of the partition
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: this running sum and its broadcast stay small.
    bases = numbered.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    position = F.col("_base") + F.col("_row").bitwiseAND((1 << 33) - 1)
    return numbered.withColumn("_part", part).join(F.broadcast(bases), "_part").withColumn("position", position).drop("_part", "_base", "_row")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI (``file:``, ``hdfs:``, ``s3:``) or a plain path."""
    if re.match(r"file:/(?!/)", uri):
        uri = uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def small_text_batches(spark: SparkSession, rows: int = 1000, megabytes: int = 16) -> None:
    """Hand texts to Python in batches small enough for tables with very long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))
