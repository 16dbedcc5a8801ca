"""Newest version per key, maintained while change rows arrive as a stream.

Every micro-batch of newly landed files is merged into a stored table of newest versions, which rewrites only
the buckets of keys that changed. The result is a maximum, so it is the same whatever the batch boundaries, and a
late row with an older version never wins. The streaming checkpoint remembers which files were taken; a batch that
is repeated after a stop has the same number again, so it replaces its first attempt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatline.sources.keyed_table import KeyedTable
from seatline.sources.tables import read_landed_stream

LOG_SCHEMA = ("source string, entity string, key string, updated_at timestamp, payload string, "
              "_loaded_at timestamp, _run_id string")
KEYS = ["source", "entity", "key"]


def newest_versions(spark: SparkSession, path: str, buckets: int = 32) -> KeyedTable:
    """The stored table of newest versions: by version, then load time, then payload text."""
    return KeyedTable(spark, f"{path}/versions", KEYS, ["updated_at", "_loaded_at", "payload"], buckets)


def land_change_logs(logs: DataFrame, path: str) -> None:
    """Write change rows in load order, as loaders do."""
    logs.repartitionByRange("_loaded_at").sortWithinPartitions("_loaded_at").write.mode("append").parquet(path)


def merge_change_logs(spark: SparkSession, logs: Sequence[str], path: str, files_per_batch: int | None = None,
                      buckets: int = 32) -> KeyedTable:
    """Merge every file of the change logs that was not merged before, then stop.

    ``logs`` are folders or files of change rows; rows without a source are versions of the shop's metros.
    ``path`` holds the stored versions and the progress.
    """
    table = newest_versions(spark, path, buckets)
    stream = None
    for log in logs:
        rows = read_landed_stream(spark, log, LOG_SCHEMA, files_per_batch).withColumns(
            {"source": F.coalesce("source", F.lit("shop")), "entity": F.coalesce("entity", F.lit("metros"))})
        stream = rows if stream is None else stream.unionByName(rows)
    query = (stream.writeStream.foreachBatch(lambda batch, number: table.merge(batch, number) and None)
             .option("checkpointLocation", f"{path}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    return table
