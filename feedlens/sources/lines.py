"""Line and row sources: text files, in-memory rows and live line streams."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str, cache: bool = False) -> DataFrame:
    """``(line)``: every line of the text files at ``path`` (gzip is decompressed).

    With ``cache`` the lines are kept (memory, spilling to disk) for jobs that
    scan them more than once.
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    return df.persist(StorageLevel.MEMORY_AND_DISK) if cache else df


def from_rows(
    spark: SparkSession, rows: list, schema: StructType | str, partitions: int | None = None
) -> DataFrame:
    """A DataFrame of small driver-side rows, optionally dealt into ``partitions`` slices."""
    df = spark.createDataFrame(rows, schema)
    return df.repartition(partitions) if partitions else df


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """``(line, arrived_at)`` streamed from a TCP socket, one row per received line.

    A socket cannot replay data, so a restarted query does not recover lines
    sent while it was down; use a file or message-queue source for recovery.
    """
    return (
        spark.readStream.format("socket").option("host", host).option("port", port)
        .option("includeTimestamp", True).load()
        .withColumnsRenamed({"value": "line", "timestamp": "arrived_at"})
    )
