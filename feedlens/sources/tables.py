"""Reading the input tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a base
folder.  Reads are lazy, so filters and column selections applied later reach
the Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_source(base_dir: str, name: str) -> tuple[str, None]:
    """``(path, file glob)`` to read the table ``name`` as a file stream.

    The path is a pattern that only this table matches, whether it is one file or
    a folder of part files: the source takes a single file by pattern only.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]", None
