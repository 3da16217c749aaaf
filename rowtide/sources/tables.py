"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_files(folder: str, name: str) -> str:
    """A path for streaming readers that finds table ``name`` as one file or as a folder of parts.

    A streaming reader takes a plain path for a folder, so the last letter is a pattern.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
