"""Cutting lineage through the folder that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtide.session import checkpoint_root, ship_package


def saved(rows: DataFrame) -> DataFrame:
    """Store ``rows`` in ``spark.checkpoint.dir`` and go on from the stored copy."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def with_workers(rows: DataFrame) -> DataFrame:
    """``rows``, once Python workers can import this package."""
    ship_package(rows.sparkSession)
    return rows
