"""A bounded choice of labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chosen(labelled: DataFrame, most: int, *key: str) -> DataFrame:
    """All rows, or about ``most`` of them where there are more, by a hash of ``key``.

    Without a key, it is ``doc_id``.

    Small enough to broadcast.  No rows meet anywhere to be ranked.
    """
    rows = labelled.count()
    if rows <= most:
        return labelled
    return labelled.where(F.pmod(F.xxhash64(*(key or ["doc_id"])), F.lit(1 << 30)) < int((1 << 30) * most / rows))
