"""Avro files: write records and read them back with the written schema.

Spark's Avro data source ships as a separate module.  When the short name
``avro`` is not registered, the data source class is named directly, which
works whenever the module's classes are on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def write_avro(df: DataFrame, path: str) -> str:
    """Write ``df`` as Avro files; return the format name that worked."""
    last_error: Exception | None = None
    for fmt in AVRO_FORMATS:
        try:
            df.write.mode("overwrite").format(fmt).save(path)
            return fmt
        except Exception as err:  # the short name is missing without the module registration
            last_error = err
    raise RuntimeError("no Avro data source is available") from last_error


def read_avro(df_schema_source: DataFrame, path: str, fmt: str) -> DataFrame:
    """Read Avro files back with the schema they were written with."""
    spark = df_schema_source.sparkSession
    return spark.read.format(fmt).schema(df_schema_source.schema).load(path)


def roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Avro to ``path`` and return the rows read back."""
    fmt = write_avro(df, path)
    return read_avro(df, path, fmt)
