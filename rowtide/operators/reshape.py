"""Record reshaping: keys, inserted fields, dropped and renamed fields, best-fit numbers.

A source record is a row with ``key``, ``value`` (a struct of the row's
columns), ``topic`` and ``partition``.  Each step is a ``DataFrame ->
DataFrame`` function, so a chain is a list of steps applied in order with
``DataFrame.transform``; Catalyst folds the steps into one projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.routing import assign_partition as partition_of_key
from rowtide.functions.times import DEFAULT_OFFSET_LABEL, format_clock_time

Step = Callable[[DataFrame], DataFrame]


def as_source_records(table: DataFrame, topic: str = "connect-test") -> DataFrame:
    """Wrap each row as a source record: null key, the row as a struct value, a topic."""
    value = F.struct(*[F.col(c) for c in table.columns])
    return table.select(F.lit(None).cast("string").alias("key"), value.alias("value"),
                        F.lit(topic).alias("topic"))


def _fields(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema["value"].dataType.fields]


def _reject_clash(df: DataFrame, name: str, allow: str | None = None) -> None:
    for f in _fields(df):
        if f.lower() == name.lower() and f != allow:
            raise ValueError(f"value already has a field {f!r} that clashes with {name!r}")


def value_to_key(*fields: str) -> Step:
    """Set the key to a struct of the named value fields."""
    return lambda df: df.withColumn("key", F.struct(*[F.col("value").getField(f).alias(f)
                                                      for f in fields]))


def extract_key_field(field: str) -> Step:
    """Replace a struct key with one of its fields."""
    return lambda df: df.withColumn("key", F.col("key").getField(field))


def assign_partition(num_partitions: int = 4) -> Step:
    """Give each record an input partition that depends only on its key."""
    return lambda df: df.withColumn("partition", partition_of_key(F.col("key"), num_partitions))


def insert_static_field(name: str, text: str) -> Step:
    """Append a constant text field to the value."""
    def step(df: DataFrame) -> DataFrame:
        _reject_clash(df, name)
        return df.withColumn("value", F.col("value").withField(name, F.lit(text)))
    return step


def insert_partition_field(name: str = "partition") -> Step:
    """Append the record's partition number to the value."""
    def step(df: DataFrame) -> DataFrame:
        _reject_clash(df, name)
        return df.withColumn("value", F.col("value").withField(name, F.col("partition")))
    return step


def insert_topic_field(name: str = "topic") -> Step:
    """Append the record's topic name to the value."""
    def step(df: DataFrame) -> DataFrame:
        _reject_clash(df, name)
        return df.withColumn("value", F.col("value").withField(name, F.col("topic")))
    return step


def format_timestamp(field: str, offset_label: str = DEFAULT_OFFSET_LABEL) -> Step:
    """Render a time field of the value as wire text with a literal offset label."""
    def step(df: DataFrame) -> DataFrame:
        cols = [(format_clock_time(F.col("value").getField(f), offset_label) if f == field
                 else F.col("value").getField(f)).alias(f) for f in _fields(df)]
        return df.withColumn("value", F.struct(*cols))
    return step


def extract_value_field(field: str) -> Step:
    """Replace the value with one of its fields."""
    return lambda df: df.withColumn("value", F.col("value").getField(field))


def drop_fields(*names: str) -> Step:
    """Remove named fields from the value."""
    def step(df: DataFrame) -> DataFrame:
        present = [f for f in _fields(df) if f in names]
        return df.withColumn("value", F.col("value").dropFields(*present)) if present else df
    return step


def rename_fields(renames: dict[str, str]) -> Step:
    """Rename value fields in place, keeping order, values and nulls.

    A rename onto a name another field already has (ignoring case) is rejected.
    """
    def step(df: DataFrame) -> DataFrame:
        fields = _fields(df)
        for old, new in renames.items():
            for f in fields:
                if f != old and f.lower() == new.lower():
                    raise ValueError(f"value already has a field {f!r}; cannot rename {old!r}")
        cols = [F.col("value").getField(f).alias(renames.get(f, f)) for f in fields]
        value = F.when(F.col("value").isNull(), F.lit(None)).otherwise(F.struct(*cols))
        return df.withColumn("value", value)
    return step


def transform_chain(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply steps in order."""
    for step in steps:
        df = df.transform(step)
    return df


def best_fit_type(dtype: T.DataType) -> T.DataType:
    """Narrowest type for a decimal by declared precision and scale."""
    if not isinstance(dtype, T.DecimalType):
        return dtype
    p, s = dtype.precision, dtype.scale
    if s == 0:
        if p <= 2:
            return T.ByteType()
        if p <= 4:
            return T.ShortType()
        if p <= 9:
            return T.IntegerType()
        if p <= 18:
            return T.LongType()
        return dtype
    if p <= 18:
        return T.DoubleType()
    return dtype


def numeric_best_fit(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast decimal columns to their best-fit types in one projection."""
    names = set(columns) if columns is not None else None
    cols: list[Column] = []
    for f in df.schema.fields:
        target = best_fit_type(f.dataType) if names is None or f.name in names else f.dataType
        cols.append(F.col(f.name).cast(target).alias(f.name) if target != f.dataType
                    else F.col(f.name))
    return df.select(*cols)


def active_chain(num_partitions: int = 4) -> list[Step]:
    """The configured chain: key from ID, partition from the key, a static field, both
    times as wire text, then the partition and topic copied into the value."""
    return [value_to_key("ID"), extract_key_field("ID"), assign_partition(num_partitions),
            insert_static_field("extra", "test-file"), format_timestamp("MODIFIED"),
            format_timestamp("NEWDATE"), insert_partition_field("partition"),
            insert_topic_field("topic")]


def scrubbed_chain(num_partitions: int = 4) -> list[Step]:
    """The chain with the credential drop and the ID rename after the static field."""
    return [value_to_key("ID"), extract_key_field("ID"), assign_partition(num_partitions),
            insert_static_field("extra", "test-file"), drop_fields("PASSWORD"),
            rename_fields({"ID": "Identifier"}), format_timestamp("MODIFIED"),
            format_timestamp("NEWDATE"), insert_partition_field("partition"),
            insert_topic_field("topic")]


def encode_json(df: DataFrame) -> DataFrame:
    """Key and value as schemaless JSON text; null fields are written as null."""
    key = F.to_json(F.col("key").cast("variant"))
    value = F.to_json(F.col("value"), {"ignoreNullFields": "false"})
    return df.withColumn("key", key).withColumn("value", value)
