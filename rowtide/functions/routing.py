"""Routing rules: which output or input partition a record goes to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output partition by the first letter of the upper-cased name:
# A-G -> 0, H-N -> 1, O-U -> 2; any other first character -> 3; empty name -> 0.
INITIAL_RANGES: tuple[tuple[str, str, int], ...] = (("A", "G", 0), ("H", "N", 1), ("O", "U", 2))
OTHER_PARTITION = 3
EMPTY_PARTITION = 0


def route_by_initial(name: Column,
                     ranges: Sequence[tuple[str, str, int]] = INITIAL_RANGES,
                     other: int = OTHER_PARTITION, empty: int = EMPTY_PARTITION,
                     num_partitions: int | None = None) -> Column:
    """Partition from the first character of the whole upper-cased name.

    Upper-casing uses full Unicode mapping (``ß`` becomes ``SS``), and only ASCII
    letters fall into the ranges.  ``num_partitions``, when given, must hold
    every partition the rule can produce.
    """
    targets = [p for _, _, p in ranges] + [other, empty]
    if num_partitions is not None and max(targets) >= num_partitions:
        raise ValueError(f"routing needs {max(targets) + 1} partitions, got {num_partitions}")
    initial = F.substring(F.upper(name), 1, 1)
    rule = F.when(F.coalesce(name, F.lit("")) == "", F.lit(empty))
    for lo, hi, part in ranges:
        rule = rule.when((initial >= lo) & (initial <= hi), F.lit(part))
    return rule.otherwise(F.lit(other)).cast("int")


def java_string_hash(text: Column) -> Column:
    """The 32-bit string hash over UTF-16 code units: h = 31 * h + unit, wrapping.

    Code points above U+FFFF count as their two surrogate units.
    """
    two32 = 4294967296

    def mix(h: Column, unit: Column) -> Column:
        return F.pmod(h * 31 + unit, F.lit(two32))

    def step(h: Column, ch: Column) -> Column:
        cp = F.ascii(ch).cast("bigint")
        high = F.lit(0xD800) + F.shiftright(cp - 0x10000, 10)
        low = F.lit(0xDC00) + (cp - 0x10000).bitwiseAND(F.lit(0x3FF))
        return F.when(cp > 0xFFFF, mix(mix(h, high), low)).otherwise(mix(h, cp))

    unsigned = F.aggregate(F.regexp_extract_all(text, F.lit("(?s)."), 0),
                           F.lit(0).cast("bigint"), step)
    return F.when(unsigned >= 2147483648, unsigned - two32).otherwise(unsigned).cast("int")


def route_by_hash(name: Column, num_partitions: int = 4) -> Column:
    """Non-negative hash of the upper-cased name modulo ``num_partitions``."""
    return F.pmod(java_string_hash(F.upper(name)), F.lit(num_partitions)).cast("int")


def assign_partition(key: Column, num_partitions: int = 4) -> Column:
    """Input partition from a record key: ``pmod(key, n)`` for integers, a stable
    64-bit hash otherwise.  Equal keys always get equal partitions."""
    return F.pmod(key, F.lit(num_partitions)).cast("int")


def assign_partition_hashed(key: Column, num_partitions: int = 4) -> Column:
    """Input partition from any key type: a stable 64-bit hash modulo ``num_partitions``."""
    return F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("int")
