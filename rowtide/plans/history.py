"""The source table's commit history: cursor polls replayed, missed changes,
uncaptured deletes and a validity-interval (SCD type 2) history.

Replaying hourly cursor polls looks sequential (each poll starts from the
cursor the previous one left), but it is not: the cursor after poll k is the
largest (MODIFIED, ID) of every version that was visible with MODIFIED before
the cut-off at some poll up to k, whether or not it was emitted, because rows
at or below the cursor cannot raise it.  So each version's first eligible poll
is computed per row, the cursor per poll is a prefix maximum over 720 small
rows, and a version is emitted exactly when it lies above the cursor left by
the poll before its first eligible one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.ordered import with_previous

POLL_START = datetime(2025, 3, 3)
POLL_COUNT = 720
HOUR_US = 3_600_000_000
_FAR_PAST = -(2 ** 62)


def _micros(c) -> F.Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, c.cast("timestamp_ntz"))


def _with_next_commit(versions: DataFrame, rank: F.Column, out: str = "next_c_us") -> DataFrame:
    """Add the commit time of each version's successor in (committed_at, rank, MODIFIED) order."""
    v = (versions.withColumn("c_us", _micros(F.col("committed_at")))
         .withColumn("m_us", _micros(F.col("MODIFIED")))
         .withColumn("_r", rank.cast("int")))
    # Distinct versions that tie on every ordering column are told apart by a
    # hash of the whole row, so none of them is merged into another.
    rev = (v.withColumn("_nc", -F.col("c_us")).withColumn("_nr", -F.col("_r"))
           .withColumn("_nm", -F.coalesce(F.col("m_us"), F.lit(_FAR_PAST)))
           .withColumn("_h", F.xxhash64(*versions.columns)))
    carry = [c for c in v.columns if c not in ("ID", "c_us")]
    nxt = with_previous(rev, ["ID"], ["_nc", "_nr", "_nm", "_h"], "c_us", out=out, carry=carry)
    return nxt.drop("_nc", "_nr", "_nm", "_h")


def version_visibility(user_versions: DataFrame, start: datetime = POLL_START,
                       polls: int = POLL_COUNT) -> DataFrame:
    """Every distinct version with the polls at which it is the table's row.

    ``k_lo``..``k_hi`` are the polls where it is current (empty when
    ``k_lo > k_hi``); ``first_poll`` is the first of them at which its MODIFIED
    also lies before the cut-off.
    """
    versions = user_versions.dropDuplicates()
    # Current version at a time: latest commit; ties: a delete, then larger MODIFIED.
    rank = F.when(F.col("op") == "D", 1).otherwise(0)
    v = _with_next_commit(versions, rank)
    start_us = _micros(F.lit(start))
    rel_c = F.col("c_us") - start_us
    rel_next = F.col("next_c_us") - start_us
    rel_m = F.col("m_us") - start_us
    k_lo = F.greatest(F.lit(1), F.ceil(rel_c / HOUR_US).cast("bigint"))
    k_hi = F.least(F.lit(polls), F.coalesce(F.ceil(rel_next / HOUR_US).cast("bigint") - 1,
                                            F.lit(polls)))
    j_m = F.floor(rel_m / HOUR_US).cast("bigint") + 1
    return (v.withColumn("k_lo", k_lo).withColumn("k_hi", k_hi)
            .withColumn("first_poll", F.greatest(F.col("k_lo"), j_m)))


def _eligible(vis: DataFrame) -> DataFrame:
    return vis.where((F.col("op") != "D") & F.col("m_us").isNotNull()
                     & (F.col("first_poll") <= F.col("k_hi")))


def cursor_by_poll(vis: DataFrame, polls: int = POLL_COUNT) -> DataFrame:
    """The cursor left after each poll k (0..polls): a prefix maximum of per-poll maxima."""
    spark = vis.sparkSession
    best = (_eligible(vis).groupBy(F.col("first_poll").alias("k"))
            .agg(F.max(F.struct("m_us", "ID")).alias("best")))
    ks = spark.range(0, polls + 1).select(F.col("id").alias("k"))
    # A fixed number of poll rows (bounded by the poll count): one small window.
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return (ks.join(F.broadcast(best), "k", "left")
            .select("k", F.max("best").over(w).alias("cursor")))


def emitted_versions(user_versions: DataFrame, start: datetime = POLL_START,
                     polls: int = POLL_COUNT) -> DataFrame:
    """Versions emitted by the hourly cursor polls, each with its poll (``first_poll``)."""
    vis = version_visibility(user_versions, start, polls)
    cursors = cursor_by_poll(vis, polls).select(F.col("k").alias("_k"), "cursor")
    el = _eligible(vis)
    joined = el.join(F.broadcast(cursors), el["first_poll"] - 1 == cursors["_k"])
    return joined.where(F.col("cursor").isNull() | (F.struct("m_us", "ID") > F.col("cursor")))


def ingest_history_polls(user_versions: DataFrame) -> DataFrame:
    """What each hourly poll of the change cursor emits, replayed from the commit log."""
    return emitted_versions(user_versions).select(
        F.col("first_poll").cast("int").alias("poll"), "ID", "USERNAME", "MODIFIED")


def missed_late_commits(user_versions: DataFrame) -> DataFrame:
    """Versions that were the table's row at some poll but were never emitted."""
    vis = version_visibility(user_versions)
    current = vis.where(F.col("op").isin("I", "U") & F.col("MODIFIED").isNotNull()
                        & (F.col("k_lo") <= F.col("k_hi")))
    emitted = emitted_versions(user_versions).select("ID", "c_us", "_r", "m_us")
    missed = current.join(emitted, ["ID", "c_us", "_r", "m_us"], "left_anti")
    return missed.select("ID", "MODIFIED", "committed_at",
                         F.floor((F.col("c_us") - F.col("m_us")) / 1000).cast("bigint")
                         .alias("lag_ms"))


def deletes_never_captured(user_versions: DataFrame) -> DataFrame:
    """Deleted IDs with their delete time and the last poll that emitted them."""
    deletes = (user_versions.where(F.col("op") == "D").groupBy("ID")
               .agg(F.max("committed_at").alias("deleted_at")))
    last = (emitted_versions(user_versions).groupBy("ID")
            .agg(F.max("first_poll").cast("int").alias("last_poll")))
    return deletes.join(last, "ID", "left").select("ID", "deleted_at", "last_poll")


def user_scd2_history(user_versions: DataFrame) -> DataFrame:
    """Validity intervals: each insert or update is valid until the next version."""
    versions = user_versions.dropDuplicates()
    rank = F.when(F.col("op") == "I", 0).when(F.col("op") == "U", 1).otherwise(2)
    v = _with_next_commit(versions, rank)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    valid_to = F.timestamp_add("MICROSECOND", F.col("next_c_us"), epoch)
    return (v.where(F.col("op").isin("I", "U"))
            .select("ID", "USERNAME", "MODIFIED", F.col("committed_at").alias("valid_from"),
                    valid_to.alias("valid_to"), F.col("next_c_us").isNull().alias("is_current")))


def merge_scd2(history: DataFrame | None, log_batch: DataFrame) -> DataFrame:
    """Merge a batch of the commit log into an existing history table.

    Versions implied by the history (its rows, plus a delete wherever a row
    closes without a successor row) are combined with the batch and the
    affected IDs rebuilt; rerunning the same batch changes nothing.
    """
    cols = ["ID", "op", "USERNAME", "MODIFIED", "committed_at"]
    batch = log_batch.select(*cols)
    if history is None:
        return user_scd2_history(batch)
    touched = batch.select("ID").distinct()
    old = history.join(touched, "ID", "left_semi")
    as_versions = old.select("ID", F.lit("U").alias("op"), "USERNAME", "MODIFIED",
                             F.col("valid_from").alias("committed_at"))
    starts = old.select("ID", F.col("valid_from").alias("valid_to"))
    closes = (old.where(F.col("valid_to").isNotNull()).select("ID", "valid_to")
              .join(starts, ["ID", "valid_to"], "left_anti")
              .select("ID", F.lit("D").alias("op"), F.lit(None).cast("string").alias("USERNAME"),
                      F.lit(None).cast("timestamp_ntz").alias("MODIFIED"),
                      F.col("valid_to").alias("committed_at")))
    rebuilt = user_scd2_history(as_versions.unionByName(closes).unionByName(batch)
                                .dropDuplicates(["ID", "committed_at", "MODIFIED", "USERNAME"]))
    untouched = history.join(touched, "ID", "left_anti")
    return untouched.unionByName(rebuilt)


# Expected-result SQL (DuckDB dialect): validity intervals from the commit log.
USER_SCD2_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM user_versions),
o AS (SELECT *, lead(committed_at) OVER (
        PARTITION BY ID ORDER BY committed_at,
        CASE op WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END, MODIFIED NULLS FIRST) AS nxt
      FROM v)
SELECT ID, USERNAME, MODIFIED, committed_at AS valid_from, nxt AS valid_to,
       nxt IS NULL AS is_current
FROM o WHERE op IN ('I', 'U')
"""
