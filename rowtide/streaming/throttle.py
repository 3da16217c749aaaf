"""Throttle a stream of any rows to one per key in a given time.

Rows count in the order of their time, not of their arrival, so they wait until that order is
certain: until the highest time seen is ``delay_ms`` ahead, or until the stream is flushed.  Waiting
rows are appended to a log by day and never rewritten.  A line in time says up to where rows are
decided, and each key's last kept time is all that later rows need to know of earlier ones.

Each step writes its rows, its line and its kept times under its own number, and reads only those of
earlier steps.  A step that is repeated after a failure therefore replaces what it wrote, and no row
comes out twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.suppress import DEFAULT_RADIUS_MS, anchor_decisions
from rowtide.session import ship_package

DAY_MS = 86_400_000
_LINES = "line bigint, high bigint, step bigint"
_KEPT = "_key string, _ms bigint, step bigint"


class Throttle:
    """A stream job that keeps a row unless one of its key was kept within ``radius_ms`` before it.

    ``key`` is compared as text, and null is a key of its own.  ``time_ms`` gives the row's time in
    milliseconds; ``order`` decides among equal times.  Rows without a time are always kept.  Rows
    that are equal in all columns count once.  Without ``delay_ms``, rows wait for ``flush``.  Rows
    that arrive behind the line are not lost: they are stored apart, see ``late_rows``.
    """

    def __init__(self, out: str, state: str, key: str, time_ms: Column, order: Sequence[str],
                 radius_ms: int = DEFAULT_RADIUS_MS, delay_ms: int | None = None):
        self.out, self.state = out.rstrip("/"), state.rstrip("/")
        self.key, self.time_ms, self.order = key, time_ms, list(order)
        self.radius_ms, self.delay_ms = radius_ms, delay_ms

    def _write(self, rows: DataFrame, path: str, step: int, *parts: str) -> None:
        (rows.withColumn("step", F.lit(step).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("step", *parts).parquet(path))

    def _before(self, spark: SparkSession, name: str, schema: str, step: int) -> DataFrame:
        """What earlier steps wrote to ``name``; nothing in the first step."""
        path = f"{self.state}/{name}"
        files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if not files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(files):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path).where(F.col("step") < step)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch, and decide the rows whose order has become certain."""
        spark, step = batch.sparkSession, 2 * batch_id
        ship_package(spark)
        rows = batch.withColumns({
            "_key": F.coalesce(F.concat(F.lit("="), F.col(self.key).cast("string")), F.lit("")),
            "_ms": self.time_ms, "_row": F.md5(F.to_json(F.struct(*batch.columns)))})
        rows = rows.dropDuplicates(["_row"]).withColumn("day", F.floor(F.col("_ms") / DAY_MS))
        self._write(rows, f"{self.state}/waiting", step, "day")
        waiting = self._waiting(spark, step)
        rows, earlier = waiting.where(F.col("step") == step), waiting.where(F.col("step") < step)
        line, high = self._line(spark, step)
        # Whatever is decided already, or has no time to wait for, is compared with earlier copies.
        now = rows.where("_ms is null") if line is None else rows.where(F.col("_ms").isNull() | (F.col("_ms") <= line))
        now = now.join(earlier.select("_row"), "_row", "left_anti")
        self._write(self._plain(now.where("_ms is not null")), f"{self.state}/late", step)
        high = max((h for h in (high, rows.agg(F.max("_ms")).first()[0]) if h is not None), default=None)
        upto = line if self.delay_ms is None or high is None else max(high - self.delay_ms - 1, line or high - self.delay_ms - 1)
        self._decide(spark, step, line, upto, high, now.where("_ms is null"))

    def flush(self, spark: SparkSession) -> None:
        """Decide all rows that still wait.  To be called when the stream has ended."""
        last = self._before(spark, "lines", _LINES, 2**62).where("step % 2 = 0").agg(F.max("step")).first()[0]
        if last is not None:
            line, high = self._line(spark, last + 1)
            self._decide(spark, last + 1, line, high, high, None)

    def _waiting(self, spark: SparkSession, step: int) -> DataFrame:
        return spark.read.parquet(f"{self.state}/waiting").where(F.col("step") <= step)

    def _line(self, spark: SparkSession, step: int) -> tuple[int | None, int | None]:
        last = self._before(spark, "lines", _LINES, step).orderBy(F.desc("step")).first()
        return (last.line, last.high) if last else (None, None)

    def _plain(self, rows: DataFrame) -> DataFrame:
        return rows.drop("_key", "_ms", "_row", "day", "step")

    def _decide(self, spark: SparkSession, step: int, line: int | None, upto: int | None, high: int | None,
                untimed: DataFrame | None) -> None:
        """Keep or drop the waiting rows after ``line`` and up to ``upto``."""
        rows = self._waiting(spark, step)
        ready = rows.where("false") if upto is None else rows.where(
            (F.col("_ms") <= upto) & (F.col("day") <= upto // DAY_MS))
        if line is not None:
            ready = ready.where((F.col("_ms") > line) & (F.col("day") >= line // DAY_MS))
        before = self._before(spark, "kept", _KEPT, step)
        last = before.agg(F.max("step")).first()[0]
        before = before.where(F.col("step") == F.lit(last)).drop("step")
        # A key's last kept row comes first in its order, so it is kept again and blocks what follows.
        columns = ["_key", "_ms", *self.order, "_row"]
        decided = anchor_decisions(ready.select(columns).unionByName(before, allowMissingColumns=True),
                                   ["_key"], "_ms", [*self.order, "_row"], self.radius_ms).where("kept")
        kept = ready.dropDuplicates(["_row"]).join(decided.select("_row"), "_row", "left_semi")
        self._write(self._plain(kept if untimed is None else kept.unionByName(untimed.select(kept.columns))),
                    f"{self.out}/rows", step)
        self._write(decided.groupBy("_key").agg(F.max("_ms").alias("_ms"))
                    .where(F.col("_ms") >= (upto or 0) - self.radius_ms), f"{self.state}/kept", step)
        self._write(spark.createDataFrame([(upto, high)], "line bigint, high bigint"), f"{self.state}/lines", step)

    def kept_rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out}/rows").drop("step")

    def late_rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.state}/late").drop("step")


def run_throttle(stream: DataFrame, throttle: Throttle, checkpoint: str, flush: bool = True) -> None:
    """Take in all that ``stream`` has now, from where ``checkpoint`` left off, and flush."""
    (stream.writeStream.foreachBatch(throttle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    if flush:
        throttle.flush(stream.sparkSession)
