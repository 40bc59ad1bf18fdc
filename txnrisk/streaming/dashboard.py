"""Live dashboard counts: decisions per calendar day and risk band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnrisk.streaming import store

DASHBOARD_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType(), True),
    T.StructField("window_end", T.TimestampNTZType(), True),
    T.StructField("risk_level", T.StringType(), True),
    T.StructField("decisions", T.LongType(), True),
])


def daily_band_counts(decisions: DataFrame) -> DataFrame:
    """Streaming counts of distinct writes per (day of ``decided_at``, band).

    Verbatim replays (same ``decision_seq``) count once, however late they or the
    writes themselves arrive. There is no watermark, so the state holds the number of
    every write seen; on a cluster keep it in the RocksDB state store.
    """
    distinct = decisions.dropDuplicates(["decision_seq"])
    day = F.to_date("decided_at").cast("timestamp_ntz")
    return distinct.groupBy(day.alias("window_start"), "risk_level").agg(
        F.count(F.lit(1)).alias("decisions")
    ).withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 DAY")).select(
        "window_start", "window_end", "risk_level", "decisions")


def start_dashboard(decisions: DataFrame, out_root: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Stream ``system_decisions`` rows and upsert the daily band counts.

    Each micro-batch writes the counts it updated under its batch id; the
    current table keeps the latest count per (day, band).
    """
    counts = daily_band_counts(decisions)

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, out_root, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return store.read_current(spark, out_root, DASHBOARD_SCHEMA, ["window_start", "risk_level"])
