"""Apply streamed system and analyst decisions to fraud labels and balances.

Both decision logs arrive as streams and are merged into one stream of
changes. Each micro-batch appends its changes (de-duplicated by source and
sequence number, so a replayed write is one change) and recomputes, for the
transactions it touched, their change versions, debits and labels from
their whole stored change history. Debits and labels are batch-versioned per
transaction (latest batch wins), so a replayed micro-batch rewrites the same
rows and debits nothing extra; balances are the users' balances less all
current debits.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators import state as st
from txnrisk.sources.tables import path_exists
from txnrisk.streaming import store

CHANGE = T.StructType([
    T.StructField("source", T.StringType(), True),
    T.StructField("seq", T.LongType(), True),
    T.StructField("transaction_id", T.StringType(), True),
    T.StructField("time", T.TimestampNTZType(), True),
    T.StructField("risk_level", T.StringType(), True),
    T.StructField("system_action", T.StringType(), True),
    T.StructField("ioc_prob", T.DoubleType(), True),
    T.StructField("ml_prob", T.DoubleType(), True),
    T.StructField("final_score", T.DoubleType(), True),
    T.StructField("analyst_action", T.StringType(), True),
])
DEBIT = T.StructType([
    T.StructField("transaction_id", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("change_seq", T.LongType(), True),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("amount", T.DecimalType(12, 2), True),
    T.StructField("debited_at", T.TimestampNTZType(), True),
])
LABEL = T.StructType([
    T.StructField("transaction_id", T.StringType(), True),
    T.StructField("is_fraud", T.BooleanType(), True),
])


def as_changes(system_decisions: DataFrame, analyst_actions: DataFrame) -> DataFrame:
    """Both logs as one change stream (works on streaming and static frames)."""
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    sys_ch = system_decisions.select(
        F.lit("system").alias("source"), F.col("decision_seq").alias("seq"), "transaction_id",
        F.col("decided_at").alias("time"), "risk_level", "system_action", "ioc_prob", "ml_prob",
        "final_score", none_s.alias("analyst_action"))
    ana_ch = analyst_actions.select(
        F.lit("analyst").alias("source"), F.col("action_seq").alias("seq"), "transaction_id",
        F.col("acted_at").alias("time"), none_s.alias("risk_level"),
        none_s.alias("system_action"), none_d.alias("ioc_prob"), none_d.alias("ml_prob"),
        none_d.alias("final_score"), "analyst_action")
    return sys_ch.unionByName(ana_ch)


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Back to ``(system_decisions, analyst_actions)`` shaped frames."""
    sys_rows = changes.where(F.col("source") == "system").select(
        F.col("seq").alias("decision_seq"), "transaction_id", "risk_level", "system_action",
        "ioc_prob", "ml_prob", "final_score",
        F.lit(None).cast("array<string>").alias("triggered_flags"),
        F.col("time").alias("decided_at"))
    ana_rows = changes.where(F.col("source") == "analyst").select(
        F.col("seq").alias("action_seq"), "transaction_id", "analyst_action",
        F.col("time").alias("acted_at"))
    return sys_rows, ana_rows


#: Number of the batch that holds the labels before any decision.
BEFORE_ALL = -1


class FeedbackStore:
    def __init__(self, root: str):
        self.changes = os.path.join(root, "changes")
        self.debits = os.path.join(root, "debits")
        self.labels = os.path.join(root, "labels")

    def current_debits(self, spark: SparkSession) -> DataFrame:
        marked = T.StructType(list(DEBIT.fields) + [T.StructField("_marker", T.BooleanType())])
        rows = store.read_current(spark, self.debits, marked, ["transaction_id"])
        return rows.where(~F.col("_marker")).drop("_marker")

    def start_labels(self, d: DataFrame) -> None:
        """Give every stored transaction its label before any decision, once."""
        if not path_exists(d.sparkSession, os.path.join(self.labels, f"batch_id={BEFORE_ALL}", "_SUCCESS")):
            store.write_batch(d.select("transaction_id", F.lit(False).alias("is_fraud")), self.labels, BEFORE_ALL)

    def current_labels(self, spark: SparkSession) -> DataFrame:
        return store.read_current(spark, self.labels, LABEL, ["transaction_id"])


def process_batch(batch: DataFrame, batch_id: int, fb: FeedbackStore, d: DataFrame) -> None:
    spark = batch.sparkSession
    store.write_batch(batch.dropDuplicates(["source", "seq"]), fb.changes, batch_id)
    touched = batch.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    history = store.read_all(spark, fb.changes, CHANGE).drop("batch_id") \
        .join(touched, "transaction_id", "left_semi").dropDuplicates(["source", "seq"])
    sys_rows, ana_rows = split_changes(history)
    versions = st.change_versions(sys_rows, ana_rows)
    debits = st.ledger_debits(versions, d).withColumn("_marker", F.lit(False))
    # One marker row per touched transaction, so an id whose debits vanish is cleared.
    markers = touched.select(
        "transaction_id", F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("long").alias("change_seq"), F.lit(None).cast("string").alias("user_id"),
        F.lit(None).cast("decimal(12,2)").alias("amount"),
        F.lit(None).cast("timestamp_ntz").alias("debited_at"), F.lit(True).alias("_marker"))
    store.write_batch(debits.unionByName(markers), fb.debits, batch_id)
    state = st.current_decision_state(sys_rows, ana_rows)
    labels = st.sync_fraud_labels(d.join(touched, "transaction_id", "left_semi"), state)
    store.write_batch(labels, fb.labels, batch_id)


def start_feedback_stream(decisions: DataFrame, reviews: DataFrame, fb: FeedbackStore,
                          d: DataFrame, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Merge the two decision streams and keep debits and labels current."""
    fb.start_labels(d)
    changes = as_changes(decisions, reviews)
    writer = (changes.writeStream.foreachBatch(lambda b, i: process_batch(b, i, fb, d))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def balances(users: DataFrame, fb: FeedbackStore) -> DataFrame:
    return st.apply_ledger(users, fb.current_debits(users.sparkSession))
