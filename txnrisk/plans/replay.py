"""Replay the whole history to decisions, including the rejection feedback loop.

A system rejection labels a transaction as fraud, and that label raises the
``previous_fraud_flag`` -- and so the score -- of the user's later
transactions. The loop needs no iteration: score every row with the flag
false; a row's flag is then true exactly when an earlier row of its user was
HIGH in that first pass. (The user's first HIGH row in the final answer has
no earlier HIGH row, so its flag is false and its first-pass score stands;
every later row has the flag set.) Scoring again with those flags gives the
fixed point. Both passes are projections; the flag is one bucketed prefix
count per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.functions.history import Agg, prefix_aggregate
from txnrisk.functions.materialize import materialize
from txnrisk.operators import scoring as sc
from txnrisk.operators.model import LogisticModel
from txnrisk.plans import build


def earlier_high_flags(d: DataFrame, first_pass: DataFrame,
                       bucket_us: int = config.HISTORY_BUCKET_US) -> DataFrame:
    """``transaction_id, previous_fraud_flag``: an earlier row of the user was HIGH."""
    rows = d.where(F.col("user_id").isNotNull()).select(
        "transaction_id", "user_id", F.col("_us").alias("o0"), F.col("ingest_seq").alias("o1"))
    high = first_pass.where(F.col("risk_level") == "HIGH").select("transaction_id") \
        .withColumn("_high", F.lit(1))
    events = rows.join(high, "transaction_id").select("user_id", "o0", "o1", "_high")
    res = prefix_aggregate(events, rows, keys=["user_id"], order=["o0", "o1"],
                           aggs=[Agg("n_high", "count", "_high")], carry=["transaction_id"],
                           bucket_us=bucket_us)
    return res.select("transaction_id", (F.col("n_high") > 0).alias("previous_fraud_flag"))


def replay(d: DataFrame, users: DataFrame, otp_logs: DataFrame, audit_logs: DataFrame,
           url_patterns: DataFrame, ip_prefixes: DataFrame, domains: DataFrame,
           model: LogisticModel | None) -> DataFrame:
    """Decisions for every scorable transaction of ``d`` from raw history alone."""
    base = build.full_base(d, users, otp_logs, audit_logs, url_patterns, ip_prefixes,
                           domains, None, None)
    both = build.tables_of(base, extra=("_us", "ingest_seq"))
    inputs = materialize(sc.mark_scorable(both).where(F.col("scorable")))
    first = sc.with_scores(inputs, model).select("transaction_id", "risk_level")
    flags = earlier_high_flags(inputs, first)
    second = (
        inputs.drop("previous_fraud_flag").join(flags, "transaction_id", "left")
        .withColumn("previous_fraud_flag", F.coalesce(F.col("previous_fraud_flag"), F.lit(False)))
    )
    scored = sc.with_scores(second, model)
    return scored.select(
        "transaction_id",
        F.col("previous_fraud_flag").cast("boolean").alias("previous_fraud_flag"),
        F.round("ml_prob", 4).alias("ml_prob"),
        F.round("ioc_prob", 4).alias("ioc_prob"),
        F.round("final_score", 4).alias("final_score"),
        "risk_level",
        sc.system_action_col(F.col("risk_level")).alias("system_action"),
        sc.triggered_flags_col().alias("triggered_flags"),
    )
