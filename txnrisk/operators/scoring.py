"""Risk scoring: model and indicator probabilities fused into band, action and flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.operators.model import LogisticModel, fraud_probability

SCORABLE_INPUTS = (
    "amount", "hour_of_day", "avg_daily_txn_amount", "amount_ratio", "txn_frequency_last_24h",
    "email_domain_age_days", "is_new_beneficiary", "new_ip_device_combo", "otp_burst_flag",
    "phishing_referrer_flag", "is_odd_hour", "previous_fraud_flag", "email_domain_verified",
)


def scoring_input(features: DataFrame, iocs: DataFrame) -> DataFrame:
    """Features joined to flags (NULL flag = false) plus ``scorable``.

    A NULL numeric or boolean feature makes a row unscorable; such rows get
    no decision anywhere. A NULL or unknown type is scorable (all zeros).
    """
    return mark_scorable(features.join(iocs, "transaction_id"))


def mark_scorable(rows: DataFrame) -> DataFrame:
    """Rows holding feature columns and flags: flags NULL-free, plus ``scorable``."""
    ok = F.lit(True)
    for c in SCORABLE_INPUTS:
        ok = ok & F.col(c).isNotNull()
    flags = set(config.IOC_FLAGS)
    return rows.select(
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) if c in flags else F.col(c)
          for c in rows.columns],
        ok.alias("scorable"),
    )


def ioc_probability_col(weights=config.IOC_WEIGHTS) -> Column:
    """Weighted sum of the true flags, added in the listed order, capped at 1.0."""
    acc = F.lit(0.0)
    for flag, w in weights:
        acc = acc + F.when(F.coalesce(F.col(flag), F.lit(False)), F.lit(float(w))).otherwise(F.lit(0.0))
    return F.least(F.lit(1.0), acc)


def risk_level_col(score: Column, low: float = config.RISK_LOW, high: float = config.RISK_HIGH) -> Column:
    return (
        F.when(score < F.lit(low), F.lit("LOW"))
        .when(score < F.lit(high), F.lit("MEDIUM"))
        .when(score.isNotNull(), F.lit("HIGH"))
    )


def system_action_col(band: Column) -> Column:
    """LOW approves, HIGH rejects, anything else (unknown or NULL) is held."""
    out = F.when(band == F.lit("LOW"), F.lit(config.ACTION_BY_BAND["LOW"]))
    out = out.when(band == F.lit("HIGH"), F.lit(config.ACTION_BY_BAND["HIGH"]))
    return out.otherwise(F.lit(config.DEFAULT_ACTION))


def triggered_flags_col(flags=config.IOC_FLAGS) -> Column:
    """Names of the true flags in weight order; an empty array when none."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(F.col(f), F.lit(False)), F.lit(f)) for f in flags]))


def with_scores(scorable: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Add unrounded ``ml_prob``, ``ioc_prob``, ``final_score`` and ``risk_level``.

    ``scorable`` holds feature columns and flags; the encoded inputs replace
    the raw feature columns in the same projection.
    """
    keep = [c for c in scorable.columns if c not in config.MODEL_INPUTS]
    df = scorable.select(*keep, *_encoded_columns())
    df = df.select("*", fraud_probability(model).alias("ml_prob"),
                   ioc_probability_col().alias("ioc_prob"))
    final = F.greatest(F.col("ml_prob"), F.col("ioc_prob"))
    return df.select("*", final.alias("final_score"), risk_level_col(final).alias("risk_level"))


def _encoded_columns() -> list[Column]:
    cols = [F.col(c).cast("double").alias(c) for c in config.NUMERIC_INPUTS]
    cols += [F.col(c).cast("double").alias(c) for c in config.BOOLEAN_INPUTS]
    cols += [
        F.coalesce((F.col("transaction_type") == F.lit(t)).cast("double"), F.lit(0.0))
        .alias(f"transaction_type_{t}") for t in config.ONE_HOT_TYPES
    ]
    return cols


def score_records(inputs: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Score records of the scorable rows of ``scoring_input``.

    The band is taken from the unrounded score; the three scores are then
    rounded to four places (half away from zero).
    """
    s = with_scores(inputs.where(F.col("scorable")), model)
    return s.select(
        "transaction_id",
        F.round("ml_prob", 4).alias("ml_prob"),
        F.round("ioc_prob", 4).alias("ioc_prob"),
        F.round("final_score", 4).alias("final_score"),
        "risk_level",
        system_action_col(F.col("risk_level")).alias("system_action"),
        triggered_flags_col().alias("triggered_flags"),
    )
