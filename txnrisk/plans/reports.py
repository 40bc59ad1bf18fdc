"""The fraud team's reports over transactions, indicators and decision state.

Each report is a function of DataFrames that returns a DataFrame; the
dashboard and any scheduler call them with their own parameters. Sorted
reports break ties by ascending ``transaction_id`` so results are stable.
Aggregates run before joins wherever the join only decorates the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.functions.timefn import ntz_literal

REVIEW_COLUMNS = ["transaction_id", "user_id", "amount", "country", "city", "risk_level",
                  "system_action", "analyst_action", "timestamp"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "country", "city", "balance"]
MONEY_SUM = "decimal(22,2)"


def _day_range(start: dt.date, days: int) -> Column:
    lo = dt.datetime.combine(start, dt.time())
    hi = lo + dt.timedelta(days=days)
    ts = F.col("timestamp")
    # event_date repeats the bound so a date-partitioned table prunes partitions.
    return ((ts >= ntz_literal(lo)) & (ts < ntz_literal(hi))
            & F.col("event_date").between(F.lit(start), F.lit(start + dt.timedelta(days=days - 1))))


def _as_date(as_of) -> dt.date:
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))


def transactions_today(d: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return d.where(_day_range(_as_date(as_of), 1)).agg(
        F.count(F.lit(1)).alias("total_transactions_today"))


def week_start(as_of) -> dt.date:
    day = _as_date(as_of)
    return day - dt.timedelta(days=day.weekday())


def transactions_this_week(d: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Count over the whole Monday-based week holding ``as_of``, later days included."""
    return d.where(_day_range(week_start(as_of), 7)).agg(
        F.count(F.lit(1)).alias("total_transactions_week"))


def total_amount(d: DataFrame) -> DataFrame:
    return d.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM)
                 .alias("total_amount_processed"))


def flagged_count(state: DataFrame) -> DataFrame:
    """System rejections, whatever the analyst decided."""
    return state.agg(F.count_if(F.col("system_action") == "REJECTED").alias("flagged_transactions"))


def fraud_status(labels: DataFrame) -> DataFrame:
    status = F.coalesce(F.col("is_fraud").cast("string"), F.lit("UNKNOWN"))
    return labels.groupBy(status.alias("fraud_status")).agg(F.count(F.lit(1)).alias("count"))


def _band_rank(col: str = "risk_level") -> Column:
    c = F.col(col)
    return F.when(c == "LOW", 0).when(c == "MEDIUM", 1).when(c == "HIGH", 2).otherwise(3)


def risk_distribution(state: DataFrame) -> DataFrame:
    return (
        state.groupBy("risk_level").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(_band_rank(), "risk_level")
    )


def transactions_over_time(d: DataFrame) -> DataFrame:
    return (
        d.groupBy(F.to_date("timestamp").alias("transaction_date"))
        .agg(F.count(F.lit(1)).alias("transaction_count")).orderBy("transaction_date")
    )


def amount_over_time(d: DataFrame) -> DataFrame:
    return (
        d.groupBy(F.to_date("timestamp").alias("transaction_date"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("total_amount"))
        .orderBy("transaction_date")
    )


def _rejected(d: DataFrame, state: DataFrame) -> DataFrame:
    s = state.where(F.col("system_action") == "REJECTED").select("transaction_id")
    return d.join(s, "transaction_id")


def fraud_over_time(d: DataFrame, state: DataFrame) -> DataFrame:
    return (
        _rejected(d, state).groupBy(F.to_date("timestamp").alias("transaction_date"))
        .agg(F.count(F.lit(1)).alias("fraud_count")).orderBy("transaction_date")
    )


def _review_rows(d: DataFrame, state: DataFrame) -> DataFrame:
    s = state.select("transaction_id", "risk_level", "system_action", "analyst_action")
    return d.join(s, "transaction_id").select(*REVIEW_COLUMNS)


def high_risk_transactions(d: DataFrame, state: DataFrame) -> DataFrame:
    return (
        _review_rows(d, state.where(F.col("risk_level") == "HIGH"))
        .orderBy(F.col("timestamp").desc(), F.col("transaction_id").asc())
    )


def recent_decisions(d: DataFrame, state: DataFrame, n: int = config.TOP_N) -> DataFrame:
    """The ``n`` newest decided transactions (a top-k: one small sort per task)."""
    return (
        _review_rows(d, state)
        .orderBy(F.col("timestamp").desc(), F.col("transaction_id").asc()).limit(n)
    )


def transaction_detail(d: DataFrame, features: DataFrame, iocs: DataFrame, state: DataFrame,
                       transaction_id: str | None = None) -> DataFrame:
    """Delivered fields, features, flags (NULL when absent) and state of transactions."""
    base = d.drop("event_date")
    f = features.drop("user_id", "amount", "transaction_type")
    s = state
    if transaction_id is not None:
        pick = F.col("transaction_id") == F.lit(transaction_id)
        base, f, s, iocs = base.where(pick), f.where(pick), s.where(pick), iocs.where(pick)
    return (
        base.join(f, "transaction_id").join(iocs, "transaction_id", "left")
        .join(s, "transaction_id")
    )


def user_list(users: DataFrame) -> DataFrame:
    return users.select(*USER_COLUMNS).orderBy("user_id")


def suspicious_per_user(d: DataFrame, state: DataFrame) -> DataFrame:
    return _rejected(d, state).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("suspicious_transactions"))


def volume_per_user(d: DataFrame) -> DataFrame:
    return d.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("total_volume"),
    )


def user_history(d: DataFrame, state: DataFrame, user_id: str = config.HUB_USER) -> DataFrame:
    s = state.select("transaction_id", "risk_level", "system_action")
    return (
        d.where(F.col("user_id") == F.lit(user_id)).join(s, "transaction_id")
        .select("transaction_id", "timestamp", "amount", "country", "city", "risk_level",
                "system_action")
        .orderBy(F.col("timestamp").desc(), F.col("transaction_id").asc())
    )


def users_summary(users: DataFrame, d: DataFrame, state: DataFrame,
                  n: int = config.TOP_N) -> DataFrame:
    """Top ``n`` users by volume. Per-user totals are aggregated before the join."""
    rej = state.where(F.col("system_action") == "REJECTED").select(
        "transaction_id", F.lit(1).alias("_rej"))
    per_user = (
        d.where(F.col("user_id").isNotNull()).join(rej, "transaction_id", "left")
        .groupBy("user_id").agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("amount").alias("_v"),
            F.count("_rej").alias("_s"),
        )
    )
    return (
        users.select(*USER_COLUMNS).join(per_user, "user_id", "left")
        .select(
            *USER_COLUMNS,
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("total_transactions"),
            F.coalesce(F.col("_v"), F.lit(0)).cast(MONEY_SUM).alias("total_volume"),
            F.coalesce(F.col("_s"), F.lit(0)).cast("long").alias("suspicious_transactions"),
        )
        .orderBy(F.col("total_volume").desc(), F.col("user_id").asc()).limit(n)
    )


def fraud_by_country(d: DataFrame, state: DataFrame) -> DataFrame:
    return (
        _rejected(d, state).groupBy("country").agg(F.count(F.lit(1)).alias("fraud_count"))
        .orderBy(F.col("fraud_count").desc(), F.col("country").asc_nulls_last())
    )


IOC_SUMMARY_NAMES = (
    ("high_risk_network_origin", "high_risk_ip"), ("disposable_identity", "disposable_email"),
    ("device_velocity", "device_velocity"), ("pii_change_velocity", "pii_changes"),
    ("impossible_travel", "impossible_travel"),
)


def ioc_summary(iocs: DataFrame) -> DataFrame:
    """Hits per flag in one pass; NULLs rather than zeros on empty input."""
    return iocs.agg(*[
        F.sum(F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0))).cast("long").alias(name)
        for flag, name in IOC_SUMMARY_NAMES
    ])


def transactions_with_ioc(d: DataFrame, iocs: DataFrame) -> DataFrame:
    flags = [flag for flag, _ in IOC_SUMMARY_NAMES]
    hit = F.lit(False)
    for f in flags:
        hit = hit | F.coalesce(F.col(f), F.lit(False))
    return (
        d.join(iocs, "transaction_id").where(hit)
        .orderBy(F.col("timestamp").desc(), F.col("transaction_id").asc())
        .select("transaction_id", "user_id", "amount", *flags)
    )


def ioc_ranking(d: DataFrame, iocs: DataFrame, state: DataFrame) -> DataFrame:
    """Decided transactions by their plain count of true flags (0 to 5)."""
    flags = [flag for flag, _ in IOC_SUMMARY_NAMES]
    score = sum((F.coalesce(F.col(f).cast("int"), F.lit(0)) for f in flags[1:]),
                F.coalesce(F.col(flags[0]).cast("int"), F.lit(0)))
    s = state.select("transaction_id", "risk_level", "system_action")
    return (
        d.join(iocs, "transaction_id", "left").join(s, "transaction_id")
        .select("transaction_id", "user_id", "amount", "risk_level", "system_action",
                score.cast("int").alias("ioc_score"))
        .orderBy(F.col("ioc_score").desc(), F.col("transaction_id").asc())
    )


def dashboard_kpis(d: DataFrame, state: DataFrame, iocs: DataFrame,
                   as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The headline row: one aggregate per input table, merged without a join."""
    day = _as_date(as_of)
    facts = d.agg(
        F.count_if(_day_range(day, 1)).alias("total_transactions_today"),
        F.count_if(_day_range(week_start(day), 7)).alias("total_transactions_week"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("total_amount_processed"),
    )
    flagged = flagged_count(state)
    hits = ioc_summary(iocs)
    cols = (facts.columns, flagged.columns, hits.columns)
    all_cols = [c for group in cols for c in group]
    types = {**dict(facts.dtypes), **dict(flagged.dtypes), **dict(hits.dtypes)}

    def widen(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c)
                           for c in all_cols], F.lit(1).alias("_part"))

    merged = widen(facts).unionByName(widen(flagged)).unionByName(widen(hits))
    return merged.groupBy("_part").agg(*[F.max(c).alias(c) for c in all_cols]).drop("_part")


def risk_band_counts(scores: DataFrame) -> DataFrame:
    """Transactions per band of ``scores`` (``risk_level``), listed LOW, MEDIUM, HIGH."""
    return (
        scores.groupBy("risk_level").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(_band_rank(), "risk_level")
    )


def decision_latency(d: DataFrame, system_decisions: DataFrame, state: DataFrame, now=config.DEFAULT_NOW) -> DataFrame:
    """How fast transactions are decided, per day of first decision and current band.

    Latency is the time from a transaction's event time to the scorer's first
    write for it, in seconds. Percentiles are approximate (one distributed
    sketch per group); counts and the maximum are exact. Transactions delivered
    without a time carry the load time ``now`` and are left out. A transaction dated
    after its decision counts with a negative latency.
    """
    from txnrisk.functions.timefn import micros

    first = system_decisions.dropDuplicates(["decision_seq"]).groupBy("transaction_id").agg(
        F.min("decided_at").alias("first_decided_at"))
    rows = (
        d.where(F.col("timestamp") != ntz_literal(now)).select("transaction_id", "timestamp").join(first, "transaction_id")
        .join(state.select("transaction_id", "risk_level"), "transaction_id")
        .withColumn("latency_s", (micros("first_decided_at") - micros("timestamp")) / F.lit(1e6))
    )
    return (
        rows.groupBy(F.to_date("first_decided_at").alias("decision_date"), "risk_level")
        .agg(
            F.count(F.lit(1)).alias("decided"),
            F.percentile_approx("latency_s", 0.5).alias("median_latency_s"),
            F.percentile_approx("latency_s", 0.95).alias("p95_latency_s"),
            F.max("latency_s").alias("max_latency_s"),
        )
        .orderBy("decision_date", _band_rank(), "risk_level")
    )


def analyst_override_rate(state: DataFrame) -> DataFrame:
    """How often analysts overturn the system, per day of last update and band.

    Over reviewed decisions: ``reviewed`` counts them, ``overridden`` those
    whose analyst action differs from the system action (a held transaction
    approved or rejected counts as a decision, not an override), and
    ``override_rate`` is their share.
    """
    reviewed = state.where(F.col("analyst_action").isNotNull())
    overridden = (F.col("system_action").isin("APPROVED", "REJECTED")
                  & (F.col("analyst_action") != F.col("system_action")))
    return (
        reviewed.groupBy(F.to_date("last_updated").alias("review_date"), "risk_level")
        .agg(F.count(F.lit(1)).alias("reviewed"), F.count_if(overridden).alias("overridden"))
        .withColumn("override_rate", F.col("overridden") / F.col("reviewed"))
        .orderBy("review_date", _band_rank(), "risk_level")
    )


def review_backlog(d: DataFrame, state: DataFrame, as_of=config.DEFAULT_NOW) -> DataFrame:
    """Held transactions still awaiting a review, by whole days of age at ``as_of``.

    Held means the system quarantined it and no valid analyst review exists.
    Age is measured from the transaction's event time in whole 24-hour days
    (truncated toward zero), and is NULL for rows delivered without a time, which carry the
    load time ``as_of``. ``held_amount`` is the exact sum of their amounts.
    """
    from txnrisk.functions.timefn import micros

    held = state.where((F.col("system_action") == "QUARANTINED") & F.col("analyst_action").isNull())
    rows = d.select("transaction_id", "timestamp", "amount").join(
        held.select("transaction_id"), "transaction_id")
    rows = rows.withColumn("_age_us", micros(ntz_literal(as_of)) - micros(F.nullif("timestamp", ntz_literal(as_of))))
    return (
        rows.groupBy(F.expr(f"_age_us div {config.MICROS_PER_DAY}L").cast("int").alias("age_days"))
        .agg(F.count(F.lit(1)).alias("held"),
             F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("held_amount"))
        .orderBy("age_days")
    )
