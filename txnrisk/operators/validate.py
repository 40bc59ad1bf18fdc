"""Data-quality checks that stand in for the table constraints.

A relational store refuses a bad insert; a lake job instead splits delivered
rows into valid rows and rejects, and keeps the rejects with the list of rules
they break. Every check is a projection (plus, for references and
uniqueness, a join or an aggregate), so each runs in one pass over the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk import config


def _codes(*pairs: tuple[Column, str]) -> Column:
    """Array of the codes whose condition is true, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs]))


def _enum_violation(col: str, allowed) -> Column:
    # NULL passes an enum check; case and spaces count.
    return F.col(col).isNotNull() & ~F.col(col).isin(*allowed)


def _too_long(limits) -> list[tuple[Column, str]]:
    return [(F.length(F.col(c)) > F.lit(n), f"too_long:{c}") for c, n in limits]


def transaction_violations() -> Column:
    """Domain-rule violations of a delivered transaction row: type, then lengths."""
    return _codes(
        (_enum_violation("transaction_type", config.TRANSACTION_TYPES), "type"),
        *_too_long(config.TRANSACTION_LENGTHS),
    )


def user_violations() -> Column:
    """Domain-rule violations of a user row: birth date, enums, then lengths."""
    return _codes(
        (F.col("date_of_birth").isNull(), "not_null:date_of_birth"),
        (_enum_violation("marital_status", config.MARITAL_STATUSES), "marital_status"),
        (_enum_violation("education_level", config.EDUCATION_LEVELS), "education_level"),
        *_too_long(config.USER_LENGTHS),
    )


def audit_violations() -> Column:
    """Domain-rule violations of a personal-data change record."""
    return _codes(
        (_enum_violation("field_changed", config.AUDIT_FIELDS), "field_changed"),
        *_too_long(config.AUDIT_LENGTHS),
    )


def with_violations(df: DataFrame, violations: Column, name: str = "violations") -> DataFrame:
    return df.withColumn(name, violations)


def rejected(df: DataFrame, name: str = "violations") -> DataFrame:
    return df.where(F.size(F.col(name)) > 0)


def check_transaction_domains(raw: DataFrame) -> DataFrame:
    """One row per delivery (distinct ``ingest_seq``) that breaks a domain rule."""
    deliveries = raw.dropDuplicates(["ingest_seq"])
    return rejected(with_violations(deliveries, transaction_violations())).select(
        "ingest_seq", "transaction_id", "violations"
    )


def check_user_domains(users: DataFrame) -> DataFrame:
    return rejected(with_violations(users, user_violations())).select("user_id", "violations")


def check_audit_log_domains(audit_logs: DataFrame) -> DataFrame:
    return rejected(with_violations(audit_logs, audit_violations())).select(
        "audit_id", "violations"
    )


def check_adult(users: DataFrame, as_of) -> DataFrame:
    """Users born after the same calendar date ``ADULT_MONTHS`` months before ``as_of``.

    ``add_months`` moves a day that does not exist in the earlier month to
    that month's last day. A NULL birth date passes here.
    """
    cutoff = F.add_months(F.lit(as_of).cast("date"), -config.ADULT_MONTHS)
    return users.where(F.col("date_of_birth") > cutoff).select("user_id", "date_of_birth")


def _key_flags(dim: DataFrame, key: str, flag: str) -> DataFrame:
    # Dimension keys are unique, so the flag side cannot fan rows out.
    return dim.select(key).where(F.col(key).isNotNull()).withColumn(flag, F.lit(True))


def with_missing_references(raw: DataFrame, users: DataFrame, cards: DataFrame,
                            devices: DataFrame) -> DataFrame:
    """``raw`` plus ``missing``: which non-NULL foreign keys have no parent row.

    The parents are dimension tables; each join is left to the planner, which
    broadcasts a side only when its measured size allows.
    """
    df = (
        raw.join(_key_flags(users, "user_id", "_u"), "user_id", "left")
        .join(_key_flags(cards, "card_number", "_c"), "card_number", "left")
        .join(_key_flags(devices, "device_id", "_d"), "device_id", "left")
    )
    missing = _codes(
        (F.col("user_id").isNotNull() & F.col("_u").isNull(), "user"),
        (F.col("card_number").isNotNull() & F.col("_c").isNull(), "card"),
        (F.col("device_id").isNotNull() & F.col("_d").isNull(), "device"),
    )
    return df.withColumn("missing", missing).drop("_u", "_c", "_d")


def check_references(raw: DataFrame, users: DataFrame, cards: DataFrame,
                     devices: DataFrame) -> DataFrame:
    deliveries = raw.dropDuplicates(["ingest_seq"])
    return (
        with_missing_references(deliveries, users, cards, devices)
        .where(F.size("missing") > 0)
        .select("ingest_seq", "transaction_id", "missing")
    )


def check_unique_transactions(raw: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, and the delivery that is kept.

    One aggregate per id: a hot id or a large group of verbatim copies is
    pre-aggregated on the map side before the shuffle.
    """
    others = [c for c in raw.columns if c not in ("ingest_seq",)]
    per_seq = raw.groupBy("transaction_id", "ingest_seq").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(*[F.col(c) for c in others if c != "transaction_id"])).alias("_lo"),
        F.max(F.struct(*[F.col(c) for c in others if c != "transaction_id"])).alias("_hi"),
    )
    agg = per_seq.groupBy("transaction_id").agg(
        F.min("ingest_seq").alias("kept_ingest_seq"),
        F.sum("_n").cast("long").alias("deliveries"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )
    return agg.where(F.col("deliveries") > 1).select(
        "transaction_id", "kept_ingest_seq", "deliveries", "versions",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differing"),
    )


def check_unique_emails(users: DataFrame) -> DataFrame:
    """Users whose exact e-mail text is already held by a user with a lower id."""
    keeper = (
        users.where(F.col("email").isNotNull())
        .groupBy("email").agg(F.min("user_id").alias("kept_user_id"))
    )
    return (
        users.where(F.col("email").isNotNull())
        .join(keeper, "email")
        .where(F.col("user_id") != F.col("kept_user_id"))
        .select("user_id", "email", "kept_user_id")
    )
