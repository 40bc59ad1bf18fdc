"""Build the feature and indicator tables of the stored transactions.

One shared base carries every intermediate column: the owner lookup, the
user and device look-backs, first occurrences, time of day and account age.
The feature table and the indicator table are two projections of it, so the
history is computed once for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import schemas
from txnrisk.operators import features as feat
from txnrisk.operators import indicators as ind
from txnrisk.operators import state as st

FEATURE_COLUMNS = [f.name for f in schemas.TRANSACTION_FEATURES.fields]
IOC_COLUMNS = [f.name for f in schemas.TRANSACTION_IOC.fields]


def feature_base(d: DataFrame, users: DataFrame, otp_logs: DataFrame | None,
                 audit_logs: DataFrame | None, domains: DataFrame | None = None,
                 previous: DataFrame | None = None, first_seen: bool = True,
                 rows: DataFrame | None = None) -> DataFrame:
    """``d`` plus every history-derived column (see ``features.apply_history_columns``).

    Every derived piece -- owner lookup, user and device look-backs, first
    occurrences, fraud history -- is a narrow frame keyed by
    ``transaction_id``. They are joined onto the wide fact rows in one chain
    on that same key, so the fact rows are shuffled once, not once per
    feature; row-local features are projections after the joins. History
    comes from ``d``; features are computed for ``rows`` (default: all of ``d``).
    """
    d = feat.with_event_micros(d)
    targets = d if rows is None else feat.with_event_micros(rows)
    owner = feat.enrich_user(targets.select("transaction_id", "user_id"), users).drop("user_id")
    if domains is not None:
        owner = ind.disposable_identity(owner, domains)
    first_uses = feat.FIRST_USES if first_seen else {}
    parts = [owner, feat.user_history(d, otp_logs, audit_logs, rows=rows, first_uses=first_uses),
             feat.device_history(d, rows=rows)]
    if previous is not None:
        parts.append(previous)
    base = targets
    for part in parts:
        base = base.join(part, "transaction_id", "left")
    # rows without a user have no history in which anything could be used before
    base = base.withColumns({name: F.coalesce(F.col(name), F.lit(True)) for name in first_uses}) if first_uses else base
    base = feat.time_of_day(base)
    base = feat.account_age(base)
    return feat.apply_history_columns(base)


def with_flags(rows: DataFrame, url_patterns: DataFrame, ip_prefixes: DataFrame) -> DataFrame:
    """Add the blocklist flags, which depend on the row alone."""
    return ind.high_risk_network(feat.phishing_referrer(rows, url_patterns), ip_prefixes)


def with_previous_flag(base: DataFrame, known: bool) -> DataFrame:
    """Settle ``previous_fraud_flag``: false where nothing is ``known``."""
    flag = F.coalesce(F.col("previous_fraud_flag"), F.lit(False)) if known else F.lit(False)
    return base.withColumn("previous_fraud_flag", flag)


def full_base(d: DataFrame, users: DataFrame, otp_logs: DataFrame, audit_logs: DataFrame,
              url_patterns: DataFrame, ip_prefixes: DataFrame, domains: DataFrame,
              system_decisions: DataFrame | None, analyst_actions: DataFrame | None,
              rows: DataFrame | None = None) -> DataFrame:
    """Everything needed for both tables; labels come from the decision logs when given.

    History comes from ``d``; the result has one row per row of ``rows``
    (default: every row of ``d``).
    """
    previous = None
    if system_decisions is not None:
        versions = st.change_versions(system_decisions, analyst_actions)
        previous = st.previous_fraud(d, versions, rows=rows)
    # flags that need only the row itself come first, so that its texts aren't shuffled with it
    targets = with_flags(d if rows is None else rows, url_patterns, ip_prefixes)
    base = feature_base(d if rows is not None else targets, users, otp_logs, audit_logs, domains, previous, rows=None if rows is None else targets)
    return with_previous_flag(base, previous is not None)


def _feature_columns(ok) -> list:
    cols = []
    for f in schemas.TRANSACTION_FEATURES.fields:
        if f.name in ("transaction_id", "user_id"):
            cols.append(F.col(f.name))
        elif f.name == "is_fraud":
            cols.append(F.lit(False).alias("is_fraud"))
        elif f.name == "email_domain_verified":
            cols.append(F.when(ok, F.lit(True)).alias(f.name))
        else:
            cols.append(F.when(ok, F.col(f.name)).cast(f.dataType).alias(f.name))
    return cols


def _flag_columns(ok) -> list:
    return [F.when(ok, F.col(c)).cast("boolean").alias(c) for c in IOC_COLUMNS[1:]]


def tables_of(base: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Feature columns and the five flags in one projection of the base.

    ``email_domain_verified`` is always true and ``is_fraud`` starts false.
    A row whose amount ratio does not fit ``decimal(12,2)`` is a skeleton:
    ``transaction_id``, ``user_id`` and ``is_fraud = false``, every other
    feature and all five flags NULL. ``extra`` base columns are carried along.
    """
    ok = ~F.col("_overflow")
    return base.select(*_feature_columns(ok), *_flag_columns(ok), *extra)


def features_of(base: DataFrame) -> DataFrame:
    """The 17-column feature table (see ``tables_of``)."""
    return base.select(*_feature_columns(~F.col("_overflow")))


def iocs_of(base: DataFrame) -> DataFrame:
    """The indicator table; all five flags are NULL on skeleton rows."""
    return base.select("transaction_id", *_flag_columns(~F.col("_overflow")))


def skeletons_of(base: DataFrame) -> DataFrame:
    """Transactions whose feature computation overflows."""
    return base.where(F.col("_overflow")).select("transaction_id", "user_id")
