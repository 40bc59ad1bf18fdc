"""Behavioural features of each transaction, as of the moment it happens.

History is "earlier in (timestamp, ingest_seq) order", never later rows, so a
feature never sees the future and a training set built from it has no leak.
Per-user and per-device look-backs sort each key's rows once
(``functions.history.look_back``). A crowded key (a payout hub, a shared
terminal) is spread over many tasks by ``bucketed_prefix_aggregate`` instead,
where first-occurrence flags are one aggregate plus an equi-join.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.functions.history import LONG_MAX, LONG_MIN, Agg, bucketed_prefix_aggregate, crowded_keys, look_back
from txnrisk.functions.patterns import like_any
from txnrisk.functions.timefn import micros

US = "_us"
#: Flags of a user's first use of something, and the columns that tell what was used.
FIRST_USES = {"is_new_beneficiary": ["beneficiary"], "new_ip_device_combo": ["ip_address", "device_id"]}


def with_event_micros(d: DataFrame) -> DataFrame:
    """Add ``_us``, the event time in epoch microseconds (zone-free)."""
    return d if US in d.columns else d.withColumn(US, micros("timestamp"))


def enrich_user(d: DataFrame, users: DataFrame) -> DataFrame:
    """Add the owner's ``email`` and ``account_creation_date`` (NULL without an owner row).

    ``users`` has one row per ``user_id``, so the join never multiplies rows.
    """
    owners = users.select("user_id", "email", "account_creation_date")
    return d.join(owners, "user_id", "left")


def user_history(d: DataFrame, otp_logs: DataFrame | None = None,
                 audit_logs: DataFrame | None = None,
                 frequency_span_us: int = config.FREQUENCY_SPAN_US,
                 otp_span_us: int = config.OTP_SPAN_US,
                 pii_span_us: int = config.PII_SPAN_US,
                 bucket_us: int = config.HISTORY_BUCKET_US,
                 rows: DataFrame | None = None,
                 first_uses: dict[str, list[str]] | None = None,
                 crowded: int = config.CROWDED_KEY_ROWS) -> DataFrame:
    """Per transaction with a user, the raw look-back aggregates of its user.

    History comes from ``d``; the aggregates are computed for ``rows`` (by
    default every row of ``d``), which lets an incremental job recompute only
    the rows a new arrival can change.

    Columns: ``hist_sum`` / ``hist_cnt`` (non-NULL amounts of earlier rows),
    ``n_earlier`` (earlier rows), ``n_old`` (rows at or before t - frequency
    span), ``otp_recent`` (requests in (t - otp span, t]), ``audit_recent``
    (changes in (t - pii span, t]) and ``last`` (the latest earlier row as
    ``struct(us, seq, city, timestamp)``), then the flags of ``first_uses``
    (see ``FIRST_USES``).

    Transactions, OTP requests and personal-data changes (either log may be
    left out) are one event stream keyed by user. Users with more than
    ``crowded`` events are looked up in buckets.
    """
    spans = (frequency_span_us, otp_span_us, pii_span_us)
    d = with_event_micros(d)
    rows = None if rows is None else with_event_micros(rows)
    inputs = [d, otp_logs, audit_logs, rows]
    keys = [x.select("user_id") for x in inputs if x is not None]
    crowd = crowded_keys(reduce(DataFrame.unionAll, keys), ["user_id"], crowded)
    if crowd is None:
        return _user_look_back(*inputs, *spans, first_uses or {})
    quiet, busy = ([None if x is None else x.join(crowd, "user_id", how) for x in inputs] for how in ("left_anti", "left_semi"))
    found = _crowded_user_history(*busy, *spans, bucket_us)
    for name, columns in (first_uses or {}).items():
        found = found.join(first_occurrence_flag(busy[0], ["user_id", *columns], name, rows=busy[3]), "transaction_id")
    return _user_look_back(*quiet, *spans, first_uses or {}).unionByName(found)


def _user_look_back(d: DataFrame, otp_logs: DataFrame | None, audit_logs: DataFrame | None, rows: DataFrame | None,
                    frequency_span_us: int, otp_span_us: int, pii_span_us: int, first_uses: dict[str, list[str]]) -> DataFrame:
    """``user_history`` of users that aren't crowded: each user's events are sorted once."""
    used = sorted({c for columns in first_uses.values() for c in columns})

    def transactions(x: DataFrame, counts: bool, asks: bool) -> DataFrame:
        last = F.struct(F.col(US).alias("us"), F.col("ingest_seq").alias("seq"), "city", "timestamp")
        return x.where(F.col("user_id").isNotNull()).select(
            "transaction_id", "user_id", F.col(US).alias("o0"), F.col("ingest_seq").alias("o1"), F.lit(counts).alias("counts"),
            F.lit(asks).alias("asks"), F.col("amount").alias("amt"), F.lit("txn").alias("kind"), last.alias("last"), *used)

    def log(x: DataFrame, time: str, kind: str) -> DataFrame:
        # a request at the very time of a transaction comes before it
        return x.where(F.col("user_id").isNotNull()).select(
            "user_id", micros(time).alias("o0"), F.lit(LONG_MIN).alias("o1"), F.lit(True).alias("counts"),
            F.lit(False).alias("asks"), F.lit(kind).alias("kind"))

    events = transactions(d, True, rows is None)
    if rows is not None:
        events = events.unionByName(transactions(rows, False, True))
    old = {"n_old": ("is_txn", frequency_span_us)}
    if otp_logs is not None:
        events = events.unionByName(log(otp_logs, "requested_at", "otp"), allowMissingColumns=True)
        old["old_otp"] = ("is_otp", otp_span_us)
    if audit_logs is not None:
        events = events.unionByName(log(audit_logs, "changed_at", "audit"), allowMissingColumns=True)
        old["old_audit"] = ("is_audit", pii_span_us)
    is_kind = [F.when(F.col("kind") == k, F.lit(1)).alias(f"is_{k}") for k in ("txn", "otp", "audit")]
    counts = [Agg(f"n_{k}", "count", f"is_{k}") for k in ("txn", "otp", "audit")]
    found = look_back(events.select("*", *is_kind).drop("kind"), "user_id",
                      [Agg("amt_sum", "sum", "amt"), Agg("amt_cnt", "count", "amt"), *counts, Agg("last", "max", "last")],
                      old, ["transaction_id"], first_uses)

    def recent(log: DataFrame | None, kind: str) -> Column:
        return F.lit(None).cast("long") if log is None else F.col(f"n_{kind}") - F.col(f"old_{kind}")

    return found.select(
        "transaction_id", F.col("amt_sum").cast("decimal(22,2)").alias("hist_sum"), F.col("amt_cnt").alias("hist_cnt"),
        F.col("n_txn").alias("n_earlier"), "n_old", recent(otp_logs, "otp").alias("otp_recent"),
        recent(audit_logs, "audit").alias("audit_recent"), "last", *first_uses)


def _crowded_user_history(d: DataFrame, otp_logs: DataFrame | None, audit_logs: DataFrame | None, rows: DataFrame | None,
                          frequency_span_us: int, otp_span_us: int, pii_span_us: int, bucket_us: int) -> DataFrame:
    """``user_history`` of crowded users, whose events are split into time buckets.

    Each transaction asks at most four probe questions of its user's events, all
    answered by a single sort of (user, time bucket) groups.
    """
    txn_events = d.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col(US).alias("o0"), F.col("ingest_seq").alias("o1"),
        F.col("amount").alias("amt"), F.lit(1).alias("is_txn"),
        F.lit(None).cast("int").alias("is_otp"), F.lit(None).cast("int").alias("is_audit"),
        F.struct(
            F.col(US).alias("us"), F.col("ingest_seq").alias("seq"),
            F.col("city").alias("city"), F.col("timestamp").alias("timestamp"),
        ).alias("last"),
    )
    null_last = F.lit(None).cast(txn_events.schema["last"].dataType)

    def side_events(log: DataFrame, time_col: str, flag: str) -> DataFrame:
        # Side-log events order before any transaction at the same instant, so
        # the "strictly before me" probe also counts requests made at time t.
        return log.where(F.col("user_id").isNotNull()).select(
            "user_id", micros(time_col).alias("o0"), F.lit(LONG_MIN).alias("o1"),
            F.lit(None).cast("decimal(12,2)").alias("amt"), F.lit(None).cast("int").alias("is_txn"),
            (F.lit(1) if flag == "is_otp" else F.lit(None)).cast("int").alias("is_otp"),
            (F.lit(1) if flag == "is_audit" else F.lit(None)).cast("int").alias("is_audit"),
            null_last.alias("last"),
        )

    events = txn_events
    offsets = {"freq": frequency_span_us}
    if otp_logs is not None:
        events = events.unionByName(side_events(otp_logs, "requested_at", "is_otp"))
        offsets["otp"] = otp_span_us
    if audit_logs is not None:
        events = events.unionByName(side_events(audit_logs, "changed_at", "is_audit"))
        offsets["pii"] = pii_span_us

    # Probe points: "strictly before me" (which, for side-log events, is "at or
    # before t") and "at or before t - span" for each distinct span.
    upto = {}
    for off in offsets.values():
        upto.setdefault(off, f"le{len(upto)}")
    base = (d if rows is None else rows).where(F.col("user_id").isNotNull()).select(
        "transaction_id", "user_id", US, "ingest_seq")
    probes = base.select(
        "transaction_id", "user_id", F.col(US).alias("o0"), F.col("ingest_seq").alias("o1"),
        F.lit("own").alias("kind"),
    )
    for off, kind in upto.items():
        probes = probes.unionByName(base.select(
            "transaction_id", "user_id", (F.col(US) - F.lit(off)).alias("o0"),
            F.lit(LONG_MAX).alias("o1"), F.lit(kind).alias("kind"),
        ))
    res = bucketed_prefix_aggregate(
        events, probes, keys=["user_id"], order=["o0", "o1"],
        aggs=[
            Agg("amt_sum", "sum", "amt"), Agg("amt_cnt", "count", "amt"),
            Agg("n_txn", "count", "is_txn"), Agg("n_otp", "count", "is_otp"),
            Agg("n_audit", "count", "is_audit"), Agg("last", "max", "last"),
        ],
        carry=["transaction_id", "kind"], bucket_us=bucket_us,
    )

    def pick(kind: str, col: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(col)))

    def recent(name: str, col: str) -> Column:
        if name not in offsets:
            return F.lit(None).cast("long")
        return pick("own", col) - pick(upto[offsets[name]], col)

    return res.groupBy("transaction_id").agg(
        pick("own", "amt_sum").cast("decimal(22,2)").alias("hist_sum"),
        pick("own", "amt_cnt").alias("hist_cnt"),
        pick("own", "n_txn").alias("n_earlier"),
        pick(upto[offsets["freq"]], "n_txn").alias("n_old"),
        recent("otp", "n_otp").alias("otp_recent"),
        recent("pii", "n_audit").alias("audit_recent"),
        pick("own", "last").alias("last"),
    )


def device_history(d: DataFrame, span_us: int = config.DEVICE_SPAN_US,
                   bucket_us: int = config.HISTORY_BUCKET_US,
                   rows: DataFrame | None = None,
                   crowded: int = config.CROWDED_KEY_ROWS) -> DataFrame:
    """Per transaction of ``rows`` (default ``d``) with a device, ``device_recent``: earlier
    rows of ``d`` on its device within the span. Devices with more than ``crowded`` rows are looked up in buckets."""
    d = with_event_micros(d)
    rows = None if rows is None else with_event_micros(rows)
    keys = d.select("device_id") if rows is None else d.select("device_id").unionAll(rows.select("device_id"))
    crowd = crowded_keys(keys, ["device_id"], crowded)
    if crowd is None:
        return _device_look_back(d, rows, span_us)
    quiet, busy = ([None if x is None else x.join(crowd, "device_id", how) for x in (d, rows)] for how in ("left_anti", "left_semi"))
    return _device_look_back(*quiet, span_us).unionByName(_crowded_device_history(*busy, span_us, bucket_us))


def _device_look_back(d: DataFrame, rows: DataFrame | None, span_us: int) -> DataFrame:
    """``device_history`` of devices that aren't crowded: each device's rows are sorted once."""

    def transactions(x: DataFrame, counts: bool, asks: bool) -> DataFrame:
        return x.where(F.col("device_id").isNotNull()).select(
            "transaction_id", "device_id", F.col(US).alias("o0"), F.col("ingest_seq").alias("o1"),
            F.lit(counts).alias("counts"), F.lit(asks).alias("asks"), F.lit(1).alias("one"))

    events = transactions(d, True, rows is None)
    if rows is not None:
        events = events.unionByName(transactions(rows, False, True))
    found = look_back(events, "device_id", [Agg("n", "count", "one")], {"n_old": ("one", span_us)}, ["transaction_id"])
    return found.select("transaction_id", (F.col("n") - F.col("n_old")).alias("device_recent"))


def _crowded_device_history(d: DataFrame, rows: DataFrame | None, span_us: int, bucket_us: int) -> DataFrame:
    """``device_history`` of crowded devices, whose rows are split into time buckets."""
    events = d.where(F.col("device_id").isNotNull()).select(
        "device_id", F.col(US).alias("o0"), F.col("ingest_seq").alias("o1"), F.lit(1).alias("one"))
    base = (d if rows is None else rows).where(F.col("device_id").isNotNull())
    probes = base.select(
        "transaction_id", "device_id", F.col(US).alias("o0"), F.col("ingest_seq").alias("o1"),
        F.lit("own").alias("kind"),
    ).unionByName(base.select(
        "transaction_id", "device_id", (F.col(US) - F.lit(span_us)).alias("o0"),
        F.lit(LONG_MAX).alias("o1"), F.lit("old").alias("kind"),
    ))
    res = bucketed_prefix_aggregate(events, probes, keys=["device_id"], order=["o0", "o1"],
                           aggs=[Agg("n", "count", "one")], carry=["transaction_id", "kind"],
                           bucket_us=bucket_us)
    return res.groupBy("transaction_id").agg(
        (F.max(F.when(F.col("kind") == "own", F.col("n")))
         - F.max(F.when(F.col("kind") == "old", F.col("n")))).alias("device_recent")
    )


def with_history(d: DataFrame, otp_logs: DataFrame, audit_logs: DataFrame,
                 **spans) -> DataFrame:
    """``d`` plus the user and device look-back aggregates (NULL keys get none).

    Both aggregates are narrow frames keyed by ``transaction_id``, so the
    wide rows of ``d`` are shuffled at most once for both joins.
    """
    d = with_event_micros(d)
    user_kw = {k: v for k, v in spans.items() if k != "device_span_us"}
    dev_kw = {"span_us": spans["device_span_us"]} if "device_span_us" in spans else {}
    return (
        d.join(user_history(d, otp_logs, audit_logs, **user_kw), "transaction_id", "left")
        .join(device_history(d, **dev_kw), "transaction_id", "left")
    )


def first_occurrence_flag(d: DataFrame, keys: list[str], name: str,
                          rows: DataFrame | None = None) -> DataFrame:
    """Narrow ``transaction_id, name``: true unless an earlier row has the same non-NULL keys."""
    slim = with_event_micros(d).select("transaction_id", *keys, US, "ingest_seq")
    targets = None if rows is None else with_event_micros(rows).select(
        "transaction_id", *keys, US, "ingest_seq")
    return first_occurrence(slim, keys, name, targets).select("transaction_id", name)


def first_occurrence(d: DataFrame, keys: list[str], name: str,
                     rows: DataFrame | None = None) -> DataFrame:
    """``rows`` (default ``d``) plus ``name``: true unless an earlier row of ``d`` has
    the same non-NULL ``keys``.

    The earliest (time, seq) per key comes from one aggregate; comparing a
    row with it needs no window over the whole key.
    """
    d = with_event_micros(d)
    targets = d if rows is None else with_event_micros(rows)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    first = (
        d.where(not_null).groupBy(*keys)
        .agg(F.min(F.struct(F.col(US), F.col("ingest_seq"))).alias(f"_first_{name}"))
    )
    own = F.struct(F.col(US), F.col("ingest_seq"))
    fc = F.col(f"_first_{name}")
    return (
        targets.join(first, keys, "left")
        .withColumn(name, fc.isNull() | (fc == own))
        .drop(f"_first_{name}")
    )


def new_beneficiary(d: DataFrame) -> DataFrame:
    return first_occurrence(d, ["user_id", "beneficiary"], "is_new_beneficiary")


def new_ip_device(d: DataFrame) -> DataFrame:
    return first_occurrence(d, ["user_id", "ip_address", "device_id"], "new_ip_device_combo")


def historical_mean_col() -> Column:
    """Mean of earlier non-NULL amounts, exact then rounded half away from zero to cents."""
    exact = F.col("hist_sum") / F.col("hist_cnt")
    mean = F.round(exact, 2).cast("decimal(12,2)")
    none = F.col("user_id").isNull() | (F.coalesce(F.col("hist_cnt"), F.lit(0)) == 0)
    return F.when(none, F.col("amount")).otherwise(mean)


def ratio_overflows_col(amount: str = "amount", mean: str = "avg_daily_txn_amount") -> Column:
    """True when ``amount / mean`` is at least 10^10 in absolute value (does not fit)."""
    limit = F.lit(Decimal(config.RATIO_LIMIT)).cast("decimal(11,0)")
    m = F.col(mean)
    return F.coalesce(
        (m != 0) & (F.abs(F.col(amount)) >= F.abs(m) * limit), F.lit(False)
    )


def amount_ratio_col(amount: str = "amount", mean: str = "avg_daily_txn_amount") -> Column:
    """``amount / mean`` rounded to cents; NULL on a NULL or zero mean or on overflow."""
    return F.round(F.try_divide(F.col(amount), F.col(mean)), 2).try_cast("decimal(12,2)")


def time_of_day(d: DataFrame) -> DataFrame:
    h = F.hour("timestamp")
    lo, hi = config.ODD_HOURS
    return d.withColumn("hour_of_day", h).withColumn("is_odd_hour", h.between(lo, hi))


def account_age_col(age_us: str = "_age_us") -> Column:
    """Whole 24-hour days in ``age_us`` microseconds, truncated toward zero; 0 if unknown."""
    return F.coalesce(F.expr(f"`{age_us}` div {config.MICROS_PER_DAY}L"), F.lit(0)).cast("int")


def account_age(df: DataFrame) -> DataFrame:
    """Add ``email_domain_age_days``: the account's age at the transaction, in whole days."""
    df = with_event_micros(df)
    return (
        df.withColumn("_age_us", F.col(US) - micros("account_creation_date"))
        .withColumn("email_domain_age_days", account_age_col())
        .drop("_age_us")
    )


def phishing_referrer(d: DataFrame, url_patterns: DataFrame) -> DataFrame:
    return d.withColumn(
        "phishing_referrer_flag", like_any(F.col("http_referrer"), url_patterns, "url_pattern")
    )


def apply_history_columns(df: DataFrame,
                          otp_above: int = config.OTP_ABOVE,
                          pii_above: int = config.PII_ABOVE,
                          device_above: int = config.DEVICE_ABOVE,
                          travel_span_us: int = config.TRAVEL_SPAN_US) -> DataFrame:
    """Turn the look-back aggregates of ``with_history`` into the feature and flag columns."""
    no_user = F.col("user_id").isNull()
    last = F.col("last")
    last_city = last["city"]
    within = (F.col(US) - last["us"]) < F.lit(travel_span_us)
    travel = (
        F.when(last_city.isNull() | ~within, F.lit(False))
        .when(F.col("city").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("city") != last_city)
    )
    mean = historical_mean_col()
    # One projection (not a chain of withColumn) keeps plan analysis cheap on a
    # plan this size; the ratio needs the mean, so it is a second, small one.
    out = df.select(
        "*",
        mean.alias("avg_daily_txn_amount"),
        F.when(no_user, F.lit(0))
        .otherwise(F.coalesce(F.col("n_earlier") - F.col("n_old"), F.lit(0))).cast("int")
        .alias("txn_frequency_last_24h"),
        F.coalesce(F.col("otp_recent") > F.lit(otp_above), F.lit(False)).alias("otp_burst_flag"),
        F.coalesce(F.col("audit_recent") > F.lit(pii_above), F.lit(False))
        .alias("pii_change_velocity"),
        F.coalesce(F.col("device_recent") > F.lit(device_above), F.lit(False))
        .alias("device_velocity"),
        last_city.alias("last_city"),
        last["timestamp"].alias("last_time"),
        travel.alias("impossible_travel"),
    )
    return out.select("*", amount_ratio_col().alias("amount_ratio"),
                      ratio_overflows_col().alias("_overflow"))
