"""Boundary cases of the behavioural features and indicators.

All rows, e-mails, addresses and referrers are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import T0, stored, table, txn, users
from txnrisk.operators import features as feat
from txnrisk.operators import indicators as ind
from txnrisk.plans import build

H = dt.timedelta(hours=1)
M = dt.timedelta(minutes=1)
US = dt.timedelta(microseconds=1)


def hist(spark, d, otp=None, audit=None):
    d = feat.with_event_micros(d)
    out = d.join(feat.user_history(d, otp, audit), "transaction_id", "left") \
        .join(feat.device_history(d), "transaction_id", "left")
    return {r.transaction_id: r for r in feat.apply_history_columns(out).collect()}


def test_mean_rounds_half_up_and_falls_back_to_own_amount(spark):
    d = stored(spark, [txn("a", amount="0.01", ts=T0), txn("b", amount="0.02", ts=T0 + M),
                       txn("c", amount="5.00", ts=T0 + 2 * M), txn("n", user=None, amount="7.00")])
    r = hist(spark, d)
    assert str(r["a"].avg_daily_txn_amount) == "0.01"
    assert str(r["b"].avg_daily_txn_amount) == "0.01"
    assert str(r["c"].avg_daily_txn_amount) == "0.02"
    assert str(r["c"].amount_ratio) == "250.00"
    assert str(r["n"].avg_daily_txn_amount) == "7.00"


def test_zero_mean_gives_null_ratio_and_overflow_makes_a_skeleton(spark):
    d = stored(spark, [txn("z", user="U9", amount="0.00", ts=T0),
                       txn("z2", user="U9", amount="3.00", ts=T0 + M),
                       txn("a", amount="0.01", ts=T0), txn("b", amount="100000000.00", ts=T0 + M)])
    r = hist(spark, d)
    assert r["z2"].amount_ratio is None and not r["z2"]._overflow
    assert r["b"]._overflow and r["b"].amount_ratio is None
    base = build.feature_base(d, users(spark, [{"user_id": "U1"}]), None, None)
    f = {x.transaction_id: x for x in build.features_of(base.withColumn(
        "phishing_referrer_flag", F.lit(False)).withColumn("previous_fraud_flag", F.lit(False))).collect()}
    assert f["b"].user_id == "U1" and f["b"].is_fraud is False and f["b"].amount is None
    assert f["a"].email_domain_verified is True


def test_24h_window_is_strict_and_ties_follow_ingest_order(spark):
    t = T0 + 48 * H
    d = stored(spark, [
        txn("old", ts=t - 24 * H, seq=1), txn("in", ts=t - 24 * H + US, seq=2),
        txn("x1", ts=t, seq=10), txn("x2", ts=t, seq=11), txn("x3", ts=t, seq=12),
    ])
    r = hist(spark, d)
    assert r["x1"].txn_frequency_last_24h == 1
    assert [r[k].txn_frequency_last_24h for k in ("x1", "x2", "x3")] == [1, 2, 3]
    d2 = stored(spark, [txn("p", ts=t, seq=3), txn("q", ts=t, seq=1), txn("r", ts=t, seq=2)])
    r2 = hist(spark, d2)
    assert [r2[k].txn_frequency_last_24h for k in ("q", "r", "p")] == [0, 1, 2]


def test_first_occurrence_with_null_keys(spark):
    d = stored(spark, [
        txn("a", beneficiary=None, ts=T0), txn("b", beneficiary=None, ts=T0 + M),
        txn("c", beneficiary="B", ts=T0), txn("e", beneficiary="B", ts=T0 + M),
        txn("f", device=None, ts=T0 + 2 * M), txn("g", device=None, ts=T0 + 3 * M),
    ])
    nb = {r.transaction_id: r.is_new_beneficiary for r in feat.new_beneficiary(d).collect()}
    assert nb["a"] and nb["b"] and nb["c"] and not nb["e"]
    ni = {r.transaction_id: r.new_ip_device_combo for r in feat.new_ip_device(d).collect()}
    assert ni["f"] and ni["g"] and ni["a"] and not ni["b"]


def test_otp_burst_counts_strictly_inside_five_minutes(spark):
    t = T0
    d = stored(spark, [txn("three", user="A", ts=t), txn("four", user="B", ts=t),
                       txn("edge", user="C", ts=t)])
    otp = table(spark, "otp_logs",
                [(i, "A", t - i * M) for i in range(1, 4)]
                + [(10 + i, "B", t - i * M) for i in range(0, 4)]
                + [(20 + i, "C", t - i * M) for i in (1, 2, 3, 5)]
                + [(30, None, t)])
    r = hist(spark, d, otp=otp)
    assert (r["three"].otp_burst_flag, r["four"].otp_burst_flag, r["edge"].otp_burst_flag) == (
        False, True, False)


def test_pii_changes_within_24h(spark):
    t = T0 + 48 * H
    d = stored(spark, [txn("one", user="A", ts=t), txn("two", user="B", ts=t),
                       txn("edge", user="C", ts=t)])
    audit = table(spark, "audit_logs", [
        (1, "A", "email", "x", "y", t - H),
        (2, "B", "email", "x", "y", t - H), (3, "B", " Phone ", "x", "y", t - 2 * H),
        (4, "C", "email", "x", "y", t - H), (5, "C", None, "x", "y", t - 24 * H),
    ])
    r = hist(spark, d, audit=audit)
    assert (r["one"].pii_change_velocity, r["two"].pii_change_velocity,
            r["edge"].pii_change_velocity) == (False, True, False)


def test_device_velocity_fires_on_the_seventh_row(spark):
    d = stored(spark, [txn(f"t{i}", user=f"U{i}", ts=T0 + i * M, device=1) for i in range(8)]
               + [txn("late", user="Z", ts=T0 + 2 * H, device=1)])
    r = hist(spark, d)
    assert [r[f"t{i}"].device_velocity for i in range(8)] == [False] * 6 + [True, True]
    assert r["late"].device_velocity is False


def test_impossible_travel_cases(spark):
    d = stored(spark, [
        txn("a1", user="A", city="Rome", ts=T0), txn("a2", user="A", city="Oslo", ts=T0 + 59 * M + 59 * dt.timedelta(seconds=1)),
        txn("b1", user="B", city="Rome", ts=T0), txn("b2", user="B", city="Oslo", ts=T0 + H),
        txn("c1", user="C", city="Rome", ts=T0), txn("c2", user="C", city=None, ts=T0 + 10 * M),
        txn("d1", user="D", city="Rome", ts=T0), txn("d2", user="D", city="ROME", ts=T0 + M),
    ])
    r = hist(spark, d)
    assert r["a2"].impossible_travel is True
    assert r["b2"].impossible_travel is False
    assert r["c2"].impossible_travel is None
    assert r["a1"].impossible_travel is False and r["a1"].last_city is None
    assert r["d2"].impossible_travel is True
    assert r["a2"].last_city == "Rome" and r["a2"].last_time == T0


def test_time_of_day_and_account_age(spark):
    d = stored(spark, [txn("odd", ts=dt.datetime(2026, 4, 22, 5, 59, 59)),
                       txn("day", user="U2", ts=dt.datetime(2026, 4, 22, 6, 0, 0)),
                       txn("none", user="U3", ts=T0)])
    u = users(spark, [{"user_id": "U1", "account_creation_date": dt.datetime(2026, 4, 21, 6, 59, 59)},
                      {"user_id": "U2", "account_creation_date": dt.datetime(2026, 4, 23, 18, 0, 0)},
                      {"user_id": "U3"}])
    r = {x.transaction_id: x for x in feat.account_age(feat.time_of_day(feat.enrich_user(d, u))).collect()}
    assert (r["odd"].hour_of_day, r["odd"].is_odd_hour) == (5, True)
    assert (r["day"].hour_of_day, r["day"].is_odd_hour) == (6, False)
    assert r["odd"].email_domain_age_days == 0
    assert r["day"].email_domain_age_days == -1
    assert r["none"].email_domain_age_days == 0


def test_blocklists(spark):
    d = stored(spark, [txn("ip", ip="203.0.113.7"), txn("space", ip=" 203.0.113.7"),
                       txn("nullip", ip=None, referrer=None),
                       txn("phish", referrer="http://login.phish.example/a")])
    prefixes = table(spark, "ref_high_risk_ips", [("203.0.113.",), ("203.0.",)])
    patterns = table(spark, "ref_malicious_urls", [("%phish.example%",), ("%.example/a",)])
    r = {x.transaction_id: x for x in feat.phishing_referrer(ind.high_risk_network(d, prefixes), patterns).collect()}
    assert r["ip"].high_risk_network_origin and not r["space"].high_risk_network_origin
    assert r["nullip"].high_risk_network_origin is False and r["nullip"].phishing_referrer_flag is False
    assert r["phish"].phishing_referrer_flag and not r["ip"].phishing_referrer_flag


def test_disposable_identity_is_exact(spark):
    rows = spark.createDataFrame(
        [("a", "x@burner.example"), ("b", "x@BURNER.EXAMPLE"), ("c", "x@sub.burner.example"),
         ("d", "no-at-sign"), ("e", "a@burner.example@c"), ("f", None)], "transaction_id string, email string")
    domains = table(spark, "ref_disposable_domains", [("burner.example",)])
    r = {x.transaction_id: x.disposable_identity for x in ind.disposable_identity(rows, domains).collect()}
    assert r == {"a": True, "b": False, "c": False, "d": False, "e": True, "f": False}
