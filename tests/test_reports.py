"""Reports on hand-built rows (made up for the tests)."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from tests.helpers import stored, table, txn, users
from txnrisk.operators import model as mdl
from txnrisk.plans import reports
from txnrisk.sources.tables import read_table

D1 = dt.datetime(2026, 4, 15, 0, 0, 0)


def state_rows(spark, rows):
    return spark.createDataFrame(rows, "transaction_id string, risk_level string, system_action string, "
                                       "analyst_action string, last_updated timestamp_ntz, ioc_prob double, "
                                       "ml_prob double, final_score double")


def test_day_and_week_ranges_are_half_open(spark):
    d = stored(spark, [txn("a", ts=D1), txn("b", ts=D1 + dt.timedelta(days=1) - dt.timedelta(microseconds=1)),
                       txn("c", ts=D1 + dt.timedelta(days=1)), txn("mon", ts=dt.datetime(2026, 4, 13)),
                       txn("sun", ts=dt.datetime(2026, 4, 19, 23, 59)), txn("next", ts=dt.datetime(2026, 4, 20))])
    assert reports.transactions_today(d, D1.date()).first()[0] == 2
    assert reports.transactions_this_week(d, D1.date()).first()[0] == 5


def test_empty_inputs(spark):
    d = stored(spark, [txn("a")]).where(F.lit(False))
    assert str(reports.total_amount(d).first()[0]) == "0.00"
    iocs = spark.createDataFrame([], "transaction_id string, high_risk_network_origin boolean, "
                                     "disposable_identity boolean, device_velocity boolean, "
                                     "pii_change_velocity boolean, impossible_travel boolean")
    assert tuple(reports.ioc_summary(iocs).first()) == (None,) * 5


def test_rankings_break_ties_by_id_and_keep_null_country_last(spark):
    d = stored(spark, [txn("b", country=None), txn("a", country="X"), txn("c", country="X"),
                       txn("d", country=None), txn("e", country="Y")])
    s = state_rows(spark, [(t, "HIGH", "REJECTED", None, D1, 0.0, 0.9, 0.9) for t in "abcde"])
    got = [(r.country, r.fraud_count) for r in reports.fraud_by_country(d, s).collect()]
    assert got == [("X", 2), (None, 2), ("Y", 1)]
    top = [r.transaction_id for r in reports.recent_decisions(d, s, n=3).collect()]
    assert top == ["a", "b", "c"]


def test_users_summary_counts_inactive_users_as_zero(spark):
    d = stored(spark, [txn("a", user="U1", amount="5.00"), txn("b", user="U1", amount=None)])
    u = users(spark, [{"user_id": "U1"}, {"user_id": "U2"}])
    s = state_rows(spark, [("a", "HIGH", "REJECTED", None, D1, 0.0, 0.9, 0.9)])
    got = {r.user_id: (r.total_transactions, str(r.total_volume), r.suspicious_transactions)
           for r in reports.users_summary(u, d, s).collect()}
    assert got == {"U1": (2, "5.00", 1), "U2": (0, "0.00", 0)}


def test_decision_latency_counts_and_maximum(spark):
    d = stored(spark, [txn("a", ts=D1), txn("b", ts=D1)])
    sd = table(spark, "system_decisions", [
        (1, "a", "LOW", "APPROVED", 0.0, 0.1, 0.1, [], D1 + dt.timedelta(seconds=6)),
        (2, "a", "HIGH", "REJECTED", 0.0, 0.9, 0.9, [], D1 + dt.timedelta(seconds=60)),
        (3, "b", "LOW", "APPROVED", 0.0, 0.1, 0.1, [], D1 + dt.timedelta(seconds=10))])
    s = state_rows(spark, [("a", "HIGH", "REJECTED", None, D1, 0.0, 0.9, 0.9),
                           ("b", "LOW", "APPROVED", None, D1, 0.0, 0.1, 0.1)])
    got = {r.risk_level: (r.decided, r.max_latency_s) for r in reports.decision_latency(d, sd, s).collect()}
    assert got == {"HIGH": (1, 6.0), "LOW": (1, 10.0)}


def test_holdout_report_uses_the_held_out_share(spark, data_dir):
    lh = read_table(spark, os.path.join(data_dir, "sf0.001"), "labelled_history")
    rep = {r.metric: r.value for r in mdl.holdout_report(lh).collect()}
    n = mdl.usable(lh, "is_fraud").count()
    assert rep["test_rows"] == math.ceil(0.2 * n)
    assert 0.0 <= rep["auc"] <= 1.0
    assert rep["true_positives"] + rep["false_negatives"] + rep["false_positives"] + rep["true_negatives"] == rep["test_rows"]
