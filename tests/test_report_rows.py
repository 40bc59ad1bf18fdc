"""Each report on one small set of transactions (made up for the test), with its rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import stored, txn, users
from txnrisk import schemas
from txnrisk.plans import reports

D1, D2 = dt.datetime(2026, 4, 14, 9), dt.datetime(2026, 4, 15, 9)
M = Decimal


@pytest.fixture(scope="module")
def t(spark):
    d = stored(spark, [txn("a", ts=D1, amount="10.00"), txn("b", ts=D2, amount="2.50", user="U2", country="Spain", city="Vigo"),
                       txn("c", ts=D2, amount=None, user="U2"), txn("d", ts=D2, amount="-1.00", user=None), txn("e", ts=D1, amount="4.00")])
    state = spark.createDataFrame([("a", "HIGH", "REJECTED", "APPROVED", D2, 0.8, 0.1, 0.8), ("b", "LOW", "APPROVED", None, D2, 0.0, 0.1, 0.1),
                                   ("c", "HIGH", "REJECTED", None, D2, 0.8, 0.1, 0.8), ("d", "MEDIUM", "QUARANTINED", None, D2, 0.5, 0.1, 0.5),
                                   ("unknown", "HIGH", "REJECTED", None, D2, 0.8, 0.1, 0.8)], schemas.TRANSACTION_STATE)
    iocs = spark.createDataFrame([("a", True, False, True, None, False), ("b", False, False, False, False, False), ("c", None, None, None, None, None),
                                  ("d", False, True, False, False, False), ("e", True, True, True, True, True)], schemas.TRANSACTION_IOC)
    return d, state, iocs


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_totals(spark, t):
    d, state, iocs = t
    assert rows(reports.total_amount(d)) == [(M("15.50"),)]
    assert rows(reports.flagged_count(state)) == [(3,)]
    assert rows(reports.risk_distribution(state)) == [("LOW", 1), ("MEDIUM", 1), ("HIGH", 3)]
    labels = spark.createDataFrame([("a", True), ("b", False), ("c", True), ("d", None)], "transaction_id string, is_fraud boolean")
    assert sorted(rows(reports.fraud_status(labels))) == [("UNKNOWN", 1), ("false", 1), ("true", 2)]
    assert rows(reports.ioc_summary(iocs)) == [(2, 2, 2, 1, 1)]


def test_daily_series(t):
    d, state, _ = t
    assert rows(reports.transactions_over_time(d)) == [(D1.date(), 2), (D2.date(), 3)]
    assert rows(reports.amount_over_time(d)) == [(D1.date(), M("14.00")), (D2.date(), M("1.50"))]
    assert rows(reports.fraud_over_time(d, state)) == [(D1.date(), 1), (D2.date(), 1)]


def test_review_lists(t):
    d, state, iocs = t
    high = reports.high_risk_transactions(d, state)
    assert [(r.transaction_id, r.analyst_action, r.timestamp) for r in high.collect()] == [("c", None, D2), ("a", "APPROVED", D1)]
    assert [r[0] for r in rows(reports.transactions_with_ioc(d, iocs))] == ["d", "a", "e"]
    assert rows(reports.ioc_ranking(d, iocs, state)) == [
        ("a", "U1", M("10.00"), "HIGH", "REJECTED", 2), ("d", None, M("-1.00"), "MEDIUM", "QUARANTINED", 1),
        ("b", "U2", M("2.50"), "LOW", "APPROVED", 0), ("c", "U2", None, "HIGH", "REJECTED", 0)]


def test_users(spark, t):
    d, state, _ = t
    people = users(spark, [{"user_id": "U2", "first_name": "Bo", "balance": M("5.00")}, {"user_id": "U1"}])
    assert rows(reports.user_list(people)) == [("U1", None, None, None, None, None), ("U2", "Bo", None, None, None, M("5.00"))]
    assert sorted(rows(reports.suspicious_per_user(d, state))) == [("U1", 1), ("U2", 1)]
    assert sorted(rows(reports.volume_per_user(d)), key=str) == [("U1", 2, M("14.00")), ("U2", 2, M("2.50")), (None, 1, M("-1.00"))]
    got = reports.user_history(d, state, "U2").collect()
    assert [(r.transaction_id, r.amount, r.city, r.risk_level) for r in got] == [("b", M("2.50"), "Vigo", "LOW"), ("c", None, "Rome", "HIGH")]


def test_waiting_and_late_rows(t):
    d, state, _ = t
    held = reports.review_backlog(d, state, D2 + dt.timedelta(days=2, hours=23))
    assert rows(held) == [(2, 1, M("-1.00"))]
    assert rows(reports.review_backlog(d, state, D2)) == [(None, 1, M("-1.00"))]  # carries the load time: no known age
