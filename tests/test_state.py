"""Decision state, reviews, labels and the ledger on hand-built logs (made up for the tests)."""

import datetime as dt
from decimal import Decimal

from tests.helpers import T0, stored, table, txn, users
from txnrisk.operators import state as st

H = dt.timedelta(hours=1)


def write(seq, tid, band, action, at):
    return (seq, tid, band, action, 0.0, 0.5, 0.5, [], at)


def review(seq, tid, action, at):
    return (seq, tid, action, at)


def test_state_keeps_review_across_rescoring_and_refuses_bad_reviews(spark):
    sd = table(spark, "system_decisions", [
        write(1, "a", "MEDIUM", "QUARANTINED", T0), write(1, "a", "MEDIUM", "QUARANTINED", T0),
        write(5, "a", "LOW", "APPROVED", T0 + 3 * H)])
    aa = table(spark, "analyst_actions", [
        review(1, "a", "REJECTED", T0 + H), review(2, "a", "approved", T0 + 2 * H),
        review(3, "zz", "APPROVED", T0), review(4, None, "APPROVED", T0)])
    s = st.current_decision_state(sd, aa).collect()
    assert len(s) == 1
    assert (s[0].risk_level, s[0].system_action, s[0].analyst_action) == ("LOW", "APPROVED", "REJECTED")
    assert s[0].last_updated == T0 + 3 * H
    _, refused = st.review_outcome(sd, aa)
    assert {(r.action_seq, r.reason) for r in refused.collect()} == {
        (2, "invalid_action"), (3, "unknown_transaction"), (4, "unknown_transaction")}
    up = st.upsert_state(sd).first()
    assert up.writes == 2 and up.last_updated == T0 + 3 * H


def test_labels_rejection_wins(spark):
    d = stored(spark, [txn("a"), txn("b"), txn("c")])
    sd = table(spark, "system_decisions", [write(1, "a", "HIGH", "REJECTED", T0),
                                           write(2, "b", "MEDIUM", "QUARANTINED", T0)])
    aa = table(spark, "analyst_actions", [review(1, "a", "APPROVED", T0 + H)])
    labels = {r.transaction_id: r.is_fraud for r in
              st.sync_fraud_labels(d, st.current_decision_state(sd, aa)).collect()}
    assert labels == {"a": True, "b": None, "c": False}


def test_ledger_debits_on_each_change_to_approved(spark):
    d = stored(spark, [txn("a", amount="10.00"), txn("b", amount="7.00"), txn("c", amount=None)])
    sd = table(spark, "system_decisions", [
        write(1, "a", "LOW", "APPROVED", T0), write(2, "a", "LOW", "APPROVED", T0 + H),
        write(3, "b", "LOW", "APPROVED", T0), write(4, "c", "LOW", "APPROVED", T0)])
    aa = table(spark, "analyst_actions", [review(1, "b", "APPROVED", T0 + H),
                                          review(2, "b", "APPROVED", T0 - H)])
    v = st.change_versions(sd, aa)
    deb = st.ledger_debits(v, d).collect()
    per = {}
    for r in deb:
        per.setdefault(r.transaction_id, []).append((r.source, r.change_seq))
    assert per["a"] == [("system", 1)]
    assert sorted(per["b"]) == [("analyst", 1), ("system", 3)]
    once = st.ledger_debits(v, d, once=True).collect()
    assert sorted((r.transaction_id, r.source) for r in once) == [
        ("a", "system"), ("b", "system"), ("c", "system")]
    u = users(spark, [{"user_id": "U1", "balance": Decimal("100.00")},
                      {"user_id": "U2", "balance": Decimal("5.00")}])
    bal = {r.user_id: r.balance for r in st.apply_ledger(u, st.ledger_debits(v, d)).collect()}
    assert bal["U1"] is None   # the NULL amount of "c" blanks the balance
    assert str(bal["U2"]) == "5.00"


def test_previous_fraud_follows_reviews(spark):
    d = stored(spark, [txn("held", ts=T0), txn("mid", ts=T0 + 3 * H), txn("after", ts=T0 + 6 * H),
                       txn("self", user="U2", ts=T0)])
    sd = table(spark, "system_decisions", [write(1, "held", "MEDIUM", "QUARANTINED", T0 + dt.timedelta(minutes=1))])
    aa = table(spark, "analyst_actions", [review(1, "held", "REJECTED", T0 + 2 * H),
                                          review(2, "held", "APPROVED", T0 + 4 * H)])
    flags = {r.transaction_id: r.previous_fraud_flag
             for r in st.previous_fraud_all(d, st.change_versions(sd, aa)).collect()}
    assert flags == {"held": False, "mid": True, "after": False, "self": False}


def test_upsert_keeps_reviews_and_stamps_time(spark):
    now = T0 + 10 * H
    state = spark.createDataFrame(
        [("a", "MEDIUM", "QUARANTINED", "REJECTED", T0, 0.0, 0.5, 0.5),
         ("b", "LOW", "APPROVED", None, T0, 0.0, 0.1, 0.1)],
        "transaction_id string, risk_level string, system_action string, analyst_action string, "
        "last_updated timestamp_ntz, ioc_prob double, ml_prob double, final_score double")
    scores = spark.createDataFrame([("a", "LOW", "APPROVED", 0.0, 0.2, 0.2),
                                    ("c", "HIGH", "REJECTED", 0.8, 0.1, 0.8)],
                                   "transaction_id string, risk_level string, system_action string, "
                                   "ioc_prob double, ml_prob double, final_score double")
    got = {r.transaction_id: r for r in st.upsert_into(state, scores, now).collect()}
    assert (got["a"].risk_level, got["a"].analyst_action, got["a"].last_updated) == ("LOW", "REJECTED", now)
    assert got["b"].last_updated == T0 and got["c"].analyst_action is None and got["c"].final_score == 0.8


def test_each_change_is_shuffled_once_for_the_change_history(spark):
    sd = table(spark, "system_decisions", [
        write(i, "a" if i % 3 else "b", "LOW", "APPROVED" if i % 2 else "QUARANTINED", T0 + (i // 2) * H) for i in range(1, 12)])
    aa = table(spark, "analyst_actions", [review(i, "a", "REJECTED" if i % 2 else "APPROVED", T0 + i * H) for i in range(1, 5)])
    one_sort = st.change_versions(sd, aa)
    in_buckets = st.change_versions(sd, aa, crowded=0)
    assert sorted(map(repr, one_sort.collect())) == sorted(map(repr, in_buckets.select(*one_sort.columns).collect()))
    plan = one_sort._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Union") == 1   # the changes of both logs, not once more as questions about them
