"""Named jobs over a storage root: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the domain tables (``transactions_raw``, ``users``, ...). The
jobs derive the stored transactions (``ingest``), the current decision state
and the feature and indicator tables from them as needed, so each job can be
run on its own by a scheduler or from the command line.

Jobs that keep tables up to date also take ``out``, the folder of the warehouse to write to
(see ``sources.warehouse``), and can be run again on the same one. Without it they write
to a new folder of this run. Reports that take ``out`` read the transactions that
``ingest_transactions`` keeps there, instead of deriving them from all deliveries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import config, schemas
from txnrisk.operators import features as feat
from txnrisk.operators import indicators as ind
from txnrisk.operators import model as mdl
from txnrisk.operators import scoring as sc
from txnrisk.operators import state as st
from txnrisk.operators import validate as val
from txnrisk.functions.materialize import materialize
from txnrisk.plans import build, reports, stored
from txnrisk.plans.replay import replay
from txnrisk.sources import sinks
from txnrisk.sources.ingest import ingest_transactions as ingest
from txnrisk.sources.ingest import load_transactions
from txnrisk.sources.tables import Tables, stream_table
from txnrisk.sources.warehouse import Warehouse


# ---------------------------------------------------------------- shared

def stored_transactions(t: Tables, now=config.DEFAULT_NOW) -> DataFrame:
    """The validated, de-duplicated fact rows of everything delivered so far.

    They are written once to the checkpoint folder, so the validation joins and the
    de-duplication run once per job, not once per branch of its plan.
    """
    return materialize(ingest(t.transactions_raw, t.users, t.cards, t.devices, now=now))


def decision_state(t: Tables) -> DataFrame:
    return st.current_decision_state(t.system_decisions, t.analyst_actions)


def base_with_labels(t: Tables, d: DataFrame) -> DataFrame:
    return build.full_base(d, t.users, t.otp_logs, t.audit_logs, t.ref_malicious_urls,
                           t.ref_high_risk_ips, t.ref_disposable_domains,
                           t.system_decisions, t.analyst_actions)


def feature_and_ioc_tables(t: Tables, d: DataFrame) -> tuple[DataFrame, DataFrame]:
    both = materialize(build.tables_of(base_with_labels(t, d)))
    return both.select(*build.FEATURE_COLUMNS), both.select(*build.IOC_COLUMNS)


def ioc_table(t: Tables, d: DataFrame) -> DataFrame:
    """Indicator table alone (no OTP log, URL list, labels or first occurrences needed)."""
    flagged = ind.high_risk_network(d, t.ref_high_risk_ips)
    return build.iocs_of(build.feature_base(flagged, t.users, None, t.audit_logs, t.ref_disposable_domains, first_seen=False))


def _user_hist(d: DataFrame, otp=None, audit=None) -> DataFrame:
    d = feat.with_event_micros(d)
    return feat.apply_history_columns(
        d.join(feat.user_history(d, otp, audit), "transaction_id", "left")
        .withColumn("device_recent", F.lit(None).cast("long"))
    )


def _tables(spark: SparkSession, root: str, out: str | None = None) -> tuple[Tables, DataFrame]:
    """The domain tables and the stored transactions, which come from the warehouse ``out`` if it is given."""
    t = Tables(spark, root)
    return t, Warehouse(spark, out).read("transactions") if out else stored_transactions(t)


def _warehouse(spark: SparkSession, out: str | None) -> Warehouse:
    return Warehouse(spark, out or sinks.scratch_path(spark, "warehouse"))


# ---------------------------------------------------------------- ingest and checks

def ingest_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add what was delivered since the last run to ``transactions``; rejects go to ``quarantine``."""
    t, w = Tables(spark, root), _warehouse(spark, out)
    load_transactions(t.transactions_raw, t.users, t.cards, t.devices, w)
    return w.read("transactions")


def check_transaction_domains(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deliveries that break a value rule, kept in ``rejected_transactions``."""
    bad = val.check_transaction_domains(Tables(spark, root).transactions_raw)
    return stored.add_new(_warehouse(spark, out), "rejected_transactions", bad, ["ingest_seq"])


def check_user_domains(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Users that break a value rule, kept in ``rejected_users``."""
    return stored.add_new(_warehouse(spark, out), "rejected_users", val.check_user_domains(Tables(spark, root).users), ["user_id"])


def check_audit_log_domains(spark: SparkSession, root: str) -> DataFrame:
    return val.check_audit_log_domains(Tables(spark, root).audit_logs)


def check_adult(spark: SparkSession, root: str) -> DataFrame:
    return val.check_adult(Tables(spark, root).users, config.ADULT_AS_OF)


def check_unique_transactions(spark: SparkSession, root: str) -> DataFrame:
    return val.check_unique_transactions(Tables(spark, root).transactions_raw)


def check_unique_emails(spark: SparkSession, root: str) -> DataFrame:
    return val.check_unique_emails(Tables(spark, root).users)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return val.check_references(t.transactions_raw, t.users, t.cards, t.devices)


# ---------------------------------------------------------------- features

def enrich_user(spark: SparkSession, root: str) -> DataFrame:
    t, d = _tables(spark, root)
    return feat.enrich_user(d, t.users).select(
        "transaction_id", "user_id", "email", "account_creation_date")


def historical_mean(spark: SparkSession, root: str) -> DataFrame:
    _, d = _tables(spark, root)
    return _user_hist(d).select("transaction_id", "avg_daily_txn_amount")


def amount_ratio(spark: SparkSession, root: str) -> DataFrame:
    _, d = _tables(spark, root)
    return _user_hist(d).select("transaction_id", "amount_ratio")


def txn_frequency_24h(spark: SparkSession, root: str) -> DataFrame:
    _, d = _tables(spark, root)
    return _user_hist(d).select("transaction_id", "txn_frequency_last_24h")


def new_beneficiary(spark: SparkSession, root: str) -> DataFrame:
    _, d = _tables(spark, root)
    return feat.new_beneficiary(d).select("transaction_id", "is_new_beneficiary")


def new_ip_device(spark: SparkSession, root: str) -> DataFrame:
    _, d = _tables(spark, root)
    return feat.new_ip_device(d).select("transaction_id", "new_ip_device_combo")


def otp_burst(spark: SparkSession, root: str) -> DataFrame:
    t, d = _tables(spark, root)
    return _user_hist(d, otp=t.otp_logs).select("transaction_id", "otp_burst_flag")


def phishing_referrer(spark: SparkSession, root: str) -> DataFrame:
    t, d = _tables(spark, root)
    return feat.phishing_referrer(d, t.ref_malicious_urls).select(
        "transaction_id", "phishing_referrer_flag")


def time_of_day(spark: SparkSession, root: str) -> DataFrame:
    _, d = _tables(spark, root)
    return feat.time_of_day(d).select("transaction_id", "hour_of_day", "is_odd_hour")


def previous_fraud(spark: SparkSession, root: str) -> DataFrame:
    t, d = _tables(spark, root)
    versions = st.change_versions(t.system_decisions, t.analyst_actions)
    return st.previous_fraud_all(d, versions)


def account_age(spark: SparkSession, root: str) -> DataFrame:
    t, d = _tables(spark, root)
    return feat.account_age(feat.enrich_user(d, t.users)).select(
        "transaction_id", "email_domain_age_days")


def high_risk_network(spark: SparkSession, root: str) -> DataFrame:
    t, d = _tables(spark, root)
    return ind.high_risk_network(d, t.ref_high_risk_ips).select(
        "transaction_id", "high_risk_network_origin")


def disposable_identity(spark: SparkSession, root: str) -> DataFrame:
    t, d = _tables(spark, root)
    return ind.disposable_identity(feat.enrich_user(d, t.users), t.ref_disposable_domains).select(
        "transaction_id", "disposable_identity")


def device_velocity(spark: SparkSession, root: str) -> DataFrame:
    _, d = _tables(spark, root)
    dv = feat.device_history(d)
    return d.join(dv, "transaction_id", "left").select(
        "transaction_id",
        F.coalesce(F.col("device_recent") > F.lit(config.DEVICE_ABOVE), F.lit(False))
        .alias("device_velocity"))


def pii_change_velocity(spark: SparkSession, root: str) -> DataFrame:
    t, d = _tables(spark, root)
    return _user_hist(d, audit=t.audit_logs).select("transaction_id", "pii_change_velocity")


def last_location(spark: SparkSession, root: str) -> DataFrame:
    _, d = _tables(spark, root)
    return _user_hist(d).select("transaction_id", "last_city", "last_time")


def impossible_travel(spark: SparkSession, root: str) -> DataFrame:
    _, d = _tables(spark, root)
    return _user_hist(d).select("transaction_id", "impossible_travel")


def skeleton_fallback(spark: SparkSession, root: str) -> DataFrame:
    _, d = _tables(spark, root)
    h = _user_hist(d)
    return build.skeletons_of(h)


def build_transaction_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add the features of new transactions to ``transaction_features``."""
    t, d = _tables(spark, root)
    return stored.add_new(_warehouse(spark, out), "transaction_features", build.features_of(base_with_labels(t, d)), ["transaction_id"])


def build_transaction_iocs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add the indicator flags of new transactions to ``transaction_ioc``."""
    t, d = _tables(spark, root)
    return stored.add_new(_warehouse(spark, out), "transaction_ioc", ioc_table(t, d), ["transaction_id"])


# ---------------------------------------------------------------- scoring

def _scoring_inputs(t: Tables, d: DataFrame) -> DataFrame:
    return sc.mark_scorable(build.tables_of(base_with_labels(t, d)))


def scoring_input(spark: SparkSession, root: str) -> DataFrame:
    t, d = _tables(spark, root)
    return _scoring_inputs(t, d).select("transaction_id", *config.IOC_FLAGS, "scorable")


def ioc_probability(spark: SparkSession, root: str) -> DataFrame:
    t, d = _tables(spark, root)
    return ioc_table(t, d).select("transaction_id", sc.ioc_probability_col().alias("ioc_prob"))


def triggered_flags(spark: SparkSession, root: str) -> DataFrame:
    t, d = _tables(spark, root)
    return ioc_table(t, d).select("transaction_id",
                                  sc.triggered_flags_col().alias("triggered_flags"))


def _unrounded(t: Tables, d: DataFrame) -> DataFrame:
    inputs = _scoring_inputs(t, d).where(F.col("scorable"))
    return sc.with_scores(inputs, mdl.LogisticModel.default())


def fuse_scores(spark: SparkSession, root: str) -> DataFrame:
    t, d = _tables(spark, root)
    return _unrounded(t, d).select("transaction_id", "ml_prob", "ioc_prob", "final_score")


def classify_risk(spark: SparkSession, root: str) -> DataFrame:
    t, d = _tables(spark, root)
    return _unrounded(t, d).select("transaction_id", "final_score", "risk_level")


def system_action(spark: SparkSession, root: str) -> DataFrame:
    t, d = _tables(spark, root)
    return _unrounded(t, d).select(
        "transaction_id", "risk_level", sc.system_action_col(F.col("risk_level")).alias("system_action"))


def scores(t: Tables, d: DataFrame, model: mdl.LogisticModel) -> DataFrame:
    return sc.score_records(_scoring_inputs(t, d), model)


def score_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every scorable transaction into ``score_records``."""
    t, d = _tables(spark, root)
    return stored.replace(_warehouse(spark, out), "score_records", scores(t, d, mdl.LogisticModel.default()))


def score_with_trained_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train the fraud model, store it in ``fraud_model``, and score with the model read back from there."""
    t, d = _tables(spark, root)
    w = _warehouse(spark, out)
    mdl.save_model(mdl.train_fraud_model(t.labelled_history), w)
    return stored.replace(w, "score_records", scores(t, d, mdl.load_model(w)))


def replayed(t: Tables, d: DataFrame) -> DataFrame:
    return replay(d, t.users, t.otp_logs, t.audit_logs, t.ref_malicious_urls,
                  t.ref_high_risk_ips, t.ref_disposable_domains, mdl.LogisticModel.default())


def replay_decisions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay the history to decisions into ``replayed_decisions``."""
    t, d = _tables(spark, root)
    return stored.replace(_warehouse(spark, out), "replayed_decisions", replayed(t, d))


def risk_band_counts_rules_only(spark: SparkSession, root: str) -> DataFrame:
    """Bands from the network and travel indicators alone, with no model."""
    t, d = _tables(spark, root)
    h = ind.high_risk_network(_user_hist(d), t.ref_high_risk_ips)
    weights = [(f, w) for f, w in config.IOC_WEIGHTS
               if f in ("high_risk_network_origin", "impossible_travel")]
    scored = h.select(sc.risk_level_col(sc.ioc_probability_col(weights)).alias("risk_level"))
    return reports.risk_band_counts(scored)


# ---------------------------------------------------------------- state and ledger

def current_decision_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring ``transaction_state`` and its log ``state_changes`` up to all writes and reviews."""
    t = Tables(spark, root)
    return stored.refresh_state(_warehouse(spark, out), t.system_decisions, t.analyst_actions)


def upsert_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the scorer's writes into ``transaction_state`` and log them in ``state_changes``."""
    return stored.upsert_state(_warehouse(spark, out), Tables(spark, root).system_decisions)


def apply_analyst_actions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the reviews to ``transaction_state`` and ``state_changes``; return the refused ones."""
    t = Tables(spark, root)
    stored.refresh_state(_warehouse(spark, out), t.system_decisions, t.analyst_actions)
    _, refused = st.review_outcome(t.system_decisions, t.analyst_actions)
    return refused.select("action_seq", "transaction_id", "analyst_action", "reason")


def state_change_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add new state changes to ``state_changes``."""
    t = Tables(spark, root)
    log = st.state_change_log(t.system_decisions, t.analyst_actions)
    return stored.add_new(_warehouse(spark, out), "state_changes", log, stored.CHANGE_KEYS)


def sync_fraud_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring ``fraud_labels``, and the label column of ``transaction_features`` if stored, up to the decisions."""
    t, d = _tables(spark, root)
    return stored.sync_fraud_labels(_warehouse(spark, out), d, decision_state(t))


def _debits(t: Tables, d: DataFrame) -> DataFrame:
    return st.ledger_debits(st.change_versions(t.system_decisions, t.analyst_actions), d)


def ledger_debits(spark: SparkSession, root: str) -> DataFrame:
    return _debits(*_tables(spark, root))


def apply_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Take debits not yet in ``ledger`` off ``balances``."""
    t, d = _tables(spark, root)
    return stored.debit_once(_warehouse(spark, out), t.users, _debits(t, d), stored.CHANGE_KEYS, "ledger", "balances")


def settle_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Settle all transactions into ``settlements`` and charge approved ones to ``settled_balances``."""
    t, d = _tables(spark, root)
    return stored.settle(_warehouse(spark, out), d, decision_state(t), t.users)


# ---------------------------------------------------------------- reports

def transactions_today(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.transactions_today(_tables(spark, root, out)[1])


def transactions_this_week(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.transactions_this_week(_tables(spark, root, out)[1])


def total_amount(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.total_amount(_tables(spark, root, out)[1])


def flagged_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.flagged_count(decision_state(Tables(spark, root)))


def fraud_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, d = _tables(spark, root, out)
    return reports.fraud_status(st.sync_fraud_labels(d, decision_state(t)))


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_distribution(decision_state(Tables(spark, root)))


def transactions_over_time(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.transactions_over_time(_tables(spark, root, out)[1])


def amount_over_time(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.amount_over_time(_tables(spark, root, out)[1])


def fraud_over_time(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, d = _tables(spark, root, out)
    return reports.fraud_over_time(d, decision_state(t))


def high_risk_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, d = _tables(spark, root, out)
    return reports.high_risk_transactions(d, decision_state(t))


def transaction_detail(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, d = _tables(spark, root, out)
    f, i = feature_and_ioc_tables(t, d)
    return reports.transaction_detail(d, f, i, decision_state(t))


def recent_decisions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, d = _tables(spark, root, out)
    return reports.recent_decisions(d, decision_state(t))


def user_list(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_list(Tables(spark, root).users)


def suspicious_per_user(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, d = _tables(spark, root, out)
    return reports.suspicious_per_user(d, decision_state(t))


def volume_per_user(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return reports.volume_per_user(_tables(spark, root, out)[1])


def user_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, d = _tables(spark, root, out)
    return reports.user_history(d, decision_state(t))


def users_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, d = _tables(spark, root, out)
    return reports.users_summary(t.users, d, decision_state(t))


def fraud_by_country(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, d = _tables(spark, root, out)
    return reports.fraud_by_country(d, decision_state(t))


def ioc_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, d = _tables(spark, root, out)
    return reports.ioc_summary(ioc_table(t, d))


def transactions_with_ioc(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, d = _tables(spark, root, out)
    return reports.transactions_with_ioc(d, ioc_table(t, d))


def ioc_ranking(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, d = _tables(spark, root, out)
    return reports.ioc_ranking(d, ioc_table(t, d), decision_state(t))


def dashboard_kpis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, d = _tables(spark, root, out)
    return reports.dashboard_kpis(d, decision_state(t), ioc_table(t, d))


# ---------------------------------------------------------------- model

def _usable_labelled(t: Tables) -> DataFrame:
    return mdl.usable(t.labelled_history, "is_fraud")


def encode_features(spark: SparkSession, root: str) -> DataFrame:
    return mdl.encode_features(Tables(spark, root).labelled_history)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    rows = Tables(spark, root).labelled_history
    return mdl.stratified_split(rows).select("transaction_id", "is_fraud", "split")


def fit_scaler(spark: SparkSession, root: str) -> DataFrame:
    enc = mdl.encode_features(_usable_labelled(Tables(spark, root)))
    return mdl.fit_scaler(enc)


def apply_scaler(spark: SparkSession, root: str) -> DataFrame:
    enc = mdl.encode_features(_usable_labelled(Tables(spark, root)))
    scaled = mdl.apply_scaler(enc, mdl.scaler_values(mdl.fit_scaler(enc)))
    return scaled.select("transaction_id", *config.NUMERIC_INPUTS)


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    rows = _usable_labelled(Tables(spark, root))
    return mdl.balanced_weights(rows, "is_fraud").select("transaction_id", "is_fraud", "weight")


def predict_fraud(spark: SparkSession, root: str) -> DataFrame:
    lh = Tables(spark, root).labelled_history
    enc = mdl.encode_features(lh).withColumn("is_fraud", F.col("label") == 1.0)
    return mdl.predict_fraud(enc, mdl.LogisticModel.default()).select(
        "transaction_id", "ml_prob", "is_fraud")


def train_fraud_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train on the labelled file and store the model in ``fraud_model``."""
    w = _warehouse(spark, out)
    mdl.save_model(mdl.train_fraud_model(Tables(spark, root).labelled_history), w)
    return w.read("fraud_model")


def retrain_from_decisions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Retrain on features labelled by the synced decision labels and store the model in ``fraud_model``."""
    t, d = _tables(spark, root)
    inputs = _scoring_inputs(t, d).where(F.col("scorable"))
    labels = st.sync_fraud_labels(d, decision_state(t)).where(F.col("is_fraud").isNotNull())
    rows = inputs.drop("is_fraud").join(labels, "transaction_id")
    w = _warehouse(spark, out)
    mdl.save_model(mdl.train_fraud_model(rows), w)
    return w.read("fraud_model")


# ---------------------------------------------------------------- sinks

def export_score_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the scorer's records as JSON lines and return them as read back."""
    path = sinks.scratch_path(spark, "score_records")
    return sinks.export_score_records(Tables(spark, root).system_decisions, path)


def write_decision_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Write the audit trail as a text log and return its lines."""
    lines = materialize(sinks.audit_lines(Tables(spark, root).system_decisions))
    sinks.write_audit_log(lines, sinks.scratch_path(spark, "audit_log"))
    return lines.select("seq", "kind", "line")


# ---------------------------------------------------------------- streams

def _lookups(t: Tables) -> dict:
    return {
        "users": t.users, "cards": t.cards, "devices": t.devices, "otp_logs": t.otp_logs,
        "audit_logs": t.audit_logs, "ref_malicious_urls": t.ref_malicious_urls,
        "ref_high_risk_ips": t.ref_high_risk_ips,
        "ref_disposable_domains": t.ref_disposable_domains,
        "system_decisions": t.system_decisions, "analyst_actions": t.analyst_actions,
        "now": config.DEFAULT_NOW,
    }


def stream_decision_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Stream both decision logs into labels and debits; return the final balances."""
    from txnrisk.streaming.feedback import FeedbackStore, balances, start_feedback_stream
    t, d = _tables(spark, root)
    work = sinks.scratch_path(spark, "feedback_stream")
    fb = FeedbackStore(os.path.join(work, "store"))
    start_feedback_stream(stream_table(spark, root, "system_decisions"),
                          stream_table(spark, root, "analyst_actions"), fb, d,
                          os.path.join(work, "checkpoint")).awaitTermination()
    return balances(t.users, fb)


def stream_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Stream the scorer's decisions into daily band counts; return the current counts."""
    from txnrisk.streaming.dashboard import current_counts, start_dashboard
    work = sinks.scratch_path(spark, "dashboard_stream")
    out = os.path.join(work, "counts")
    start_dashboard(stream_table(spark, root, "system_decisions"), out,
                    os.path.join(work, "checkpoint")).awaitTermination()
    return current_counts(spark, out)


def model_holdout_report(spark: SparkSession, root: str) -> DataFrame:
    """Train on the labelled file's train split and report quality on the held-out split."""
    return mdl.holdout_report(Tables(spark, root).labelled_history)


def decision_latency(spark: SparkSession, root: str) -> DataFrame:
    """Time from event to first decision, per day and band."""
    t, d = _tables(spark, root)
    return reports.decision_latency(d, t.system_decisions, decision_state(t))


def analyst_override_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of reviewed decisions where the analyst overturned the system, per day and band."""
    return reports.analyst_override_rate(decision_state(Tables(spark, root)))


def review_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Held transactions awaiting review, by age in days at the default ingest time."""
    t, d = _tables(spark, root)
    return reports.review_backlog(d, decision_state(t))
