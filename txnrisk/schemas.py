"""Declared schemas of the domain tables and of the derived tables.

Tables are always read under these schemas, never inferred, so a file with a
missing or retyped column fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
BIG = T.LongType()
INT = T.IntegerType()
BOOL = T.BooleanType()
DBL = T.DoubleType()
DATE = T.DateType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRANSACTIONS_RAW = _schema(
    ("transaction_id", S), ("user_id", S), ("card_number", S), ("transaction_type", S),
    ("beneficiary", S), ("timestamp", TS), ("amount", MONEY), ("country", S), ("city", S),
    ("device_id", BIG), ("ip_address", S), ("http_referrer", S), ("ingest_seq", BIG),
)

USERS = _schema(
    ("user_id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone_number", S),
    ("country", S), ("city", S), ("gender", S), ("date_of_birth", DATE),
    ("income_category", S), ("marital_status", S), ("education_level", S),
    ("account_creation_date", TS), ("balance", MONEY),
)

CARDS = _schema(("card_number", S), ("user_id", S))
DEVICES = _schema(("device_id", BIG), ("device_name", S), ("user_id", S))
OTP_LOGS = _schema(("otp_id", BIG), ("user_id", S), ("requested_at", TS))
AUDIT_LOGS = _schema(
    ("audit_id", BIG), ("user_id", S), ("field_changed", S), ("old_value", S),
    ("new_value", S), ("changed_at", TS),
)
REF_HIGH_RISK_IPS = _schema(("ip_prefix", S))
REF_DISPOSABLE_DOMAINS = _schema(("domain_name", S))
REF_MALICIOUS_URLS = _schema(("url_pattern", S))

SYSTEM_DECISIONS = _schema(
    ("decision_seq", BIG), ("transaction_id", S), ("risk_level", S), ("system_action", S),
    ("ioc_prob", DBL), ("ml_prob", DBL), ("final_score", DBL),
    ("triggered_flags", T.ArrayType(S)), ("decided_at", TS),
)
ANALYST_ACTIONS = _schema(
    ("action_seq", BIG), ("transaction_id", S), ("analyst_action", S), ("acted_at", TS),
)

LABELLED_HISTORY = _schema(
    ("transaction_id", S), ("user_id", S), ("amount", DBL), ("transaction_type", S),
    ("is_new_beneficiary", BOOL), ("new_ip_device_combo", BOOL), ("otp_burst_flag", BOOL),
    ("phishing_referrer_flag", BOOL), ("hour_of_day", INT), ("is_odd_hour", BOOL),
    ("avg_daily_txn_amount", DBL), ("amount_ratio", DBL), ("txn_frequency_last_24h", INT),
    ("previous_fraud_flag", BOOL), ("email_domain_age_days", INT),
    ("email_domain_verified", BOOL), ("is_fraud", BOOL),
)

TABLES = {
    "transactions_raw": TRANSACTIONS_RAW,
    "users": USERS,
    "cards": CARDS,
    "devices": DEVICES,
    "otp_logs": OTP_LOGS,
    "audit_logs": AUDIT_LOGS,
    "ref_high_risk_ips": REF_HIGH_RISK_IPS,
    "ref_disposable_domains": REF_DISPOSABLE_DOMAINS,
    "ref_malicious_urls": REF_MALICIOUS_URLS,
    "system_decisions": SYSTEM_DECISIONS,
    "analyst_actions": ANALYST_ACTIONS,
    "labelled_history": LABELLED_HISTORY,
}

# Primary key (first column) of each domain table.
PRIMARY_KEYS = {
    "transactions_raw": "transaction_id", "users": "user_id", "cards": "card_number",
    "devices": "device_id", "otp_logs": "otp_id", "audit_logs": "audit_id",
    "ref_high_risk_ips": "ip_prefix", "ref_disposable_domains": "domain_name",
    "ref_malicious_urls": "url_pattern", "system_decisions": "decision_seq",
    "analyst_actions": "action_seq", "labelled_history": "transaction_id",
}

# The transaction fact table as stored: delivered columns plus its partition date.
TRANSACTIONS = T.StructType(TRANSACTIONS_RAW.fields + [T.StructField("event_date", DATE, True)])

TRANSACTION_FEATURES = _schema(
    ("transaction_id", S), ("user_id", S), ("amount", MONEY), ("transaction_type", S),
    ("is_new_beneficiary", BOOL), ("new_ip_device_combo", BOOL), ("otp_burst_flag", BOOL),
    ("phishing_referrer_flag", BOOL), ("hour_of_day", INT), ("is_odd_hour", BOOL),
    ("avg_daily_txn_amount", MONEY), ("amount_ratio", MONEY), ("txn_frequency_last_24h", INT),
    ("previous_fraud_flag", BOOL), ("email_domain_age_days", INT),
    ("email_domain_verified", BOOL), ("is_fraud", BOOL),
)

TRANSACTION_IOC = _schema(
    ("transaction_id", S), ("high_risk_network_origin", BOOL), ("disposable_identity", BOOL),
    ("device_velocity", BOOL), ("pii_change_velocity", BOOL), ("impossible_travel", BOOL),
)

TRANSACTION_STATE = _schema(
    ("transaction_id", S), ("risk_level", S), ("system_action", S), ("analyst_action", S),
    ("last_updated", TS), ("ioc_prob", DBL), ("ml_prob", DBL), ("final_score", DBL),
)

SCORE_RECORD = _schema(
    ("transaction_id", S), ("ml_prob", DBL), ("ioc_prob", DBL), ("final_score", DBL),
    ("risk_level", S), ("triggered_flags", T.ArrayType(S)),
)

MODEL_TABLE = _schema(("feature", S), ("mean", DBL), ("scale", DBL), ("coefficient", DBL))
