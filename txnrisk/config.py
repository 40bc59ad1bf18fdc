"""Spans, thresholds, weights and value lists used across the jobs.

Every value here is a default; the operators take them as parameters.
"""

from __future__ import annotations

import datetime as _dt

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Look-back spans and "more than" thresholds of the behavioural rules.
FREQUENCY_SPAN_US = 24 * MICROS_PER_HOUR        # txn_frequency_last_24h
OTP_SPAN_US = 5 * MICROS_PER_MINUTE             # otp_burst_flag
OTP_ABOVE = 3
DEVICE_SPAN_US = 1 * MICROS_PER_HOUR            # device_velocity
DEVICE_ABOVE = 5
PII_SPAN_US = 24 * MICROS_PER_HOUR              # pii_change_velocity
PII_ABOVE = 1
TRAVEL_SPAN_US = 1 * MICROS_PER_HOUR            # impossible_travel
ODD_HOURS = (0, 5)                              # 00:00:00 .. 05:59:59.999999

# Width of the time buckets that split one key's history into independent
# sort groups (see functions.history). Finer buckets spread a hot key wider.
HISTORY_BUCKET_US = 1 * MICROS_PER_HOUR

# Rows of one key above which its history is split into those buckets.
CROWDED_KEY_ROWS = 250_000

# Indicator weights, in the order they are added; the sum is capped at 1.
IOC_WEIGHTS = (
    ("high_risk_network_origin", 0.80),
    ("disposable_identity", 0.50),
    ("device_velocity", 0.67),
    ("pii_change_velocity", 0.30),
    ("impossible_travel", 0.45),
)
IOC_FLAGS = tuple(name for name, _ in IOC_WEIGHTS)

# Risk bands: LOW below RISK_LOW, MEDIUM below RISK_HIGH, otherwise HIGH.
RISK_LOW = 0.38
RISK_HIGH = 0.75
BAND_ORDER = ("LOW", "MEDIUM", "HIGH")
ACTION_BY_BAND = {"LOW": "APPROVED", "HIGH": "REJECTED"}
DEFAULT_ACTION = "QUARANTINED"

# Allowed values of the enumerated columns.
TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "PAYMENT", "TRANSFER")
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")
SYSTEM_ACTIONS = ("APPROVED", "REJECTED", "QUARANTINED")
ANALYST_ACTIONS = ("APPROVED", "REJECTED")
AUDIT_FIELDS = ("email", "phone_number", "address")
MARITAL_STATUSES = ("single", "married")
EDUCATION_LEVELS = ("primary school", "middle school", "high school", "university")

# Maximum lengths in code points, in table column order.
TRANSACTION_LENGTHS = (
    ("transaction_id", 20), ("user_id", 20), ("card_number", 50), ("transaction_type", 50),
    ("beneficiary", 50), ("country", 100), ("city", 100), ("ip_address", 50),
    ("http_referrer", 50),
)
USER_LENGTHS = (
    ("user_id", 20), ("first_name", 100), ("last_name", 100), ("email", 255),
    ("phone_number", 30), ("country", 100), ("city", 100), ("gender", 20),
    ("income_category", 50), ("marital_status", 20), ("education_level", 30),
)
AUDIT_LENGTHS = (("user_id", 20), ("field_changed", 50))

# A user must be at least this many months old.
ADULT_MONTHS = 216

# Model inputs, in the model's order: six numeric inputs, seven booleans and
# the one-hot transaction type (CASH_IN, NULL and unknown types are all zeros).
NUMERIC_INPUTS = (
    "amount", "hour_of_day", "avg_daily_txn_amount", "amount_ratio",
    "txn_frequency_last_24h", "email_domain_age_days",
)
BOOLEAN_INPUTS = (
    "is_new_beneficiary", "new_ip_device_combo", "otp_burst_flag", "phishing_referrer_flag",
    "is_odd_hour", "previous_fraud_flag", "email_domain_verified",
)
ONE_HOT_TYPES = ("CASH_OUT", "PAYMENT", "TRANSFER")
MODEL_INPUTS = NUMERIC_INPUTS + BOOLEAN_INPUTS + tuple(
    f"transaction_type_{t}" for t in ONE_HOT_TYPES
)

# Illustrative model: intercept, then (feature, mean, scale, coefficient) in
# MODEL_INPUTS order. These numbers are made up so that scoring can be run and
# checked without a trained model; they are not fit for real decisions.
DEFAULT_INTERCEPT = -2.5
DEFAULT_MODEL = (
    ("amount", 50.0, 50.0, 0.5),
    ("hour_of_day", 12.0, 7.0, 0.05),
    ("avg_daily_txn_amount", 50.0, 15.0, -0.1),
    ("amount_ratio", 1.0, 2.0, 0.4),
    ("txn_frequency_last_24h", 2.0, 2.0, 0.2),
    ("email_domain_age_days", 200.0, 200.0, -0.1),
    ("is_new_beneficiary", 0.0, 1.0, 0.6),
    ("new_ip_device_combo", 0.0, 1.0, 0.7),
    ("otp_burst_flag", 0.0, 1.0, 1.8),
    ("phishing_referrer_flag", 0.0, 1.0, 2.5),
    ("is_odd_hour", 0.0, 1.0, 0.5),
    ("previous_fraud_flag", 0.0, 1.0, 0.6),
    ("email_domain_verified", 0.0, 1.0, -0.2),
    ("transaction_type_CASH_OUT", 0.0, 1.0, 0.4),
    ("transaction_type_PAYMENT", 0.0, 1.0, -0.1),
    ("transaction_type_TRANSFER", 0.0, 1.0, 0.5),
)

# Training settings: held-out share, seed, inverse L2 strength, iteration cap.
TEST_SHARE = 0.2
SPLIT_SEED = 42
L2_C = 1.0
MAX_ITER = 1000

# Default report parameters.
DEFAULT_AS_OF = _dt.date(2026, 4, 15)
DEFAULT_NOW = _dt.datetime(2026, 5, 1, 0, 0, 0)
ADULT_AS_OF = _dt.date(2026, 5, 1)
TOP_N = 50
HUB_USER = "U0000000001"

# Largest blocklist that is compiled into one expression per task.
MAX_INLINE_PATTERNS = 5000

# Largest |ratio| that still fits decimal(12,2).
RATIO_LIMIT = 10 ** 10
