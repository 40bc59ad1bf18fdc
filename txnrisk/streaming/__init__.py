"""Structured Streaming jobs that keep features, decisions, labels, balances and the
dashboard current as transactions and decisions arrive."""
