"""txnrisk: payment-risk analytics on Spark.

Validates a transaction feed, derives point-in-time behavioural features and
indicators of compromise, trains and applies a class-balanced logistic fraud
model, turns scores into approve / hold / reject decisions, keeps decision
state, fraud labels and balances in step, and produces the fraud team's
reports -- all as DataFrame, MLlib and Structured Streaming jobs.
"""

__version__ = "0.1.0"
