"""Indicators of compromise: blocklist hits and velocity / travel anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.patterns import prefix_any


def high_risk_network(d: DataFrame, ip_prefixes: DataFrame) -> DataFrame:
    """Add ``high_risk_network_origin``: the IP text starts with a listed prefix.

    A text test under ``LIKE prefix%``: no address arithmetic, no trimming.
    """
    return d.withColumn(
        "high_risk_network_origin", prefix_any(F.col("ip_address"), ip_prefixes, "ip_prefix")
    )


def disposable_identity(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Add ``disposable_identity``: the e-mail's second ``@`` part is a listed domain.

    Exact, case-sensitive text; a subdomain of a listed domain does not match.
    An equi-join against the distinct list; the planner broadcasts it when
    its measured size allows, which for a fixed blocklist it always does.
    """
    listed = (
        domains.select(F.col("domain_name").alias("_dom")).where(F.col("_dom").isNotNull())
        .distinct().withColumn("_listed", F.lit(True))
    )
    return (
        df.withColumn("_dom", F.split_part(F.col("email"), F.lit("@"), F.lit(2)))
        .join(listed, "_dom", "left")
        .withColumn("disposable_identity", F.coalesce(F.col("_listed"), F.lit(False)))
        .drop("_dom", "_listed")
    )
