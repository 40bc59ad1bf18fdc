"""Writers: JSON score records, the text audit trail, and lake snapshots over JDBC."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk import schemas
from txnrisk.functions.materialize import checkpoint_dir

SCORE_RECORD_FIELDS = ["decision_seq", "transaction_id", "ml_prob", "ioc_prob", "final_score",
                       "risk_level", "triggered_flags"]
SCORE_RECORD_SCHEMA = T.StructType(
    [T.StructField("decision_seq", T.LongType(), True)] + list(schemas.SCORE_RECORD.fields)
)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the session's shared checkpoint folder for one run's output."""
    return os.path.join(checkpoint_dir(spark), "outputs", f"{name}-{uuid.uuid4().hex}")


def write_results_json(df: DataFrame, path: str) -> None:
    """One JSON object per line; NULL fields are written as ``null``, arrays kept in order."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)


def export_score_records(decisions: DataFrame, path: str) -> DataFrame:
    """Write one score record per distinct ``decision_seq`` as JSON and read it back."""
    records = decisions.dropDuplicates(["decision_seq"]).select(*SCORE_RECORD_FIELDS)
    write_results_json(records, path)
    return decisions.sparkSession.read.schema(SCORE_RECORD_SCHEMA).json(path)


def plain_number(col: Column) -> Column:
    """Shortest decimal text of a double, no exponent, at least one fractional digit.

    The double goes through its shortest decimal form (the way Spark turns a
    double into a decimal), is printed in plain notation, and loses trailing
    zeros; NULL prints as ``null``. Exact for values below 10^20 with up to
    18 fractional digits, which covers probabilities and scores.
    """
    text = col.cast("decimal(38,18)").cast("string")
    text = F.regexp_replace(text, "0+$", "")
    text = F.regexp_replace(text, "\\.$", ".0")
    return F.coalesce(text, F.lit("null"))


def _field(key: str, value: Column) -> Column:
    return F.concat(F.lit(f"{key}="), F.coalesce(value, F.lit("null")))


def audit_lines(decisions: DataFrame) -> DataFrame:
    """Two audit lines per distinct write: ``ANALYZED`` then ``DB_UPDATED``.

    Each line is ``TIME KIND key=value ...`` with TIME the decision time in
    ``yyyy-MM-ddTHH:mm:ss.SSSSSSZ``. Returns ``seq, kind, line`` plus the
    sort keys ``decided_at`` and ``kind_rank``.
    """
    w = decisions.dropDuplicates(["decision_seq"])
    when = F.date_format("decided_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    analyzed = F.concat_ws(
        " ", when, F.lit("ANALYZED"), _field("txn", F.col("transaction_id")),
        _field("risk_level", F.col("risk_level")), _field("final_score", plain_number(F.col("final_score"))),
        _field("ml_prob", plain_number(F.col("ml_prob"))), _field("ioc_prob", plain_number(F.col("ioc_prob"))),
    )
    updated = F.concat_ws(
        " ", when, F.lit("DB_UPDATED"), _field("txn", F.col("transaction_id")),
        _field("risk_level", F.col("risk_level")), _field("action", F.col("system_action")),
        _field("final_score", plain_number(F.col("final_score"))),
    )
    lines = F.explode(F.array(
        F.struct(F.lit("ANALYZED").alias("kind"), F.lit(0).alias("kind_rank"), analyzed.alias("line")),
        F.struct(F.lit("DB_UPDATED").alias("kind"), F.lit(1).alias("kind_rank"), updated.alias("line")),
    )).alias("_l")
    return w.select(F.col("decision_seq").alias("seq"), "decided_at", lines).select(
        "seq", "_l.kind", "_l.line", "decided_at", "_l.kind_rank")


def write_audit_log(lines: DataFrame, path: str) -> None:
    """Write the lines as text, ordered by time, then seq, ANALYZED before DB_UPDATED.

    The sort range-partitions the lines, so the part files hold consecutive
    ranges and read in file order they give the whole log in order.
    """
    lines.orderBy("decided_at", "seq", "kind_rank").select("line").write.mode("overwrite").text(path)


def snapshot_tables(spark: SparkSession, url: str, properties: dict, out_root: str,
                    tables: dict[str, str | None] | None = None, partitions: int = 16) -> None:
    """Copy domain tables from a relational database into Parquet under their schemas.

    ``tables`` maps table name to a numeric column used to split the read
    into ``partitions`` parallel ranges (``None`` reads in one range). The
    bounds come from one ``min``/``max`` query per table; rows outside them
    still land in the first or last range. Columns are cast to the declared
    schema, so a drifted source column fails here rather than downstream.
    """
    tables = tables or {
        "users": None, "cards": None, "devices": "device_id", "otp_logs": "otp_id",
        "audit_logs": "audit_id", "ref_high_risk_ips": None, "ref_disposable_domains": None,
        "ref_malicious_urls": None,
    }
    for name, column in tables.items():
        schema = schemas.TABLES[name]
        if column is None:
            df = spark.read.jdbc(url, name, properties=properties)
        else:
            bounds = spark.read.jdbc(
                url, f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {name}) b",
                properties=properties).first()
            lo, hi = bounds[0], bounds[1]
            if lo is None:
                df = spark.read.jdbc(url, name, properties=properties)
            else:
                df = spark.read.jdbc(url, name, column=column, lowerBound=int(lo),
                                     upperBound=int(hi) + 1, numPartitions=partitions,
                                     properties=properties)
        cols = {c.lower(): c for c in df.columns}
        typed = df.select(*[F.col(cols[f.name.lower()]).cast(f.dataType).alias(f.name)
                            for f in schema.fields])
        typed.write.mode("overwrite").parquet(os.path.join(out_root, f"{name}.parquet"))
