"""Ingest of the delivered transaction feed into the date-partitioned fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import config, schemas
from txnrisk.functions.materialize import materialize
from txnrisk.functions.timefn import ntz_literal
from txnrisk.operators import validate
from txnrisk.sources.warehouse import Warehouse

FACT_COLUMNS = [f.name for f in schemas.TRANSACTIONS.fields]


def split_deliveries(raw: DataFrame, users: DataFrame, cards: DataFrame,
                     devices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into ``(valid, rejected)``; rejects carry ``violations``.

    A row is rejected for a domain rule (type, length) or a missing user,
    card or device; reference misses are listed as ``missing:user`` and so on.
    """
    checked = validate.with_missing_references(raw, users, cards, devices)
    checked = checked.withColumn(
        "violations",
        F.concat(
            validate.transaction_violations(),
            F.transform("missing", lambda m: F.concat(F.lit("missing:"), m)),
        ),
    ).drop("missing")
    valid = checked.where(F.size("violations") == 0).drop("violations")
    bad = checked.where(F.size("violations") > 0)
    return valid, bad


def first_arrivals(valid: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Keep each ``transaction_id``'s lowest ``ingest_seq`` (first arrival wins).

    One hash aggregate with map-side partial aggregation, so a redelivery
    storm on one id is folded before the shuffle. Given the ``deliveries`` that
    ``valid`` comes from, only rows of ids delivered more than once are shuffled.
    """
    if deliveries is not None:
        sizes = deliveries.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))
        repeated = materialize(sizes.where(F.col("n") > 1).select("transaction_id"))
        again = first_arrivals(valid.join(repeated, "transaction_id", "left_semi"))
        return valid.join(repeated, "transaction_id", "left_anti").unionByName(again)
    cols = [c for c in valid.columns if c != "transaction_id"]
    return (
        valid.groupBy("transaction_id")
        .agg(F.min_by(F.struct(*cols), F.col("ingest_seq")).alias("_r"))
        .select("transaction_id", "_r.*")
    )


def stamp_times(df: DataFrame, now) -> DataFrame:
    """Give rows without an event time the ingest time ``now``; add ``event_date``."""
    ts = F.coalesce(F.col("timestamp"), ntz_literal(now))
    return df.withColumn("timestamp", ts).withColumn("event_date", F.to_date("timestamp"))


def ingest_transactions(raw: DataFrame, users: DataFrame, cards: DataFrame,
                        devices: DataFrame, now=config.DEFAULT_NOW) -> DataFrame:
    """Validated, de-duplicated, time-stamped transactions (the fact table rows)."""
    valid, _ = split_deliveries(raw, users, cards, devices)
    return stamp_times(first_arrivals(valid, raw), now).select(*FACT_COLUMNS)


def load_transactions(raw: DataFrame, users: DataFrame, cards: DataFrame, devices: DataFrame,
                      warehouse: Warehouse, now=config.DEFAULT_NOW) -> None:
    """The whole ingest: validate, quarantine rejects, de-duplicate, stamp, append.

    ``transactions`` is partitioned by ``event_date``; ``quarantine`` holds the rejected
    deliveries with their ``violations``. Ids and deliveries already stored are left out,
    so a rerun or a restart after a failure adds nothing twice.
    """
    valid, bad = split_deliveries(raw, users, cards, devices)
    rejects = warehouse.new_rows("quarantine", bad.dropDuplicates(["ingest_seq"]), ["ingest_seq"])
    kept = stamp_times(first_arrivals(valid, raw), now).select(*FACT_COLUMNS)
    new = warehouse.new_rows("transactions", kept, ["transaction_id"])
    warehouse.commit(append={"transactions": new, "quarantine": rejects}, partition_by={"transactions": "event_date"})
