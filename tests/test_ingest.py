"""The fact-table ingest: quarantine, append, idempotent reruns, and later deliveries."""

import os
import shutil

from pyspark.sql import functions as F

from tests.helpers import stored as stored_rows
from tests.helpers import txn
from txnrisk.plans import queries as q
from txnrisk.sources import ingest
from txnrisk.sources.tables import Tables
from txnrisk.sources.warehouse import Warehouse


def test_load_is_idempotent(spark, data_dir, scratch):
    root = os.path.join(scratch, "lake")
    os.makedirs(root)
    for name in ("transactions_raw", "users", "cards", "devices", "system_decisions", "analyst_actions"):
        shutil.copy(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), root)
    t = Tables(spark, root)
    warehouse = Warehouse(spark, os.path.join(scratch, "warehouse"))
    derived = ingest.ingest_transactions(t.transactions_raw, t.users, t.cards, t.devices)
    n = derived.count()
    ingest.load_transactions(t.transactions_raw, t.users, t.cards, t.devices, warehouse)
    # A rerun (or a restart after a failure) appends nothing.
    ingest.load_transactions(t.transactions_raw, t.users, t.cards, t.devices, warehouse)
    stored = warehouse.read("transactions")
    assert stored.count() == n
    cols = derived.columns
    assert sorted(tuple(r) for r in stored.select(*cols).collect()) == sorted(
        tuple(r) for r in derived.collect())
    rejected = warehouse.read("quarantine")
    assert rejected.count() > 0 and rejected.where(F.size("violations") == 0).count() == 0
    assert rejected.count() == rejected.select("ingest_seq").distinct().count()
    assert stored.where(F.col("event_date") == F.to_date("timestamp")).count() == n
    # What is delivered after the first load reaches the jobs too.
    feed = t.transactions_raw.join(stored.select("transaction_id").limit(1), "transaction_id").limit(1)
    later = feed.select(*[F.lit("T-later").alias(c) if c == "transaction_id" else F.lit(10**9).cast("long").alias(c) if c == "ingest_seq" else c
                          for c in t.transactions_raw.columns])
    t.transactions_raw.unionByName(later).write.parquet(os.path.join(scratch, "feed"))
    os.replace(os.path.join(root, "transactions_raw.parquet"), os.path.join(scratch, "first.parquet"))
    os.replace(os.path.join(scratch, "feed"), os.path.join(root, "transactions_raw.parquet"))
    assert q.stored_transactions(Tables(spark, root)).count() == n + 1


def test_only_ids_delivered_more_than_once_are_shuffled(spark):
    rows = stored_rows(spark, [txn("a", seq=3, city="Oslo"), txn("b", seq=4), txn("a", seq=1), txn("a", seq=1), txn("c", seq=5), txn("b", seq=9)])
    kept = ingest.first_arrivals(rows, rows)
    assert sorted((r.transaction_id, r.ingest_seq, r.city) for r in kept.collect()) == [("a", 1, "Rome"), ("b", 4, "Rome"), ("c", 5, "Rome")]
    once = rows.where("transaction_id = 'c'")
    plan = ingest.first_arrivals(once, once)._jdf.queryExecution().executedPlan().toString()
    delivered_once = plan.split("Union")[1].split("Aggregate(")[0]
    assert "LeftAnti" in delivered_once and "Exchange hashpartitioning" not in delivered_once
