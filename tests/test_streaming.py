"""Streams equal their batch jobs across micro-batches, restarts and replays."""

import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnrisk.operators import state as st
from txnrisk.operators.model import LogisticModel
from txnrisk.plans import build, queries as q
from txnrisk.sources.tables import Tables, read_table
from txnrisk.streaming import dashboard, feedback


def split_files(df, order, folder, parts):
    """Write ``df`` as ``parts`` files in ``order``, one folder per part (stream arrivals)."""
    # A single ordered window is fine here: the test tables are tiny.
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(1, parts + 1)]


def stream_from(spark, schema, folder, max_files=1):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("recursiveFileLookup", "true").parquet(folder))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_dashboard_counts_survive_restart_and_replays(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    sd = read_table(spark, root, "system_decisions")
    src = os.path.join(scratch, "src")
    split_files(sd, "decision_seq", src, 2)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    schema = sd.schema
    dashboard.start_dashboard(stream_from(spark, schema, src), out, ck).awaitTermination()
    # More files arrive, including a verbatim replay of some writes; then restart.
    sd.limit(50).coalesce(1).write.parquet(os.path.join(src, "part3"))
    dashboard.start_dashboard(stream_from(spark, schema, src), out, ck).awaitTermination()
    got = rows(dashboard.current_counts(spark, out))
    batch = (sd.dropDuplicates(["decision_seq"])
             .groupBy(F.to_date("decided_at").cast("timestamp_ntz").alias("window_start"), "risk_level")
             .agg(F.count("*").alias("decisions"))
             .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
                     "risk_level", "decisions"))
    assert got == rows(batch)


def test_feedback_stream_equals_batch_ledger_and_labels(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    d = q.stored_transactions(t)
    src_s, src_a = os.path.join(scratch, "sd"), os.path.join(scratch, "aa")
    split_files(t.system_decisions, "decision_seq", src_s, 3)
    split_files(t.analyst_actions, "action_seq", src_a, 3)
    fb = feedback.FeedbackStore(os.path.join(scratch, "store"))
    ck = os.path.join(scratch, "ck")
    feedback.start_feedback_stream(
        stream_from(spark, t.system_decisions.schema, src_s),
        stream_from(spark, t.analyst_actions.schema, src_a), fb, d, ck).awaitTermination()
    want_bal = st.apply_ledger(t.users, st.ledger_debits(
        st.change_versions(t.system_decisions, t.analyst_actions), d))
    assert rows(feedback.balances(t.users, fb)) == rows(want_bal)
    want_labels = st.sync_fraud_labels(d, st.current_decision_state(t.system_decisions, t.analyst_actions))
    assert rows(fb.current_labels(spark).select("transaction_id", F.col("is_fraud").cast("string"))) == rows(
        want_labels.select("transaction_id", F.col("is_fraud").cast("string")))
    # Replaying a micro-batch debits nothing extra.
    changes = feedback.as_changes(t.system_decisions, t.analyst_actions).limit(20)
    feedback.process_batch(changes, 999, fb, d)
    feedback.process_batch(changes, 999, fb, d)
    assert rows(feedback.balances(t.users, fb)) == rows(want_bal)


def test_dashboard_counts_writes_that_arrive_late(spark, scratch):
    import datetime as dt
    import os

    from txnrisk import schemas
    from txnrisk.streaming import dashboard

    schema = schemas.TABLES["system_decisions"]
    folder = os.path.join(scratch, "writes")
    for i, day in enumerate([dt.datetime(2026, 4, 30), dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1)]):
        values = {"decision_seq": min(i, 1), "transaction_id": f"t{i}", "risk_level": "LOW", "decided_at": day}
        spark.createDataFrame([tuple(values.get(f.name) for f in schema)], schema).coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    dashboard.start_dashboard(stream, os.path.join(scratch, "out"), os.path.join(scratch, "state")).awaitTermination()
    got = dashboard.current_counts(spark, os.path.join(scratch, "out")).collect()
    assert sorted((r.window_start.month, r.decisions) for r in got) == [(3, 1), (4, 1)]
