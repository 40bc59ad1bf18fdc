"""One sort per key and time buckets for crowded keys give the same histories."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.helpers import T0, stored, txn
from tests.test_history import brute
from txnrisk.functions.history import Agg, prefix_aggregate
from txnrisk.operators import features as feat


def made_up(spark):
    rng = random.Random(5)
    rows = [txn(f"T{i}", user=rng.choice(["U1", "U1", "U1", "U2", "U3", None]), ts=T0 + dt.timedelta(minutes=rng.randrange(0, 4000, 20)),
                amount=rng.choice([None, "5.00", "7.25"]), seq=i // 2, city=rng.choice(["Rome", "Oslo", None]), device=rng.choice([1, 1, 2, 3, None]),
                ip=rng.choice(["10.0.0.1", "10.0.0.2", None]), beneficiary=rng.choice(["B1", "B2", None])) for i in range(160)]
    times = [T0 + dt.timedelta(minutes=rng.randrange(0, 4000, 5)) for _ in range(120)]
    otp = spark.createDataFrame([(rng.choice(["U1", "U2", None]), t) for t in times], "user_id string, requested_at timestamp_ntz")
    audit = spark.createDataFrame([(rng.choice(["U1", "U3"]), t) for t in times[::4]], "user_id string, changed_at timestamp_ntz")
    return stored(spark, rows), otp, audit


def rows_of(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_crowded_users_and_devices_have_the_same_history(spark):
    d, otp, audit = made_up(spark)
    some = d.where(F.col("ingest_seq") % 3 == 0)
    for rows in (None, some):
        want = rows_of(feat.user_history(d, otp, audit, rows=rows, first_uses=feat.FIRST_USES, crowded=0))
        assert len(want) == (rows or d).where("user_id is not null").count()
        for crowded in (60, 10**6):
            assert rows_of(feat.user_history(d, otp, audit, rows=rows, first_uses=feat.FIRST_USES, crowded=crowded)) == want
        want = rows_of(feat.device_history(d, rows=rows, crowded=0))
        for crowded in (50, 10**6):
            assert rows_of(feat.device_history(d, rows=rows, crowded=crowded)) == want


def test_each_row_is_shuffled_once_for_its_users_history(spark):
    d, otp, audit = made_up(spark)
    plan = feat.user_history(d, otp, audit, first_uses=feat.FIRST_USES)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_crowded_keys_match_brute_force(spark):
    rng = random.Random(11)
    events = [(rng.choice(["hot", "hot", "a", None]), rng.randrange(200), rng.randrange(3), rng.choice([None, 3, 4])) for _ in range(300)]
    probes = [(i, rng.choice(["hot", "a", "b"]), rng.randrange(-20, 220), 1) for i in range(100)]
    ev = spark.createDataFrame(events, "k string, o0 long, o1 long, v long")
    pr = spark.createDataFrame(probes, "pid long, k string, o0 long, o1 long")
    for inclusive in (False, True):
        want = {pid: x[:2] for pid, x in brute(events, probes, inclusive).items()}
        for crowded in (0, 150):
            got = prefix_aggregate(ev, pr, ["k"], ["o0", "o1"], [Agg("n", "count", "v"), Agg("s", "sum", "v")], ["pid"],
                                   bucket_us=10, inclusive=inclusive, crowded=crowded)
            assert {r.pid: (r.n, r.s) for r in got.collect()} == want


def test_carried_columns_do_not_decide_the_order(spark):
    rows = spark.createDataFrame([("k", 1, "a"), ("k", 2, "b")], "k string, o0 long, _own string")
    got = prefix_aggregate(rows, rows, ["k"], ["o0"], [Agg("n", "count", "_own")], ["_own"])
    assert {r._own: r.n for r in got.collect()} == {"a": 0, "b": 1}
