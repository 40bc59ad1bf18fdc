"""The bucketed prefix scan against a brute-force loop."""

import random

from pyspark.sql import functions as F

from txnrisk.functions.history import LONG_MAX, Agg, prefix_aggregate


def brute(events, probes, inclusive):
    out = {}
    for pid, key, o0, o1 in probes:
        sel = [e for e in events if e[0] is not None and e[0] == key
               and ((e[1], e[2]) <= (o0, o1) if inclusive else (e[1], e[2]) < (o0, o1))]
        vals = [e[3] for e in sel if e[3] is not None]
        out[pid] = (len(vals), sum(vals) if vals else None, max(((e[1], e[2]) for e in sel), default=None))
    return out


def run(spark, events, probes, inclusive=False, bucket=10):
    ev = spark.createDataFrame(events, "k string, o0 long, o1 long, v long").withColumn(
        "last", F.struct("o0", "o1"))
    pr = spark.createDataFrame(probes, "pid long, k string, o0 long, o1 long")
    res = prefix_aggregate(ev, pr, keys=["k"], order=["o0", "o1"],
                           aggs=[Agg("n", "count", "v"), Agg("s", "sum", "v"), Agg("m", "max", "last")],
                           carry=["pid"], bucket_us=bucket, inclusive=inclusive)
    return {r.pid: (r.n, r.s, (r.m.o0, r.m.o1) if r.m is not None else None) for r in res.collect()}


def test_matches_brute_force_with_ties_nulls_and_a_hot_key(spark):
    rng = random.Random(7)
    keys = ["hot"] * 6 + ["a", "b", None]
    events = [(rng.choice(keys), rng.randrange(0, 200), rng.randrange(0, 3),
               rng.choice([None, rng.randrange(-5, 50)])) for _ in range(400)]
    probes = [(i, rng.choice(keys), rng.randrange(-20, 220),
               rng.choice([rng.randrange(0, 3), LONG_MAX])) for i in range(300)]
    for inclusive in (False, True):
        got = run(spark, events, probes, inclusive)
        want = brute(events, probes, inclusive)
        for pid, key, _, _ in probes:
            n, s, m = want[pid]
            if key is None:
                assert got[pid][0] == 0
                continue
            assert got[pid] == (n, s, m), (pid, inclusive)


def test_result_does_not_depend_on_bucket_width(spark):
    rng = random.Random(3)
    events = [("k", rng.randrange(0, 1000), 0, 1) for _ in range(200)]
    probes = [(i, "k", rng.randrange(0, 1000), LONG_MAX) for i in range(50)]
    a = run(spark, events, probes, bucket=7)
    b = run(spark, events, probes, bucket=100000)
    assert a == b
