"""Indicator weights, bands, actions, flags and the model expression."""

import math

import numpy as np
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.operators import model as mdl
from txnrisk.operators import scoring as sc

FLAGS = list(config.IOC_FLAGS)


def flags_frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{f} boolean" for f in FLAGS))


def test_weights_bands_actions_and_flag_names(spark):
    rows = [
        (False, False, False, True, False),   # personal data alone
        (False, False, False, True, True),    # with travel: exactly 0.75
        (True, True, True, True, True),       # all five, capped
        (None, None, None, None, None),       # NULL counts as false
    ]
    df = flags_frame(spark, rows).select(
        sc.ioc_probability_col().alias("p"), sc.triggered_flags_col().alias("names"))
    df = df.withColumn("band", sc.risk_level_col(F.col("p"))).withColumn(
        "action", sc.system_action_col(F.col("band")))
    got = [(r.p, r.band, r.action, r.names) for r in df.collect()]
    assert got[0][:3] == (0.3, "LOW", "APPROVED")
    assert got[1][:3] == (0.75, "HIGH", "REJECTED")
    assert got[2][:2] == (1.0, "HIGH") and got[2][3] == FLAGS
    assert got[3][0] == 0.0 and got[3][3] == []


def test_band_edges_and_unknown_band(spark):
    df = spark.createDataFrame([(0.37996,), (0.38,), (0.74996,), (0.75,)], "s double")
    assert [r.b for r in df.select(sc.risk_level_col(F.col("s")).alias("b")).collect()] == [
        "LOW", "MEDIUM", "MEDIUM", "HIGH"]
    bands = spark.createDataFrame([("MEDIUM",), ("odd",), (None,)], "b string")
    assert [r.a for r in bands.select(sc.system_action_col(F.col("b")).alias("a")).collect()] == [
        "QUARANTINED"] * 3


def test_recorded_scores_fuse_and_band(spark):
    df = spark.createDataFrame([(0.6229, 0.5), (0.8903, 0.0), (0.8248, 0.45)], "ml double, ioc double")
    out = df.select(F.greatest("ml", "ioc").alias("f")).select(
        "f", sc.risk_level_col(F.col("f")).alias("b")).collect()
    assert [(r.f, r.b) for r in out] == [(0.6229, "MEDIUM"), (0.8903, "HIGH"), (0.8248, "HIGH")]


def test_model_expression_matches_numpy(spark):
    model = mdl.LogisticModel.default()
    rng = np.random.default_rng(1)
    x = rng.normal(size=(20, len(config.MODEL_INPUTS))).round(3)
    df = spark.createDataFrame([tuple(float(v) for v in row) for row in x],
                               ", ".join(f"{c} double" for c in config.MODEL_INPUTS))
    got = [r.p for r in df.select(mdl.fraud_probability(model).alias("p")).collect()]
    for row, p in zip(x, got):
        z = model.intercept + sum(c * (v - m) / s for (_, m, s, c), v in zip(model.rows, row))
        assert math.isclose(p, 1 / (1 + math.exp(-z)), rel_tol=1e-12)
    nulls = spark.createDataFrame([tuple([None] + [1.0] * 15)],
                                  ", ".join(f"{c} double" for c in config.MODEL_INPUTS))
    assert nulls.select(mdl.fraud_probability(model).alias("p")).first().p == 0.0
    assert df.select(mdl.fraud_probability(None).alias("p")).first().p == 0.0


def test_one_hot_encoding_of_types(spark):
    cols = ", ".join(["transaction_id string", "is_fraud boolean"] + [f"{c} double" for c in config.NUMERIC_INPUTS]
                     + [f"{c} boolean" for c in config.BOOLEAN_INPUTS] + ["transaction_type string"])
    base = [1.0] * 6 + [True] * 7
    rows = [tuple(["t" + t if t else "tn", True] + base + [t]) for t in
            ("CASH_IN", "CASH_OUT", "PAYMENT", "TRANSFER", "cash_out", None)]
    enc = {r.transaction_id: r for r in mdl.encode_features(spark.createDataFrame(rows, cols)).collect()}
    onehot = lambda r: (r.transaction_type_CASH_OUT, r.transaction_type_PAYMENT, r.transaction_type_TRANSFER)
    assert onehot(enc["tCASH_IN"]) == (0.0, 0.0, 0.0)
    assert onehot(enc["tCASH_OUT"]) == (1.0, 0.0, 0.0)
    assert onehot(enc["tTRANSFER"]) == (0.0, 0.0, 1.0)
    assert onehot(enc["tcash_out"]) == (0.0, 0.0, 0.0)
    assert onehot(enc["tn"]) == (0.0, 0.0, 0.0)
    assert enc["tn"].label == 1.0 and enc["tn"].is_odd_hour == 1.0
