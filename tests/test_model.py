"""Stratified split, scaler, weights and the trained model's optimality."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.operators import model as mdl
from txnrisk.sources.warehouse import Warehouse
from txnrisk.sources.tables import read_table


def test_split_is_exact_per_class_and_repeatable(spark):
    rows = [(f"id{i % 37}", i % 5 == 0) for i in range(503)] + [("dup", False)] * 40
    df = spark.createDataFrame(rows, "transaction_id string, is_fraud boolean")
    a = mdl.stratified_split(df, buckets=8)
    b = mdl.stratified_split(df.repartition(7), buckets=8)
    n = len(rows)
    assert a.count() == n
    test_n = a.where(F.col("split") == "test").count()
    assert test_n == math.ceil(0.2 * n)
    counts = {r.is_fraud: r.c for r in a.where("split = 'test'").groupBy("is_fraud").agg(F.count("*").alias("c")).collect()}
    for cls in (True, False):
        n_c = sum(1 for _, f in rows if f == cls)
        share = test_n * n_c / n
        assert counts[cls] in (math.floor(share), math.ceil(share))
    key = lambda df_: sorted(tuple(r) for r in df_.collect())
    assert key(a) == key(b)


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(float(x), 1.0, 3.0, 4.0, 5.0, 6.0) for x in (1, 2, 3, 4)],
                               ", ".join(f"{c} double" for c in config.NUMERIC_INPUTS))
    sc = mdl.scaler_values(mdl.fit_scaler(df))
    assert sc["amount"][0] == 2.5 and math.isclose(sc["amount"][1], math.sqrt(1.25))
    assert sc["hour_of_day"] == (1.0, 1.0)


def test_balanced_weights(spark):
    df = spark.createDataFrame([(1.0,)] * 2 + [(0.0,)] * 6, "label double")
    w = {r.label: r.weight for r in mdl.balanced_weights(df).distinct().collect()}
    assert w == {1.0: 8 / 4, 0.0: 8 / 12}


def test_trained_model_satisfies_the_optimality_condition(spark, data_dir):
    lh = read_table(spark, os.path.join(data_dir, "sf0.001"), "labelled_history")
    model = mdl.LogisticModel.from_frame(mdl.train_fraud_model(lh))
    enc = mdl.usable(mdl.encode_features(lh), "label")
    split = mdl.stratified_split(enc, label="label")
    train = split.where("split = 'train'").drop("split")
    scaler = {f: (m, s) for f, m, s, _ in model.rows if f in config.NUMERIC_INPUTS}
    pdf = mdl.balanced_weights(mdl.apply_scaler(train, scaler)).toPandas()
    x = pdf[list(config.MODEL_INPUTS)].to_numpy(dtype=float)
    y = pdf["label"].to_numpy(dtype=float)
    w = pdf["weight"].to_numpy(dtype=float)
    beta = np.array([c for *_, c in model.rows])
    p = 1 / (1 + np.exp(-(model.intercept + x @ beta)))
    grad_beta = beta + x.T @ (w * (p - y))
    grad_b = np.sum(w * (p - y))
    limit = 1e-4 * len(y)
    assert np.all(np.abs(grad_beta) < limit) and abs(grad_b) < limit


def test_training_csv_and_model_table_round_trip(spark, data_dir, scratch):
    from txnrisk.sources.tables import read_training_csv

    lh = read_table(spark, os.path.join(data_dir, "sf0.001"), "labelled_history")
    csv_path = os.path.join(scratch, "training_csv")
    lh.write.option("header", True).csv(csv_path)
    back = read_training_csv(spark, csv_path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, lh.collect()), key=str)
    table = mdl.LogisticModel.default().to_frame(spark)
    warehouse = Warehouse(spark, os.path.join(scratch, "model"))
    mdl.save_model(table.withColumn("coefficient", F.lit(0.0)), warehouse)
    mdl.save_model(table, warehouse)
    loaded = mdl.load_model(warehouse)
    assert loaded == mdl.LogisticModel.default()
    enc = mdl.encode_features(lh)
    a = [r.ml_prob for r in mdl.predict_fraud(enc, loaded).orderBy("transaction_id", "amount").collect()]
    b = [r.ml_prob for r in mdl.predict_fraud(enc, mdl.LogisticModel.default()).orderBy("transaction_id", "amount").collect()]
    assert a == b


def test_a_table_with_two_versions_is_refused(spark):
    import pytest

    from txnrisk.operators.model import LogisticModel

    table = LogisticModel.default().to_frame(spark)
    assert LogisticModel.from_frame(table) == LogisticModel.default()
    with pytest.raises(ValueError):
        LogisticModel.from_frame(table.unionByName(table))
