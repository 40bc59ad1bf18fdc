"""The class-balanced logistic fraud model: encoding, split, scaling, fit, store, predict.

Training is MLlib's distributed logistic regression (each optimiser step is
one aggregation over the partitions); only coefficients reach the driver.
Prediction is a plain column expression built from the stored coefficients,
so scoring stays inside whole-stage code generation with no Python UDF.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk import config, schemas
from txnrisk.functions.materialize import materialize
from txnrisk.sources.warehouse import Warehouse


# ---------------------------------------------------------------- encoding

def encode_features(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """The 16 model inputs as doubles, plus ``label`` as 1.0 / 0.0 / NULL.

    Booleans become 1.0 or 0.0 (NULL stays NULL); ``transaction_type`` is
    one-hot encoded on exact matches, so CASH_IN, NULL and unknown types are
    all zeros. Ids are carried but are never inputs.
    """
    cols = [F.col("transaction_id")]
    cols += [F.col(c).cast("double").alias(c) for c in config.NUMERIC_INPUTS]
    cols += [F.col(c).cast("double").alias(c) for c in config.BOOLEAN_INPUTS]
    cols += [
        F.coalesce((F.col("transaction_type") == F.lit(t)).cast("double"), F.lit(0.0))
        .alias(f"transaction_type_{t}")
        for t in config.ONE_HOT_TYPES
    ]
    cols.append(F.col(label).cast("double").alias("label"))
    return df.select(*cols)


def usable(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Rows with all 16 inputs and the label present (checked on encoded columns)."""
    cond = F.col(label).isNotNull()
    for c in config.NUMERIC_INPUTS + config.BOOLEAN_INPUTS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


# ------------------------------------------------------------------- model

@dataclass(frozen=True)
class LogisticModel:
    """Intercept plus ``(feature, mean, scale, coefficient)`` in input order."""

    intercept: float
    rows: tuple[tuple[str, float, float, float], ...]

    @classmethod
    def default(cls) -> "LogisticModel":
        return cls(config.DEFAULT_INTERCEPT, tuple(config.DEFAULT_MODEL))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        data = [(f, float(m), float(s), float(c)) for f, m, s, c in self.rows]
        data.append(("intercept", 0.0, 1.0, float(self.intercept)))
        return spark.createDataFrame(data, schema=schemas.MODEL_TABLE)

    @classmethod
    def from_frame(cls, table: DataFrame) -> "LogisticModel":
        """Read a model table (17 rows: the inputs and ``intercept``)."""
        names = [*config.MODEL_INPUTS, "intercept"]
        found = table.where(F.col("feature").isin(names)).limit(len(names) + 1).collect()
        rows = {r["feature"]: r for r in found}
        if len(rows) < len(found):
            raise ValueError("model table holds several rows for one input; select one version")
        missing = [f for f in config.MODEL_INPUTS if f not in rows] + (
            [] if "intercept" in rows else ["intercept"])
        if missing:
            raise ValueError(f"model table lacks {missing}")
        ordered = tuple(
            (f, rows[f]["mean"], rows[f]["scale"], rows[f]["coefficient"])
            for f in config.MODEL_INPUTS
        )
        return cls(rows["intercept"]["coefficient"], ordered)


def save_model(model_table: DataFrame, warehouse: Warehouse) -> None:
    """Store the model table (coefficients, scaler and input order) as the newest version."""
    warehouse.commit(replace={"fraud_model": model_table.coalesce(1)})


def load_model(warehouse: Warehouse) -> LogisticModel:
    """The newest stored model."""
    return LogisticModel.from_frame(warehouse.read("fraud_model"))


def fraud_probability(model: LogisticModel | None) -> Column:
    """Probability of fraud from the 16 encoded inputs; 0.0 without a model or input.

    ``1 / (1 + exp(-(b + sum(c * (x - mean) / scale))))``, as one expression.
    """
    if model is None:
        return F.lit(0.0)
    z = F.lit(float(model.intercept))
    any_null = F.lit(False)
    for f, mean, scale, coef in model.rows:
        x = F.col(f)
        z = z + F.lit(float(coef)) * ((x - F.lit(float(mean))) / F.lit(float(scale)))
        any_null = any_null | x.isNull()
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return F.when(any_null, F.lit(0.0)).otherwise(p)


def predict_fraud(encoded: DataFrame, model: LogisticModel | None) -> DataFrame:
    return encoded.withColumn("ml_prob", fraud_probability(model))


# ----------------------------------------------------------------- scaling

def fit_scaler(train: DataFrame) -> DataFrame:
    """``(feature, mean, scale)`` of the six numeric inputs: mean and population deviation.

    A zero deviation gives scale 1.0. One pass of partial aggregates.
    """
    aggs = []
    for c in config.NUMERIC_INPUTS:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                 F.col(f"s_{c}").alias("sd"))
        for c in config.NUMERIC_INPUTS
    ])).alias("_s")
    return row.select(stacked).select(
        "_s.feature", "_s.mean",
        F.when(F.col("_s.sd") == 0, F.lit(1.0)).otherwise(F.col("_s.sd")).alias("scale"),
    )


def scaler_values(scaler: DataFrame) -> dict[str, tuple[float, float]]:
    """The six ``(mean, scale)`` pairs (a six-row table) as a dict."""
    return {r["feature"]: (r["mean"], r["scale"]) for r in scaler.limit(64).collect()}


def apply_scaler(df: DataFrame, scaler: dict[str, tuple[float, float]]) -> DataFrame:
    """Standardise the six numeric inputs; binary inputs are untouched."""
    out = df
    for c, (mean, scale) in scaler.items():
        out = out.withColumn(c, (F.col(c) - F.lit(float(mean))) / F.lit(float(scale)))
    return out


# ----------------------------------------------------------------- weights

def balanced_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Add ``weight = n / (2 * rows of the same class)``.

    The class counts are one row per class, so the join to them is a
    broadcast of at most two rows.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n_c"))
    total = F.sum("_n_c").over(Window.partitionBy())
    counts = counts.withColumn("weight", total / (F.lit(2.0) * F.col("_n_c"))).drop("_n_c")
    return train.join(F.broadcast(counts), label, "left")


# ------------------------------------------------------------------- split

def _allocate(total_test: int, counts: dict) -> dict:
    """Largest-remainder split of ``total_test`` over classes (floor or ceiling each)."""
    n = sum(counts.values())
    exact = {k: total_test * v / n for k, v in counts.items()}
    alloc = {k: math.floor(x) for k, x in exact.items()}
    left = total_test - sum(alloc.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - alloc[k]), str(k)))
    for k in order[:left]:
        alloc[k] += 1
    return alloc


def stratified_split(rows: DataFrame, label: str = "is_fraud", test: float = config.TEST_SHARE,
                     seed: int = config.SPLIT_SEED, buckets: int = 4096,
                     chunk: int = 100_000) -> DataFrame:
    """``rows`` (non-NULL ``label``) plus ``split``: exactly ``ceil(test * n)`` test rows.

    Each class gets the floor or the ceiling of its share. Identical rows are
    interchangeable, so the rows are first folded into distinct contents with
    a count (a map-side aggregate, safe for huge groups of copies). The
    distinct rows are ordered by a seeded hash; a running count over that
    order, computed per hash bucket plus a tiny per-bucket offset table,
    tells how many copies of each go to test. Copies are then re-expanded in
    chunks of at most ``chunk`` rows spread over tasks. The same input and
    seed give the same assignment whatever the partitioning.
    """
    cols = rows.columns
    g = rows.where(F.col(label).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_cnt"))
    g = g.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    g = g.withColumn("_bk", F.pmod(F.col("_h"), F.lit(buckets)))
    class_counts = {r[0]: r[1] for r in g.groupBy(label).agg(F.sum("_cnt")).collect()}
    n = sum(class_counts.values())
    if n == 0:
        return rows.where(F.lit(False)).withColumn("split", F.lit("train"))
    k = _allocate(math.ceil(round(test * n, 9)), class_counts)
    k_map = F.create_map(*[x for c, v in k.items() for x in (F.lit(c), F.lit(v))])

    per_bucket = g.groupBy(label, "_bk").agg(F.sum("_cnt").alias("_bc"))
    per_bucket = per_bucket.withColumn(
        "_bb", F.coalesce(F.sum("_bc").over(
            Window.partitionBy(label).orderBy("_bk")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_bc")
    w = Window.partitionBy(label, "_bk").orderBy("_h", *cols).rowsBetween(
        Window.unboundedPreceding, -1)
    g = g.withColumn("_lb", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    g = g.join(F.broadcast(per_bucket), [label, "_bk"])
    before = F.col("_bb") + F.col("_lb")
    m = F.least(F.greatest(k_map[F.col(label)] - before, F.lit(0)), F.col("_cnt"))
    g = g.withColumn("_m", m)
    # Re-expand the copies: first into chunks spread over tasks, then rows.
    g = g.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_cnt") - 1) / chunk))))
    g = g.repartition(F.col("_h"), F.col("_chunk"))
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(F.col("_cnt"), lo + chunk - 1)
    g = g.withColumn("_pos", F.explode(F.sequence(lo, hi)))
    split = F.when(F.col("_pos") <= F.col("_m"), F.lit("test")).otherwise(F.lit("train"))
    return g.select(*cols, split.alias("split"))


# ---------------------------------------------------------------- training

def train_logistic(train: DataFrame, weight: str = "weight", c: float = config.L2_C,
                   max_iter: int = config.MAX_ITER) -> tuple[float, list[float]]:
    """Weighted L2 logistic regression on the encoded, scaled ``train`` rows.

    Minimises ``0.5 * |w|^2 + C * sum(weight * log-loss)`` with an
    unpenalised intercept. MLlib minimises the same objective divided by the
    weight total, so its ``regParam`` is ``1 / (C * sum of weights)``.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    total_w = train.agg(F.sum(weight)).first()[0]
    if not total_w:
        raise ValueError("no training rows")
    assembled = VectorAssembler(inputCols=list(config.MODEL_INPUTS), outputCol="_x").transform(train)
    lr = LogisticRegression(
        featuresCol="_x", labelCol="label", weightCol=weight, regParam=1.0 / (c * total_w),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter,
        tol=1e-12, family="binomial",
    )
    fitted = lr.fit(assembled)
    return float(fitted.intercept), [float(x) for x in fitted.coefficients]


def _fit_split(enc: DataFrame, test: float, seed: int, c: float,
               max_iter: int) -> tuple[LogisticModel, DataFrame]:
    """Split encoded rows, fit on the train part; return the model and the test rows."""
    split = materialize(stratified_split(enc, label="label", test=test, seed=seed))
    train = split.where(F.col("split") == "train").drop("split")
    scaler = scaler_values(fit_scaler(train))
    train = materialize(balanced_weights(apply_scaler(train, scaler)))
    intercept, coefs = train_logistic(train, c=c, max_iter=max_iter)
    rows = []
    for f, coef in zip(config.MODEL_INPUTS, coefs):
        mean, scale = scaler.get(f, (0.0, 1.0))
        rows.append((f, float(mean), float(scale), coef))
    return LogisticModel(intercept, tuple(rows)), split.where(F.col("split") == "test").drop("split")


def train_fraud_model(labelled: DataFrame, label: str = "is_fraud",
                      test: float = config.TEST_SHARE, seed: int = config.SPLIT_SEED,
                      c: float = config.L2_C, max_iter: int = config.MAX_ITER) -> DataFrame:
    """Train on usable labelled rows and return the model table.

    Split 80/20 by class, fit the scaler on train rows, weight the classes,
    fit the weighted logistic regression. The held-out rows are not scored.
    """
    enc = materialize(usable(encode_features(labelled, label), "label"))
    model, _ = _fit_split(enc, test, seed, c, max_iter)
    return model.to_frame(labelled.sparkSession)


def holdout_report(labelled: DataFrame, label: str = "is_fraud", threshold: float = 0.5,
                   test: float = config.TEST_SHARE, seed: int = config.SPLIT_SEED,
                   c: float = config.L2_C, max_iter: int = config.MAX_ITER) -> DataFrame:
    """Quality of the trained model on its held-out rows: ``metric, value``.

    Area under the ROC curve (MLlib's distributed binary metrics) and the
    confusion counts, precision and recall at ``threshold``.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    spark = labelled.sparkSession
    enc = materialize(usable(encode_features(labelled, label), "label"))
    model, held_out = _fit_split(enc, test, seed, c, max_iter)
    scored = materialize(held_out.withColumn("ml_prob", fraud_probability(model)))
    auc = BinaryClassificationEvaluator(rawPredictionCol="ml_prob", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    flagged = F.col("ml_prob") >= F.lit(threshold)
    fraud = F.col("label") == 1.0
    counts = scored.agg(
        F.count_if(flagged & fraud).alias("tp"), F.count_if(flagged & ~fraud).alias("fp"),
        F.count_if(~flagged & ~fraud).alias("tn"), F.count_if(~flagged & fraud).alias("fn"),
    ).first()
    tp, fp, tn, fn = (counts[k] for k in ("tp", "fp", "tn", "fn"))
    rows = [
        ("test_rows", float(tp + fp + tn + fn)), ("auc", float(auc)),
        ("true_positives", float(tp)), ("false_positives", float(fp)),
        ("true_negatives", float(tn)), ("false_negatives", float(fn)),
        ("precision", float(tp) / (tp + fp) if tp + fp else None),
        ("recall", float(tp) / (tp + fn) if tp + fn else None),
    ]
    return spark.createDataFrame(rows, "metric string, value double")
