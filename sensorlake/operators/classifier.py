"""Spike classifier: learn injected reading spikes from logged labels.

Features are per reading and computed with DataFrame expressions:

* ``z``: distance of the seasonally adjusted reading from its device's
  median adjusted reading, in noise deviations of the device type (the
  median uses all of the device's readings, which carry no label);
* ``log_z``: ``log1p(z)``, so the model can bend the response;
* ``out_of_range``: the reading lies outside its type's physical range (such
  values are transmission faults, not spikes: spikes are clamped);
* ``humidity``: type indicator, since the two types have different noise.

A logistic regression (Spark ML, trained with distributed L-BFGS) is fitted
on the training span only; the decision threshold is the one with the best
F1 on the training rows.  The fitted pipeline and threshold are saved so
scoring can run later or in another job.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.readings import is_finite_reading, noise_sigma, seasonal_components
from ..settings import PHYSICAL_RANGES
from .devices import adjusted_for_baseline, device_baseline
from .logs import label_readings

FEATURES = ["z", "log_z", "out_of_range", "humidity", "unknown_type"]
THRESHOLD_GRID = [i / 100 for i in range(5, 96)]


def _out_of_range() -> F.Column:
    cond = F.lit(False)
    for dtype, rng in PHYSICAL_RANGES.items():
        cond = cond | ((F.col("DeviceType") == dtype) & ((F.col("CurrentReading") < rng.low) | (F.col("CurrentReading") > rng.high)))
    return F.coalesce(cond, F.lit(False))


def featurize(readings: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per-reading features; rows keep their identity (repeated rows stay repeated)."""
    daily, annual = seasonal_components()
    adjusted = F.col("CurrentReading").cast("double") - daily - annual
    rows = readings.withColumn("_adj", adjusted).join(baseline, "DeviceId", "left")
    z = F.abs(F.col("_adj") - F.col("baseline")) / noise_sigma()
    z = F.when(F.isnan(z), F.lit(None)).otherwise(z)
    return (
        rows.withColumn("z", F.coalesce(z, F.lit(0.0)))
        .withColumn("log_z", F.log1p("z"))
        .withColumn("out_of_range", _out_of_range().cast("double"))
        .withColumn("humidity", (F.col("DeviceType") == "Humidity").cast("double"))
        .withColumn("unknown_type", F.coalesce(~F.col("DeviceType").isin(*PHYSICAL_RANGES), F.lit(True)).cast("double"))
        .withColumn("humidity", F.coalesce("humidity", F.lit(0.0)))
        .drop("_adj")
    )


def baselines_from(readings: DataFrame) -> DataFrame:
    return device_baseline(adjusted_for_baseline(readings))


def best_threshold(scored: DataFrame, label: str = "label", score: str = "score") -> float:
    """Threshold on the score with the highest F1, evaluated in one aggregation."""
    aggs = []
    for i, t in enumerate(THRESHOLD_GRID):
        pred = F.col(score) >= F.lit(t)
        aggs += [
            F.count_if(pred & (F.col(label) == 1)).alias(f"tp{i}"),
            F.count_if(pred & (F.col(label) == 0)).alias(f"fp{i}"),
            F.count_if(~pred & (F.col(label) == 1)).alias(f"fn{i}"),
        ]
    row = scored.agg(*aggs).first()
    best, best_f1 = 0.5, -1.0
    for i, t in enumerate(THRESHOLD_GRID):
        tp, fp, fn = row[f"tp{i}"], row[f"fp{i}"], row[f"fn{i}"]
        f1 = 2 * tp / (2 * tp + fp + fn) if tp else 0.0
        if f1 > best_f1:
            best, best_f1 = t, f1
    return best


def train(training: DataFrame, model_path: str | None = None) -> tuple[PipelineModel, float]:
    """Fit on labelled training rows (``label`` 0/1); optionally save model and threshold."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0)
    model = Pipeline(stages=[assembler, lr]).fit(training)
    threshold = best_threshold(score(model, training))
    if model_path:
        model.write().overwrite().save(f"{model_path}/pipeline")
        spark = training.sparkSession
        spark.createDataFrame([(json.dumps({"threshold": threshold, "features": FEATURES}),)], "meta string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{model_path}/meta")
    return model, threshold


def load(spark: SparkSession, model_path: str) -> tuple[PipelineModel, float]:
    model = PipelineModel.load(f"{model_path}/pipeline")
    meta = json.loads(spark.read.text(f"{model_path}/meta").first()[0])
    return model, float(meta["threshold"])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def spike_classifier(archive: DataFrame, labels: DataFrame, split_at: str, model_path: str | None = None) -> DataFrame:
    """Train on readings before ``split_at`` and score the finite readings from then on."""
    keyed = archive.where(F.col("DeviceId").isNotNull() & F.col("Timestamp").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    baseline = baselines_from(keyed)
    feats = featurize(keyed, baseline)
    cut = F.to_timestamp(F.lit(split_at))
    train_rows = label_readings(feats.where((F.col("Timestamp") < cut) & is_finite_reading()), labels).withColumn(
        "label", F.col("is_labelled").cast("double")
    )
    model, threshold = train(train_rows, model_path)
    held_out = feats.where((F.col("Timestamp") >= cut) & is_finite_reading())
    scored = score(model, held_out)
    return scored.select(
        "DeviceId",
        "Timestamp",
        "CurrentReading",
        F.col("score").cast("double").alias("score"),
        (F.col("score") >= F.lit(threshold)).alias("is_spike"),
    )
