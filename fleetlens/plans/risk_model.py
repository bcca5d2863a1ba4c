"""A learned score for the chance that a device reports an error in the next hour.

Features are one device-hour of the hourly rollup: CPU, memory and temperature
figures, the number of readings and the hour's error share, the same device's
previous hour, its error share over the preceding UTC day and its type from the
registry. The label says whether the device's next hour holds an error reading
(an hour without readings holds no error). Previous and next hours come from
equi-joins of the rollup with itself shifted by one hour, so no window has to
hold a device's history in one task, and Spark ML's logistic regression trains
with distributed gradient aggregation.

Hours are split by time: the model learns on the earlier device-hours and is
scored on the latest quarter, held out, whose area under the ROC curve measures
it honestly. The split point is an approximate percentile of the hour starts,
so a few readings with clocks reset to 1970 cannot stretch it over empty years.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.time import MICROS_PER_HOUR, floor_hour, from_micros, instant, utc_day
from fleetlens.operators.aggregates import hourly_rollup
from fleetlens.plans.defaults import REPORT_AS_OF
from fleetlens.sources.inputs import TableSet
from fleetlens.workspace import cut_lineage

FEATURES = [
    "avg_cpu_usage",
    "max_cpu_usage",
    "avg_memory_usage",
    "avg_temperature",
    "max_temperature",
    "log_samples",
    "error_share",
    "prev_error_share",
    "prev_log_samples",
    "day_error_share",
]


def _finite(c: Column) -> Column:
    """NaN, NULL and infinities become 0 so every row has a usable feature vector."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)).otherwise(c)


def _shift_hours(bucket: str, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(F.col(bucket)) + F.lit(hours * MICROS_PER_HOUR))


def hourly_features(rollup: DataFrame, devices: DataFrame | None = None) -> DataFrame:
    """Per device-hour: cleaned rollup figures, the previous hour, the trailing day and the device type.

    The previous hour is a join on ``(device_id, bucket)`` with the rollup
    shifted one hour later; the trailing day is a join on ``(device_id, day)``
    to a per-(device, day) total. Neither is a window, which keeps a busy
    device's hours spread over many tasks. ``device_type`` is trimmed and
    lower-cased so that spelling variants of one type fall together; devices
    missing from the registry get ``unknown``.
    """
    h = rollup.withColumn("error_share", F.col("error_count") / F.col("sample_count"))
    day = utc_day("bucket")
    daily = (
        rollup.groupBy("device_id", day.alias("_day"))
        .agg(F.sum("error_count").alias("_e"), F.sum("sample_count").alias("_n"))
        .select("device_id", F.date_add("_day", 1).alias("_day"), (F.col("_e") / F.col("_n")).alias("day_error_share"))
    )
    prev = rollup.select(
        "device_id",
        _shift_hours("bucket", 1).alias("bucket"),
        (F.col("error_count") / F.col("sample_count")).alias("prev_error_share"),
        F.log1p(F.col("sample_count").cast("double")).alias("prev_log_samples"),
    )
    feats = (
        h.withColumn("_day", day)
        .join(daily, ["device_id", "_day"], "left")
        .join(prev, ["device_id", "bucket"], "left")
        .drop("_day")
    )
    out = feats.withColumn("log_samples", F.log1p(F.col("sample_count").cast("double")))
    for c in FEATURES:
        out = out.withColumn(c, _finite(F.col(c).cast("double")))
    if devices is None:
        return out.select("bucket", "device_id", *FEATURES, F.lit("unknown").alias("device_type"))
    types = devices.select("device_id", F.lower(F.trim("device_type")).alias("device_type")).dropDuplicates(
        ["device_id"]
    )
    return out.join(types, "device_id", "left").select(
        "bucket", "device_id", *FEATURES, F.coalesce("device_type", F.lit("unknown")).alias("device_type")
    )


def labelled_hours(rollup: DataFrame, last_bucket, devices: DataFrame | None = None) -> DataFrame:
    """Feature rows with ``next_hour_error`` (1.0 or 0.0), for hours before ``last_bucket``.

    Hours from ``last_bucket`` on have no observed next hour and get no label.
    """
    feats = hourly_features(rollup, devices)
    nxt = rollup.select(
        "device_id",
        _shift_hours("bucket", -1).alias("bucket"),
        (F.col("error_count") > 0).cast("double").alias("_next"),
    )
    labelled = feats.join(nxt, ["device_id", "bucket"], "left")
    return labelled.where(F.col("bucket") < instant(last_bucket)).select(
        "bucket",
        "device_id",
        *FEATURES,
        "device_type",
        F.coalesce(F.col("_next"), F.lit(0.0)).alias("next_hour_error"),
    )


def train_and_score(labelled: DataFrame, holdout_from) -> DataFrame:
    """Fit on hours before ``holdout_from`` and score every labelled hour.

    Returns ``bucket, device_id, error_score, next_hour_error, holdout``.
    """
    indexer = StringIndexer(inputCol="device_type", outputCol="_type_index", handleInvalid="keep")
    encoder = OneHotEncoder(inputCol="_type_index", outputCol="_type_vector", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="scaled", withMean=True, withStd=True)
    combined = VectorAssembler(inputCols=["scaled", "_type_vector"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="next_hour_error", maxIter=50, regParam=0.01)
    is_holdout = F.col("bucket") >= holdout_from
    train = labelled.where(~is_holdout)
    features = Pipeline(stages=[indexer, encoder, assembler, scaler, combined]).fit(train)
    fitted = lr.fit(features.transform(train))
    # The score is the logistic of the linear margin, written as built-in
    # expressions over the fitted weights (one number per feature) so that
    # scoring stays inside generated code and ships no model object to tasks.
    weights = F.array(*[F.lit(float(w)) for w in fitted.coefficients.toArray()])
    margin = F.aggregate(
        F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w), F.lit(0.0), lambda acc, v: acc + v
    ) + F.lit(float(fitted.intercept))
    return features.transform(labelled).select(
        "bucket",
        "device_id",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("error_score"),
        "next_hour_error",
        is_holdout.alias("holdout"),
    )


def error_risk_model(
    readings: DataFrame, as_of: datetime, devices: DataFrame | None = None, holdout_fraction: float = 0.25
) -> DataFrame:
    """Score every device-hour whose next hour had ended by ``as_of``; the latest hours are held out.

    Later readings, such as those of clocks running ahead, are left out. The split is
    the ``1 - holdout_fraction`` approximate percentile of the device-hour starts, one
    small aggregate over the rollup. The rollup and the labelled hours are stored
    before fitting, so the raw readings are read once.
    """
    rollup = cut_lineage(hourly_rollup(readings.where(F.col("time") < instant(as_of))))
    last_observed = floor_hour(as_of) - timedelta(hours=1)
    labelled = cut_lineage(labelled_hours(rollup, last_observed, devices))
    split = labelled.agg(
        F.percentile_approx(F.unix_micros("bucket"), F.lit(1.0 - holdout_fraction), F.lit(10_000)).alias("split")
    ).first()["split"]
    return train_and_score(labelled, instant(from_micros(split)))


def error_risk_model_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the readings up to the report instant and the registry's device types; score all labelled hours."""
    t = TableSet(spark, tables_dir)
    return error_risk_model(t.readings(), REPORT_AS_OF, t.devices())


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out hours."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    held = scored.where("holdout")
    ev = BinaryClassificationEvaluator(rawPredictionCol="error_score", labelCol="next_hour_error")
    return float(ev.evaluate(held))
