"""The failure models separate failures in readings that they were not trained on."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shopfloor.operators import forecast, kpis, model
from shopfloor.plans.layers import clean_events
from shopfloor.plans.model import FORECAST_FROM, failure_forecast_model, failure_risk_model


def test_failure_model_auc(spark, sf01, scratch):
    scored = failure_risk_model(spark, sf01, model_path=f"{scratch}/model")
    assert os.path.isdir(f"{scratch}/model")
    labels = spark.read.parquet(os.path.join(sf01, "sensor_readings.parquet")).select(
        "udi", F.col("machine_failure").cast("double").alias("label")
    )
    joined = scored.join(labels, "udi")
    assert scored.filter((F.col("failure_probability") < 0) | (F.col("failure_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="failure_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.85


def test_forecast_ranks_coming_failures_and_ignores_later_readings(spark, sf01, scratch):
    scored = failure_forecast_model(spark, sf01, f"{scratch}/forecast")
    clean = clean_events(spark, sf01)
    assert scored.count() == clean.where(F.col("event_timestamp") >= FORECAST_FROM).count()
    assert scored.where("failure_probability BETWEEN 0 AND 1").count() == scored.count()

    report = spark.read.parquet(f"{scratch}/forecast/evaluation").first()
    readings = clean.where(F.col("event_timestamp") >= FORECAST_FROM).select("machine_id", "event_timestamp", "machine_failure").toPandas()
    failures = readings[readings.machine_failure == 1].groupby("machine_id").event_timestamp.apply(list).to_dict()
    day = dt.timedelta(days=1)
    failing = sum(any(dt.timedelta(0) < f - r.event_timestamp <= day for f in failures.get(r.machine_id, [])) for r in readings.itertuples())
    assert (report.readings, report.failing) == (len(readings), failing)
    assert report.area_under_roc >= 0.7

    cut = FORECAST_FROM + dt.timedelta(days=10, hours=5, minutes=20)
    model = PipelineModel.load(f"{scratch}/forecast/model")
    early = forecast.score(model, clean.where(F.col("event_timestamp") <= cut), FORECAST_FROM).drop("label")
    before = scored.where(F.col("event_timestamp") <= cut)
    assert early.count() > 1000 and early.exceptAll(before).count() == 0 and before.exceptAll(early).count() == 0


def rows_of_tasks(monkeypatch, train) -> list[int]:
    """Rows in each part of the table that ``train`` fits trees to, with 500 rows for a task."""
    fitted = []
    monkeypatch.setattr(model, "ROWS_PER_TASK", 500, raising=False)
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, training: fitted.append(training))
    train()
    return [part["count"] for part in fitted[0].groupBy(F.spark_partition_id()).count().collect()]


def test_no_task_trains_on_a_large_part_of_the_readings(spark, sf01, monkeypatch):
    features = kpis.ml_feature_store(clean_events(spark, sf01)).coalesce(1)
    parts = rows_of_tasks(monkeypatch, lambda: model.train(features))
    assert sum(parts) == model.training_rows(features).count() > 10_000 and max(parts) <= 600


def test_no_task_learns_the_forecast_from_a_large_part_of_the_readings(spark, sf01, monkeypatch):
    clean = clean_events(spark, sf01).coalesce(1)
    parts = rows_of_tasks(monkeypatch, lambda: forecast.train(clean, FORECAST_FROM))
    assert sum(parts) > 10_000 and max(parts) <= 600
