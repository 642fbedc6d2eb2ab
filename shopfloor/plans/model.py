"""Failure models: train on clean events, keep the model and score readings with it."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import forecast, kpis, model
from shopfloor.operators.ingest import sensor_event_fields
from shopfloor.plans.layers import clean_events, sensor_readings
from shopfloor.session import configure, new_run_dir
from shopfloor.sources.tables import read_table, write_table

#: The failure forecast learns from readings before this time and scores those from then on.
FORECAST_FROM = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def sensor_scoring_rows(sensor: DataFrame) -> DataFrame:
    """Sensor readings mapped to event fields, with the heat difference added."""
    mapped = sensor_event_fields(sensor)
    return mapped.withColumn("temperature_delta", mapped["process_temperature"] - mapped["air_temperature"])


def failure_risk_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on the feature rows of clean events, save the model to
    ``model_path`` (a new folder under the shared root by default), load it
    back and score every complete sensor reading."""
    configure(spark)
    path = model_path or f"{new_run_dir(spark, 'failure_risk_model')}/model"
    fitted = model.train(kpis.ml_feature_store(clean_events(spark, data_dir)))
    fitted.write().overwrite().save(path)
    saved = PipelineModel.load(path)
    return model.score(saved, sensor_scoring_rows(sensor_readings(spark, data_dir)), ["udi"])


def failure_forecast_model(spark: SparkSession, data_dir: str, folder: str | None = None, since: dt.datetime = FORECAST_FROM) -> DataFrame:
    """Forecast for every reading from ``since`` on whether its machine fails within a day.

    ``folder`` (a new one under the shared root by default) keeps the trained ``model``, the
    ``scores`` and their ``evaluation``: one row with the area under the ROC curve.
    """
    clean = clean_events(spark, data_dir)
    folder = folder or new_run_dir(spark, "failure_forecast_model")
    forecast.train(clean, since).write().overwrite().save(f"{folder}/model")
    write_table(forecast.score(PipelineModel.load(f"{folder}/model"), clean, since), f"{folder}/scores", mode="overwrite")
    scores = read_table(spark, f"{folder}/scores")
    write_table(forecast.evaluation(scores), f"{folder}/evaluation", mode="overwrite")
    return scores.drop("label")
