"""Forecast of machine failures within a day, from each reading and what its machine did before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.kpis import rows
from shopfloor.operators.model import DERIVED, MEASUREMENTS, derived_inputs, fit_trees
from shopfloor.operators.timeline import time_to_failure

#: A failure counts as coming if it is at most this many hours ahead.
HORIZON = 24
#: Spans before a reading, in hours, over which its machine's readings and failures are counted.
PAST = {"day": 24, "week": 168}
#: Stands for a missing measurement; no valid one is negative.
MISSING = -1.0
READING = ("kafka_partition", "kafka_offset", "ingestion_timestamp", "event_timestamp", "machine_id")
INPUTS = [*MEASUREMENTS, *DERIVED, *(f"{count}_{span}" for span in PAST for count in ("readings", "failures"))]


def _number(value: Column) -> Column:
    value = value.cast("double")
    return F.when(value.isNull() | F.isnan(value), MISSING).otherwise(value)


def _with_past(readings: DataFrame, history: DataFrame) -> DataFrame:
    """``readings`` with their machine's readings and failures in the day and the week before, from ``history``.

    ``history`` holds the readings too. Whole hours before a reading's own are counted, so nothing at or
    after it is used, and a machine is summed from one row per hour instead of from its readings.
    """
    hour = F.date_trunc("hour", "event_timestamp").alias("hour")
    hours = history.groupBy("machine_id", hour).agg(rows().alias("readings"), F.count_if(F.col("machine_failure") == 1).alias("failures"))
    past = []
    for span, length in PAST.items():
        before = Window.partitionBy("machine_id").orderBy(F.unix_seconds("hour")).rangeBetween(-3600 * length, -1)
        past += [F.coalesce(F.sum(count).over(before), F.lit(0)).alias(f"{count}_{span}") for count in ("readings", "failures")]
    return readings.withColumn("hour", hour).join(hours.select("machine_id", "hour", *past), ["machine_id", "hour"])


def forecast_inputs(clean: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Readings from ``since`` on with the model's inputs and ``label``: 1 if the machine fails within a day after, else 0.

    Readings without an event time are left out. ``hours_to_failure`` is kept beside the label.
    """
    timed = clean.where("event_timestamp IS NOT NULL")
    wanted = timed
    if since:
        wanted = timed.where(F.col("event_timestamp") >= since)
        timed = timed.where(F.col("event_timestamp") >= since - dt.timedelta(hours=max(PAST.values()) + 1))
    readings = time_to_failure(wanted, (*READING, "machine_failure", *MEASUREMENTS))
    coming = F.coalesce(F.col("hours_to_failure") <= HORIZON, F.lit(False)).cast("double")
    inputs = _with_past(readings.withColumns(derived_inputs()), timed)
    return inputs.select(*READING, "hours_to_failure", coming.alias("label"), *(_number(F.col(c)).alias(c) for c in INPUTS))


def train(clean: DataFrame, until: dt.datetime, max_iter: int = 10, max_depth: int = 4, seed: int = 17) -> PipelineModel:
    """Boosted trees fitted to the readings before ``until``, labelled from those readings alone.

    For readings of the last day, failures may still have been to come: they are
    learned from only if one is known.
    """
    known = clean.where(F.col("event_timestamp") < until)
    inputs = forecast_inputs(known)
    settled = (F.col("label") == 1) | (F.col("event_timestamp") < until - dt.timedelta(hours=HORIZON))
    trees = GBTClassifier(maxIter=max_iter, maxDepth=max_depth, stepSize=0.3, seed=seed)
    stages = Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="features"), trees])
    return fit_trees(stages, inputs.where(settled), known.count())


def score(model: PipelineModel, clean: DataFrame, since: dt.datetime) -> DataFrame:
    """Every reading from ``since`` on with its ``failure_probability``, and the ``label`` that later readings give it."""
    scored = model.transform(forecast_inputs(clean, since))
    return scored.select(*READING, vector_to_array("probability")[1].alias("failure_probability"), "label")


def evaluation(scores: DataFrame) -> DataFrame:
    """One row: the readings scored, those followed by a failure, and the area under the ROC curve.

    The area is null unless there are readings of both kinds.
    """
    area = BinaryClassificationEvaluator(rawPredictionCol="failure_probability").evaluate(scores)
    failing = F.count_if(F.col("label") == 1)
    return scores.agg(
        rows().alias("readings"), failing.alias("failing"), F.when((failing > 0) & (failing < rows()), area).alias("area_under_roc")
    )
