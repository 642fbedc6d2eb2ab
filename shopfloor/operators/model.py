"""Machine failure classifier trained on the feature rows of clean events.

A Spark ML pipeline: the product class is one-hot encoded, two physical
interactions are added (mechanical power, torque times rpm, and strain, tool
wear times torque), and gradient-boosted trees learn the failure label.
Training and scoring are distributed; the model is saved so later jobs can
score without retraining. Status columns and the failure type are never
inputs: they restate or follow from the label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASUREMENTS = ["air_temperature", "process_temperature", "temperature_delta", "rpm", "torque", "tool_wear"]
DERIVED = ("power", "strain")


def derived_inputs() -> dict[str, F.Column]:
    """Mechanical power (torque times rpm) and strain (tool wear times torque)."""
    return {
        "power": F.col("torque") * F.col("rpm"),
        "strain": F.col("tool_wear") * F.col("torque"),
    }
LABEL = "machine_failure"
#: Training rows of one task. The trees keep each in memory as some 350 bytes and read them all in every pass.
ROWS_PER_TASK = 500_000


def model_inputs(df: DataFrame) -> DataFrame:
    """Numeric inputs as doubles plus the derived interactions."""
    cast = {c: F.col(c).cast("double") for c in MEASUREMENTS}
    return df.withColumns(cast).withColumns(derived_inputs())


def complete_rows(df: DataFrame, allow_nan: bool = False) -> DataFrame:
    """Rows whose product class and measurements are all present (and, unless
    ``allow_nan``, not NaN)."""
    cond = F.col("product_type").isNotNull()
    for c in MEASUREMENTS:
        cond = cond & F.col(c).isNotNull()
        if not allow_nan:
            cond = cond & ~F.isnan(F.col(c).cast("double"))
    return df.filter(cond)


def training_rows(features: DataFrame) -> DataFrame:
    """Feature rows usable for training: a 0/1 label and complete inputs."""
    labelled = features.filter(F.col(LABEL).isin(0, 1)).withColumn("label", F.col(LABEL).cast("double"))
    return model_inputs(complete_rows(labelled))


def pipeline(max_iter: int = 10, max_depth: int = 5, step_size: float = 0.3, seed: int = 17) -> Pipeline:
    """Ten boosting rounds of depth-5 trees: each round is a few passes over the
    training rows, so the round count sets the training cost."""
    indexer = StringIndexer(inputCol="product_type", outputCol="product_index", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["product_index"], outputCols=["product_vec"], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["product_vec", *MEASUREMENTS, *DERIVED], outputCol="features", handleInvalid="keep"
    )
    gbt = GBTClassifier(
        labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, stepSize=step_size, seed=seed
    )
    return Pipeline(stages=[indexer, encoder, assembler, gbt])


def fit_trees(pipeline: Pipeline, training: DataFrame, count: int) -> PipelineModel:
    """Fit ``pipeline``, whose last stage learns from ``features`` and ``label``, to ``training``, which has ``count`` rows at most.

    The splits of a large table hold more rows the larger it is, so the finished inputs are dealt
    out anew. Those of a table that is small enough for one task stay where they are.
    """
    *first, trees = pipeline.getStages()
    prepared = Pipeline(stages=first).fit(training)
    inputs = prepared.transform(training).select("features", "label")
    if count > ROWS_PER_TASK:
        inputs = inputs.repartition(max(-(-count // ROWS_PER_TASK), training.sparkSession.sparkContext.defaultParallelism))
    return PipelineModel([*prepared.stages, trees.fit(inputs)])


def train(features: DataFrame, **params) -> PipelineModel:
    """Fit the classifier on the training rows of ``features``."""
    training = training_rows(features)
    return fit_trees(pipeline(**params), training, training.count())


def score(model: PipelineModel, events: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``failure_probability`` in [0, 1] for every row with
    all inputs present; a NaN input is passed to the trees as is."""
    scored = model.transform(model_inputs(complete_rows(events, allow_nan=True)))
    return scored.select(*keep, vector_to_array("probability")[1].alias("failure_probability"))
