"""Quality rules, status labels and failure-flag decoding as Column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from shopfloor.schema import EVENT_FIELDS
from shopfloor.settings import (
    FAILED,
    FAILURE_FLAGS,
    HEALTHY,
    MONITOR,
    NO_FAILURE,
    QUALITY_LABELS,
    REPLACE_SOON,
    RUNNING,
    QualityThresholds,
    StatusThresholds,
)

Rule = tuple[str, Callable[[], Column]]


def quality_rules(t: QualityThresholds = QualityThresholds()) -> list[Rule]:
    """Ordered (label, condition) pairs; the first condition that holds names the defect.

    A null measurement makes its condition unknown, so the row passes that
    rule. NaN sorts above every number in Spark: it passes the torque rule and
    fails both temperature ranges.
    """
    conditions = [
        lambda: F.col("machine_id").isNull(),
        lambda: F.col("event_time").isNull(),
        lambda: F.col("rpm") <= t.min_rpm_exclusive,
        lambda: F.col("torque") <= t.min_torque_exclusive,
        lambda: F.col("tool_wear") < t.min_tool_wear,
        lambda: ~F.col("air_temperature").between(t.temperature_low, t.temperature_high),
        lambda: ~F.col("process_temperature").between(t.temperature_low, t.temperature_high),
    ]
    return list(zip(QUALITY_LABELS, conditions, strict=True))


KNOWN_FAILURE_TYPES = tuple(label for _, label in FAILURE_FLAGS) + (NO_FAILURE,)


def optional_rules() -> list[Rule]:
    """Two stricter checks, off by default; append them to :func:`quality_rules`.

    They reject rows with any event field missing (null, or NaN in a measurement)
    and rows whose failure type is not exactly one of KNOWN_FAILURE_TYPES.
    """

    def missing(field: StructField) -> Column:
        value = F.col(field.name)
        return value.isNull() | F.isnan(value) if isinstance(field.dataType, DoubleType) else value.isNull()

    return [
        ("Missing Value", lambda: reduce(Column.__or__, map(missing, EVENT_FIELDS))),
        ("Unknown Failure Type", lambda: ~F.col("failure_type").isin(*KNOWN_FAILURE_TYPES)),
    ]


def quality_reason(rules: list[Rule] | None = None) -> Column:
    """Label of the first rule that holds, or null for a valid row."""
    rules = rules if rules is not None else quality_rules()
    expr = None
    for label, cond in rules:
        expr = F.when(cond(), F.lit(label)) if expr is None else expr.when(cond(), F.lit(label))
    return expr


def valid_condition(rules: list[Rule] | None = None) -> Column:
    """True exactly when no rule holds (the complement of a non-null reason)."""
    rules = rules if rules is not None else quality_rules()
    cond = F.lit(True)
    for _, rule in rules:
        cond = cond & ~F.coalesce(rule(), F.lit(False))
    return cond


def maintenance_status(tool_wear: Column, t: StatusThresholds = StatusThresholds()) -> Column:
    """Wear band: healthy, monitor, or replace soon (unknown wear included)."""
    return (
        F.when(tool_wear < t.healthy_below, F.lit(HEALTHY))
        .when(tool_wear < t.monitor_below, F.lit(MONITOR))
        .otherwise(F.lit(REPLACE_SOON))
    )


def machine_status(machine_failure: Column) -> Column:
    """FAILED for a failure flag of exactly 1, RUNNING otherwise (null included)."""
    return F.when(machine_failure == 1, F.lit(FAILED)).otherwise(F.lit(RUNNING))


def failure_type_from_flags() -> Column:
    """Failure type named by the first sensor flag equal to 1, else NONE."""
    expr = None
    for flag, label in FAILURE_FLAGS:
        cond = F.col(flag) == 1
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(NO_FAILURE))
