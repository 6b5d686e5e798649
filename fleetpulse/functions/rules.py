"""Anomaly rules and device families."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.schemas import ANOMALY_THRESHOLD_CELSIUS


def anomaly_flag(temperature: Column, threshold: float = ANOMALY_THRESHOLD_CELSIUS) -> Column:
    """Temperature strictly above `threshold`, compared as 32-bit float.

    NaN counts as above (Spark orders NaN above every number); a missing
    temperature is never an anomaly, so the flag is never null.
    """
    return F.coalesce(temperature > F.lit(threshold).cast("float"), F.lit(False))


def rule_flag(rule: Column | str) -> Column:
    """A user rule (a boolean Column or SQL text) as a never-null flag."""
    condition = F.expr(rule) if isinstance(rule, str) else rule
    return F.coalesce(condition, F.lit(False))


def device_kind(device_id: Column) -> Column:
    """Device family from its id: case-sensitive substring test, first match wins."""
    return (
        F.when(device_id.contains("thermostat"), F.lit("thermostat"))
        .when(device_id.contains("motion"), F.lit("motion"))
        .otherwise(F.lit("other"))
    )
