"""Column expressions (all JVM-side built-ins, so they stay inside whole-stage codegen)."""

from tripkit.functions.features import (
    duration_minutes,
    epoch_seconds,
    hour_from_epoch_micros,
    pickup_hour,
    weekday_number,
    whole_seconds_between,
)
from tripkit.functions.labels import trip_category, weekday_name
from tripkit.functions.measures import exact_mean, exact_sum, percent_share

__all__ = [
    "duration_minutes",
    "epoch_seconds",
    "exact_mean",
    "exact_sum",
    "hour_from_epoch_micros",
    "percent_share",
    "pickup_hour",
    "trip_category",
    "weekday_name",
    "weekday_number",
    "whole_seconds_between",
]
