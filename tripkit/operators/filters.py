"""Row filters. Every comparison is strict where stated, and a null fails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions import features as ft


def plausible_condition(distance=0.1, fare=2, minutes=1) -> Column:
    """Distance, fare and duration (from the feature columns) all above their floors."""
    return (F.col("trip_distance") > distance) & (F.col("fare_amount") > fare) & (F.col("duration_min") > minutes)


def filter_plausible_trips(trips: DataFrame, distance=0.1, fare=2, minutes=1) -> DataFrame:
    return trips.filter(plausible_condition(distance, fare, minutes))


def filter_valid_trips(trips: DataFrame, passengers=(1, 6)) -> DataFrame:
    """Positive distance and amount with a passenger count in the inclusive range."""
    lo, hi = passengers
    return trips.filter(
        (F.col("trip_distance") > 0) & (F.col("total_amount") > 0) & F.col("passenger_count").between(lo, hi)
    )


def filter_equals(df: DataFrame, values: dict) -> DataFrame:
    """Exact matches on every named column; a null never matches."""
    cond = None
    for c, v in values.items():
        term = F.col(c) == F.lit(v)
        cond = term if cond is None else cond & term
    return df.filter(cond)


def filter_unmatched(df: DataFrame, name_col: str) -> DataFrame:
    """Rows whose looked-up name is null."""
    return df.filter(F.col(name_col).isNull())


def filter_known_weekday(df: DataFrame, col: str = "pickup_day_of_week") -> DataFrame:
    return df.filter(F.col(col).between(1, 7))


# Ordered quality rules on raw trip columns: (name, passing condition). A null fails.
def quality_rules(pickup: str, dropoff: str, distance=0.1, fare=2, seconds=60):
    return [
        ("distance", F.col("trip_distance") > distance),
        ("fare", F.col("fare_amount") > fare),
        ("duration", ft.whole_seconds_between(F.col(pickup), F.col(dropoff)) > seconds),
    ]


def passes(cond: Column) -> Column:
    """True only when the condition is true (null counts as failing)."""
    return F.coalesce(cond, F.lit(False))
