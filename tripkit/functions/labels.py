"""Categorical labels derived from trip values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names for day numbers 1 (Sunday) to 7 (Saturday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
UNKNOWN_WEEKDAY = "NA"

# Distance bands in the units the trips are stored in: below 2 is short, 2 to 10
# inclusive is medium, above 10 is long.
SHORT_BELOW, LONG_ABOVE = 2, 10


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def weekday_name(day_number) -> Column:
    """Weekday name for 1..7; any other value, null included, gives ``NA``."""
    n = _col(day_number)
    expr = F.when(n == 1, WEEKDAY_NAMES[0])
    for i, name in enumerate(WEEKDAY_NAMES[1:], start=2):
        expr = expr.when(n == i, name)
    return expr.otherwise(UNKNOWN_WEEKDAY)


def trip_category(distance, short_below=SHORT_BELOW, long_above=LONG_ABOVE) -> Column:
    """``Short``, ``Medium`` or ``Long`` by distance; a null distance stays null."""
    d = _col(distance)
    return (
        F.when(d < short_below, "Short")
        .when(d <= long_above, "Medium")
        .when(d > long_above, "Long")
    )
