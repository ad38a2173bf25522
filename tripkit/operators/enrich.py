"""Attach zone names and time features to trips.

The zone lookup is a dimension of a few hundred rows. Spark broadcasts it as long as its
files are below the session's threshold, and joins by shuffle beyond.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions import features as ft

class ZoneLookup:
    """Zone id to name lookup, reused for every role."""

    def __init__(self, zones: DataFrame, name_col: str = "Zone"):
        self.side = zones.select(
            F.col("LocationID").cast("bigint").alias("_zone_id"), F.col(name_col).alias("_zone_name"))

    def attach(self, trips: DataFrame, id_col: str, out_col: str) -> DataFrame:
        """Left join: a null or unknown id keeps its trip with a null name."""
        key = f"_zone_id_{out_col}"
        side = self.side.withColumnsRenamed({"_zone_id": key, "_zone_name": out_col})
        joined = trips.join(side, trips[id_col].cast("bigint") == side[key], "left")
        return joined.drop(key)

    def attach_roles(self, trips: DataFrame, roles) -> DataFrame:
        for id_col, out_col in roles:
            trips = self.attach(trips, id_col, out_col)
        return trips


PICKUP_DROPOFF = (("PULocationID", "pickup_zone"), ("DOLocationID", "dropoff_zone"))
PICKUP_DROPOFF_NAMES = (("PULocationID", "pickup_zone_name"), ("DOLocationID", "dropoff_zone_name"))


def attach_zone_names(trips: DataFrame, zones: DataFrame, roles=PICKUP_DROPOFF) -> DataFrame:
    return ZoneLookup(zones).attach_roles(trips, roles)


def add_time_features(trips: DataFrame, pickup="tpep_pickup_datetime", dropoff="tpep_dropoff_datetime") -> DataFrame:
    """Add pickup_unix, dropoff_unix, duration_min, pickup_hour, pickup_day_of_week.

    ``pickup``/``dropoff`` are column names or expressions; a null time gives null
    features.
    """
    p = F.col(pickup) if isinstance(pickup, str) else pickup
    d = F.col(dropoff) if isinstance(dropoff, str) else dropoff
    pu = ft.epoch_seconds(p)
    du = ft.epoch_seconds(d)
    return trips.withColumns({
        "pickup_unix": pu,
        "dropoff_unix": du,
        "duration_min": ft.duration_minutes(pu, du),
        "pickup_hour": ft.pickup_hour(p),
        "pickup_day_of_week": ft.weekday_number(p),
    })


def either_fleet_time(kind: str):
    """The trip's own time: the yellow column when present, else the green one."""
    return F.coalesce(F.col(f"tpep_{kind}_datetime"), F.col(f"lpep_{kind}_datetime"))
