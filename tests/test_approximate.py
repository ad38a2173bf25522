"""Approximate and sampling queries, checked against exact answers within their bounds."""

import math
import os
from collections import Counter

import pytest

from tests.oracle import duck
from tripkit.plans import reports
from tripkit.plans.trip_sql import UNIFIED_TRIPS_CTE


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("tables absent")
    return path


def test_fare_quantiles_within_rank_bound(spark, folder):
    sf_small = folder
    got = {r["pickup_zone"]: r for r in reports.zone_fare_quantiles(spark, sf_small).collect()}
    fares, _ = duck(sf_small, f"""WITH {UNIFIED_TRIPS_CTE}
        SELECT z.Zone, list_sort(list(fare_amount)) FROM unified t LEFT JOIN taxi_zones z
        ON t.PULocationID = z.LocationID WHERE fare_amount IS NOT NULL GROUP BY z.Zone""")
    assert len(got) == len(fares)
    for zone, values in fares:
        row = got[zone]
        n = len(values)
        assert row["fares"] == n
        for q, col in ((0.5, "p50_fare"), (0.9, "p90_fare")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_dropoffs_within_five_percent(spark, folder):
    sf_small = folder
    got = {r["pickup_zone"]: r for r in reports.approx_dropoff_zone_count(spark, sf_small).collect()}
    exact, _ = duck(sf_small, f"""WITH {UNIFIED_TRIPS_CTE}
        SELECT pz.Zone, COUNT(DISTINCT dz.Zone), COUNT(*) FROM unified t
        LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
        LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID GROUP BY pz.Zone""")
    assert len(got) == len(exact)
    for zone, distinct, trips in exact:
        assert got[zone]["trips"] == trips
        assert abs(got[zone]["distinct_dropoffs"] - distinct) <= 0.05 * distinct


def test_sample_is_a_sub_bag(spark, sf_small):
    rows = [tuple(r) for r in reports.sample_trips(spark, sf_small).collect()]
    assert len(rows) == 100
    whole = Counter(tuple(r) for r in spark.read.parquet(f"{sf_small}/yellow_trips.parquet").collect())
    assert all(whole[r] >= c for r, c in Counter(rows).items())
