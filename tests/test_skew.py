"""Skewed input (made up for the test): a third of the rows are copies of one trip
and a third of the pickups fall in one zone."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.rows import T0, trip, trips_df
from tripyard.operators.conform import assign_serial_ids, conform_trips
from tripyard.plans import zones


def _skewed_rows(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = [trip() for _ in range(n // 2)]  # one trip repeated n/2 times
    for i in range(n - len(rows)):
        zone = 132 if i % 3 == 0 else rnd.randint(1, 265)
        t = T0 + dt.timedelta(seconds=rnd.randint(0, 20 * 86400))
        rows.append(trip(PULocationID=zone, tpep_pickup_datetime=t, tpep_dropoff_datetime=t + dt.timedelta(minutes=9),
                         fare_amount=float(rnd.randint(3, 90)), source_month="2024-03"))
    return rows


def test_copies_of_one_row_spread_over_the_id_ranges(spark):
    df = conform_trips(trips_df(spark, _skewed_rows()))
    out = assign_serial_ids(df, 1, num_partitions=8)
    ids = sorted(r.trip_id for r in out.select("trip_id").collect())
    assert ids == list(range(1, 3001))
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 2 * 3000 / 8


def test_idle_gaps_on_a_hot_zone_match_a_direct_computation(spark, tmp_path):
    rows = _skewed_rows()
    root = str(tmp_path)
    trips_df(spark, rows).write.parquet(f"{root}/trip_records.parquet")
    got = {r.PULocationID: (r.pickups, r.max_gap_seconds, r.gap_start) for r in zones.longest_idle_gap_per_zone(spark, root).collect()}
    by_zone = {}
    for r in trips_df(spark, rows).collect():
        by_zone.setdefault(r.PULocationID, []).append(r.tpep_pickup_datetime)
    for z, ts in by_zone.items():
        ts.sort()
        if len(ts) == 1:
            assert got[z] == (1, None, None)
            continue
        gaps = [(int((b - a).total_seconds()), a) for a, b in zip(ts, ts[1:])]
        best = max(g for g, _ in gaps)
        start = min(a for g, a in gaps if g == best)
        assert got[z] == (len(ts), best, start), z
