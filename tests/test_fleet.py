"""Fleet reports against plain simulations, with a third of all trips on one route."""

import datetime as dt
import random
from collections import defaultdict

from tests.rows import T0, trip, trips_df
from tripyard.plans import fleet


def made_up_trips(n=400):
    draw = random.Random(6)
    rows = []
    for k in range(n):
        start = T0 + dt.timedelta(seconds=60 * draw.randint(0, 3000))
        zones = (10, 20) if k % 3 == 0 else (draw.choice([10, 20, 30, None]), draw.choice([10, 20, 30, None]))
        end = start + dt.timedelta(seconds=60 * draw.choice([1, 5, 30, 200]))
        vendor = draw.choice([1, 1, 1, 2, None])
        rows.append(trip(VendorID=vendor, tpep_pickup_datetime=start, tpep_dropoff_datetime=end, PULocationID=zones[0], DOLocationID=zones[1], tip_amount=float(k)))
    return rows


def written(spark, tmp_path):
    rows = made_up_trips()
    trips_df(spark, rows + rows[:50]).write.parquet(str(tmp_path / "trip_records.parquet"))
    return str(tmp_path), rows


def test_pickups_take_the_cab_emptied_last(spark, tmp_path):
    root, rows = written(spark, tmp_path)
    events = [(r[2], 0, r[8]) for r in rows] + [(r[1], 1, r[7]) for r in rows]
    waiting, waits = defaultdict(list), defaultdict(list)
    for at, is_pickup, zone in sorted((e for e in events if e[2]), key=lambda e: e[:2]):
        cabs = waiting[zone] = [c for c in waiting[zone] if (at - c).total_seconds() <= 3600]
        if not is_pickup:
            cabs.append(at)
        elif cabs:
            waits[zone].append((at - cabs.pop()).total_seconds())
    got = {r["zone_id"]: r for r in fleet.match_empty_cabs(spark, root).collect()}
    assert got.keys() == {10, 20, 30}
    for zone, row in got.items():
        assert row["reused"] == len(waits[zone]) > 0
        assert abs(row["mean_wait_seconds"] - sum(waits[zone]) / len(waits[zone])) < 1e-6
        assert (row["pickups"], row["dropoffs"]) == (sum(r[7] == zone for r in rows), sum(r[8] == zone for r in rows))


def test_peaks_and_shared_routes(spark, tmp_path):
    root, rows = written(spark, tmp_path)
    for row in fleet.peak_trips_in_progress(spark, root).collect():
        own = [r for r in rows if r[0] == row["vendor_id"]]
        under_way = {r[1]: sum(o[1] <= r[1] < o[2] for o in own) for r in own}
        peak = max(under_way.values())
        first = min(at for at, n in under_way.items() if n == peak)
        assert (row["trips"], row["peak_trips"], row["peak_start"]) == (len(own), peak, first)
    for row in fleet.shareable_trips_by_zone(spark, root).collect():
        own = [r for r in rows if r[7] == row["PULocationID"]]
        close = lambda a, b: a is not b and a[8] == b[8] and abs(a[1] - b[1]).total_seconds() <= 300
        shareable = sum(None not in (a[7], a[8]) and any(close(a, b) for b in own) for a in own)
        assert (row["trips"], row["shareable"]) == (len(own), shareable)
