"""Correcting, withdrawing and releasing months, with a stop before any write."""

import pytest
from pyspark.sql import functions as F

from tests.rows import trip, trips_df
from tripyard.plans import month_changes as mc
from tripyard.plans import warehouse_jobs as wj
from tripyard.schema import FACT_NAMES
from tripyard.sources import fs, lake
from tripyard.sources import warehouse as wh
from tripyard.sources.warehouse import Warehouse, create_catalog_tables


class Stopped(Exception):
    pass


def with_stops(monkeypatch, job):
    """Run a job again and again; each run is stopped one write later than the one before."""
    for allowed in range(100):
        writes = iter(range(allowed))

        def guarded(write):
            def run(*args):
                if next(writes, None) is None:
                    raise Stopped
                return write(*args)

            return run

        with monkeypatch.context() as patch:
            patch.setattr(fs, "write_text", guarded(fs.write_text))
            both = guarded(lake.overwrite_parquet)
            patch.setattr(lake, "overwrite_parquet", both)
            patch.setattr(wh, "overwrite_parquet", both)
            try:
                return job(), allowed
            except Stopped:
                continue
    raise AssertionError("the job never ends")


def references(spark, vendors=(1, 2), zones=(10, 20)):
    known = lambda name, values: spark.createDataFrame([(v,) for v in values], f"{name} int")
    return [
        ("vendor_id", known("vendor_id", vendors), "vendor_id"),
        ("pickup_location_id", known("LocationID", zones), "LocationID"),
        ("dropoff_location_id", known("LocationID", zones), "LocationID"),
    ]


@pytest.fixture
def loaded(spark, tmp_path):
    """Two months with equal trips, one orphan each."""
    rows = [trip(source_month=m, **c) for m in ("2024-01", "2024-02") for c in ({}, {}, {"tip_amount": 1.0}, {"VendorID": 5})]
    trips = trips_df(spark, [*rows, trip(source_month="2024-02", VendorID=5, DOLocationID=99)])
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.create()
    wj.resume_fact_loads(warehouse, trips, references(spark), ["2024-01", "2024-02"], str(tmp_path / "lake/quarantine"))
    return warehouse, trips, str(tmp_path / "lake")


def ids(warehouse):
    return sorted((r.trip_id, r.tip_amount) for r in warehouse.read("trips").collect())


LATER_MONTH = [(4, 1.0), (5, 2.0), (6, 2.0)]


def test_corrected_month_takes_the_place_of_the_old_one(spark, loaded, monkeypatch):
    warehouse, trips, folder = loaded
    assert ids(warehouse) == [(1, 1.0), (2, 2.0), (3, 2.0), *LATER_MONTH]
    corrected = trips.where("source_month = '2024-01'").distinct()
    job = lambda: mc.replace_fact_month(warehouse, corrected, references(spark), "2024-01", folder, "second")
    status, writes = with_stops(monkeypatch, job)
    assert status == "loaded" and writes >= 4
    assert ids(warehouse) == [*LATER_MONTH, (7, 1.0), (8, 2.0)]
    assert lake.read_month(spark, f"{folder}/raw", "2024-01").count() == corrected.count() == 3
    assert lake.read_month(spark, f"{folder}/quarantine", "2024-01").count() == 1
    # The same delivery again changes nothing, and neither does the regular load.
    assert job() == "loaded"
    assert wj.resume_fact_loads(warehouse, trips, references(spark), ["2024-01"], f"{folder}/quarantine") == []
    assert ids(warehouse) == [*LATER_MONTH, (7, 1.0), (8, 2.0)]


def test_rejected_correction_leaves_the_old_month(spark, loaded):
    warehouse, trips, folder = loaded
    before = ids(warehouse)
    wrong = trips_df(spark, [trip(source_month="2024-01", RatecodeID=3_000_000_000)])
    assert mc.replace_fact_month(warehouse, wrong, references(spark), "2024-01", folder, "wrong") == "rejected"
    assert ids(warehouse) == before and not lake.zone_months(spark, f"{folder}/raw")
    assert lake.read_month(spark, f"{folder}/quarantine", "2024-01").count() == 1


def test_withdrawn_ids_are_never_given_again(spark, loaded, monkeypatch):
    warehouse, trips, folder = loaded
    with_stops(monkeypatch, lambda: mc.withdraw_fact_month(warehouse, "2024-02", folder))
    assert ids(warehouse) == [(1, 1.0), (2, 2.0), (3, 2.0)]
    assert lake.zone_months(spark, f"{folder}/quarantine") == ["2024-01"]
    mc.withdraw_fact_month(warehouse, "2024-02", folder)
    mc.withdraw_fact_month(warehouse, "2023-05", folder)
    job = lambda: mc.load_returned_month(warehouse, trips, references(spark), "2024-02", folder)
    with_stops(monkeypatch, job)
    assert ids(warehouse) == [(1, 1.0), (2, 2.0), (3, 2.0), (7, 1.0), (8, 2.0), (9, 2.0)]


def test_orphans_are_released_once(spark, loaded, monkeypatch):
    warehouse, _, folder = loaded
    quarantine = f"{folder}/quarantine"
    assert mc.release_quarantined_trips(warehouse, references(spark), quarantine).count() == 0
    now = references(spark, vendors=(1, 2, 5))
    released, writes = with_stops(monkeypatch, lambda: mc.release_quarantined_trips(warehouse, now, quarantine))
    assert sorted(r.trip_id for r in released.collect()) == [7, 8] and writes >= 6
    assert sorted(r.trip_id for r in warehouse.read("trips").collect()) == list(range(1, 9))
    left = lake.read_zone(spark, quarantine).collect()
    assert [(r.source_month, r.failed_keys) for r in left] == [("2024-02", ["dropoff_location_id"])]
    assert mc.release_quarantined_trips(warehouse, now, quarantine).count() == 0
    # A released trip belongs to its month and leaves with it.
    mc.withdraw_fact_month(warehouse, "2024-01", folder)
    left = sorted(r.trip_id for r in warehouse.read("trips").collect())
    assert left in ([4, 5, 6, 7], [4, 5, 6, 8])  # equal trips share the order of their months


def test_sql_inserts_are_checked_and_counted(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.create()
    create_catalog_tables(spark, "by_sql", warehouse.root)
    spark.sql("INSERT INTO by_sql.vendor VALUES (1, 'unchecked', 'by-hand')")
    again = warehouse.run_insert("INSERT INTO vendor VALUES (1, 'again')")
    assert (again.status, again.stored) == ("rejected", 1)
    assert warehouse.run_insert("insert into by_sql.Vendor (vendor_name, vendor_id)\nSELECT 'b', 2 UNION ALL SELECT 'c', 3").stored == 3
    assert warehouse.run_insert(f"INSERT INTO vendor VALUES (4, '{'x' * 51}')").status == "rejected"
    create_catalog_tables(spark, "by_sql", warehouse.root)
    assert spark.table("by_sql.vendor").count() == 3
    # Trips without ids are numbered; their vendor must be stored.
    columns = "vendor_id, pickup_datetime"
    for vendor, status in ((3, "loaded"), (9, "rejected"), (1, "loaded")):
        statement = f"INSERT INTO trips ({columns}) VALUES ({vendor}, timestamp_ntz'2024-01-01 00:00:00')"
        assert warehouse.run_insert(statement).status == status
    rows = warehouse.read("trips").select("trip_id", "vendor_id", F.col(FACT_NAMES[-1]).alias("fee")).collect()
    assert sorted(map(tuple, rows)) == [(1, 3, None), (2, 1, None)]
    for wrong in ("INSERT INTO nowhere VALUES (1)", "DELETE FROM vendor", "INSERT INTO vendor VALUES (1)"):
        with pytest.raises(ValueError):
            warehouse.run_insert(wrong)
