import datetime as dt

from tests.conftest import plan_text
from tripyard.operators.conform import assign_serial_ids, conform_trips
from tripyard.operators.enrich import enrich_trips
from tripyard.plans import warehouse_jobs as wj
from tripyard.plans.common import clean_trip_records
from tripyard.plans.lake_jobs import source_months
from tripyard.schema import FACT_NAMES
from tripyard.session import checkpoint_root
from tripyard.sources import fs, tables
from tripyard.sources.warehouse import Warehouse
from tests.rows import trip, trips_df


def test_rejected_batch_leaves_table_unchanged(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create()
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "vendor_id int, vendor_name string")
    r = wh.insert_rows("vendor", bad, "b1")
    assert (r.status, r.offered, r.stored) == ("rejected", 2, 0)
    good = spark.createDataFrame([(1, "a"), (2, "b")], "vendor_id int, vendor_name string")
    assert wh.insert_rows("vendor", good, "b2").status == "loaded"
    again = wh.insert_rows("vendor", good, "b3")
    assert (again.status, again.stored) == ("rejected", 2)
    long_name = spark.createDataFrame([(9, "x" * 51)], "vendor_id int, vendor_name string")
    assert wh.insert_rows("vendor", long_name, "b4").status == "rejected"


def test_locations_need_a_stored_borough(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create()
    loc = spark.createDataFrame([(1, "z", "s", 4)], "pulocation_id int, zone_name string, service_zone string, borough_id int")
    assert wh.insert_rows("location_table", loc, "b").status == "rejected"
    wh.insert_rows("borough", spark.createDataFrame([(4, "A")], "borough_id int, borough_name string"), "b")
    assert wh.insert_rows("location_table", loc, "b").status == "loaded"


def test_identical_rows_get_consecutive_ids_after_the_stored_maximum(spark):
    df = conform_trips(trips_df(spark, [trip(), trip()]))
    ids = sorted(r.trip_id for r in assign_serial_ids(df, 11).collect())
    assert ids == [11, 12]


def test_ids_do_not_depend_on_partitioning(spark, small):
    conformed = conform_trips(clean_trip_records(spark, small))
    a = sorted(tuple(r) for r in assign_serial_ids(conformed, 1).collect())
    b = sorted(tuple(r) for r in assign_serial_ids(conformed.repartition(7), 1, num_partitions=3).collect())
    assert a == b
    ids = [r[0] for r in a]
    assert ids == list(range(1, len(ids) + 1))
    # Ids follow pickup time.
    by_id = sorted(a)
    assert all(x[6] <= y[6] for x, y in zip(by_id, by_id[1:]))


def test_resumed_fact_loads_equal_an_uninterrupted_run(spark, small, tmp_path):
    stored = tables.warehouse_trips(spark, small)
    clean = clean_trip_records(spark, small)
    refs = wj.fact_references(spark, small)
    months = source_months(tables.trip_records(spark, small))

    full = Warehouse(spark, str(tmp_path / "full"), stored)
    full.create()
    wj.resume_fact_loads(full, clean, refs, months, str(tmp_path / "q1"))
    expected = sorted(tuple(r) for r in full.read("trips", include_stored=False).collect())

    part = Warehouse(spark, str(tmp_path / "part"), stored)
    part.create()
    wj.resume_fact_loads(part, clean, refs, months[:2], str(tmp_path / "q2"))
    # A stop while writing the third month: its folder exists without a commit marker.
    fs.write_text(spark, part.batch_path("trips", months[2]) + "/part-stray.parquet", "partial")
    assert wj.resume_fact_loads(part, clean, refs, months, str(tmp_path / "q2")) == months[2:]
    assert sorted(tuple(r) for r in part.read("trips", include_stored=False).collect()) == expected
    assert wj.resume_fact_loads(part, clean, refs, months, str(tmp_path / "q2")) == []


def test_monthly_refresh_rerun_adds_nothing(spark, small, tmp_path):
    month = source_months(tables.trip_records(spark, small))[-1]
    first = wj.monthly_warehouse_refresh(spark, small, month, str(tmp_path / "lake"), str(tmp_path / "wh"))
    n = first.count()
    again = wj.monthly_warehouse_refresh(spark, small, month, str(tmp_path / "lake"), str(tmp_path / "wh"))
    assert again.count() == n
    assert again.select("trip_id").distinct().count() == n


def test_loading_a_month_twice_appends_it_twice(spark, small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), tables.warehouse_trips(spark, small))
    wh.create()
    clean = clean_trip_records(spark, small)
    refs = wj.fact_references(spark, small)
    month = source_months(tables.trip_records(spark, small))[0]
    a = wj.load_fact_month(wh, clean, refs, month, str(tmp_path / "q")).count()
    b = wj.load_fact_month(wh, clean, refs, month, str(tmp_path / "q")).count()
    assert a == b and wh.read("trips", include_stored=False).count() == 2 * a


def test_enrich_keeps_every_trip_and_broadcasts_lookups(spark):
    fact = spark.createDataFrame(
        [(1, 1, None, 1, 10, 99, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 5))] ,
        "trip_id bigint, vendor_id int, rate_code_id int, payment_type_id int, pickup_location_id int, "
        "dropoff_location_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz",
    )
    v = spark.createDataFrame([(1, "V")], "vendor_id int, vendor_name string")
    r = spark.createDataFrame([(1, "R")], "rate_code_id int, rate_name string")
    p = spark.createDataFrame([(1, "P")], "payment_type_id int, payment_name string")
    z = spark.createDataFrame([(10, "B", "Z")], "LocationID int, borough string, zone_name string")
    out = enrich_trips(fact, v, r, p, z)
    assert [tuple(x) for x in out.collect()] == [(1, "V", None, "P", "Z", "B", None, None)]
    assert "BroadcastHashJoin" in plan_text(out)


def test_conform_leaves_out_values_that_do_not_fit(spark):
    df = trips_df(spark, [trip(), trip(RatecodeID=3_000_000_000), trip(tip_amount=1e300)])
    out = conform_trips(df)
    assert out.count() == 1 and out.columns == FACT_NAMES


def _refs(spark):
    return [
        ("vendor_id", spark.createDataFrame([(1,), (2,)], "vendor_id int"), "vendor_id"),
        ("pickup_location_id", spark.createDataFrame([(10,), (20,)], "LocationID int"), "LocationID"),
        ("dropoff_location_id", spark.createDataFrame([(10,), (20,)], "LocationID int"), "LocationID"),
    ]


def test_a_month_with_a_value_beyond_its_column_is_rejected_whole(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create()
    month = trips_df(spark, [trip(), trip(RatecodeID=3_000_000_000)])
    out = wj.load_fact_month(wh, month, _refs(spark), "2024-03", str(tmp_path / "q"), batch="2024-03")
    assert out.count() == 0
    assert wh.read("trips").count() == 0
    assert wh.load_status("2024-03") == "rejected"


def test_orphans_go_to_quarantine_with_their_failing_keys(spark, tmp_path):
    from tripyard.sources import lake

    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create()
    month = trips_df(spark, [trip(), trip(VendorID=5), trip(VendorID=None), trip(VendorID=9, DOLocationID=99)])
    out = wj.load_fact_month(wh, month, _refs(spark), "2024-03", str(tmp_path / "q"))
    assert sorted(r.trip_id for r in out.collect()) == [1, 2]
    q = lake.read_month(spark, str(tmp_path / "q"), "2024-03").collect()
    assert sorted(tuple(r.failed_keys) for r in q) == [("vendor_id",), ("vendor_id", "dropoff_location_id")]


def test_a_loaded_month_leaves_no_staged_rows_behind(spark, tmp_path):
    trips = trips_df(spark, [trip(), trip(PULocationID=999)])
    folder = f"{checkpoint_root(spark)}/tripyard"
    before = fs.list_children(spark, folder)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create()
    references = [("pickup_location_id", spark.createDataFrame([(10,)], "id int"), "id")]
    loaded = wj.load_fact_month(wh, trips, references, "2024-03", str(tmp_path / "q"), batch="2024-03")
    assert [r.trip_id for r in loaded.collect()] == [1]
    assert fs.list_children(spark, folder) == before
