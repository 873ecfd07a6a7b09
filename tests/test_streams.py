from tripyard.plans.lake_jobs import backfill_clean_zone, source_months
from tripyard.plans import warehouse_jobs as wj
from tripyard.sources import lake, tables
from tripyard.sources.warehouse import Warehouse
from tripyard.streaming import trip_stream as ts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restarted_clean_stream_equals_backfill(spark, small, tmp_path):
    trips = tables.trip_records(spark, small)
    months = source_months(trips)
    raw, out, ck = str(tmp_path / "raw"), str(tmp_path / "clean"), str(tmp_path / "ck")
    for m in months[:3]:
        lake.land_raw_month(spark, trips, raw, m)
    ts.stream_clean_trips(spark, raw, out, ck)
    # The job stops; more files arrive; the job starts again from its checkpoint.
    for m in months[3:]:
        lake.land_raw_month(spark, trips, raw, m)
    ts.stream_clean_trips(spark, raw, out, ck)
    ts.stream_clean_trips(spark, raw, out, ck)
    backfill_clean_zone(spark, raw, str(tmp_path / "batch-clean"))
    assert _rows(ts.read_stream_zone(spark, out)) == _rows(lake.read_zone(spark, str(tmp_path / "batch-clean")))


def test_restarted_fact_stream_never_repeats_or_reuses_ids(spark, small, tmp_path):
    trips = tables.trip_records(spark, small)
    months = source_months(trips)
    raw = str(tmp_path / "raw")
    wh = Warehouse(spark, str(tmp_path / "wh"), tables.warehouse_trips(spark, small))
    wh.create()
    refs = wj.fact_references(spark, small)
    for m in months[:2]:
        lake.land_raw_month(spark, trips, raw, m)
    ts.stream_fact_append(spark, raw, wh, refs, str(tmp_path / "q"), str(tmp_path / "ck"))
    for m in months[2:]:
        lake.land_raw_month(spark, trips, raw, m)
    ts.stream_fact_append(spark, raw, wh, refs, str(tmp_path / "q"), str(tmp_path / "ck"))
    appended = wh.read("trips", include_stored=False)
    ids = sorted(r.trip_id for r in appended.select("trip_id").collect())
    start = wh.stored_trips.agg({"trip_id": "max"}).first()[0] + 1
    assert ids == list(range(start, start + len(ids)))
    batch = Warehouse(spark, str(tmp_path / "wh2"), tables.warehouse_trips(spark, small))
    batch.create()
    wj.resume_fact_loads(batch, wj.clean_trip_records(spark, small), refs, months, str(tmp_path / "q2"))
    def strip(df):
        return sorted(tuple(r)[1:] for r in df.collect())

    assert strip(appended) == strip(batch.read("trips", include_stored=False))


def test_dedupe_stream_passes_each_row_once_across_restarts(spark, odd, tmp_path):
    trips = tables.trip_records(spark, odd)
    months = source_months(trips)
    raw, out, ck = str(tmp_path / "raw"), str(tmp_path / "distinct"), str(tmp_path / "ck")
    for m in months[:3]:
        lake.land_raw_month(spark, trips, raw, m)
    ts.stream_dedupe_trips(spark, raw, out, ck)
    for m in months[3:]:
        lake.land_raw_month(spark, trips, raw, m)
    ts.stream_dedupe_trips(spark, raw, out, ck)
    got = ts.read_stream_zone(spark, out)
    assert got.count() == trips.distinct().count() == got.distinct().count()


def test_restarted_aggregate_streams_equal_the_whole_stream(spark, odd, tmp_path):
    from tests.duckdb_check import assert_same_rows
    from tripyard.plans.common import pickup_zone_labels
    from tripyard.plans.stream_jobs import HOURLY_PICKUPS_BY_BOROUGH_SQL, RUNNING_REVENUE_BY_VENDOR_SQL

    trips = tables.trip_records(spark, odd)
    months = source_months(trips)
    raw = str(tmp_path / "raw")
    labels = pickup_zone_labels(spark, odd)
    for part in (months[:3], months[3:]):
        for m in part:
            lake.land_raw_month(spark, trips, raw, m)
        ts.stream_hourly_pickups_by_borough(spark, raw, labels, str(tmp_path / "hourly"), str(tmp_path / "ck-h"))
        ts.stream_running_revenue_by_vendor(spark, raw, str(tmp_path / "vendor"), str(tmp_path / "ck-v"))
    hourly = ts.hourly_pickups_in_span(spark, str(tmp_path / "hourly")).select("window_start", "pickup_borough", "trips")
    assert_same_rows(hourly, odd, HOURLY_PICKUPS_BY_BOROUGH_SQL)
    vendor = spark.read.parquet(str(tmp_path / "vendor")).select("vendor_id", "trips", "total_amount_sum")
    assert_same_rows(vendor, odd, RUNNING_REVENUE_BY_VENDOR_SQL)


def test_clean_stream_runs_continuously_and_picks_up_new_files(spark, small, tmp_path):
    trips = tables.trip_records(spark, small)
    months = source_months(trips)
    raw, out, ck = str(tmp_path / "raw"), str(tmp_path / "clean"), str(tmp_path / "ck")
    lake.land_raw_month(spark, trips, raw, months[0])
    q = ts.stream_clean_trips(spark, raw, out, ck, processing_time="1 second", wait=False)
    try:
        q.processAllAvailable()
        first = ts.read_stream_zone(spark, out).count()
        lake.land_raw_month(spark, trips, raw, months[1])
        q.processAllAvailable()
        both = ts.read_stream_zone(spark, out).count()
    finally:
        q.stop()
    from tripyard.operators.cleaning import clean_trips

    assert first == clean_trips(trips.where(trips.source_month == months[0])).count()
    assert both == clean_trips(trips.where(trips.source_month.isin(months[:2]))).count()


def test_month_that_lands_again_is_counted_once_by_every_stream(spark, small, tmp_path):
    from tripyard.plans.common import pickup_zone_labels

    trips = tables.trip_records(spark, small)
    months = source_months(trips)[:2]
    raw, at = str(tmp_path / "raw"), lambda name: str(tmp_path / name)
    labels, refs = pickup_zone_labels(spark, small), wj.fact_references(spark, small)
    warehouse = Warehouse(spark, at("wh"), tables.warehouse_trips(spark, small))
    warehouse.create()

    def drain():
        ts.stream_clean_trips(spark, raw, at("clean"), at("ck-clean"))
        ts.stream_dedupe_trips(spark, raw, at("distinct"), at("ck-distinct"))
        ts.stream_running_revenue_by_vendor(spark, raw, at("vendor"), at("ck-vendor"))
        ts.stream_zone_last_seen(spark, raw, at("seen"), at("ck-seen"))
        ts.stream_hourly_pickups_by_borough(spark, raw, labels, at("hourly"), at("ck-hourly"))
        ts.stream_fact_append(spark, raw, warehouse, refs, at("orphans"), at("ck-fact"))
        facts = warehouse.read("trips")
        assert facts.count() == facts.select("trip_id").distinct().count()
        zones = [ts.read_stream_zone(spark, at(name)) for name in ("clean", "distinct")]
        totals = [spark.read.parquet(at(name)) for name in ("vendor", "seen")]
        results = [*zones, *totals, ts.hourly_pickups_in_span(spark, at("hourly")), facts.drop("trip_id")]
        return [sorted(map(str, df.collect())) for df in results]

    for month in months:
        lake.land_raw_month(spark, trips, raw, month)
    once = drain()
    lake.land_raw_month(spark, trips, raw, months[0])
    assert all(once) and drain() == once


def test_interleaved_files_of_all_months_lose_no_row(spark, small, tmp_path):
    trips = tables.trip_records(spark, small)
    raw, out, ck = (str(tmp_path / name) for name in ("raw", "distinct", "ck"))
    lake.land_months(spark, trips.repartition(20), raw)
    ts.stream_dedupe_trips(spark, raw, out, ck)
    assert ts.read_stream_zone(spark, out).count() == trips.distinct().count()


def test_hourly_span_includes_a_delivered_month_without_clean_trips(spark, small, tmp_path):
    from tripyard.plans.common import pickup_zone_labels

    trips = tables.trip_records(spark, small)
    first, second = source_months(trips)[:2]
    # Trips of the second month's file that began in it are invalid; those in the first month's file are late by a month.
    rows = trips.where(trips.source_month == first).limit(5).selectExpr(
        "* EXCEPT (passenger_count, trip_distance, fare_amount, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime)",
        "1L AS passenger_count", "1D AS trip_distance", "5D AS fare_amount", "6D AS total_amount",
        f"to_timestamp_ntz('{second}-03 10:00:00') AS tpep_pickup_datetime",
        f"to_timestamp_ntz('{second}-03 10:09:00') AS tpep_dropoff_datetime",
    ).select(trips.columns)
    lake.land_raw_month(spark, rows, str(tmp_path / "raw"), first)
    invalid = rows.selectExpr("* EXCEPT (source_month, fare_amount)", "0D AS fare_amount", f"'{second}' AS source_month")
    lake.land_raw_month(spark, invalid.select(trips.columns), str(tmp_path / "raw"), second)
    out = str(tmp_path / "hourly")
    ts.stream_hourly_pickups_by_borough(spark, str(tmp_path / "raw"), pickup_zone_labels(spark, small), out, str(tmp_path / "ck"))
    assert ts.hourly_pickups_in_span(spark, out).agg({"trips": "sum"}).first()[0] == 5


def test_fact_stream_quarantines_every_orphan(spark, odd, tmp_path):
    from tripyard.operators.conform import conform_trips
    from tripyard.plans.common import clean_trip_records

    trips = tables.trip_records(spark, odd)
    raw = str(tmp_path / "raw")
    for m in source_months(trips):
        lake.land_raw_month(spark, trips, raw, m)
    wh = Warehouse(spark, str(tmp_path / "wh"), tables.warehouse_trips(spark, odd))
    wh.create()
    ts.stream_fact_append(spark, raw, wh, wj.fact_references(spark, odd), str(tmp_path / "q"), str(tmp_path / "ck"))
    appended = wh.read("trips", include_stored=False).count()
    orphans = spark.read.parquet(str(tmp_path / "q"))
    assert appended + orphans.count() == conform_trips(clean_trip_records(spark, odd)).count()
    assert orphans.where("size(failed_keys) = 0").count() == 0


def test_second_fact_stream_with_its_own_checkpoint_loses_nothing(spark, small, tmp_path):
    trips = tables.trip_records(spark, small)
    warehouse = Warehouse(spark, str(tmp_path / "wh"), tables.warehouse_trips(spark, small))
    warehouse.create()
    counts = []
    for k, month in enumerate(source_months(trips)[:2]):
        lake.land_raw_month(spark, trips, str(tmp_path / f"raw{k}"), month)
        refs = wj.fact_references(spark, small)
        ts.stream_fact_append(spark, str(tmp_path / f"raw{k}"), warehouse, refs, str(tmp_path / "q"), str(tmp_path / f"ck{k}"))
        counts.append(warehouse.read("trips", include_stored=False).count())
    assert 0 < counts[0] < counts[1]


def test_dedupe_stream_keeps_an_old_month_that_comes_late(spark, small, tmp_path):
    trips = tables.trip_records(spark, small)
    raw, out, ck = (str(tmp_path / name) for name in ("raw", "distinct", "ck"))
    months = source_months(trips)[:3]
    for month in reversed(months):
        lake.land_raw_month(spark, trips, raw, month)
        ts.stream_dedupe_trips(spark, raw, out, ck)
    assert ts.read_stream_zone(spark, out).count() == trips.where(trips.source_month.isin(months)).distinct().count()
