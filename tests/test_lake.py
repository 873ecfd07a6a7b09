import datetime as dt
import os

import pytest

from tests.rows import trip, trips_df
from tripyard.plans.lake_jobs import backfill_clean_zone, clean_month
from tripyard.sources import fs, lake


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def two_months(spark):
    return trips_df(
        spark,
        [trip(source_month="2024-01"), trip(source_month="2024-01"), trip(source_month="2024-02", fare_amount=-1.0)]
        + [trip(source_month="2024-02", passenger_count=2)],
    )


def test_landing_twice_leaves_one_copy_and_other_months_alone(spark, tmp_path, two_months):
    raw = str(tmp_path / "raw")
    lake.land_raw_month(spark, two_months, raw, "2024-01")
    lake.land_raw_month(spark, two_months, raw, "2024-02")
    before_feb = _rows(lake.read_month(spark, raw, "2024-02"))
    lake.land_raw_month(spark, two_months, raw, "2024-01")
    assert lake.read_month(spark, raw, "2024-01").count() == 2
    assert _rows(lake.read_month(spark, raw, "2024-02")) == before_feb
    assert lake.zone_months(spark, raw) == ["2024-01", "2024-02"]
    assert _rows(lake.read_zone(spark, raw)) == _rows(two_months)


def test_overwrite_refuses_its_own_input_before_deleting(spark, tmp_path, two_months):
    raw = str(tmp_path / "raw")
    lake.land_raw_month(spark, two_months, raw, "2024-01")
    month = lake.read_month(spark, raw, "2024-01")
    with pytest.raises(ValueError):
        lake.write_month(month, raw, "2024-01")
    assert lake.read_month(spark, raw, "2024-01").count() == 2


def test_bad_month_names_are_refused(spark, tmp_path, two_months):
    with pytest.raises(ValueError):
        lake.land_raw_month(spark, two_months, str(tmp_path / "raw"), "2024-1")


def test_clean_month_rerun_and_empty_month(spark, tmp_path, two_months):
    raw, clean = str(tmp_path / "raw"), str(tmp_path / "clean")
    written = {}
    for m in ("2024-01", "2024-02"):
        lake.land_raw_month(spark, two_months, raw, m)
        written[m] = clean_month(spark, raw, clean, m, str(tmp_path / "quarantine"))
    assert written == {"2024-01": {"clean": 2, "quarantine": 0}, "2024-02": {"clean": 1, "quarantine": 1}}
    first = _rows(lake.read_zone(spark, clean))
    clean_month(spark, raw, clean, "2024-02")
    assert _rows(lake.read_zone(spark, clean)) == first
    # A month whose every row now fails becomes empty; the other month is unchanged.
    failing = trips_df(spark, [trip(source_month="2024-02", fare_amount=0.0)])
    lake.land_raw_month(spark, failing, raw, "2024-02")
    clean_month(spark, raw, clean, "2024-02")
    assert lake.read_month(spark, clean, "2024-02").count() == 0
    assert lake.read_month(spark, clean, "2024-01").count() == 2


def test_backfill_redoes_half_written_months_and_skips_complete_ones(spark, tmp_path, two_months):
    raw, clean = str(tmp_path / "raw"), str(tmp_path / "clean")
    for m in ("2024-01", "2024-02"):
        lake.land_raw_month(spark, two_months, raw, m)
    assert backfill_clean_zone(spark, raw, clean) == ["2024-01", "2024-02"]
    expected = _rows(lake.read_zone(spark, clean))
    # Simulate a stop in the middle of writing February: the marker is gone and a stray file is left.
    os.remove(os.path.join(lake.month_path(clean, "2024-02"), "_SUCCESS"))
    fs.write_text(spark, lake.month_path(clean, "2024-02") + "/part-stray.parquet", "partial")
    assert lake.zone_months(spark, clean) == ["2024-01"]
    assert backfill_clean_zone(spark, raw, clean) == ["2024-02"]
    assert _rows(lake.read_zone(spark, clean)) == expected
    assert backfill_clean_zone(spark, raw, clean) == []


def test_describe_schema_reports_stored_names_and_types(spark, tmp_path, two_months):
    raw = str(tmp_path / "raw")
    lake.land_raw_month(spark, two_months, raw, "2024-01")
    rows = lake.describe_schema(lake.read_zone(spark, raw)).collect()
    assert rows[0].position == 1 and rows[0].column_name == "VendorID" and rows[0].data_type == "int"
    assert (rows[1].column_name, rows[1].data_type) == ("tpep_pickup_datetime", "timestamp_ntz")
    assert (rows[-1].column_name, rows[-1].data_type, rows[-1].nullable) == ("source_month", "string", True)
    assert any(r.column_name == "Airport_fee" for r in rows)


def test_preview_orders_and_breaks_ties_by_all_columns(spark):
    t = dt.datetime(2024, 3, 1, 0, 0)
    df = trips_df(spark, [trip(tpep_pickup_datetime=t + dt.timedelta(hours=h), VendorID=v) for h, v in [(2, 1), (0, 2), (0, 1), (1, None)]])
    out = lake.preview_rows(df, 3, ["tpep_pickup_datetime"]).collect()
    assert [(r.tpep_pickup_datetime.hour, r.VendorID) for r in out] == [(0, 1), (0, 2), (1, None)]
    assert lake.preview_rows(df, 10).count() == 4


def test_zone_reads_months_whose_column_types_drift(spark, tmp_path):
    raw = str(tmp_path / "raw")
    jan = trips_df(spark, [trip(source_month="2024-01", passenger_count=2)])
    lake.land_raw_month(spark, jan, raw, "2024-01")
    # February's file stores passenger_count as a double, as a source file might.
    feb = trips_df(spark, [trip(source_month="2024-02")])
    feb = feb.withColumn("passenger_count", feb["passenger_count"].cast("double"))
    lake.land_raw_month(spark, feb, raw, "2024-02")
    assert dict(lake.read_month(spark, raw, "2024-02").dtypes)["passenger_count"] == "double"
    zone = lake.read_zone(spark, raw)
    assert dict(zone.dtypes)["passenger_count"] == "double"  # the type that holds both months' values
    assert sorted((r.source_month, r.passenger_count) for r in zone.collect()) == [("2024-01", 2), ("2024-02", 1)]


def test_one_pass_landing_replaces_only_the_months_it_writes(spark, tmp_path, two_months):
    raw = str(tmp_path / "raw")
    assert lake.land_months(spark, two_months, raw) == ["2024-01", "2024-02"]
    assert lake.land_months(spark, two_months, raw) == ["2024-01", "2024-02"]
    assert _rows(lake.read_zone(spark, raw)) == _rows(two_months)
    march = trips_df(spark, [trip(source_month="2024-03")])
    lake.land_months(spark, march, raw)
    assert lake.zone_months(spark, raw) == ["2024-01", "2024-02", "2024-03"]
    assert lake.read_month(spark, raw, "2024-01").count() == 2


def test_zone_keeps_later_columns_and_fractions(spark, tmp_path):
    raw = str(tmp_path / "raw")
    jan = trips_df(spark, [trip(source_month="2024-01")]).drop("cbd_congestion_fee")
    feb = trips_df(spark, [trip(source_month="2024-02", cbd_congestion_fee=0.75)])
    feb = feb.selectExpr("* EXCEPT (passenger_count)", "1.5D AS passenger_count")
    lake.land_raw_month(spark, jan, raw, "2024-01")
    lake.land_raw_month(spark, feb, raw, "2024-02")
    rows = {r.source_month: (r.passenger_count, r.cbd_congestion_fee) for r in lake.read_zone(spark, raw).collect()}
    assert rows == {"2024-01": (1.0, None), "2024-02": (1.5, 0.75)}


def test_backfill_quarantines_a_month_whose_run_stopped_after_cleaning(spark, tmp_path):
    raw, clean, rejected = (str(tmp_path / name) for name in ("raw", "clean", "rejected"))
    rows = trips_df(spark, [trip(source_month="2024-01"), trip(source_month="2024-01", passenger_count=0)])
    lake.land_raw_month(spark, rows, raw, "2024-01")
    clean_month(spark, raw, clean, "2024-01")  # stopped before its quarantine
    assert backfill_clean_zone(spark, raw, clean, rejected) == ["2024-01"]
    assert lake.read_zone(spark, clean).count() + lake.read_zone(spark, rejected).count() == 2
    assert backfill_clean_zone(spark, raw, clean, rejected) == []
