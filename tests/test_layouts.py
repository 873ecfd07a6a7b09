import datetime as dt

import pytest

from tests.rows import trip, trips_df
from tripyard.plans.stored_totals import read_daily_totals, refresh_daily_totals
from tripyard.sources import lake
from tripyard.sources.layouts import common_layout, in_layout, read_monthly_files


def test_common_layout_does_not_depend_on_the_order_of_files(spark):
    kinds = ["a int, Fee double, at timestamp", "A double, fee float, at timestamp_ntz, extra string", "b bigint, FEE int"]
    schemas = [spark.createDataFrame([], k).schema for k in kinds]
    layout = spark.createDataFrame([], "b int, a int").schema
    found = common_layout(schemas, layout)
    assert found == common_layout(schemas[::-1], layout)
    assert found.simpleString() == "struct<b:int,a:int,at:timestamp_ntz,extra:string,FEE:double>"


def test_values_move_to_their_new_type_or_fail(spark):
    old = spark.createDataFrame([(7.0, 1), (float("nan"), 2)], "PULocationID double, n int")
    layout = spark.createDataFrame([], "pulocationid int, missing string").schema
    assert [tuple(r) for r in in_layout(old, layout).collect()] == [(7, None), (None, None)]
    with pytest.raises(Exception):
        in_layout(spark.createDataFrame([(1e12,)], "pulocationid double"), layout).collect()


def test_files_and_zones_of_drifting_months_are_read(spark, tmp_path):
    new = trips_df(spark, [trip(Airport_fee=1.5)])
    old = trips_df(spark, [trip(Airport_fee=2.5)]).drop("cbd_congestion_fee").withColumnRenamed("Airport_fee", "airport_fee")
    old = old.withColumn("PULocationID", old.PULocationID.cast("double"))
    paths = []
    for month, rows in (("2023-07", old), ("2024-03", new)):
        paths.append(str(tmp_path / f"trips_{month}.parquet"))
        rows.drop("source_month").write.parquet(paths[-1])
        lake.land_raw_month(spark, paths[-1], str(tmp_path / "raw"), month)
    for found in (read_monthly_files(spark, paths), read_monthly_files(spark, paths[::-1])):
        assert found.dtypes == new.dtypes
        assert sorted((r.source_month, r.Airport_fee, r.cbd_congestion_fee) for r in found.collect()) == [("2023-07", 2.5, None), ("2024-03", 1.5, 0.0)]
    zone = lake.read_zone(spark, str(tmp_path / "raw"))
    assert sorted((r.source_month, r["Airport_fee"], r.PULocationID) for r in zone.collect()) == [("2023-07", 2.5, 10.0), ("2024-03", 1.5, 10.0)]


def test_daily_totals_follow_the_latest_version_of_each_file(spark, tmp_path):
    root = str(tmp_path / "totals")
    assert read_daily_totals(spark, root).count() == 0
    march, april = trips_df(spark, [trip(), trip()]), trips_df(spark, [trip(), trip(fare_amount=-1.0)])
    for file, month, trips in ((march, "2024-03", 2), (april, "2024-04", 3), (april, "2024-04", 3), (march.distinct(), "2024-03", 2)):
        refresh_daily_totals(file, month, root)
        (row,) = read_daily_totals(spark, root).collect()
        assert (row.pickup_date, row.trips, float(row.total_amount_sum)) == (dt.date(2024, 3, 5), trips, 19.5 * trips)
