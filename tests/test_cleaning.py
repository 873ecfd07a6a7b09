import datetime as dt

import pytest

from tests.rows import T0, trip, trips_df
from tripyard.operators.cleaning import (
    clean_trips,
    filter_distance,
    filter_fare,
    filter_passengers,
    filter_time_order,
    filter_total,
    rejected_trips,
    rejections_by_rule,
)

NAN = float("nan")


def test_passengers_keep_one_or_more(spark):
    df = trips_df(spark, [trip(passenger_count=v) for v in (1, 99, 0, None)])
    assert sorted(r.passenger_count for r in filter_passengers(df).collect()) == [1, 99]


@pytest.mark.parametrize(
    "column,op", [("trip_distance", filter_distance), ("fare_amount", filter_fare), ("total_amount", filter_total)]
)
def test_amounts_keep_only_positive_numbers(spark, column, op):
    df = trips_df(spark, [trip(**{column: v}) for v in (0.01, 0.0, -1.0, None, NAN)])
    assert [r[column] for r in op(df).collect()] == [0.01]


def test_time_order_is_strict(spark):
    df = trips_df(
        spark,
        [
            trip(tpep_dropoff_datetime=T0 + dt.timedelta(microseconds=1)),
            trip(tpep_dropoff_datetime=T0),
            trip(tpep_dropoff_datetime=T0 - dt.timedelta(minutes=1)),
            trip(tpep_dropoff_datetime=None),
        ],
    )
    out = filter_time_order(df).collect()
    assert [r.tpep_dropoff_datetime for r in out] == [T0 + dt.timedelta(microseconds=1)]


def test_clean_keeps_repeats_and_everything_else(spark):
    rows = [
        trip(),
        trip(),  # exact repeat stays
        trip(tip_amount=-3.0),  # negative tip is not a rule
        trip(VendorID=5),  # unknown vendor is not a rule
        trip(tpep_pickup_datetime=dt.datetime(2024, 2, 27, 23, 0), tpep_dropoff_datetime=dt.datetime(2024, 2, 27, 23, 30)),
    ]
    df = trips_df(spark, rows)
    assert clean_trips(df).count() == 5
    assert clean_trips(clean_trips(df)).count() == 5


def test_rejected_rows_name_every_broken_rule_in_order(spark):
    df = trips_df(
        spark,
        [trip(), trip(passenger_count=None, total_amount=0.0), trip(trip_distance=NAN, tpep_dropoff_datetime=T0)],
    )
    out = sorted(tuple(r.failed_rules) for r in rejected_trips(df).collect())
    assert out == [("passenger_count", "total_amount"), ("trip_distance", "time_order")]
    assert rejected_trips(df).count() + clean_trips(df).count() == df.count()


def test_rejection_counts_include_zero_rules(spark):
    df = trips_df(spark, [trip(), trip(fare_amount=None), trip(fare_amount=-1.0, total_amount=-1.0)])
    got = {(r.source_month, r.rule): r.rejected for r in rejections_by_rule(df).collect()}
    assert got == {
        ("2024-03", "passenger_count"): 0,
        ("2024-03", "trip_distance"): 0,
        ("2024-03", "fare_amount"): 2,
        ("2024-03", "total_amount"): 1,
        ("2024-03", "time_order"): 0,
    }


def test_clean_plan_pushes_filters_and_never_shuffles(spark, small):
    from tests.conftest import plan_text
    from tripyard.plans.common import clean_trip_records

    plan = plan_text(clean_trip_records(spark, small))
    assert "Exchange" not in plan
    for pushed in ("GreaterThanOrEqual(passenger_count,1)", "GreaterThan(trip_distance,0.0)",
                   "GreaterThan(fare_amount,0.0)", "GreaterThan(total_amount,0.0)"):
        assert pushed in plan
