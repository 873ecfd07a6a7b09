"""Small hand-built trip rows for unit tests (values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tripyard.schema import RAW_NAMES_WITH_MONTH, RAW_SCHEMA

T0 = dt.datetime(2024, 3, 5, 8, 30, 0)

VALID = {
    "VendorID": 1,
    "tpep_pickup_datetime": T0,
    "tpep_dropoff_datetime": T0 + dt.timedelta(minutes=12),
    "passenger_count": 1,
    "trip_distance": 2.5,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 10,
    "DOLocationID": 20,
    "payment_type": 1,
    "fare_amount": 12.5,
    "extra": 1.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 19.5,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.0,
    "source_month": "2024-03",
}


def trip(**changes) -> tuple:
    row = dict(VALID)
    row.update(changes)
    return tuple(row[c] for c in RAW_NAMES_WITH_MONTH)


def trips_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, RAW_SCHEMA)
