"""Label fact trips with the names behind their codes and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.joins import bounded_broadcast


def enrich_trips(
    fact: DataFrame, vendors: DataFrame, rates: DataFrame, payments: DataFrame, zones: DataFrame
) -> DataFrame:
    """One row per fact trip with vendor, rate, payment, and zone and borough names at both ends.

    ``zones`` has one row per location id (LocationID, borough, zone_name).  All
    five lookups are small and broadcast after a size check, so the fact is
    scanned once and never shuffled; left joins keep every trip, and a NULL or
    unknown code gives NULL labels.
    """
    v = bounded_broadcast(vendors.select(F.col("vendor_id").alias("__v"), "vendor_name"))
    r = bounded_broadcast(rates.select(F.col("rate_code_id").alias("__r"), "rate_name"))
    p = bounded_broadcast(payments.select(F.col("payment_type_id").alias("__p"), "payment_name"))
    z = bounded_broadcast(zones.select("LocationID", "borough", "zone_name"))
    pu = z.select(F.col("LocationID").alias("__pu"), F.col("zone_name").alias("pickup_zone"), F.col("borough").alias("pickup_borough"))
    do = z.select(F.col("LocationID").alias("__do"), F.col("zone_name").alias("dropoff_zone"), F.col("borough").alias("dropoff_borough"))
    out = (
        fact.join(v, fact["vendor_id"] == F.col("__v"), "left")
        .join(r, fact["rate_code_id"] == F.col("__r"), "left")
        .join(p, fact["payment_type_id"] == F.col("__p"), "left")
        .join(pu, fact["pickup_location_id"] == F.col("__pu"), "left")
        .join(do, fact["dropoff_location_id"] == F.col("__do"), "left")
    )
    return out.select(
        "trip_id",
        "vendor_name",
        "rate_name",
        "payment_name",
        "pickup_zone",
        "pickup_borough",
        "dropoff_zone",
        "dropoff_borough",
    )
