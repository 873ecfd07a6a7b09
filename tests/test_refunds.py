from tests.rows import trip, trips_df
from tripyard.plans.refunds import AMOUNTS, settle_refunded_trips
from tripyard.schema import RAW_NAMES_WITH_MONTH


def refund(month, **changes):
    """A made-up refund of the trip with these changes."""
    row = dict(zip(RAW_NAMES_WITH_MONTH, trip(source_month=month, **changes), strict=True))
    return tuple(-v if c in AMOUNTS and v is not None else v for c, v in row.items())


def test_a_refund_cancels_one_trip_of_the_smallest_month(spark, tmp_path):
    rows = [trip(source_month=m) for m in ("2024-04", "2024-03", "2024-03")] + [trip(VendorID=2, extra=None, tip_amount=float("nan"))]
    rows += [refund("2024-04"), refund("2024-05", VendorID=2, extra=None, tip_amount=float("nan")), refund("2024-05", VendorID=7)]
    settled = settle_refunded_trips(trips_df(spark, rows), str(tmp_path / "unmatched"))
    assert sorted(r.source_month for r in settled.collect()) == ["2024-03", "2024-04"]
    (left,) = spark.read.parquet(str(tmp_path / "unmatched")).collect()
    assert (left.VendorID, left.total_amount, left.source_month) == (7, -19.5, "2024-05")
    rows += [refund("2024-04")] * 3
    again = settle_refunded_trips(trips_df(spark, rows), str(tmp_path / "more"))
    assert again.count() == 0 and spark.read.parquet(str(tmp_path / "more")).count() == 2
