"""Physical plans: filters reach the scan, only needed columns are read, small
dimensions are broadcast, and fact rows are never shuffled for a join."""

import re

from tests.conftest import plan_text
from tests.rows import trip, trips_df
from tripyard.plans import quality, zones
from tripyard.plans.common import clean_trip_records
from tripyard.sources import lake


def _trip_scan_schema(plan: str) -> str:
    m = re.search(r"Location: InMemoryFileIndex \[[^\]]*trip_records\.parquet\]\n(?:.*\n)*?ReadSchema: (struct<[^\n]*>)", plan)
    assert m, plan
    return m.group(1)


def test_borough_report_reads_only_the_columns_it_needs(spark, small):
    plan = plan_text(zones.trips_by_pickup_borough(spark, small))
    schema = _trip_scan_schema(plan)
    assert "PULocationID" in schema and "total_amount" in schema
    for unused in ("VendorID", "DOLocationID", "tip_amount", "store_and_fwd_flag", "source_month"):
        assert unused not in schema
    assert "SortMergeJoin" not in plan


def test_reconciliation_joins_parents_by_broadcast_only(spark, small):
    plan = plan_text(quality.load_reconciliation(spark, small))
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


def test_only_rows_with_a_repeated_hash_are_grouped_by_all_columns(spark, tmp_path):
    nan, zero = trip(fare_amount=float("nan"), VendorID=None), trip(extra=0.0, source_month="2024-04")
    rows = [trip(), trip(), trip(tip_amount=3.0), nan, nan, nan, zero, trip(extra=-0.0, source_month="2024-04")]
    trips_df(spark, rows).write.parquet(f"{tmp_path}/trip_records.parquet")
    report = quality.duplicate_trip_report(spark, str(tmp_path))
    assert sorted((r.source_month, r.VendorID or 0, r.copies) for r in report.collect()) == [("2024-03", 0, 3), ("2024-03", 1, 2), ("2024-04", 1, 2)]
    assert "LeftSemi" in plan_text(report)


def test_ordered_preview_is_a_top_k(spark, small):
    df = lake.preview_rows(clean_trip_records(spark, small), 10, ["tpep_pickup_datetime"])
    assert "TakeOrderedAndProject" in plan_text(df)


def test_no_report_uses_a_cartesian_product(spark, small):
    for fn in (zones.borough_flow_matrix, zones.zone_share_of_borough, zones.longest_idle_gap_per_zone):
        plan = plan_text(fn(spark, small))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
