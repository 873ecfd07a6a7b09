from tripyard.operators.constraints import check_column_domains, check_foreign_keys, check_primary_key
from tripyard.schema import TableSpec, Column


def test_primary_key_reports_repeats_nulls_and_stored_collisions(spark):
    batch = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "k int")
    stored = spark.createDataFrame([(2,)], "k int")
    got = sorted((r.key_value or "", r.occurrences) for r in check_primary_key(batch, "k", stored).collect())
    assert got == [("", 1), ("1", 2), ("2", 2)]


def test_domains_flag_long_strings_big_ints_and_float_overflow(spark):
    spec = TableSpec("t", (Column("s", "string", 50), Column("i", "int"), Column("f", "float")), "s")
    rows = [
        ("x" * 50 + "   ", 1, 1.0),  # trailing spaces do not count
        ("y" * 51, 3_000_000_000, 1e300),
        (None, None, float("nan")),
        ("ok", -1, float("inf")),
    ]
    df = spark.createDataFrame(rows, "s string, i bigint, f double")
    got = {(r.column_name, r.violations) for r in check_column_domains(df, spec).collect()}
    assert got == {("s", 1), ("i", 1), ("f", 1)}


def test_foreign_keys_report_only_unknown_non_null_codes(spark):
    trips = spark.createDataFrame([("m", 1), ("m", 5), ("m", None), ("m", 5)], "month string, vendor int")
    parent = spark.createDataFrame([(1,), (2,)], "vendor_id int")
    got = [tuple(r) for r in check_foreign_keys(trips, [("vendor", parent, "vendor_id")], ["month"]).collect()]
    assert got == [("m", "vendor", 5, 2)]
