import pytest

from tests.conftest import plan_text
from tripyard.operators.dimensions import published_code_lists, seed_code_dimensions
from tripyard.session import object_store_settings
from tripyard.sources.warehouse import Warehouse, create_catalog_tables


def test_catalog_tables_are_typed_and_enforce_lengths(spark, tmp_path):
    names = create_catalog_tables(spark, "wh_test", str(tmp_path / "wh"))
    assert len(names) == 6
    cols = {r.col_name: r.data_type for r in spark.sql("DESCRIBE wh_test.trips").collect() if r.col_name}
    assert cols["trip_id"] == "bigint" and cols["pickup_datetime"] == "timestamp_ntz" and cols["fare_amount"] == "float"
    spark.sql("INSERT INTO wh_test.vendor VALUES (1, 'ok', 'by-hand')")
    with pytest.raises(Exception):
        spark.sql(f"INSERT INTO wh_test.vendor VALUES (2, '{'x' * 51}', 'by-hand')")
    assert spark.table("wh_test.vendor").count() == 1


def test_catalog_tables_read_the_batches_of_a_warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.create()
    for k, batch in enumerate(("first", "second")):
        warehouse.insert_rows("vendor", spark.createDataFrame([(k, batch)], "vendor_id int, vendor_name string"), batch)
        create_catalog_tables(spark, "wh_batches", str(tmp_path / "wh"))
        assert spark.sql("SELECT * FROM wh_batches.vendor").count() == k + 1 == warehouse.read("vendor").count()


def test_joins_with_lookups_do_not_deal_out_the_trips(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.create()
    warehouse.insert_rows("vendor", spark.createDataFrame([(1, "one")], "vendor_id int, vendor_name string"), "first")
    create_catalog_tables(spark, "wh_joins", str(tmp_path / "wh"))
    plan = plan_text(spark.sql("SELECT * FROM wh_joins.trips LEFT JOIN wh_joins.vendor USING (vendor_id)"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_published_code_lists_seed_the_small_dimensions(spark):
    c = published_code_lists(spark)
    rows = seed_code_dimensions(c["vendor_codes"], c["rate_codes"], c["payment_codes"]).collect()
    assert len(rows) == 18
    assert ("ratecode", 99) in {(r.dimension, r.code) for r in rows}
    assert ("payment", 0) in {(r.dimension, r.code) for r in rows}


def test_object_store_settings_take_credentials_from_the_environment(monkeypatch):
    # Made-up credentials for the test.
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", "test-key")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "test-secret")
    conf = object_store_settings("http://store:9000")
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert conf["spark.hadoop.fs.s3a.access.key"] == "test-key"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    monkeypatch.delenv("AWS_ACCESS_KEY_ID")
    monkeypatch.delenv("AWS_SECRET_ACCESS_KEY")
    assert "spark.hadoop.fs.s3a.access.key" not in object_store_settings()
