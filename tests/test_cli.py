from tripyard.__main__ import main
from tripyard.sources import tables


def test_cli_lands_cleans_and_writes_a_report(spark, small, tmp_path):
    raw, clean, out = str(tmp_path / "raw"), str(tmp_path / "clean"), str(tmp_path / "report")
    assert main(["land", "--tables", small, "--raw", raw, "--month", "2024-03"]) == 0
    assert main(["clean", "--raw", raw, "--clean", clean, "--month", "2024-03"]) == 0
    assert main(["report", "trips_by_pickup_borough", "--tables", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["report", "no_such_report", "--tables", small]) == 2
