from tripyard.plans.zones import trips_by_pickup_borough
from tripyard.sources.tables import register_views


def test_views_answer_spark_sql_like_the_dataframe_reports(spark, small):
    assert "trip_records" in register_views(spark, small)
    n = spark.sql("SELECT count(*) FROM trip_records WHERE passenger_count >= 1").first()[0]
    assert n == spark.read.parquet(f"{small}/trip_records.parquet").where("passenger_count >= 1").count()
    total = spark.sql(
        "SELECT sum(CAST(total_amount AS DECIMAL(18,2))) FROM trip_records WHERE passenger_count >= 1 "
        "AND trip_distance > 0 AND NOT isnan(trip_distance) AND fare_amount > 0 AND NOT isnan(fare_amount) "
        "AND total_amount > 0 AND NOT isnan(total_amount) AND tpep_pickup_datetime < tpep_dropoff_datetime"
    ).first()[0]
    assert total == sum(r.total_amount_sum for r in trips_by_pickup_borough(spark, small).collect())
