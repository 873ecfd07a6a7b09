from pyspark.sql import types as T

from tripyard.operators.dimensions import (
    replace_sentinels,
)


def test_sentinels_replace_whole_cells_only(spark):
    df = spark.createDataFrame([("NV",), ("nv",), ("NV Heights",)], "b string")
    assert [r.b for r in replace_sentinels(df).collect()] == ["Unknown", "nv", "NV Heights"]
