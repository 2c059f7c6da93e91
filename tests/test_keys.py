from pyspark.sql import functions as F

from tidemark.operators.keys import assign_keys, extend_keys


def test_assign_keys_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("v")).repartition(13)
    keyed = assign_keys(df, "k", ["v"], start_after=100).collect()
    assert sorted(r.k for r in keyed) == list(range(101, 5101))
    assert all(r.k == r.v + 101 for r in keyed)


def test_extend_keys_keeps_existing(spark):
    old = spark.createDataFrame([(1, "a"), (2, "c")], "k bigint, name string")
    new = spark.createDataFrame([("b",), ("c",), ("d",)], "name string")
    out = {r.name: r.k for r in extend_keys(old, new, "k", ["name"]).collect()}
    assert out == {"a": 1, "c": 2, "b": 3, "d": 4}
