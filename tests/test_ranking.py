from pyspark.sql import Window
from pyspark.sql import functions as F

from worklog.operators.ranking import group_row_number


def test_sliced_numbering_equals_plain_window_on_a_hot_group(spark):
    # One group holds most rows; times repeat so the id breaks ties.
    rows = [(7 if i % 4 else i % 50, (i * 7919) % 20000, i) for i in range(20000)]
    df = spark.createDataFrame(rows, "g bigint, t bigint, id bigint")
    order = [F.desc("t"), F.desc("id")]
    sliced = group_row_number(df, ["g"], order, slice_key=F.floor(F.col("t") / 1000), name="n")
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, sliced.select("g", "id", "n").collect())) == sorted(
        map(tuple, plain.select("g", "id", "n").collect())
    )


def test_ascending_slices(spark):
    df = spark.createDataFrame([(1, t, t) for t in range(100)], "g bigint, t bigint, id bigint")
    out = group_row_number(df, ["g"], [F.asc("t"), F.asc("id")], F.floor(F.col("t") / 7), slice_descending=False)
    assert sorted((r.t, r.row_number) for r in out.collect()) == [(t, t + 1) for t in range(100)]
