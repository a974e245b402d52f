"""Numbering rows in order over many partitions."""

from pyspark.sql import functions as F

from carepulse.operators.ranking import numbered


def test_numbers_follow_the_order(spark):
    rows = [(i * 37 % 1000, "x" if i % 3 else None) for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(7)
    got = numbered(df, F.desc("b"), "a", name="n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, 1001))
    assert [(r.a, r.b) for r in got] == sorted(rows, key=lambda r: (r[1] is None, r[0]))
    assert numbered(df.where("a < 0"), "a").count() == 0
    assert "Window" not in numbered(df, "a")._jdf.queryExecution().toString()
