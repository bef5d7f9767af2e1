"""File sources round-trip exactly; frame helpers behave on built rows."""

import os
import tempfile

from pyspark.sql import functions as F

from marketlens.functions import frames as fr


def test_frame_helpers(spark):
    df = spark.createDataFrame([(1, "x", 0.5), (2, "x", 0.9), (3, "y", 0.9), (4, "y", 0.1)],
                               "id INT, g STRING, s DOUBLE")
    assert fr.expand_grid(df, level=[0.9, 0.99], method=["a", "b"]).count() == 16
    best = {r["g"]: r["id"] for r in fr.best_row(df, "s", ["g"], order="id").collect()}
    assert best == {"x": 2, "y": 3}
    assert fr.best_row(df, "s", order="id").first()["id"] == 2
    assert fr.exclude_rows(df, df.where("id < 3"), "id").count() == 2
    u = fr.union_tagged(a=df, b=df.limit(1))
    assert u.where(F.col("source") == "b").count() == 1 and u.count() == 5
    assert fr.numeric_columns(df, exclude=("id",)) == ["s"]


def test_compare_in_blocks_meets_every_pair_once(spark):
    from marketlens.functions.frames import compare_in_blocks

    def pairs(a, b):
        return a.assign(n=len(b), total=b["y"].sum())[["x", "n", "total"]]

    left, right = spark.range(50).withColumnRenamed("id", "x"), spark.range(70).withColumnRenamed("id", "y")
    got = compare_in_blocks(left, right, "x", "y", pairs, "x long, n long, total long", 7, 9).groupBy("x").sum("n", "total")
    assert sorted(map(tuple, got.collect())) == [(x, 70, 69 * 35) for x in range(50)]
    assert compare_in_blocks(left.limit(0), right, "x", "y", pairs, "x long, n long, total long").count() == 0
