"""Running sums: the split path for hot groups equals the plain window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.windows import running_sum


def test_hot_groups_match_plain_window(spark):
    rnd = random.Random(5)
    rows = [("hot", rnd.randint(1, 50), rnd.choice([None, 1.5, 2.0, 3.25])) for _ in range(400)]
    rows += [(None if i % 7 == 0 else f"k{i % 7}", rnd.randint(1, 5), float(i)) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, o int, v double")
    order = [F.col("o").asc_nulls_first(), F.col("v").asc_nulls_first()]
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    def key(r):
        return tuple((x is None, x) for x in (r["k"], r["o"], r["v"], r["s"]))

    want = sorted(df.withColumn("s", F.sum("v").over(w)).collect(), key=key)
    got = sorted(running_sum(df, ["k"], order, "v", "s", ranges=6).collect(), key=key)
    assert [key(r) for r in got] == [key(r) for r in want]
