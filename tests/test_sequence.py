"""Segmented previous-row lookup equals a plain lag over the whole key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from slicewise.operators.sequence import later_min, previous_value


def test_previous_value_equals_lag(spark):
    rng = random.Random(7)
    # Made-up rows: few keys, several rows per day, gaps between days, null values.
    rows = [
        (f"k{rng.randint(1, 3)}", rng.randint(1, 12), f"t{i:04d}", rng.choice(["a", "b", None]))
        for i in range(400)
    ]
    df = spark.createDataFrame(rows, "k string, day int, tid string, v string")
    got = previous_value(df, ["k"], ["day", "tid"], "v", "prev", F.col("day"))
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("day", "tid")))
    cols = ["k", "day", "tid", "v", "prev"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0
    assert got.count() == df.count()


def test_later_min_equals_a_following_frame(spark):
    rng = random.Random(11)
    # Made-up rows with dates on some rows only, several per day.
    rows = [(f"k{rng.randint(1, 3)}", rng.randint(1, 12), f"t{i:04d}", rng.choice([None, rng.randint(1, 99)])) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, day int, tid string, v int")
    got = later_min(df, ["k"], ["day", "tid"], "v", "nxt", F.col("day"))
    frame = Window.partitionBy("k").orderBy("day", "tid").rowsBetween(1, Window.unboundedFollowing)
    want = df.withColumn("nxt", F.min("v").over(frame))
    cols = ["k", "day", "tid", "v", "nxt"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0
