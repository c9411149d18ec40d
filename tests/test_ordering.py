"""The skew-safe ordered operators agree with plain windows, including a key holding a third of the rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ordering import greatest_before, neighbours, ordered_positions, rank_measures


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rng.randint(0, 40)}")
        value = None if i % 53 == 0 else rng.randint(-20, 20)
        rows.append((key, value, i))
    return spark.createDataFrame(rows, "g string, v int, id int").repartition(6)


def test_positions_and_running_sums(spark, skewed):
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    got = ordered_positions(skewed, ["g"], order, running=["v"], partitions=5)
    w = Window.partitionBy("g").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = skewed.select(
        "id",
        F.row_number().over(w).alias("pos"),
        F.count("*").over(Window.partitionBy("g")).alias("n"),
        F.coalesce(F.sum("v").over(upto), F.lit(0)).cast("double").alias("s"),
        F.count("v").over(upto).alias("c"),
    )
    mine = got.select("id", F.col("_pos").alias("pos"), F.col("_group_size").alias("n"),
                      F.col("_run_sum_v").alias("s"), F.col("_run_cnt_v").alias("c"))
    assert sorted(mine.collect()) == sorted(expected.collect())


def test_rank_measures_match_window_functions(spark, skewed):
    got = rank_measures(skewed, ["g"], "v", ["id"], buckets=3)
    ties = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first())
    total = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), F.col("id"))
    expected = skewed.select(
        "id",
        F.row_number().over(total).alias("row_number"),
        F.rank().over(ties).alias("rank"),
        F.dense_rank().over(ties).alias("dense_rank"),
        F.percent_rank().over(ties).alias("percent_rank"),
        F.ntile(3).over(total).alias("ntile"),
        F.cume_dist().over(ties).alias("cume_dist"),
    )
    cols = ["id", "row_number", "rank", "dense_rank", "percent_rank", "ntile", "cume_dist"]
    norm = lambda rows: sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows)
    assert norm(got.select(*cols).collect()) == norm(expected.select(*cols).collect())


def test_neighbours_match_lag_and_lead(spark, skewed):
    order = [F.col("id").asc()]
    got = neighbours(skewed, ["g"], order, "v", offsets=(1, 2))
    w = Window.partitionBy("g").orderBy("id")
    expected = skewed.select(
        "id", F.lag("v", 1).over(w).alias("lag_1"), F.lag("v", 2).over(w).alias("lag_2"),
        F.lead("v", 1).over(w).alias("lead_1"), F.lead("v", 2).over(w).alias("lead_2"),
    )
    cols = ["id", "lag_1", "lag_2", "lead_1", "lead_2"]
    assert sorted(got.select(*cols).collect()) == sorted(expected.select(*cols).collect())


def test_single_row_group_and_empty_input(spark):
    one = spark.createDataFrame([("a", 5, 1)], "g string, v int, id int")
    row = rank_measures(one, ["g"], "v", ["id"]).first()
    assert (row.row_number, row.rank, row.dense_rank, row.percent_rank, row.ntile, row.cume_dist) == (1, 1, 1, 0.0, 1, 1.0)
    empty = spark.createDataFrame([], "g string, v int, id int")
    assert rank_measures(empty, ["g"], "v", ["id"]).count() == 0


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_neighbours_across_many_small_segments(spark, skewed, partitions):
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    got = neighbours(skewed, ["g"], order, "v", offsets=(1, 2, 3), partitions=partitions)
    w = Window.partitionBy("g").orderBy(*order)
    expected = skewed.select(
        "id", *[F.lag("v", d).over(w).alias(f"lag_{d}") for d in (1, 2, 3)],
        *[F.lead("v", d).over(w).alias(f"lead_{d}") for d in (1, 2, 3)],
    )
    cols = ["id"] + [f"lag_{d}" for d in (1, 2, 3)] + [f"lead_{d}" for d in (1, 2, 3)]
    assert sorted(got.select(*cols).collect()) == sorted(expected.select(*cols).collect())


def test_nan_null_and_large_ids_stay_as_they_are(spark):
    big = 2**53 + 1
    rows = [("a", float("nan"), big), ("a", 1.0, None), ("a", None, big + 2), ("a", float("nan"), 5), (None, 2.0, big + 4)]
    df = spark.createDataFrame(rows, "g string, v double, id bigint")
    ties = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first())
    expected = df.select("id", F.rank().over(ties), F.dense_rank().over(ties), F.cume_dist().over(ties), F.isnan("v"))
    got = rank_measures(df, ["g"], "v", ["id"]).select("id", "rank", "dense_rank", "cume_dist", F.isnan("v"))
    key = lambda r: str(tuple(r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, expected.collect()), key=key)
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), F.col("id").asc_nulls_first())
    order = [F.col("v").asc_nulls_first(), F.col("id").asc_nulls_first()]
    got = neighbours(df, ["g"], order, "id", offsets=(1,)).select("id", "lag_1", "lead_1")
    expected = df.select("id", F.lag("id").over(w), F.lead("id").over(w))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, expected.collect()), key=key)


@pytest.mark.parametrize("partitions", [1, 6])
def test_greatest_before_is_the_last_earlier_row_that_has_a_value(spark, partitions):
    rng = random.Random(partitions)
    rows = [(i, rng.choice([1, 1, 1, 2, None]), rng.randrange(120), rng.choice([None, rng.randrange(9)])) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, g int, at long, v int")
    value = F.when(F.col("v").isNotNull(), F.struct("at", "id", "v"))
    got = {r.id: r.last and tuple(r.last) for r in greatest_before(df, ["g"], "at", value, "last", partitions).collect()}
    earlier = lambda r: [(s[2], s[0], s[3]) for s in rows if s[1] == r[1] and s[2] < r[2] and s[3] is not None]
    assert got == {r[0]: max(earlier(r), default=None) for r in rows}
