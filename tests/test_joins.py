from tessera.operators.first_rows import first_row_per_group
from tessera.operators.joins import anti_join, bounded_broadcast, broadcast_if_small, broadcast_lookup, null_safe_join, role_join


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_broadcast_only_within_the_bound(spark):
    small = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    big = spark.range(100).selectExpr("cast(id as int) AS k")
    assert "broadcast" in _plan(big.join(broadcast_if_small(small, max_rows=2), "k")).lower()
    assert "broadcast" not in _plan(big.join(broadcast_if_small(small, max_rows=1), "k")).lower()
    assert "broadcast" in _plan(big.join(bounded_broadcast(small, row_bound=366), "k")).lower()
    assert "broadcast" not in _plan(big.join(bounded_broadcast(small, row_bound=10**9), "k")).lower()


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "k string, y int")
    got = sorted(null_safe_join(left, right, ["k"]).collect(), key=lambda r: r.x)
    assert [(r.k, r.x, r.y) for r in got] == [(None, 1, 10), ("a", 2, 20)]
    plain = null_safe_join(left, right, ["k"], null_safe=[])
    assert [(r.k, r.x) for r in plain.collect()] == [("a", 2)]
    kept = null_safe_join(left, right, ["k"], how="left")
    assert kept.count() == 3 and kept.columns == ["k", "x", "y"]


def test_role_join_and_lookups(spark):
    routes = spark.createDataFrame([(1, 2, 5), (2, 9, 1)], "o int, d int, n int")
    places = spark.createDataFrame([(1, "One"), (2, "Two")], "id int, name string")
    inner = role_join(routes, places, "id", {"o": {"name": "o_name"}, "d": {"name": "d_name"}})
    assert [(r.o_name, r.d_name) for r in inner.collect()] == [("One", "Two")]
    left = role_join(routes, places, "id", {"o": {"name": "o_name"}, "d": {"name": "d_name"}}, how="left")
    assert sorted((r.o_name, r.d_name) for r in left.collect()) == [("One", "Two"), ("Two", None)]
    labels = spark.createDataFrame([("Teen", 12)], "rating string, age int")
    rows = spark.createDataFrame([("Teen",), ("Unrated",)], "rating string")
    assert [r.age for r in broadcast_lookup(rows, labels, "rating").collect()] == [12]
    words = spark.createDataFrame([("the",), ("whale",), ("The",)], "word string")
    stop = spark.createDataFrame([("the",), ("the",)], "word string")
    assert sorted(r.word for r in anti_join(words, stop, "word").collect()) == ["The", "whale"]


def test_wide_rows_are_not_broadcast(spark, scratch):
    spark.range(200).selectExpr("cast(id as int) AS k", "repeat(uuid(), 100) AS v").write.parquet(f"{scratch}/wide")
    wide, big = spark.read.parquet(f"{scratch}/wide"), spark.range(100).selectExpr("cast(id as int) AS k")
    assert "strategy=broadcast" in _plan(big.join(broadcast_if_small(wide), "k"))
    assert "strategy=broadcast" not in _plan(big.join(broadcast_if_small(wide, max_bytes=5_000), "k"))


def test_first_row_comes_whole_and_ties_keep_one(spark):
    rows = [("a", 2, "x", None), ("a", 1, None, 5), ("a", 1, None, 5), ("b", None, "n", 1), ("b", 0, "z", 2), (None, 1, "q", 3)]
    df = spark.createDataFrame(rows, "g string, v int, s string, n int")
    assert {tuple(r) for r in first_row_per_group(df, ["g"], ["v"]).collect()} == {rows[1], rows[3], rows[5]}
    assert {tuple(r) for r in first_row_per_group(df, ["g"], ["v"], last=True).collect()} == {rows[0], rows[4], rows[5]}
