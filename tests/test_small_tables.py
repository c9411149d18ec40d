from tessera.plans import people, salaries, visits

RAW_VISITS = "id int, `day.of.week` string, `num.of.guests` int, hour string, table int, dessert boolean"


def _visits(spark):
    """Made-up visits for the tests: nulls and a repeated row included."""
    raw = spark.createDataFrame(
        [(1, "Monday", 2, "noon", 3, True), (2, "Monday", 4, "night", 3, False), (3, "Tuesday", None, "noon", 5, True),
         (4, None, 1, "evening", None, True), (5, "Monday", 3, "noon", 5, None), (5, "Monday", 3, "noon", 5, None)],
        RAW_VISITS,
    )
    return visits.load_visits(raw)


def test_load_visits_renames_and_drops_id(spark):
    v = _visits(spark)
    assert v.columns == ["weekday", "num_of_guests", "shift", "table", "purchase"]
    assert v.count() == 6


def test_purchase_counts_and_totals(spark):
    v = _visits(spark)
    assert tuple(visits.purchase_counts(v).first()) == (6, 3, 1)
    assert tuple(visits.buyer_totals(v).first()) == (3, 4.0)  # guests 2 + null + 1; tables 3, 5 (null ignored)
    by_day = {r.weekday: (r.total_guests, r.num_of_visits) for r in visits.buyers_by_weekday(v).collect()}
    assert by_day == {"Monday": (2, 1), "Tuesday": (None, 1), None: (1, 1)}


def test_top_tables_numeric_ratio_and_null_last(spark):
    v = _visits(spark)
    got = [(r.table, r.buyers, r.non_buyers, r.ratio) for r in visits.top_tables(v, k=5).collect()]
    assert got == [(None, 1, 0, 1.0), (5, 1, 0, 1.0), (3, 1, 1, 0.5)]


def test_append_history_doubles_rows(spark, scratch):
    v = _visits(spark)
    visits.append_visits_history(v, f"{scratch}/h")
    assert visits.append_visits_history(v, f"{scratch}/h").count() == 12


def test_people_queries(spark):
    p = spark.createDataFrame(
        [(1, "f", 41, 170.0, 60.0), (2, "f", 45, 180.0, 70.0), (3, "f", 50, 180.0, 50.0), (4, "f", 30, 190.0, 80.0),
         (5, "m", 41, 160.0, None), (6, "f", 60, None, 40.0)],
        "person_id bigint, Sex string, Age int, Height double, Weight double",
    )
    assert tuple(people.cohort_profile(p, "m").first()) == (1, 160.0, None)
    assert tuple(people.tallest_in_cohort(p, "f", 40).first()) == (2, "f", 45, 180.0, 70.0)
    assert people.tallest_in_cohort(p, "x", 40).count() == 0
    assert [r.Age for r in people.weight_by_age(p).collect()] == [60, 50, 45, 41, 30]


def test_salary_summary_and_ranks(spark):
    s = spark.createDataFrame(
        [(1, "a", "Sales", 3000.0), (2, "b", "Sales", 3000.0), (3, "c", "Sales", 4100.0), (4, "d", "Sales", 4100.0),
         (5, "e", "Sales", 4600.0), (6, "f", None, 1.0)],
        "c_custkey bigint, employee_name string, department string, salary double",
    )
    summary = {r.department: (r.num_of_employees, r.avg_salary, r.sum_salary) for r in salaries.department_salary_summary(s).collect()}
    assert summary["Sales"] == (5, 3760.0, 18800.0) and summary[None] == (1, 1.0, 1.0)
    ranks = {r.c_custkey: (r.row_number, r.rank, r.dense_rank, r.percent_rank, r.ntile, r.cume_dist)
             for r in salaries.salary_ranks(s).collect()}
    assert ranks[1] == (1, 1, 1, 0.0, 1, 0.4)
    assert ranks[4] == (4, 3, 2, 0.5, 2, 0.8)
    assert ranks[5] == (5, 5, 3, 1.0, 2, 1.0)
    assert ranks[6] == (1, 1, 1, 0.0, 1, 1.0)
