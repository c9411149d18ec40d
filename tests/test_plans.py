"""Physical plan checks: pruning, pushdown, broadcasts and native evaluation."""

import re

from tessera.operators.calendar import impute_dates
from tessera.plans import flights, text, trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analytics_read_only_the_columns_they_use(spark, tables_root):
    dated = flights.dated_flights(spark, f"{tables_root}/sf0.001")
    plan = _plan(flights.delay_by_carrier(dated))
    assert "ReadSchema: struct<Carrier:string,dep_delay:int,arr_delay:int,flight_date:date>" in plan


def test_filters_reach_the_scan(spark, tables_root):
    dated = flights.dated_flights(spark, f"{tables_root}/sf0.001")
    plan = _plan(flights.top_airports(dated, flights._airports(spark, f"{tables_root}/sf0.001"), "origin_airport_id", "n"))
    assert "PushedFilters: [IsNotNull(origin_airport_id)]" in plan


def test_calendar_lookup_is_broadcast(spark, tables_root):
    a, b = flights.typed_extracts(spark, f"{tables_root}/sf0.001")
    plan = _plan(impute_dates(a))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_reconciliation_shuffles_once(spark, tables_root):
    from tessera.operators.reconcile import reconcile

    a, b = flights.typed_extracts(spark, f"{tables_root}/sf0.001")
    df = reconcile(a, b)
    assert _plan(df).count("Exchange hashpartitioning") == 1  # planned, before adaptive re-planning
    assert _plan(df).count("partial_") == 1  # beside its columns, a row carries one value through the shuffle


def test_flights_are_shuffled_by_their_date_alone(spark, tables_root):
    """The date stands for the day of month and the weekday, and flights without one drop before the shuffle."""
    plan = _plan(flights.dated_flights(spark, f"{tables_root}/sf0.001", reused=False))
    (keys,) = [k for k in re.findall(r"Exchange hashpartitioning\((.*)", plan) if "Carrier#" in k]
    assert "flight_date#" in keys and "day_of_month#" not in keys and "day_of_week#" not in keys


def test_text_and_trip_jobs_stay_native(spark, tables_root):
    path = f"{tables_root}/sf0.001"
    for df in (text.top_content_words_job(spark, path), trips.clean_trips_job(spark, path), text.word_count_job(spark, path)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_does_not_sort_everything(spark, tables_root):
    plan = _plan(text.top_words_job(spark, f"{tables_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_carrier_analytics_never_gather_a_carrier(spark, tables_root):
    """Lag/lead and running means shuffle flights by part and carrier; only rows at the parts' edges go by carrier alone."""
    by_carrier = r"Exchange hashpartitioning\(Carrier#\d+, \d+\)"
    running = _plan(flights.running_excess_outliers_job(spark, f"{tables_root}/sf0.001"))
    assert "hashpartitioning(_part#" in running and "SortMergeJoin" not in running
    assert not re.search(by_carrier, running)
    neighbours = _plan(flights.delay_neighbours(flights.dated_flights(spark, f"{tables_root}/sf0.001")))
    assert len(re.findall(by_carrier, neighbours)) == len(re.findall(by_carrier + r"[^\n]*\n[^\n]*Filter \(\(_seq#", neighbours)) == 1
    assert "SortMergeJoin" not in neighbours