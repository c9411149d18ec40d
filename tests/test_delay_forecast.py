import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.plans.delay_forecast import delay_forecast, delay_forecast_job

DATED = (
    "day_of_month int, day_of_week int, Carrier string, origin_airport_id int, dest_airport_id int, "
    "dep_delay int, arr_delay int, flight_date date"
)
BEFORE, AFTER = dt.date(2020, 6, 1), dt.date(2020, 12, 1)


def test_forecast_beats_the_departure_delay(spark, tables_root):
    got = delay_forecast_job(spark, os.path.join(tables_root, "sf0.01")).where("dep_delay is not null and arr_delay is not null")
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("arr_delay")))
    flights, predicted, departure = got.agg(F.count("*"), error("predicted_arr_delay"), error("dep_delay")).first()
    assert flights > 1000 and predicted < departure - 0.3


def test_forecast_covers_missing_and_unseen_values_and_ignores_the_answer(spark):
    history = [(1, 2, "A", 1, 2, 10, 5, BEFORE)] * 3 + [(1, 2, "B", 1, 3, None, 40, BEFORE), (1, 2, "B", 1, 3, 4, None, BEFORE)]
    coming = [("A", 1, 2, 10), ("A", 1, 2, None), (None, None, None, None), ("Z", 8, 9, 0)]
    answer = lambda a: spark.createDataFrame(history + [(1, 3, *c, a, AFTER) for c in coming], DATED)
    rows = lambda df: sorted((str(r.Carrier), str(r.dep_delay), r.predicted_arr_delay) for r in delay_forecast(df).collect())
    got = rows(answer(None))
    assert got == rows(answer(900))
    found = {key[:2]: key[2] for key in got}
    assert found["A", "10"] == 5 and found["Z", "0"] == -5 and found["A", "None"] == 5 and found["None", "None"] == 5


def test_forecast_without_history(spark):
    coming = spark.createDataFrame([(1, 3, "A", 1, 2, 7, 9, AFTER), (1, 3, "A", 1, 2, None, 9, AFTER)], DATED)
    assert sorted(r.predicted_arr_delay for r in delay_forecast(coming).collect()) == [0, 7]
