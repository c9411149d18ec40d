import datetime as dt
import json
import random

import pytest
from tessera.operators.joins import join_periods
from tessera.streaming.runner import run

T0 = dt.datetime(2026, 3, 2, 6, 0, 0)


def test_periods_of_any_length_hold_their_events(spark):
    rng = random.Random(8)
    time = lambda s: T0 + dt.timedelta(seconds=s)
    periods = [(rng.randrange(3), i, time(a := rng.randrange(90_000)), time(a + rng.choice([0, 50, 9_000, 60_000]))) for i in range(60)]
    events = [(rng.choice([0, 0, 1, 2, None]), i, time(rng.randrange(100_000))) for i in range(300)]
    events += [(p[0], 1000 + p[1], p[3]) for p in periods]
    got = join_periods(spark.createDataFrame(events, "k int, e int, at timestamp"), spark.createDataFrame(periods, "k int, p int, a timestamp, b timestamp"), ["k"], "at", "a", "b")
    expected = [(e[1], p[1]) for e in events for p in periods if e[0] == p[0] and p[2] <= e[2] <= p[3]]
    assert sorted((r.e, r.p) for r in got.collect()) == sorted(expected)
