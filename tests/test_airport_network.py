import numpy as np

from tessera.plans.airport_network import airport_importance

DATED = "origin_airport_id int, dest_airport_id int"


def solved(flights, damping=0.85):
    """Importances from the linear equations, as a dense matrix."""
    ids = sorted({a for f in flights for a in f})
    counts = np.zeros((len(ids), len(ids)))
    for a, b in flights:
        counts[ids.index(b), ids.index(a)] += 1
    left = counts.sum(axis=0)
    moves = np.where(left > 0, counts / np.maximum(left, 1), 1 / len(ids))
    found = np.linalg.solve(np.eye(len(ids)) - damping * moves, np.full(len(ids), (1 - damping) / len(ids)))
    return dict(zip(ids, found, strict=True))


def test_importance_solves_its_equations(spark):
    # Repeated flights, a flight to its own start, an airport without departures, a separate flight and missing ids.
    flights = [(1, 2), (1, 2), (1, 3), (2, 1), (3, 3), (3, 4), (5, 6)]
    dated = spark.createDataFrame([*flights, (None, 1), (7, None)], DATED)
    airports = spark.createDataFrame([(1, "One"), (2, "Two"), (9, "Unused")], "airport_id int, name string")
    rows = airport_importance(dated, airports, tolerance=1e-6).collect()
    expected = solved(flights)
    assert {r.airport_id for r in rows} == set(expected) and len(rows) == len(expected)
    for row in rows:
        assert abs(row.importance / expected[row.airport_id] - 1) < 1e-5
        assert row.airport_name == {1: "One", 2: "Two"}.get(row.airport_id)


def test_importance_without_flights(spark):
    airports = spark.createDataFrame([(1, "One")], "airport_id int, name string")
    assert airport_importance(spark.createDataFrame([], DATED), airports).count() == 0
