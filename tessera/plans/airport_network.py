"""The flight network: which airports matter most, counting flights from important ones for more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast
from tessera.plans.flights import dated_flights, type_airports
from tessera.session import materialize
from tessera.sources.files import read_table

DAMPING = 0.85
# Largest relative change of any airport in the last step.
TOLERANCE = 1e-11
# Steps between two stored results; the share of airports without departures is renewed there.
STEPS = 4


def airport_importance(dated: DataFrame, airports: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Share of visits each airport gets from a traveller who keeps flying.

    From an airport the traveller takes one of its departing flights, all equally likely, or with
    probability 1 - ``damping``, and always where nothing departs, starts anew at any airport.
    Flights that lack an airport do not count; an airport that the list lacks has a null name.

    Flights are summed per pair of airports once, so a step costs the same however many
    there are. Steps repeat until no airport changes; the error shrinks by ``damping`` or
    faster each time. Every few steps are stored, so a lost executor repeats little.
    """
    routes = dated.where("origin_airport_id is not null and dest_airport_id is not null")
    routes = materialize(routes.groupBy("origin_airport_id", "dest_airport_id").agg(F.count("*").alias("flights")), "routes")
    departures = routes.groupBy("origin_airport_id").agg(F.sum("flights").alias("departures"))
    shares = routes.join(departures, "origin_airport_id").select(
        F.col("origin_airport_id").alias("from_id"), F.col("dest_airport_id").alias("airport_id"), (F.col("flights") / F.col("departures")).alias("share")
    )
    shares = materialize(shares, "route-shares")
    ends = shares.select(F.col("from_id").alias("airport_id"), F.lit(True).alias("departs"))
    ends = ends.union(shares.select("airport_id", F.lit(False))).groupBy("airport_id").agg(F.max("departs").alias("departs"))
    ends = materialize(ends, "network-airports")
    # Each airport also passes its value to itself with share 0, which keeps all of them in every step.
    stays = ends.select(F.col("airport_id").alias("from_id"), "airport_id", F.lit(0.0).alias("share"), "departs")
    moves = materialize(shares.withColumn("departs", F.lit(None).cast("boolean")).unionByName(stays), "moves")

    total, change = ends.count(), 1.0
    ranks = ends.withColumn("importance", F.lit(1.0 / max(total, 1)))
    stranded = ends.where("not departs").count() / max(total, 1)  # importance of airports where nothing departs
    anew = (1 - damping + damping * stranded) / max(total, 1)
    while total and change > tolerance:
        for _ in range(STEPS):
            origins = ranks.select(F.col("airport_id").alias("from_id"), F.col("importance").alias("before"))
            ranks = moves.join(bounded_broadcast(origins, total), "from_id").groupBy("airport_id").agg(
                F.max("departs").alias("departs"), F.max(F.when(F.col("departs").isNotNull(), F.col("before"))).alias("before"),
                (anew + damping * F.sum(F.col("before") * F.col("share"))).alias("importance"),
            )
        ranks = materialize(ranks, "importance")
        change, stranded = ranks.agg(
            F.max(F.abs(F.col("importance") - F.col("before")) / F.col("importance")),
            F.sum(F.when(F.col("departs"), 0.0).otherwise(F.col("importance"))),
        ).first()
        last, anew = anew, (1 - damping + damping * stranded) / total
        change = max(change, abs(anew / last - 1))
    names = airports.groupBy("airport_id").agg(F.min("name").alias("airport_name"))
    return ranks.join(names, "airport_id", "left").select("airport_id", "airport_name", "importance")


def airport_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every airport that dated flights touch."""
    airports = type_airports(read_table(spark, data_dir, "airports"))
    return airport_importance(dated_flights(spark, data_dir, reused=False), airports)
