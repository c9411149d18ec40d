"""Reconciliation of two extracts of the same dataset.

Intersect and two excepts would shuffle both inputs three times. Instead both sides
are tagged, unioned and grouped once by every column; one number per distinct row then
says whether it is in both extracts or only in one. Partial aggregation
collapses repeated rows before the shuffle, so a row repeated a billion times costs
one record per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCHED = None


def reconcile(
    a: DataFrame,
    b: DataFrame,
    labels: tuple[str, str] = ("flights", "flights_raw"),
    tag: str = "source_of_data",
) -> DataFrame:
    """One row per distinct row of either side; ``tag`` is null when the row is in both.

    Otherwise ``tag`` holds the label of the only side that has it. Nulls compare equal
    (grouping semantics), as with ``intersect`` and ``subtract``.
    """
    cols = a.columns
    # 1 and 2 name the sides; their bits add up to 3 for a row that both have.
    tagged = a.select(*cols, F.lit(1).alias("_sides")).unionByName(b.select(*cols, F.lit(2).alias("_sides")))
    grouped = tagged.groupBy(*cols).agg(F.bit_or("_sides").alias("_sides"))
    label = F.when(F.col("_sides") == 1, F.lit(labels[0])).when(F.col("_sides") == 2, F.lit(labels[1]))
    return grouped.select(*cols, label.alias(tag))


def matched_rows(reconciled: DataFrame, tag: str = "source_of_data") -> DataFrame:
    """Rows present in both extracts, without the tag."""
    return reconciled.where(F.col(tag).isNull()).drop(tag)


def unmatched_rows(reconciled: DataFrame, tag: str = "source_of_data") -> DataFrame:
    """Rows present in only one extract, with the tag naming it."""
    return reconciled.where(F.col(tag).isNotNull())
