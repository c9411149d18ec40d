"""Restaurant visits: load, purchase counts, buyer totals and the best tables.

Raw visits come with the source's dotted header names (``day.of.week``,
``num.of.guests``) plus ``id``, ``hour``, ``table`` and ``dessert``. ``load_visits``
gives them working names; the other functions take the loaded visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.files import append_parquet

# Source column -> working name of a visit.
VISIT_RENAMES = {
    "day.of.week": "weekday",
    "num.of.guests": "num_of_guests",
    "hour": "shift",
    "table": "table",
    "dessert": "purchase",
}


def load_visits(raw: DataFrame) -> DataFrame:
    """Drop ``id`` and rename to weekday, num_of_guests, shift, table and purchase."""
    return raw.drop("id").withColumnsRenamed(VISIT_RENAMES).select(*VISIT_RENAMES.values())


def purchase_counts(visits: DataFrame, weekday: str = "Monday") -> DataFrame:
    """All visits, purchasing visits, and purchasing visits on ``weekday`` (one pass)."""
    purchase = F.col("purchase")
    return visits.agg(
        F.count("*").alias("all_visits"),
        F.count_if(purchase).alias("purchasing_visits"),
        F.count_if(purchase & (F.col("weekday") == weekday)).alias("weekday_purchases"),
    )


def buyer_totals(visits: DataFrame) -> DataFrame:
    """Over purchasing visits: total guests and mean table number."""
    return visits.where(F.col("purchase")).agg(
        F.sum("num_of_guests").cast("bigint").alias("total_guests"), F.avg("table").alias("avg_table")
    )


def buyers_by_weekday(visits: DataFrame) -> DataFrame:
    """Per weekday, guests and visits among purchasing visits."""
    return visits.where(F.col("purchase")).groupBy("weekday").agg(
        F.sum("num_of_guests").cast("bigint").alias("total_guests"), F.count("*").alias("num_of_visits")
    )


def top_tables(visits: DataFrame, k: int = 5) -> DataFrame:
    """The k tables with the highest share of purchasing visits, compared numerically."""
    per_table = visits.groupBy("table").agg(
        F.count_if(F.col("purchase")).alias("buyers"), F.count_if(~F.col("purchase")).alias("non_buyers")
    )
    total = F.col("buyers") + F.col("non_buyers")
    ranked = per_table.withColumn("ratio", F.when(total > 0, F.col("buyers") / total))
    return ranked.orderBy(F.col("ratio").desc_nulls_last(), F.col("table").asc_nulls_first()).limit(k)


def append_visits_history(visits: DataFrame, path: str) -> DataFrame:
    """Append this load to the dataset at ``path`` and return the whole dataset.

    Nothing is replaced or deduplicated: every rerun adds the rows again.
    """
    return append_parquet(visits, path)
