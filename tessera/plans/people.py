"""People: cohort profiles, the tallest person of a cohort, weight by age.

People rows hold ``person_id``, ``Sex``, ``Age``, ``Height`` and ``Weight``; all
comparisons are numeric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort_profile(people: DataFrame, sex: str = "m") -> DataFrame:
    """Count, mean height and mean weight of the people of one sex."""
    return people.where(F.col("Sex") == sex).agg(
        F.count("*").alias("num_of_people"), F.avg("Height").alias("avg_height"), F.avg("Weight").alias("avg_weight")
    )


def tallest_in_cohort(people: DataFrame, sex: str = "f", older_than: int = 40) -> DataFrame:
    """The tallest person of ``sex`` older than ``older_than``; ties go to the smallest id."""
    cohort = people.where((F.col("Sex") == sex) & (F.col("Age") > older_than) & F.col("Height").isNotNull())
    return cohort.orderBy(F.col("Height").desc(), F.col("person_id").asc()).limit(1).select(
        "person_id", "Sex", "Age", "Height", "Weight"
    )


def weight_by_age(people: DataFrame) -> DataFrame:
    """Mean weight per age, oldest first."""
    return people.groupBy("Age").agg(F.avg("Weight").alias("avg_weight")).orderBy(F.col("Age").desc_nulls_last())
