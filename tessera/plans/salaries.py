"""Salaries: per-department summaries and rankings.

Salary rows hold ``employee_name``, ``department``, ``salary`` and an id used to break
ties. A department can hold a large share of all employees, so rankings use the
skew-safe ordered scan instead of one window task per department.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import rank_measures


def department_salary_summary(salaries: DataFrame) -> DataFrame:
    """One row per department: head count, mean, total, lowest and highest salary."""
    return salaries.groupBy("department").agg(
        F.count("*").alias("num_of_employees"),
        F.avg("salary").alias("avg_salary"),
        F.sum("salary").alias("sum_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def salary_ranks(salaries: DataFrame, tie_break: str = "c_custkey", buckets: int = 2) -> DataFrame:
    """Every ranking measure of salary within its department (ascending, nulls first)."""
    cols = [tie_break, "employee_name", "department", "salary"]
    return rank_measures(salaries.select(*cols), ["department"], "salary", [tie_break], buckets)
