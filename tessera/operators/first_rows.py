"""One whole row of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_per_group(df: DataFrame, by: Sequence[str], order: Sequence[str], last: bool = False) -> DataFrame:
    """The first (or last) row of each group by ``order``, all columns from that one row.

    An aggregate with map-side combining: no group is gathered or sorted in one task.
    Nulls order first. Ties beyond ``order`` keep one of the tied rows.
    """
    pick = F.max_by if last else F.min_by
    row = pick(F.struct(*[F.col(c) for c in df.columns]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*by).agg(row.alias("_first")).select("_first.*")
