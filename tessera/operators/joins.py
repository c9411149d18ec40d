"""Join helpers: size-checked broadcasts, null-safe keys and role-playing dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side (in rows) that is ever shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Largest side in bytes, where Spark knows the size from stored files or literal rows.
DEFAULT_BROADCAST_BYTES = 128 << 20


def estimated_bytes(df: DataFrame) -> int | None:
    """Spark's own estimate of a table's size, or None where it has none."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size if size < 1 << 60 else None


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    The count runs a job, so pass a side that is cheap to count: a file scan, a
    literal table or a materialised aggregate. Beyond the bound the side is returned
    unchanged and Spark plans a shuffle join (with AQE skew splitting).
    """
    if (estimated_bytes(df) or 0) > max_bytes:
        return df
    return F.broadcast(df) if df.count() <= max_rows else df


def bounded_broadcast(df: DataFrame, row_bound: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a side whose row count is bounded by construction (no job needed).

    ``row_bound`` is the proven upper bound, for example the days of a calendar range.
    """
    return F.broadcast(df) if row_bound <= max_rows else df


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join on same-named keys where the ``null_safe`` keys also match null to null.

    The right-hand key columns are dropped, so the result has one copy of each key.
    """
    nulls = set(keys if null_safe is None else null_safe)
    tagged = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond: list[Column] = []
    for k in keys:
        lhs, rhs = left[k], tagged[f"__r_{k}"]
        cond.append(lhs.eqNullSafe(rhs) if k in nulls else lhs == rhs)
    joined = left.join(tagged, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def anti_join(df: DataFrame, exclude: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``exclude`` (the exclude side is size-checked)."""
    return df.join(broadcast_if_small(exclude.select(key).distinct()), key, "left_anti")


def broadcast_lookup(df: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Recode through a lookup table on ``key``; with ``inner`` unknown labels drop."""
    return df.join(broadcast_if_small(lookup), key, how)


def role_join(
    fact: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: dict[str, dict[str, str]],
    how: str = "inner",
) -> DataFrame:
    """Join one dimension several times, once per role.

    ``roles`` maps a fact column to the renaming of dimension columns for that role,
    e.g. ``{"origin_id": {"name": "origin_name"}, "dest_id": {"name": "dest_name"}}``.
    """
    out = fact
    for fact_col, renames in roles.items():
        side = dim.select(F.col(dim_key).alias(f"__k_{fact_col}"), *[F.col(s).alias(t) for s, t in renames.items()])
        out = out.join(side, out[fact_col] == side[f"__k_{fact_col}"], how).drop(f"__k_{fact_col}")
    return out


def join_periods(
    events: DataFrame, periods: DataFrame, by: Sequence[str], at: str, start: str, end: str, bucket_seconds: int = 3600
) -> DataFrame:
    """Events with each period of the same ``by`` keys that holds their time; both ends are included.

    A range join without comparing everything: a period is copied to the stretches of
    ``bucket_seconds`` that it touches, and an event looks in its own. Choose a stretch of
    about a usual period's length.
    """
    bucket = lambda c: F.floor(F.unix_seconds(F.col(c)) / bucket_seconds)
    touched = periods.withColumn("_bucket", F.explode(F.sequence(bucket(start), bucket(end))))
    joined = events.withColumn("_bucket", bucket(at)).join(touched, [*by, "_bucket"])
    return joined.where(F.col(at).between(F.col(start), F.col(end))).drop("_bucket")
