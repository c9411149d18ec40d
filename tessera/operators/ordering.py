"""Skew-safe ordered computations within groups.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task. When one
carrier or department holds a third of a 100 TB table, that task never finishes. The
operators here give the same answers (row numbers, ranks, running sums, neighbours)
without ever gathering a group in one place:

1. Range-partition and sort the rows by (group, order). Range bounds are sampled over
   the whole key, so a hot group is split over many tasks.
2. Number the sorted rows with ``monotonically_increasing_id`` and store them. Running sums
   and neighbours are window functions over (partition, group), which splits a hot group.
3. Summarise each (partition, group) segment into a small table, turn it into per-segment
   offsets (a window over at most #partitions rows per group) and join the offsets back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small, null_safe_join
from tessera.session import materialize

POS = "_pos"
GROUP_SIZE = "_group_size"
ROW = "_row"


def _numbered(df: DataFrame, by: list[str], order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Rows sorted by group and order over all partitions, with a rising number (``_row``).

    The number's upper bits are the partition, so numbers within a partition are consecutive.
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    ranged = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    return ranged.withColumn(ROW, F.monotonically_increasing_id())


def _with_part(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_part", F.shiftright(ROW, 33))


def ordered_positions(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    running: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add each row's 1-based position within its group (``_pos``) and the group size.

    ``order`` must be a total order within each group (add tie-break columns) so the
    numbering is deterministic. For every column in ``running`` the result also holds
    ``_run_sum_<col>`` and ``_run_cnt_<col>``: the sum and the non-null count of that
    column over the group's rows up to and including this one, and ``_total_<col>`` the
    sum over the whole group. Null group keys form their own group.
    """
    by = list(by)
    running = list(running)
    scanned = _with_part(materialize(_numbered(df, by, order, partitions), "ordered-rows"))
    upto = Window.partitionBy("_part", *by).orderBy(ROW).rowsBetween(Window.unboundedPreceding, 0)
    sums = {f"_run_sum_{v}": F.coalesce(F.sum(F.col(v).cast("double")).over(upto), F.lit(0.0)) for v in running}
    scanned = scanned.withColumns(sums | {f"_run_cnt_{v}": F.count(v).over(upto) for v in running})

    seg_aggs = [F.min(ROW).alias("_seg_first"), F.count("*").alias("_seg_rows")]
    for v in running:
        seg_aggs += [F.sum(F.col(v).cast("double")).alias(f"_seg_sum_{v}"), F.count(v).alias(f"_seg_cnt_{v}")]
    segments = scanned.groupBy("_part", *by).agg(*seg_aggs)
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offs = [
        (F.coalesce(F.sum("_seg_rows").over(before), F.lit(0)) - F.col("_seg_first") + 1).alias("_off_rows"),
        F.sum("_seg_rows").over(whole).alias(GROUP_SIZE),
    ]
    for v in running:
        offs += [
            F.coalesce(F.sum(f"_seg_sum_{v}").over(before), F.lit(0.0)).alias(f"_off_sum_{v}"),
            F.coalesce(F.sum(f"_seg_cnt_{v}").over(before), F.lit(0)).alias(f"_off_cnt_{v}"),
            F.sum(f"_seg_sum_{v}").over(whole).alias(f"_total_{v}"),
        ]
    offsets = materialize(
        segments.select("_part", *[F.col(c).alias(f"_o_{c}") for c in by], *offs), "ordered-offsets"
    )
    cond = [scanned["_part"] == offsets["_part"]] + [scanned[c].eqNullSafe(offsets[f"_o_{c}"]) for c in by]
    joined = scanned.join(broadcast_if_small(offsets), cond, "inner")
    cols = [scanned[c] for c in df.columns]
    cols += [(F.col(ROW) + F.col("_off_rows")).alias(POS), F.col(GROUP_SIZE)]
    for v in running:
        cols += [
            (F.col(f"_run_sum_{v}") + F.col(f"_off_sum_{v}")).alias(f"_run_sum_{v}"),
            (F.col(f"_run_cnt_{v}") + F.col(f"_off_cnt_{v}")).alias(f"_run_cnt_{v}"),
            F.col(f"_total_{v}"),
        ]
    return joined.select(*cols)


def ntile_of(position: Column, size: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 1-based position; the first size % buckets get one extra row."""
    q = F.floor(size / buckets)
    rem = size - q * buckets
    big = rem * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((position - 1 - big) / q) + 1
    ).cast("int")


def rank_measures(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    tie_break: Sequence[str],
    buckets: int = 2,
) -> DataFrame:
    """Every standard ranking measure within ``by`` ordered by ``value`` ascending, nulls first.

    ``rank``, ``dense_rank``, ``percent_rank`` and ``cume_dist`` treat equal values as
    ties; ``row_number`` and ``ntile`` break ties by ``tie_break`` (ascending, nulls
    first). Skew-safe: no group is ever gathered in one task.
    """
    by = list(by)
    order = [F.col(value).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tie_break]
    pos = materialize(ordered_positions(df, by, order), "positions")
    # Ties share the lowest and highest position of their value; the dense rank is the
    # value's own position among the distinct values of the group.
    ties = pos.groupBy(*by, value).agg(F.min(POS).alias("_first"), F.max(POS).alias("_last"))
    ranked = ordered_positions(ties, by, [F.col(value).asc_nulls_first()])
    dense = materialize(
        ranked.select(*[F.col(c).alias(f"_t_{c}") for c in by + [value]], "_first", "_last", F.col(POS).alias("_dense")),
        "rank-ties",
    )
    cond = [pos[c].eqNullSafe(dense[f"_t_{c}"]) for c in by + [value]]
    joined = pos.join(broadcast_if_small(dense), cond, "inner")
    n = F.col(GROUP_SIZE)
    return joined.select(
        *[pos[c] for c in df.columns],
        F.col(POS).cast("int").alias("row_number"),
        F.col("_first").cast("int").alias("rank"),
        F.col("_dense").cast("int").alias("dense_rank"),
        F.when(n <= 1, F.lit(0.0)).otherwise((F.col("_first") - 1) / (n - 1)).alias("percent_rank"),
        ntile_of(F.col(POS), n, buckets).alias("ntile"),
        (F.col("_last") / n).alias("cume_dist"),
    )


def neighbours(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    value: str,
    offsets: Sequence[int] = (1, 2),
    prefix: tuple[str, str] = ("lag_", "lead_"),
    partitions: int | None = None,
) -> DataFrame:
    """Attach ``value`` of the rows ``offsets`` places before (lag) and after (lead).

    Windows over (partition, group) find every neighbour in the same partition. Only rows
    within ``max(offsets)`` places of such a segment's edge can have one elsewhere. These few
    rows are looked at once more by themselves, where the rows of both sides of an edge
    are neighbours.
    """
    by, depth = list(by), max(offsets)
    shifts = {f"{name}{d}": (shift, d) for name, shift in zip(prefix, (F.lag, F.lead)) for d in offsets}
    rows = _with_part(materialize(_numbered(df, by, order, partitions), "ordered-rows"))
    segment = Window.partitionBy("_part", *by)
    inside = segment.orderBy(ROW)
    found = rows.withColumns(
        {name: shift(value, d).over(inside) for name, (shift, d) in shifts.items()}
        | {"_seq": F.row_number().over(inside), "_left": F.count("*").over(segment) - F.row_number().over(inside)}
    )
    found = materialize(found, "neighbours")
    on_edge = (F.col("_seq") <= depth) | (F.col("_left") < depth)
    whole = Window.partitionBy(*by).orderBy(ROW)
    crossing = {name: F.col("_seq") <= d if shift is F.lag else F.col("_left") < d for name, (shift, d) in shifts.items()}
    fixed = found.where(on_edge).withColumns(
        {name: F.when(crossing[name], shift(value, d).over(whole)).otherwise(F.col(name)) for name, (shift, d) in shifts.items()}
    )
    columns = [*df.columns, *shifts]
    return found.where(~on_edge).select(*columns).unionByName(fixed.select(*columns))


def greatest_before(df: DataFrame, by: Sequence[str], at: str, value: Column, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the group's rows whose ``at`` (a long, never null) is smaller.

    With a struct that begins with ``at``, this is an as-of join: the last earlier row that has
    a value. Null keys form their own group. Rows are split by ranges of group and ``at``, so
    a hot group is many tasks' work; each gets what the ranges before it hold from a small table.
    """
    by, n_parts = list(by), partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_value", value).repartitionByRange(n_parts, *[F.col(c) for c in by], F.col(at))
    rows = materialize(ranged.withColumn("_part", F.spark_partition_id()), "ranges-of-time")
    earlier = Window.partitionBy("_part", *by).orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    parts = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    highest = rows.groupBy("_part", *by).agg(F.max("_value").alias("_highest"))
    carried = highest.select("_part", *by, F.max("_highest").over(parts).alias("_carried")).where("_carried is not null")
    carried = broadcast_if_small(materialize(carried, "carried-values"))
    joined = null_safe_join(rows.withColumn("_found", F.max("_value").over(earlier)), carried, ["_part", *by], "left", null_safe=by)
    return joined.select(*df.columns, F.greatest("_found", "_carried").alias(name))
