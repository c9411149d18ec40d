"""Comparing the members of groups in tasks of bounded size, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, group: list[str], member: str, block_rows: int) -> DataFrame:
    """Deal each group's rows to pairs of blocks, so that any two members meet in some pair.

    Adds ``_first`` and ``_second``: the two blocks that meet, the first not above the
    second, and ``_block``: the row's own. A group of up to ``block_rows`` rows is one
    block and is not copied. A larger one is cut by a hash of ``member`` and each row goes
    to every pair its block is in; no task holds more than about two blocks.
    ``members`` must be stored, because it is read twice.
    """
    sizes = members.groupBy(*group).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("_blocks"))
    sizes = sizes.where("_blocks > 0")
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    dealt = members.join(sizes, group).withColumn("_block", own)
    dealt = dealt.withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)")))
    return dealt.select(
        "*", F.least("_block", "_other").alias("_first"), F.greatest("_block", "_other").alias("_second")
    ).drop("_blocks", "_other")
