"""JSON message encoding and decoding, and seeded random columns for generated data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_json(df: DataFrame, cols: list[str] | None = None, name: str = "value") -> DataFrame:
    """Each row as one JSON object in a ``value`` column; null fields are left out.

    Timestamps keep their microseconds.
    """
    chosen = cols or df.columns
    return df.select(F.to_json(F.struct(*[F.col(c) for c in chosen]), {"timestampFormat": TIMESTAMP_FORMAT}).alias(name))


def project_once(df: DataFrame, cols: list[Column]) -> DataFrame:
    """Project ``cols`` so that each expression is evaluated exactly once per row.

    A filter on a parsed field would otherwise be pushed below the projection and the
    optimizer would re-parse the message once per field it references. Producing the
    columns from a one-element ``inline`` keeps later filters above the parse.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def decode_json(df: DataFrame, schema: StructType | str, source: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parse a JSON column (once per row) and flatten it.

    Unknown fields are ignored, a missing or mismatched field is null and a malformed
    message gives all nulls. ``keep`` names source columns carried alongside.
    """
    carried = [F.col(c) for c in (keep or [])]
    parsed = project_once(df, [*carried, F.from_json(F.col(source), schema).alias("_msg")])
    return parsed.select(*[c for c in (keep or [])], "_msg.*")


def json_text_map(c: str | Column) -> Column:
    """Every top-level field of a JSON object as text; malformed input gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.from_json(col, "map<string,string>")


def random_int(low: int, high: int, seed: int, *keys: str | Column) -> Column:
    """Uniform-looking integer in [low, high] derived from a hash of the key columns.

    The value depends only on the keys and the seed, never on partitioning or task
    order, so a regenerated table is identical.
    """
    span = high - low + 1
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return (F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(span)) + low).cast("int")
