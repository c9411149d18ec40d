"""Lenient typing of text columns.

Raw extracts arrive as text with stray spaces, decimals where integers are expected,
``NA`` markers, currency signs and counts such as ``10,000+``. These expressions type
them without ever failing a row: anything unreadable becomes null. They are plain
column expressions, so they stay inside whole-stage code generation and work the same
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A decimal number with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Special floating-point words, in any case.
SPECIAL_NUMBER_PATTERN = r"^(?i)[+-]?(nan|inf|infinity)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A decimal number whose integer part has at most 19 significant digits, as many as a
# 64-bit integer can have: optional sign, then digits with an optional fraction,
# or a bare fraction.
SAFE_INTEGER_PATTERN = r"^[+-]?(0*[0-9]{1,19}(\.[0-9]*)?|\.[0-9]+)$"


def integer_part(c: str | Column, type_name: str = "int") -> Column:
    """Text read as an integer: spaces trimmed, a decimal keeps its integer part.

    ``'12.5'`` gives 12 and ``'-0.7'`` gives 0 (truncation toward zero, done on the
    text so no rounding can creep in). Null, empty, ``'NA'`` and values outside the
    target range give null.

    The expression is kept small on purpose: one pattern test, a split at the point and
    a cast. Typing many columns in one projection then stays within the size the JIT
    compiles, which matters more for speed than the pattern test itself.
    """
    text = F.trim(_col(c))
    part = F.substring_index(text, ".", 1)
    # A bare fraction has no digits before the point and reads as 0; a number out of range stays null.
    whole = F.when(part.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(part.try_cast("bigint"))
    value = whole if type_name == "bigint" else whole.try_cast(type_name)
    return F.when(text.rlike(SAFE_INTEGER_PATTERN), value)


def lenient_number(c: str | Column, type_name: str = "double") -> Column:
    """Text read as a floating-point number the way a lenient cast does.

    Trimmed text in decimal or exponent form, or NaN / Inf / Infinity in any case,
    gives that value; everything else (``'$4.99'``, ``'3.0M'``, ``'NA'``) gives null.
    """
    text = F.trim(_col(c))
    readable = text.rlike(NUMBER_PATTERN) | text.rlike(SPECIAL_NUMBER_PATTERN)
    return F.when(readable, text.try_cast(type_name))


def digits_to_number(c: str | Column) -> Column:
    """Keep only the digits 0-9 and read them as a double; no digits gives null."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("double"))
