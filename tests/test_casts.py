import math

import pytest
from tessera.functions.casts import digits_to_number, integer_part, lenient_number

INTEGER_CASES = [
    ("7", 7), (" 7", 7), ("12.5", 12), ("-12.5", -12), ("-0.7", 0), ("+3", 3), ("007", 7), (".5", 0),
    ("-.5", 0), ("12.", 12), ("NA", None), ("", None), (None, None), ("1e3", None), ("1.2.3", None),
    (".", None), ("+", None), ("-", None), ("2147483647", 2147483647), ("2147483648", None),
    ("-2147483648", -2147483648), ("99999999999", None), ("0000000000000000000012", 12), ("1 2", None),
    ("\t7", None), ("0x10", None),
]


@pytest.mark.parametrize("text,expected", INTEGER_CASES)
def test_integer_part(spark, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(integer_part("s").alias("v")).first()
    assert row.v == expected


NUMBER_CASES = [
    ("4.99", 4.99), (" 4.5 ", 4.5), ("$4.99", None), ("3.0M", None), ("1e3", 1000.0), ("5.5e-05", 5.5e-05),
    ("-0.5", -0.5), ("NA", None), ("", None), (None, None), ("Infinity", math.inf), ("-inf", -math.inf),
    ("1.5d", None), ("0x10", None), (".5", 0.5),
]


@pytest.mark.parametrize("text,expected", NUMBER_CASES)
def test_lenient_number(spark, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(lenient_number("s").alias("v")).first()
    assert row.v == expected


def test_lenient_number_nan(spark):
    rows = spark.createDataFrame([("NaN",), ("nan",)], "s string").select(lenient_number("s").alias("v")).collect()
    assert all(math.isnan(r.v) for r in rows)


def test_lenient_number_as_float(spark):
    row = spark.createDataFrame([("0.227415",)], "s string").select(lenient_number("s", "float").alias("v"))
    assert dict(row.dtypes)["v"] == "float"


@pytest.mark.parametrize("text,expected", [("10,000+", 10000.0), ("Free", None), (None, None), ("1,000,000+", 1e6)])
def test_digits_to_number(spark, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(digits_to_number("s").alias("v")).first()
    assert row.v == expected


def test_typing_stays_native(spark):
    df = spark.createDataFrame([("1",)], "s string").select(integer_part("s"), lenient_number("s"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_integers_of_nineteen_digits(spark):
    texts = ["9223372036854775807", "-9223372036854775808", "9223372036854775808", "-.5", "12.5"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(integer_part("s", "bigint").alias("v")).collect()
    assert [r.v for r in rows] == [2**63 - 1, -(2**63), None, 0, 12]
