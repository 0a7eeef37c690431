"""Parsing, text normalisation and exact money arithmetic on hand-built rows."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.functions.keys import key_draw
from tillsight.functions.money import ratio_half_up, round_half_up
from tillsight.functions.parse import decimal_text, integer_text, iso_date_text
from tillsight.functions.text import phone_last10, title_trim


def test_integer_text(spark):
    values = [" 3", "+4", "-1", "2.0", "two", "", None, "\t5", "99999999999", "007"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(integer_text("s")).collect()]
    assert got == [3, 4, -1, None, None, None, None, None, None, 7]


def test_decimal_text(spark):
    values = ["1e3", " 12.345 ", "N/A", "1,204.50", "USD 12.00", "", None, "NaN", "Infinity", ".5", "-15.20"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(decimal_text("s")).collect()]
    assert got == [1000.0, 12.345, None, None, None, None, None, None, None, 0.5, -15.2]


def test_iso_dates_only(spark):
    values = ["2024-03-05", "2024/03/05", "March 5 2024", "05-03-2024", "2024-02-30", " 2024-03-05", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [str(r[0]) if r[0] else None for r in df.select(iso_date_text("s")).collect()]
    assert got == ["2024-03-05", None, None, None, None, None, None]


def test_title_trim_and_phone(spark):
    # made-up phone numbers and raw text variants for the test
    df = spark.createDataFrame([(" in-store ", "+1 (555) 010-2030"), ("UPI", "414-0823"), ("\tcompleted", None),
                                ("credit card", "001-804-520-3694")], "t string, p string")
    rows = df.select(title_trim("t"), phone_last10("p")).collect()
    assert [tuple(r) for r in rows] == [("In-store", "5550102030"), ("Upi", None), ("\tcompleted", None),
                                        ("Credit Card", "8045203694")]


@pytest.mark.parametrize("num,den", [(1.005, 1), (2.01, 2), (10.0, 3), (-2.5, 1), (0.0, 5), (1234567.895, 1),
                                     (100.0, 0), (99999.995, 7), (0.005, 1), (-0.015, 1)])
def test_ratio_half_up_is_exact(spark, num, den):
    df = spark.createDataFrame([(num, den)], "n double, d long")
    got = df.select(ratio_half_up("n", "d")).first()[0]
    if den == 0:
        assert got is None
        return
    q = (Decimal(repr(num)) / Decimal(den))
    want = float(q.copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(q))
    assert got == want


def test_round_half_up_of_sums(spark):
    df = spark.createDataFrame([(1.005,), (0.0049,), (12.345,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x")).collect()] == [1.01, 0.0, 12.35]


def test_key_draw_is_non_negative_and_stable(spark):
    df = spark.createDataFrame([(i,) for i in (-7, 0, 1, 3000000001, 2 ** 62)], "k long")
    got = [r[0] for r in df.select(key_draw(F.col("k"), 42, 100)).collect()]
    want = [((((k % 1000003) * 48271) + 42) % 1000003) % 100 for k in (-7, 0, 1, 3000000001, 2 ** 62)]
    assert got == want
