"""Column expressions: whitespace, symbols, contacts, splits, names, dates."""

from __future__ import annotations

import datetime

import pytest

from strata.functions.dates import calendar_columns, date_id, parse_date
from strata.functions.text import (
    clean_phone,
    clean_text,
    snake_case,
    split_address,
    split_compound,
    split_first_space,
    strip_symbols,
    trim_ws,
)


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_trim_removes_unicode_whitespace(spark):
    assert one(spark, "\t  Hello World 　\n", trim_ws("v")) == "Hello World"
    assert one(spark, None, trim_ws("v")) is None
    assert one(spark, "  MiXeD  ", clean_text("v")) == "mixed"


def test_strip_symbols_deletes_and_is_idempotent(spark):
    assert one(spark, "Red@#Fox!!", strip_symbols("v")) == "redfox"
    assert one(spark, "  HeLLo@# WoRLD!!  ", strip_symbols("v")) == "hello world"
    twice = one(spark, "Ça va? Très_bien!", strip_symbols(strip_symbols("v")))
    assert twice == one(spark, "Ça va? Très_bien!", strip_symbols("v")) == "ça va trèsbien"


def test_phone_keeps_digits_and_plus(spark):
    # A made-up phone number.
    assert one(spark, "+1 (555) 010-2000 x12", clean_phone("v")) == "+1555010200012"
    assert one(spark, "n/a", clean_phone("v")) == ""


# Made-up names.
@pytest.mark.parametrize("name,parts", [
    ("Ana Maria Reyes", ["Ana Maria", "Reyes"]),
    ("Ana", ["Ana", ""]),
    ("Ana  Reyes", ["Ana", "Reyes"]),
    ("  Ana\tB  C  D ", ["Ana B C", "D"]),
])
def test_split_compound(spark, name, parts):
    row = spark.createDataFrame([(name,)], "v string").select(*split_compound("v", 2)).first()
    assert list(row) == parts


def test_split_first_space(spark):
    row = spark.createDataFrame([("Ana Maria Reyes",), ("Cher",)], "v string").select(*split_first_space("v")).collect()
    assert [tuple(r) for r in row] == [("Ana", "Maria Reyes"), ("Cher", None)]


@pytest.mark.parametrize("address,expected", [
    ("Flat 2, 9 Oak St, Leith, Edinburgh EH6", ("Flat 2, 9 Oak St", "Leith", "EH6")),
    ("282 Driyaot St, Quosel BE3", ("282 Driyaot St", "Quosel", "BE3")),
    ("Somewhere", ("Somewhere", "", "")),
])
def test_split_address(spark, address, expected):
    row = spark.createDataFrame([(address,)], "v string").select(*split_address("v")).first()
    assert tuple(row) == expected


@pytest.mark.parametrize("name,expected", [
    ("Order ID", "order_id"), ("TransactionID", "transaction_id"), ("Customer_PhoneNumber", "customer_phonenumber"),
    ("FullName", "full_name"), ("Group", "group"), ("DeliveryTime_min", "deliverytime_min"),
    ("HTTPResponse", "http_response"), ("unit-price", "unit_price"),
])
def test_snake_case(name, expected):
    assert snake_case(name) == expected


@pytest.mark.parametrize("text,expected", [
    ("2023-03-05", datetime.date(2023, 3, 5)),
    ("2022-02-16 14:05:00", datetime.date(2022, 2, 16)),
    ("3/10/2024", datetime.date(2024, 3, 10)),
    ("14-09-2024", datetime.date(2024, 9, 14)),
    ("June 17, 2021", datetime.date(2021, 6, 17)),
    ("31/02/2023", None),
    ("N/A", None),
    ("", None),
    (None, None),
])
def test_parse_mixed_dates(spark, text, expected):
    assert one(spark, text, parse_date("v")) == expected


def test_calendar_parts(spark):
    df = spark.createDataFrame([(datetime.date(2024, 3, 31),)], "d date")
    row = df.select(date_id("d").alias("id"), *[e.alias(n) for n, e in calendar_columns("d").items()]).first()
    assert row["id"] == 20240331
    assert (row["day"], row["month"], row["year"], row["quarter"]) == (31, 3, 2024, 1)
    assert row["iso_week"] == 13
    assert (row["day_name"], row["month_name"]) == ("Sunday", "March")
    assert row["is_weekend"] is True and row["is_month_end"] is True


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(" a ",)], "v string").select(strip_symbols("v"), parse_date("v"), trim_ws("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
