"""Scalar functions on small hand-made values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from reelhouse.functions.keys import surrogate_key, ts_text
from reelhouse.functions.text import split_list
from reelhouse.functions.typing import blank_to_date, blank_to_decimal, blank_to_floor_int, floor_int_ok


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [("120.7", 120), ("-0.5", -1), ("12.9999999", 12), ("", None),
                                           ("1.5E+2", 150), (None, None)])
def test_floor_int(spark, text, expected):
    assert one(spark, blank_to_floor_int("v"), text) == expected


@pytest.mark.parametrize("junk", ["abc", "1,234", "12 min", "n/a", " 12", "—"])
def test_junk_numbers_do_not_type(spark, junk):
    assert one(spark, blank_to_floor_int("v"), junk) is None
    assert one(spark, floor_int_ok("v"), junk) is False


def test_decimal_exponent(spark):
    assert float(one(spark, blank_to_decimal("v"), "1.500E+07")) == 15_000_000.0


@pytest.mark.parametrize("text,expected", [("2021-02-28", dt.date(2021, 2, 28)), ("2021-02-30", None),
                                           ("2021", None), ("03/04/2021", None), ("", None)])
def test_dates(spark, text, expected):
    assert one(spark, blank_to_date("v"), text) == expected


def test_split_list_keeps_blank_and_splits_commas(spark):
    assert sorted(one(spark, split_list("v"), "A, B,A, ")) == ["", "A", "B"]
    assert one(spark, split_list("v"), "Acme, Inc.") == ["Acme", "Inc."]
    assert one(spark, split_list("v"), "") == []
    assert one(spark, split_list("v"), None) == []


def test_split_list_trims_only_spaces(spark):
    # a tab and a no-break space are not trimmed
    assert one(spark, split_list("v"), "\tA , B") == ["\tA", " B"]


def test_surrogate_keys(spark):
    assert one(spark, surrogate_key("v"), "Drama") == "205b8c9a6b18d476abc94908e0280ea5"
    assert one(spark, surrogate_key("v"), None) == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    ts = F.lit("2025-06-01 00:00:00").cast("timestamp_ntz")
    assert one(spark, surrogate_key(F.col("v"), ts_text(ts)), "1") == "5423a41980a14b26bcd2a59ccfae393e"


def test_money_and_text_helpers(spark):
    from reelhouse.functions.text import normalize_text, prefix_url
    from reelhouse.functions.typing import clean_money
    assert float(one(spark, clean_money("v"), "")) == 0.0
    assert float(one(spark, clean_money("v"), None)) == 0.0
    assert float(one(spark, clean_money("v"), "12.5")) == 12.5
    assert one(spark, normalize_text("v"), "  Title  ") == "Title"
    assert one(spark, normalize_text("v", lower=True), "EN") == "en"
    assert one(spark, prefix_url("v"), "/x.jpg") == "https://image.tmdb.org/t/p/w500/x.jpg"
    assert one(spark, prefix_url("v"), None) is None
