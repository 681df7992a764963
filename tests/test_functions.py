"""Column functions: canonical mappings, parsing and rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subledger.functions import canonical as C
from subledger.functions import cleaning as K
from subledger.schemas import RATES_TEXT


def _one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("value,expected", [("new", C.STARTED), ("RENEW", C.RENEWED), ("Cancel", C.CANCELLED),
                                            ("upgrade", "UPGRADE"), (None, None)])
def test_map_event_type(spark, value, expected):
    assert _one(spark, C.map_event_type, value) == expected


@pytest.mark.parametrize("plan,tier,period", [
    ("premium_monthly", "premium", "monthly"), ("standard_yearly", "standard", "yearly"),
    ("Premium_Monthly", "unknown", "unknown"), ("premium-monthly-promo", "premium", "monthly"),
    ("trial", "unknown", "unknown"), (None, "unknown", "unknown")])
def test_plan_decoding(spark, plan, tier, period):
    assert _one(spark, C.plan_tier, plan) == tier
    assert _one(spark, C.plan_period, plan) == period


@pytest.mark.parametrize("value,expected", [("Euro", "EUR"), ("euro", "EURO"), ("eur", "EUR"), (None, None)])
def test_normalize_currency(spark, value, expected):
    assert _one(spark, C.normalize_currency, value) == expected


@pytest.mark.parametrize("value,expected", [("", "unknown"), (None, "unknown"), ("de", "de"), (" DE", " DE")])
def test_default_country(spark, value, expected):
    assert _one(spark, C.default_country, value) == expected


@pytest.mark.parametrize("value,expected", [(1.005, 1.01), (2.675, 2.68), (-1.005, -1.01), (0.004, 0.0),
                                            (None, None)])
def test_round_money_half_away_from_zero(spark, value, expected):
    assert _one(spark, C.round_money, value, "double") == expected


def test_monthly_revenue(spark):
    rows = [(C.CANCELLED, "monthly", 10.0, 1.0), (C.STARTED, "yearly", 120.0, 0.5), (C.RENEWED, "monthly", 10.0, 0.9),
            ("OTHER", "weird", 3.0, 1.0), (C.STARTED, "monthly", None, 1.0)]
    df = spark.createDataFrame(rows, "t string, p string, a double, r double")
    got = [r[0] for r in df.select(C.monthly_revenue(F.col("t"), F.col("p"), F.col("a"), F.col("r"))).collect()]
    assert got == [0.0, 5.0, 9.0, 3.0, None]


@pytest.mark.parametrize("value,expected", [
    ("2024-01-01T09:57:45Z", dt.datetime(2024, 1, 1, 9, 57, 45)),
    ("2024-01-01T09:57:45+02:00", dt.datetime(2024, 1, 1, 7, 57, 45)),
    ("2024-01-01T09:57:45", dt.datetime(2024, 1, 1, 9, 57, 45)),
    ("garbage", None)])
def test_iso_instant(spark, value, expected):
    assert _one(spark, K.iso_instant, value) == expected


@pytest.mark.parametrize("value,expected", [("true", True), ("False", False), ("TRUE", True), ("yes", None),
                                            ("1", None), ("", None), (None, None)])
def test_parse_flag(spark, value, expected):
    assert _one(spark, K.parse_flag, value) == expected


@pytest.mark.parametrize("value", K.NULL_TOKENS)
def test_null_tokens(spark, value):
    assert _one(spark, K.null_tokens_to_null, value) is None


def test_number_pattern(spark):
    good = ["1", "-1.5", "+.5", "1e3", "12.", "0.30"]
    bad = ["1d", "NaN", "Infinity", "12,5", " 1", "abc"]
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    flags = [r[0] for r in df.select(K.number_is_bad(F.col("v"))).collect()]
    assert flags == [False] * len(good) + [True] * len(bad)


def test_resolve_zone_passthrough(spark):
    assert _one(spark, K.resolve_zone, "GMT") == "UTC"
    assert _one(spark, K.resolve_zone, "Europe/Paris") is None
    assert _one(spark, lambda c: K.resolve_zone(c, passthrough=True), "Europe/Paris") == "Europe/Paris"


def test_conform_schema(spark):
    df = spark.createDataFrame([("2025-01-01", "1.5", "USD", "extra")], "date string, rate_to_eur string, "
                               "currency string, junk string")
    out = K.conform_schema(df, RATES_TEXT)
    assert out.columns == ["date", "currency", "rate_to_eur"]
    with pytest.raises(Exception):
        K.conform_schema(df.drop("currency"), RATES_TEXT).collect()


def test_zone_names_are_resolved_once_for_all_rows(spark):
    rows = [("2025-07-01 12:00:00", "AEST"), ("2025-01-01 12:00:00", "PST"), ("2025-07-01 12:00:00", "GMT")]
    utc = K.with_utc_times(spark.createDataFrame(rows, "ts string, tz string"), ["ts"])
    assert [r["ts"] for r in utc.select(F.date_format("ts", "yyyy-MM-dd HH:mm").alias("ts")).collect()] == [
        "2025-07-01 02:00", "2025-01-01 20:00", "2025-07-01 12:00"]
    assert "convert_timezone" not in utc._jdf.queryExecution().optimizedPlan().toString()     # looks both zones up for every row
