"""Column helpers: lenient typing, exact rounding, dates and text rules."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import functions as F

from parcelframe.functions.dates import epoch_ms_to_local_date, epoch_ms_to_utc_date, week_start_monday
from parcelframe.functions.numeric import lenient_long, mean_half_up, nan_to_null, price_in_billions, scaled_units
from parcelframe.functions.text import (
    PHONE_PATTERN,
    mentions_phrase_in_any,
    normalized_account,
    normalized_name,
    normalized_subject,
    phone_mentions,
)


def test_lenient_long(spark):
    df = spark.createDataFrame([("12",), ("12.0",), ("12.7",), ("x",), (None,), ("NaN",), ("1.776077143045E12",), (" 7 ",)], "t string")
    got = [r[0] for r in df.select(lenient_long("t")).collect()]
    assert got == [12, 12, 12, None, None, None, 1776077143045, 7]


def test_price_and_rounding_are_half_up_on_decimals(spark):
    df = spark.createDataFrame([(3456500000, 50.005), (2500000000, 57.605), (1005000000, 1.005)], "p bigint, x double")
    got = df.select(price_in_billions("p"), F.round("x", 2)).collect()
    assert [tuple(r) for r in got] == [(3.457, 50.01), (2.5, 57.61), (1.005, 1.01)]


def test_mean_half_up_ties(spark):
    # 1.005 and 1.015 average to 1.01 exactly; 2.5 and 2.52 to 2.51
    df = spark.createDataFrame([(1, 1.005), (1, 1.015), (2, 2.5), (2, 2.52), (3, None)], "g int, x double")
    got = dict(df.groupBy("g").agg(mean_half_up(scaled_units("x", 3), 3, 2).alias("m")).collect())
    assert got == {1: 1.01, 2: 2.51, 3: None}


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.5,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [None, None, 1.5]


def test_epoch_days_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1704153599999,), (1704153600000,), (1704128400000,)], "ms bigint")
    expected = [("2024-01-01", "2024-01-02"), ("2024-01-02", "2024-01-02"), ("2024-01-01", "2024-01-02")]
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = df.select(epoch_ms_to_utc_date("ms").cast("string"),
                        epoch_ms_to_local_date("ms", "Asia/Ho_Chi_Minh").cast("string")).collect()
        assert [tuple(r) for r in got] == expected
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([("2026-03-02",), ("2026-03-08",), ("2026-03-09",)], "d string")
    got = [r[0].isoformat() for r in df.select(week_start_monday(F.to_date("d"))).collect()]
    assert got == ["2026-03-02", "2026-03-02", "2026-03-09"]


def test_account_normalisation(spark):
    df = spark.createDataFrame([(" 7700000023.0 ",), ("NaN",), ("",), ("  ",), (None,), ("3000000001",)], "a string")
    assert [r[0] for r in df.select(normalized_account("a")).collect()] == ["7700000023", None, None, None, None, "3000000001"]


def test_subject_normalisation_composes_unicode(spark):
    decomposed = unicodedata.normalize("NFD", "Nhà  Đẹp ")
    df = spark.createDataFrame([(decomposed,), ("  NHÀ   đẹp",), ("nan",), ("",)], "s string")
    got = [r[0] for r in df.select(normalized_subject("s")).collect()]
    assert got[0] == got[1] == "nhà đẹp"
    assert got[2:] == [None, None]


def test_ward_name_normalisation(spark):
    df = spark.createDataFrame([("  phường   bình  thạnh ",), (unicodedata.normalize("NFD", "PHƯỜNG  AN"),)], "s string")
    got = [r[0] for r in df.select(normalized_name("s")).collect()]
    assert got == ["Phường Bình Thạnh", "Phường An"]


def test_title_certificate_mention_ignores_diacritics(spark):
    df = spark.createDataFrame([("Có SỔ HỒNG riêng",), ("so  hong",), ("sổ hồngxx",), ("lasso hong",), (None,)], "t string")
    assert [r[0] for r in df.select(mentions_phrase_in_any(["t"], "so hong")).collect()] == [True, True, False, False, False]


def test_phone_mentions_match_python_regex(spark):
    # made-up numbers for the test
    texts = ["gọi 0975 227 996 hoặc 0874440425", "10975227996", "0975.227.996.", "0 9 7 5 2 2 7 9 9 6 7",
             "09752279961", "x0975227996x 0123456789", "0975  227996", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(phone_mentions("t")).collect()]
    expected = [len(re.findall(PHONE_PATTERN, t)) if t else 0 for t in texts]
    assert got == expected
    assert got[:3] == [2, 0, 1]


def test_phrase_in_any_text(spark):
    df = spark.createDataFrame([("Có SỔ HỒNG", None), (None, "nhà so\thong"), ("x", "sổ hồngxx"), (None, None)], "a string, b string")
    got = [r[0] for r in df.select(mentions_phrase_in_any(["a", "b"], "so hong")).collect()]
    assert got == [True, True, False, False]


def test_mean_half_up_matches_decimal_arithmetic(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = st.lists(st.integers(min_value=-10_000_000, max_value=10_000_000), min_size=1, max_size=12)

    @settings(max_examples=40, deadline=None)
    @given(st.lists(values, min_size=1, max_size=6))
    def check(groups):
        rows = [(g, v / 1000.0) for g, vs in enumerate(groups) for v in vs]
        df = spark.createDataFrame(rows, "g int, x double")
        got = dict(df.groupBy("g").agg(mean_half_up(scaled_units("x", 3), 3, 2).alias("m")).collect())
        for g, vs in enumerate(groups):
            exact = sum(Decimal(v) / 1000 for v in vs) / len(vs)
            assert Decimal(str(got[g])) == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    check()
