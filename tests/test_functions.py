"""Column expressions: exact rounding, text keys, dates, buckets and CSV fields."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from starmart.functions import parse_order_date, ratio, spend_bucket, sunday_week, text_key
from starmart.functions.csv_fields import split_fields, strip_trailing_cr, unquote


def _exact(n: int, d: int, places: int) -> Decimal | None:
    if d == 0:
        return None
    q = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return q


def test_ratio_matches_exact_decimal_rounding(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**7, 10**7), rng.randint(-500, 500)) for _ in range(2000)]
    pairs += [(23 * 100, 160), (1, 2), (-1, 2), (5, 0), (201 * 100, 20000), (0, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", ratio("n", "d", 2).alias("r")).collect()
    for row in got:
        expected = _exact(row.n, row.d, 2)
        assert row.r == expected, (row.n, row.d, row.r, expected)


def test_ratio_on_decimals_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.50"), 1), (Decimal("-2.50"), 1), (Decimal("1.005"), 1)],
                               "n decimal(10,3), d long")
    got = [r.r for r in df.select(ratio("n", "d", 0).alias("r")).collect()]
    assert got == [Decimal(3), Decimal(-3), Decimal(1)]


def test_text_key_ignores_case_and_accents_but_not_spaces(spark):
    df = spark.createDataFrame([("Café One",), ("CAFE ONE",), ("cafè one",), ("Cafe One ",), (None,)], "s string")
    keys = [r.k for r in df.select(text_key("s").alias("k")).collect()]
    assert keys[0] == keys[1] == keys[2] == "cafe one"
    assert keys[3] == "cafe one "
    assert keys[4] is None


def test_text_key_folds_decomposed_accents(spark):
    df = spark.createDataFrame([("Café",), ("café",)], "s string")
    keys = {r.k for r in df.select(text_key("s").alias("k")).collect()}
    assert keys == {"cafe"}


def test_parse_order_date_is_strict(spark):
    cases = {
        "05-03-2024": dt.date(2024, 3, 5),
        "5-3-2024": dt.date(2024, 3, 5),
        "29-02-2024": dt.date(2024, 2, 29),
        "31-02-2024": None,
        "00-05-2023": None,
        "2024-03-05": None,
        "05-03-24": None,
        " 07-07-2024": None,
        "07-07-2024 ": None,
        "N/A": None,
        "5/3/2024": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.d for r in df.select("s", parse_order_date("s").alias("d")).collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text
    assert got[None] is None


def test_sunday_week_matches_strftime_u(spark):
    days = [dt.date(1999, 12, 20) + dt.timedelta(days=i) for i in range(800)]
    days += [dt.date(2024, 12, 25) + dt.timedelta(days=i) for i in range(20)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: r.w for r in df.select("d", sunday_week("d").alias("w")).collect()}
    for d in days:
        assert got[d] == int(d.strftime("%U")), d
    assert got[dt.date(2024, 12, 31)] == 52
    assert got[dt.date(2025, 1, 1)] == 0
    assert got[dt.date(2025, 1, 5)] == 1


def test_spend_buckets_keep_the_report_gaps(spark):
    prices = ["99.99", "100.00", "199.00", "199.50", "200.00", "299.01", "300.00", "499.00", "499.01", "500.00", "-5.00"]
    df = spark.createDataFrame([(Decimal(p),) for p in prices] + [(None,)], "p decimal(10,2)")
    rows = df.select("p", spend_bucket("p").alias("b"), spend_bucket("p", contiguous=True).alias("c")).collect()
    got = {(str(r.p) if r.p is not None else None): (r.b, r.c) for r in rows}
    assert got["199.50"] == ("500+", "100-199")
    assert got["299.01"] == ("500+", "200-299")
    assert got["499.01"] == ("500+", "300-499")
    assert got["-5.00"] == ("under 100", "under 100")
    assert got["100.00"] == ("100-199", "100-199")
    assert got[None] == ("500+", None)


def test_split_and_unquote_fields(spark):
    # Made-up feed lines for the test.
    lines = [
        'a,"b, c",d,"e ""x""",,\\N\r',
        "plain,fields, with spaces ",
        'open,"quote, never closed',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    body = strip_trailing_cr(F.col("line"))
    rows = df.select(F.transform(split_fields(body), unquote).alias("f")).collect()
    assert rows[0].f == ["a", "b, c", "d", 'e "x"', "", "\\N"]
    assert rows[1].f == ["plain", "fields", " with spaces "]
    assert rows[2].f == ["open", '"quote, never closed']


def test_convert_date_column_can_raise(spark):
    import pytest

    from starmart.operators.quality import convert_date_column

    df = spark.createDataFrame([("05-03-2024",), ("31-02-2024",)], "order_date string")
    assert convert_date_column(df).filter("order_date IS NULL").count() == 1
    with pytest.raises(Exception):
        convert_date_column(df, on_error="raise").collect()
