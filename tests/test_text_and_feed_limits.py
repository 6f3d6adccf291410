"""Text keys against Spark's own collation, and feed lines at the limits of what loads."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from starmart.functions.text import text_key
from starmart.operators.reports import period_growth
from starmart.sources.feed import parse_lines


def test_text_key_agrees_with_collation_on_latin_greek_and_cyrillic_letters(spark):
    letters = [chr(i) for i in [*range(0x61, 0x7B), *range(0xC0, 0x250), *range(0x370, 0x530), *range(0x1E00, 0x2000)]]
    values = [c for c in letters if unicodedata.category(c)[0] == "L"] + ["ss", "ae", "oe", "ij", "dz", "и\u0306", "е\u0308", "Καφές", "ΚΑΦΕΣ", "Ёлка", "Елка"]
    rows = (
        spark.createDataFrame([(v,) for v in values], "c string")
        .select("c", text_key("c").alias("key"), F.expr("collate(c, 'UNICODE_CI_AI')").alias("collated"))
    )
    assert rows.groupBy("key").agg(F.count_distinct("collated").alias("n")).where("n > 1").isEmpty()
    assert rows.groupBy("collated").agg(F.count_distinct("key").alias("n")).where("n > 1").isEmpty()


def test_vowel_signs_keep_dishes_apart(spark):
    rows = spark.createDataFrame([("दाल",), ("दूल",), ("Phở",), ("PHO",)], "dish string")
    assert rows.select(text_key("dish")).distinct().count() == 3


def _parse(spark, *endings):
    # Invented order lines that differ in price, rating and rating count.
    lines = [("f", i + 2, f"Goa,Panaji,05-03-2024,Cafe,Old Town,Snacks,Tea,{end}") for i, end in enumerate(endings)]
    rows = parse_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string")).orderBy("line_no").collect()
    return [(r.reason, r.price_inr, r.rating_count) for r in rows]


def test_numbers_load_or_are_quarantined_whole(spark):
    good, long_count, too_large, two_returns, one_return = _parse(
        spark, "000000120.00,4.1,00000000012", "1,4.1,2147483648", "123456789012.00,4.1,1", "1,4.1,12\r\r", "1,4.1,12\r")
    assert (good[0], float(good[1]), good[2]) == (None, 120.0, 12)
    assert [r[0] for r in (long_count, too_large, two_returns)] == ["bad_number"] * 3
    assert one_return[0] is None and one_return[2] == 12


def test_line_with_very_many_quotes(spark):
    # A deliberately corrupt line: one field holds 100,000 pairs of quotes.
    rows = parse_lines(spark.createDataFrame(
        [("f", 2, 'Goa,Panaji,05-03-2024,Cafe,Old Town,Snacks,"' + '""' * 100_000 + '",1,4.1,12')],
        "file_name string, line_no int, line string")).collect()
    assert rows[0].reason is None and rows[0].dish_name == '"' * 100_000


def test_month_without_name_has_a_previous_month(spark):
    months = [(2024, 2, "February", 450), (2024, 3, None, 5), (2024, 3, "March", 500), (2024, 4, "April", 510), (2024, None, None, 1)]
    totals = spark.createDataFrame(months, "year int, month int, month_name string, total_orders long")
    rows = period_growth(totals, ["year", "month", "month_name"], ["year"], label_cols=["month_name"]).collect()
    assert {(r.month, r.month_name): r.previous_month for r in rows} == {
        (2, "February"): None, (3, None): 450, (3, "March"): 450, (4, "April"): 500, (None, None): None}
