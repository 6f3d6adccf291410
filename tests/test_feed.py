"""Feed line parsing and per-file reconciliation on invented lines."""

from __future__ import annotations

from decimal import Decimal

from starmart.sources import feed

HEADER = "state,city,order_date,restaurant_name,location,category,dish_name,price_inr,rating,rating_count"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_parse_reasons_and_values(spark):
    # Invented feed lines for the test.
    rows = [
        ("a.csv", 1, HEADER),
        ("a.csv", 2, 'S,C,05-03-2024,"Bite, Sip",L,Cat,"Pizza 7""",120.50,4.5,12\r'),
        ("a.csv", 3, "S,C,5-3-2024,R,,Cat, Dal ,\\N,\\N,\\N"),
        ("a.csv", 4, ""),
        ("a.csv", 5, "\r"),
        ("a.csv", 6, "S,C,05-03-2024,R,L,Cat,Dish,Rs.120.00,4.5,12"),
        ("a.csv", 7, "S,C,05-03-2024,R,L,Cat,Dish,120.00,4.5,12.0"),
        ("a.csv", 8, "S,C,05-03-2024,R,L,Cat,Dish,120.00,4.5"),
        ("a.csv", 9, "S,C,05-03-2024,R,L,Cat,Dish,120.00,4.5,12,extra"),
        ("a.csv", 10, "S,C,05-03-2024,R,L,Cat,Dish,,,"),
    ]
    parsed = {r.line_no: r for r in feed.parse_lines(_lines(spark, rows)).collect()}
    assert 1 not in parsed
    assert parsed[2].reason is None
    assert parsed[2].restaurant_name == "Bite, Sip" and parsed[2].dish_name == 'Pizza 7"'
    assert parsed[2].price_inr == Decimal("120.50") and parsed[2].rating_count == 12
    assert parsed[3].reason is None and parsed[3].location == "" and parsed[3].dish_name == " Dal "
    assert parsed[3].price_inr is None and parsed[3].rating is None
    assert parsed[4].reason == "empty" and parsed[5].reason == "empty"
    assert parsed[6].reason == "bad_number" and parsed[7].reason == "bad_number"
    assert parsed[8].reason == "field_count" and parsed[9].reason == "field_count"
    assert parsed[10].reason is None and parsed[10].price_inr is None and parsed[10].rating_count is None


def test_reconcile_counts(spark):
    rows = [("a.csv", 1, HEADER), ("a.csv", 2, "S,C,05-03-2024,R,L,Cat,D,1.00,4.0,1"), ("a.csv", 3, ""),
            ("b.csv", 1, HEADER), ("b.csv", 2, "bad")]
    files = spark.createDataFrame(
        [("a.csv", 2), ("b.csv", 1), ("c.csv", 0), ("d.csv", None)], "file_name string, declared_rows int"
    )
    parsed = feed.parse_lines(_lines(spark, rows)).select("file_name", "reason")
    got = {r.file_name: (r.data_lines, r.loaded_rows, r.status) for r in feed.reconcile_counts(files, parsed).collect()}
    assert got == {"a.csv": (1, 1, "short"), "b.csv": (1, 0, "match"), "c.csv": (0, 0, "match"),
                   "d.csv": (0, 0, "undeclared")}


def test_a_filter_on_the_reason_does_not_repeat_the_split(spark, capsys):
    parsed = feed.parse_lines(_lines(spark, [("a.csv", 2, "x")]))
    for kept in (feed.loaded_rows(parsed), feed.rejected_lines(parsed)):
        kept.explain()
        assert capsys.readouterr().out.count("transform(") == 1


def test_a_filter_on_the_reason_does_not_repeat_the_checks(spark, capsys):
    parsed = feed.parse_lines(_lines(spark, [("a.csv", 2, "x")]))
    for kept in (feed.loaded_rows(parsed), feed.rejected_lines(parsed)):
        kept.explain()
        assert capsys.readouterr().out.count("RLIKE(") == 3  # one for each numeric column
