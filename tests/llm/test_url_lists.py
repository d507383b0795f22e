"""URL lists as they stood at the fetch date."""

from __future__ import annotations

import datetime as dt

from curvewise.llm.url_lists import filter_urls, validity_intervals

DAY = lambda n: dt.date(2024, 1, n)


def test_entries_block_only_while_listed(spark):
    changes = spark.createDataFrame([
        ("spam", "Bad.example.", DAY(5), True), ("spam", "bad.example", DAY(10), False), ("spam", "bad.example", DAY(10), False),
        ("adult", "news.example/x/", DAY(1), True), ("adult", "bad.example", DAY(7), True), ("spam", None, DAY(1), True), ("spam", "late.example", None, True),
    ], "list string, entry string, changed_on date, listed boolean")
    assert validity_intervals(changes).count() == 3
    captures = spark.createDataFrame([
        (1, "http://bad.example/", DAY(4)), (2, "https://u:p@www.BAD.example:80/a?b", DAY(5)), (3, "http://bad.example", DAY(9)), (4, "http://bad.example", DAY(10)),
        (5, "http://notbad.example", DAY(9)), (6, "http://news.example/x/y#z", DAY(9)), (7, "http://news.example/xy", DAY(9)), (8, None, DAY(9)), (9, "http://bad.example", None),
        (3, "http://bad.example", DAY(9)), (10, "mailto:a@bad.example", DAY(9)),
    ], "id int, url string, fetched_at date").selectExpr("*", "'clash' as list")
    got = sorted((r["id"], r["blocked_by"]) for r in filter_urls(captures, changes).collect())
    assert got == [(1, []), (2, ["spam"]), (3, ["adult", "spam"]), (3, ["adult", "spam"]), (4, ["adult"]), (5, []), (6, ["adult"]), (7, []), (8, []), (9, []), (10, [])]
    assert filter_urls(captures, changes.limit(0)).where("blocked").count() == 0 and filter_urls(captures.limit(0), changes).count() == 0
