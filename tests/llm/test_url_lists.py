"""URL lists as of the time of each capture, on made-up hosts and dates."""

from __future__ import annotations

from datetime import datetime

from tillbook.llm.url_lists import judge_captures


def test_captures_are_judged_by_the_entries_active_when_fetched(spark):
    day = lambda number: datetime(2024, 1, number)
    entries = spark.createDataFrame(
        [
            ("bad", "example.com", "add", day(5)),
            ("bad", "example.com", "remove", day(10)),
            ("ads", "Shop.example.com/Offers", "add", day(1)),
            ("bad", None, "add", day(1)),
            ("all", "whole.org/", "add", day(1)),
        ],
        "list_name string, pattern string, action string, changed_at timestamp",
    )
    rows = [
        (1, "https://shop.example.com/offers/1", day(4)),
        (2, "https://user@shop.example.com:80/x", day(5)),
        (3, "http://EXAMPLE.com", day(10)),
        (4, "http://notexample.com/", day(6)),
        (5, None, day(6)),
        (6, "http://example.com/", None),
        (6, "http://example.com/", None),
        (7, "http://shop.example.com/offers?page=2", day(2)),
        (8, "http://shop.example.com/offers-archive", day(2)),
        (9, "http://whole.org/any/page", day(2)),
    ]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp")
    found = sorted((row.page_id, row.blocked_by) for row in judge_captures(captures, entries).collect())
    assert found == [(1, ["ads"]), (2, ["bad"]), (3, []), (4, []), (5, []), (6, []), (6, []), (7, ["ads"]), (8, []), (9, ["all"])]
    assert judge_captures(captures, entries.limit(0)).where("kept").count() == len(rows)
