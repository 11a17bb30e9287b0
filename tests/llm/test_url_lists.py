"""URL lists as of each fetch time, on rows worked out by hand."""

from datetime import datetime

from proxlex.llm.url_lists import check_captures, validity_intervals

DAY = lambda n: datetime(2024, 1, n)
ENTRIES = [("bad.example", True, DAY(3)), ("bad.example", True, DAY(4)), ("bad.example", False, DAY(6)),
           ("bad.example", True, DAY(9)), ("Sub.bad.example ", True, DAY(1)), ("x.example", False, DAY(2)),
           ("x.example", True, DAY(5)), ("x.example", False, DAY(5)), (None, True, DAY(1)),
           ("bad.example", None, DAY(1))]


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    entries = spark.createDataFrame(ENTRIES, "domain string, listed boolean, changed_at timestamp")
    captures = spark.createDataFrame(
        [(1, "http://bad.example/a", DAY(2), "h"), (2, "https://u@BAD.example:80?x", DAY(3), "h"),
         (3, "http://a.b.bad.example./", DAY(5), "h"), (4, "http://bad.example", DAY(6), "h"),
         (5, "http://bad.example", DAY(20), "h"), (6, "http://sub.bad.example/", DAY(5), "h"),
         (7, "http://notbad.example", DAY(5), "h"), (8, None, DAY(5), "h"), (9, "no url", DAY(5), None),
         (10, "http://bad.example", None, "h"), (11, "http://x.example", DAY(5), "h"),
         (11, "http://x.example", DAY(5), "h")],
        "page_id long, url string, fetched_at timestamp, host string")
    got = {r["page_id"]: r["listed_domain"] for r in check_captures(captures, entries).collect()}
    assert got == {1: None, 2: "bad.example", 3: "bad.example", 4: None, 5: "bad.example",
                   6: "sub.bad.example", 7: None, 8: None, 9: None, 10: None, 11: "x.example"}
    assert validity_intervals(entries).count() == 4
    assert not any(r["blocked"] for r in check_captures(captures, entries.limit(0)).collect())
    assert check_captures(captures.limit(0), entries).count() == 0
