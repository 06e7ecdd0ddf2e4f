"""Tokenizing, classifying and parsing single log lines."""

from __future__ import annotations

import pytest

from accesslens.operators import parse
from accesslens.plans import reports

PREFIX = "h - - [02/Mar/2020:10:00:00 -0400] "

# (line, token count, class, endpoint, responseCode)
EDGE_LINES = [
    (PREFIX + '"GET /a HTTP/1.0" 200 5', 10, "with_protocol", "/a", "200"),
    (PREFIX + '"GET /a" 404 -', 9, "without_protocol", "/a", "404"),
    (PREFIX + '"GET /a HTTP/1.0" 200 5  ', 10, "with_protocol", "/a", "200"),
    (PREFIX + '"/a" 200 5', 8, "corrupt", None, None),
    ("h", 1, "corrupt", None, None),
    ("", 1, "corrupt", None, None),
    ("   ", 0, "corrupt", None, None),
    (PREFIX + '"GET /a b HTTP/1.0" 200 5', 11, "overlong", None, None),
    (PREFIX + '"GET  /a HTTP/1.0" 200 5', 11, "overlong", None, None),
    (PREFIX + '"GET /a b" 200 5', 10, "with_protocol", "/a", "200"),
    (PREFIX + '"GET  HTTP/1.0" 200 5', 10, "with_protocol", "", "200"),
    (PREFIX + '"GET /a HTTP/1.0" 200', 9, "without_protocol", "/", 'HTTP/1.0"'),
    (PREFIX + '"GET /a\t HTTP/1.0" 304\t 0', 10, "with_protocol", "/a", "304"),
    ('h - - [02/Mar/2020 -0400] "GET /a HTTP/1.0" 200 5', 10, "malformed", None, None),
    (PREFIX + ' "GET /a" 200 5', 10, "malformed", None, None),
    (PREFIX + '"GET  200 5', 9, "malformed", None, None),
    (" " + PREFIX + '"GET /a" 200 5', 10, "malformed", None, None),
    ('h - - [junk:1 -0400] "GET /A?x=1,2 HTTP/1.1" abc 5', 10, "with_protocol", "/A?x=1,2", "abc"),
    (PREFIX + '"GET /a HTTP/1.1" 200 5 "-" "agent"', 12, "overlong", None, None),
]


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id BIGINT, value STRING")


def test_edge_lines(spark):
    df = _lines(spark, [row[0] for row in EDGE_LINES])
    got = {
        r["line_id"]: r
        for r in parse.classify(df, keep_tokens=True).collect()
    }
    for i, (line, n, cls, endpoint, code) in enumerate(EDGE_LINES):
        row = got[i]
        assert row["n_tokens"] == n, line
        assert row["line_class"] == cls, line
        assert row["endpoint"] == endpoint, line
        assert row["responseCode"] == code, line
        if cls in ("with_protocol", "without_protocol"):
            assert row["method"] == "GET"
        else:
            assert row["host"] is None and row["date"] is None


def test_date_field_is_day_text(spark):
    row = parse.classify(_lines(spark, [EDGE_LINES[0][0], EDGE_LINES[17][0]])).orderBy("line_id").collect()
    assert [r["date"] for r in row] == ["02/Mar/2020", "junk"]
    assert row[0]["host"] == "h"


@pytest.mark.parametrize(
    "value, tokens",
    [
        (" a  b ", ["", "a", "", "b"]),
        ("x\t ", ["x\t"]),
        ("", [""]),
        ("  ", []),
        (None, [""]),
        ('"a b"', ['"a', 'b"']),
    ],
)
def test_tokenize_follows_single_space_split(spark, value, tokens):
    row = parse.tokenize(_lines(spark, [value])).collect()[0]
    assert row["tokens"] == tokens
    assert row["n_tokens"] == len(tokens)


def test_corrupt_lines_are_rendered(spark):
    values = ["h", "", "   ", None, "a b  ", PREFIX + '"GET /a HTTP/1.0" 200 5']
    got = sorted(r["value"] for r in parse.corrupt_lines(_lines(spark, values)).collect())
    assert got == sorted(["1 - h", "1 - ", "0 - ", "1 - ", "2 - a b"])


def test_null_value_is_an_empty_corrupt_line(spark):
    row = parse.classify(_lines(spark, [None])).collect()[0]
    assert row["line_class"] == "corrupt"


# Made-up traffic of three days: (day, host, endpoint, code, with protocol, how many such requests).
TRAFFIC = [
    ("28/Feb/2026", "cache.one.test", "/tiles/4", "200", True, 5),
    ("28/Feb/2026", "desk.two.test", "/tiles/4", "304", True, 3),
    ("28/Feb/2026", "desk.two.test", "/login", "200", False, 2),
    ("28/Feb/2026", "10.8.0.3", "/login", "503", False, 4),
    ("01/Mar/2026", "10.8.0.3", "/feed?x=1,2", "200", True, 1),
    ("01/Mar/2026", "CACHE.one.test", "/feed", "200", False, 1),
    ("01/Mar/2026", "cache.one.test", "/feed", "400", True, 1),
    ("02/Mar/2026", "desk.two.test", "/tiles/4", "304", False, 6),
]


def _traffic(spark):
    values = []
    for day, host, endpoint, code, protocol, times in TRAFFIC:
        request = f"GET {endpoint} HTTP/2" if protocol else f"GET {endpoint}"
        values += [f'{host} - - [{day}:06:0{i}:00 +0000] "{request}" {code} {i}' for i in range(times)]
    return spark.createDataFrame([(v,) for v in values], "value STRING")


def _ranked(report, key):
    return sorted((r["date"], r["dense_rank"], r[key], r["count"]) for r in report.collect())


def test_visitors_of_both_layouts_share_ranks_within_their_day(spark):
    assert _ranked(reports.top_visitors(_traffic(spark), n=2), "host") == [
        # Hosts are exact text, so the one in capitals is another; all three of the day tie.
        ("01/Mar/2026", 1, "10.8.0.3", 1), ("01/Mar/2026", 1, "CACHE.one.test", 1), ("01/Mar/2026", 1, "cache.one.test", 1),
        ("02/Mar/2026", 1, "desk.two.test", 6),
        ("28/Feb/2026", 1, "cache.one.test", 5), ("28/Feb/2026", 1, "desk.two.test", 5), ("28/Feb/2026", 2, "10.8.0.3", 4),
    ]


@pytest.mark.parametrize(
    "codes, want",
    [
        (("304", "400"), [("01/Mar/2026", 1, "/feed", 1), ("01/Mar/2026", 1, "/feed?x=1,2", 1), ("28/Feb/2026", 1, "/login", 6)]),
        ((), [("01/Mar/2026", 1, "/feed", 2), ("02/Mar/2026", 1, "/tiles/4", 6), ("28/Feb/2026", 1, "/tiles/4", 8)]),
        # No code is a prefix or a number: only equal text is left out.
        (("20", "0304", "503"), [("01/Mar/2026", 1, "/feed", 2), ("02/Mar/2026", 1, "/tiles/4", 6), ("28/Feb/2026", 1, "/tiles/4", 8)]),
    ],
)
def test_excluded_codes_change_which_url_leads(spark, codes, want):
    assert _ranked(reports.top_urls(_traffic(spark), n=1, exclude_codes=codes), "endpoint") == want


def test_invalid_top_n_is_an_error(spark):
    for bad in (0, -1, 2.5, "10", True):
        with pytest.raises(ValueError):
            reports.top_visitors(_traffic(spark), n=bad)
