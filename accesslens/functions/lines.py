"""Column expressions that read Common Log Format lines.

A log line is split on single spaces and its fields are found by position:

    token  0     1 2 3                     4      5    6    7         8   9
    10:    host  - - [02/Mar/2020:10:00:00 -0400] "GET /a   HTTP/1.0" 200 512
     9:    host  - - [02/Mar/2020:10:00:00 -0400] "GET /a"  200       512

Everything here is a plain Spark SQL expression, so parsing stays inside the
JVM and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming a field: U+0000 to U+0020, both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x00, 0x21))

# Line classes, in the order in which they are tested; the first match wins.
CORRUPT = "corrupt"
OVERLONG = "overlong"
MALFORMED = "malformed"
WITH_PROTOCOL = "with_protocol"
WITHOUT_PROTOCOL = "without_protocol"
LINE_CLASSES = (CORRUPT, OVERLONG, MALFORMED, WITH_PROTOCOL, WITHOUT_PROTOCOL)
REQUEST_CLASSES = (WITH_PROTOCOL, WITHOUT_PROTOCOL)
REJECTED_CLASSES = (CORRUPT, OVERLONG, MALFORMED)

# Day text of a log line, e.g. 01/Mar/2026, and the full request timestamp.
DAY_PATTERN = "dd/MMM/yyyy"
REQUEST_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_text(value: Column | str = "value") -> Column:
    """The raw line with a missing value read as an empty line."""
    return F.coalesce(_col(value), F.lit(""))


def tokens(value: Column | str = "value") -> Column:
    """Split a line on single spaces, dropping trailing empty tokens.

    Trailing spaces are removed first, so no empty token is left at the end;
    leading and doubled spaces still give empty tokens. A non-empty line made
    only of spaces has no tokens, an empty line has one empty token. Only
    U+0020 splits: tabs stay inside tokens and quotes do not group.
    """
    text = line_text(value)
    stripped = F.rtrim(text)
    return (
        F.when((text != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def trim_field(c: Column) -> Column:
    """Remove U+0000 to U+0020 from both ends of a field."""
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))


def token(t: Column, i: int | Column) -> Column:
    """Zero-based token access that gives null instead of failing when out of range."""
    return F.get(t, i if isinstance(i, Column) else F.lit(i))


def line_class(t: Column, n: Column) -> Column:
    """Class of a tokenized line; see LINE_CLASSES for the order of the tests."""
    t3, t5, t6 = token(t, 3), token(t, 5), token(t, 6)
    malformed = (
        (F.instr(t3, ":") < 2)
        | (t5 == F.lit(""))
        | ((n == 9) & (t6 == F.lit("")))
    )
    return (
        F.when(n < 9, F.lit(CORRUPT))
        .when(n > 10, F.lit(OVERLONG))
        .when(malformed, F.lit(MALFORMED))
        .when(n == 10, F.lit(WITH_PROTOCOL))
        .otherwise(F.lit(WITHOUT_PROTOCOL))
    )


def request_fields(t: Column, n: Column, cls: Column) -> dict[str, Column]:
    """host, date, method, endpoint and responseCode of a request line, else null."""
    is_request = cls.isin(*REQUEST_CLASSES)
    t6 = token(t, 6)
    fields = {
        "host": token(t, 0),
        "date": F.substring(F.substring_index(token(t, 3), ":", 1), 2, 1 << 30),
        "method": F.substring(token(t, 5), 2, 1 << 30),
        "endpoint": F.when(n == 10, trim_field(t6)).otherwise(F.left(t6, F.length(t6) - 1)),
        "responseCode": trim_field(token(t, n - 2)),
    }
    return {name: F.when(is_request, expr) for name, expr in fields.items()}


def corrupt_text(t: Column, n: Column) -> Column:
    """Render a short line as '<token count> - <tokens joined by one space>'."""
    return F.concat(n.cast("string"), F.lit(" - "), F.array_join(t, " "))


def raw_host(value: Column | str = "value") -> Column:
    """Text before the first space of a line, found without the tokenizer."""
    return F.substring_index(line_text(value), " ", 1)


def raw_date(value: Column | str = "value") -> Column:
    """Day text after the first '[' that leads to a ':' with no ']' in between."""
    return F.regexp_extract(line_text(value), r"\[([^:\]]*):", 1)


def request_time(t: Column) -> Column:
    """Instant of a request from its '[day:time' and 'offset]' tokens, null if unreadable."""
    stamp = F.concat(
        F.substring(token(t, 3), 2, 1 << 30),
        F.lit(" "),
        F.regexp_replace(token(t, 4), r"\]$", ""),
    )
    return F.try_to_timestamp(stamp, F.lit(REQUEST_TIME_PATTERN))


def previous_day_text(date: Column | str) -> Column:
    """The calendar day before a day text, written the same way; null if unreadable."""
    day = F.try_to_date(_col(date), DAY_PATTERN)
    return F.date_format(F.date_sub(day, 1), DAY_PATTERN)


def day_of(date: Column | str) -> Column:
    """The day text read as a date, null when it does not read as one."""
    return F.try_to_date(_col(date), DAY_PATTERN)
