"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product placeholder shown in the invoice form when the product is not in the
# catalogue; the rep then types the name into a second field.
UNLISTED_PRODUCT_LABEL = "(unlisted product)"

# Characters that satisfy the "symbol" rule of the password policy.
PASSWORD_SYMBOLS = '!@#$%^&*(),.?":{}|<>'
PASSWORD_MIN_LENGTH = 8

# A well-formed client code: upper-case C followed by digits only (``\z`` is the
# very end of the text: Java's ``$`` would also accept a trailing line break).
CLIENT_CODE_PATTERN = r"^C([0-9]+)\z"

# Legacy invoice time text: date, 'T' or space, time, optional fraction of up to six digits.
LEGACY_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(c: str | Column = "is_deleted") -> Column:
    """True only for rows whose delete flag is false; a NULL flag is not live."""
    return col(c) == F.lit(False)


def wall_clock(text: str) -> Column:
    """A zone-less timestamp literal from ISO text (no session-zone shift)."""
    return F.lit(text).cast("timestamp_ntz")


def day_start(day) -> Column:
    """Midnight at the start of ``day`` (a ``datetime.date``, ISO text or a date column)."""
    d = day if isinstance(day, Column) else F.lit(str(day)).cast("date")
    return d.cast("timestamp_ntz")


def on_days(ts: str | Column, start, end) -> Column:
    """``ts`` falls on a calendar day from ``start`` to ``end``, both inclusive.

    Written as a half-open range on the raw column, so Parquet min/max
    statistics can skip row groups; NULL never matches and a reversed range
    is empty.
    """
    t = col(ts)
    start_c = day_start(start)
    end_c = F.date_add(day_start(end).cast("date"), 1).cast("timestamp_ntz") \
        if isinstance(end, Column) else day_start(_next_day(end))
    return (t >= start_c) & (t < end_c)


def _next_day(day) -> str:
    import datetime as _dt
    d = day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))
    return (d + _dt.timedelta(days=1)).isoformat()


def month_key(ts: str | Column = "created_at") -> Column:
    """Calendar month label ``yyyy-MM``; NULL for a NULL time."""
    return F.date_format(col(ts), "yyyy-MM")


def micros_between(earlier: str | Column, later: str | Column) -> Column:
    """``later - earlier`` in microseconds."""
    return F.timestamp_diff("MICROSECOND", col(earlier), col(later))


def event_time(ts: str | Column) -> Column:
    """A wall-clock time as a TIMESTAMP with the same fields read in UTC.

    Streaming watermarks need TIMESTAMP columns; this mapping keeps day and
    ten-minute boundaries where the wall clock has them, whatever the
    session's time zone.
    """
    return F.timestamp_micros(micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts))


def wall_clock_of(event: str | Column) -> Column:
    """Inverse of :func:`event_time`: back to a zone-less wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(event)),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def full_time_text(ts: str | Column) -> Column:
    """Time as text with six fraction digits, the same in every session time zone."""
    text = col(ts).cast("string")
    return F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")


def sheet_time_text(ts: str | Column) -> Column:
    """Time as worksheet text: seconds, plus six fraction digits when not zero."""
    text = col(ts).cast("string")
    return F.when(F.length(text) == 19, text).otherwise(full_time_text(ts))


def parse_legacy_time(text: str | Column) -> Column:
    """Read legacy time text as wall-clock time; anything malformed gives NULL."""
    t = col(text)
    return F.when(t.rlike(LEGACY_TIME_PATTERN),
                  F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def code_number(code: str | Column = "client_code") -> Column:
    """The number of a well-formed client code (``C007`` gives 7), else NULL."""
    c = col(code)
    return F.when(c.rlike(CLIENT_CODE_PATTERN),
                  F.regexp_extract(c, CLIENT_CODE_PATTERN, 1).try_cast("decimal(38,0)"))


def format_code(n: str | Column) -> Column:
    """``C`` followed by the number with at least three digits (7 -> C007, 1000 -> C1000)."""
    digits = col(n).cast("string")
    return F.concat(F.lit("C"), F.lpad(digits, F.greatest(F.lit(3), F.length(digits)), F.lit("0")))


def sha256_hex(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a string."""
    return F.sha2(col(c), 256)


def _symbol_class() -> str:
    return "[" + "".join(re.escape(ch) if ch in "\\]^-[&" else ch for ch in PASSWORD_SYMBOLS) + "]"


def password_policy_reason(pw: str | Column) -> Column:
    """First failed password rule, or NULL when the password passes all of them.

    Order: too_short (fewer than 8 code points), no_upper (no A-Z), no_digit
    (no 0-9), no_symbol (none of the listed symbols).  Lower case is not required.
    """
    p = col(pw)
    return (F.when(F.length(p) < PASSWORD_MIN_LENGTH, F.lit("too_short"))
            .when(~p.rlike("[A-Z]"), F.lit("no_upper"))
            .when(~p.rlike("[0-9]"), F.lit("no_digit"))
            .when(~p.rlike(_symbol_class()), F.lit("no_symbol")))


def blank(c: str | Column) -> Column:
    """NULL or the empty string (a single space is not blank)."""
    x = col(c)
    return x.isNull() | (x == F.lit(""))


def resolve_product(product: str | Column = "product", custom: str | Column = "custom_product",
                    label: str = UNLISTED_PRODUCT_LABEL) -> Column:
    """The typed name when the placeholder was chosen and a name given, else the choice."""
    p, c = col(product), col(custom)
    return F.when((p == F.lit(label)) & ~blank(c), c).otherwise(p)


def first_failure(*checks: tuple[Column, str]) -> Column:
    """Reason of the first true check, NULL when none holds (NULL checks count as false)."""
    out = None
    for cond, reason in checks:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(reason)) if out is None else out.when(c, F.lit(reason))
    return out
