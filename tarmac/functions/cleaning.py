"""Column expressions that parse, validate and clean raw feed text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schemas import CABIN_CAPACITY, FEEDBACK_SCORES

# Day-first departure/arrival time: day, month, hour and minute of one or two
# digits, a four-digit year, one space, no seconds ("5-3-2024 4:5").
DAY_FIRST_TIME = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})\z"

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A whole number written without a decimal point.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"

# The four operation-time layouts of the ground-operations feed.
OPERATION_TIME_LAYOUTS = {
    "iso_space": r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z",
    "day_first": r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2})\z",
    "iso_zulu": r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z\z",
    "us_12h": r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}) (AM|PM)\z",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).cast("int")


def strip(c: Column | str) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")


def normalized_code(c: Column | str) -> Column:
    """Codes compared without outer white space and case (airport codes)."""
    return F.upper(strip(c))


def normalized_label(c: Column | str) -> Column:
    """Labels compared without outer white space and case (status, airline)."""
    return F.lower(strip(c))


def day_first_timestamp(c: Column | str) -> Column:
    """Parse day-first ``d-M-yyyy H:m`` text into a naive timestamp.

    Text of another shape, an impossible date or time (31 February, hour 24)
    or '' gives null.
    """
    c = _col(c)
    p = DAY_FIRST_TIME
    parsed = F.try_make_timestamp_ntz(
        _group(c, p, 3), _group(c, p, 2), _group(c, p, 1),
        _group(c, p, 4), _group(c, p, 5), F.lit(0),
    )
    return F.when(c.rlike(p), parsed)


def lenient_double(c: Column | str) -> Column:
    """Read decimal text as a double; anything unreadable gives null.

    '2.5', '1e1' and 'inf' are read; '', 'NaN', text with letters or a comma,
    hexadecimal numbers ('0x1p3') and a trailing 'd' or 'f' type suffix ('2d')
    give null.
    """
    c = _col(c)
    value = c.try_cast("double")
    suffixed = c.rlike(r"[0-9.]\s*[dDfF]\s*$|[xXpP]")
    return F.when(~suffixed & ~F.isnan(value), value)


def _fail(message: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(c, F.lit("<null>"))))


def is_decimal_number(c: Column | str) -> Column:
    """True if the text, without surrounding spaces, is a decimal number."""
    return F.coalesce(F.trim(_col(c)).rlike(DECIMAL_NUMBER), F.lit(False))


def is_whole_number(c: Column | str) -> Column:
    """True if the text, without surrounding spaces, is a 64-bit whole number."""
    t = F.trim(_col(c))
    return F.coalesce(t.rlike(WHOLE_NUMBER) & t.try_cast("bigint").isNotNull(), F.lit(False))


def is_iso_date_or_empty(c: Column | str) -> Column:
    """True for '' or a valid ``yyyy-mm-dd`` date; null stays null."""
    c = _col(c)
    valid = c.rlike(r"^\d{4}-\d{2}-\d{2}\z") & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
    return (c == "") | valid


def strict_double(c: Column | str, what: str) -> Column:
    """Decimal text to double, failing the job on text that is not a number; null stays null."""
    c = _col(c)
    return F.when(c.isNull() | is_decimal_number(c), F.trim(c).cast("double")).otherwise(
        _fail(f"untypeable {what}: ", c).cast("double")
    )


def strict_long(c: Column | str, what: str) -> Column:
    """Whole-number text to bigint, failing the job on anything else."""
    c = _col(c)
    return F.when(is_whole_number(c), F.trim(c).cast("bigint")).otherwise(
        _fail(f"untypeable {what}: ", c).cast("bigint")
    )


def strict_iso_date(c: Column | str, what: str = "birth date") -> Column:
    """``yyyy-mm-dd`` text to date; '' and null give null; other text fails."""
    c = _col(c)
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("date"))
        .when(is_iso_date_or_empty(c), F.try_to_date(c, "yyyy-MM-dd"))
        .otherwise(_fail(f"untypeable {what}: ", c).cast("date"))
    )


def feedback_score(c: Column | str) -> Column:
    """Map a feedback label to its score 1-4 by exact match, else null."""
    c = _col(c)
    expr = None
    for label, score in FEEDBACK_SCORES.items():
        expr = (F.when(c == label, F.lit(score)) if expr is None
                else expr.when(c == label, F.lit(score)))
    return expr.cast("int")


def clean_phone(c: Column | str) -> Column:
    """Normalize an operator contact to '+' followed by its digits, or null.

    The text is cut at the first lower-case 'x' (an extension marker), then
    only decimal digits of any script are kept, in order.
    """
    c = _col(c)
    head = F.substring_index(c, "x", 1)
    digits = F.regexp_replace(head, r"\P{Nd}", "")
    return F.when(F.length(digits) > 0, F.concat(F.lit("+"), digits))


def has_non_ascii_digit(c: Column | str) -> Column:
    """True if the text holds a decimal digit outside 0-9 (full-width etc.)."""
    return _col(c).rlike(r"[\p{Nd}&&[^0-9]]")


def operation_timestamp(c: Column | str) -> Column:
    """Read an operation time in any of the feed's four layouts.

    After removing outer spaces the text must be exactly one of
    ``yyyy-MM-dd HH:mm:ss``, ``dd-MM-yyyy HH:mm``, ``yyyy-MM-ddTHH:mm:ssZ``
    (taken as the same wall time) or ``MM/dd/yyyy hh:mm AM|PM``. Anything
    else, including impossible dates, gives null.
    """
    t = F.trim(_col(c))
    iso = OPERATION_TIME_LAYOUTS["iso_space"]
    dmy = OPERATION_TIME_LAYOUTS["day_first"]
    zulu = OPERATION_TIME_LAYOUTS["iso_zulu"]
    us = OPERATION_TIME_LAYOUTS["us_12h"]

    def ymdhms(p: str, y: int, mo: int, d: int, h: int, mi: int, s: int | None) -> Column:
        sec = _group(t, p, s) if s else F.lit(0)
        return F.try_make_timestamp_ntz(
            _group(t, p, y), _group(t, p, mo), _group(t, p, d),
            _group(t, p, h), _group(t, p, mi), sec,
        )

    h12 = _group(t, us, 4)
    pm = F.regexp_extract(t, us, 6) == "PM"
    hour24 = F.when((h12 >= 1) & (h12 <= 12), (h12 % 12) + F.when(pm, 12).otherwise(0))
    us_ts = F.try_make_timestamp_ntz(
        _group(t, us, 3), _group(t, us, 1), _group(t, us, 2), hour24, _group(t, us, 5), F.lit(0)
    )
    return (
        F.when(t.rlike(iso), ymdhms(iso, 1, 2, 3, 4, 5, 6))
        .when(t.rlike(dmy), ymdhms(dmy, 3, 2, 1, 4, 5, None))
        .when(t.rlike(zulu), ymdhms(zulu, 1, 2, 3, 4, 5, 6))
        .when(t.rlike(us), F.when(hour24.isNotNull(), us_ts))
    )


def cabin_capacity(c: Column | str) -> Column:
    """Seats per departure for a travel class (exact text), else null."""
    c = _col(c)
    expr = None
    for cls, seats in CABIN_CAPACITY.items():
        expr = (F.when(c == cls, F.lit(seats)) if expr is None
                else expr.when(c == cls, F.lit(seats)))
    return expr.cast("int")


def capacity_bucket(rank: Column | str, capacity: Column | str) -> Column:
    """Which departure a ranked passenger fills: (rank - 1) div capacity + 1."""
    r, cap = _col(rank), _col(capacity)
    return (F.floor((r - 1) / cap) + 1).cast("int")


def empty_to_null(c: Column | str) -> Column:
    return F.nullif(_col(c), F.lit(""))
