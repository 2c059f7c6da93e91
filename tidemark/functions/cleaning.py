"""Column-cleaning expressions.

All are native Column expressions (no Python UDFs), so they stay inside
whole-stage code generation and run on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """Empty text becomes NULL; other text is kept as is."""
    return F.when(c != "", c)


def clean_text(c: Column) -> Column:
    """Trim blanks round the text; empty text becomes NULL."""
    t = F.trim(c)
    return F.when(t != "", t)


def parse_money(c: Column, precision: int = 9, scale: int = 2) -> Column:
    """``$12.25`` to ``decimal(p, s)``; NULL when empty or unparsable.

    Only a leading dollar sign is dropped: thousands separators and other
    junk make the value unparsable.
    """
    body = F.regexp_replace(c, r"^\$", "")
    return _decimal_or_null(body, precision, scale)


def _decimal_or_null(text: Column, precision: int, scale: int) -> Column:
    plain = F.regexp_like(text, F.lit(r"^[+-]?(\d+\.?\d*|\.\d+)$"))
    return F.when(plain, text.try_cast(f"decimal({precision},{scale})"))


def money_text_ok(c: Column) -> Column:
    """True when a money text is NULL/empty or ``$`` plus a plain decimal."""
    return (c.isNull() | (c == "") |
            F.regexp_like(c, F.lit(r"^\$?[+-]?(\d+\.?\d*|\.\d+)$")))


_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_double(c: Column) -> Column:
    """Number text to a double; NULL for texts such as ``5d``, ``NaN`` or ``0x1p3`` that a plain cast accepts."""
    return F.when(F.regexp_like(c, F.lit(_NUMBER)), c.try_cast("double"))


_TS24 = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_TS12 = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) ([AaPp][Mm])$"


def _digits(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).cast("int")


def parse_ts24(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` to TIMESTAMP_NTZ; NULL when it does not parse.

    Wall-clock times never shift with a session time zone, impossible dates such
    as 2015-02-30 25:61:00 give NULL, and second 60 is the start of the next minute.
    """
    last_second = F.concat(F.substring(c, 1, 17), F.lit("59")).try_cast("timestamp_ntz")
    return F.when(F.regexp_like(c, F.lit(_TS24)),
                  F.when(F.substring(c, 18, 2) == "60", last_second + F.expr("interval 1 second"))
                  .otherwise(c.try_cast("timestamp_ntz")))


def wall_seconds(start: Column, end: Column) -> Column:
    """Whole seconds between two wall-clock times, whatever the session's time zone."""
    return (end - start).cast("interval second").cast("bigint")


def epoch_seconds(time: Column) -> Column:
    """Wall-clock time as whole seconds since 1970, whatever the session's time zone."""
    return wall_seconds(F.lit("1970-01-01").cast("timestamp_ntz"), time)


def from_epoch_seconds(seconds: Column) -> Column:
    """The wall-clock time of :func:`epoch_seconds`."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def parse_ts12(c: Column) -> Column:
    """``MM/dd/yyyy hh:mm:ss AM`` to TIMESTAMP_NTZ; 12 AM is midnight."""
    ok = F.regexp_like(c, F.lit(_TS12))
    hour12 = _digits(c, 12, 2)
    pm = F.upper(F.substring(c, 21, 2)) == "PM"
    valid_hour = (hour12 >= 1) & (hour12 <= 12)
    hour = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    return F.when(ok & valid_hour, F.try_make_timestamp_ntz(
        _digits(c, 7, 4), _digits(c, 1, 2), _digits(c, 4, 2),
        hour, _digits(c, 15, 2), _digits(c, 18, 2)))


def month_start_from_yyyymm(c: Column) -> Column:
    """Integer period ``YYYYMM`` to the first day of that month."""
    return F.try_make_timestamp_ntz((c / 100).cast("int"), c % 100, F.lit(1),
                                    F.lit(0), F.lit(0), F.lit(0)).cast("date")


def vendor_id(raw: Column) -> Column:
    """Vendor code to a one-digit id: CMT 1, VTS 2, DDS 3, else a digit 0..9."""
    return (F.when(raw == "CMT", 1).when(raw == "VTS", 2).when(raw == "DDS", 3)
            .when(F.regexp_like(raw, F.lit(r"^[0-9]$")), raw.cast("int")))


def payment_category(raw: Column) -> Column:
    """Unify payment spellings; the first rule that matches wins.

    Rules on the lower-cased text, searched anywhere: equals 1 or contains
    ``cr`` is credit; equals 2 or contains ``ca`` or ``cs`` is cash; equals 3 or
    contains ``no`` is no charge; equals 4 or contains ``dis`` is dispute.
    """
    t = F.lower(raw)
    return (F.when((t == "1") | t.contains("cr"), "credit")
            .when((t == "2") | t.contains("ca") | t.contains("cs"), "cash")
            .when((t == "3") | t.contains("no"), "no charge")
            .when((t == "4") | t.contains("dis"), "dispute"))


def outward_postcode(postcode_full: Column) -> Column:
    """Text before the first blank; NULL when the postcode has no blank."""
    return F.when(postcode_full.contains(" "),
                  F.substring_index(postcode_full, " ", 1))


def percent_decode_keep_plus(c: Column) -> Column:
    """Percent-decode text, keeping ``+`` as a plus sign rather than a blank."""
    return F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
