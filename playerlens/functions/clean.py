"""Cleaning and parsing of raw export text, as native Column expressions.

Every function takes and returns a ``Column`` so that all parsing stays inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Date and time with a four-digit year, one or two digits elsewhere, one separator kind.
DATETIME_TEXT = r"^[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
SLASH_DATE_TEXT = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"
DASH_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Money is summed exactly, as whole micro-units (six decimals): the sum does not
# depend on row order or partitioning.
MONEY_SCALE = 1_000_000
# Decimal type used to print exact money values.
MONEY_SUM_TYPE = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_id(c: Column | str) -> Column:
    """Strip apostrophes at either end of an ID; inner text and white space stay."""
    return F.btrim(_col(c), F.lit("'"))


def clean_order_id(c: Column | str) -> Column:
    """Order IDs: NULL becomes empty, then strip apostrophes, double quotes and leading white space."""
    x = F.coalesce(_col(c), F.lit(""))
    x = F.btrim(x, F.lit("'"))
    x = F.btrim(x, F.lit('"'))
    return F.regexp_replace(x, r"^\s+", "")


def unescape_text(c: Column | str) -> Column:
    """CSV-quoted text: NULL becomes empty, outer double quotes go, doubled quotes collapse."""
    x = F.btrim(F.coalesce(_col(c), F.lit("")), F.lit('"'))
    return F.replace(x, F.lit('""'), F.lit('"'))


def parse_amount(c: Column | str) -> Column:
    """Money text to double: NULL is 0; apostrophes and commas removed; anything else NULL."""
    raw = _col(c)
    x = F.replace(F.btrim(raw, F.lit("'")), F.lit(","), F.lit(""))
    parsed = F.when(x.rlike(PLAIN_DECIMAL), x.try_cast("double"))
    return F.when(raw.isNull(), F.lit(0.0)).otherwise(parsed)


def parse_int(c: Column | str) -> Column:
    """Level text to int: trimmed plain decimal rounded half to even, else NULL."""
    x = F.trim(_col(c))
    return F.when(x.rlike(PLAIN_DECIMAL), F.bround(x.try_cast("double"), 0).try_cast("int"))


def parse_timestamp(c: Column | str) -> Column:
    """Wall-clock time from ``y-M-d H:m:s`` or ``y/M/d H:m:s`` text; anything else NULL."""
    x = F.trim(_col(c))
    canonical = F.replace(x, F.lit("/"), F.lit("-"))
    return F.when(x.rlike(DATETIME_TEXT), canonical.try_cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """Date from ``y/M/d``, else ``y-M-d`` text; anything else NULL."""
    x = _col(c)
    slash = F.when(x.rlike(SLASH_DATE_TEXT), F.replace(x, F.lit("/"), F.lit("-")).try_cast("date"))
    dash = F.when(x.rlike(DASH_DATE_TEXT), x.try_cast("date"))
    return F.coalesce(slash, dash)


def to_micros(c: Column | str) -> Column:
    """A money value as whole micro-units (rounded half up at the sixth decimal), wide enough for any total."""
    return F.round(_col(c) * F.lit(float(MONEY_SCALE))).cast("decimal(38,0)")


def from_micros(c: Column | str) -> Column:
    """Micro-units back to a money double (the nearest double to the exact value)."""
    return _col(c).cast("double") / F.lit(float(MONEY_SCALE))


def wall_clock(when: dt.datetime) -> Column:
    """A run time as a literal without a zone, the same whatever time zone the calling process runs in."""
    return F.lit(when.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def day_gap(day: Column | str, as_of: Column) -> Column:
    """Whole days from ``day`` to the as-of date; NULL in, NULL out."""
    return F.datediff(as_of, _col(day)).cast("bigint")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def not_blank(c: Column | str) -> Column:
    """True for a non-NULL, non-empty string."""
    x = _col(c)
    return x.isNotNull() & (x != "")


# The operator's business day runs on India Standard Time.
BUSINESS_ZONE = "Asia/Kolkata"


def default_as_of(now_utc: dt.datetime, zone: str = BUSINESS_ZONE) -> dt.date:
    """The usual as-of date of a run started at ``now_utc``: yesterday in the business time zone."""
    local = now_utc.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zone))
    return local.date() - dt.timedelta(days=1)


def business_date(ts: Column | str) -> Column:
    """The calendar day of a zone-less event time."""
    return F.to_date(_col(ts))


def as_of_from_utc(now_utc: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """``default_as_of`` as a column: yesterday in the business zone of a UTC time."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(now_utc).cast("timestamp_ntz"))
    return F.date_sub(F.to_date(local), 1)
