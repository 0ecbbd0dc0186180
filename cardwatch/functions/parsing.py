"""Lenient parsers: text in, typed value or NULL out, never an error.

Each parser first checks the text against a strict pattern and only then
casts, so the accepted language is exactly the pattern (Spark's own casts
also take forms such as ``12d`` or ``0x1p3`` that are not numbers here).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text: sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Non-finite spellings a float parser accepts.
NON_FINITE_PATTERN = r"^(?i)[+-]?(nan|inf|infinity)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Event time: year-month-day hour:minute:second, zero padding optional.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# ISO-8601 instant: date, T or space, time with optional fraction, optional Z or offset.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Decimal or non-finite text as double; anything else NULL."""
    c = _as_column(c)
    ok = c.rlike(DECIMAL_PATTERN) | c.rlike(NON_FINITE_PATTERN)
    return F.when(ok, c.try_cast("double"))


def parse_integer(c) -> Column:
    """Integer text as bigint; anything else (``1.5``, overflow) NULL."""
    c = _as_column(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_event_time(c) -> Column:
    """``yyyy-M-d H:m:s`` text as a UTC timestamp; impossible values NULL."""
    c = _as_column(c)
    return F.when(c.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-M-d H:m:s")))


def parse_date(c) -> Column:
    """``yyyy-M-d`` text as a date; impossible dates (``1984-02-30``) NULL."""
    c = _as_column(c)
    return F.when(c.rlike(DATE_PATTERN), F.to_date(F.try_to_timestamp(c, F.lit("yyyy-M-d"))))


def parse_iso_instant(c) -> Column:
    """ISO-8601 text as a UTC instant; a zone-less time counts as UTC."""
    c = _as_column(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def strip_merchant_prefix(c) -> Column:
    """Remove one leading ``fraud_`` (an exporter artifact, not a label)."""
    return F.regexp_replace(_as_column(c), r"^fraud_", "")


def round_half_up(c, places: int) -> Column:
    """Round a double half away from zero on its shortest decimal form.

    Spark's ``round`` on doubles already works on the decimal form, so 1.005
    rounds to 1.01; NaN and infinities pass through unchanged.
    """
    return F.round(_as_column(c), places)
