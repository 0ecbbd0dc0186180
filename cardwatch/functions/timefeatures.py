"""Time features of the event clock (always UTC)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 3


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(ts) -> Column:
    """UTC hour 0-23 as bigint."""
    return F.hour(_as_column(ts)).cast("bigint")


def day_of_week(ts) -> Column:
    """UTC weekday, Sunday 1 through Saturday 7, as bigint."""
    return F.dayofweek(_as_column(ts)).cast("bigint")


def is_night(ts) -> Column:
    """True from 22:00:00 to 03:59:59."""
    h = F.hour(_as_column(ts))
    return (h >= NIGHT_START_HOUR) | (h <= NIGHT_END_HOUR)


def age_years(ts, dob) -> Column:
    """Whole years between the birth date and the UTC transaction date.

    Calendar years minus one when month*100+day of the transaction date is
    before the birthday's; a 29 February birthday turns over on 1 March.
    """
    day = F.to_date(_as_column(ts))
    dob = _as_column(dob)
    before_birthday = (F.month(day) * 100 + F.dayofmonth(day)) < (F.month(dob) * 100 + F.dayofmonth(dob))
    return (F.year(day) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("bigint")
