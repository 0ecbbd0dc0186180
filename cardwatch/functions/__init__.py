"""Column expressions: parsing, time, geography and decisions.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage codegen and works the same on
batch and streaming DataFrames.
"""

from cardwatch.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_event_time,
    parse_integer,
    parse_iso_instant,
    round_half_up,
    strip_merchant_prefix,
)
from cardwatch.functions.timefeatures import age_years, day_of_week, hour_of, is_night
from cardwatch.functions.geo import haversine_km
from cardwatch.functions.decision import decide, outcome

__all__ = [
    "parse_date", "parse_decimal", "parse_event_time", "parse_integer",
    "parse_iso_instant", "round_half_up", "strip_merchant_prefix",
    "age_years", "day_of_week", "hour_of", "is_night", "haversine_km",
    "decide", "outcome",
]
