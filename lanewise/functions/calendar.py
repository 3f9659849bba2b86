"""Order timestamp parsing and calendar features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise import rules
from lanewise.functions.numbers import flag

_ORDER_TIME_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"
_SATURDAY = 5


def parse_order_time(text: Column) -> Column:
    """Parse `month/day/year hour:minute` as a timestamp without time zone, or null if invalid.

    The timestamp is built from its fields, so it is independent of the session time zone and
    parser policy, and times in a daylight saving gap are preserved.
    """

    def extract_field(end_delim: str, occurrence: int, start_delim: str) -> Column:
        return F.substring_index(
            F.substring_index(text, end_delim, occurrence), start_delim, -1
        ).try_cast("int")

    month = extract_field("/", 1, "/")
    day = extract_field("/", 2, "/")
    year = extract_field(" ", 1, "/")
    hour = extract_field(":", 1, " ")
    minute = extract_field(":", 2, ":")
    timestamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return F.when(text.rlike(_ORDER_TIME_PATTERN), timestamp)


def calendar_features(order_date: Column) -> dict[str, Column]:
    """Derive month, quarter, weekday (Monday is 0), and weekend and peak season flags.

    A null date defaults to a Monday in January.
    """
    month = F.coalesce(F.month(order_date), F.lit(1))
    weekday = F.coalesce(F.weekday(order_date), F.lit(0))
    return {
        "order_month": month,
        "order_quarter": F.coalesce(F.quarter(order_date), F.lit(1)),
        "order_day_of_week": weekday,
        "is_weekend_order": flag(weekday >= _SATURDAY),
        "is_peak_season": flag(month.isin(*rules.PEAK_MONTHS)),
    }
