"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, hour, lit, make_timestamp_ntz, month, year


def month_index(date: Column | str) -> Column:
    """Return the number of months since the start of year 0, so that consecutive months differ by one."""
    return year(date) * 12 + month(date) - 1


def age_in_years(dob: Column | str, as_of: Column | str) -> Column:
    """Return the age in whole years on ``as_of``. A 29 February birthday falls on 1 March in non-leap years."""

    def month_day(date: Column | str) -> Column:
        return month(date) * 100 + dayofmonth(date)

    return year(as_of) - year(dob) - (month_day(as_of) < month_day(dob)).cast("int")


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert through the session time zone and shift hours that fall in a daylight saving gap.
    """
    zero = lit(0)
    return make_timestamp_ntz(year(ts), month(ts), dayofmonth(ts), hour(ts), zero, zero)
