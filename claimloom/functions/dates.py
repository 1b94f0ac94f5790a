"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    lit,
    month,
    pmod,
    trunc,
    unix_micros,
    year,
)

from claimloom.domain import DAYS_PER_YEAR
from claimloom.functions.columns import ColumnOrName, integer_divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date(
        integer_divide(midnight_micros, MICROS_PER_DAY).cast("int")
    )


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def calendar_months_between(end_date: ColumnOrName, start_date: ColumnOrName) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of month."""
    return (
        12 * (year(end_date) - year(start_date)) + month(end_date) - month(start_date)
    )


def age_in_years(as_of_date: ColumnOrName, birthdate: ColumnOrName) -> Column:
    """Return the age in whole years on `as_of_date`, using the average year length."""
    return floor(datediff(as_of_date, birthdate) / DAYS_PER_YEAR).cast("int")
