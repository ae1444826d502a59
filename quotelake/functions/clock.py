"""UTC time arithmetic on epoch hours (whole hours since 1970), which need no special handling at day boundaries."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.casts import quoted

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 24 * 3600
HOURS_PER_YEAR = 365 * 24
# Dates have a wider range than timestamps, which overflow one year beyond +/- this epoch hour.
MAX_EPOCH_HOUR = 2**63 // MICROS_PER_HOUR - HOURS_PER_YEAR

# Outside Spark, dates are ISO strings, as in partition directory names; None represents a null date.
Dates = Collection[str | None]


def has_valid_hour() -> Column:
    """Check that a quote's ``date`` is not null and its ``hour`` is between 0 and 23."""
    return F.expr("date IS NOT NULL AND hour BETWEEN 0 AND 23")


def quote_epoch_hour() -> Column:
    """Return the epoch hour for a quote's ``date`` and ``hour``."""
    return F.expr("unix_date(date) * 24L + hour")


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Return the epoch hour that contains a timestamp."""
    return _floor_to_hours(F.unix_micros(timestamp))


def first_hour_ending_at_or_after(timestamp: Column | str) -> Column:
    """Return the first epoch hour that ends at or after a timestamp."""
    return _floor_to_hours(F.unix_micros(timestamp) - 1)


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(epoch_hour * 3600)


def epoch_hour_to_date(epoch_hour: Column) -> Column:
    """Return the UTC date of an epoch hour."""
    return F.date_from_unix_date(F.floor(epoch_hour / 24).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_hour_to_date(to_epoch_hour(timestamp))


def micros_since_hour_end(timestamp: Column | str, epoch_hour: Column) -> Column:
    """Return the microseconds from the end of an epoch hour to a timestamp, negative if the timestamp is earlier."""
    return F.unix_micros(timestamp) - (epoch_hour + 1) * MICROS_PER_HOUR


def in_dates(dates: Dates, date_column: str = "date") -> Column:
    """Build a filter matching any of ``dates`` that supports partition pruning and predicate pushdown to databases."""
    date_literals = ", ".join(f"DATE'{day}'" for day in sorted(filter(None, dates)))
    predicates = (
        [f"{quoted(date_column)} IN ({date_literals})"] if date_literals else []
    )
    if None in dates:
        predicates.append(f"{quoted(date_column)} IS NULL")
    return F.expr(" OR ".join(predicates) or "false")


def not_in_dates(dates: Dates, date_column: str = "date") -> Column:
    """Return the null-safe negation of ``in_dates``, matching exactly the rows that it does not select."""
    return ~in_dates(dates, date_column).eqNullSafe(True)


def _floor_to_hours(micros: Column) -> Column:
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)), F.lit(MICROS_PER_HOUR)
    )
