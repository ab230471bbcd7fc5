"""Transaction timestamp expressions. Results are ``timestamp_ntz``, so they do not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from riskloom.config import CALENDAR

# A date, optionally followed by a time with up to six fractional digits and a UTC offset of at most 18 hours.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_OFFSET_PATTERN = r"Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:{_OFFSET_PATTERN})?)?\z"

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(moment: datetime | str | None) -> Column:
    """Build a timestamp literal. Timezone-aware datetimes are converted to UTC; other values are assumed to be UTC."""
    if isinstance(moment, datetime):
        moment = (
            moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment
        ).isoformat()
    return F.lit(moment).cast("timestamp_ntz")


def parse_local_timestamp(text: Column) -> Column:
    """Parse a timestamp string, ignoring any offset; null if it is malformed or the date does not exist."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_utc_offset(text: Column) -> Column:
    """Extract the UTC offset from a valid timestamp string as an interval."""
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    is_date = F.octet_length(text) == len("YYYY-MM-DD")
    return F.make_dt_interval(
        mins=F.when(sign == "+", minutes)
        .when((sign == "-") & ~is_date, -minutes)
        .otherwise(0)
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp string and convert it to UTC. Strings without an offset are assumed to be UTC."""
    return parse_local_timestamp(text) - parse_utc_offset(text)


def as_utc_timestamp(field: StructField) -> Column:
    """Convert a string, date or timestamp column to UTC timestamps."""
    column = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return parse_utc_timestamp(column)
    if isinstance(field.dataType, TimestampType):
        return F.timestamp_add(
            "MICROSECOND", F.unix_micros(column), timestamp_literal(_EPOCH)
        )
    return column.cast("timestamp_ntz")


def as_local_timestamp(field: StructField) -> Column:
    """Convert a column to the customer's local time. Only strings retain an offset, so other types are read as UTC."""
    return (
        parse_local_timestamp(F.col(field.name))
        if isinstance(field.dataType, StringType)
        else as_utc_timestamp(field)
    )


def calendar_fields(moment: Column) -> dict[str, Column]:
    """Extract the hour, day of month, month and year."""
    return dict(
        zip(
            CALENDAR,
            (F.hour(moment), F.dayofmonth(moment), F.month(moment), F.year(moment)),
        )
    )


def month_start(moment: Column) -> Column:
    return F.trunc(moment.cast("date"), "month")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour without ``date_trunc``, which converts through the session time zone."""
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def add_one_day(moment: Column) -> Column:
    return moment + F.expr("INTERVAL 24 HOURS")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the 24-hour periods from ``start`` to ``end``, rounding down: 26 hours give 1, and -26 hours give -2."""
    days = F.extract(F.lit("DAY"), end - start)
    return (days - (end - start < F.make_dt_interval(days)).cast("int")).cast("bigint")


def epoch_micros(moment: Column) -> Column:
    """Return microseconds since the Unix epoch, for use as a numeric sort key."""
    return (
        (moment - timestamp_literal(_EPOCH)).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")
