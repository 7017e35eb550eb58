"""Date arithmetic on ``timestamp_ntz`` values. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def run_time(as_of: datetime | None = None) -> datetime:
    """Return a job's reference time as a naive UTC datetime: ``as_of`` if given, otherwise the current time."""
    moment = as_of or datetime.now(UTC)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the system time zone."""
    return F.lit(run_time(moment).isoformat(sep=" ")).cast("timestamp_ntz")


def latest_timestamp(*timestamps: Column | str) -> Column:
    """Return the latest of the given timestamps, ignoring nulls."""
    return F.greatest(*timestamps)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds. ``timestamp_diff`` would apply the session time zone's DST transitions."""
    seconds = (_to_column(end) - _to_column(start)).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("bigint")


def floor_minutes(moment: Column | str, minutes: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length ``minutes``."""
    moment = _to_column(moment)
    return moment - _microsecond_interval(
        F.pmod(
            micros_between(timestamp_ntz_literal(_EPOCH), moment),
            F.lit(minutes * 60_000_000),
        )
    )


def _microsecond_interval(micros: Column) -> Column:
    return F.expr("INTERVAL '0.000001' SECOND") * micros


def shift(base: Column | str, interval: Column | str, forward: Column | str) -> Column:
    """Add a ``struct<months, days, micros>`` interval to a timestamp, or subtract it if ``forward`` is false or null.

    Months are applied first, clamping the day to the end of the month. Results outside the years 1 to 9999 are null.
    """
    interval = _to_column(interval)
    date_interval = F.try_make_interval(
        months=interval["months"], days=interval["days"]
    )
    time_interval = _microsecond_interval(interval["micros"])
    shifted = F.when(
        _to_column(forward), F.try_add(F.try_add(base, date_interval), time_interval)
    ).otherwise(F.try_subtract(F.try_subtract(base, date_interval), time_interval))
    return F.when(
        shifted.between(
            timestamp_ntz_literal(datetime.min), timestamp_ntz_literal(datetime.max)
        ),
        shifted,
    )


def shift_months(moment: Column | str, months: Column | int) -> Column:
    """Return the date shifted by ``months`` (positive or negative), clamping the day to the end of the month."""
    return F.add_months(_to_column(moment).cast("date"), months)


def period_start(moment: Column | str, unit: str = "month") -> Column:
    """Return the first day of the timestamp's ``month`` or ``year``."""
    return F.trunc(_to_column(moment).cast("date"), unit)


def period_end(moment: Column | str, unit: str = "month") -> Column:
    """Return the exclusive end date of the timestamp's ``month`` or ``year``."""
    return shift_months(period_start(moment, unit), {"month": 1, "year": 12}[unit])


def period_label(
    table: Column | str, moment: Column | str, unit: str = "month"
) -> Column:
    """Build a period label, such as ``stat_session#2024_03`` or ``operation#2024``."""
    year = F.lpad(F.year(moment).cast("string"), 4, "0")
    month_parts = [F.lit("_"), F.lpad(F.month(moment).cast("string"), 2, "0")]
    return F.concat(table, F.lit("#"), year, *{"month": month_parts, "year": []}[unit])


def load_month_suffix(moment: Column | str) -> Column:
    """Build the name suffix of a monthly table, such as ``3_2024``."""
    return F.concat(
        F.month(moment).cast("string"), F.lit("_"), F.year(moment).cast("string")
    )


def month_number(moment: Column | str) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by 1."""
    return F.year(moment) * 12 + F.month(moment) - 1


def in_range(moment: Column | str, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp falls in the half-open interval ``[start, end)``."""
    return (_to_column(moment) >= timestamp_ntz_literal(start)) & (
        _to_column(moment) < timestamp_ntz_literal(end)
    )
