"""Windows and calendar periods as epoch milliseconds, so results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.functions import ColumnOrName, as_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# UTC time grains for report rollups, finest first.
GRAIN_MS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}


def floor_to_multiple(number: ColumnOrName, step: int) -> Column:
    """Round ``number`` down to a multiple of ``step``. Negative values also round toward negative infinity."""
    return as_column(number) - F.pmod(number, F.lit(step))


def window_start(timestamp: ColumnOrName, window_ms: int) -> Column:
    """Return the start of the epoch-aligned window that contains the timestamp."""
    return floor_to_multiple(F.unix_millis(timestamp), window_ms).alias(
        "window_start_ms"
    )


def minute_start(timestamp: ColumnOrName) -> Column:
    return floor_to_multiple(F.unix_millis(timestamp), MINUTE_MS).alias(
        "minute_start_ms"
    )


def hour_start(timestamp: ColumnOrName) -> Column:
    return floor_to_multiple(F.unix_millis(timestamp), HOUR_MS).alias("hour_start_ms")


def utc_date(epoch_ms: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        (floor_to_multiple(epoch_ms, DAY_MS) / DAY_MS).cast("int")
    )


def utc_hour(epoch_ms: ColumnOrName) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.floor(F.pmod(epoch_ms, F.lit(DAY_MS)) / HOUR_MS)


def overdue_ms(
    event_ts: ColumnOrName, arrival_ts: ColumnOrName, window_ms: int
) -> Column:
    """Return how long after the end of its event-time window a record arrived. Negative means on time."""
    return (
        F.unix_millis(arrival_ts)
        - floor_to_multiple(F.unix_millis(event_ts), window_ms)
        - window_ms
    )


def explode_periods(
    minute_start_ms: ColumnOrName, grains: tuple[str, ...] = tuple(GRAIN_MS)
) -> Column:
    """Explode a minute into one ``(grain, period_start_ms)`` row for each period that contains it."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_to_multiple(minute_start_ms, GRAIN_MS[grain]).alias(
                "period_start_ms"
            ),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))
