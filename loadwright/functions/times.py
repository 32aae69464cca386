"""Expressions for timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_format`` and ``date_trunc`` convert through the session time zone, which shifts timestamps that fall in a
daylight saving time gap. These helpers avoid that shift.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    hour,
    lit,
    make_dt_interval,
    replace,
    substring,
)


def timestamp_literal(moment: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, truncating both timestamps to whole seconds first."""
    origin = timestamp_literal(datetime.min)
    return (end - origin).cast("bigint") - (start - origin).cast("bigint")


def hour_start(moment: Column) -> Column:
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(moment)
    )


def iso_seconds(moment: Column) -> Column:
    """Format a timestamp as ISO 8601 with second precision, e.g. ``2024-11-05T08:30:00``."""
    return replace(substring(moment.cast("string"), 1, 19), lit(" "), lit("T"))


def clock_time(moment: Column) -> Column:
    """Format the time of day as ``HH:mm:ss``, e.g. ``08:30:00``."""
    return substring(moment.cast("string"), 12, 8)


def day_label(moment: Column) -> Column:
    """Format the date as ``dd MMM yyyy``, e.g. ``05 Nov 2024``."""
    return date_format(moment.cast("date"), "dd MMM yyyy")
