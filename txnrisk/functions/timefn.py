"""Zone-free time arithmetic on ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.config import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND


def micros(col) -> Column:
    """Epoch microseconds of a ``timestamp_ntz`` value, read as written.

    Built from the date and the clock fields, so the session time zone (and
    its daylight-saving gaps) never shifts the result.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(MICROS_PER_DAY)
        + F.hour(c).cast("long") * F.lit(MICROS_PER_HOUR)
        + F.minute(c).cast("long") * F.lit(MICROS_PER_MINUTE)
        + (F.date_part(F.lit("SECOND"), c) * F.lit(MICROS_PER_SECOND)).cast("long")
    )


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a ``datetime`` or ISO text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
