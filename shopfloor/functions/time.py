"""Parsing of event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: 'T' or a space between date and time, an optional
# fraction of up to six digits and an optional 'Z' or UTC offset.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?$"


def parse_event_time(col: Column) -> Column:
    """Read ISO-8601 text as a UTC timestamp; anything else gives null.

    Text without a zone is taken as UTC when the session time zone is UTC
    (see :func:`shopfloor.session.configure`). Impossible dates such as
    month 13 give null instead of failing the job.
    """
    return F.when(col.rlike(ISO_DATE_TIME), F.try_to_timestamp(col))
