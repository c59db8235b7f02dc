"""Parsing of text event times into UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms: 'YYYY-MM-DD', 'YYYY-MM-DD HH:MM:SS', and ISO 8601 with
# 'T', an optional fraction of a second and 'Z' or a +HH:MM / -HH:MM offset.
# The last group allows nothing to follow, not even a line break.
# Anything else (for example 'DD/MM/YYYY HH:MM') is not an event time.
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2}))?(?![\s\S])"
)


def parse_event_time(text: Column | str, strict: bool = False) -> Column:
    """A UTC timestamp from event-time text, or null for null or other text.

    Text without a zone is read as UTC (the session zone, which jobs pin to
    UTC); an explicit offset is converted.  Unparseable text gives null rather
    than failing the load, so one bad till clock cannot stop a micro-batch;
    with ``strict`` it stops the job instead, naming the text.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.when(text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(text))
    if strict:
        bad = text.isNotNull() & parsed.isNull()
        return F.when(bad, F.raise_error(F.concat(F.lit("unparseable event time: "), text))) \
            .otherwise(parsed).cast("timestamp")
    return parsed
