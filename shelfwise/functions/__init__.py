"""Column functions: pure expressions that run inside Spark's generated code."""

from shelfwise.functions.ids import extract_transaction_id
from shelfwise.functions.times import EVENT_TIME_PATTERN, parse_event_time

__all__ = [ "EVENT_TIME_PATTERN"]
