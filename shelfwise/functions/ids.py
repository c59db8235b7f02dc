"""Cleaning of raw transaction ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything between the first opening and the last closing brace; the
# greedy group may itself hold braces and line breaks.
BRACED_ID_PATTERN = r"(?s)\{(.*)\}"


def extract_transaction_id(raw: Column | str, keep_unbraced: bool = False) -> Column:
    """Text between the first '{' and the last '}' of a raw id, else ''.

    Tills write ids as braced GUIDs; some arrive unbraced, padded or as '{}'.
    An id without a '{' followed later by a '}' cleans to the empty string,
    never to null, so such lines still take part in deduplication (and all
    such lines of one item collapse to one).  With ``keep_unbraced`` those
    ids are kept as they arrived instead.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    inner = F.regexp_extract(raw, BRACED_ID_PATTERN, 1)
    if keep_unbraced:
        return F.when(raw.rlike(BRACED_ID_PATTERN), inner).otherwise(raw)
    return inner
