"""Lenient number parsing for exported text series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_count(text: Column | str) -> Column:
    """Read a count written as text: spaces trimmed, ``3``, ``3.0`` and `` 3`` give 3.0.

    Empty text, ``NA``, ``nan`` and anything else that is not a number give null
    (NaN is turned into null so that it cannot leak into sums).
    """
    text = F.col(text) if isinstance(text, str) else text
    value = F.trim(text).try_cast("double")
    return F.when(~F.isnan(value), value)
