"""Rounding of doubles to decimal places, halves to even on the exact binary value.

Spark's round and bround go through the shortest decimal text of a double, so 0.15
counts as a tie. Number formatting rounds the value that is stored: 0.15 is kept as
0.1499999..., so it rounds to 0.1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_exact(x: Column | str, places: int) -> Column:
    """x rounded to `places` decimals (at least one), halves to even on the exact double value."""
    c = F.col(x) if isinstance(x, str) else x
    return F.call_function("format_number", c.cast("double"), F.lit("0." + "0" * places)).try_cast("double")
