"""Text formats of report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsekit.functions.dates import col_


def fixed(c, places: int = 2) -> Column:
    """Half-even rounding first, then fixed decimals (format_string alone rounds half up); NULL stays NULL.

    ``format_string`` would print a NULL argument as the word null cut to the
    precision, so NULL is tested first.
    """
    v = F.bround(col_(c).cast("double"), places)
    return F.when(v.isNotNull(), F.format_string(f"%.{places}f", v))


def signed_percent(c, places: int = 2) -> Column:
    """'+12.50%' / '-3.00%', or 'no data' for NULL."""
    v = F.bround(col_(c).cast("double"), places)
    return F.when(v.isNotNull(), F.format_string(f"%+.{places}f%%", v)).otherwise(F.lit("no data"))
