"""Day-first date parsing as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: 1-2 digit day, 1-2 digit month, 4-digit year, nothing else.
DMY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_dmy(col: Column) -> Column:
    """Parses ``d/m/yyyy`` text to a date; anything else is null.

    Blanks around the text, a time part, two-digit years, ISO text and
    impossible days (31/09, 29/02 of a common year) all give null, never an
    error, so one bad cell cannot stop a run.
    """
    return F.when(col.rlike(DMY_SHAPE), F.try_to_date(col, "d/M/yyyy"))
