"""Date parsing for cleaned catalog text."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The range of dates a nanosecond timestamp can hold. Dates outside it are
# treated as unknown, which makes ``9999-12-31`` mean "not discontinued".
FIRST_DATE = datetime.date(1677, 9, 22)
LAST_DATE = datetime.date(2262, 4, 11)

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Date for exact ``YYYY-MM-DD`` text naming a real day in range, else null."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(
        text.rlike(ISO_DATE_SHAPE) & parsed.between(F.lit(FIRST_DATE), F.lit(LAST_DATE)), parsed
    )


def iso_text(date: Column) -> Column:
    """A date as ``YYYY-MM-DD`` text, null stays null."""
    return F.date_format(date, "yyyy-MM-dd")
