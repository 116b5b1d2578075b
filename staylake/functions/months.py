"""Month labels.

A snapshot month is labelled 'MM_YYYY', which sorts wrongly as text
('01_2021' before '05_2020'). The marts keep the text order where they
always have; the ordinal below gives calendar order where it is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_ordinal(col: Column | str) -> Column:
    """Calendar position of an 'MM_YYYY' label as year * 12 + month - 1; null if malformed."""
    c = F.col(col) if isinstance(col, str) else col
    month = F.substring(c, 1, 2).try_cast("int")
    year = F.substring(c, 4, 4).try_cast("int")
    return F.when(c.rlike(r"^[0-9]{2}_[0-9]{4}$"), year * 12 + month - 1)


def month_label(ordinal: Column | str) -> Column:
    """The 'MM_YYYY' label at a calendar position (the inverse of :func:`month_ordinal`)."""
    c = F.col(ordinal) if isinstance(ordinal, str) else ordinal
    return F.concat(F.lpad((c % 12 + 1).cast("string"), 2, "0"), F.lit("_"), F.floor(c / 12).cast("string"))
