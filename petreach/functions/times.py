"""Zone-less time literals.

The event tables store wall-clock times without a zone.  Cutoffs are built as
``TIMESTAMP_NTZ`` from text, so neither the Python process's zone nor the
session zone can shift a midnight boundary.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: _dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal equal to the naive ``value``."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def midnight(day: _dt.date, days_back: int = 0) -> Column:
    """Midnight starting ``day`` minus ``days_back`` days, as ``TIMESTAMP_NTZ``."""
    return ntz(_dt.datetime.combine(day - _dt.timedelta(days=days_back), _dt.time()))
