"""Snapshot names: validity, type letter and the time written in the name.

A snapshot name is ``yyyyMMdd_HHmmss`` followed by one type letter, so name
order is time order within a repository.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid snapshot name: date, underscore, time, then the type letter; \z also refuses a trailing newline.
NAME_PATTERN = r"^[0-9]{8}_[0-9]{6}[FDIP]\z"

# Type letter to the type word used in manifests and reports.
TYPE_BY_LETTER = {"F": "full", "D": "diff", "I": "incr", "P": "part"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_name(name) -> Column:
    """True when ``name`` matches the snapshot name pattern (null never matches)."""
    return F.coalesce(_col(name).rlike(NAME_PATTERN), F.lit(False))


def letter(name) -> Column:
    return F.substring(_col(name), 16, 1)


def type_of_name(name) -> Column:
    """Type word from the name's last letter; null for an invalid name."""
    n = _col(name)
    expr = F.lit(None).cast("string")
    for code, word in reversed(list(TYPE_BY_LETTER.items())):
        expr = F.when(letter(n) == code, F.lit(word)).otherwise(expr)
    return F.when(is_valid_name(n), expr)


def name_time(name) -> Column:
    """The time written in the name, read as UTC; null when it is not a real date-time."""
    return F.try_to_timestamp(F.substring(_col(name), 1, 15), F.lit("yyyyMMdd_HHmmss"))


def name_day(name) -> Column:
    return F.to_date(name_time(name))
