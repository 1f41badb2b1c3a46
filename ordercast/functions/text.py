"""Text normalisation for the transaction log's dirty columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timecols import col_


def trimmed(c: Column | str) -> Column:
    """Strip surrounding blanks; ids keep their leading zeros."""
    return F.trim(col_(c))


def trimmed_or_null(c: Column | str) -> Column:
    """Strip blanks and turn the empty string into NULL."""
    t = F.trim(col_(c))
    return F.when(t == "", F.lit(None)).otherwise(t)


def status_key(c: Column | str) -> Column:
    """Status compared without case or surrounding blanks ('processed ' = 'PROCESSED')."""
    return F.upper(F.trim(col_(c)))


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits."""
    return col_(c).rlike(r"^[0-9]+\z")
