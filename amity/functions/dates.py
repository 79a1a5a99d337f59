"""Birth years and ages read from free-form ``month/day/year`` text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def birth_year(dob: Column | str) -> Column:
    """The integer after the last ``/`` of ``dob``, spaces trimmed.

    Month and day are never checked, so an impossible date such as
    ``2/30/1996`` still yields 1996. Null when ``dob`` is null, holds no
    ``/``-separated year, or the year text is not a base-10 integer
    (``unknown``, ``1987-03-04``).
    """
    dob = F.col(dob) if isinstance(dob, str) else dob
    year_text = F.trim(F.substring_index(dob, "/", -1))
    return (F.when(year_text.rlike(r"^[+-]?[0-9]+$"), year_text.try_cast("int"))
            .cast("int"))


def age_in_year(dob: Column | str, as_of_year: int) -> Column:
    """``as_of_year`` minus the birth year; null when the year is unknown."""
    return (F.lit(as_of_year) - birth_year(dob)).cast("int")
