"""Date expressions built from Spark's JVM-side functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day-first date: one- or two-digit day and month, four-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAY_FIRST_FORMAT = "d/M/yyyy"

# Upper-case French month names, January to December, precomposed accents.
FRENCH_MONTHS = (
    "JANVIER", "FÉVRIER", "MARS", "AVRIL", "MAI", "JUIN",
    "JUILLET", "AOÛT", "SEPTEMBRE", "OCTOBRE", "NOVEMBRE", "DÉCEMBRE",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(text: str | Column) -> Column:
    """Day-first text (``5/1/2024``, ``05/01/2024``) to a date.

    Anything else, including ISO text, impossible days such as ``31/02/2024``,
    empty text and ``n/d``, gives NULL; cleaning then drops the row.
    """
    t = _col(text)
    return F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(t, DAY_FIRST_FORMAT))


def is_unreadable_day_first(text: str | Column) -> Column:
    """True for text that is present but is no day-first date."""
    t = _col(text)
    return t.isNotNull() & parse_day_first(t).isNull()


def month_name_upper(d: str | Column) -> Column:
    """Upper-case English month name (``MARCH``)."""
    return F.upper(F.date_format(_col(d), "MMMM"))


def month_name_french(d: str | Column) -> Column:
    """Upper-case French month name (``MARS``)."""
    names = F.array(*[F.lit(m) for m in FRENCH_MONTHS])
    return F.element_at(names, F.month(_col(d)))


def year_text(d: str | Column) -> Column:
    """Four-digit year as text."""
    return F.date_format(_col(d), "yyyy")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed calendar days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def month_start(d: str | Column) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(_col(d), "month")
