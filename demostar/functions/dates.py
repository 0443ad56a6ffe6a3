"""Date expressions: years as 1 January, year bounds and date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_to_date(year: str | Column) -> Column:
    """1 January of a year; NULL for a NULL year."""
    return F.make_date(_col(year), F.lit(1), F.lit(1))


def year_bounds(year: str | Column) -> tuple[Column, Column]:
    """First and last day of a year."""
    y = _col(year)
    return F.make_date(y, F.lit(1), F.lit(1)), F.make_date(y, F.lit(12), F.lit(31))


def year_of(date: str | Column) -> Column:
    """Calendar year of a date as an int."""
    return F.year(_col(date)).cast("int")


def date_parts(date: str | Column) -> dict[str, Column]:
    """Year, month, day of month and quarter of a date, as ints."""
    d = _col(date)
    return {
        "anio": F.year(d).cast("int"),
        "mes": F.month(d).cast("int"),
        "dia": F.dayofmonth(d).cast("int"),
        "trimestre": F.quarter(d).cast("int"),
    }
