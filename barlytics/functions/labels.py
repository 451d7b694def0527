"""Month buckets and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(date: Column | str) -> Column:
    """``yyyy-MM`` bucket of a date or timestamp (NULL for a NULL date)."""
    return F.date_format(_col(date), "yyyy-MM")


def month_start(month: Column | str) -> Column:
    """First day of a ``yyyy-MM`` month; malformed text fails the job."""
    return F.to_date(_col(month), "yyyy-MM")


def month_label(month: Column | str) -> Column:
    """'March 2024' from ``yyyy-MM``."""
    return F.date_format(month_start(month), "MMMM yyyy")


def month_name(month: Column | str) -> Column:
    """'March' from ``yyyy-MM`` (``monthname`` would give 'Mar')."""
    return F.date_format(month_start(month), "MMMM")


def percent_text(value: Column | str) -> Column:
    """A percentage with two decimals and a ``%`` sign ('12.35%'), rounded half to even."""
    return F.concat(F.call_function("format_number", _col(value), F.lit("0.00")), F.lit("%"))


def gain_loss(value: Column | str) -> Column:
    """'gain' for a positive value, 'loss' for a negative one, 'flat' for zero, NULL for NULL."""
    v = _col(value)
    return F.when(v > 0, F.lit("gain")).when(v < 0, F.lit("loss")).when(v == 0, F.lit("flat"))
