"""Date arithmetic, rates and labels used by the marts and profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the patient-insight mart, inclusive bounds; '65+' starts at 66.
AGE_GROUPS = (("0-17", None, 17), ("18-35", 18, 35), ("36-50", 36, 50), ("51-65", 51, 65))
AGE_GROUP_TOP = "65+"

# English weekday names, Monday first, as the weekday profile reports them.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def completed_years(born: Column, as_of: Column) -> Column:
    """Whole years from ``born`` to ``as_of``; a 29 February birthday counts on 1 March."""
    before_birthday = (F.month(as_of) < F.month(born)) | (
        (F.month(as_of) == F.month(born)) & (F.dayofmonth(as_of) < F.dayofmonth(born))
    )
    return F.year(as_of) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def age_group(age: Column) -> Column:
    """Label of the age band holding ``age``."""
    expr = None
    for label, lo, hi in AGE_GROUPS:
        cond = age <= hi if lo is None else age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(AGE_GROUP_TOP))


def completion_rate(part: Column, total: Column) -> Column:
    """``100 * part / total`` rounded half-up to 2 places, as ``decimal(5,2)``.

    Integer arithmetic keeps it exact at any count (23/160 gives 14.38, not the
    14.37 of binary floating point); NULL when ``total`` is 0 or NULL.
    """
    num = part.cast("long") * 20000 + total.cast("long")
    den = total.cast("long") * 2
    hundredths = (num - num % den).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    return F.when(total > 0, (hundredths / 100).cast("decimal(5,2)"))


def month_start(d: Column) -> Column:
    """First day of the month of ``d``, as a date."""
    return F.trunc(d, "month")


def weekday_name(d: Column) -> Column:
    """English weekday name of ``d`` (``Monday`` ... ``Sunday``)."""
    return F.date_format(d, "EEEE")


def trailing_months_start(latest: Column, months: int) -> Column:
    """Start of a window of ``months`` calendar months ending at ``latest``.

    The first day of the month of ``latest - 1 day``, moved back ``months - 1``
    months: 2024-07-15 with 6 gives 2024-02-01 and 2024-07-01 gives 2024-01-01.
    """
    return F.add_months(F.trunc(F.date_sub(latest, 1), "month"), -(months - 1))
