"""Parsing of raw text cells into typed values.

Every function returns a Spark ``Column`` built from native expressions, so the
cleaners stay inside whole-stage code generation (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a CSV load treats as a missing value (pandas' default NA
# tokens). Compared case-sensitively and untrimmed.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Date patterns accepted for birth and appointment dates, tried in this order
# (the first whole-string match wins; ambiguous day/month text is month-first).
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy-M-d H:mm:ss",
    "yyyy-M-d'T'H:mm:ss",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "yyyyMMdd",
    "d MMM yyyy",
    "MMM d, yyyy",
)

# Optional sign and ASCII digits: the only text a strict integer accepts.
_INT_RE = r"^[+-]?[0-9]+$"
# Finite decimal text: sign, digits with an optional fraction, optional exponent.
_NUM_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Upper bound of NUMERIC(10,2).
MAX_AMOUNT = "99999999.99"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """NULL when the cell is NULL or one of ``MISSING_TOKENS``, else the text."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


# Unicode white space (the White_Space property): ASCII controls, NEL,
# no-break spaces and every space separator.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(c: Column | str) -> Column:
    """Trim leading and trailing white space (Unicode-aware, tabs and newlines too)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def _trimmed(c: Column | str, trimmed: bool) -> Column:
    return _col(c) if trimmed else strip_text(c)


def strict_int(c: Column | str, trimmed: bool = False) -> Column:
    """Trimmed text of an optional sign and ASCII digits as a long; NULL otherwise.

    ``'007'`` and ``' 7 '`` give 7; ``'7.0'``, words and out-of-range values
    give NULL. ``trimmed`` says the input is already trimmed.
    """
    t = _trimmed(c, trimmed)
    return F.when(t.rlike(_INT_RE), t.try_cast("long"))


def lenient_int(c: Column | str, trimmed: bool = False) -> Column:
    """Finite decimal text truncated toward zero, as a long; NULL otherwise.

    ``'46601.0'`` gives 46601, ``'1e3'`` 1000, ``'-0.5'`` 0; ``'inf'``, ``'1d'`` and
    ``'RX-1'`` give NULL.
    """
    t = _trimmed(c, trimmed)
    return F.when(t.rlike(_NUM_RE), t.try_cast("decimal(38,18)").try_cast("long"))


def _shape(fmt: str) -> str:
    """A loose regex that every text matching ``fmt`` also matches.

    Used to skip formats that cannot match, because a failed parse attempt is
    far more expensive than a regex test.
    """
    if "MMM" in fmt:
        return "[A-Za-z]"
    if "/" in fmt:
        return r"^[0-9]+/[0-9]+/[0-9]+$"
    if "-" in fmt:
        return r"^[0-9]+-[0-9]+-[0-9]+"
    return r"^[0-9]+$"


def parse_date(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS, trimmed: bool = False) -> Column:
    """First format in ``formats`` matching the whole trimmed text, as a date.

    Impossible calendar dates (``2023-02-30``) and trailing junk fail; the time
    of day is dropped.
    """
    t = _trimmed(c, trimmed)
    tries = [F.when(t.rlike(_shape(f)), F.try_to_timestamp(t, F.lit(f))) for f in formats]
    return F.coalesce(*tries).cast("date")


def parse_amount(c: Column | str, trimmed: bool = False) -> tuple[Column, Column, Column]:
    """Money text to ``(is_number, is_negative, amount)``.

    ``is_number``: the trimmed text is finite decimal text. ``is_negative``: its
    value is below zero (read from the text, so ``'-0.001'`` is negative and
    ``'-0.00'`` is not). ``amount``: the value rounded half-up to 2 places as
    ``decimal(38,2)``, NULL when it is too large to hold. Half-up rounding at two
    places depends only on the third fraction digit, so plain text is cut after
    it before the exact decimal cast.
    """
    t = _trimmed(c, trimmed)
    is_number = F.coalesce(t.rlike(_NUM_RE), F.lit(False))
    mantissa = F.regexp_extract(t, r"^[+-]?([0-9]*\.?[0-9]*)", 1)
    is_negative = is_number & t.startswith("-") & mantissa.rlike("[1-9]")
    has_exp = t.rlike("[eE]")
    cut = F.regexp_extract(t, r"^([+-]?[0-9]*(\.[0-9]{0,3})?)", 1)
    exact = F.when(has_exp, t.try_cast("decimal(38,18)")).otherwise(
        cut.try_cast("decimal(38,3)")
    )
    amount = F.when(is_number, F.round(exact, 2).try_cast("decimal(38,2)"))
    return is_number, is_negative, amount


def normalize_gender(c: Column | str, trimmed: bool = False) -> Column:
    """``m``/``male`` to ``M``, ``f``/``female`` to ``F``, anything else (NULL too) ``Other``."""
    g = F.lower(_trimmed(c, trimmed))
    return (
        F.when(g.isin("m", "male"), F.lit("M"))
        .when(g.isin("f", "female"), F.lit("F"))
        .otherwise(F.lit("Other"))
    )


def capitalize(c: Column | str) -> Column:
    """First character upper-cased, the rest lower-cased; no trimming."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.length(c))))


def raw_repr(c: Column | str) -> Column:
    """Text of a raw cell for a reject message: the value, or ``None`` when NULL."""
    return F.coalesce(_col(c), F.lit("None"))
