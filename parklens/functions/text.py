"""Column expressions that turn the reports' human-formatted text into typed values.

Every function here is a built-in Spark expression, so it runs inside whole-stage codegen on
the executors; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits, surrounding white space allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# Money as written in the economic report: "$", a number with optional thousands commas and
# an optional decimal part, then an optional unit word.
MONEY_TEXT = (
    r"(?i)^\$\s*((?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?)"
    r"\s*(thousand|million|billion|trillion)?$"
)

# Power of ten of each unit word the money parser accepts.
MONEY_UNIT_EXPONENTS = {"thousand": 3, "million": 6, "billion": 9, "trillion": 12}

# Characters the legacy money rule deletes before reading a float: dollar sign, comma,
# space and the letters of "billion".
LEGACY_MONEY_DELETED = "[$, bilon]"

TREND_NO_DATA = "No Data"
TREND_UP = "Increasing"
TREND_DOWN = "Decreasing"
TREND_FLAT = "No Change"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_count(c: Column | str, strict: bool = True) -> Column:
    """A visit count as BIGINT.

    ``strict`` keeps the ANSI cast, so text that is not an integer fails the query, as the
    reports require; otherwise unreadable text becomes NULL.
    """
    c = _col(c)
    return c.cast("bigint") if strict else c.try_cast("bigint")


def int_or_null(c: Column | str) -> Column:
    """Integer text (``07``, `` 2019 ``) as INT; anything else, or out of range, as NULL.

    Spark's cast accepts exactly an optionally signed run of ASCII digits with surrounding
    white space, so ``12.7``, ``1,000`` and ``1e3`` give NULL; no regular expression is needed.
    """
    return _col(c).try_cast("int")


def bigint_or_null(c: Column | str) -> Column:
    """Integer text as BIGINT; anything else, or beyond BIGINT, as NULL."""
    return _col(c).try_cast("bigint")


def month_number(c: Column | str) -> Column:
    """Month text as 1-12; ``07`` and ``7`` agree; anything else is NULL."""
    m = int_or_null(c)
    return F.when(m.between(1, 12), m)


def grouped_int(c: Column | str) -> Column:
    """Counts such as ``242,712``: drop every comma, trim, read a signed INT, else NULL."""
    return F.translate(_col(c), ",", "").try_cast("int")


def money(c: Column | str) -> Column:
    """Dollars from ``$14.7 billion``, ``$980.4 million`` or ``$1,200`` as DOUBLE.

    The number and its power of ten are joined into scientific notation and read once, so
    the exact decimal value is rounded a single time to the nearest double.  Text that is not
    of that form gives NULL.
    """
    s = F.trim(_col(c))
    number = F.regexp_replace(F.regexp_extract(s, MONEY_TEXT, 1), ",", "")
    unit = F.lower(F.regexp_extract(s, MONEY_TEXT, 2))
    exponent = F.coalesce(
        *[F.when(unit == word, F.lit(power)) for word, power in MONEY_UNIT_EXPONENTS.items()],
        F.lit(0),
    )
    value = F.concat(number, F.lit("e"), exponent.cast("string")).try_cast("double")
    return F.when(s.rlike(MONEY_TEXT), value)


def money_legacy(c: Column | str) -> Column:
    """The legacy money rule: delete ``$ , space b i l o n``, read a 32-bit float, times 1e9.

    Kept for comparing with tables produced by the old job: it loses precision
    (``$14.7 billion`` becomes 14699999809.265137) and ignores the unit word.
    """
    stripped = F.regexp_replace(_col(c), LEGACY_MONEY_DELETED, "")
    return stripped.try_cast("float").cast("double") * F.lit(1e9)


def name_key(c: Column | str) -> Column:
    """A park name compared loosely: trimmed, white-space runs made one space, lower case.

    White space is what Unicode calls so, the no-break space included.
    """
    return F.lower(F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " ")))


def trend_label(change: Column | str) -> Column:
    """``No Data`` for NULL, else ``Increasing`` / ``Decreasing`` / ``No Change`` by sign."""
    change = _col(change)
    return (F.when(change.isNull(), TREND_NO_DATA)
            .when(change > 0, TREND_UP)
            .when(change < 0, TREND_DOWN)
            .otherwise(TREND_FLAT))


def split_list(c: Column | str) -> Column:
    """A comma list such as ``AZ,UT`` as an array of trimmed, non-empty pieces."""
    pieces = F.transform(F.split(_col(c), ","), lambda p: F.trim(p))
    return F.filter(pieces, lambda p: p != "")


def empty_as_null(c: Column | str) -> Column:
    """Empty text as NULL; any other text unchanged."""
    return F.nullif(_col(c), F.lit(""))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as DOUBLE; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
