"""Total parsers from raw text to typed values.

Raw tables hold every field as text exactly as received.  These parsers are
total: text that does not have the expected form gives NULL and the row is
kept, so one bad field never fails a job or drops a record.  All of them are
built-in Catalyst expressions and stay inside whole-stage code generation.

Each parser exists as a SQL expression over a column name (``*_sql``), so
the same rule defines both DataFrame columns and the SQL of published
views, and as a :class:`Column` built from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: a date, optionally followed by a time of day after a
# space or a 'T'.  Anything else (a year alone, missing seconds, fractions,
# day-first dates) is rejected before the cast.
TIMESTAMP_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Money text: an optional sign, digits and an optional decimal point, with
# outer spaces allowed.  A comma decimal, a currency sign or an exponent is
# not money text.
MONEY_PATTERN = "^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$"

# Decimal number text for profiling: optional sign, digits, optional point and
# digits, optional exponent.
DECIMAL_TEXT_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Nothing follows; a plain ``$`` would also match before a final line feed.
END_OF_TEXT = "(?!(?s:.))"

MONEY_TYPE = "decimal(10,2)"
COORDINATE_TYPE = "decimal(10,6)"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def whole_text(pattern: str) -> str:
    """``pattern``, which ends in ``$``, so that it matches up to the very end of the text."""
    return pattern.removesuffix("$") + END_OF_TEXT


def trim_sql(name: str) -> str:
    """Remove leading and trailing spaces only; tabs, case and accents stay."""
    return f"trim({quote(name)})"


def timestamp_sql(name: str) -> str:
    """Time text to a zoneless timestamp, NULL for any other form."""
    c = quote(name)
    return f"CASE WHEN {c} RLIKE '{whole_text(TIMESTAMP_PATTERN)}' THEN try_cast({c} AS timestamp_ntz) END"


def integer_sql(name: str) -> str:
    """Integer text to bigint, rounding half up; NULL beyond 64 bits or for other text."""
    c = quote(name)
    return (
        f"CASE WHEN {c} RLIKE '{whole_text(MONEY_PATTERN)}' "
        f"THEN try_cast(try_cast({c} AS decimal(38,0)) AS bigint) END"
    )


def money_sql(name: str) -> str:
    """Money text to decimal(10,2), rounding half up; NULL for other text."""
    c = quote(name)
    return f"CASE WHEN {c} RLIKE '{whole_text(MONEY_PATTERN)}' THEN try_cast({c} AS {MONEY_TYPE}) END"


def coordinate_sql(name: str) -> str:
    """Degree text to decimal(10,6), rounded half up to six places."""
    return f"try_cast({quote(name)} AS {COORDINATE_TYPE})"


def _name(c: Column | str) -> str:
    if not isinstance(c, str):
        raise TypeError("parsers take a column name")
    return c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces only; tabs, case and accents stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def parse_timestamp(c: str) -> Column:
    """Time text to a zoneless timestamp.

    ``yyyy-MM-dd HH:mm:ss``, the same with ``T`` as separator, or a date alone
    (midnight).  Impossible dates such as ``2017-02-30`` and every other form
    give NULL.
    """
    return F.expr(timestamp_sql(_name(c)))


def parse_integer(c: str) -> Column:
    """Integer text to ``bigint``, rounding half up.

    ``'2.0'`` gives 2, ``'1.5'`` gives 2 and ``'01310'`` gives 1310.  Other
    text, or a value beyond 64 bits, gives NULL.  Going through
    ``decimal(38,0)`` gives the rounding that a direct integer cast refuses.
    """
    return F.expr(integer_sql(_name(c)))


def parse_money(c: str) -> Column:
    """Money text to ``decimal(10,2)``, rounding half up.

    Text that is not a plain number with a point (``'12,50'``, ``'n/a'``,
    ``'R$ 9.90'``, ``''``) or has more than eight whole digits gives NULL.
    """
    return F.expr(money_sql(_name(c)))


def parse_coordinate(c: str) -> Column:
    """Degree text to ``decimal(10,6)``, rounded half up to six places."""
    return F.expr(coordinate_sql(_name(c)))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text reads as a decimal number, NULL for NULL input."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(whole_text(DECIMAL_TEXT_PATTERN))
